"""Encoding and decoding with a SentencePiece model, a batch of documents at a time and without a shuffle.

The sentencepiece library only reads the model and normalises text. Pieces are matched with a suffix array over the
distinct segments of a batch (see `lattice`), and a path through the matches is chosen by relaxation (`piece_paths`).
"""

from __future__ import annotations

import uuid
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattloom.llm.lattice import UNKNOWN, PieceMatcher
from wattloom.llm.piece_paths import UnigramSegmenter, BpeSegmenter, backtrack
from wattloom.llm.support.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from wattloom.llm.support.batches import annotate, whole_text
from wattloom.llm.support.memo import WordCache, get_worker_cache

MODEL_TYPES = {"bpe": BpeSegmenter, "unigram": UnigramSegmenter}

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def get_piece_texts(model: SentencePieceProcessor) -> list[str]:
    """The text that each id matches, with plain spaces. It is empty for control, byte and unknown ids."""
    kinds = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    ids = list(range(len(model)))
    special = np.any([is_kind(ids) for is_kind in kinds], axis=0)
    pieces = zip(model.id_to_piece(ids), special, strict=True)
    return [
        "" if is_special else piece.replace(_SPACE_MARK, " ")
        for piece, is_special in pieces
    ]


class PieceCodec:
    """A model with byte fallback and without user-defined symbols. It is read once and travels with the tasks."""

    def __init__(self, model_file: str, model_type: str = "bpe"):
        self._model = model = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self._byte_ids = np.array(
            model.piece_to_id([f"<0x{value:02X}>" for value in range(256)]), np.int32
        )
        if model.unk_id() in self._byte_ids:
            raise ValueError(f"{model_file} has no byte fallback")
        pieces = get_piece_texts(model)
        self._matcher = PieceMatcher(pieces)
        self._path = MODEL_TYPES[model_type](
            pieces, np.array(model.get_score(list(range(len(model)))))
        )

        # Each id is spelt twice: as it is within a text, and as it is at the start, without the space that was added.
        adds_space = model.normalize("a").startswith(_SPACE_MARK)
        spellings = [piece.encode() for piece in pieces]
        spellings += [
            spelling.removeprefix(b" " * adds_space) for spelling in spellings
        ]
        special = {
            number: bytes([value])
            for value, number in enumerate(self._byte_ids.tolist())
        }
        special[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for number, spelling in special.items():
            spellings[number] = spellings[number + len(model)] = spelling
        self._spellings = pa.array(spellings, pa.large_binary())

    def encode(self, texts: pa.Array, memo: WordCache | None = None) -> pa.ListArray:
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        segments = self._matcher.segments(pa.array(normalized, pa.large_string()))
        ids = (
            (memo or WordCache())
            .recall(segments.vocabulary, self._encode_segments)
            .take(segments.index)
        )
        return list_array(
            ids.flatten(), row_sums(ids.value_lengths().to_numpy(), segments.counts)
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        lattice = self._matcher.lattice(segments)
        path = backtrack(lattice, self._path.relax(lattice))
        starts = lattice.starts[path]
        ends = lattice.ends[path]
        pieces = lattice.pieces[path]
        segment = np.searchsorted(lattice.last_nodes, ends)
        is_unknown = pieces == UNKNOWN

        widths = np.where(is_unknown, ends - starts, 1)
        ids = np.repeat(pieces, widths)
        unknown_bytes = to_byte_buffers(segments)[0][
            concat_ranges((starts - segment)[is_unknown], widths[is_unknown])
        ]
        ids[ids == UNKNOWN] = self._byte_ids[unknown_bytes]
        return list_array(
            ids, row_sums(widths, np.bincount(segment, minlength=len(segments)))
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids spells."""
        size = self._matcher.size
        unknown = self._model.unk_id()
        ids = lists.flatten().fill_null(unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < size), ids, unknown)
        is_visible = (pc.binary_length(self._spellings).to_numpy() > 0)[ids]
        ids = ids[is_visible]
        counts = row_sums(is_visible, lists.value_lengths().fill_null(0).to_numpy())
        offsets = lengths_to_offsets(counts)
        ids[offsets[:-1][counts > 0]] += size
        data, spelt_at = to_byte_buffers(self._spellings.take(ids))
        return binary_array(data, spelt_at[offsets]).cast(pa.binary())


@lru_cache(maxsize=4)
def load_codec(model_file: str, model_type: str = "bpe") -> PieceCodec:
    """The codec for a model file, which is prepared only once per process."""
    return PieceCodec(model_file, model_type)


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add each text's `ids`, their number `n_pieces`, and `round_trip`: whether decoding them gives the text back.

    A round trip fails only where the model's normalisation loses something, as with its own space mark in a text.
    A null or empty text has no ids. Rows are encoded independently and whole, so repeated rows and null ids pass
    through and an empty table gives no rows.
    """
    encoded = partial(_encode_batch, codec, uuid.uuid4().hex)
    return annotate(
        docs, whole_text(), encoded, "ids array<int>, n_pieces long, round_trip boolean"
    )


def _encode_batch(
    codec: PieceCodec, memo_owner: str, texts: pa.Array
) -> list[pa.Array]:
    ids = codec.encode(texts, get_worker_cache(memo_owner))
    return [
        ids,
        ids.value_lengths().cast(pa.int64()),
        pc.equal(codec.decode(ids), texts.cast(pa.binary())),
    ]


def decode_documents(rows: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add the `text` that the column `ids` spells.

    A null list is an empty text. Control ids spell nothing, null and foreign ids spell the model's unknown mark, and
    bytes that are not UTF-8 become replacement characters.
    """
    spelt = annotate(
        rows,
        F.col("ids").cast("array<long>"),
        lambda ids: [codec.decode(ids)],
        "text binary",
    )
    return spelt.withColumn("text", whole_text())
