"""Write and read a tokenised corpus on shared storage for training jobs.

    ids/        token id files (see `plane_file`), range-partitioned by `doc_id`
    documents/  Parquet: `doc_id`, `file`, `offset` within the file, `n_tokens`
    files/      Parquet: `file`, `first_id` (the total token count of all preceding files), `n_tokens`

Each task attempt writes its own file, and only files referenced by the committed tables are part of the store. A
failed or retried task can therefore leave an orphaned file, but cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattloom.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from wattloom.llm.support.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    row_sums,
)
from wattloom.llm.support.batches import (
    limit_batch_bytes,
    doc_id,
    slice_by_size,
    whole_text,
)
from wattloom.llm.support.memo import WordCache, get_worker_cache
from wattloom.llm.support.shipping import ship_library
from wattloom.llm.support.storage import resolve_filesystem
from wattloom.llm.support.words import split_words
from wattloom.sources.files import Location

_DOCUMENTS_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_FILES_SCHEMA = "file string, first_id long"
_ENCODER_CACHE_BYTES = 96 << 20
_BYTES_PER_CALL = 16 << 10
_IDS_PER_BATCH = 1 << 20
_SPACING_PROBE = " One,  two\n\nthree's\t4 "
_CLOSING_MARKS = ".,;:!?"


class Encoder:
    """Encodes batches of texts. With `by_word`, each distinct word is encoded once, or read from the given cache."""

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._ends_word = _word_end_mask(self._tokenizer) if by_word else None
        probe = pa.array([_SPACING_PROBE])
        if self.encode(probe) != self._encode_each(probe):
            raise ValueError(
                "by_word needs a tokenizer that splits at white space and drops it"
            )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        words = split_words(texts)
        ids = (
            (cache or WordCache())
            .recall(words.vocabulary, self._encode_words)
            .take(words.index)
        )
        return list_array(
            ids.flatten(), row_sums(ids.value_lengths().to_numpy(), words.counts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining alphabetic ones (trailing punctuation allowed) into one text, which is a third faster."""
        if self._ends_word is None:
            return self._encode_each(words)
        is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words, _CLOSING_MARKS)).to_numpy(
            zero_copy_only=False
        )
        alpha_words = words.filter(is_alpha)
        runs = [
            self._encode_run(alpha_words[span])
            for span in slice_by_size(
                pc.binary_length(alpha_words).to_numpy(), _BYTES_PER_CALL
            )
        ]
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays(
            [*runs, self._encode_each(words.filter(~is_alpha))]
        ).take(indices)

    def _encode_run(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one string and split the ids at end-of-word tokens.

        A word's letters and its trailing punctuation each produce at least one such token. Any extra ones make the
        boundaries ambiguous, in which case the words are encoded individually.
        """
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        expected_ends = np.cumsum(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        return (
            list_array(ids, np.diff(ends[expected_ends - 1], prepend=0))
            if len(ends) == expected_ends[-1]
            else self._encode_each(words)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text independently, using pre-tokenized input so that many short texts can share one call."""
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for span in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            strings = texts[span].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return list_array(np.concatenate(ids), np.concatenate(counts))


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a boolean mask of end-of-word tokens, indexed by token id.

    Returns None unless the tokenizer has an end-of-word token for every byte and ends words before trailing punctuation.
    """
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or any(
        symbol + suffix not in vocabulary for symbol in ByteLevel.alphabet()
    ):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    probes = (
        tokenizer.encode(f"word{mark}", add_special_tokens=False).ids
        for mark in _CLOSING_MARKS
    )
    return is_word_end if all(is_word_end[ids].sum() == 2 for ids in probes) else None


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Encoder:
    return Encoder(definition, by_word)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    by_bit: bool = False,
    chunk_ids: int = PlaneLayout.chunk_ids,
) -> None:
    """Encode every text, append `end_id`, and write the ids in ascending `doc_id` order into an empty `folder`.

    `tokenizer_path` points to a `tokenizers` JSON file. `by_word` is several times faster and produces the same ids
    for tokenizers that drop whitespace; others raise ValueError. `by_bit` stores bit planes instead of byte planes.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple chunks. Null `doc_id`s sort first.
    Rows with duplicate `doc_id`s are all written, ordered by text hash. Empty input produces no token files.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    layout = PlaneLayout(
        max(_get_encoder(definition, by_word).largest_id, end_id).bit_length(),
        by_bit,
        chunk_ids,
    )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), whole_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    uri = Location(spark, folder).qualified_uri
    write_partition = partial(
        _write_file, uri, definition, by_word, uuid.uuid4().hex, end_id, layout
    )
    sorted_docs.mapInArrow(write_partition, _DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents"
    )

    file_totals = (
        _read_document_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    first_id = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_totals.select("file", first_id.alias("first_id"), "n_tokens").write.parquet(
        f"{folder}/files"
    )


def _write_file(
    folder: str,
    definition: str,
    by_word: bool,
    memo_owner: str,
    end_id: int,
    layout: PlaneLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bounded_batches = limit_batch_bytes(batches)
    if (first_batch := next(bounded_batches, None)) is None:
        return
    task_context = TaskContext.get()
    file_name = f"{task_context.partitionId():08}-{task_context.taskAttemptId()}.planes"
    file_system, path = resolve_filesystem(f"{folder}/ids")
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_batch], bounded_batches):
            ids = _get_encoder(definition, by_word).encode(
                batch["text"], get_worker_cache(memo_owner, _ENCODER_CACHE_BYTES)
            )
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            offsets = writer.count + lengths_to_offsets(counts + 1)[:-1]
            writer.append(
                np.insert(
                    ids.flatten().to_numpy(), lengths_to_offsets(counts)[1:], end_id
                )
            )
            file_names = pa.repeat(file_name, len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": file_names,
                    "offset": offsets,
                    "n_tokens": counts + 1,
                }
            )
        writer.finish()


def read_tokens(
    spark: SparkSession, folder: str, *, where: str = "true", as_bytes: bool = False
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `where` is a SQL predicate on `doc_id` or `n_tokens`; only the chunks of matching documents are read. `ids` is an
    array or, with `as_bytes`, a binary column of little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    read_partition = partial(
        _read_token_batches, Location(spark, folder).qualified_uri, as_bytes
    )
    file_index = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    doc_locations = (
        _read_document_index(spark, folder)
        .where(where)
        .join(F.broadcast(file_index), "file")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return doc_locations.sortWithinPartitions("first_id", "offset").mapInArrow(
        read_partition, schema
    )


def _read_token_batches(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(f"{folder}/ids")
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["first_id"]).run_ends.to_pylist()]
        ):
            rows = batch[start:end]
            with file_system.open_input_file(f"{path}/{rows['file'][0]}") as file:
                reader = PlaneReader(file)
                for span in slice_by_size(rows["n_tokens"].to_numpy(), _IDS_PER_BATCH):
                    yield _with_token_ids(rows[span], reader, as_bytes)


def _with_token_ids(
    rows: pa.RecordBatch, reader: PlaneReader, as_bytes: bool
) -> pa.RecordBatch:
    counts = rows["n_tokens"].to_numpy()
    flat_ids = np.concatenate(
        list(map(reader.read, rows["offset"].to_pylist(), counts.tolist()))
    )
    if as_bytes:
        ids = binary_array(
            flat_ids.view(np.uint8), lengths_to_offsets(counts * flat_ids.itemsize)
        ).cast(pa.binary())
    else:
        ids = list_array(flat_ids.astype(np.int64), counts)
    start = pc.add(rows["first_id"], rows["offset"])
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "start": start, "n_tokens": counts, "ids": ids}
    )


def _read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
