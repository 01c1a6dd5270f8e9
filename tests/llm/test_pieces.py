from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows
from wattloom.llm import queries
from wattloom.llm.language_id import forward_pass
from wattloom.llm.lattice import UNKNOWN, PieceMatcher
from wattloom.llm.piece_codec import (
    decode_documents,
    encode_documents,
    load_codec,
    get_piece_texts,
)
from wattloom.llm.piece_paths import UnigramSegmenter, backtrack

PIECES = [
    "",
    "a",
    "b",
    "ab",
    "ba",
    "aa",
    "bé",
    "\0",
    "a" * 8,
    "a" * 9,
    "aaaaaaaab",
    "a" * 17,
]


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


def segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
        return
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if piece and text.startswith(piece)
    ]
    for piece_id, piece in prefixes + [(UNKNOWN, text[0])] * (text[0] not in PIECES):
        yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def test_lattice_contains_all_piece_occurrences(rng):
    texts = [
        "".join(rng.choices("abé\0", [20, 2, 1, 1], k=rng.randrange(40)))
        for _ in range(200)
    ]
    lattice = PieceMatcher(PIECES).lattice(pa.array(texts))
    expected = [
        (first_node + offset, first_node + offset + len(piece.encode()), piece_id)
        for first_node, text in zip(
            lattice.first_nodes.tolist(), map(str.encode, texts)
        )
        for piece_id, piece in [*enumerate(PIECES), (UNKNOWN, "é")]
        for offset in range(len(text))
        if piece and text.startswith(piece.encode(), offset)
    ]
    assert sorted(
        zip(lattice.starts.tolist(), lattice.ends.tolist(), lattice.pieces.tolist())
    ) == sorted(expected)


def test_viterbi_and_forward_scores_match_brute_force(rng):
    texts = [
        "".join(rng.choices("abé", [5, 2, 1], k=rng.randrange(12))) for _ in range(100)
    ]
    scores = np.array([-rng.uniform(1, 5) for _ in PIECES])
    weights = np.append(scores, scores[1:].min() - 10)
    lattice = PieceMatcher(PIECES).lattice(pa.array(texts))
    path_scores = [
        [sum(weights[path]) for path in segmentations(text)] for text in texts
    ]

    best_path = backtrack(lattice, UnigramSegmenter(PIECES, scores).relax(lattice))
    assert weights[lattice.pieces[best_path]].sum() == pytest.approx(
        sum(map(max, path_scores))
    )
    forward_scores = forward_pass(lattice, weights[lattice.pieces])[lattice.last_nodes]
    assert forward_scores.tolist() == pytest.approx(
        [math.log(sum(map(math.exp, values))) for values in path_scores]
    )


def test_ids_match_sentencepiece_on_adversarial_texts(rng, piece_model, library):
    pieces = get_piece_texts(library)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(5_000)]
    texts += [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in ("ab", " a", "-=", " \n", "* /")
        for _ in range(200)
    ]
    texts += [character * count for character in " a-=.\r" for count in range(1, 70)]
    codec = load_codec(piece_model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_documents_encode_and_decode(spark, rng, piece_model, library):
    rows = with_edge_case_rows(
        [
            generate_text(rng, 50),
            generate_text(rng, 30_000),
            "ab" * 10_000,
            "the model's own ▁ mark",
        ]
    )
    codec = load_codec(piece_model)
    encoded_df = encode_documents(make_documents_df(spark, rows, "ids n_pieces"), codec)
    actual = decode_documents(encoded_df, codec).collect()
    expected = [
        (
            doc_id,
            tuple(ids := library.encode(text or "")),
            len(ids),
            library.decode(ids),
            "▁" not in (text or ""),
        )
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.n_pieces, row.text, row.round_trip)
        for row in actual
    ) == Counter(expected)
    assert encode_documents(make_documents_df(spark, []), codec).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([1, *word_ids, 2], "word"),
        ([-1, None, 10**9], " ⁇ " * 3),
        ([lead_byte_id], "\ufffd"),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert all(
        row.text == row.expected
        for row in decode_documents(cases_df, load_codec(piece_model)).collect()
    )


def test_piece_ids_query_matches_sentencepiece(spark, tables, library):
    docs = queries.read_table(spark, tables, "documents").collect()
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in queries.piece_ids(spark, tables).collect()
    }
    assert actual == {row.doc_id: (library.encode(row.text), True) for row in docs}
