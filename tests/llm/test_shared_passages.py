"""Tests for detecting passages shared across documents, using synthetic text."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    generate_text,
    shared_words,
    with_edge_case_rows,
)
from wattloom.llm import queries
from wattloom.llm.shared_passages import count_shared_words, text_digest


@pytest.mark.parametrize("width", [1, 51])
def test_shared_word_counts_match_brute_force(spark, rng, width):
    passages = [generate_text(rng, length) for length in (50, 51, 52, 90, 400)]
    texts = [
        f"{generate_text(rng, 30)} x{copy_id} {passage} y{copy_id}"
        for passage in passages
        for copy_id in range(2)
    ]
    repeated = generate_text(rng, 60)
    spaced = generate_text(rng, 51)
    texts += [
        apply_random_edits(rng, passages[-1], 4),
        f"{repeated} {repeated}",
        spaced,
        spaced.replace(" ", "\r\n"),
        "a " * 200,
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_documents_df(spark, rows)
    actual = (
        docs_df.select("text", text_digest())
        .join(count_shared_words(docs_df, width), "digest", "left")
        .collect()
    )
    expected = zip((text for _, text in rows), shared_words(rows, width))
    assert Counter((row.text, row.n_shared_words or 0) for row in actual) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_empty_or_short_input_has_no_shared_words(spark, rows):
    assert count_shared_words(make_documents_df(spark, rows)).isEmpty()


def test_repeated_spans_query_flags_shared_passage_below_removal_threshold(
    spark, rng, tmp_path
):
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [
        (1, f"one {passage} end"),
        (2, f"two {passage} stop"),
        (3, generate_text(rng, 200)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_spans(spark, str(tmp_path))
    actual = result_df.select(
        "doc_id", "n_removed", "n_shared_words", "has_repeated_passage"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 0, 51, True),
        (2, 0, 51, True),
        (3, 0, 0, False),
    ]
