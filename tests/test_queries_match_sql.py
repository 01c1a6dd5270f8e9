"""Check that queries expressible in SQL return the same rows as their DuckDB equivalents."""

from __future__ import annotations

import importlib

import pytest

from tests.sql_twin import diff_results, run_sql
from wattloom.queries import live, live_sql, storage, storage_sql


def test_dead_letters_match_sql_and_include_error_messages(spark, folder):
    dead_letters = live.ingest_latest_dead_letters(spark, folder).toArrow()
    assert (
        diff_results(
            dead_letters.drop_columns("_error"),
            run_sql(live_sql.DEAD_LETTERS_WITHOUT_ERROR_TEXT, folder),
        )
        is None
    )
    assert all(dead_letters["_error"].to_pylist())


def test_compaction_matches_sql_and_preserves_uncompacted_chunk_sizes(spark, folder):
    chunks = storage.compact_aged_chunks(spark, folder).toArrow()
    expected = run_sql(storage_sql.COMPACTED_CHUNKS_WITHOUT_SIZES, folder)
    assert (
        diff_results(chunks.drop_columns(["bytes_before", "bytes_after"]), expected)
        is None
    )
    assert all(
        chunk["compacted"] or chunk["bytes_before"] == chunk["bytes_after"]
        for chunk in chunks.to_pylist()
    )
