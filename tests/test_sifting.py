"""Test that stored rows unaffected by a batch are pruned before joins, using synthetic readings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, reading, readings, sorted_tuples
from wattloom import schemas
from wattloom.catalog import POWER
from wattloom.functions.columns import fingerprint
from wattloom.operators.pruning import MAX_SLOTS, split_by_key_filter
from wattloom.sources import tables
from wattloom.sources.layouts import SubdividedDayChunks


@pytest.mark.parametrize("max_slots, most", [(MAX_SLOTS, 1_300), (1, 10_001)])
def test_key_filter_splits_rows_without_false_negatives(spark, max_slots, most):
    stored_df = spark.range(10_001).select(F.nullif("id", F.lit(10_000)).alias("key"))
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) as key")
    candidates, pruned = (
        [row.key for row in df.collect()]
        for df in split_by_key_filter(stored_df, keys_df, 1_000, max_slots)
    )
    assert set(candidates) >= set(range(0, 10_000, 10)) and len(candidates) <= most
    assert len(candidates) + len(pruned) == len({*candidates, *pruned}) == 10_001


def test_upsert_compares_only_stored_rows_with_matching_keys(spark, root, monkeypatch):
    def guarded_fingerprint(columns):
        return F.when(F.col("device_sn") == "B", F.raise_error("unwanted")).otherwise(
            fingerprint(columns)
        )

    monkeypatch.setattr(tables, "fingerprint", guarded_fingerprint)
    table = tables.ChunkedTable(root, schemas.READING, SubdividedDayChunks())
    table.append(readings(spark, reading("A", MIDNIGHT), reading("B", MIDNIGHT)))
    table.upsert(readings(spark, reading("A", MIDNIGHT, 2.0)))
    assert sorted_tuples(table.read(), "device_sn", POWER) == [("A", 2.0), ("B", 1.0)]


@pytest.mark.parametrize("limit, most", [(99, 150), (4, 600)])
def test_upsert_above_broadcast_limit_shuffles_only_candidate_rows(
    spark, root, monkeypatch, limit, most
):
    def rebalance_spy(df):
        shuffled_counts.append(df.count())
        return original_rebalance(df)

    table = tables.ChunkedTable(root, schemas.READING, SubdividedDayChunks())
    table.append(
        readings(spark, *(reading("A", MIDNIGHT + second) for second in range(1_000)))
    )
    shuffled_counts = []
    original_rebalance = table._balanced
    table.max_broadcast_keys, table._balanced = limit, rebalance_spy
    table.upsert(
        readings(
            spark,
            *(reading("A", MIDNIGHT + second, 2.0) for second in range(0, 1_000, 10)),
        )
    )
    expected = [
        (MIDNIGHT + second, 1.0 if second % 10 else 2.0) for second in range(1_000)
    ]
    assert sorted_tuples(table.read(), "collection_time", POWER) == expected
    assert 100 <= sum(shuffled_counts) <= most
