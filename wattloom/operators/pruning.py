"""Prune years of stored readings to a batch's time ranges or keys before joining on the key."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.readings import reading_time
from wattloom.operators.keyed import keyed
from wattloom.sources.layouts import DayChunks

MAX_SPANS = 16
MAX_SLOTS = 1 << 20
# At this many keys per slot, `split_by_key_filter` has a false positive rate of about 50%.
SATURATED_SLOT = 32
_KEYS_PER_SLOT = 4


def build_range_predicate(
    spans: Iterable[tuple[int, int]], column: str, max_spans: int = MAX_SPANS
) -> str:
    """Build a SQL predicate covering every span (inclusive) with at most `max_spans` ranges that any store can push down.

    A single range is not enough: one device clock reset would widen it to the whole table. The ranges exclude the
    largest gaps between the spans.
    """
    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1] + 1:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    if not merged_spans:
        return "false"
    gaps = (
        (prev_end, next_start)
        for (_, prev_end), (next_start, _) in pairwise(merged_spans)
    )
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_spans - 1]
    bounds = sorted(
        [
            merged_spans[0][0],
            *(bound for gap in largest_gaps for bound in gap),
            merged_spans[-1][1],
        ]
    )
    return " OR ".join(
        f"{column} >= {start} AND {column} <= {end}"
        for start, end in batched(bounds, 2)
    )


def build_batch_predicate(
    batch_df: DataFrame, column: str = "collection_time", max_spans: int = MAX_SPANS
) -> str:
    """Build a SQL predicate covering the timestamp of every keyed row in the batch."""
    daily_bounds_df = (
        keyed(batch_df)
        .groupBy(*DayChunks(1).partition().values())
        .agg(F.min(reading_time()), F.max(reading_time()))
    )
    return build_range_predicate(
        ((start, end) for _, start, end in daily_bounds_df.collect()), column, max_spans
    )


def prune_to_batch(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows that may share a key with the batch. This triggers an extra scan of the batch."""
    return stored_df.where(build_batch_predicate(batch_df))


def split_by_key_filter(
    stored_df: DataFrame,
    keys_df: DataFrame,
    approx_key_count: int,
    max_slots: int = MAX_SLOTS,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches and definite non-matches using a Bloom filter on the `keys_df` columns.

    The stored rows are not shuffled. Each key sets three bits in one of at most `max_slots` 64-bit slots, and only the
    slots are broadcast. Memory use is therefore bounded; additional keys only raise the false positive rate.
    """
    num_slots = min(approx_key_count // _KEYS_PER_SLOT + 1, max_slots)
    key_hash = F.xxhash64(
        *(F.col(name).cast(stored_df.schema[name].dataType) for name in keys_df.columns)
    )

    def hash_to_bit(shift: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63),
        )

    slot = F.pmod(key_hash, F.lit(num_slots))
    bitmask = hash_to_bit(46).bitwiseOR(hash_to_bit(52)).bitwiseOR(hash_to_bit(58))
    bloom_filter_df = F.broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (slot == F.col("_slot")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return stored_df.join(bloom_filter_df, might_match, "left_semi"), stored_df.join(
        bloom_filter_df, might_match, "left_anti"
    )
