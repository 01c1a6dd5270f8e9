"""Skew-aware joins of readings to a per-device lookup table, where one device may account for most readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.sources import scratch

BROADCAST_BYTES = 32 << 20
ROWS_PER_TASK = 2_000_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("collection_time",),
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a large `df` to a flat `lookup` table with one row per key; `how` is inner or any left join type.

    The lookup is scanned first to estimate its size, so materialize it if it is expensive. A small one is broadcast.
    Otherwise both sides are shuffled, and hot keys are salted with a hash of the `spread_by` columns.
    """
    on = list(on)
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), on, how)

    hot_keys = df.groupBy(on).count().orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    salt_counts = scratch.materialize(
        hot_keys.select(*on, F.ceil(F.col("count") / rows_per_task).alias("_shares"))
    )
    num_salts = F.coalesce("_shares", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(salt_counts), on, "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated_lookup, [*on, "_share"], how).drop("_share")


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = total([F.lit(8 * (len(df.columns) + 2)), *string_sizes])
    return df.agg(F.sum(row_bytes)).first()[0] or 0
