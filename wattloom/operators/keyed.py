"""Deduplication and key validation for rows keyed by device and time.

Deduplication uses aggregates, so partial aggregation reduces each key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import all_not_null, to_struct
from wattloom.operators.joins import lookup_join
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize


def has_key() -> Column:
    return all_not_null(*map(F.col, KEY))


def keyed(rows: DataFrame) -> DataFrame:
    """Filter to rows with a non-null serial number and timestamp."""
    return rows.where(has_key())


def latest_per_key(
    rows: DataFrame,
    order_by: Column | str = "message_id",
    key: Sequence[str] = KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key according to `order_by`, plus the aggregates in `also`."""
    return _select_row_per_key(rows, F.max_by, order_by, key, also)


def earliest_per_key(
    rows: DataFrame, order_by: Column | str = "message_id", key: Sequence[str] = KEY
) -> DataFrame:
    """Return the earliest row per key according to `order_by`."""
    return _select_row_per_key(rows, F.min_by, order_by, key, ())


def _select_row_per_key(
    rows: DataFrame,
    agg_fn: Callable[..., Column],
    order_by: Column | str,
    key: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    value_struct = to_struct(name for name in rows.columns if name not in key)
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(value_struct, order_by).alias("_chosen"), *also
    )
    return deduplicated.select(*key, "_chosen.*", *deduplicated.columns[len(key) + 1 :])


def merge_duplicates(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Merge duplicates that have no arrival order into one row per key, taking each column's maximum non-null value."""
    max_exprs = (
        F.expr(f"max({name}) as {name}") for name in rows.columns if name not in key
    )
    return rows.groupBy(*key).agg(*max_exprs).selectExpr(*rows.columns)


def find_key_violations(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per null or duplicate key, with its `violation`, `row_count` and number of distinct `versions`.

    Duplicates are detected on the key columns alone, so only violating rows are shuffled with all their columns.
    """
    key = [*within, *KEY]
    duplicate_keys = materialize(
        keyed(rows).groupBy(key).count().where(F.col("count") > 1).drop("count")
    )
    invalid_rows = rows.where(~has_key()).unionByName(
        lookup_join(keyed(rows), duplicate_keys, key, spread_by=rows.columns)
    )
    is_serial_null, is_time_null = (F.col(name).isNull() for name in KEY)
    violation = (
        F.when(is_serial_null & is_time_null, "null_both")
        .when(is_serial_null, "null_serial")
        .when(is_time_null, "null_time")
        .otherwise("repeated_key")
    )
    return (
        invalid_rows.groupBy(rows.columns)
        .count()
        .groupBy(key)
        .agg(
            violation.alias("violation"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
        )
    )
