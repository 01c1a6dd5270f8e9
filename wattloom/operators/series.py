"""Running aggregates and run detection (gaps and islands) over ordered series of any length.

A window over a whole series would cause skew by sending a high-volume device to a single task. Instead, each
series is split into *slices*, such as days. Windows run within slices, and only one or two rows per slice are
combined to propagate results across slice boundaries. The results are identical to a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import collection_literal
from wattloom.functions.epochs import to_epoch_day, saturating_add

SLICE = "slice_no"

_MAX_SLICES = 512


@dataclass(frozen=True, eq=False)
class Series:
    """Rows grouped by `keys` and sorted by the unique, non-null `order` column; `slice_no` must be non-decreasing."""

    keys: Sequence[str]
    order: str
    slice_no: Column


def device_series(*extra_keys: str) -> Series:
    """Define a per-device series ordered by time. Slices are epoch days and hold at most 86,400 readings."""
    return Series(
        ("device_sn", *extra_keys),
        "collection_time",
        to_epoch_day(F.col("collection_time")),
    )


def quantile_slices(
    rows: DataFrame, column: str, num_slices: int | None = None
) -> Column:
    """Return zero-based slice numbers that split the rows into roughly equal-sized buckets by a numeric column."""
    if num_slices == 1:
        return F.lit(0)
    return bucketize(
        rows, column, rows.agg(quantile_boundaries(rows, column, num_slices)).first()[0]
    )


def quantile_boundaries(
    rows: DataFrame, column: str, num_slices: int | None = None
) -> Column:
    """Return an aggregate expression for the boundaries between `num_slices` slices (by default two slices per core)."""
    num_slices = num_slices or min(
        2 * rows.sparkSession.sparkContext.defaultParallelism, _MAX_SLICES
    )
    return F.percentile_approx(
        column,
        collection_literal(
            [i / num_slices for i in range(1, num_slices)], "array<double>"
        ),
    )


def bucketize(
    rows: DataFrame, column: str, boundaries: Sequence[float] | None
) -> Column:
    """Return the bucket index (the number of boundaries below the column's value) using binary search."""
    boundaries = sorted(set(boundaries or ()))
    data_type = rows.schema[column].dataType.simpleString()

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        in_lower_half = f"{column} <= {data_type}('{boundaries[middle]}')"
        return f"if({in_lower_half}, {build_search_expr(low, middle)}, {build_search_expr(middle + 1, high)})"

    return F.expr(build_search_expr(0, len(boundaries)))


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate over a series, defined for both a window frame and an unordered group."""

    value: Column
    over_frame: Callable[[str], Column]
    over_group: Callable[[str, str], Column]


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate for the last preceding non-null value."""
    return RunningAggregate(
        value,
        lambda name: F.last(name, ignorenulls=True),
        lambda name, order_col: F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col(order_col))
        ),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda name, order_col: F.max(name))


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda name, order_col: F.sum(name))


def with_preceding_aggregates(
    rows: DataFrame, series: Series, **aggregates: RunningAggregate
) -> DataFrame:
    """Add `slice_no` and one column per aggregate, computed over all strictly preceding rows in the series.

    The result is partitioned by the keys and `slice_no`, so grouping by them needs no additional shuffle.
    """
    keys, order_col = series.keys, series.order

    def accumulate(
        df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: agg.over_frame(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )

    sliced_df = rows.withColumns(
        {SLICE: series.slice_no} | {name: agg.value for name, agg in aggregates.items()}
    )
    summaries_df = sliced_df.groupBy(*keys, SLICE).agg(
        *(
            agg.over_group(name, order_col).alias(name)
            for name, agg in aggregates.items()
        )
    )
    # Seed each slice with one row aggregating all earlier slices. It sorts first because its order column is null.
    seeded_df = sliced_df.unionByName(
        accumulate(summaries_df, keys, SLICE), allowMissingColumns=True
    )
    return accumulate(seeded_df, (*keys, SLICE), order_col).where(
        F.col(order_col).isNotNull()
    )


def find_runs(
    rows: DataFrame,
    series: Series,
    same: Column,
    *,
    carry: Sequence[str] = (),
    max_step: int | None = None,
    min_length: int = 1,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that have equal `same` values and are at most `max_step` apart.

    Each run has the series keys, a one-based `run_no`, its `length`, `first` (a struct of its first row's
    order and `carry` columns), `last` (its last row's order value) and `next` (the following run's `first`).
    `measures` maps additional columns to aggregates that can be reapplied to partial results, such as `max` or `sum`.
    Runs shorter than `min_length` are dropped; interior single-row runs are filtered before the cross-slice merge.
    """
    keys, order_col = series.keys, series.order
    run_start = F.col("first")[order_col]

    def continues_run(window: Window) -> Column:
        prev_end = F.lag("last").over(window)
        within_max_step = (
            F.lit(True)
            if max_step is None
            else saturating_add(run_start, -max_step) <= prev_end
        )
        return (
            prev_end.isNotNull()
            & within_max_step
            & F.col("same").eqNullSafe(F.lag("same").over(window))
        )

    def merge_runs(
        df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(*keys, *group_cols).agg(
            F.min_by("first", run_start).alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", run_start).alias("next"),
            F.sum("length").alias("length"),
            *(
                aggregate(name).alias(name)
                for name, aggregate in (measures or {}).items()
            ),
            *extra_aggs,
        )

    # Find the partial runs within each slice, numbered by `piece_no`.
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(order_col)
    initial_run_cols = {
        "first": F.struct(order_col, *carry),
        "last": F.col(order_col),
        "length": F.lit(1),
    }
    single_row_runs_df = rows.withColumns(
        {SLICE: series.slice_no, "same": same} | initial_run_cols
    )
    numbered_df = single_row_runs_df.withColumns(
        {
            "opens": (~continues_run(slice_window)).cast("int"),
            "next": F.lead("first").over(slice_window),
        }
    ).withColumns(
        {
            "piece_no": F.sum("opens").over(slice_window),
            "closes": F.lead("opens", 1, 0).over(slice_window),
        }
    )
    if min_length > 1:
        numbered_df = numbered_df.where(
            "not (opens = 1 and closes = 1 and piece_no > 1)"
        )
    partial_runs_df = merge_runs(
        numbered_df, (SLICE, "piece_no"), F.any_value("same").alias("same")
    )

    # Only a slice's first and last partial runs can merge across slices. They share one window partition per series
    # (null `lane`); interior runs stay in a partition per slice and are not merged.
    is_first = F.col("piece_no") == 1
    is_boundary = is_first | F.col("next").isNull()
    merge_window = Window.partitionBy(*keys, "lane").orderBy("last")
    run_no_increment = F.when(
        is_first, (~continues_run(merge_window)).cast("int")
    ).otherwise(F.col("piece_no") - 1)
    linked_df = (
        partial_runs_df.withColumns(
            {
                "lane": F.when(~is_boundary, F.col(SLICE)),
                "same": F.when(is_boundary, F.col("same")),
            }
        )
        .withColumns(
            {
                "step": run_no_increment,
                "next": F.coalesce("next", F.lead("first").over(merge_window)),
            }
        )
        .withColumn("count", F.sum("step").over(merge_window))
    )
    merged_df = merge_runs(
        linked_df,
        ("lane", "count"),
        F.max(SLICE).alias(SLICE),
        F.max_by("piece_no", run_start).alias("piece_no"),
    )

    # For boundary runs (null `lane`), `count` is the run number; interior runs are offset from the preceding boundary run.
    runs_before_slice = F.max(
        F.when(F.col("lane").isNull(), F.col("count") - F.col("piece_no"))
    )
    run_no = runs_before_slice.over(Window.partitionBy(*keys, SLICE)) + F.col(
        "piece_no"
    )
    runs_df = merged_df.select(
        *keys,
        run_no.alias("run_no"),
        "length",
        "first",
        "last",
        "next",
        *(measures or ()),
    )
    return runs_df.where(F.col("length") >= min_length)
