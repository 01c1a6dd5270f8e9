"""Device availability, reporting status and operating state analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import ALARM, METRIC_COLUMNS, NORMAL, OFFLINE, POWER
from wattloom.functions.columns import fingerprint
from wattloom.functions.epochs import (
    DAY,
    HOUR,
    to_epoch_day,
    to_epoch_seconds,
    epoch_day_to_date,
    saturating_add,
)
from wattloom.functions.numbers import is_finite
from wattloom.functions.readings import latest_non_null, reading_day, reading_time
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed
from wattloom.operators.series import (
    device_series,
    running_last,
    find_runs,
    with_preceding_aggregates,
)
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers: at most 16 KB per day, with a standard error below 1%.
_SKETCH_BITS = 14
_ACTIVE_WINDOW_DAYS = (1, 7, 30)


def get_latest_status(
    devices: DataFrame,
    readings: DataFrame,
    now: datetime,
    silent_after_seconds: int = DAY,
) -> DataFrame:
    """Return each device's latest reading as of `now` and its status: reporting, silent or never.

    Includes listed devices with no readings and unlisted devices that have reported.
    """
    now_epoch = to_epoch_seconds(now)
    latest_df = (
        keyed(readings)
        .where(reading_time() <= now_epoch)
        .groupBy("device_sn")
        .agg(
            F.max(reading_time()).alias("last_time"),
            F.max_by("source", reading_time()).alias("source"),
            F.max_by(POWER, reading_time()).alias(POWER),
            latest_non_null(F.col("device_state")).alias("last_known_state"),
        )
    )
    is_silent = F.col("last_time") < now_epoch - silent_after_seconds
    status = (
        F.when(F.isnull("last_time"), "never")
        .when(is_silent, "silent")
        .otherwise("reporting")
    )
    return latest_df.join(
        devices.select("device_sn", F.lit(True).alias("listed")), "device_sn", "full"
    ).select(
        "device_sn",
        F.isnotnull("listed").alias("is_listed"),
        status.alias("status"),
        *latest_df.columns[1:],
    )


def find_reading_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Return intervals between a device's readings that exceed `factor` times its exact lower median interval.

    The median is computed from a histogram of interval lengths. A span of n seconds has at most sqrt(2n) distinct
    lengths. An interval that overflows 64 bits has null `gap_seconds` and is treated as the longest.
    """
    lagged_df = with_preceding_aggregates(
        keyed(readings).select(*KEY),
        device_series(),
        gap_start=running_last(reading_time()),
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    intervals_df = materialize(
        lagged_df.where(start.isNotNull()).select(
            "device_sn", start, reading_time().alias("gap_end")
        )
    ).withColumn("gap_seconds", F.try_subtract(end, start))
    device_window = Window.partitionBy("device_sn")
    cumulative_window = device_window.orderBy(F.asc_nulls_last("gap_seconds"))
    is_at_or_above_median = 2 * F.sum("count").over(cumulative_window) >= F.sum(
        "count"
    ).over(device_window)
    median_df = (
        intervals_df.groupBy("device_sn", "gap_seconds")
        .count()
        .withColumn("reaches_middle", is_at_or_above_median)
        .where("reaches_middle")
        .groupBy("device_sn")
        .agg(F.min("gap_seconds").alias("usual_seconds"))
    )
    joined_df = lookup_join(
        intervals_df, materialize(median_df), ["device_sn"], spread_by=["gap_end"]
    )
    threshold = F.try_multiply("usual_seconds", F.lit(factor))
    is_gap = F.coalesce(F.col("gap_seconds") > threshold, threshold.isNotNull())
    return joined_df.where(is_gap).withColumn(
        "same_day", to_epoch_day(start) == to_epoch_day(end)
    )


def compute_state_intervals(readings: DataFrame) -> DataFrame:
    """Group each device's consecutive readings with the same state into intervals.

    Each interval ends where the next begins. Readings with a null state are ignored.
    """
    states_df = keyed(readings).where(F.isnotnull("device_state"))
    return find_runs(
        states_df, device_series(), F.col("device_state"), carry=["device_state"]
    ).selectExpr(
        "device_sn",
        "first.collection_time as start_time",
        "first.device_state",
        "last as last_time",
        "length as readings",
        "next.collection_time as end_time",
        "next.device_state as next_state",
        "try_subtract(next.collection_time, first.collection_time) as duration_seconds",
    )


def compute_daily_availability(readings: DataFrame, max_hold: int = HOUR) -> DataFrame:
    """Compute the seconds in each state per device and day, and the fraction of observed time in the normal state.

    A state is forward-filled until the next reading with a non-null state, for at most `max_hold` seconds, so
    overnight and other reporting gaps are not counted beyond that limit. Intervals are split at midnight.
    """
    states_df = (
        keyed(readings).where(F.isnotnull("device_state")).select(*KEY, "device_state")
    )
    intervals_df = with_preceding_aggregates(
        states_df,
        device_series(),
        since=running_last(reading_time()),
        state=running_last(F.col("device_state")),
    )
    start, day = F.col("since"), F.col("day_no")
    end_inclusive = F.least(reading_time() - 1, saturating_add(start, max_hold - 1))

    def to_second_of_day(epoch_seconds: Column, default: int) -> Column:
        return F.when(
            to_epoch_day(epoch_seconds) == day, F.pmod(epoch_seconds, F.lit(DAY))
        ).otherwise(default)

    seconds = to_second_of_day(end_inclusive, DAY - 1) - to_second_of_day(start, 0) + 1

    def sum_state_seconds(state: int) -> Column:
        return F.sum(F.when(F.col("state") == state, seconds).otherwise(0))

    return (
        intervals_df.where(start.isNotNull())
        .withColumn(
            "day_no",
            F.explode(F.sequence(to_epoch_day(start), to_epoch_day(end_inclusive))),
        )
        .groupBy("device_sn", epoch_day_to_date(day).alias("reading_day"))
        .agg(
            F.sum(seconds).alias("observed_seconds"),
            sum_state_seconds(NORMAL).alias("normal_seconds"),
            sum_state_seconds(ALARM).alias("alarm_seconds"),
            sum_state_seconds(OFFLINE).alias("offline_seconds"),
            (sum_state_seconds(NORMAL) / F.sum(seconds)).alias("availability"),
        )
    )


def find_flatline_runs(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find runs of readings with identical metrics and positive power, which indicate a stuck logger."""
    power = F.col("first")[POWER]
    runs_df = find_runs(
        keyed(readings),
        device_series(),
        fingerprint(METRIC_COLUMNS),
        carry=[POWER],
        min_length=min_readings,
    )
    return runs_df.where(is_finite(power) & (power > 0)).selectExpr(
        "device_sn",
        "first.collection_time as start_time",
        "last as end_time",
        "length as readings",
        f"first.{POWER} as frozen_power",
    )


def build_daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HyperLogLog sketch of device serials for each day.

    Serials are hashed first so that empty strings are also counted.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("device_sn"), _SKETCH_BITS)
    return (
        keyed(readings)
        .groupBy(reading_day())
        .agg(F.count("*").alias("readings"), sketch.alias("serials"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices over trailing 1-, 7- and 30-day windows using only the daily sketches."""
    age_days = F.col("age")
    exploded_df = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(_ACTIVE_WINDOW_DAYS) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("serials")))
        ).alias(f"devices_{days}d")
        for days in _ACTIVE_WINDOW_DAYS
    )
    return (
        exploded_df.groupBy(F.date_add("reading_day", age_days).alias("reading_day"))
        .agg(
            F.max(F.when(age_days == 0, F.col("readings"))).alias("readings"),
            *estimates,
        )
        .where(F.isnotnull("readings"))
    )
