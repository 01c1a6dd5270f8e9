"""Queries over the intraday lake. Set `store` to a directory to keep output tables after the application exits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import availability, consistency, grid, inspection, power
from wattloom.operators.backfill import DEFAULT_STARTS
from wattloom.queries.sandbox import SNAPSHOT_TIME, get_artifact_location
from wattloom.sources import scratch
from wattloom.sources.layouts import DayChunks
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.tables import ChunkedTable
from wattloom.tiers import INTRADAY


def metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute missing-value counts, zero counts and summary statistics for all 45 metrics by source."""
    return inspection.profile_metrics(Snapshot(spark, folder).lake())


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each metric by device type, for alert thresholds and chart ranges."""
    return scratch.materialize(
        inspection.estimate_metric_quantiles(Snapshot(spark, folder).lake())
    )


def plan_gap_refetch(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the intraday history requests needed to fill gaps in the lake."""
    snapshot = Snapshot(spark, folder)
    start_date = DEFAULT_STARTS[INTRADAY.granularity]
    return consistency.plan_gap_requests(
        snapshot.table("devices"), snapshot.lake(), start_date, now.date()
    )


def device_latest_status(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each known device's latest reading, flagging devices that are stale, unlisted or have never reported."""
    snapshot = Snapshot(spark, folder)
    return availability.get_latest_status(
        snapshot.table("devices"), snapshot.lake(), now
    )


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than three times each device's median reporting interval."""
    return availability.find_reading_gaps(Snapshot(spark, folder).lake())


def device_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's normal, alarm and offline state intervals."""
    return availability.compute_state_intervals(Snapshot(spark, folder).lake())


def daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute normal, alarm and offline durations per device and day, and the fraction of time in normal state."""
    return availability.compute_daily_availability(Snapshot(spark, folder).lake())


def frozen_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find flatline runs, where a logger repeated the same values with new timestamps."""
    return scratch.materialize(
        availability.find_flatline_runs(Snapshot(spark, folder).lake())
    )


def approx_active_devices(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store one cardinality sketch per day and use them to estimate daily, weekly and monthly active devices."""
    sketches_df = availability.build_daily_device_sketches(
        Snapshot(spark, folder).lake()
    )
    return availability.estimate_active_devices(
        scratch.store(sketches_df, get_artifact_location(spark, store, "daily_devices"))
    )


def downsample_hourly(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store and return an hourly rollup per device, small enough to keep beyond the one-week serving retention."""
    hourly_df = power.summarize_hourly(Snapshot(spark, folder).lake())
    location = get_artifact_location(spark, store, "hourly")
    table = ChunkedTable(
        location,
        hourly_df.schema,
        DayChunks(30, "hour_start"),
        key=("device_sn", "hour_start"),
    )
    table.ensure()
    table.append(hourly_df)
    return table.read()


def resample_power(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each device's power to 15-minute intervals, interpolating gaps of up to an hour."""
    return power.resample(Snapshot(spark, folder).lake())


def fleet_power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total fleet output at 15-minute intervals."""
    return power.compute_fleet_power_curve(Snapshot(spark, folder).lake())


def thin_power_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each daily power curve to the readings needed to reconstruct it within 100 W."""
    return power.downsample(Snapshot(spark, folder).lake())


def conversion_efficiency_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute DC-to-AC efficiency by device type in buckets of 10% of rated load."""
    return power.compute_efficiency_curve(Snapshot(spark, folder).lake())


def pv_string_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each PV string's daily mean power with its device's best string to detect shading and failures."""
    return power.compute_pv_string_balance(Snapshot(spark, folder).lake())


def grid_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals where grid voltage or frequency was outside its allowed range."""
    return grid.find_excursions(Snapshot(spark, folder).lake())


def clipped_voltage_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's baseline grid voltage after removing outliers by sigma clipping."""
    return grid.compute_voltage_baseline(Snapshot(spark, folder).lake())
