"""Exploratory queries on the lake: latest rows and metric distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import DAILY_PRODUCTION, METRIC_COLUMNS, POWER, TOTAL_COLUMNS
from wattloom.functions.columns import collection_literal
from wattloom.functions.epochs import to_epoch_seconds, format_utc_time
from wattloom.functions.numbers import finite_or_null
from wattloom.functions.readings import reading_time, device_type_or_unknown
from wattloom.operators.keyed import merge_duplicates, keyed
from wattloom.sources.tables import TierTable
from wattloom.tiers import INTRADAY, Tier

SUMMARY_METRICS = (POWER, DAILY_PRODUCTION, "total_consumption_power")

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_latest_rows(
    lake_rows: DataFrame, tier: Tier = INTRADAY, count: int = 5
) -> DataFrame:
    """Return a tier's latest `count` rows across all devices with its summary metrics, breaking ties by serial."""
    rows = keyed(lake_rows)
    if not tier.is_intraday:
        # The latest `count` keys span at most `count` periods, so only those periods need deduplicating.
        latest_periods = (
            rows.select(reading_time())
            .distinct()
            .orderBy(reading_time().desc())
            .limit(count)
        )
        rows = merge_duplicates(
            rows.join(F.broadcast(latest_periods), "collection_time", "left_semi")
        )
    metrics = SUMMARY_METRICS if tier.is_intraday else TOTAL_COLUMNS
    latest_rows = rows.orderBy(reading_time().desc(), "device_sn").limit(count)
    formatted_time = format_utc_time(reading_time()).alias("readable_time")
    return latest_rows.select(
        "device_sn",
        "device_type",
        "source",
        formatted_time,
        "collection_time",
        *metrics,
    )


def read_latest_rows(
    lake: TierTable, tier: Tier = INTRADAY, count: int = 5
) -> DataFrame:
    """Run `get_latest_rows` on a table's latest chunk, falling back to a full scan if it has too few rows."""
    latest_chunk = lake.read_between(
        to_epoch_seconds(tier.chunks.holding(lake.high_water_mark()))
    )
    latest_rows = get_latest_rows(latest_chunk, tier, count)
    return (
        latest_rows
        if latest_rows.count() == count
        else get_latest_rows(lake.read(), tier, count)
    )


def _with_metric_name(df: DataFrame) -> DataFrame:
    name = F.get(collection_literal(METRIC_COLUMNS, "array<string>"), F.col("metric"))
    return df.withColumn("metric", name)


def profile_metrics(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per metric and source. Missing values are zero in live data and null in history."""
    values = readings.select(
        "source",
        F.posexplode(F.array(*map(finite_or_null, METRIC_COLUMNS))).alias(
            "metric", "value"
        ),
    )
    profile = values.groupBy("source", "metric").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("missing_count"),
        F.count_if(F.col("value") == 0).alias("zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
    )
    return _with_metric_name(profile)


def estimate_metric_quantiles(
    readings: DataFrame, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate quantiles of each metric's finite values by device type using KLL sketches.

    The rank error is about 0.02% at the default size. All 45 sketches for a device type are
    built in a single aggregation, so only sketches are shuffled.
    """
    sketches = F.array(
        *(
            F.kll_sketch_agg_double(finite_or_null(name), sketch_size)
            for name in METRIC_COLUMNS
        )
    )
    non_empty_sketches = (
        keyed(readings)
        .groupBy(device_type_or_unknown())
        .agg(F.posexplode(sketches).alias("metric", "sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .where(F.col("value_count") > 0)
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return _with_metric_name(non_empty_sketches.withColumns(quantiles).drop("sketch"))
