"""Grid power quality per device: voltage and frequency excursions, and baseline voltage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import GRID_FREQUENCY, GRID_VOLTAGE
from wattloom.functions.epochs import HOUR
from wattloom.functions.numbers import finite_or_null
from wattloom.functions.readings import reading_time
from wattloom.operators.frames import stack, union_all
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed, latest_per_key
from wattloom.operators.series import (
    device_series,
    running_last,
    find_runs,
    with_preceding_aggregates,
)
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize

# 230 V +/- 10% and 50 Hz +/- 1%, bounds inclusive.
ALLOWED_BANDS = {GRID_VOLTAGE: (207.0, 253.0), GRID_FREQUENCY: (49.5, 50.5)}

# Keeps a value that lies exactly on the limit from being discarded by floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-10


def find_excursions(
    readings: DataFrame,
    bands: Mapping[str, tuple[float, float]] = ALLOWED_BANDS,
    max_step: int = HOUR,
) -> DataFrame:
    """Find runs of consecutive readings all above or all below a metric's band, at most `max_step` seconds apart.

    Out-of-band readings are consecutive if they share the same preceding in-band reading. Once that is
    computed, only the few out-of-band readings need further processing.
    """
    last_in_band_times = {
        f"{name}_inside_at": running_last(
            F.when(F.col(name).between(*band), reading_time())
        )
        for name, band in bands.items()
    }
    sides = (
        F.when(F.col(name) < low, "low").when(F.col(name) > high, "high")
        for name, (low, high) in bands.items()
    )
    by_metric = stack(
        metric=map(F.lit, bands),
        least=map(finite_or_null, bands),
        side=sides,
        after=map(F.col, last_in_band_times),
    )
    out_of_band = (
        with_preceding_aggregates(
            keyed(readings).select(*KEY, *bands), device_series(), **last_in_band_times
        )
        .select(*KEY, by_metric)
        .where(F.isnotnull("side") & (F.col("least") > 0))
    )
    excursions = find_runs(
        out_of_band.withColumn("greatest", F.col("least")),
        device_series("metric"),
        F.struct("side", "after"),
        carry=["side"],
        max_step=max_step,
        measures={"least": F.min, "greatest": F.max},
    )
    return excursions.selectExpr(
        "device_sn",
        "metric",
        "first.collection_time as start_time",
        "last as end_time",
        "first.side",
        "length as readings",
        "if(first.side = 'low', least, greatest) as extreme",
    )


def compute_voltage_baseline(
    readings: DataFrame, sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each device's mean grid voltage with iterative sigma clipping at `sigma` standard deviations.

    Readings are scanned once to build value counts. Each iteration aggregates those counts for the
    devices that still have outliers, so a device's values are never collected into a single task.
    """
    volts = F.col("volts")
    voltages = (
        keyed(readings)
        .select("device_sn", finite_or_null(GRID_VOLTAGE).alias("volts"))
        .where(volts > 0)
    )
    value_counts = materialize(voltages.groupBy("device_sn", "volts").count())
    bounds = value_counts.groupBy("device_sn").agg(
        F.min(volts).alias("low"),
        F.max(volts).alias("high"),
        F.avg(volts).alias("near"),
    )

    iteration_results = []
    for iteration in range(max_iterations + 1):
        with_bounds = lookup_join(
            value_counts, bounds, ["device_sn"], spread_by=["volts"]
        )
        moments = materialize(
            _compute_moments(
                with_bounds.where(volts.between(F.col("low"), F.col("high")))
            )
        )
        iteration_results.append(moments.withColumn("rounds", F.lit(iteration)))
        margin = F.col("deviation") * (sigma * _TOLERANCE_FACTOR)
        low = F.col("baseline") - margin
        high = F.col("baseline") + margin
        bounds = moments.where((F.col("low") < low) | (F.col("high") > high)).select(
            "device_sn",
            F.greatest("low", low).alias("low"),
            F.least("high", high).alias("high"),
            F.col("baseline").alias("near"),
        )
        if bounds.isEmpty():
            break
    final = latest_per_key(
        union_all(iteration_results),
        "rounds",
        ["device_sn"],
        also=[F.max("kept").alias("readings")],
    )
    return final.select(
        "device_sn", "readings", "kept", "rounds", "baseline", "deviation"
    )


def _compute_moments(value_counts: DataFrame) -> DataFrame:
    """Compute mean and standard deviation from value counts, shifted by `near` to avoid catastrophic cancellation."""
    count = F.col("count")
    offset = F.col("volts") - F.col("near")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset
    all_equal = F.min("volts") == F.max("volts")
    return value_counts.groupBy("device_sn").agg(
        F.sum(count).alias("kept"),
        F.min("volts").alias("low"),
        F.max("volts").alias("high"),
        F.when(all_equal, F.min("volts"))
        .otherwise(F.max("near") + mean_offset)
        .alias("baseline"),
        F.when(all_equal, 0.0)
        .otherwise(F.sqrt(F.greatest(variance, F.lit(0.0))))
        .alias("deviation"),
    )
