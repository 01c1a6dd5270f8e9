"""Power time series analytics: downsampling, resampling, fleet aggregation and comparison with DC input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import (
    ALARM,
    DAILY_PRODUCTION,
    DC_POWER_COLUMNS,
    POWER,
    PRODUCTION,
)
from wattloom.functions.epochs import (
    HOUR,
    QUARTER_HOUR,
    to_epoch_day,
    floor_to,
    saturating_add,
    floor_div,
)
from wattloom.functions.numbers import finite_or_null, is_finite, safe_divide, total
from wattloom.functions.readings import (
    dc_input,
    has_plausible_power,
    latest_non_null,
    reading_day,
    reading_time,
    device_type_or_unknown,
)
from wattloom.operators.keyed import keyed
from wattloom.operators.series import (
    device_series,
    running_last,
    with_preceding_aggregates,
)
from wattloom.operators.thinning import breakpoint_indices
from wattloom.schemas import KEY


def _select_power_points(readings: DataFrame) -> DataFrame:
    return (
        keyed(readings)
        .where(is_finite(POWER))
        .select(*KEY, F.col(POWER).alias("power"))
    )


def _generate_grid_times(start: Column, end: Column, step: int) -> Column:
    """Generate one row per multiple of `step` between `start` and `end`, inclusive."""
    first_index = floor_div(start, step) + (start % step != 0).cast("int")
    last_index = floor_div(end, step)
    multiples = F.sequence(first_index * step, last_index * step, F.lit(step))
    return F.explode(F.when(first_index <= last_index, multiples)).alias("grid_time")


def summarize_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings per device and hour. Counters are cumulative, so take the last value rather than the sum."""
    by_hour = keyed(readings).groupBy(
        "device_sn", floor_to(reading_time(), HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("device_state") == ALARM).alias("alarm_readings"),
        F.avg(finite_or_null(POWER)).alias("mean_power"),
        F.min(finite_or_null(POWER)).alias("min_power"),
        F.max(finite_or_null(POWER)).alias("max_power"),
        F.avg(finite_or_null("total_consumption_power")).alias("mean_load"),
        latest_non_null(finite_or_null(DAILY_PRODUCTION)).alias(
            "last_daily_production"
        ),
        latest_non_null(finite_or_null(PRODUCTION)).alias("last_total_production"),
    )


def resample(
    readings: DataFrame, step: int = QUARTER_HOUR, max_gap: int = HOUR
) -> DataFrame:
    """Resample each device's power to a regular time grid, linearly interpolating gaps of up to `max_gap` seconds."""
    time, power, prev_time, prev_power = map(
        F.col, ("collection_time", "power", "time_before", "power_before")
    )
    points = _select_power_points(readings)
    pairs = with_preceding_aggregates(
        points,
        device_series(),
        time_before=running_last(time),
        power_before=running_last(power),
    )
    interval_start = F.when(
        saturating_add(time, -max_gap) <= prev_time, prev_time + 1
    ).otherwise(time)
    is_interpolated = F.col("grid_time") != time
    interpolated_power = prev_power + (power - prev_power) * (
        F.col("grid_time") - prev_time
    ) / (time - prev_time)
    return pairs.select("*", _generate_grid_times(interval_start, time, step)).select(
        "device_sn",
        "grid_time",
        F.when(is_interpolated, interpolated_power).otherwise(power).alias("power"),
        is_interpolated.alias("interpolated"),
    )


def compute_fleet_power_curve(
    readings: DataFrame, step: int = QUARTER_HOUR, max_age: int = HOUR
) -> DataFrame:
    """Sum fleet power on a regular time grid, using each device's latest reading less than `max_age` seconds old.

    Each reading is exploded to the few grid times it is valid for, which turns the as-of join into aggregations.
    """
    return (
        _select_power_points(readings)
        .select(
            "*",
            _generate_grid_times(
                reading_time(), saturating_add(reading_time(), max_age - 1), step
            ),
        )
        .groupBy("grid_time", "device_sn")
        .agg(F.max_by("power", reading_time()).alias("power"))
        .groupBy("grid_time")
        .agg(
            F.count("*").alias("device_count"),
            F.sum("power").alias("total_power"),
            F.max("power").alias("max_power"),
        )
    )


def downsample(readings: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """Downsample each device's daily power curve, keeping the linear interpolation error within `tolerance` watts."""
    # The collected list is bounded: a device has at most 86,400 readings per day.
    curves = (
        _select_power_points(readings)
        .groupBy("device_sn", to_epoch_day(reading_time()))
        .agg(
            F.sort_array(F.collect_list(F.struct(reading_time(), "power"))).alias(
                "points"
            )
        )
    )
    indices = breakpoint_indices(
        F.col("points.collection_time"), F.col("points.power"), tolerance
    )
    return curves.withColumn("kept", indices).select(
        "device_sn", F.inline(F.transform("kept", lambda index: F.col("points")[index]))
    )


def compute_efficiency_curve(readings: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute DC-to-AC efficiency by device type and load band (output as a fraction of rated power)."""
    ac_power = F.col(POWER)
    producing = keyed(readings).where(
        has_plausible_power() & (ac_power > 0) & (dc_input() > 0)
    )
    band = F.least(
        F.floor(num_bands * ac_power / F.col("rated_power")), F.lit(num_bands - 1)
    ).cast("int")
    return producing.groupBy(device_type_or_unknown(), band.alias("load_band")).agg(
        F.count("*").alias("readings"),
        F.count_distinct("device_sn").alias("device_count"),
        F.avg(ac_power).alias("mean_output"),
        (F.sum(ac_power) / F.sum(dc_input())).alias("efficiency"),
    )


def compute_pv_string_balance(readings: DataFrame) -> DataFrame:
    """Compare each connected DC input's daily mean power with that of the device's best input.

    Identifying the connected inputs requires a device's full history. Readings are therefore
    pre-aggregated by a bitmask of the inputs they report, so that a single scan is enough.
    """

    def to_bitmask(conditions: list[Column]) -> Column:
        return total(
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        )

    dc_inputs = [finite_or_null(name) for name in DC_POWER_COLUMNS]
    connected_mask = F.col("connected")
    partial_sums = (
        keyed(readings)
        .groupBy(
            "device_sn",
            reading_day(),
            to_bitmask([power.isNotNull() for power in dc_inputs]).alias("reported"),
        )
        .agg(
            F.bit_or(to_bitmask([power > 0 for power in dc_inputs])).alias("producing"),
            F.count("*").alias("readings"),
            *(
                F.sum(power).alias(name)
                for name, power in zip(DC_POWER_COLUMNS, dc_inputs)
            ),
        )
        .withColumn(
            "connected", F.bit_or("producing").over(Window.partitionBy("device_sn"))
        )
        .where(
            (F.bit_count(connected_mask) >= 2)
            & (connected_mask.bitwiseAND(F.col("reported")) == connected_mask)
        )
    )
    means = (
        F.when(connected_mask.bitwiseAND(1 << bit) > 0, F.sum(name) / F.sum("readings"))
        for bit, name in enumerate(DC_POWER_COLUMNS)
    )
    return (
        partial_sums.groupBy("device_sn", "reading_day", connected_mask)
        .agg(F.sum("readings").alias("readings"), F.array(*means).alias("means"))
        .select("*", F.posexplode("means").alias("position", "mean_power"))
        .where(F.isnotnull("mean_power"))
        .select(
            "device_sn",
            "reading_day",
            (F.col("position") + 1).alias("input_no"),
            "readings",
            "mean_power",
            safe_divide(F.col("mean_power"), F.array_max("means")).alias(
                "share_of_best"
            ),
        )
    )
