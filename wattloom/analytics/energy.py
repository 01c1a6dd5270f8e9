"""Daily, monthly and yearly energy aggregates, and reconciliation between tiers.

Windows partitioned by device alone run on one row per day, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import DAILY_PRODUCTION, POWER, PRODUCTION, TOTAL_COLUMNS
from wattloom.functions.epochs import (
    DAY,
    HOUR,
    day_start_epoch,
    floor_to,
    epoch_day_to_date,
    to_utc_date,
)
from wattloom.functions.labels import format_label, period_start
from wattloom.functions.numbers import finite_or_null, is_finite, safe_divide
from wattloom.functions.readings import (
    latest_non_null,
    reading_time,
    device_type_or_unknown,
)
from wattloom.operators.frames import stack
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed
from wattloom.operators.series import (
    SLICE,
    Series,
    device_series,
    running_last,
    quantile_slices,
    running_sum,
    with_preceding_aggregates,
)
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize
from wattloom.tiers import MONTHLY, Tier

_WATT_SECONDS_PER_KWH = 3_600_000


def _get_reported_production(
    totals: DataFrame, period: Column | str = "collection_time"
) -> DataFrame:
    """Return the maximum finite production reported for each device and period."""
    finite_totals = keyed(totals).where(is_finite(PRODUCTION))
    return finite_totals.groupBy("device_sn", period).agg(
        F.max(PRODUCTION).alias("production_kwh")
    )


def get_daily_production(totals: DataFrame) -> DataFrame:
    """Return `production_kwh` per device and `production_day` (the first day of the period)."""
    return _get_reported_production(
        totals, to_utc_date(reading_time()).alias("production_day")
    )


def compute_energy_from_counters(readings: DataFrame) -> DataFrame:
    """Sum each lifetime counter's increases into daily energy. A decrease is a reset, and 0.0 means missing."""
    counters = (
        F.when(finite_or_null(name) > 0, F.col(name)).alias(name)
        for name in TOTAL_COLUMNS
    )
    previous = {f"previous_{name}": running_last(F.col(name)) for name in TOTAL_COLUMNS}
    with_previous = with_preceding_aggregates(
        keyed(readings).select(*KEY, *counters), device_series(), **previous
    )
    deltas = [F.col(name) - F.col(f"previous_{name}") for name in TOTAL_COLUMNS]
    daily = with_previous.groupBy("device_sn", SLICE).agg(
        stack(
            counter=map(F.lit, TOTAL_COLUMNS),
            readings=map(F.count, TOTAL_COLUMNS),
            energy_kwh=(F.sum(F.greatest(delta, F.lit(0.0))) for delta in deltas),
            restarts=(F.count_if(delta < 0) for delta in deltas),
        )
    )
    day = epoch_day_to_date(F.col(SLICE)).alias("reading_day")
    return daily.where(F.col("readings") > 0).select(
        "device_sn", "counter", day, "readings", "energy_kwh", "restarts"
    )


def reconcile_intraday_with_daily(
    readings: DataFrame, daily_totals: DataFrame, max_gap: int = HOUR
) -> DataFrame:
    """Compare each day's production from integrated power, the daily counter and the reported total."""
    power = finite_or_null(POWER)
    day_keys = ["device_sn", "day_start"]
    preceding = (
        Window.partitionBy(day_keys)
        .orderBy(reading_time())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seconds = reading_time() - F.last(
        F.when(power.isNotNull(), reading_time()), ignorenulls=True
    ).over(preceding)
    mean_power = (power + F.last(power, ignorenulls=True).over(preceding)) / 2
    covered_seconds = F.when(
        F.isnotnull("mean_power") & (F.col("seconds") <= max_gap), F.col("seconds")
    )
    watt_seconds = F.coalesce(F.sum(covered_seconds * F.col("mean_power")), F.lit(0.0))
    measured = (
        keyed(readings)
        .withColumn("day_start", floor_to(reading_time(), DAY))
        .withColumns({"seconds": seconds, "mean_power": mean_power})
        .groupBy(day_keys)
        .agg(
            F.coalesce(F.sum(covered_seconds), F.lit(0)).alias("covered_seconds"),
            (watt_seconds / _WATT_SECONDS_PER_KWH).alias("integrated_kwh"),
            F.max(finite_or_null(DAILY_PRODUCTION)).alias("counter_kwh"),
        )
    )
    return measured.join(
        _get_reported_production(daily_totals).toDF(*day_keys, "stated_kwh"),
        day_keys,
        "left",
    ).select(
        "device_sn",
        to_utc_date(F.col("day_start")).alias("reading_day"),
        "covered_seconds",
        "integrated_kwh",
        "counter_kwh",
        "stated_kwh",
        safe_divide(F.col("integrated_kwh"), F.col("stated_kwh")).alias("ratio"),
    )


def reconcile_with_finer_tier(
    tier: Tier, totals: DataFrame, finer_totals: DataFrame
) -> DataFrame:
    """Compare each period's reported production with the sum over its child periods in the finer tier."""
    parent_start = day_start_epoch(
        period_start(to_utc_date(reading_time()), F.lit(tier.granularity))
    )
    reported = _get_reported_production(totals).withColumnRenamed(
        "production_kwh", "stated"
    )
    children = _get_reported_production(finer_totals).withColumn(
        "collection_time", parent_start
    )
    reported_kwh = F.max("stated")
    summed_kwh = F.sum("production_kwh")
    return (
        reported.unionByName(children, allowMissingColumns=True)
        .groupBy(F.lit(tier.name).alias("tier"), *KEY)
        .agg(
            reported_kwh.alias("stated_kwh"),
            F.count("production_kwh").alias("child_count"),
            summed_kwh.alias("summed_kwh"),
            safe_divide(summed_kwh, reported_kwh).alias("ratio"),
        )
    )


def roll_up_energy_balance(devices: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Aggregate the four energy totals by device type and month, with all subtotals and a grand total.

    `self_sufficiency` is the share of consumption that was not purchased.
    """
    sums = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    month = format_label(to_utc_date(reading_time()), F.lit(MONTHLY.granularity))
    device_months = (
        keyed(daily_totals)
        .groupBy(*KEY)
        .agg(*(F.max(finite_or_null(name)).alias(name) for name in TOTAL_COLUMNS))
        .groupBy("device_sn", month.alias("month"))
        .agg(F.count("*").alias("days"), *sums)
        .join(devices, "device_sn", "left")
        .withColumn("type", device_type_or_unknown())
    )
    scope = F.get(F.lit(["type_month", "type", "month"]), F.grouping_id().cast("int"))
    measures = [
        F.count_distinct("device_sn").alias("device_count"),
        F.zeroifnull(F.sum("days")).alias("device_days"),
    ]
    subtotals = device_months.groupingSets(
        [("type", "month"), ("type",), ("month",)], "type", "month"
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    fleet_total = device_months.agg(F.lit("fleet").alias("scope"), *measures, *sums)
    return (
        subtotals.agg(scope.alias("scope"), *measures, *sums)
        .unionByName(fleet_total, allowMissingColumns=True)
        .select(
            "scope",
            F.coalesce("type", F.lit("all")).alias("device_type"),
            F.coalesce("month", F.lit("all")).alias("month_label"),
            "device_count",
            "device_days",
            *TOTAL_COLUMNS,
            (
                1
                - safe_divide(
                    F.col("total_energy_purchased"), F.col("total_consumption")
                )
            ).alias("self_sufficiency"),
        )
    )


def compute_rolling_production(daily_totals: DataFrame) -> DataFrame:
    """Return daily production with rolling means, the month-to-date total and the value 365 days earlier.

    Days without data are excluded from the means.
    """
    day = F.unix_date("production_day")
    device_window = Window.partitionBy("device_sn").orderBy(day)
    month_window = Window.partitionBy(
        "device_sn", F.trunc("production_day", "month")
    ).orderBy(day)
    return (
        get_daily_production(daily_totals)
        .withColumns(
            {
                "mean_7d": F.avg("production_kwh").over(
                    device_window.rangeBetween(-6, 0)
                ),
                "mean_30d": F.avg("production_kwh").over(
                    device_window.rangeBetween(-29, 0)
                ),
                "days_30d": F.count("*").over(device_window.rangeBetween(-29, 0)),
                "year_before_kwh": F.max("production_kwh").over(
                    device_window.rangeBetween(-365, -365)
                ),
            }
        )
        .withColumn("month_to_date", F.sum("production_kwh").over(month_window))
        .selectExpr("* except (year_before_kwh)", "year_before_kwh")
    )


def estimate_outage_losses(daily_totals: DataFrame) -> DataFrame:
    """Find each device's runs of consecutive zero-production days and estimate the energy lost.

    The daily loss is the mean production of the producing devices, scaled by the device's usual ratio to that mean.
    It is null for a device that has never produced.
    """
    day = F.col("production_day")
    kwh = F.col("production_kwh")
    daily = materialize(get_daily_production(daily_totals))
    fleet_means = materialize(
        daily.where(kwh > 0).groupBy(day).agg(F.avg(kwh).alias("fleet_kwh"))
    )
    device_window = Window.partitionBy("device_sn")

    def sum_over_producing_days(name: str) -> Column:
        return F.sum(F.when(kwh > 0, F.col(name))).over(device_window)

    return (
        lookup_join(
            daily, fleet_means, ["production_day"], "left", spread_by=["device_sn"]
        )
        .withColumn(
            "multiple",
            sum_over_producing_days("production_kwh")
            / sum_over_producing_days("fleet_kwh"),
        )
        .where(kwh == 0)
        .withColumn(
            "outage", F.unix_date(day) - F.row_number().over(device_window.orderBy(day))
        )
        .groupBy("device_sn", "outage")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("days"),
            F.sum(F.col("multiple") * F.zeroifnull("fleet_kwh")).alias("lost_kwh"),
        )
        .drop("outage")
    )


def rank_by_yield(readings: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Rank devices by daily specific yield (kWh per rated kW) and add the exact fleet median.

    Rank and median use running counts over slices of each day's distinct yields, so no task sorts the whole fleet.
    """
    rated_readings = keyed(readings).where(finite_or_null("rated_power") > 0)
    ratings = rated_readings.groupBy("device_sn").agg(
        latest_non_null(F.col("rated_power")).alias("rating")
    )
    specific_yield = F.round(F.col("production_kwh") * 1_000 / F.col("rating"), 6)
    yields = materialize(
        get_daily_production(daily_totals)
        .join(ratings, "device_sn")
        .select("device_sn", "production_day", specific_yield.alias("specific_yield"))
    ).withColumn("best_first", -F.col("specific_yield"))

    rank_keys = ["production_day", "best_first"]
    series = Series(
        ["production_day"], "best_first", quantile_slices(yields, "best_first")
    )
    ranks = materialize(
        with_preceding_aggregates(
            yields.groupBy(rank_keys).count(), series, ahead=running_sum(F.col("count"))
        ).select(
            *rank_keys, "count", (F.coalesce("ahead", F.lit(0)) + 1).alias("yield_rank")
        )
    )

    def yield_at(position: Column) -> Column:
        return -F.max(F.when(F.col("yield_rank") <= position, F.col("best_first")))

    fleet_sizes = ranks.groupBy("production_day").agg(F.sum("count").alias("fleet"))
    median = (
        yield_at(F.expr("(fleet + 1) div 2")) + yield_at(F.expr("fleet div 2 + 1"))
    ) / 2 + 0.0
    with_sizes = lookup_join(
        ranks, fleet_sizes, ["production_day"], spread_by=["best_first"]
    )
    medians = materialize(
        with_sizes.groupBy("production_day").agg(median.alias("fleet_median"))
    )
    return lookup_join(
        yields.join(ranks, rank_keys),
        medians,
        ["production_day"],
        spread_by=["device_sn"],
    ).select(
        "device_sn", "production_day", "specific_yield", "yield_rank", "fleet_median"
    )
