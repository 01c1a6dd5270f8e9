"""Estimate each device's long-term yield degradation from year-over-year comparisons.

Each month is compared with the same month of every earlier year to remove seasonality. The median of a device's
changes is robust to transient soiling and outages, leaving only ageing and weather effects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.analytics.energy import get_daily_production
from wattloom.functions.numbers import finite_or_null, approx_median
from wattloom.operators.joins import lookup_join
from wattloom.sources.scratch import materialize

# Multipliers for the half-width of a 95% confidence interval. The first applies to a standard error, the second
# to IQR / sqrt(n) for a median.
_Z_95 = 1.96
_MEDIAN_CI_FACTOR = 1.57


def degradation(
    monthly_totals: DataFrame,
    min_months: int = 6,
    min_peers: int = 3,
    min_weather_stddev: float = 0.03,
) -> DataFrame:
    """Estimate each device's annual degradation rate and its 95% confidence interval from production alone.

    Subtracting the fleet's median change for each month pair gives the precise `loss_against_fleet`. Adding the
    fleet's long-term trend gives `annual_loss`. A few sunny years are indistinguishable from that trend, so the
    interval includes its error, based on the fleet's interannual variability with a floor of `min_weather_stddev`.

    A device needs `min_months` compared months, each with at least `min_peers` reporting devices. Otherwise its
    estimates are null and `reason` is too_few_months or too_few_peers.
    """
    pair_keys = ["month", "years_apart"]
    month = F.col("month")
    device_window = Window.partitionBy("device_sn")
    # A device's first and last month are usually incomplete.
    is_full_month = (month > F.min(month).over(device_window)) & (
        month < F.max(month).over(device_window)
    )
    monthly = get_daily_production(monthly_totals).withColumnRenamed(
        "production_day", "month"
    )
    changes = materialize(
        _yearly_changes(
            monthly.withColumn("level", F.when(is_full_month, F.log("production_kwh")))
        )
    )
    fleet_changes = materialize(
        changes.groupBy(pair_keys)
        .agg(
            approx_median(F.col("change")).alias("fleet_change"),
            F.count("change").alias("peers"),
        )
        .where(F.col("peers") >= max(min_peers, 1))
    )
    trend, trend_margin = _fleet_trend(fleet_changes, min_weather_stddev)
    joined = lookup_join(
        changes, fleet_changes, pair_keys, "left", spread_by=["device_sn"]
    )
    estimates = _median_changes(
        joined, F.col("change") - F.col("fleet_change"), min_months
    )
    return estimates.select(
        "device_sn",
        "months",
        "compared_months",
        *_annual_loss(F.col("median") + trend, F.hypot("margin", F.lit(trend_margin))),
        _loss(F.col("median")).alias("loss_against_fleet"),
        "reason",
    )


def estimate_irradiation_adjusted_degradation(
    daily_totals: DataFrame,
    sites: DataFrame,
    irradiation: DataFrame,
    min_months: int = 6,
    min_days: int = 10,
) -> DataFrame:
    """Estimate annual degradation normalized by site irradiation, so that weather is not mistaken for ageing.

    Monthly yield is the upper quartile of daily energy divided by irradiation, which represents clean, working panels.
    A month needs `min_days` valid days. A device needs `min_months` compared months; otherwise its estimates are null
    and `reason` is too_few_months, or no_irradiation if none of its days has a measurement.
    """
    valid_irradiation = irradiation.where(
        finite_or_null("irradiation") > 0
    ).withColumnRenamed("weather_day", "production_day")
    with_site = get_daily_production(daily_totals).join(sites, "device_sn", "left")
    daily = with_site.join(valid_irradiation, ["site_id", "production_day"], "left")
    log_yield = F.log(F.col("production_kwh") / F.col("irradiation"))
    monthly = daily.groupBy(
        "device_sn", F.trunc("production_day", "month").alias("month")
    ).agg(
        F.when(F.count(log_yield) >= min_days, F.percentile(log_yield, 0.75)).alias(
            "level"
        ),
        F.count("irradiation").alias("measured_days"),
    )
    is_measured = (F.max("measured_days") > 0).alias("is_measured")
    return _median_changes(
        _yearly_changes(monthly), F.col("change"), min_months, is_measured
    ).select(
        "device_sn",
        "months",
        "compared_months",
        *_annual_loss(F.col("median"), F.col("margin")),
        F.when(F.col("is_measured"), F.col("reason"))
        .otherwise("no_irradiation")
        .alias("reason"),
    )


def _yearly_changes(monthly: DataFrame) -> DataFrame:
    """Return `years_apart` and the annualized `change` in `level` per month and earlier year; null if none exists."""
    year, level = F.year("month"), F.col("level")
    month_window = Window.partitionBy("device_sn", F.month("month")).orderBy(year)
    known_levels = F.collect_list(
        F.when(level.isNotNull(), F.struct(year.alias("year"), level))
    )
    with_history = monthly.withColumn(
        "earlier",
        known_levels.over(month_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    years_apart = year - F.col("earlier.year")
    return (
        with_history.withColumn("earlier", F.explode_outer("earlier"))
        .withColumns(
            {
                "years_apart": years_apart,
                "change": (level - F.col("earlier.level")) / years_apart,
            }
        )
        .drop("earlier", "level")
    )


def _fleet_trend(fleet_changes: DataFrame, min_stddev: float) -> tuple[float, float]:
    """Return the fleet's annual log change and its 95% margin of error, assuming independent weather each year."""
    # With these weights the mean change equals the least-squares slope through all the years.
    weight = F.col("years_apart") ** 2
    trend, span = fleet_changes.agg(
        F.sum(F.col("fleet_change") * weight) / F.sum(weight), F.max("years_apart")
    ).first()
    if trend is None:
        return 0.0, 0.0
    yoy_changes = (
        fleet_changes.where("years_apart = 1")
        .groupBy(F.year("month"))
        .agg(F.avg("fleet_change").alias("step"))
    )
    count, stddev = yoy_changes.agg(F.count("*"), F.stddev("step")).first()
    observed_margin = (
        _t_critical_value(count - 1) * stddev / math.sqrt(2) if count > 1 else 0.0
    )
    num_years = span + 1
    return trend, max(observed_margin, _Z_95 * min_stddev) * math.sqrt(
        12 / (num_years * (num_years**2 - 1))
    )


def _t_critical_value(dof: int) -> float:
    """Approximate the two-sided 95% t critical value for `dof` degrees of freedom (Cornish-Fisher expansion)."""
    return _Z_95 + 2.37 / dof + 2.82 / dof**2 + 2.56 / dof**3


def _median_changes(
    changes: DataFrame, change: Column, min_months: int, *extra_aggs: Column
) -> DataFrame:
    """Return each device's `median` of `change` and its `margin` of error, or the `reason` they are null."""

    def count_months_with(value: Column) -> Column:
        return F.size(F.collect_set(F.when(value.isNotNull(), F.col("month")))).cast(
            "bigint"
        )

    compared_months = count_months_with(change)
    quartiles = F.when(
        compared_months >= min_months, F.percentile(change, [0.25, 0.5, 0.75])
    )
    reason = F.when(count_months_with(F.col("change")) < min_months, "too_few_months")
    return changes.groupBy("device_sn").agg(
        count_months_with(F.col("month")).alias("months"),
        compared_months.alias("compared_months"),
        quartiles[1].alias("median"),
        F.try_divide(
            _MEDIAN_CI_FACTOR * (quartiles[2] - quartiles[0]), F.sqrt(compared_months)
        ).alias("margin"),
        reason.when(compared_months < min_months, "too_few_peers").alias("reason"),
        *extra_aggs,
    )


def _annual_loss(log_change: Column, margin: Column) -> list[Column]:
    return [
        _loss(log_change).alias("annual_loss"),
        _loss(log_change + margin).alias("annual_loss_low"),
        _loss(log_change - margin).alias("annual_loss_high"),
    ]


def _loss(log_change: Column) -> Column:
    return 1 - F.exp(log_change)
