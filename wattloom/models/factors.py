"""Decompose daily production into a device factor (capacity) and a day factor (weather)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.analytics.energy import get_daily_production
from wattloom.functions.columns import collection_literal
from wattloom.sources.scratch import materialize

_ANDERSON_HISTORY_SIZE = 40
_MAX_STEP_SIZE = 2.0


def expected_production(
    daily_totals: DataFrame, tolerance: float = 1e-7, max_iterations: int = 1_000
) -> DataFrame:
    """Return `expected_kwh` (device factor times day factor) and `performance` for each device-day with production.

    The factors are estimated by iterative proportional fitting, so expected and actual totals match for
    every device and every day. Each device's days are stored in one row, from which its factor is computed,
    so an iteration is a single scan that shuffles only partial sums per day. The driver collects one value
    per calendar day, regardless of fleet size.
    """
    day = F.unix_date("production_day").alias("day")
    production = materialize(
        get_daily_production(daily_totals).where(
            day.isNotNull() & (F.col("production_kwh") > 0)
        )
    )
    kwh_by_day = dict(sorted(production.groupBy(day).sum("production_kwh").collect()))
    calendar = production.sparkSession.tvf.posexplode(
        collection_literal(list(kwh_by_day), "array<int>")
    ).toDF("day_no", "day")
    devices = materialize(
        production.select("*", day)
        .join(F.broadcast(calendar), "day")
        .groupBy("device_sn")
        .agg(
            F.sum("production_kwh").alias("device_kwh"),
            F.collect_list(
                F.struct("day_no", "production_day", "production_kwh")
            ).alias("days"),
        )
    )
    actual = np.array(list(kwh_by_day.values()))

    def refit(log_factors: np.ndarray) -> np.ndarray:
        fitted = _with_device_factor(devices, _day_factors(log_factors))
        device_days = fitted.select(
            "device_factor", F.explode("days.day_no").alias("day_no")
        )
        capacity = [
            factor_sum
            for _, factor_sum in sorted(
                device_days.groupBy("day_no").sum("device_factor").collect()
            )
        ]
        return np.log(actual / capacity)

    day_factors = _day_factors(
        _solve_fixed_point(refit, np.sqrt(actual), tolerance, max_iterations)
    )
    expected = F.col("device_factor") * day_factors[F.col("day_no")]
    return (
        _with_device_factor(devices, day_factors)
        .select("device_sn", "device_factor", F.inline("days"))
        .select(
            "device_sn",
            "production_day",
            "production_kwh",
            expected.alias("expected_kwh"),
            (F.col("production_kwh") / expected).alias("performance"),
        )
    )


def _day_factors(log_factors: np.ndarray) -> Column:
    return collection_literal(np.exp(log_factors).tolist(), "array<double>")


def _with_device_factor(devices: DataFrame, day_factors: Column) -> DataFrame:
    exposure = F.aggregate(
        "days.day_no", F.lit(0.0), lambda acc, day_no: acc + day_factors[day_no]
    )
    return devices.withColumn("device_factor", F.col("device_kwh") / exposure)


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Find a fixed point of `update_fn` using Anderson acceleration (Walker and Ni, 2011).

    Each estimate combines recent results to minimize the residual. Plain fixed-point iteration would need
    thousands of iterations when devices overlap on only a few days.
    """
    estimate = np.zeros_like(weights)
    results = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    residuals = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(max_iterations):
        result = update_fn(estimate)
        if np.all(np.abs(result - estimate) <= tolerance):
            return result
        results.append(result)
        residuals.append((result - estimate) * weights)
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-10
        )[0]
        correction = coefficients @ np.diff(results, axis=0)
        estimate = result - correction / max(
            1.0, np.abs(correction).max() / _MAX_STEP_SIZE
        )
    raise ArithmeticError(f"the factors did not settle in {max_iterations} passes")
