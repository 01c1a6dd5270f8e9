"""Forecast each device's production one day ahead."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.analytics.energy import compute_rolling_production
from wattloom.functions.numbers import is_finite, safe_divide, total
from wattloom.operators.joins import lookup_join
from wattloom.sources.files import Location
from wattloom.sources.scratch import materialize

_FEATURES = ("previous_kwh", "mean_7d", "mean_30d", "weather_kwh")

# Weights of the persistence baseline, which predicts the previous day's production.
_PERSISTENCE_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])


def build_forecast_features(daily_totals: DataFrame) -> DataFrame:
    """Build next-day features from the data up to each observed day, with the `actual_kwh` label where available.

    `weather_kwh` is what the device would have produced on the observed day had it tracked the fleet, which
    removes device-level noise and outages.
    """
    device_window = Window.partitionBy("device_sn").orderBy("production_day")
    forecast_day = F.date_add("production_day", 1)
    actual = F.when(
        F.lead("production_day").over(device_window) == forecast_day,
        F.lead("production_kwh").over(device_window),
    )
    features = materialize(
        compute_rolling_production(daily_totals).select(
            "device_sn",
            forecast_day.alias("forecast_day"),
            F.col("production_kwh").alias("previous_kwh"),
            actual.alias("actual_kwh"),
            "mean_7d",
            "mean_30d",
        )
    )
    weather = features.groupBy("forecast_day").agg(
        safe_divide(F.sum("previous_kwh"), F.sum("mean_30d")).alias("weather")
    )
    with_weather = lookup_join(
        features, weather, ["forecast_day"], spread_by=["device_sn"]
    )
    return with_weather.withColumn(
        "weather_kwh", F.col("mean_30d") * F.coalesce("weather", F.lit(1.0))
    )


@dataclass(frozen=True)
class ProductionForecaster:
    """A linear model with one set of feature weights for the whole fleet."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, samples: DataFrame) -> ProductionForecaster:
        """Fit least-squares weights in a single pass and average them with the persistence baseline.

        Each sample is normalized by its magnitude, so no large plant or spike dominates. All devices share one
        weather history, regardless of fleet size; averaging with the baseline limits overfitting to it.
        """
        scale = F.greatest(
            *(F.abs(name) for name in _FEATURES), F.abs("actual_kwh") / 2
        )
        scaled = samples.where(F.isnotnull("actual_kwh") & (scale > 0)).select(
            *((F.col(name) / scale).alias(name) for name in (*_FEATURES, "actual_kwh"))
        )
        products = (
            F.sum(F.col(row) * F.col(column))
            for row in _FEATURES
            for column in scaled.columns
        )
        sums = np.reshape(
            [value or 0.0 for value in scaled.agg(*products).first()],
            (len(_FEATURES), -1),
        )
        # A ridge penalty with the weight of one sample keeps the system solvable even without training data.
        fitted = np.linalg.solve(
            sums[:, :-1] + np.eye(len(_FEATURES)), sums[:, -1] + _PERSISTENCE_WEIGHTS
        )
        return cls(dict(zip(_FEATURES, ((fitted + _PERSISTENCE_WEIGHTS) / 2).tolist())))

    def forecast(self) -> Column:
        """Return the predicted production, which is always finite and non-negative."""
        prediction = total(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return F.greatest(F.when(is_finite(prediction), prediction), F.lit(0.0))

    def save(self, location: Location) -> None:
        location.create_text(json.dumps(self.weights))

    @classmethod
    def load(cls, location: Location) -> ProductionForecaster:
        return cls(json.loads(location.read_text()))
