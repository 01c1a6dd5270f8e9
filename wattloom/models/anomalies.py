"""Score readings by their Mahalanobis distance from the mean for their device type."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import GRID_FREQUENCY, GRID_VOLTAGE, POWER
from wattloom.functions.columns import all_of
from wattloom.functions.numbers import finite_or_null, is_finite, total
from wattloom.functions.readings import dc_input, device_type_or_unknown
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed
from wattloom.schemas import KEY

_FEATURES = ("load", "input_load", "voltage", "frequency")
_LOWER_TRIANGLE = [
    (row, column)
    for index, row in enumerate(_FEATURES)
    for column in _FEATURES[: index + 1]
]

_MIN_READINGS = 30
_MIN_DETERMINANT = 1e-9


def electrical_features(readings: DataFrame) -> DataFrame:
    rated_power = finite_or_null("rated_power")
    is_complete = (rated_power > 0) & all_of(
        map(is_finite, ("dc_power_pv1", POWER, GRID_VOLTAGE, GRID_FREQUENCY))
    )
    values = (
        F.col(POWER) / rated_power,
        dc_input() / rated_power,
        F.col(GRID_VOLTAGE),
        F.col(GRID_FREQUENCY),
    )
    features = (value.alias(name) for name, value in zip(_FEATURES, values))
    return (
        keyed(readings)
        .where(is_complete)
        .select(*KEY, device_type_or_unknown(), *features)
    )


def fit_covariance(features: DataFrame) -> DataFrame:
    """Return one row per device type with the feature means and population covariances."""
    return features.groupBy("device_type").agg(
        F.count("*").alias("readings"),
        all_of(F.min(name) < F.max(name) for name in _FEATURES).alias("all_vary"),
        *(F.avg(name).alias(f"mean_{name}") for name in _FEATURES),
        *(
            F.covar_pop(row, column).alias(f"cov_{row}_{column}")
            for row, column in _LOWER_TRIANGLE
        ),
    )


def _preceding_features(feature: str) -> tuple[str, ...]:
    return _FEATURES[: _FEATURES.index(feature)]


def _with_cholesky_factor(stats: DataFrame) -> DataFrame:
    """Add each covariance matrix's lower Cholesky factor and a `usable` flag for whether it is reliably invertible."""
    for row, column in _LOWER_TRIANGLE:
        products = [
            F.col(f"root_{row}_{other}") * F.col(f"root_{column}_{other}")
            for other in _preceding_features(column)
        ]
        residual = F.col(f"cov_{row}_{column}") - total([F.lit(0.0), *products])
        entry = (
            F.sqrt(residual)
            if row == column
            else F.try_divide(residual, f"root_{column}_{column}")
        )
        stats = stats.withColumn(f"root_{row}_{column}", entry)
    residual_variance_ratios = (
        F.try_divide(F.col(f"root_{name}_{name}") ** 2, f"cov_{name}_{name}")
        for name in _FEATURES
    )
    correlation_determinant = reduce(mul, residual_variance_ratios)
    is_invertible = is_finite(correlation_determinant) & (
        correlation_determinant >= _MIN_DETERMINANT
    )
    return stats.withColumn(
        "usable",
        (F.col("readings") >= _MIN_READINGS) & F.col("all_vary") & is_invertible,
    )


def anomaly_scores(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Return squared Mahalanobis distances; null for device types with too few readings or degenerate covariance."""
    joined = lookup_join(
        features, _with_cholesky_factor(stats), ["device_type"], "left", spread_by=KEY
    )
    for name in _FEATURES:
        products = [
            F.col(f"root_{name}_{other}") * F.col(f"whitened_{other}")
            for other in _preceding_features(name)
        ]
        residual = F.col(name) - total([F.col(f"mean_{name}"), *products])
        joined = joined.withColumn(
            f"whitened_{name}", F.try_divide(residual, f"root_{name}_{name}")
        )
    score = total(
        F.col(f"whitened_{name}") * F.col(f"whitened_{name}") for name in _FEATURES
    )
    return joined.select(
        *KEY, "device_type", F.when(F.col("usable"), score).alias("score")
    )
