"""Queries that train, save and apply models.

Rows on or after `cutoff` are held out. Set `store` to a directory to keep the model after the application exits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.catalog import POWER
from wattloom.functions.epochs import to_epoch_seconds
from wattloom.functions.numbers import is_finite
from wattloom.functions.readings import has_plausible_power, reading_time
from wattloom.models import (
    alarms,
    anomalies,
    conversion,
    degradation,
    factors,
    forecast,
    profiles,
)
from wattloom.operators.keyed import keyed
from wattloom.queries.sandbox import get_artifact_location
from wattloom.schemas import KEY
from wattloom.sources import scratch
from wattloom.sources.snapshot import Snapshot
from wattloom.tiers import DAILY, MONTHLY

READINGS_HOLDOUT_START = date(2026, 9, 30)
DAILY_HOLDOUT_START = date(2026, 9, 1)


def fit_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of AC output on DC input for each device."""
    return conversion.fit_conversion_lines(Snapshot(spark, folder).lake())


def device_and_day_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily production with the value expected from device capacity and daily weather factors."""
    return factors.expected_production(Snapshot(spark, folder).lake(DAILY))


def estimate_degradation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's annual degradation rate, controlling for weather, seasonality, soiling and outages.

    Uses monthly totals because the API provides years more history for them than for daily totals.
    """
    return degradation.degradation(Snapshot(spark, folder).lake(MONTHLY))


def degradation_in_sunlight(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate annual degradation of active and retired devices, normalized by measured site irradiation.

    Also reads the tables `archived_totals`, `device_sites` and `site_irradiation`.
    """
    snapshot = Snapshot(spark, folder)
    totals_df = snapshot.table("lake_totals").unionByName(
        snapshot.table("archived_totals")
    )
    sites_df = snapshot.table("device_sites")
    irradiation_df = snapshot.table("site_irradiation")
    return degradation.estimate_irradiation_adjusted_degradation(
        totals_df.where(F.col("tier") == DAILY.name), sites_df, irradiation_df
    )


def cluster_daily_profiles(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Group device-days into three clusters by power curve shape and add each one's distance to its centroid."""
    clustered_df = profiles.assign_clusters(
        scratch.materialize(profiles.daily_profiles(Snapshot(spark, folder).lake()))
    )
    centroids_df = scratch.store(
        profiles.cluster_means(clustered_df),
        get_artifact_location(spark, store, "profile_means"),
    )
    return profiles.with_distance(clustered_df, centroids_df)


def score_reading_anomalies(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Score each reading for multivariate anomalies in load, input, voltage and frequency within its device type."""
    features_df = anomalies.electrical_features(Snapshot(spark, folder).lake())
    covariance_df = scratch.store(
        anomalies.fit_covariance(features_df),
        get_artifact_location(spark, store, "electrical_spread"),
    )
    return anomalies.anomaly_scores(features_df, covariance_df)


def forecast_daily_production(
    spark: SparkSession,
    folder: str,
    cutoff: date = DAILY_HOLDOUT_START,
    store: str | None = None,
) -> DataFrame:
    """Train on days before `cutoff` and return one-day-ahead production forecasts for the holdout period."""
    features_df = forecast.build_forecast_features(Snapshot(spark, folder).lake(DAILY))
    is_holdout = F.col("forecast_day") >= cutoff
    model = forecast.ProductionForecaster.fit(features_df.where(~is_holdout))
    model.save(get_artifact_location(spark, store, "production_forecaster.json"))
    return features_df.where(is_holdout).select(
        "device_sn",
        "forecast_day",
        "previous_kwh",
        "actual_kwh",
        model.forecast().alias("forecast_kwh"),
    )


def infer_alarm_state(
    spark: SparkSession,
    folder: str,
    cutoff: date = READINGS_HOLDOUT_START,
    store: str | None = None,
) -> DataFrame:
    """Predict alarm probability for readings with a null device state and for the holdout test set."""
    readings_df = keyed(Snapshot(spark, folder).lake())
    is_holdout = reading_time() >= to_epoch_seconds(cutoff)
    model = alarms.fit_alarm_model(readings_df.where(~is_holdout))
    model.save(get_artifact_location(spark, store, "alarms").uri)
    role = F.when(F.isnull("device_state"), "unlabelled").when(
        alarms.has_label() & is_holdout, "test"
    )
    scored_df = alarms.with_alarm_probability(
        readings_df.where(role.isNotNull()), model
    )
    return scored_df.select(
        *KEY, role.alias("role"), "device_state", alarms.PROBABILITY
    )


def impute_output_power(
    spark: SparkSession,
    folder: str,
    cutoff: date = READINGS_HOLDOUT_START,
    store: str | None = None,
) -> DataFrame:
    """Estimate AC output for readings where it is null and for the holdout test set."""
    readings_df = keyed(Snapshot(spark, folder).lake()).where(is_finite("dc_power_pv1"))
    is_holdout = reading_time() >= to_epoch_seconds(cutoff)
    model = conversion.PowerImputer.fit(
        readings_df.where(has_plausible_power() & ~is_holdout)
    )
    model.save(get_artifact_location(spark, store, "power_imputer.json"))
    role = F.when(F.isnull(POWER), "missing").when(
        has_plausible_power() & is_holdout, "test"
    )
    return readings_df.where(role.isNotNull()).select(
        *KEY,
        role.alias("role"),
        F.col(POWER).alias("actual_power"),
        model.estimate().alias("estimated_power"),
    )
