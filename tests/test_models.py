"""Validate models against NumPy references, holdout data and synthetic ground truth."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import MIDNIGHT, reading, sorted_tuples
from wattloom import schemas
from wattloom.analytics.grid import compute_voltage_baseline
from wattloom.catalog import DC_POWER_COLUMNS, METRIC_GROUPS, POWER, PRODUCTION
from wattloom.functions.epochs import DAY, HOUR, to_epoch_seconds
from wattloom.models import (
    alarms,
    anomalies,
    conversion,
    degradation,
    factors,
    forecast,
    profiles,
)
from wattloom.queries import learning
from wattloom.sources.snapshot import Snapshot
from wattloom.tiers import DAILY

KEY = list(schemas.KEY)
CUTOFF = to_epoch_seconds(learning.READINGS_HOLDOUT_START)


def _to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _read_lake_readings(folder: str) -> pd.DataFrame:
    """Load readings with non-null keys, replace infinities with NaN and add total DC power as `supplied`."""
    lake = (
        pd.read_parquet(f"{folder}/lake_readings.parquet")
        .dropna(subset=KEY)
        .replace([np.inf, -np.inf], np.nan)
    )
    return lake.assign(supplied=lake[list(DC_POWER_COLUMNS)].sum(axis=1))


def _make_totals_df(spark, totals) -> DataFrame:
    rows = (
        {"device_sn": serial, "collection_time": time, PRODUCTION: float(kwh)}
        for serial, time, kwh in totals
    )
    return make.dataframe(spark, rows, schemas.PERIOD_TOTAL)


def _assert_marginals_match(result: pd.DataFrame) -> None:
    for dimension in ("device_sn", "production_day"):
        sums = result.groupby(dimension)[["production_kwh", "expected_kwh"]].sum()
        np.testing.assert_allclose(sums.expected_kwh, sums.production_kwh, rtol=1e-6)


def test_expected_production_matches_dense_iterative_proportional_fit(spark, folder):
    result = _to_pandas(learning.device_and_day_factors(spark, folder))
    _assert_marginals_match(result)
    actual, expected = (
        result.pivot(index="device_sn", columns="production_day", values=name)
        .fillna(0)
        .to_numpy()
        for name in ("production_kwh", "expected_kwh")
    )
    fitted = (actual > 0) * 1.0
    for axis in (0, 1) * 500:
        fitted *= actual.sum(axis, keepdims=True) / fitted.sum(axis, keepdims=True)
    np.testing.assert_allclose(expected, fitted, rtol=1e-5)


def test_factors_converge_with_minimal_device_overlap(spark):
    rng = np.random.default_rng(2)
    totals = [
        (f"D{n}", (4 * n + day) * DAY, rng.uniform(1, 9) * (1 + n % 7))
        for n in range(30)
        for day in range(5)
    ]
    result = _to_pandas(
        factors.expected_production(
            _make_totals_df(spark, [*totals, ("alone", 900 * DAY, 3)])
        )
    )
    assert len(result) == 151
    _assert_marginals_match(result)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, folder):
    lake = _read_lake_readings(folder).fillna({"device_type": "unknown"})
    lake = lake[lake.rated_power > 0].dropna(
        subset=["dc_power_pv1", POWER, "ac_voltage_rua", "ac_output_frequency_r"]
    )
    result = _to_pandas(learning.score_reading_anomalies(spark, folder))
    assert len(result) == len(lake)
    for _, group in lake.merge(result, "left", [*KEY, "device_type"]).groupby(
        "device_type"
    ):
        load_ratios = group[[POWER, "supplied"]].div(group.rated_power, axis=0)
        centred = np.column_stack(
            [load_ratios, group.ac_voltage_rua, group.ac_output_frequency_r]
        )
        centred -= centred.mean(axis=0)
        expected = (
            centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred
        ).sum(axis=1)
        if len(group) < 30:
            assert group.score.isna().all()
        else:
            np.testing.assert_allclose(group.score, expected, rtol=1e-7)


def test_anomaly_score_is_null_for_small_samples_or_singular_covariance(spark):
    rng = np.random.default_rng(1)

    def make_reading(device_type: str, time: int) -> dict:
        dc_power, power, voltage, frequency = rng.uniform(1, 100, 4).tolist()
        return reading(
            device_type,
            time,
            dc_power * 0.9 if device_type == "collinear" else power,
            device_type=device_type,
            rated_power=100.0,
            dc_power_pv1=dc_power,
            ac_voltage_rua=230.1 if device_type == "constant" else voltage,
            ac_output_frequency_r=frequency,
        )

    sizes = {"few": 29, "enough": 30, "constant": 40, "collinear": 40}
    rows = (
        make_reading(device_type, time)
        for device_type, size in sizes.items()
        for time in range(size)
    )
    features = anomalies.electrical_features(make.readings(spark, *rows))
    scores = anomalies.anomaly_scores(features, anomalies.fit_covariance(features))
    mean_scores = dict(sorted_tuples(scores.groupBy("device_type").avg("score")))
    assert mean_scores == {
        "few": None,
        "enough": pytest.approx(4),
        "constant": None,
        "collinear": None,
    }


def _min_squared_distances(vectors: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    min_inertia = math.inf
    for _ in range(60):
        centroids = rng.choice(vectors, 3, replace=False)
        for _ in range(40):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(vectors)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        min_inertia = min(min_inertia, squared_distances.min(axis=1).sum())
    return min_inertia


def test_profile_clusters_converge_to_near_optimal_solution(spark, folder):
    lake = _read_lake_readings(folder)
    lake = lake[lake[POWER].between(0, lake.rated_power)]
    times = pd.to_datetime(lake.collection_time, unit="s").dt
    hourly = lake.pivot_table(
        POWER, ["device_sn", times.date.rename("reading_day")], times.hour
    )[list(range(7, 17))]
    vectors = hourly.div(hourly.sum(axis=1), axis=0).dropna()

    result = _to_pandas(learning.cluster_daily_profiles(spark, folder)).set_index(
        ["device_sn", "reading_day"]
    )
    assert len(result) == len(vectors) and set(result.cluster_no) == {0, 1, 2}
    result = result.loc[vectors.index]
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None]
        - vectors.groupby(result.cluster_no).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(result)), result.cluster_no],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    assert (result.distance**2).sum() <= 1.25 * _min_squared_distances(
        vectors.to_numpy()
    ) + 1e-12


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, distinct):
    rows = (
        reading(
            f"{exponent}-{replica}",
            MIDNIGHT + hour * HOUR,
            float(hour**exponent),
            rated_power=99.0,
        )
        for exponent in range(distinct)
        for replica in range(3)
        for hour in profiles.DAYLIGHT_HOURS
    )
    clustered_df = profiles.assign_clusters(
        profiles.daily_profiles(make.readings(spark, *rows))
    )
    assert sorted_tuples(clustered_df.groupBy("cluster_no").count()) == [
        (cluster, 3) for cluster in range(distinct)
    ]


def test_forecast_outperforms_persistence_baseline(spark, snapshots):
    result = _to_pandas(learning.forecast_daily_production(spark, snapshots["fleet"]))
    september = result[result.forecast_day < date(2026, 10, 1)].dropna()
    errors = (
        september[["forecast_kwh", "previous_kwh"]]
        .sub(september.actual_kwh, axis=0)
        .abs()
        .sum()
    )
    assert len(september) >= 300 and errors.forecast_kwh < errors.previous_kwh


def test_forecast_is_finite_non_negative_and_free_of_lookahead_leakage(
    spark, root, snapshots
):
    totals_df = Snapshot(spark, snapshots["awkward"]).lake(DAILY)
    day = date(2026, 9, 20)
    forecast.ProductionForecaster.fit(forecast.build_forecast_features(totals_df)).save(
        root / "model"
    )
    model = forecast.ProductionForecaster.load(root / "model")

    def predict(history_df: DataFrame) -> dict[str, float]:
        features_df = forecast.build_forecast_features(history_df).where(
            F.col("forecast_day") == day
        )
        return dict(features_df.select("device_sn", model.forecast()).collect())

    forecasts = predict(totals_df)
    assert forecasts and all(0 <= kwh < math.inf for kwh in forecasts.values())
    assert predict(
        totals_df.where(F.col("collection_time") < to_epoch_seconds(day))
    ) == pytest.approx(forecasts)


def test_alarm_model_detects_alarms_in_holdout_set(spark, snapshots):
    lake = _read_lake_readings(snapshots["fleet"])
    result = _to_pandas(learning.infer_alarm_state(spark, snapshots["fleet"]))
    assert result.alarm_probability.between(0, 1).all()
    assert result.role.value_counts().to_dict() == {
        "unlabelled": lake.device_state.isna().sum(),
        "test": (
            lake.device_state.isin([1, 2]) & (lake.collection_time >= CUTOFF)
        ).sum(),
    }
    holdout = result[result.role == "test"]
    alarm_ranks = holdout.alarm_probability.rank()[holdout.device_state == 2]
    roc_auc = (alarm_ranks.mean() - (len(alarm_ranks) + 1) / 2) / (
        len(holdout) - len(alarm_ranks)
    )
    assert roc_auc >= 0.85


@pytest.mark.parametrize("states", [[], [1], [1, 2, 2]])
def test_alarm_model_with_few_labels_round_trips_and_handles_missing_features(
    spark, root, states
):
    labelled_df = make.readings(
        spark, *(reading("A", 1, device_state=state) for state in states)
    )
    alarms.fit_alarm_model(labelled_df).save(f"{root}/model")
    test_df = make.readings(
        spark, reading("A", 1, None), reading("A", 2, math.nan, ac_voltage_rua=math.inf)
    )
    scored_df = alarms.with_alarm_probability(
        test_df, PipelineModel.load(f"{root}/model")
    )
    assert all(0 <= row.alarm_probability <= 1 for row in scored_df.collect())


def test_imputed_power_outperforms_constant_efficiency_baseline(spark, snapshots):
    lake = _read_lake_readings(snapshots["fleet"]).dropna(subset="dc_power_pv1")
    valid = lake[lake[POWER].between(0, lake.rated_power)]
    training = valid[valid.collection_time < CUTOFF]
    holdout = valid[valid.collection_time >= CUTOFF]
    result = _to_pandas(learning.impute_output_power(spark, snapshots["fleet"]))
    assert result.role.value_counts().to_dict() == {
        "test": len(holdout),
        "missing": lake[POWER].isna().sum(),
    }
    baseline = holdout.supplied * training[POWER].sum() / training.supplied.sum()
    assert (result.estimated_power - result.actual_power).abs().mean() < (
        baseline - holdout[POWER]
    ).abs().mean()


def test_imputed_power_is_finite_and_non_negative_without_target_metric_group(
    spark, root, snapshots
):
    conversion.PowerImputer(
        {"phase_sum": 1.0, "volt_amperes": 0.99, "dc_input": 0.9}
    ).save(root / "model")
    estimate = conversion.PowerImputer.load(root / "model").estimate().alias("watts")
    lake = Snapshot(spark, snapshots["awkward"]).lake()
    estimates = sorted_tuples(
        lake.drop(*(metric.column for metric in METRIC_GROUPS[7])).select(estimate)
    )
    assert all(0 <= watts < math.inf for (watts,) in estimates)


def test_degradation_recovers_true_losses_despite_seasonality_weather_soiling_and_outages(
    spark,
):
    rng = np.random.default_rng(4)
    true_losses = {f"healthy {i}": 0.005 for i in range(8)} | {
        "worn": 0.02,
        "failing": 0.05,
    }
    totals = [("new", MIDNIGHT, 1.0)]
    for month in range(96):
        weather_factor = (2 + math.sin(month * math.pi / 6)) * rng.uniform(0.95, 1.05)
        for serial, loss in true_losses.items():
            derate_factor = rng.choice(
                (1.0, 0.9, 0.4, 0.0), p=(0.85, 0.1, 0.03, 0.02)
            ) * rng.uniform(0.995, 1.005)
            start = to_epoch_seconds(date(2018 + month // 12, month % 12 + 1, 1))
            totals.append(
                (
                    serial,
                    start,
                    300 * weather_factor * derate_factor * (1 - loss) ** (month / 12),
                )
            )
    result = {
        row.device_sn: row
        for row in degradation.degradation(_make_totals_df(spark, totals)).collect()
    }
    assert (result["new"].annual_loss, result.pop("new").reason) == (
        None,
        "too_few_months",
    )
    assert {serial: row.annual_loss for serial, row in result.items()} == pytest.approx(
        true_losses, abs=0.004
    )
    assert all(
        row.annual_loss_low < row.annual_loss < row.annual_loss_high
        for row in result.values()
    )


def test_degradation_intervals_cover_true_losses_despite_rising_irradiation(spark):
    irradiation_factors = [0.96, 0.99, 0.97, 1.04, 1.0, 1.05]
    true_losses = {"a": 0.004, "b": 0.008, "c": 0.02}
    totals = [
        (
            serial,
            to_epoch_seconds(date(2018 + year, month + 1, 1)),
            300 * factor * (1 - loss) ** (year + month / 12),
        )
        for serial, loss in true_losses.items()
        for year, factor in enumerate(irradiation_factors)
        for month in range(12)
    ]
    totals += [
        ("alone", to_epoch_seconds(date(year, month, 1)), 1.0)
        for year in (1990, 2005)
        for month in range(1, 13)
    ]
    result = {
        row.device_sn: row
        for row in degradation.degradation(_make_totals_df(spark, totals)).collect()
    }
    assert result.pop("alone").reason == "too_few_peers"
    assert all(
        row.annual_loss_low < true_losses[serial] < row.annual_loss_high
        for serial, row in result.items()
    )
    assert result["c"].loss_against_fleet == pytest.approx(0.012, abs=0.001)


def test_irradiation_adjustment_separates_degradation_from_irradiation_trend(spark):
    rng = np.random.default_rng(5)
    days = np.arange(4 * 365)
    irradiation = rng.uniform(2, 6, len(days)) * 1.03 ** (days / 365)
    noise = rng.choice((1.0, 0.9, 0.0, 1_000.0), len(days), p=(0.6, 0.3, 0.08, 0.02))
    totals = [
        ("lit", int(day) * DAY, kwh)
        for day, kwh in zip(days, 5 * irradiation * noise * 0.99 ** (days / 365))
    ]
    measurements = [
        (
            1,
            date(1970, 1, 1) + timedelta(int(day)),
            float(irradiation[day]) if day % 9 else -999.0,
        )
        for day in days
    ]
    result = degradation.estimate_irradiation_adjusted_degradation(
        _make_totals_df(spark, [*totals, ("unplaced", 0, 1.0)]),
        spark.createDataFrame([("lit", 1)], schemas.DEVICE_SITE),
        spark.createDataFrame(measurements, schemas.SITE_IRRADIATION),
    )
    assert sorted_tuples(result, "device_sn", "annual_loss", "reason") == [
        ("lit", pytest.approx(0.01, abs=0.0005), None),
        ("unplaced", None, "no_irradiation"),
    ]


def test_alarm_model_downsamples_training_data_and_preserves_class_ratio(
    spark, monkeypatch
):
    def count_labels(_, training_df: DataFrame) -> list[tuple]:
        return sorted_tuples(training_df.groupBy("label").count())

    monkeypatch.setattr(Pipeline, "fit", count_labels)
    labelled_df = make.readings(
        spark,
        *(
            reading("A", time, device_state=1 + (time % 5 == 0))
            for time in range(10_000)
        ),
    )
    label_counts = dict(alarms.fit_alarm_model(labelled_df, max_rows=2_000))
    assert label_counts == pytest.approx({0.0: 1_600, 1.0: 400}, rel=0.15)


def test_sigma_clipping_stops_after_ten_iterations_and_keeps_boundary_value(spark):
    voltages = {
        "endless": [230.0] * 50 + [300.0 * 10**exponent for exponent in range(12)],
        "limit": [230.1] * 9 + [240.3],
    }
    rows = (
        reading(serial, time, ac_voltage_rua=volts)
        for serial in voltages
        for time, volts in enumerate(voltages[serial])
    )
    result = sorted_tuples(
        compute_voltage_baseline(make.readings(spark, *rows)),
        "device_sn",
        "readings",
        "kept",
        "rounds",
    )
    assert result == [("endless", 62, 52, 10), ("limit", 10, 10, 0)]
