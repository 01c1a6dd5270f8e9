"""Tests that sketches and downsampling stay within their error bounds, compared with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.sql_twin import run_sql
from wattloom.catalog import METRIC_COLUMNS, POWER
from wattloom.queries import readings, readings_sql, topics, topics_sql
from wattloom.schemas import KEY


def _read_lake_readings(snapshot_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{snapshot_dir}/lake_readings.parquet").dropna(
        subset=list(KEY)
    )


def _is_quantile(
    estimate: float, sorted_values: np.ndarray, quantile: float, relative_error: float
) -> bool:
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_metric_quantiles_are_within_rank_error(spark, folder):
    metrics_pdf = (
        _read_lake_readings(folder)
        .fillna({"device_type": "unknown"})
        .melt("device_type", list(METRIC_COLUMNS), "metric")
    )
    groups = metrics_pdf[np.isfinite(metrics_pdf.value)].groupby(
        ["device_type", "metric"]
    )
    exact = {key: np.sort(group.value) for key, group in groups}
    estimates = readings.approx_metric_quantiles(spark, folder).collect()
    assert sorted((row.device_type, row.metric) for row in estimates) == sorted(exact)
    for row in estimates:
        values = exact[row.device_type, row.metric]
        assert row.value_count == len(values)
        assert all(
            _is_quantile(row[f"p{percentile:02}"], values, percentile / 100, 0.001)
            for percentile in (1, 50, 95, 99)
        )


def test_arrival_lag_has_exact_counts_and_quantiles_within_rank_error(spark, folder):
    hourly_rows = run_sql(topics_sql.SORTED_ARRIVAL_LAGS, folder).to_pylist()
    exact = {row["hour_start"]: np.array(row["lags"]) for row in hourly_rows}
    estimates = topics.approx_arrival_lag(spark, folder).collect()
    assert sorted(row.hour_start for row in estimates) == sorted(exact)
    for row in estimates:
        lags = exact[row.hour_start]
        assert (row.readings, row.early_readings, row.max_lag) == (
            len(lags),
            (lags < 0).sum(),
            lags[-1],
        )
        assert all(
            _is_quantile(row[f"p{percentile}_lag"], lags, percentile / 100, 0.005)
            for percentile in (50, 95, 99)
        )


def test_active_device_estimates_are_within_five_percent(spark, folder):
    exact = {
        row["reading_day"]: row
        for row in run_sql(readings_sql.EXACT_ACTIVE_DEVICES, folder).to_pylist()
    }
    estimates = readings.approx_active_devices(spark, folder).collect()
    assert sorted(row.reading_day for row in estimates) == sorted(exact)
    for row in estimates:
        expected = exact[row.reading_day]
        assert row.readings == expected["readings"]
        assert all(
            abs(row[column] / expected[column] - 1) <= 0.05
            for column in ("devices_1d", "devices_7d", "devices_30d")
        )


def _brute_force_downsample_count(times: np.ndarray, watts: np.ndarray) -> int:
    retained_count, start = min(len(times), 2), 0
    for end in range(2, len(times)):
        interpolated = np.interp(
            times[start:end], times[[start, end]], watts[[start, end]]
        )
        if np.abs(interpolated - watts[start:end]).max() > 100:
            retained_count = retained_count + 1
            start = end - 1
    return retained_count


def test_downsampling_preserves_endpoints_and_bounds_error_and_point_count(
    spark, folder
):
    lake_pdf = _read_lake_readings(folder)
    downsampled_pdf = readings.thin_power_series(spark, folder).toArrow().to_pandas()
    points_pdf = (
        lake_pdf[np.isfinite(lake_pdf[POWER])]
        .merge(downsampled_pdf, "left", list(KEY))
        .sort_values("collection_time")
    )
    assert (points_pdf.power == points_pdf[POWER]).sum() == len(downsampled_pdf)
    reference_count = 0
    for _, curve_pdf in points_pdf.groupby(
        ["device_sn", points_pdf.collection_time // 86_400]
    ):
        retained_pdf = curve_pdf.dropna(subset="power")
        assert curve_pdf.power.iloc[[0, -1]].notna().all()
        interpolated = np.interp(
            curve_pdf.collection_time, retained_pdf.collection_time, retained_pdf.power
        )
        assert np.abs(interpolated - curve_pdf[POWER]).max() <= 100 + 1e-6
        reference_count += _brute_force_downsample_count(
            curve_pdf.collection_time.to_numpy(), curve_pdf[POWER].to_numpy()
        )
    assert len(downsampled_pdf) <= 1.01 * reference_count
