"""Tests that jobs process synthetic timestamps in microseconds or at the int64 limits without failing."""

from __future__ import annotations

import pytest

from tests import builders as make
from tests.builders import MIDNIGHT, sorted_tuples
from wattloom import schemas
from wattloom.analytics import availability, energy, grid, power, topics
from wattloom.streaming import views

VALID_TIMES = [MIDNIGHT + seconds for seconds in (0, 60, 120, 900)]
MIDNIGHT_MICROS = MIDNIGHT * 1_000_000
INVALID_TIMES = [-(2**63), 2**63 - 1]


def _make_readings_df(spark, times: list[int]):
    values = {
        "device_state": 1,
        "ac_voltage_rua": 300.0,
        "total_active_production": 1.0,
    }
    return make.readings(spark, *(make.reading("A", time, **values) for time in times))


def _messages(spark, times: list[int]):
    return make.live_messages(spark, *(make.body(time=time) for time in times))


def _reconcile_with_empty_totals(readings):
    return energy.reconcile_intraday_with_daily(
        readings, make.dataframe(readings.sparkSession, [], schemas.PERIOD_TOTAL)
    )


@pytest.mark.parametrize(
    "report, from_microseconds, from_the_ends",
    [
        (availability.compute_daily_availability, 0, 1),
        (availability.find_reading_gaps, 1, 1),
        (energy.compute_energy_from_counters, 1, 2),
        (_reconcile_with_empty_totals, 1, 2),
        (grid.find_excursions, 1, 2),
        (power.compute_fleet_power_curve, 4, 4),
        (power.summarize_hourly, 1, 2),
        (power.resample, 1, 0),
        (power.downsample, 1, 2),
    ],
)
def test_out_of_range_timestamps_add_expected_report_rows(
    spark, report, from_microseconds, from_the_ends
):
    baseline, *variants = (
        report(_make_readings_df(spark, VALID_TIMES + extra_times)).collect()
        for extra_times in ([], [MIDNIGHT_MICROS], INVALID_TIMES)
    )
    assert baseline and [len(rows) - len(baseline) for rows in variants] == [
        from_microseconds,
        from_the_ends,
    ]


def test_out_of_range_reading_day_is_null(spark):
    availability_df = availability.compute_daily_availability(
        _make_readings_df(spark, [MIDNIGHT_MICROS, MIDNIGHT_MICROS + 60])
    )
    assert sorted_tuples(availability_df, "reading_day", "observed_seconds") == [
        (None, 60)
    ]


@pytest.mark.parametrize(
    "view_type, expected",
    [
        (views.DailySummary, [1, 1, 1, 4]),
        (views.ReportingSessions, [1, 1, 1, 4]),
        (views.PowerWindows, [*[1] * 9, 3, 4, 4, 4]),
    ],
)
def test_view_retains_out_of_range_timestamps(spark, root, view_type, expected):
    view = view_type(root)
    view(_messages(spark, [*VALID_TIMES, MIDNIGHT_MICROS, *INVALID_TIMES]), 0)
    assert sorted(row.readings for row in view.read().collect()) == expected


def test_lags_and_durations_are_null_on_overflow(spark):
    assert sorted_tuples(
        topics.compute_arrival_lag(_messages(spark, INVALID_TIMES[:1])),
        "readings",
        "max_lag",
    ) == [(1, None)]
    states_df = make.readings(
        spark,
        *(
            make.reading("A", time, device_state=state)
            for state, time in enumerate(INVALID_TIMES)
        ),
    )
    assert sorted_tuples(
        availability.compute_state_intervals(states_df), "duration_seconds"
    ) == [(None,), (None,)]
