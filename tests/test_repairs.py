"""Test data repairs and loss reports on small synthetic datasets that can be verified by hand."""

from __future__ import annotations

import math
from datetime import date
from unittest.mock import Mock

from tests import builders as make
from tests.builders import MIDNIGHT, body, reading, sorted_tuples
from wattloom import schemas
from wattloom.analytics import availability, energy, keys
from wattloom.catalog import DAILY_PRODUCTION, POWER, PRODUCTION
from wattloom.functions.epochs import DAY, HOUR
from wattloom.plans import repair
from wattloom.sources.snapshot import SnapshotTable
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import DAILY, INTRADAY

NOON = MIDNIGHT + 12 * HOUR


def _make_devices_df(spark, *serials: str):
    return make.dataframe(
        spark, ({"device_sn": serial} for serial in serials), schemas.DEVICE
    )


def test_unlisted_serial_is_matched_only_when_unambiguous(spark):
    devices_df = _make_devices_df(spark, "AB1", "CD2", "cd2")
    stored_keys = [
        ("AB1", 1),
        ("ab1 ", 1),
        ("ab1 ", 2),
        ("Cd2", 1),
        ("EF3", 1),
        (None, 1),
    ]
    result = keys.match_unlisted_serials(
        devices_df, make.readings(spark, *(reading(*key) for key in stored_keys))
    )
    assert sorted_tuples(result, "device_sn", "listed_sn", "readings", "clashes") == [
        ("Cd2", None, 1, 0),
        ("EF3", None, 1, 0),
        ("ab1 ", "AB1", 2, 1),
    ]


def test_clock_correction_uses_arrival_time_minus_typical_lag(spark):
    message_keys = [
        ("A", NOON - 20),
        ("A", NOON - 40),
        ("A", NOON - 3 * DAY),
        ("A", 5),
        ("B", NOON + HOUR),
        ("B", NOON + 60),
    ]
    result = keys.correct_clock_errors(
        make.live_messages(
            spark, b"not JSON", *(body(*key) for key in message_keys * 2)
        )
    )
    assert sorted_tuples(result, "device_sn", "fault", "estimated_time") == [
        ("A", "reset", NOON - 30),
        ("B", "ahead", NOON),
    ]


def test_patch_fills_missing_data_preserves_existing_values_and_is_idempotent(
    spark, root
):
    warehouse = Warehouse(root)
    lake = warehouse.lake[INTRADAY]
    lake.append(
        make.readings(
            spark,
            reading("A", 1, 5.0, device_state=2),
            reading("A", 2, 6.0, rated_power=1.0),
        )
    )
    history = (
        make.message(time, body("A", str(time), 9, rated_power=99), "h1_data")
        for time in (1, 2, 3)
    )
    source = Mock(
        **{"read.return_value": make.dataframe(spark, history, schemas.MESSAGE)}
    )
    assert sorted_tuples(repair.patch_intraday(warehouse, source)) == [
        ("A", 1, "patch", 1),
        ("A", 3, "insert", 2),
    ]
    assert repair.patch_intraday(warehouse, source).isEmpty()
    assert sorted_tuples(
        lake.read(), "collection_time", POWER, "rated_power", "device_state", "source"
    ) == [
        (1, 5.0, 99.0, 2, "realtime"),
        (2, 6.0, 1.0, None, "realtime"),
        (3, 9.0, 99.0, None, "backfill"),
    ]


def test_daily_totals_are_derived_only_for_completed_days_without_reported_total(
    spark, root
):
    daily = Warehouse(root).lake[DAILY]
    daily.append(
        make.dataframe(
            spark, [reading("A", MIDNIGHT - 2 * DAY, source=None)], schemas.PERIOD_TOTAL
        )
    )
    counter = {
        MIDNIGHT - DAY - 1: 1.0,
        MIDNIGHT - 9: 4.0,
        MIDNIGHT - 8: 0.0,
        MIDNIGHT - 7: math.nan,
        MIDNIGHT: 2.0,
    }
    intraday = make.readings(
        spark,
        *(
            reading("A", time, **{DAILY_PRODUCTION: kwh})
            for time, kwh in counter.items()
        ),
    )
    for _ in range(2):
        repair.fill_daily_totals(
            SnapshotTable(intraday),
            daily,
            _make_devices_df(spark),
            today=date(2026, 10, 3),
        )
    assert sorted_tuples(daily.read(), "collection_time", PRODUCTION, "source") == [
        (MIDNIGHT - 2 * DAY, None, None),
        (MIDNIGHT - DAY, 4.0, "derived"),
    ]


def test_daily_totals_support_unbounded_lookback_and_deduplicate_serial_variants(
    spark, root
):
    daily = Warehouse(root).lake[DAILY]
    daily.append(
        make.dataframe(
            spark, [reading("AB", 0), reading(" ab", DAY)], schemas.PERIOD_TOTAL
        )
    )
    counters = [
        ("ab", 5, 1.0),
        ("AB", DAY, 2.0),
        ("ab", 2 * DAY + 1, 4.0),
        ("AB", 2 * DAY, 3.0),
    ]
    intraday = make.readings(
        spark, *(reading(*key, **{DAILY_PRODUCTION: kwh}) for *key, kwh in counters)
    )
    for since, expected in ((date(1971, 1, 1), []), (None, [("AB", 2 * DAY, 4.0)])):
        repair.fill_daily_totals(
            SnapshotTable(intraday),
            daily,
            _make_devices_df(spark, "AB"),
            date(2026, 10, 3),
            since,
        )
        assert (
            sorted_tuples(
                daily.read().where("source = 'derived'"), *schemas.KEY, PRODUCTION
            )
            == expected
        )


def test_reported_days_are_not_broadcast_even_when_files_are_small(
    spark, root, monkeypatch
):
    daily = Warehouse(root).lake[DAILY]
    daily.append(make.dataframe(spark, [reading("A", 0)], schemas.PERIOD_TOTAL))
    intraday = make.readings(spark, reading("A", DAY, **{DAILY_PRODUCTION: 1.0}))
    monkeypatch.setattr(repair, "staged", staged_spy := Mock(wraps=repair.staged))
    repair.fill_daily_totals(
        SnapshotTable(intraday), daily, _make_devices_df(spark, "A"), date(2026, 10, 3)
    )
    plan = staged_spy.call_args.args[0]._jdf.queryExecution().sparkPlan().toString()
    assert [
        "SortMergeJoin" in line for line in plan.splitlines() if "LeftAnti" in line
    ] == [True]


def test_energy_balance_returns_fleet_row_for_empty_totals(spark):
    balance = energy.roll_up_energy_balance(
        _make_devices_df(spark, "A"), make.dataframe(spark, [], schemas.PERIOD_TOTAL)
    )
    assert sorted_tuples(balance) == [
        ("fleet", "all", "all", 0, 0, None, None, None, None, None)
    ]


def test_availability_is_split_at_midnight_and_excludes_reporting_gaps(spark):
    states = {MIDNIGHT - 600: 2, MIDNIGHT + 100: None, MIDNIGHT + 400: 1, NOON: 3}
    df = make.readings(
        spark,
        *(reading("A", time, device_state=state) for time, state in states.items()),
    )
    columns = ("reading_day", "normal_seconds", "alarm_seconds", "availability")
    assert sorted_tuples(availability.compute_daily_availability(df), *columns) == [
        (date(2026, 10, 2), 0, 600, 0.0),
        (date(2026, 10, 3), HOUR, 400, 0.9),
    ]


def test_outage_loss_equals_weather_adjusted_expected_production(spark):
    production = {
        "small": [1.0, 2.0, 5.0, 1.0, 1.0],
        "large": [3.0, 0.0, 0.0, 3.0, 0.0],
        "dead": [0.0],
    }
    rows = (
        reading(serial, day * DAY, **{PRODUCTION: kwh})
        for serial, daily_kwh in production.items()
        for day, kwh in enumerate(daily_kwh)
    )
    result = energy.estimate_outage_losses(
        make.dataframe(spark, rows, schemas.PERIOD_TOTAL)
    )
    assert sorted_tuples(result, "device_sn", "days", "lost_kwh") == [
        ("dead", 1, None),
        ("large", 1, 1.5),
        ("large", 2, 10.5),
    ]
