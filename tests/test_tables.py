"""Tests for keyed writes, partition maintenance and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from dateutil.relativedelta import relativedelta

from tests.builders import (
    MIDNIGHT,
    NOON,
    dataframe,
    get_pushed_filters,
    reading,
    readings,
    sorted_tuples,
)
from wattloom import schemas
from wattloom.analytics.inspection import read_latest_rows
from wattloom.catalog import POWER, PRODUCTION
from wattloom.functions.epochs import DAY, HOUR
from wattloom.operators.frames import conform_to_schema
from wattloom.operators.keyed import merge_duplicates
from wattloom.operators.pruning import build_batch_predicate
from wattloom.plans.maintenance import ServingMaintenance
from wattloom.plans.sync import with_time_column
from wattloom.sources import scratch
from wattloom.sources.delta import DeltaTable
from wattloom.sources.files import Location
from wattloom.sources.layouts import DayChunks, SubdividedDayChunks
from wattloom.sources.tables import ChunkedTable
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import DAILY, INTRADAY

TODAY = MIDNIGHT
YESTERDAY = MIDNIGHT - DAY
EARLIER = MIDNIGHT - 2 * DAY
COMPARED_COLUMNS = (*schemas.KEY, POWER)


def _make_three_day_table(location: Location) -> ChunkedTable:
    table = ChunkedTable(location, schemas.READING, SubdividedDayChunks())
    table.ensure()
    table.append(
        readings(
            location.spark,
            *(reading("A", time) for time in (EARLIER, YESTERDAY, TODAY)),
        )
    )
    return table


def _files(table: ChunkedTable, chunk: str = "*") -> set[Path]:
    return set(
        Path(table.location.uri.removeprefix("file:")).glob(
            f"chunk_start={chunk}/**/*.parquet"
        )
    )


@pytest.fixture
def table(root) -> ChunkedTable:
    return _make_three_day_table(root / "table")


def test_upsert_replaces_and_deduplicates_matched_rows_and_preserves_null_keys(
    spark, table
):
    table.append(
        readings(
            spark, reading("A", YESTERDAY), reading(None, TODAY), reading("A", None)
        )
    )
    unaffected_files = _files(table, "2026-10-01")
    table.upsert(
        readings(
            spark,
            reading("A", YESTERDAY),
            reading("A", TODAY, None),
            reading("A ", TODAY + DAY, 2.0),
        )
    )
    assert sorted_tuples(table.read(), *COMPARED_COLUMNS) == [
        ("A", EARLIER, 1.0),
        ("A", YESTERDAY, 1.0),
        ("A", TODAY, None),
        ("A", None, 1.0),
        ("A ", TODAY + DAY, 2.0),
        (None, TODAY, 1.0),
    ]
    assert _files(table, "2026-10-01") == unaffected_files


def test_last_upsert_wins_and_noop_writes_create_no_files(spark, table):
    for power in (2.0, None, 3.0):
        table.upsert(
            batch_df := readings(
                spark, reading("A", TODAY, power), reading("B", YESTERDAY, power)
            )
        )
    files = _files(table)
    table.upsert(batch_df)
    table.insert_absent(readings(spark, reading("A", TODAY, 9.0)))
    expected = [
        ("A", EARLIER, 1.0),
        ("A", YESTERDAY, 1.0),
        ("A", TODAY, 3.0),
        ("B", YESTERDAY, 3.0),
    ]
    assert (
        sorted_tuples(table.read(), *COMPARED_COLUMNS),
        table.read().schema,
        _files(table),
    ) == (expected, schemas.READING, files)


def test_upsert_into_large_partition_is_visible_to_parquet_readers_and_rewrites_one_subpartition(
    spark, table
):
    random_metric_exprs = (f"rand({i}) as dc_power_pv{i}" for i in range(1, 9))
    key_exprs = (
        "string(id % 2) as device_sn",
        f"{TODAY} + id div 2 as collection_time",
    )
    table.append(
        conform_to_schema(
            spark.range(2 * DAY).selectExpr(*key_exprs, *random_metric_exprs),
            schemas.READING,
        )
    )
    files_before = _files(table, "2026-10-03")
    assert sum(file.stat().st_size for file in files_before) > 8 << 20

    table.upsert(readings(spark, reading("1", TODAY + 13 * HOUR, 999.0)))

    parquet_df = spark.read.parquet(table.location.uri)
    assert sorted_tuples(
        parquet_df.where(f"collection_time = {TODAY + 13 * HOUR}"), POWER
    ) == [(999.0,), (None,)]
    assert parquet_df.count() == 2 * DAY + 3
    assert {
        file.parent.name for file in files_before ^ _files(table, "2026-10-03")
    } == {"first_hour=12"}


@pytest.mark.parametrize(
    "max_broadcast_keys, expected", [(1, ["A", "D"]), (0, ["A", "B", "C", "D"])]
)
def test_small_upsert_shuffles_only_changed_rows(
    spark, table, monkeypatch, max_broadcast_keys, expected
):
    def record_shuffled_rows(df):
        shuffled_serials.extend(serial for (serial,) in sorted_tuples(df, "device_sn"))
        return ChunkedTable._balanced(table, df)

    shuffled_serials, table.max_broadcast_keys = [], max_broadcast_keys
    table.append(readings(spark, reading("B", TODAY), reading("C", TODAY)))
    monkeypatch.setattr(table, "_balanced", record_shuffled_rows)
    table.upsert(
        readings(
            spark,
            reading("A", TODAY, 2.0),
            reading("B", TODAY),
            reading("D", TODAY, 3.0),
        )
    )
    assert sorted_tuples(table.read_between(TODAY), "device_sn", POWER) == [
        ("A", 2.0),
        ("B", 1.0),
        ("C", 1.0),
        ("D", 3.0),
    ]
    assert shuffled_serials == expected


def test_read_near_prunes_partitions_and_pushes_down_time_filter(spark, table):
    table.append(readings(spark, reading("A", TODAY + 13 * HOUR)))
    pruned_df = table.read_near(
        table.footprint(
            readings(spark, reading("B", TODAY + 5), reading("B", TODAY + 9))
        )
    )
    assert len(pruned_df.inputFiles()) == 1
    assert f"GreaterThanOrEqual(collection_time,{TODAY + 5})" in get_pushed_filters(
        pruned_df
    )


def test_small_files_are_compacted_only_in_partitions_over_threshold(spark, table):
    table.max_small_files = 1
    table.append(readings(spark, reading("B", TODAY)))
    rows = sorted_tuples(table.read())
    unaffected_files = _files(table, "2026-10-02")
    table.merge_small_files()
    assert (
        sorted_tuples(table.read()),
        _files(table, "2026-10-02"),
        len(_files(table, "2026-10-03")),
    ) == (rows, unaffected_files, 1)


def test_merge_combines_source_and_target_rows_by_key(spark, table):
    source_df = readings(
        spark,
        reading("A", TODAY, 0.5),
        reading("A", YESTERDAY, 2.0),
        reading("A", YESTERDAY, 3.0),
    )
    table.merge(source_df, merge_duplicates)
    assert sorted_tuples(table.read(), *COMPARED_COLUMNS) == [
        ("A", EARLIER, 1.0),
        ("A", YESTERDAY, 3.0),
        ("A", TODAY, 1.0),
    ]


def test_insert_absent_preserves_existing_rows(spark, table):
    for _ in range(2):
        table.insert_absent(
            readings(spark, reading("A", TODAY, 9.0), reading("a", TODAY, 9.0))
        )
    assert sorted_tuples(table.read_between(TODAY), *COMPARED_COLUMNS) == [
        ("A", TODAY, 1.0),
        ("a", TODAY, 9.0),
    ]


def test_timestamps_outside_date_range_are_stored_and_readable(spark, table):
    extremes_df = readings(spark, reading("A", 2**63 - 1), reading("A", -(2**63)))
    for _ in range(2):
        table.upsert(extremes_df)
    assert (table.read().count(), table.high_water_mark()) == (5, 2**63 - 1)
    assert sorted_tuples(with_time_column(extremes_df), "time") == [(None,), (None,)]


def test_read_between_prunes_partitions(table):
    df = table.read_between(YESTERDAY, TODAY)
    assert sorted_tuples(df, "collection_time") == [(YESTERDAY,)]
    assert len(df.inputFiles()) == 1


@pytest.mark.parametrize(
    "days, max_spans, expected",
    [
        ([], 2, []),
        ([4], 2, [4]),
        ([-9, 1, 3], 2, [-9, 1, 2, 3]),
        ([-9, 1, 3], 3, [-9, 1, 3]),
    ],
)
def test_batch_predicate_covers_timestamps_and_excludes_largest_gaps(
    spark, days, max_spans, expected
):
    batch_df = readings(
        spark, reading("A", None), *(reading("A", day * DAY) for day in days)
    )
    stored_df = spark.range(-20, 20).selectExpr("id", f"id * {DAY} as collection_time")
    assert [
        day
        for day, _ in sorted_tuples(
            stored_df.where(build_batch_predicate(batch_df, max_spans=max_spans))
        )
    ] == expected


@pytest.mark.parametrize(
    "count, expected", [(1, [TODAY]), (5, [TODAY, YESTERDAY, EARLIER])]
)
def test_read_latest_rows_scans_older_partitions_when_needed(table, count, expected):
    assert [
        row.collection_time for row in read_latest_rows(table, count=count).collect()
    ] == expected


def test_ensure_creates_empty_table_and_rejects_schema_or_layout_mismatch(root, table):
    new_table = ChunkedTable(root / "new", schemas.PERIOD_TOTAL, DayChunks(30))
    new_table.ensure()
    assert (
        new_table.read().schema,
        new_table.read().count(),
        new_table.high_water_mark(),
    ) == (schemas.PERIOD_TOTAL, 0, 0)
    with pytest.raises(ValueError, match="another schema"):
        ChunkedTable(
            table.location, schemas.PERIOD_TOTAL, SubdividedDayChunks()
        ).ensure()
    with pytest.raises(ValueError, match="hours=6"):
        ChunkedTable(
            table.location, schemas.READING, SubdividedDayChunks(hours=1)
        ).ensure()


def test_compaction_preserves_rows_skips_recent_partitions_and_reruns_only_after_late_data(
    spark, table
):
    table.append(readings(spark, reading("B", EARLIER)))
    rows = sorted_tuples(table.read())
    recent_files = _files(table, "2026-10-03")
    assert table.compact_before(date(2026, 10, 3)) == ["2026-10-01", "2026-10-02"]
    assert (
        sorted_tuples(table.read()),
        _files(table, "2026-10-03"),
        len(_files(table, "2026-10-01")),
    ) == (rows, recent_files, 1)

    assert table.compact_before(date(2026, 10, 3)) == []
    table.append(readings(spark, reading("C", EARLIER)))
    assert table.compact_before(date(2026, 10, 3)) == ["2026-10-01"]


@pytest.mark.parametrize("restarted", [False, True])
def test_compaction_failure_during_swap_loses_no_rows(spark, monkeypatch, restarted):
    table = _make_three_day_table(
        scratch.create_scratch_folder(spark, "test") / "table"
    )
    rows = sorted_tuples(table.read(), *COMPARED_COLUMNS)

    def fail_after_deleting_partition(*_) -> None:
        assert scratch.discard(table.location / "chunk_start=2026-10-01")
        raise OSError("made-up failure of the rename")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(table, "_apply", fail_after_deleting_partition)
        table.compact_before(date(2026, 10, 3))
    if restarted:
        monkeypatch.setattr(scratch, "_made_here", set())
        table = ChunkedTable(table.location, table.schema, table.layout)

    assert table.compact_before(date(2026, 10, 3)) == ["2026-10-01", "2026-10-02"]
    assert sorted_tuples(table.read(), *COMPARED_COLUMNS) == rows
    table.upsert(readings(spark, reading("A", EARLIER, 5.0)))
    table.ensure()
    assert sorted_tuples(table.read(), *COMPARED_COLUMNS) == [
        ("A", EARLIER, 5.0),
        *rows[1:],
    ]


def test_retention_reports_expired_partitions_in_external_location_and_keeps_them_readable(
    spark, table
):
    files = _files(table)
    expired = [folder.name for folder in table.drop_before(date(2026, 10, 3))]
    assert (expired, _files(table)) == (
        ["chunk_start=2026-10-01", "chunk_start=2026-10-02"],
        files,
    )
    table.insert_absent(readings(spark, reading("B", YESTERDAY)))
    assert table.read().count() == spark.read.parquet(table.location.uri).count() == 4


@pytest.mark.parametrize("is_own_folder", [True, False])
def test_maintenance_repairs_only_retained_partitions_and_is_idempotent(
    spark, root, is_own_folder
):
    def make_daily_totals(kwh: float):
        rows = (
            reading("A", TODAY - days * DAY, **{PRODUCTION: kwh}) for days in (0, 500)
        )
        return dataframe(spark, rows, schemas.PERIOD_TOTAL)

    warehouse = Warehouse(
        scratch.create_scratch_folder(spark, "test") if is_own_folder else root
    )
    old_readings = [reading("A", EARLIER), reading("A", YESTERDAY)]
    future_reading = reading("A", TODAY * 1_000)
    warehouse.lake[INTRADAY].append(
        readings(spark, *old_readings, reading("A", TODAY), future_reading)
    )
    warehouse.serving[INTRADAY].append(with_time_column(readings(spark, *old_readings)))
    warehouse.lake[DAILY].append(make_daily_totals(2.0))
    warehouse.serving[DAILY].append(with_time_column(make_daily_totals(1.0)))
    retained_files = _files(warehouse.serving[INTRADAY], "2026-10-02")

    for expected_changes in ([(TODAY, "update")], []):
        maintenance = ServingMaintenance(
            warehouse, NOON, retain_for={INTRADAY: relativedelta(days=1)}
        )
        assert (maintenance.run(), len(maintenance.undeleted)) == (
            {},
            0 if is_own_folder else 2,
        )
        assert (
            sorted_tuples(maintenance.changes[DAILY], "collection_time", "action")
            == expected_changes
        )

    assert (
        retained_files
        and _files(warehouse.serving[INTRADAY], "2026-10-02") == retained_files
    )
    for tier, expired, retained in (
        (INTRADAY, [(EARLIER, None)], [(YESTERDAY, None), (TODAY, None)]),
        (DAILY, [(TODAY - 500 * DAY, 1.0)], [(TODAY, 2.0)]),
    ):
        stored_rows = sorted_tuples(
            spark.read.parquet(warehouse.serving[tier].location.uri),
            "collection_time",
            PRODUCTION,
        )
        assert stored_rows == (retained if is_own_folder else expired + retained)
    assert sorted_tuples(warehouse.refused_rows.read(), "tier", "collection_time") == [
        ("h1", TODAY * 1_000)
    ]


def test_retention_deletes_expired_files_in_scratch_storage(spark):
    table = _make_three_day_table(
        scratch.create_scratch_folder(spark, "test") / "table"
    )
    retained_files = _files(table, "2026-10-03")
    table.drop_before(date(2026, 10, 3))
    assert retained_files and _files(table) == retained_files


def test_cleanup_deletes_staged_files_but_not_external_directories(spark, root):
    with scratch.staged(spark.range(3)) as staged_df:
        file = Location(spark, staged_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert not scratch.discard(root) and root.exists()
    assert not scratch.discard(scratch.create_scratch_folder(spark, "test") / "..")


@pytest.mark.parametrize("replace", [True, False])
def test_delta_merge_is_valid_sql_and_updates_only_when_replace_is_set(
    spark, root, replace
):
    time_predicate = build_batch_predicate(
        readings(spark, reading("A", -5), reading("A", 5)), "stored.collection_time"
    )
    statement = DeltaTable(root, schemas.READING).merge_statement(
        "batch", time_predicate, replace
    )
    plan = (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).toString()
    )
    assert "insertstaraction" in plan and ("updatestaraction" in plan) == replace
