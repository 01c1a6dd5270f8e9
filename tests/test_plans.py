"""Test physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import get_pushed_filters
from wattloom.analytics import availability, grid, power
from wattloom.operators import history, live, messages
from wattloom.plans.live_ingest import LiveIngest
from wattloom.queries import storage
from wattloom.session import use_wide_row_settings
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import FileTopics


@pytest.fixture
def snapshot(spark, snapshots) -> Snapshot:
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    # Use a small split size to simulate a table with more input splits than cores.
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    return Snapshot(session, snapshots["fleet"])


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda snapshot: live.readings(
            live.validate_polls(snapshot.table("live_polls"))
        ),
        lambda snapshot: history.items(
            history.validate_responses(snapshot.table("history_responses"))
        ),
        lambda snapshot: messages.valid_messages(
            messages.decode(snapshot.read("raw_data"))
        ).where("rated_power > 0"),
    ],
    ids=["polls", "history", "messages"],
)
def test_json_is_parsed_once_in_jvm_without_shuffle(snapshot, build):
    plan = _get_physical_plan(build(snapshot))
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") <= 1
    assert "Exchange" not in plan and "Python" not in plan


def test_publish_writes_bodies_once_after_single_hash_shuffle(
    spark, root, snapshots, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        if "body" in writer._df.columns:
            plans.append(_get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    topics = FileTopics(root / "topics")
    LiveIngest(root, topics).ingest(
        Snapshot(spark, snapshots["awkward"]).table("live_polls"), "all"
    )
    assert [re.findall(r"Exchange (\w+)", plan) for plan in plans] == [
        ["hashpartitioning"]
    ]
    assert {
        re.search(r"topics/(\w+)", file)[1]
        for file in topics.read("raw_data").inputFiles()
    } == {"raw_data"}


def test_latest_readings_avoids_full_sort_and_prunes_columns(snapshot):
    plan = _get_physical_plan(storage.latest_readings(snapshot.spark, snapshot.folder))
    assert "TakeOrderedAndProject" in plan and "dc_voltage" not in plan


def test_device_lookup_scans_three_chunks_and_pushes_down_serial_filter(
    spark, snapshots
):
    df = storage.lookup_by_device(spark, snapshots["fleet"])
    assert (
        len({re.search("chunk_start=[^/]+", file)[0] for file in df.inputFiles()}) == 3
    )
    assert "EqualTo(device_sn,TB000000001)" in get_pushed_filters(df)


@pytest.mark.parametrize(
    "report",
    [
        power.resample,
        availability.find_flatline_runs,
        availability.compute_state_intervals,
        availability.compute_daily_availability,
        grid.find_excursions,
    ],
)
def test_time_ordered_windows_are_partitioned_by_slice(snapshot, report):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        _get_physical_plan(report(snapshot.lake())),
    )
    time_ordered_windows = [window for window in windows if "collection_time" in window]
    assert time_ordered_windows and all(
        "slice_no" in window for window in time_ordered_windows
    )


def test_wide_row_settings_restore_session_config_and_respect_overrides(spark):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.maxFields"
    session.conf.unset(conf_key)
    with use_wide_row_settings(session):
        with use_wide_row_settings(session):
            pass
        assert session.conf.get(conf_key) != "100"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "77")
    with use_wide_row_settings(session):
        assert session.conf.get(conf_key) == "77"
