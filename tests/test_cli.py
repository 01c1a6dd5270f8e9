"""End-to-end CLI tests of a full deployment with one synthetic device."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from tests import builders as make
from tests.builders import MIDNIGHT, sorted_tuples
from tests.fake_service import ENVIRONMENT, FakeService
from tests.waiting import wait_until
from wattloom import cli, schemas
from wattloom.catalog import POWER
from wattloom.functions.epochs import DAY
from wattloom.plans.collector import Collector
from wattloom.plans.history_backfill import BackfillSettings
from wattloom.sources.snapshot import TABLE_SCHEMAS, Snapshot
from wattloom.sources.topics import FileTopics
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming.views import DeviceStatus
from wattloom.tiers import DAILY, INTRADAY

COMPARED_COLUMNS = ("collection_time", POWER)


def test_pipeline_end_to_end_from_api_to_cli(spark, root, tmp_path, capsys):
    devices_df = make.dataframe(spark, [{"device_sn": "A"}], schemas.DEVICE)
    api = FakeService(tmp_path).api()
    settings = BackfillSettings(
        date(2026, 10, 3), dict.fromkeys((1, 3), date(2026, 10, 2))
    )
    collector = Collector(root / "state", api, FileTopics(root / "topics"), settings)
    polling_query = collector.follow(api, lambda: devices_df, poll_seconds=10**6)
    try:
        wait_until(lambda: polling_query.lastProgress)
    finally:
        polling_query.stop()

    def run_cli(command: str, *path_options: str) -> None:
        cli.main(
            [*command.split(), *(f"--{name}={root / name}" for name in path_options)]
        )

    run_cli("load --once", "topics", "warehouse")
    warehouse = Warehouse(root / "warehouse")
    yesterday_row = (MIDNIGHT - DAY, 2.0, "backfill")
    assert sorted_tuples(
        warehouse.lake[INTRADAY].read(), *COMPARED_COLUMNS, "source"
    ) == [yesterday_row, (MIDNIGHT, 1.0, "realtime")]
    assert sorted_tuples(
        warehouse.serving[INTRADAY].read(), *COMPARED_COLUMNS, "source"
    ) == [yesterday_row, (MIDNIGHT, 2.0, "backfill")]

    run_cli("load --once --patch-history", "topics", "warehouse")
    assert sorted_tuples(
        warehouse.lake[INTRADAY].read(), *COMPARED_COLUMNS, "source"
    ) == [yesterday_row, (MIDNIGHT, 1.0, "realtime")]

    run_cli("view status --once", "topics", "folder")
    assert sorted_tuples(DeviceStatus(root / "folder").read(), *COMPARED_COLUMNS) == [
        (MIDNIGHT, 1.0)
    ]

    devices_df.write.parquet(f"{root}/devices")
    run_cli("repair --now 2026-10-03T12:00", "devices", "topics", "warehouse")
    run_cli("maintain --now 2026-10-03T12:00", "warehouse")
    assert sorted_tuples(
        warehouse.serving[DAILY].read(), "collection_time", "source"
    ) == [(MIDNIGHT - DAY, "derived")]

    run_cli("maintain --now 2026-10-10T00:00", "warehouse")
    assert capsys.readouterr().out.split() == [
        f"{root}/warehouse/serving/h1/chunk_start=2026-10-02"
    ]
    run_cli("latest h3", "warehouse")
    assert "2026-10-01 00:00:00" in capsys.readouterr().out

    run_cli(f"rebuild --warehouse={root}/rebuilt", "state")
    assert sorted_tuples(
        Warehouse(root / "rebuilt").lake[INTRADAY].read()
    ) == sorted_tuples(warehouse.lake[INTRADAY].read())

    run_cli("export", "devices", "state", "topics", "warehouse", "snapshot")
    assert not any(
        Snapshot(spark, f"{root}/snapshot").table(name).isEmpty()
        for name in TABLE_SCHEMAS
    )
    run_cli("query latest_from_raw_polls", "snapshot", "output")
    assert sorted_tuples(spark.read.parquet(f"{root}/output"), *COMPARED_COLUMNS) == [
        (MIDNIGHT, 1.0)
    ]


def test_missing_warehouse_raises_instead_of_returning_empty_table(root):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["latest", f"--warehouse={root / 'mistyped'}"])


def test_kafka_options_are_passed_to_connector(spark, root, monkeypatch):
    monkeypatch.setattr(cli, "Loader", mock_loader := Mock())
    options = "--first-position latest --tolerate-loss --unkeyed --kafka-option maxOffsetsPerTrigger=5"
    cli.main(
        f"load --topics kafka://example.invalid:1 --warehouse {root} {options}".split()
    )
    topics = mock_loader.call_args.args[1]
    expected = {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert (
        expected.items() <= topics.subscription("raw_data").items() and not topics.keyed
    )
    assert (
        int(topics.subscription("raw_data")["minPartitions"])
        > spark.sparkContext.defaultParallelism
    )
    with pytest.raises(SystemExit, match="is a folder"):
        cli.main(f"load --topics {root} --warehouse {root} {options}".split())


def test_start_date_is_configurable_per_tier(root, monkeypatch):
    for name, value in ENVIRONMENT.items():
        monkeypatch.setenv(name, value)
    monkeypatch.setattr(cli, "DeviceApi", Mock())
    monkeypatch.setattr(cli, "Collector", mock_collector := Mock())
    location_args = f"--api-url https://example.invalid --devices {root} --state {root} --topics {root}"
    cli.main(
        f"collect {location_args} --tiers h1 h4 --since h4=2010-01-01 2026-09-01".split()
    )
    assert mock_collector.call_args.args[3].default_starts == {
        1: date(2026, 9, 1),
        4: date(2010, 1, 1),
    }


def test_new_session_enables_delta_extension(root, monkeypatch):
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: None)
    monkeypatch.setattr(
        cli, "build_session", mock_build_session := Mock(side_effect=SystemExit)
    )
    with pytest.raises(SystemExit):
        cli.main(["latest", "--delta", f"--warehouse={root}"])
    assert (
        "Delta"
        in mock_build_session.call_args.kwargs["settings"]["spark.sql.extensions"]
    )


def test_query_writes_table_to_given_store(spark, root, snapshots):
    args = [
        "query",
        "downsample_hourly",
        f"--snapshot={snapshots['awkward']}",
        f"--store={root}",
    ]
    cli.main(args)
    assert spark.read.parquet(f"{root}/hourly").count() > 0
    with pytest.raises(FileExistsError):
        cli.main(args)
