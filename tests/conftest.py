from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_snapshot
from wattloom.session import build_session
from wattloom.sources.files import Location


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone with a half-hour offset and DST to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class Snapshots(dict):
    def __missing__(self, name: str) -> str:
        pytest.skip(f"the snapshot {name!r} needs TEST_DATA_DIR")


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return snapshot directories by name: a small edge-case snapshot built here and, if set, the generated fleet."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(edge_case_dir)
    snapshot_dirs = Snapshots(awkward=str(edge_case_dir))
    if test_data_dir := os.environ.get("TEST_DATA_DIR"):
        snapshot_dirs["fleet"] = str(Path(test_data_dir, "sf0.01"))
    return snapshot_dirs


@pytest.fixture(params=["fleet", "awkward"])
def folder(request, snapshots) -> str:
    return snapshots[request.param]


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))
