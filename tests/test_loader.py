"""Tests for idempotency and failure handling in loading, syncing and streaming."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from tests import builders as make
from tests.builders import MIDNIGHT, body, reading, sorted_tuples
from tests.waiting import wait_until
from wattloom import schemas
from wattloom.catalog import POWER, PRODUCTION
from wattloom.plans import load, sync
from wattloom.plans.loader import Loader, LoaderSettings
from wattloom.sources.snapshot import SnapshotTable
from wattloom.sources.topics import FileTopics
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import DAILY, MONTHLY, get_tier_by_name

COMPARED_COLUMNS = ("collection_time", POWER)


def _mock_failing_table(tier=None) -> Mock:
    error = ConnectionError("made-up outage")
    return Mock(
        **{
            f"{method}.side_effect": error
            for method in ("upsert", "insert_absent", "high_water_mark")
        }
    )


def test_unknown_tier_raises():
    with pytest.raises(ValueError, match="h5"):
        get_tier_by_name("h5")


def test_unreadable_high_water_mark_defaults_to_zero():
    assert sync.read_high_water_mark(_mock_failing_table()) == 0


def test_load_periods_isolates_tier_failures_and_is_idempotent(spark, root):
    messages = [
        make.message(1, body(time="2026-10-1", granularity=2), "h2_data"),
        make.message(2, body(time="2026-10", granularity=3), "h3_data"),
    ]
    source = Mock(
        **{"read.return_value": make.dataframe(spark, messages, schemas.MESSAGE)}
    )
    warehouse = Warehouse(root)
    warehouse.lake[DAILY] = _mock_failing_table()
    for _ in range(2):
        assert list(load.load_periods(warehouse, source)) == [DAILY]
    assert (
        warehouse.lake[MONTHLY].read().count()
        == warehouse.serving[MONTHLY].read().count()
        == 1
    )


def test_corrections_are_propagated_once(spark, root):
    serving_table = Warehouse(root).serving[DAILY]

    def apply_correction(production: float | None) -> list[tuple]:
        daily_total = reading("A", MIDNIGHT, **{PRODUCTION: production})
        lake_table = SnapshotTable(
            make.dataframe(spark, [daily_total], schemas.PERIOD_TOTAL)
        )
        return sorted_tuples(
            sync.propagate_corrections(lake_table, serving_table, DAILY),
            "action",
            "old_production",
            PRODUCTION,
        )

    assert [apply_correction(5.0), apply_correction(None), apply_correction(None)] == [
        [("insert", None, 5.0)],
        [("update", 5.0, None)],
        [],
    ]


def test_loader_syncs_periodically_until_stream_stops(spark, root):
    loader = Loader(
        Warehouse(root),
        FileTopics(root / "topics"),
        LoaderSettings(batch_seconds=0.1, sync_seconds=0.1),
    )
    loader.sync = Mock(wraps=loader.sync)
    with ThreadPoolExecutor(1) as pool:
        loader_future = pool.submit(loader.follow)
        try:
            wait_until(lambda: loader.sync.call_count >= 2 or loader_future.done())
        finally:
            for query in spark.streams.active:
                query.stop()
    loader_future.result()
    assert loader.sync.call_count >= 2
