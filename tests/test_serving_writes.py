"""Test writing synthetic readings to the serving layer from the stream and the lake."""

from __future__ import annotations

import pytest

from tests.builders import (
    MIDNIGHT,
    NOON,
    body,
    live_messages,
    reading,
    readings,
    sorted_tuples,
)
from tests.scans import record_scans
from wattloom.catalog import POWER
from wattloom.functions.epochs import DAY, LATEST
from wattloom.plans import sync
from wattloom.schemas import KEY
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import INTRADAY

RETENTION_CUTOFF = MIDNIGHT - 7 * DAY


def test_reconcile_scans_each_table_once(spark, root):
    warehouse = Warehouse(root)
    lake = warehouse.lake[INTRADAY]
    serving = warehouse.serving[INTRADAY]
    lake.append(readings(spark, reading("A", MIDNIGHT), reading("B", MIDNIGHT)))
    serving.append(sync.with_time_column(readings(spark, reading("A", MIDNIGHT))))
    with record_scans() as scans:
        sync.reconcile(lake, serving, INTRADAY, NOON)
    assert sorted_tuples(serving.read(), "device_sn") == [("A",), ("B",)]
    assert [
        sum(table.location.uri in scan.folder for scan in scans)
        for table in (lake, serving)
    ] == [1, 1]


def test_reconcile_copies_duplicates_skips_null_key_and_expired_rows_and_preserves_existing_rows(
    spark, root
):
    warehouse = Warehouse(root)
    lake = warehouse.lake[INTRADAY]
    serving = warehouse.serving[INTRADAY]
    sync.reconcile(lake, serving, INTRADAY, NOON)
    assert serving.read().isEmpty()

    skipped = [
        reading(None, MIDNIGHT),
        reading("A", None),
        reading("A", RETENTION_CUTOFF - 1),
        reading("A", RETENTION_CUTOFF),
    ]
    lake.append(
        readings(
            spark,
            *skipped,
            reading("", RETENTION_CUTOFF),
            reading("A", LATEST),
            *[reading("B", MIDNIGHT)] * 2,
        )
    )
    serving.append(
        sync.with_time_column(
            readings(
                spark, reading("A", RETENTION_CUTOFF, 9.0), reading("C", MIDNIGHT, None)
            )
        )
    )
    for _ in range(2):
        sync.reconcile(lake, serving, INTRADAY, NOON)
        assert sorted_tuples(serving.read(), *KEY, POWER) == [
            ("", RETENTION_CUTOFF, 1.0),
            ("A", RETENTION_CUTOFF, 9.0),
            ("A", LATEST, 1.0),
            ("B", MIDNIGHT, 1.0),
            ("B", MIDNIGHT, 1.0),
            ("C", MIDNIGHT, None),
        ]
