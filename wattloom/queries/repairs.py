"""Queries that repair lake data or suggest corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import keys
from wattloom.catalog import PRODUCTION
from wattloom.operators.keyed import keyed
from wattloom.operators.pruning import prune_to_batch
from wattloom.plans import repair
from wattloom.queries.sandbox import SNAPSHOT_TIME, restore_warehouse
from wattloom.schemas import KEY
from wattloom.sources.snapshot import SnapshotTable, Snapshot
from wattloom.tiers import DAILY, INTRADAY, LIVE_TOPIC


def match_misspelt_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered serial numbers in the readings and match misspelled ones to registered devices."""
    snapshot = Snapshot(spark, folder)
    return keys.match_unlisted_serials(snapshot.table("devices"), snapshot.lake())


def retime_faulty_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return live readings whose device clock was reset or ran ahead, with timestamps estimated from arrival time."""
    return keys.correct_clock_errors(Snapshot(spark, folder).read(LIVE_TOPIC))


def patch_intraday_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill intraday history without overwriting non-null values, and return the changed rows as stored."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, lake=[INTRADAY])
    changed_df = repair.patch_intraday(warehouse, snapshot)
    return changed_df.join(
        prune_to_batch(warehouse.lake[INTRADAY].read(), changed_df), list(KEY)
    )


def fill_daily_totals(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Use intraday readings to fill in daily totals the service never reported, and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    daily_table = restore_warehouse(snapshot, lake=[DAILY]).lake[DAILY]
    repair.fill_daily_totals(
        SnapshotTable(snapshot.lake()),
        daily_table,
        snapshot.table("devices"),
        now.date(),
    )
    inserted_df = keyed(daily_table.read()).join(
        snapshot.lake(DAILY).hint("merge"), list(KEY), "left_anti"
    )
    return inserted_df.select(*KEY, "device_type", "granularity", "source", PRODUCTION)
