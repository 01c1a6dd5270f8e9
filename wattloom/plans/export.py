"""Export a deployment's tables as a snapshot for the predefined queries to run on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.plans.history_backfill import cursor_table, response_journal
from wattloom.sources.files import Location
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import MessageSource
from wattloom.sources.warehouse import Warehouse, read_period_tiers
from wattloom.streaming.poller import poll_journal
from wattloom.tiers import DATA_TOPICS, DEAD_LETTER_TOPIC, INTRADAY


def export_snapshot(
    target: Snapshot,
    devices_df: DataFrame,
    collector_root: Location,
    topics: MessageSource,
    warehouse: Warehouse,
) -> None:
    """Copy every table into a new snapshot. Stop the loader first if its tables are Parquet."""
    tables = {
        "devices": devices_df,
        "backfill_cursors": cursor_table(collector_root).read(),
        "live_polls": poll_journal(collector_root).read(),
        "history_responses": response_journal(collector_root).read(),
        "topic_messages": topics.read(*DATA_TOPICS, DEAD_LETTER_TOPIC),
        "lake_readings": warehouse.lake[INTRADAY].read(),
        "serving_readings": warehouse.serving[INTRADAY].read(),
        "lake_totals": read_period_tiers(warehouse.lake),
        "serving_totals": read_period_tiers(warehouse.serving),
    }
    for name, df in tables.items():
        target.create(name, df)
