"""Isolated, writable copies of a snapshot's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wattloom.parallel import parallel_map
from wattloom.sources import scratch
from wattloom.sources.files import Location
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import Tier

# Assumed as-of time of a snapshot, unless overridden by a query argument.
SNAPSHOT_TIME = datetime(2026, 10, 3, 12, tzinfo=UTC)

# Default number of replay micro-batches for queries whose results do not depend on batching.
REPLAY_BATCHES = 3


def restore_warehouse(
    snapshot: Snapshot,
    lake: Sequence[Tier] = (),
    serving: Sequence[Tier] = (),
    **options,
) -> Warehouse:
    """Create a warehouse with the given tiers restored from the snapshot, leaving its other tables empty."""
    warehouse = Warehouse(
        scratch.create_scratch_folder(snapshot.spark, "warehouse"), **options
    )
    copy_tasks = [(warehouse.lake[tier], snapshot.lake(tier)) for tier in lake]
    copy_tasks += [
        (warehouse.serving[tier], snapshot.serving(tier)) for tier in serving
    ]
    for table, _ in copy_tasks:
        table.ensure()
    parallel_map(snapshot.spark, lambda task: task[0].append(task[1]), copy_tasks)
    return warehouse


def get_artifact_location(
    spark: SparkSession, store: str | None, name: str
) -> Location:
    """Return a location for a new model or table under `store`, or in a scratch folder kept until the application exits."""
    location = (
        Location(spark, store)
        if store
        else scratch.create_scratch_folder(spark, "products")
    ) / name
    if location.exists():
        raise FileExistsError(f"{location} exists already")
    return location
