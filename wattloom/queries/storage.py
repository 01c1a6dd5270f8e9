"""Queries over the stored tables: latest rows, key checks, partition layout and maintenance."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics import consistency, inspection
from wattloom.functions.columns import collection_literal
from wattloom.functions.epochs import to_epoch_seconds
from wattloom.functions.readings import reading_time
from wattloom.operators.frames import union_all
from wattloom.operators.keyed import find_key_violations
from wattloom.parallel import for_each_tier, raise_on_failures
from wattloom.plans import maintenance
from wattloom.queries.sandbox import SNAPSHOT_TIME, restore_warehouse
from wattloom.sources.scratch import materialize
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.tables import ParquetTable
from wattloom.sources.warehouse import union_tiers
from wattloom.tiers import DAILY, INTRADAY, PERIOD_TIERS, TIERS, Tier, get_tier_by_name

_CHUNK_KEY = ["tier", "chunk_start"]


def latest_readings(
    spark: SparkSession, folder: str, tier: str = INTRADAY.name
) -> DataFrame:
    """Return the five latest rows in a lake tier. Raise an error if the tier is unknown."""
    selected_tier = get_tier_by_name(tier)
    return inspection.get_latest_rows(
        Snapshot(spark, folder).lake(selected_tier), selected_tier
    )


def latest_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest totals from each of the daily, monthly and yearly lake tables."""
    return union_tiers(
        {tier: latest_readings(spark, folder, tier.name) for tier in PERIOD_TIERS}
    )


def lookup_by_device(
    spark: SparkSession,
    folder: str,
    serial: str = "TB000000001",
    start: datetime = datetime(2026, 9, 29, 6, tzinfo=UTC),
    end: datetime = datetime(2026, 10, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Return a device's serving rows in [`start`, `end`). Defaults to two days of test bench readings."""
    serving_table = restore_warehouse(
        Snapshot(spark, folder), serving=[INTRADAY]
    ).serving[INTRADAY]
    return serving_table.read_between(
        to_epoch_seconds(start), to_epoch_seconds(end)
    ).where(F.col("device_sn") == serial)


def check_key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate lake keys that would violate the serving tables' key constraints."""
    snapshot = Snapshot(spark, folder)
    intraday_df = union_tiers({INTRADAY: find_key_violations(snapshot.lake())})
    return intraday_df.unionByName(
        find_key_violations(snapshot.table("lake_totals"), within=["tier"])
    )


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving high-water marks per tier and device, with the number of lake keys above each."""
    snapshot = Snapshot(spark, folder)
    return consistency.compare_high_water_marks(
        snapshot.table("devices"),
        lake={tier: snapshot.lake(tier) for tier in TIERS},
        serving={tier: snapshot.serving(tier) for tier in TIERS},
    )


def lake_serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that differ between the lake and serving tables."""
    snapshot = Snapshot(spark, folder)
    return consistency.detect_drift(snapshot.lake(), snapshot.serving())


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run idempotent creation of all eight tables twice, with two prepopulated, and return stored schemas and row counts."""
    warehouse = restore_warehouse(
        Snapshot(spark, folder), lake=[INTRADAY], serving=[DAILY]
    )
    warehouse.ensure()
    warehouse.ensure()

    def describe_table(store: str, tier: Tier, table: ParquetTable) -> DataFrame:
        columns = [
            {
                "column_no": position,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
            }
            for position, field in enumerate(table.stored_schema(), start=1)
        ]
        column_metadata = F.inline(
            collection_literal(
                columns,
                "array<struct<column_no: int, column_name: string, data_type: string>>",
            )
        )
        count_df = table.read().agg(F.count("*").alias("row_count"))
        return count_df.select(
            F.lit(store).alias("store"),
            F.lit(tier.name).alias("tier"),
            column_metadata,
            "row_count",
        )

    return union_all(describe_table(*entry) for entry in warehouse.tier_tables())


def partition_by_time_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Partition each serving tier by its chunk interval and list the resulting chunks."""
    return maintenance.list_chunks(
        restore_warehouse(Snapshot(spark, folder), serving=TIERS).serving
    )


def compact_aged_chunks(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compact serving chunks past the age threshold and list every chunk with its size before and after."""
    warehouse = restore_warehouse(Snapshot(spark, folder), serving=TIERS)
    before_df = materialize(
        maintenance.get_chunk_storage_stats(warehouse.serving).selectExpr(
            *_CHUNK_KEY, "bytes as bytes_before"
        )
    )
    raise_on_failures(
        for_each_tier(
            spark, maintenance.ServingMaintenance(warehouse, now).compact, TIERS
        )
    )
    after_df = maintenance.list_chunks(warehouse.serving).join(
        maintenance.get_chunk_storage_stats(warehouse.serving), _CHUNK_KEY
    )
    return after_df.join(before_df, _CHUNK_KEY).select(
        *_CHUNK_KEY,
        "compacted",
        "row_count",
        "device_count",
        "bytes_before",
        F.col("bytes").alias("bytes_after"),
    )


def apply_retention(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Drop expired serving chunks and list every chunk with its row count before and after."""
    warehouse = restore_warehouse(Snapshot(spark, folder), serving=TIERS)

    def count_rows_by_chunk(alias: str) -> DataFrame:
        return (
            maintenance.chunked_keys(warehouse.serving)
            .groupBy(*_CHUNK_KEY, "chunk_end")
            .agg(F.count("*").alias(alias))
        )

    before_df = materialize(count_rows_by_chunk("rows_before"))
    raise_on_failures(
        for_each_tier(
            spark, maintenance.ServingMaintenance(warehouse, now).drop_expired, TIERS
        )
    )
    return before_df.join(
        count_rows_by_chunk("left"), [*_CHUNK_KEY, "chunk_end"], "left"
    ).select(
        *_CHUNK_KEY,
        "chunk_end",
        F.isnull("left").alias("dropped"),
        "rows_before",
        F.zeroifnull("left").alias("rows_after"),
    )


def run_maintenance(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run all daily serving maintenance and report row counts and changes per chunk."""
    warehouse = restore_warehouse(Snapshot(spark, folder), lake=TIERS, serving=TIERS)

    def count_rows_by_chunk(
        dfs_by_tier: Mapping[Tier, DataFrame], alias: str
    ) -> DataFrame:
        chunk_starts = {
            tier: tier.chunks.span_start(reading_time()).alias("chunk_start")
            for tier in dfs_by_tier
        }
        chunks_df = union_tiers(
            {tier: df.select(chunk_starts[tier]) for tier, df in dfs_by_tier.items()}
        )
        return chunks_df.groupBy(_CHUNK_KEY).agg(F.count("*").alias(alias))

    def count_serving_rows(alias: str) -> DataFrame:
        return count_rows_by_chunk(
            {tier: table.read() for tier, table in warehouse.serving.items()}, alias
        )

    counts_df = materialize(count_serving_rows("rows_before"))
    job = maintenance.ServingMaintenance(warehouse, now)
    raise_on_failures(job.run())
    updated_df = count_rows_by_chunk(
        {tier: df.where("action = 'update'") for tier, df in job.changes.items()},
        "rows_updated",
    )
    counts_df = (
        counts_df.join(count_serving_rows("rows_after"), _CHUNK_KEY, "full")
        .join(updated_df, _CHUNK_KEY, "left")
        .fillna(0)
    )
    return counts_df.selectExpr(
        *_CHUNK_KEY,
        "rows_before",
        "greatest(rows_before - rows_after, 0) as rows_dropped",
        "greatest(rows_after - rows_before, 0) as rows_inserted",
        "rows_updated",
        "rows_after",
    )
