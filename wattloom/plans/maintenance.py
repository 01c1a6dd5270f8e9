"""Daily table maintenance. Run it only while no loader is writing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.epochs import DAY, to_epoch_seconds
from wattloom.operators.frames import conform_to_schema, union_all
from wattloom.parallel import TierFailures, for_each_tier
from wattloom.plans import sync
from wattloom.sources.files import Location
from wattloom.sources.snapshot import SnapshotTable
from wattloom.sources.tables import ChunkedTable, TierTable
from wattloom.sources.warehouse import Warehouse, union_tiers
from wattloom.tiers import TIERS, Tier

_MAX_EPOCH = to_epoch_seconds(date.max) + DAY


@dataclass
class ServingMaintenance:
    """Serving table maintenance as of `now`. `retain_for` and `compress_after` override the age thresholds per tier.

    After a run, `changes` holds each period tier's new and restated totals, and `undeleted` lists the expired
    directories that only their owner has permission to delete. The job is idempotent and never writes to the lake.
    """

    warehouse: Warehouse
    now: datetime
    retain_for: Mapping[Tier, relativedelta] = field(default_factory=dict)
    compress_after: Mapping[Tier, relativedelta | None] = field(default_factory=dict)
    changes: dict[Tier, DataFrame] = field(default_factory=dict, init=False)
    undeleted: list[Location] = field(default_factory=list, init=False)

    def run(self) -> TierFailures:
        """Apply retention, repair, then compact. This order avoids rewriting expired chunks or undoing compaction."""

        def maintain_tier(tier: Tier) -> None:
            self.drop_expired(tier)
            self.repair(tier)
            self.compact(tier)

        self.warehouse.ensure()
        return for_each_tier(self.warehouse.root.spark, maintain_tier, TIERS)

    def drop_expired(self, tier: Tier) -> None:
        """Drop the serving chunks that end at or before the tier's retention cutoff."""
        self.undeleted.extend(
            self.warehouse.serving[tier].drop_before(
                self._policy(tier).retained_from(self.now)
            )
        )

    def repair(self, tier: Tier) -> None:
        """Write missing keys and restated totals to retained chunks. Rows dated after year 9999 are quarantined."""
        lake = self.warehouse.lake[tier]
        serving = self.warehouse.serving[tier]
        out_of_range = union_tiers(
            {tier: sync.to_serving_rows(lake.read_between(_MAX_EPOCH), tier)}
        )
        self.warehouse.refused_rows.insert_absent(
            conform_to_schema(out_of_range, self.warehouse.refused_rows.schema)
        )
        retained = lake.read_between(
            to_epoch_seconds(self._policy(tier).retained_from(self.now)), _MAX_EPOCH
        )
        if tier.is_intraday:
            serving.insert_absent(sync.to_serving_rows(retained, tier))
        else:
            self.changes[tier] = sync.propagate_corrections(
                SnapshotTable(retained), serving, tier
            )

    def compact(self, tier: Tier) -> None:
        """Compact the tier's Parquet chunks that ended at least `compress_after` ago."""
        for table in _filter_parquet_tables(self.warehouse.serving[tier]):
            table.compact_before(self._policy(tier).young_from(self.now))

    def _policy(self, tier: Tier) -> Tier:
        retain_for = self.retain_for.get(tier, tier.retain_for)
        return replace(
            tier,
            retain_for=retain_for,
            compress_after=self.compress_after.get(tier, tier.compress_after),
        )


def merge_small_files(warehouse: Warehouse) -> TierFailures:
    """Merge the small files left by micro-batches in the lake and serving tables, without changing any rows."""

    def merge_tier_files(tier: Tier) -> None:
        for table in _filter_parquet_tables(
            warehouse.lake[tier], warehouse.serving[tier]
        ):
            table.merge_small_files()

    return for_each_tier(warehouse.root.spark, merge_tier_files, TIERS)


def _filter_parquet_tables(*tables: TierTable) -> list[ChunkedTable]:
    """Return only the Parquet tables, since Delta and database tables manage their own files."""
    return [table for table in tables if isinstance(table, ChunkedTable)]


def chunked_keys(tables: Mapping[Tier, ChunkedTable]) -> DataFrame:
    """Return the key of every stored row with its tier and chunk boundaries."""
    return union_all(
        table.scan().select(
            F.lit(tier.name).alias("tier"),
            "chunk_start",
            tier.chunks.end(F.col("chunk_start")).alias("chunk_end"),
            "device_sn",
            "collection_time",
        )
        for tier, table in tables.items()
    )


def list_chunks(tables: Mapping[Tier, ChunkedTable]) -> DataFrame:
    """Return the row count, device count and time range of each non-empty chunk."""
    return (
        chunked_keys(tables)
        .groupBy("tier", "chunk_start", "chunk_end")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("device_sn").alias("device_count"),
            F.min("collection_time").alias("first_time"),
            F.max("collection_time").alias("last_time"),
        )
    )


def get_chunk_storage_stats(tables: Mapping[Tier, ChunkedTable]) -> DataFrame:
    """Return the size and compaction status of each non-empty chunk."""
    return union_all(
        table.storage().select(F.lit(tier.name).alias("tier"), "*")
        for tier, table in tables.items()
    )
