"""The loader's tables: a lake table and a serving table per tier, plus the quarantine tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom import schemas
from wattloom.operators.frames import union_all
from wattloom.sources.files import Location
from wattloom.sources.layouts import (
    DayChunks,
    SubdividedDayChunks,
    HashBuckets,
    TimeChunks,
)
from wattloom.sources.tables import (
    ChunkedTable,
    ParquetTable,
    ReadableTable,
    ServingTable,
    TierTable,
)
from wattloom.tiers import PERIOD_TIERS, TIERS, Tier

_ARRIVAL_DAY_LAYOUT = DayChunks(1, "unix_seconds(appended_at)")
_LINEAGE_FIELDS = {"message_id": schemas.BIGINT, "arrival": schemas.APPEND_POSITION}


class Warehouse:
    """Tables under one root directory. The lake applies every update; serving keeps the first version it receives.

    Tables default to chunked Parquet unless a `lake` or `serving` factory is given. Intraday chunks have one partition
    per `part_hours` hours, which is the unit an update rewrites. `trace` names a source message column to store with
    each Parquet lake row for lineage: `message_id`, or `arrival` for an unkeyed topic.
    """

    def __init__(
        self,
        root: Location,
        lake: Callable[[Tier], TierTable] | None = None,
        serving: Callable[[Tier], ServingTable] | None = None,
        trace: str | None = None,
        part_hours: int = SubdividedDayChunks.hours,
    ):
        lineage_fields = {trace: _LINEAGE_FIELDS[trace]} if trace else {}

        def get_layout(tier: Tier) -> TimeChunks:
            return (
                replace(tier.chunks, hours=part_hours)
                if tier.is_intraday
                else tier.chunks
            )

        def build_lake_table(tier: Tier) -> ChunkedTable:
            lake_schema = schemas.schema(tier.lake_schema, **lineage_fields)
            return ChunkedTable(
                root / "lake" / tier.name, lake_schema, get_layout(tier)
            )

        def build_serving_table(tier: Tier) -> ChunkedTable:
            return ChunkedTable(
                root / "serving" / tier.name, tier.serving_schema, get_layout(tier)
            )

        self.trace = trace
        self.root = root
        self.lake = {tier: (lake or build_lake_table)(tier) for tier in TIERS}
        self.serving = {tier: (serving or build_serving_table)(tier) for tier in TIERS}
        self.refused_messages = ChunkedTable(
            root / "quarantine" / "messages",
            schemas.schema(schemas.MESSAGE, reason=schemas.STRING),
            _ARRIVAL_DAY_LAYOUT,
            key=("topic", "message_id"),
        )
        self.refused_dead_letters = ChunkedTable(
            root / "quarantine" / "dead_letters",
            schemas.schema(
                schemas.MESSAGE,
                entry_no=schemas.INT,
                device_sn=schemas.STRING,
                error_code=schemas.STRING,
                _error=schemas.STRING,
            ),
            _ARRIVAL_DAY_LAYOUT,
            key=("message_id", "entry_no"),
        )
        self.refused_rows = ParquetTable(
            root / "quarantine" / "rows",
            schemas.schema(schemas.READING, tier=schemas.STRING),
            HashBuckets("tier", 1),
            key=("tier", *schemas.KEY),
        )

    def tier_tables(self) -> Iterator[tuple[str, Tier, TierTable]]:
        for store, tables in (("lake", self.lake), ("serving", self.serving)):
            for tier, table in tables.items():
                yield store, tier, table

    def ensure(self) -> None:
        """Create any missing tables, preserving existing ones."""
        quarantine_tables = (
            self.refused_messages,
            self.refused_dead_letters,
            self.refused_rows,
        )
        for table in (*self.lake.values(), *self.serving.values(), *quarantine_tables):
            table.ensure()

    def checkpoint(self, stream_name: str) -> Location:
        return self.root / "checkpoints" / stream_name


def union_tiers(dfs_by_tier: Mapping[Tier, DataFrame]) -> DataFrame:
    """Union the per-tier DataFrames, adding a leading `tier` column."""
    return union_all(
        df.select(F.lit(tier.name).alias("tier"), "*")
        for tier, df in dfs_by_tier.items()
    )


def read_period_tiers(tables: Mapping[Tier, ReadableTable]) -> DataFrame:
    return union_tiers({tier: tables[tier].read() for tier in PERIOD_TIERS})
