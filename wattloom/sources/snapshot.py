"""Point-in-time snapshots of a deployment's tables, each stored as a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.functions.epochs import in_time_range
from wattloom.tiers import INTRADAY, Tier

_TIER_SCHEMA = schemas.schema(tier=schemas.STRING)

TABLE_SCHEMAS: dict[str, StructType] = {
    "devices": schemas.DEVICE,
    "backfill_cursors": schemas.CURSOR,
    "live_polls": schemas.LIVE_POLL,
    "history_responses": schemas.HISTORY_RESPONSE,
    "topic_messages": schemas.MESSAGE,
    "lake_readings": schemas.READING,
    "serving_readings": schemas.SERVING_READING,
    "lake_totals": schemas.schema(_TIER_SCHEMA, schemas.PERIOD_TOTAL),
    "serving_totals": schemas.schema(_TIER_SCHEMA, schemas.SERVING_PERIOD_TOTAL),
}
# Optional external tables that can be added to the snapshot folder for queries that declare them as inputs.
EXTRA_TABLE_SCHEMAS: dict[str, StructType] = {
    "archived_totals": TABLE_SCHEMAS["lake_totals"],
    "device_sites": schemas.DEVICE_SITE,
    "site_irradiation": schemas.SITE_IRRADIATION,
}


@dataclass(frozen=True)
class SnapshotTable:
    """An adapter that lets read-only jobs use a snapshot table in place of a stored table."""

    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows

    def read_between(self, start: int, end: int | None = None) -> DataFrame:
        return self.rows.where(in_time_range(F.col("collection_time"), start, end))


@dataclass(frozen=True)
class Snapshot:
    """A set of immutable tables. Its retained messages can be consumed like any other topic source."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(
            (TABLE_SCHEMAS | EXTRA_TABLE_SCHEMAS)[name]
        ).parquet(self._path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Write a snapshot table. Fail if it already exists."""
        df.select(TABLE_SCHEMAS[name].names).write.parquet(self._path(name))

    def lake(self, tier: Tier = INTRADAY) -> DataFrame:
        return self._tier_table("lake", tier)

    def serving(self, tier: Tier = INTRADAY) -> DataFrame:
        return self._tier_table("serving", tier)

    def read(self, *topics: str) -> DataFrame:
        return self.table("topic_messages").where(F.col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGE)
        messages = reader.parquet(
            self._path("topic_messages"), recursiveFileLookup=True
        )
        return messages.where(F.col("topic").isin(*topics))

    def _tier_table(self, store: str, tier: Tier) -> DataFrame:
        if tier.is_intraday:
            return self.table(f"{store}_readings")
        return (
            self.table(f"{store}_totals").where(F.col("tier") == tier.name).drop("tier")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
