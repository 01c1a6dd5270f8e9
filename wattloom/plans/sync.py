"""Synchronization of serving tables from the lake."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import PRODUCTION, TOTAL_COLUMNS
from wattloom.functions.columns import to_struct
from wattloom.functions.epochs import to_epoch_seconds, epoch_to_timestamp
from wattloom.operators.keyed import merge_duplicates, keyed
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import ChunkedTable, ReadableTable, TierTable
from wattloom.tiers import Tier

log = logging.getLogger(__name__)


def with_time_column(df: DataFrame) -> DataFrame:
    """Prepend the `time` timestamp column used by serving tables."""
    return df.select(epoch_to_timestamp(F.col("collection_time")).alias("time"), "*")


def to_serving_rows(lake_rows: DataFrame, tier: Tier) -> DataFrame:
    """Return one serving row per lake key. Only period tiers can contain duplicate keys."""
    keyed_rows = keyed(lake_rows)
    return with_time_column(
        keyed_rows if tier.is_intraday else merge_duplicates(keyed_rows)
    )


def read_high_water_mark(serving: TierTable) -> int:
    """Return serving's high-water mark, or 0 if the read fails. The fallback is safe because inserts are idempotent."""
    try:
        return serving.high_water_mark()
    except Exception:
        log.warning(
            "cannot read the high-water mark; offering the whole lake", exc_info=True
        )
        return 0


def read_above_high_water_mark(table: ReadableTable, high_water_mark: int) -> DataFrame:
    """Return the rows strictly newer than the high-water mark."""
    return table.read_between(high_water_mark).where(
        F.col("collection_time") > high_water_mark
    )


def sync_above_high_water_mark(
    lake: ReadableTable, serving: TierTable, tier: Tier
) -> int:
    """Copy the lake rows strictly newer than serving's high-water mark, and return the mark that was used.

    This reads only the latest chunks, so it misses late-arriving rows. Use `reconcile` to backfill those.
    """
    high_water_mark = read_high_water_mark(serving)
    serving.insert_absent(
        to_serving_rows(read_above_high_water_mark(lake, high_water_mark), tier)
    )
    return high_water_mark


def reconcile(
    lake: ReadableTable, serving: TierTable, tier: Tier, now: datetime
) -> None:
    """Copy all lake rows that are missing from serving and within its retention period."""
    retention_cutoff = to_epoch_seconds(tier.retained_from(now))
    retained = to_serving_rows(lake.read_between(retention_cutoff), tier)
    if isinstance(serving, ChunkedTable):
        serving.insert_absent(retained, since=retention_cutoff)
    else:
        serving.insert_absent(retained)


def propagate_corrections(
    lake: ReadableTable, serving: TierTable, tier: Tier
) -> DataFrame:
    """Upsert a period tier's new and restated totals; return them with their `action` and `old_production`."""
    existing = serving.read().select(*KEY, to_struct(TOTAL_COLUMNS).alias("old"))
    changes = materialize(
        to_serving_rows(lake.read(), tier)
        .join(existing, list(KEY), "left")
        .where(~F.col("old").eqNullSafe(to_struct(TOTAL_COLUMNS)))
        .withColumn("action", F.when(F.isnull("old"), "insert").otherwise("update"))
        .withColumn("old_production", F.col("old")[PRODUCTION])
        .drop("old")
    )
    serving.upsert(changes)
    return changes
