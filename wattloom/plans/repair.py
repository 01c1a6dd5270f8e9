"""Idempotent repairs that fill in missing lake data without overwriting existing values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.analytics.keys import correct_serials
from wattloom.catalog import DAILY_PRODUCTION, METRIC_COLUMNS, PRODUCTION
from wattloom.functions.columns import to_struct
from wattloom.functions.epochs import DAY, EARLIEST, to_epoch_seconds, floor_to
from wattloom.functions.numbers import is_finite
from wattloom.functions.readings import reading_time
from wattloom.operators.frames import conform_to_schema
from wattloom.operators.keyed import keyed
from wattloom.operators.pruning import prune_to_batch
from wattloom.plans.load import prepare_batch
from wattloom.schemas import KEY, READING
from wattloom.sources.scratch import materialize, staged
from wattloom.sources.tables import ReadableTable, TierTable
from wattloom.sources.topics import MessageSource
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import DAILY, DERIVED, INTRADAY

_PROVENANCE_COLUMNS = ("device_type", "device_state", "granularity", "source")


def patch_intraday(warehouse: Warehouse, source: MessageSource) -> DataFrame:
    """Load intraday history, only filling null metrics and inserting missing readings.

    A regular load overwrites entire rows, which nulls the device state of live readings and any metrics from a
    failed metric group. Returns each changed key with its `action` (insert or patch) and `values_added` count.
    """
    lake = warehouse.lake[INTRADAY]
    values_added_sql = " + ".join(
        f"int(old.{name} is null and {name} is not null)" for name in METRIC_COLUMNS
    )
    with prepare_batch(source.read(INTRADAY.topic)) as batch:
        batch.quarantine(warehouse)
        incoming = batch.rows(INTRADAY.topic)
        existing = prune_to_batch(lake.read(), incoming)
        matched = existing.join(incoming, list(KEY), "left_semi").select(
            *KEY, to_struct(READING.names).alias("old")
        )
        changes = materialize(
            incoming.join(matched, list(KEY), "left")
            .selectExpr(
                *KEY,
                *(
                    f"if(old is null, {name}, old.{name}) as {name}"
                    for name in _PROVENANCE_COLUMNS
                ),
                *(f"coalesce(old.{name}, {name}) as {name}" for name in METRIC_COLUMNS),
                "if(old is null, 'insert', 'patch') as action",
                f"{values_added_sql} as values_added",
            )
            .where("action = 'insert' or values_added > 0")
        )
    lake.upsert(changes)
    return changes.select(*KEY, "action", "values_added")


def fill_daily_totals(
    intraday: ReadableTable,
    daily: TierTable,
    devices: DataFrame,
    today: date,
    since: date | None = None,
) -> None:
    """Derive missing totals for completed days from the maximum daily production counter in their readings.

    Readings and totals with a misspelled serial are attributed to the matching device in `devices`. New rows have
    source `derived` and are overwritten if the service later reports a total. Days before `since` are not read.
    """
    time_range = (
        to_epoch_seconds(since) if since else EARLIEST,
        to_epoch_seconds(today),
    )
    counters = keyed(intraday.read_between(*time_range)).where(
        is_finite(DAILY_PRODUCTION)
    )
    readings = correct_serials(
        counters.select(*KEY, "device_type", DAILY_PRODUCTION), devices
    )
    # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of rows.
    reported_keys = correct_serials(
        daily.read_between(*time_range).select(*KEY), devices
    ).hint("merge")
    timestamped_type = F.when(
        F.isnotnull("device_type"), F.struct(reading_time(), "device_type")
    )
    totals = readings.groupBy(
        "device_sn", floor_to(reading_time(), DAY).alias("day_start")
    ).agg(
        F.max(timestamped_type)["device_type"].alias("device_type"),
        F.max(DAILY_PRODUCTION).alias(PRODUCTION),
        F.lit(DAILY.granularity).alias("granularity"),
        F.lit(DERIVED).alias("source"),
    )
    missing = keyed(totals.withColumnRenamed("day_start", "collection_time")).join(
        reported_keys, list(KEY), "left_anti"
    )
    with staged(conform_to_schema(missing, DAILY.lake_schema)) as derived_totals:
        daily.insert_absent(derived_totals)
