"""Consistency checks across the topics, lake and serving store, and backfill planning for data gaps."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import METRIC_COLUMNS, METRIC_GROUPS
from wattloom.functions.columns import to_struct
from wattloom.functions.epochs import DAY, to_epoch_seconds, in_time_range
from wattloom.functions.readings import reading_day, reading_time
from wattloom.operators.frames import union_all
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed, latest_per_key
from wattloom.operators.messages import decode, valid_messages
from wattloom.operators.pruning import prune_to_batch
from wattloom.schemas import KEY, READING
from wattloom.sources.scratch import materialize
from wattloom.tiers import REALTIME, Tier


def compare_high_water_marks(
    devices: DataFrame,
    lake: Mapping[Tier, DataFrame],
    serving: Mapping[Tier, DataFrame],
) -> DataFrame:
    """Return serving's tier and device high-water marks and the lake key count above each, per tier and device."""

    def select_keys(tier: Tier, df: DataFrame) -> DataFrame:
        return keyed(df).select(F.lit(tier.name).alias("tier"), *KEY)

    group_keys = ["tier", "device_sn"]
    serving_keys = union_all(select_keys(tier, df) for tier, df in serving.items())
    device_marks = materialize(
        serving_keys.groupBy(group_keys).agg(F.max(reading_time()).alias("device_mark"))
    )
    tier_marks = device_marks.groupBy("tier").agg(
        F.max("device_mark").alias("tier_mark")
    )
    marks = materialize(
        devices.select(
            F.explode(F.lit([tier.name for tier in serving])).alias("tier"), "device_sn"
        )
        .join(F.broadcast(tier_marks), "tier", "left")
        .join(device_marks, group_keys, "left")
        .fillna(0)
    )
    lake_keys = {tier: select_keys(tier, df) for tier, df in lake.items()}
    all_lake_keys = union_all(
        keys if tier.is_intraday else keys.distinct()
        for tier, keys in lake_keys.items()
    )
    pending_counts = (
        lookup_join(all_lake_keys, marks, group_keys)
        .groupBy(group_keys)
        .agg(
            *(
                F.count_if(reading_time() > F.col(mark)).alias(f"above_{mark}")
                for mark in ("tier_mark", "device_mark")
            )
        )
    )
    return marks.join(pending_counts, group_keys, "left").fillna(0)


def detect_drift(lake: DataFrame, serving: DataFrame) -> DataFrame:
    """Return keys in serving's time range that are missing from one store or differ, with the differing columns."""
    min_time, max_time = serving.agg(
        F.min(reading_time()), F.max(reading_time())
    ).first()
    value_columns = [name for name in READING.names if name not in KEY]
    lake_in_range = keyed(lake).where(
        reading_time().between(F.lit(min_time), F.lit(max_time))
    )
    joined = lake_in_range.select(*KEY, to_struct(value_columns).alias("lake")).join(
        serving.select(*KEY, to_struct(value_columns).alias("serving")),
        list(KEY),
        "full",
    )
    status = (
        F.when(F.isnull("serving"), "lake_only")
        .when(F.isnull("lake"), "serving_only")
        .otherwise("differs")
    )
    mismatch_sql = ", ".join(
        f"if(lake.{name} <=> serving.{name}, null, '{name}')" for name in value_columns
    )
    differing_columns = F.when(
        status == "differs", F.expr(f"array_compact(array({mismatch_sql}))")
    )
    return (
        joined.where(~F.col("lake").eqNullSafe(F.col("serving")))
        .select(*KEY, status.alias("status"), differing_columns.alias("differing"))
        .withColumn("differing_count", F.array_size("differing"))
        .withColumn("differing_columns", F.array_join("differing", ","))
        .drop("differing")
    )


def compute_overwrite_loss(intraday_messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Count the live lake values that loading these history messages would null out or change, per device and day."""

    def count_values_where(condition: str) -> Column:
        terms = (
            f"if({condition.format(old=f'old.{name}', new=f'new.{name}')}, 1, 0)"
            for name in METRIC_COLUMNS
        )
        return F.sum(F.expr(" + ".join(terms)))

    decoded = valid_messages(decode(intraday_messages)).select(
        *KEY, "message_id", to_struct(METRIC_COLUMNS).alias("new")
    )
    incoming = materialize(latest_per_key(decoded))
    return (
        prune_to_batch(lake, incoming)
        .where(F.col("source") == REALTIME)
        .select(*KEY, "device_state", to_struct(METRIC_COLUMNS).alias("old"))
        .join(incoming, list(KEY))
        .groupBy("device_sn", reading_day())
        .agg(
            F.count("*").alias("replaced_rows"),
            F.count("device_state").alias("states_lost"),
            count_values_where("{old} is not null and {new} is null").alias(
                "values_blanked"
            ),
            count_values_where("{old} != 0 and {new} is null").alias("nonzero_blanked"),
            count_values_where("{old} != {new}").alias("values_changed"),
        )
    )


def plan_gap_requests(
    devices: DataFrame, lake: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Plan intraday backfill requests for days missing within a device's history and for null metric groups."""
    null_group_counts = F.array(
        *(
            F.count_if(F.coalesce(*(metric.column for metric in group)).isNull())
            for group in METRIC_GROUPS.values()
        )
    )
    device_days = (
        lake.where(
            in_time_range(
                reading_time(),
                to_epoch_seconds(first_day),
                to_epoch_seconds(last_day) + DAY,
            )
        )
        .groupBy("device_sn", reading_day())
        .agg(null_group_counts.alias("lost_groups"))
        .join(devices, "device_sn", "left_semi")
    )
    day = F.col("reading_day")
    gap_end = F.date_sub(
        F.lead(day).over(Window.partitionBy("device_sn").orderBy(day)), 1
    )
    is_missing = F.col("period") != day
    affected_counts = F.when(
        is_missing, F.array_repeat(F.lit(0), len(METRIC_GROUPS))
    ).otherwise(F.col("lost_groups"))
    return (
        device_days.withColumn("until", F.coalesce(gap_end, day))
        .withColumn("period", F.explode(F.sequence(day, "until")))
        .select("*", F.posexplode(affected_counts).alias("position", "affected_rows"))
        .where(is_missing | (F.col("affected_rows") > 0))
        .select(
            "device_sn",
            F.col("period").cast("string").alias("period_label"),
            (F.col("position") + 1).alias("metric_group"),
            F.when(is_missing, "missing_day")
            .otherwise("missing_group")
            .alias("reason"),
            "affected_rows",
        )
    )
