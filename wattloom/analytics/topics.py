"""Topic analytics: message volume, missing offsets, arrival lag, heavy hitters and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import TOTAL_COLUMNS
from wattloom.functions.columns import to_struct, translate
from wattloom.functions.epochs import HOUR, floor_to
from wattloom.functions.readings import reading_time
from wattloom.operators.frames import stack
from wattloom.operators.keyed import latest_per_key
from wattloom.operators.messages import decode, first_arrivals, valid_messages
from wattloom.operators.series import Series, quantile_slices, find_runs
from wattloom.schemas import KEY, READING
from wattloom.sources.scratch import materialize
from wattloom.tiers import LIVE_TOPIC, PERIOD_TIERS

_LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def _arrival_hour() -> Column:
    return floor_to(F.unix_seconds("appended_at"), HOUR).alias("hour_start")


def summarize_offsets(messages: DataFrame) -> DataFrame:
    """Summarize message volume and missing offsets for each topic partition.

    Uses two bitmaps of 64-bit words to avoid a sort. Each message sets its own offset in the first and the
    next offset in the second; a contiguous range starts wherever a bit is set only in the first.
    """
    size = F.coalesce(F.octet_length("body"), F.lit(0))
    offset_markers = messages.select(
        "topic",
        "partition_no",
        stack(
            offset=[F.col("offset_no"), F.col("offset_no") + 1],
            size=[size, F.lit(None).cast("int")],
        ),
    )
    is_message_offset = F.isnotnull("size")
    bit = F.expr("shiftleft(1L, int(offset & 63))")
    present, preceded = (
        F.bit_or(F.when(condition, bit).otherwise(0))
        for condition in (is_message_offset, ~is_message_offset)
    )
    word_stats = offset_markers.groupBy(
        "topic", "partition_no", F.shiftright("offset", 6)
    ).agg(
        F.count("size").alias("messages"),
        F.min("offset").alias("lowest"),
        F.max("offset").alias("after_highest"),
        F.bit_count(present.bitwiseAND(F.bitwise_not(preceded))).alias("stretches"),
        F.count_if(F.col("size") == 0).alias("empty_bodies"),
        F.sum("size").alias("body_bytes"),
    )
    return word_stats.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("messages"),
        F.min("lowest").alias("first_offset"),
        (F.max("after_highest") - 1).alias("last_offset"),
        (F.max("after_highest") - F.min("lowest") - F.sum("messages")).alias(
            "missing_offsets"
        ),
        (F.sum("stretches") - 1).alias("holes"),
        F.sum("empty_bodies").alias("empty_bodies"),
        F.sum("body_bytes").alias("body_bytes"),
    )


def summarize_hourly_batches(messages: DataFrame) -> DataFrame:
    """Count messages per topic and arrival hour, split into invalid messages, duplicates, new keys and known keys."""
    is_valid = F.isnull("reason")
    key_columns = [F.when(is_valid, F.col(name)).alias(name) for name in KEY]
    key_counts = (
        decode(messages, metrics=())
        .groupBy("topic", _arrival_hour(), *key_columns)
        .count()
    )
    # After the aggregation, each key has at most one row per hour.
    is_first = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("topic", *KEY)
    )
    has_key = F.isnotnull("device_sn")
    count = F.col("count")
    return (
        key_counts.withColumn("is_first", is_first)
        .groupBy("topic", "hour_start")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(F.when(has_key, 0).otherwise(count)).alias("unusable"),
            F.sum(F.when(has_key, count - 1).otherwise(0)).alias("repeats"),
            F.count_if(has_key & F.col("is_first")).alias("new_keys"),
            F.count_if(has_key & ~F.col("is_first")).alias("known_keys"),
        )
    )


def compute_arrival_lag(live_messages: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from collection to first arrival, by arrival hour. Quantiles are approximate."""
    lag = F.try_subtract(F.unix_seconds("appended_at"), reading_time())
    quantiles = F.percentile_approx(lag, list(_LAG_QUANTILES.values()))
    return (
        first_arrivals(live_messages)
        .groupBy(_arrival_hour())
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lag < 0).alias("early_readings"),
            F.max(lag).alias("max_lag"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the devices that sent more than `share` of a topic's valid messages.

    Map-side partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = materialize(
        valid_messages(decode(messages, metrics=()))
        .groupBy("topic", "device_sn")
        .count()
    )
    topic_totals = counts.groupBy("topic").agg(F.sum("count").alias("topic_total"))
    heavy_hitters = counts.join(F.broadcast(topic_totals), "topic").where(
        F.col("count") > F.col("topic_total") * share
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_messages")


def merge_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate readings across the live and intraday topics, keeping the latest message for each key."""
    is_live = F.col("topic") == LIVE_TOPIC
    counts = [
        F.count_if(is_live).alias("live_messages"),
        F.count_if(~is_live).alias("history_messages"),
    ]
    return latest_per_key(valid_messages(decode(messages)), also=counts).selectExpr(
        *READING.names, "live_messages", "history_messages"
    )


def build_totals_history(period_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each period's reported totals, with a validity interval for each version."""
    tier = translate(F.col("topic"), {tier.topic: tier.name for tier in PERIOD_TIERS})
    reported = valid_messages(decode(period_messages, TOTAL_COLUMNS)).withColumn(
        "tier", tier
    )
    series = Series(
        ("tier", *KEY), "message_id", quantile_slices(period_messages, "message_id")
    )
    versions = find_runs(
        reported,
        series,
        to_struct(TOTAL_COLUMNS),
        carry=("appended_at", *TOTAL_COLUMNS),
    )
    return versions.select(
        *series.keys,
        F.col("run_no").cast("int").alias("version_no"),
        *(f"first.{name}" for name in TOTAL_COLUMNS),
        F.col("length").alias("messages"),
        F.col("first.appended_at").alias("valid_from"),
        F.col("next.appended_at").alias("valid_to"),
    )
