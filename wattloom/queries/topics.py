"""Queries over the retained messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics import consistency, topics
from wattloom.operators import messages
from wattloom.operators.keyed import keyed
from wattloom.queries.sandbox import restore_warehouse
from wattloom.sources import scratch
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import FileTopics
from wattloom.tiers import DATA_TOPICS, INTRADAY, LIVE_TOPIC, PERIOD_TOPICS


def scan_topic_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Report message volume and lost messages for each topic partition."""
    return topics.summarize_offsets(Snapshot(spark, folder).table("topic_messages"))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine data messages with no valid key, keeping their raw payloads, and list them with the rejection reason."""
    snapshot = Snapshot(spark, folder)
    quarantine_table = restore_warehouse(snapshot).refused_messages
    with scratch.staged(
        messages.invalid_messages(
            messages.decode(snapshot.read(*DATA_TOPICS), metrics=())
        )
    ) as invalid_df:
        quarantine_table.insert_absent(invalid_df)
    return quarantine_table.read().select(
        "message_id", "topic", "partition_no", "offset_no", "reason"
    )


def unify_backfill_and_live(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the live and history topics into a single intraday table."""
    return topics.merge_readings(
        Snapshot(spark, folder).read(LIVE_TOPIC, INTRADAY.topic)
    )


def republish_lake_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the intraday lake table to bootstrap a new consumer, then read back and return the messages."""
    target = FileTopics(scratch.create_scratch_folder(spark, "topics"))
    target.publish(
        messages.encode_stored(keyed(Snapshot(spark, folder).lake())), "lake"
    )
    body = F.col("body").cast("string")
    return target.read(LIVE_TOPIC, INTRADAY.topic).select(
        F.col("key").alias("device_sn"),
        messages.header("collection_time", "bigint"),
        "topic",
        F.size(F.json_object_keys(body)).alias("member_count"),
        body.alias("body"),
    )


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid messages, duplicates, new keys and previously seen keys per data topic and hour."""
    return topics.summarize_hourly_batches(Snapshot(spark, folder).read(*DATA_TOPICS))


def period_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revision history of each daily, monthly and yearly total reported by the service."""
    return topics.build_totals_history(Snapshot(spark, folder).read(*PERIOD_TOPICS))


def backfill_overwrite_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report the values in live lake rows that an intraday backfill would null out or change. Nothing is written."""
    snapshot = Snapshot(spark, folder)
    return consistency.compute_overwrite_loss(
        snapshot.read(INTRADAY.topic), snapshot.lake()
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lag between collection and topic arrival for live readings, per hour."""
    return topics.compute_arrival_lag(Snapshot(spark, folder).read(LIVE_TOPIC))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that account for more than 1% of a topic's messages."""
    return topics.find_heavy_hitters(Snapshot(spark, folder).read(*DATA_TOPICS))
