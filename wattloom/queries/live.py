"""Queries over raw live poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics import inspection, responses
from wattloom.catalog import METRIC_COLUMNS
from wattloom.operators import history, live
from wattloom.operators.keyed import latest_per_key
from wattloom.operators.messages import decode, header
from wattloom.plans.live_ingest import LiveIngest, dead_letter_table
from wattloom.schemas import KEY
from wattloom.sources import scratch
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import FileTopics
from wattloom.streaming import runner
from wattloom.streaming.replay import Replay
from wattloom.tiers import LIVE_TOPIC, REALTIME


def _read_polls(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("live_polls")


def latest_from_raw_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet's five latest valid readings, parsed directly from the raw responses."""
    readings_df = live.readings(
        live.validate_polls(_read_polls(spark, folder)), "poll_id"
    )
    summary_df = readings_df.select(
        "poll_id", "entry_no", *KEY, "device_type", *inspection.SUMMARY_METRICS
    )
    return inspection.get_latest_rows(
        latest_per_key(summary_df, F.struct("poll_id", "entry_no")).withColumn(
            "source", F.lit(REALTIME)
        )
    )


def ingest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all polls and return the readings from the live topic with their source poll ID and entry number."""
    root = scratch.create_scratch_folder(spark, "collector")
    topics = FileTopics(root / "topics")
    LiveIngest(root, topics).ingest(_read_polls(spark, folder), "snapshot")
    identity_columns = ("device_sn", "device_type", "device_state", "collection_time")
    return decode(topics.read(LIVE_TOPIC)).select(
        header("poll_id", "bigint"),
        header("entry_no", "int"),
        *identity_columns,
        *METRIC_COLUMNS,
    )


def ingest_latest_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected envelopes and entries to the dead-letter table and return its rows."""
    table = dead_letter_table(scratch.create_scratch_folder(spark, "collector"))
    with scratch.staged(
        live.dead_letters(live.validate_polls(_read_polls(spark, folder)))
    ) as rejected_df:
        table.insert_absent(rejected_df)
    return table.read().drop("fetched_at")


def stream_ingest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the polls with a restart halfway through and return each poll's outcome and counts from the sinks."""
    root = scratch.create_scratch_folder(spark, "collector")
    ingest = LiveIngest(root, FileTopics(root / "topics"))
    replay = Replay.in_order_of(_read_polls(spark, folder), "poll_id", batches=2)
    for batch_no in replay.batches:
        replay.deliver(batch_no)
        runner.catch_up(replay.delivered.stream(), ingest, root / "checkpoint")

    published_counts_df = (
        ingest.topics.read(LIVE_TOPIC)
        .groupBy(header("poll_id", "bigint"))
        .agg(F.count("*").alias("published"))
    )
    rejected_counts_df = (
        ingest.dead_letters.read()
        .groupBy("poll_id")
        .agg(F.count("*").alias("dead_letters"))
    )
    outcomes_df = ingest.outcomes.read().select("poll_id", "outcome")
    return (
        outcomes_df.join(published_counts_df, "poll_id", "left")
        .join(rejected_counts_df, "poll_id", "left")
        .fillna(0)
    )


def audit_unmapped_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return live metric names missing from the catalog, with occurrence and device counts."""
    return live.unmapped_names(live.validate_polls(_read_polls(spark, folder)))


def audit_metric_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units reported for each metric in live and history responses."""
    validated_history_df = history.validate_responses(
        Snapshot(spark, folder).table("history_responses")
    )
    return responses.compare_metric_units(
        live.validate_polls(_read_polls(spark, folder)), validated_history_df
    )


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count poll failures by stage and distinct readings from successful polls for each polled device."""
    return responses.summarize_poll_health(
        live.validate_polls(_read_polls(spark, folder))
    )
