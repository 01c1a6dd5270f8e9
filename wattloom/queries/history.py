"""History backfill queries that replay the snapshot's recorded responses instead of calling the API."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.operators import backfill, history
from wattloom.operators.messages import parse_raw_history, header
from wattloom.parallel import raise_on_failures
from wattloom.plans.collector import Collector
from wattloom.plans.history_backfill import BackfillSettings, rejected_response_table
from wattloom.queries.sandbox import SNAPSHOT_TIME
from wattloom.schemas import REQUEST_KEY
from wattloom.sources import scratch
from wattloom.sources.recorded import RecordedHistoryService
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import FileTopics
from wattloom.tiers import INTRADAY, PERIOD_TIERS, Tier


def _read_validated_responses(spark: SparkSession, folder: str) -> DataFrame:
    return history.validate_responses(
        Snapshot(spark, folder).table("history_responses")
    )


def _create_collector(
    snapshot: Snapshot, now: datetime, attempts: int = 1
) -> Collector:
    """Create a collector initialized with the snapshot's cursors.

    With one attempt, each request gets its latest recorded response; with more, its responses are replayed in order.
    """
    root = scratch.create_scratch_folder(snapshot.spark, "collector")
    service = RecordedHistoryService(
        snapshot.table("history_responses"), newest_first=attempts == 1
    )
    collector = Collector(
        root,
        service,
        FileTopics(root / "topics"),
        BackfillSettings(now.date(), attempts=attempts),
    )
    collector.backfill.cursors.append(snapshot.table("backfill_cursors"))
    return collector


def _backfill_and_read_messages(
    snapshot: Snapshot, now: datetime, tiers: Sequence[Tier]
) -> DataFrame:
    collector = _create_collector(snapshot, now)
    raise_on_failures(collector.backfill.run(snapshot.table("devices"), tiers))
    return collector.topics.read(*(tier.topic for tier in tiers))


def validate_history_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected history responses and return every validation result, with counts for valid responses."""
    count_exprs = {
        "record_count": F.array_size("records"),
        "item_count": F.array_size(F.flatten("records.items")),
    }
    counts_df = _read_validated_responses(spark, folder).withColumns(
        {name: expr.cast("bigint") for name, expr in count_exprs.items()}
    )
    validated_df = scratch.materialize(counts_df.drop("envelope", "records"))
    rejected_response_table(
        scratch.create_scratch_folder(spark, "collector")
    ).insert_absent(validated_df.where(history.is_rejected()))
    return validated_df.select("response_id", "verdict", *count_exprs)


def normalize_history_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid history responses into one typed row per metric value."""
    return history.items(_read_validated_responses(spark, folder))


def pivot_source_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot intraday responses into wide rows, using the API metric names as column names."""
    return history.merge_with_api_names(_read_validated_responses(spark, folder))


def resolve_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backfill start period and cursor status (stored, missing or corrupt) per device and tier."""
    snapshot = Snapshot(spark, folder)
    return backfill.resolve_cursors(
        snapshot.table("devices"), snapshot.table("backfill_cursors")
    ).drop("last_period")


def plan_backfill_requests(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all history requests that are due for the fleet."""
    return backfill.build_requests(
        backfill.due_periods(resolve_cursors(spark, folder), now.date())
    )


def fetch_history_with_retries(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Attempt each due request up to three times, stopping on success, and return its final outcome."""
    snapshot = Snapshot(spark, folder)
    job = _create_collector(snapshot, now, attempts=3).backfill
    requests_df = job.requests(job.starts(snapshot.table("devices")))
    with job.fetched(requests_df) as responses_df:
        last_attempts_df = scratch.materialize(
            responses_df.select(
                *REQUEST_KEY, "attempt", "verdict", "response_id", "http_status"
            )
        )
    outcome = (
        F.when(F.isnull("verdict"), "unanswered")
        .when(F.col("verdict") == history.OK, "ok")
        .otherwise("failed")
    )
    attempts = F.coalesce("attempt", F.lit(0))
    return requests_df.join(last_attempts_df, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        attempts.alias("attempts"),
        outcome.alias("outcome"),
        "response_id",
        "http_status",
    )


def advance_cursors(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fetch due periods, save the updated cursors and return the stored cursors with progress counts."""
    snapshot = Snapshot(spark, folder)
    job = _create_collector(snapshot, now).backfill
    start_cursors_df = job.starts(snapshot.table("devices"))
    with job.fetched(job.requests(start_cursors_df)) as responses_df:
        updated_cursors_df = scratch.materialize(
            backfill.advance_cursors(start_cursors_df, responses_df, now.date())
        )
    job.save_cursors(updated_cursors_df)
    return updated_cursors_df.drop("last_period").join(
        job.cursors.read(), list(backfill.CURSOR_KEY), "left"
    )


def ingest_history_intraday(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill intraday history and read the published readings back from their topic in wide format."""
    messages_df = _backfill_and_read_messages(Snapshot(spark, folder), now, [INTRADAY])
    return parse_raw_history(
        messages_df, METRIC_COLUMNS, header("requested_sn"), header("period_label")
    )


def ingest_history_periods(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill daily, monthly and yearly totals and read them back from their topics."""
    messages_df = _backfill_and_read_messages(
        Snapshot(spark, folder), now, PERIOD_TIERS
    )
    return parse_raw_history(
        messages_df,
        TOTAL_COLUMNS,
        "topic",
        header("requested_sn"),
        header("period_label"),
    )


def run_collector(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the collector end to end (four backfill tiers, then live polls) and return published message counts."""
    snapshot = Snapshot(spark, folder)
    collector = _create_collector(snapshot, now)
    raise_on_failures(
        collector.run(
            snapshot.table("devices"), snapshot.table("live_polls"), "snapshot"
        )
    )
    return collector.published_counts()
