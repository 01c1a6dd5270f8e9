"""Queries that replay the retained messages through the streaming jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.catalog import POWER
from wattloom.functions.epochs import HOUR, to_epoch_seconds, floor_to
from wattloom.operators.frames import union_all
from wattloom.operators.keyed import keyed
from wattloom.parallel import raise_on_failures
from wattloom.plans import sync
from wattloom.plans.loader import Loader
from wattloom.queries.sandbox import REPLAY_BATCHES, SNAPSHOT_TIME, restore_warehouse
from wattloom.schemas import BIGINT, INT, KEY, STRING, schema
from wattloom.sources import scratch
from wattloom.sources.journal import Journal
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import ConsumerSettings, with_arrival_order
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming import runner, views
from wattloom.streaming.dual_write import DualWriter
from wattloom.streaming.offsets import OffsetConsumer
from wattloom.streaming.replay import Replay
from wattloom.tiers import INTRADAY, LIVE_TOPIC

STOP_TIME = datetime(2026, 10, 3, 6, tzinfo=UTC)
OUTAGE_START = datetime(2026, 10, 2, 12, tzinfo=UTC)
JOIN_TIME = datetime(2026, 10, 2, 12, tzinfo=UTC)
LEAVE_TIME = datetime(2026, 10, 2, 15, tzinfo=UTC)


class _UnreachableTable:
    """Table stub that simulates a serving outage."""

    def insert_absent(self, df: DataFrame) -> None:
        raise ConnectionError("serving is unreachable")


def _six_hour_bucket() -> Column:
    return floor_to(F.unix_seconds("appended_at"), 6 * HOUR)


def _run_number(stop: datetime) -> Column:
    return F.when(F.unix_seconds("appended_at") < to_epoch_seconds(stop), 1).otherwise(
        2
    )


def _receipt_journal(warehouse: Warehouse) -> Journal:
    """Return the journal of consumed message counts per key and stream run."""
    journal_schema = schema(
        device_sn=STRING, collection_time=BIGINT, run_no=INT, messages=BIGINT
    )
    return Journal(warehouse.root / "receipts", journal_schema)


def _create_recording_writer(
    warehouse: Warehouse, journal: Journal, run_no: int = 1
) -> DualWriter:
    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.add(batch_df.withColumn("run_no", F.lit(run_no)), f"batch-{batch_id}")

    return DualWriter(warehouse, on_written=record_batch)


def _run_live_stream(
    replay: Replay, handler: runner.BatchHandler, warehouse: Warehouse
) -> None:
    replay.feed(
        runner.follow(
            replay.stream(LIVE_TOPIC),
            handler,
            warehouse.checkpoint("live"),
            every_seconds=0,
        )
    )


def _with_presence_flags(df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per table indicating whether that table contains the row's key."""
    for name, table_df in tables.items():
        # Hash join against only the key columns to avoid sorting the wide rows.
        joined_df = df.join(
            table_df.select(*KEY, F.lit(True).alias(name)).hint("shuffle_hash"),
            list(KEY),
            "left",
        )
        df = joined_df.selectExpr(*df.columns, f"{name} is not null as {name}")
    return df


def stream_dual_write(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the live topic into both stores and return lake rows with non-null keys, flagging those also in serving."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, lake=[INTRADAY], serving=[INTRADAY])
    replay = Replay.in_order_of(snapshot.read(LIVE_TOPIC), "message_id", batches)
    _run_live_stream(replay, DualWriter(warehouse), warehouse)
    return _with_presence_flags(
        keyed(warehouse.lake[INTRADAY].read()),
        in_serving=warehouse.serving[INTRADAY].read(),
    )


def stream_checkpoint_resume(
    spark: SparkSession, folder: str, stop: datetime = STOP_TIME
) -> DataFrame:
    """Stream into an empty lake, stop, resume from the checkpoint, and report each run's message count per key."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, trace="message_id")
    journal = _receipt_journal(warehouse)
    replay = Replay(snapshot.read(LIVE_TOPIC), _run_number(stop))
    for run_no in (1, 2):
        replay.deliver(run_no)
        writer = _create_recording_writer(warehouse, journal, run_no)
        runner.catch_up(replay.stream(LIVE_TOPIC), writer, warehouse.checkpoint("live"))
    count_exprs = (
        F.sum(F.when(F.col("run_no") == run_no, F.col("messages")).otherwise(0)).alias(
            f"run{run_no}_messages"
        )
        for run_no in (1, 2)
    )
    lake_df = warehouse.lake[INTRADAY].read().select(*KEY, "message_id", POWER)
    return lake_df.join(journal.read().groupBy(*KEY).agg(*count_exprs), list(KEY))


def stream_late_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream in six-hour batches and compare each key's latest power in the lake with the first written to serving."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, lake=[INTRADAY], serving=[INTRADAY])
    journal = _receipt_journal(warehouse)
    replay = Replay(snapshot.read(LIVE_TOPIC), _six_hour_bucket())
    _run_live_stream(replay, _create_recording_writer(warehouse, journal), warehouse)
    batch_counts_df = journal.read().groupBy(*KEY).agg(F.count("*").alias("batches"))
    report_df = _with_presence_flags(
        batch_counts_df, was_in_lake=snapshot.lake(), was_in_serving=snapshot.serving()
    )
    for name, table in (
        ("lake_power", warehouse.lake[INTRADAY]),
        ("serving_power", warehouse.serving[INTRADAY]),
    ):
        report_df = report_df.join(
            table.read().select(*KEY, F.col(POWER).alias(name)), list(KEY), "left"
        )
    return report_df


def stream_serving_recovery(
    spark: SparkSession,
    folder: str,
    outage: datetime = OUTAGE_START,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Stream through a six-hour serving outage, reconcile serving with the lake, and report each row's origin."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, lake=[INTRADAY], serving=[INTRADAY])
    outage_warehouse = Warehouse(
        warehouse.root, serving=lambda tier: _UnreachableTable()
    )
    replay = Replay(snapshot.read(LIVE_TOPIC), _six_hour_bucket())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_serving_down = replay.batches[batch_id] == to_epoch_seconds(outage)
        DualWriter(outage_warehouse if is_serving_down else warehouse)(
            batch_df, batch_id
        )

    _run_live_stream(replay, write_batch, warehouse)
    serving_table = warehouse.serving[INTRADAY]
    before_repair_df = scratch.materialize(serving_table.read().select(*KEY))
    sync.reconcile(warehouse.lake[INTRADAY], serving_table, INTRADAY, now)
    origin = (
        F.when(F.col("existed"), "existing")
        .when(F.col("streamed"), "stream")
        .otherwise("repair")
    )
    serving_df = serving_table.read().select(*KEY, "source", POWER)
    flagged_df = _with_presence_flags(
        serving_df, existed=snapshot.serving(), streamed=before_repair_df
    )
    return flagged_df.select(*KEY, origin.alias("origin"), "source", POWER)


def restart_loader(
    spark: SparkSession, folder: str, stop: datetime = STOP_TIME
) -> DataFrame:
    """Run the loader twice and report each lake row's final message ID and its source before the restart."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, trace="message_id")
    replay = Replay(snapshot.read(INTRADAY.topic, LIVE_TOPIC), _run_number(stop))

    def run_loader(run_no: int) -> DataFrame:
        replay.deliver(run_no)
        raise_on_failures(Loader(warehouse, replay).catch_up())
        return warehouse.lake[INTRADAY].read()

    before_restart_df = scratch.materialize(
        run_loader(1).select(*KEY, F.col("source").alias("source_before"))
    )
    return (
        run_loader(2)
        .select(*KEY, "message_id", "source", "device_state", POWER)
        .join(before_restart_df, list(KEY), "left")
    )


def stream_expired_offsets(
    spark: SparkSession,
    folder: str,
    join: datetime = JOIN_TIME,
    leave: datetime = LEAVE_TIME,
    expiry: datetime = STOP_TIME,
) -> DataFrame:
    """Consume the unkeyed live topic from its latest offsets, stop, and resume after messages before `expiry` expire.

    Return each partition's offsets, lost and consumed counts, and the number of final lake rows from its messages.
    """
    snapshot = Snapshot(spark, folder)
    messages_df = snapshot.read(LIVE_TOPIC)
    offset = F.col("offset_no")

    def end_offset_at(cutoff: datetime) -> Column:
        return F.zeroifnull(
            F.max(
                F.when(F.unix_seconds("appended_at") < to_epoch_seconds(cutoff), offset)
            )
            + 1
        )

    offset_exprs = {
        "joined": end_offset_at(join),
        "left": end_offset_at(leave),
        "expired": end_offset_at(expiry),
        "last": F.max(offset) + 1,
    }
    offsets_df = scratch.materialize(
        messages_df.groupBy("partition_no").agg(
            *(expr.alias(name) for name, expr in offset_exprs.items())
        )
    )
    run_no_expr = (
        F.when(offset < F.col("left"), 1)
        .when(offset >= F.col("expired"), 2)
        .otherwise(0)
    )
    replay = Replay(
        messages_df.join(F.broadcast(offsets_df), "partition_no"), run_no_expr
    )
    warehouse = restore_warehouse(snapshot, trace="arrival")
    journal = Journal(
        warehouse.root / "receipts", schema(partition_no=INT, run_no=INT, count=BIGINT)
    )

    def run_consumer(
        run_no: int, first_offset: str, end_offset: str
    ) -> tuple[DataFrame, OffsetConsumer]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            DualWriter(warehouse)(with_arrival_order(batch_df), batch_id)
            journal.add(
                batch_df.groupBy("partition_no", F.lit(run_no).alias("run_no")).count(),
                f"batch-{batch_id}",
            )

        consumer = OffsetConsumer(
            warehouse.checkpoint("live"), ConsumerSettings("latest", tolerate_loss=True)
        )
        consumer.seek(
            offsets_df.selectExpr(
                "partition_no",
                f"{first_offset} as first_offset",
                f"{end_offset} as end_offset",
            )
        )
        initial_offsets_df = scratch.materialize(consumer.positions.read())
        replay.deliver(run_no)
        consumer.catch_up(
            replay.stream(LIVE_TOPIC).select(messages_df.columns), process_batch
        )
        return initial_offsets_df, consumer

    start_offsets_df, first_consumer = run_consumer(1, "0L", "joined")
    saved_offsets_df = scratch.materialize(first_consumer.positions.read())
    resume_offsets_df, second_consumer = run_consumer(2, "expired", "last")
    metrics = {
        "start_offset": start_offsets_df,
        "saved_offset": saved_offsets_df,
        "resume_offset": resume_offsets_df,
        "lost_offsets": second_consumer.lost.read().selectExpr(
            "partition_no", "end_offset - first_offset"
        ),
        "run1_messages": journal.read().where("run_no = 1").drop("run_no"),
        "run2_messages": journal.read().where("run_no = 2").drop("run_no"),
        "lake_rows": warehouse.lake[INTRADAY]
        .read()
        .groupBy("arrival.partition_no")
        .count(),
    }
    metric_dfs = (
        df.toDF("partition_no", "figure").withColumn("name", F.lit(name))
        for name, df in metrics.items()
    )
    return (
        union_all(metric_dfs)
        .groupBy("partition_no")
        .pivot("name", list(metrics))
        .sum("figure")
        .fillna(0)
    )


def _build_view(
    spark: SparkSession, folder: str, view_type: type[views.LiveView], batches: int
) -> DataFrame:
    view = view_type(scratch.create_scratch_folder(spark, "view"))
    replay = Replay.in_order_of(
        Snapshot(spark, folder).read(*view.topics), "message_id", batches
    )
    replay.feed(view.follow(replay, every_seconds=0))
    return view.read()


def stream_dedupe_readings(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Drop consecutive duplicate live messages caused by polling and assign version numbers per key."""
    return _build_view(spark, folder, views.ReadingVersions, batches).select(
        "message_id", *KEY, "version_no", POWER
    )


def stream_power_windows(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Compute power statistics per device type over sliding one-hour event-time windows."""
    return _build_view(spark, folder, views.PowerWindows, batches)


def stream_device_status(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return each device's latest live reading and its count of late-arriving messages."""
    return _build_view(spark, folder, views.DeviceStatus, batches)


def stream_reporting_sessions(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Sessionize each device's readings into periods of continuous reporting."""
    return _build_view(spark, folder, views.ReportingSessions, batches)


def stream_live_backfill_match(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Join the live and history streams by key to find value mismatches and readings missed by polling."""
    return _build_view(spark, folder, views.LiveHistoryMatch, batches)


def stream_daily_summary(
    spark: SparkSession, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Summarize the live topic per device and day, with corrections applied."""
    return _build_view(spark, folder, views.DailySummary, batches)
