"""Tests that materialized views produce the same results regardless of batching, restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MIDNIGHT,
    body,
    live_messages,
    get_pushed_filters,
    sorted_tuples,
)
from tests.sql_twin import diff_results, run_sql
from wattloom.functions.epochs import HOUR
from wattloom.queries import streams_sql
from wattloom.sources.snapshot import Snapshot
from wattloom.streaming import views
from wattloom.streaming.replay import Replay

SQL_BY_VIEW = {
    views.ReadingVersions: streams_sql.STREAM_DEDUPE_READINGS,
    views.DeviceStatus: streams_sql.STREAM_DEVICE_STATUS,
    views.PowerWindows: streams_sql.STREAM_POWER_WINDOWS,
    views.ReportingSessions: streams_sql.STREAM_REPORTING_SESSIONS,
    views.LiveHistoryMatch: streams_sql.STREAM_LIVE_BACKFILL_MATCH,
    views.DailySummary: streams_sql.STREAM_DAILY_SUMMARY,
}


@pytest.mark.parametrize("view_type", SQL_BY_VIEW)
def test_view_recovers_from_crash_between_batch_write_and_checkpoint(
    spark, root, snapshots, view_type
):
    folder = snapshots["awkward"]
    messages_df = Snapshot(spark, folder).read(*view_type.topics)
    is_late = F.col("message_id") > 100_000_000
    replay = Replay(messages_df, is_late.cast("int"))

    replay.deliver(0)
    view_type(root).catch_up(replay)
    view_type(root)(messages_df.where(is_late), 1)
    replay.deliver(1)
    view_type(root).catch_up(replay)

    expected = run_sql(SQL_BY_VIEW[view_type], folder)
    assert (
        diff_results(
            view_type(root).read().select(expected.column_names).toArrow(), expected
        )
        is None
    )


@pytest.mark.parametrize(
    "view_type, name, reach_back",
    [(views.PowerWindows, "firsts", 2_700), (views.DailySummary, "log", 0)],
)
def test_batch_rescans_only_affected_time_range(
    spark, root, monkeypatch, view_type, name, reach_back
):
    view = view_type(root)
    nine_am = MIDNIGHT + 9 * HOUR
    scans = []
    view(live_messages(spark, body(time=nine_am - 2 * HOUR), body(time=MIDNIGHT)), 0)
    table = getattr(view, name)
    read_near = table.read_near
    monkeypatch.setattr(
        table,
        "read_near",
        lambda footprint: scans.append(read_near(footprint)) or scans[-1],
    )
    for _ in range(2):
        view(live_messages(spark, body(time=nine_am + 60), first_id=2), 1)
    assert (
        f"GreaterThanOrEqual(collection_time,{nine_am - reach_back})"
        in get_pushed_filters(scans[-1])
    )
    assert (scans[-1].count(), table.read().count()) == (1, 3)


def test_device_status_counts_later_message_with_lower_id(spark, root):
    view = views.DeviceStatus(root)
    view(live_messages(spark, body(), first_id=100), 0)
    for _ in range(2):
        view(live_messages(spark, body(time=MIDNIGHT + 60), first_id=7), 1)
    assert sorted_tuples(
        view.read(), "collection_time", "messages", "late_messages"
    ) == [(MIDNIGHT + 60, 2, 0)]


def test_view_compacts_small_files(spark, root):
    view = views.PowerWindows(root)
    view.merge_every, view.firsts.max_small_files = 2, 1
    for batch_id in range(2):
        view(
            live_messages(spark, body(time=MIDNIGHT + batch_id), first_id=batch_id),
            batch_id,
        )
    assert (len(view.firsts.read().inputFiles()), view.firsts.read().count()) == (1, 2)
