"""Tests for per-window backfill processing, using synthetic responses."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

from tests import builders as make
from tests.scans import record_scans
from wattloom import schemas
from wattloom.plans.history_backfill import BackfillSettings, HistoryBackfill
from wattloom.sources.recorded import RecordedHistoryService
from wattloom.sources.topics import FileTopics


def test_up_to_date_device_is_excluded_from_later_windows(spark, root):
    class BackfillSpy(HistoryBackfill):
        def requests(self, starts, periods=None):
            devices_per_window.append(make.sorted_tuples(starts, "device_sn"))
            return super().requests(starts, periods)

    devices_per_window = []
    response = make.response(
        1, make.history_payload(granularity=2), granularity=2, metric_group=0
    )
    service = RecordedHistoryService(
        make.dataframe(spark, [response], schemas.HISTORY_RESPONSE)
    )
    settings = BackfillSettings(
        date(2026, 10, 3), {2: date(2026, 10, 2)}, attempts=1, requests_per_window=1
    )
    job = BackfillSpy(root, service, FileTopics(root / "topics"), settings)
    job.cursors.append(spark.createDataFrame([("A", 2, "2026-10-3")], schemas.CURSOR))

    assert (
        job.run(
            make.dataframe(
                spark, [{"device_sn": "A"}, {"device_sn": "B"}], schemas.DEVICE
            )
        )
        == {}
    )
    assert devices_per_window == [[("A",), ("B",)], [("B",)]]
    assert make.sorted_tuples(job.cursors.read()) == [("A", 2, "2026-10-03")]


def _make_daily_response(day: int, **overrides: object) -> dict:
    label = f"2026-10-{day:02}"
    payload = make.history_payload(make.record(label), granularity=2)
    return (
        make.response(day, payload, granularity=2, metric_group=0, period_label=label)
        | overrides
    )


def _make_daily_backfill(root, *responses: dict, **overrides: int) -> HistoryBackfill:
    service = RecordedHistoryService(
        make.dataframe(root.spark, responses, schemas.HISTORY_RESPONSE)
    )
    settings = BackfillSettings(
        date(2026, 10, 3), {2: date(2026, 10, 1)}, attempts=1, **overrides
    )
    return HistoryBackfill(root, service, FileTopics(root / "topics"), settings)


def _make_devices_df(spark, *serials: str | None):
    return make.dataframe(
        spark, ({"device_sn": serial} for serial in serials), schemas.DEVICE
    )


def test_responses_are_scanned_once_each_for_messages_rejections_and_cursors(
    spark, root
):
    job = _make_daily_backfill(
        root, _make_daily_response(1), _make_daily_response(2, payload="")
    )
    with record_scans() as scans:
        assert job.run(_make_devices_df(spark, "A")) == {}
    # The fourth scan only fetches the first row.
    assert sum("records" in scan.columns for scan in scans) == 4


def test_window_without_responses_skips_publish_and_save_and_blocks_cursor(spark, root):
    job = _make_daily_backfill(
        root, _make_daily_response(1), _make_daily_response(3), requests_per_window=1
    )
    job.topics.publish, job.save_cursors = Mock(wraps=job.topics.publish), Mock(
        wraps=job.save_cursors
    )
    assert job.run(_make_devices_df(spark, "A")) == {}
    assert (
        make.sorted_tuples(job.cursors.read()),
        job.topics.read("h2_data").count(),
    ) == ([("A", 2, "2026-10-01")], 2)
    assert job.topics.publish.call_count == job.save_cursors.call_count == 2


def test_null_and_empty_payloads_are_rejected_once_despite_duplicates(spark, root):
    responses = [
        _make_daily_response(1),
        _make_daily_response(2, payload=None),
        _make_daily_response(3, payload="", fetched_at=None),
    ]
    invalid_responses = [
        _make_daily_response(1, device_sn=None),
        _make_daily_response(1, device_sn="B", http_status=None),
    ]
    job = _make_daily_backfill(root, *responses, *responses, *invalid_responses)
    assert job.run(_make_devices_df(spark, "A", "B", "B", None)) == {}
    assert make.sorted_tuples(job.topics.read("h2_data", "dead_letter"), "topic") == [
        ("dead_letter",)
    ] * 2 + [("h2_data",)]
    assert make.sorted_tuples(job.refused.read(), "payload", "verdict") == [
        ("", "bad_json"),
        (None, "bad_json"),
    ]
    assert make.sorted_tuples(job.cursors.read()) == [("A", 2, "2026-10-01")]
