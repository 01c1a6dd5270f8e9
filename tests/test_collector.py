"""Tests for fetching, publishing and resuming against a fake service."""

from __future__ import annotations

import io
import time
import urllib.error
import urllib.request
from collections import Counter
from datetime import date
from unittest.mock import DEFAULT, Mock

import pytest

from tests import builders as make
from tests.builders import sorted_tuples
from tests.fake_service import ENVIRONMENT, FakeService
from wattloom import schemas
from wattloom.operators import backfill
from wattloom.plans.history_backfill import BackfillSettings, HistoryBackfill
from wattloom.plans.live_ingest import LiveIngest
from wattloom.sources.device_api import Credentials, DeviceApi, group_devices, post_json
from wattloom.sources.topics import FileTopics
from wattloom.streaming.poller import Poller
from wattloom.tiers import DAILY, MONTHLY, PERIOD_TIERS, PERIOD_TOPICS


def _make_devices_df(spark, *serials: str):
    return make.dataframe(
        spark, ({"device_sn": serial} for serial in serials), schemas.DEVICE
    )


def _make_backfill(
    root, service: FakeService, attempts: int, topics=None
) -> HistoryBackfill:
    settings = BackfillSettings(
        date(2026, 10, 3), dict.fromkeys((2, 3, 4), date(2026, 10, 1)), attempts
    )
    return HistoryBackfill(
        root, service.api(), topics or FileTopics(root / "topics"), settings
    )


def test_device_without_cursors_backfills_from_default_start(spark):
    starts_df = backfill.resolve_cursors(
        _make_devices_df(spark, "A"), make.dataframe(spark, [], schemas.CURSOR)
    )
    requests_df = backfill.build_requests(
        backfill.due_periods(starts_df, date(2026, 7, 3))
    )
    assert sorted_tuples(requests_df.groupBy("granularity").count()) == [
        (1, 94 * 9),
        (2, 94),
        (3, 4),
        (4, 1),
    ]


def test_retries_only_failed_requests_and_persists_all_responses(spark, root, tmp_path):
    service = FakeService(tmp_path, flaky="2026-10-02", failures=2)
    job = _make_backfill(root, service, attempts=5)
    assert job.run(_make_devices_df(spark, "A"), [DAILY]) == {}
    request_counts = Counter(call["startAt"] for call in service.calls("history"))
    assert request_counts == {"2026-10-01": 1, "2026-10-02": 3, "2026-10-03": 1}
    assert job.responses.read().count() == 5
    assert sorted_tuples(job.cursors.read()) == [("A", 2, "2026-10-03")]


def test_cursor_stops_before_failed_day_and_next_run_resumes_from_cursor(
    spark, root, tmp_path
):
    service = FakeService(tmp_path, flaky="2026-10-03", failures=1)
    for expected in ("2026-10-02", "2026-10-03"):
        job = _make_backfill(root, service, attempts=1)
        job.run(_make_devices_df(spark, "A"), [DAILY])
        assert sorted_tuples(job.cursors.read()) == [("A", 2, expected)]
    request_counts = Counter(call["startAt"] for call in service.calls("history"))
    assert request_counts == {"2026-10-01": 1, "2026-10-02": 2, "2026-10-03": 2}


def test_publish_failure_does_not_advance_tier_cursor_or_block_other_tiers(
    spark, root, tmp_path
):
    class FailingMonthlyTopics(FileTopics):
        def publish(self, messages, label):
            if label.startswith(MONTHLY.name):
                raise ConnectionError("made-up outage")
            super().publish(messages, label)

    job = _make_backfill(
        root,
        FakeService(tmp_path),
        attempts=1,
        topics=FailingMonthlyTopics(root / "topics"),
    )
    assert list(job.run(_make_devices_df(spark, "A"), PERIOD_TIERS)) == [MONTHLY]
    assert sorted_tuples(job.cursors.read()) == [
        ("A", 2, "2026-10-03"),
        ("A", 4, "2026"),
    ]
    assert sorted_tuples(job.topics.read(*PERIOD_TOPICS).groupBy("topic").count()) == [
        ("h2_data", 3),
        ("h4_data", 1),
    ]


def _make_day_by_day_backfill(root, service: FakeService) -> HistoryBackfill:
    settings = BackfillSettings(
        date(2026, 10, 3), {2: date(2026, 10, 1)}, attempts=1, requests_per_window=1
    )
    return HistoryBackfill(
        root, service.api(tasks=1), FileTopics(root / "topics"), settings
    )


def test_window_length_depends_on_pending_device_count(spark):
    starts = [(2, date(2026, 10, day)) for day in (1, 8, 9, 10, 11)]
    starts_df = spark.createDataFrame(starts, "granularity int, start_day date")
    assert list(
        backfill.window_lengths(starts_df, date(2026, 10, 10), periods_per_window=3)
    ) == [1, 1, 2, 3, 3]


@pytest.mark.parametrize("devices", [10, 10_000])
def test_window_count_does_not_grow_with_fleet_size(spark, devices):
    starts_df = spark.range(devices).selectExpr(
        "2 as granularity", "date '2026-04-01' as start_day"
    )
    lengths = list(
        backfill.window_lengths(starts_df, date(2026, 10, 3), periods_per_window=100)
    )
    assert lengths == [23] * 6 + [24] * 2


def test_crash_preserves_completed_windows_and_restart_resumes_from_cursor(
    spark, root, tmp_path
):
    service = FakeService(tmp_path)
    job = _make_day_by_day_backfill(root, service)
    job.topics.publish = Mock(
        wraps=job.topics.publish,
        side_effect=[DEFAULT, DEFAULT, OSError("made-up crash")],
    )
    assert list(job.run(_make_devices_df(spark, "A"))) == [DAILY]
    assert (sorted_tuples(job.cursors.read()), job.topics.read("h2_data").count()) == (
        [("A", 2, "2026-10-02")],
        2,
    )

    assert (
        _make_day_by_day_backfill(root, service).run(_make_devices_df(spark, "A")) == {}
    )
    assert sorted(call["startAt"][-1] for call in service.calls("history")) == list(
        "12233"
    )


def test_auth_failure_is_persisted_with_earlier_responses(spark, root, tmp_path):
    settings = BackfillSettings(date(2026, 10, 3), {2: date(2026, 1, 1)}, attempts=1)
    job = HistoryBackfill(
        root,
        FakeService(tmp_path, tokens=1).api(tasks=1),
        FileTopics(root / "topics"),
        settings,
    )
    assert job.run(_make_devices_df(spark, "A")) == {}
    assert sorted_tuples(job.responses.read().groupBy("http_status").count()) == [
        (200, 256),
        (401, 20),
    ]
    assert job.topics.read("h2_data").count() == 256


def test_cursor_does_not_advance_past_failed_period_in_earlier_window(
    spark, root, tmp_path
):
    job = _make_day_by_day_backfill(
        root, FakeService(tmp_path, flaky="2026-10-02", failures=1)
    )
    job.run(_make_devices_df(spark, "A"))
    assert (sorted_tuples(job.cursors.read()), job.topics.read("h2_data").count()) == (
        [("A", 2, "2026-10-01")],
        2,
    )


def test_retries_transient_http_errors_with_backoff(monkeypatch):
    monkeypatch.setattr(time, "sleep", mock_sleep := Mock())
    transport = Mock(
        side_effect=[(429, "slow"), (503, "busy"), (200, '{"accessToken": "made-up"}')]
    )
    api = DeviceApi(
        "https://example.invalid", Credentials.from_environment(ENVIRONMENT), transport
    )
    assert (api.sign_in(), [call.args for call in mock_sleep.call_args_list]) == (
        "made-up",
        [(1.0,), (2.0,)],
    )


def test_replaying_live_batch_is_idempotent(spark, root):
    polls_df = make.polls(
        spark,
        make.live_payload(
            make.entry("A", make.point("Mode")), make.entry("B", dataList=[])
        ),
    )
    for _ in range(2):
        ingest = LiveIngest(root, FileTopics(root / "topics"))
        ingest(polls_df, 0)
    published_df = ingest.topics.read("raw_data", "dead_letter")
    assert sorted_tuples(published_df, "topic", "key") == [
        ("dead_letter", "B"),
        ("raw_data", "A"),
    ]
    assert sorted_tuples(ingest.dead_letters.read(), "entry_no", "error_code") == [
        (1, "missing_metric")
    ]
    assert sorted_tuples(ingest.unmapped_names.read(), "api_name", "point_count") == [
        ("Mode", 1)
    ]


def test_each_poll_cycle_reauthenticates_and_requests_each_device_once(
    spark, root, tmp_path
):
    service = FakeService(tmp_path)
    serials = [f"S{number}" for number in range(7)]
    token_request_counts = []
    for _ in range(2):
        poller = Poller(
            root, service.api(), lambda: _make_devices_df(spark, *serials), group_size=3
        )
        poller.sweep_once()
        token_request_counts.append(len(service.calls("token")))
    poll_rows = poller.landed.read().orderBy("poll_id").collect()
    assert 0 < token_request_counts[0] < token_request_counts[1]
    assert [serial for row in poll_rows for serial in row.device_list] == serials * 2
    assert len({row.poll_id for row in poll_rows}) == len(service.calls("latest")) == 6
    assert {row.http_status for row in poll_rows} == {200}


def test_large_fleet_is_grouped_without_loss_into_nearly_full_groups(spark):
    groups = group_devices(
        spark.range(10_000).selectExpr("string(id) as device_sn")
    ).collect()
    assert sorted(
        int(serial) for group in groups for serial in group.device_list
    ) == list(range(10_000))
    assert max(len(group.device_list) for group in groups) == 40 and len(groups) <= 254


def test_sign_in_distinguishes_invalid_credentials_from_outage(tmp_path):
    with pytest.raises(PermissionError):
        FakeService(tmp_path).api(
            ENVIRONMENT | {"WATTLOOM_API_PASSWORD": "also made up"}
        ).sign_in()
    credentials = Credentials.from_environment(ENVIRONMENT)
    unavailable_api = DeviceApi(
        "https://example.invalid",
        credentials,
        lambda *args: (503, "busy"),
        pause_seconds=0,
    )
    assert unavailable_api.sign_in() is None
    assert "not-a-secret" not in repr(credentials)
    with pytest.raises(ValueError, match="WATTLOOM_API_EMAIL"):
        Credentials.from_environment({})


@pytest.mark.parametrize(
    "failure, expected",
    [
        (TimeoutError(), (None, None)),
        (urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow")), (429, "slow")),
    ],
)
def test_failed_http_call_returns_response_instead_of_raising(
    monkeypatch, failure, expected
):
    monkeypatch.setattr(urllib.request, "urlopen", Mock(side_effect=failure))
    assert post_json("https://example.invalid", {}, {}) == expected
