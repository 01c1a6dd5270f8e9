"""Test replaying synthetic recorded responses for history requests."""

from __future__ import annotations

from tests import builders as make
from wattloom import schemas
from wattloom.sources import scratch
from wattloom.sources.recorded import RecordedHistoryService


def test_fetch_filters_out_unrequested_periods_and_tiers_before_ranking(spark):
    unrequested_rows = [
        make.response(3, "", period_label="2026-10-02"),
        make.response(4, "", granularity=2),
    ]
    rows = [make.response(1, "older"), make.response(2, "newer"), *unrequested_rows]
    recorded_df = scratch.materialize(
        make.dataframe(spark, rows, schemas.HISTORY_RESPONSE)
    )
    guarded_df = recorded_df.selectExpr(
        "* except (payload)",
        "if(payload = '', raise_error('unwanted'), payload) as payload",
    )
    requests_df = make.dataframe(spark, rows[:1], schemas.HISTORY_RESPONSE).select(
        *schemas.REQUEST_KEY
    )
    for attempt, expected in enumerate(["newer", "older"], 1):
        assert make.sorted_tuples(
            RecordedHistoryService(guarded_df).fetch(requests_df, attempt), "payload"
        ) == [(expected,)]


def test_fetch_filters_out_unrequested_devices_in_same_period_before_ranking(spark):
    rows = [
        make.response(1, "older"),
        make.response(2, "newer"),
        make.response(3, "", device_sn="other"),
    ]
    recorded_df = scratch.materialize(
        make.dataframe(spark, rows, schemas.HISTORY_RESPONSE)
    )
    guarded_df = recorded_df.selectExpr(
        "* except (payload)",
        "if(payload = '', raise_error('unwanted'), payload) as payload",
    )
    requests_df = make.dataframe(spark, rows[:2], schemas.HISTORY_RESPONSE).select(
        *schemas.REQUEST_KEY
    )
    for service in (
        RecordedHistoryService(guarded_df),
        RecordedHistoryService(recorded_df, max_broadcast_requests=0),
    ):
        assert make.sorted_tuples(service.fetch(requests_df), "payload") == [("newer",)]
