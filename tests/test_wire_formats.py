"""Tests for validating and parsing API payloads and topic messages."""

from __future__ import annotations

import json
import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import ABSENT, MIDNIGHT, sorted_tuples
from tests.wire_cases import HISTORY_CASES, LIVE_CASES, MESSAGE_CASES
from wattloom import catalog, schemas
from wattloom.catalog import METRIC_COLUMNS, POWER
from wattloom.operators import history, live, messages
from wattloom.operators.keyed import keyed
from wattloom.queries.topics import republish_lake_messages
from wattloom.sources.snapshot import Snapshot


def test_catalog_has_45_metrics_of_which_12_are_required():
    assert len(set(catalog.API_NAMES)) == len(set(METRIC_COLUMNS)) == 45
    assert sum(metric.required for metric in catalog.METRICS) == 12
    assert [len(group) for group in catalog.METRIC_GROUPS.values()] == [5] * 9


@pytest.fixture(scope="module")
def live_outcomes(spark):
    validated_df = live.validate_polls(
        make.polls(spark, *(payload for payload, _, _ in LIVE_CASES.values()))
    )
    accepted_counts = Counter(
        row.poll_id for row in live.readings(validated_df, "poll_id").collect()
    )
    dead_letters = sorted_tuples(
        live.dead_letters(validated_df), "poll_id", "error_code"
    )
    return {
        name: (
            accepted_counts[i],
            [code for poll_id, code in dead_letters if poll_id == i],
        )
        for i, name in enumerate(LIVE_CASES)
    }


@pytest.mark.parametrize("name", LIVE_CASES)
def test_live_payload(live_outcomes, name):
    assert live_outcomes[name] == LIVE_CASES[name][1:]


def test_live_reading_uses_last_value_and_defaults_missing_metrics_to_zero(spark):
    duplicate_points = (
        make.point("DCPowerPV2", "5"),
        make.point("DCPowerPV2", " +6e1 ", unit="kW"),
    )
    validated_df = live.validate_polls(
        make.polls(
            spark,
            make.live_payload(make.entry("A", *duplicate_points, deviceState="2")),
        )
    )
    (row,) = live.readings(validated_df).collect()
    assert (
        row.device_state,
        row.collection_time,
        row.dc_power_pv2,
        row.dc_power_pv3,
    ) == (2, MIDNIGHT, 60.0, 0.0)


def test_failed_poll_produces_no_readings_or_dead_letters(spark):
    failed_polls = [
        make.poll(1, make.live_payload(make.entry()), http_status=500),
        make.poll(2, None, http_status=None),
    ]
    validated_df = live.validate_polls(
        make.dataframe(spark, failed_polls, schemas.LIVE_POLL)
    )
    assert (
        live.readings(validated_df).isEmpty()
        and live.dead_letters(validated_df).isEmpty()
    )


def test_dead_letter_message_contains_envelope_and_error(spark):
    payloads = [make.live_payload(extra=1), " { }", "<html>", None]
    dead_letters_df = live.dead_letters(
        live.validate_polls(make.polls(spark, *payloads))
    )
    encoded_rows = (
        messages.encode_dead_letters(dead_letters_df, ["poll_id"])
        .orderBy("arrival")
        .collect()
    )
    bodies = [json.loads(row.body) for row in encoded_rows]
    assert all(body.pop("_error") for body in bodies)
    assert bodies == [json.loads(payloads[0]), {}, {"_payload": "<html>"}, {}]


@pytest.fixture(scope="module")
def history_verdicts(spark):
    rows = (
        make.response(i, payload)
        for i, (payload, _) in enumerate(HISTORY_CASES.values())
    )
    validated_df = history.validate_responses(
        make.dataframe(spark, rows, schemas.HISTORY_RESPONSE)
    )
    return dict(zip(HISTORY_CASES, validated_df.orderBy("response_id").collect()))


@pytest.mark.parametrize("name", HISTORY_CASES)
def test_history_payload(history_verdicts, name):
    payload, expected = HISTORY_CASES[name]
    row = history_verdicts[name]
    assert row.verdict == expected
    assert (row.payload, bool(row.error)) == (
        (None, False) if expected == "ok" else (payload, True)
    )


def test_merge_responses_skips_failed_group_and_excludes_day_with_malformed_group(
    spark,
):
    def make_response(day: str, group: int, *items: dict, **overrides: object) -> dict:
        payload = make.history_payload(
            make.record("100", *items), deviceType=f"from {group}"
        )
        return make.response(
            group, payload, period_label=day, metric_group=group, **overrides
        )

    responses = [
        make_response(
            "2026-10-02",
            1,
            make.point("RatedPower", ABSENT),
            make.point("TotalActiveProduction", "1"),
        ),
        make_response("2026-10-02", 2, make.point("Production", 2)),
        make_response(
            "2026-10-02", 7, make.point("TotalActiveACOutputPower"), http_status=500
        ),
        make_response("2026-10-03", 1, make.point()),
        make_response("2026-10-03", 2, make.point("NoSuchMetric")),
    ]
    validated_df = history.validate_responses(
        make.dataframe(spark, responses, schemas.HISTORY_RESPONSE)
    )
    compared_columns = (
        "period_label",
        "device_type",
        "rated_power",
        "total_active_production",
        POWER,
    )
    assert sorted_tuples(
        history.merge_period_responses(validated_df, METRIC_COLUMNS), *compared_columns
    ) == [("2026-10-02", "from 2", 0.0, 2.0, None)]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = (
        make.message(i, content, topic)
        for i, (topic, content, _) in enumerate(MESSAGE_CASES.values())
    )
    decoded_rows = (
        messages.decode(make.dataframe(spark, rows, schemas.MESSAGE))
        .orderBy("message_id")
        .collect()
    )
    return dict(zip(MESSAGE_CASES, decoded_rows))


@pytest.mark.parametrize("name", MESSAGE_CASES)
def test_message_body(decoded, name):
    _, content, expected = MESSAGE_CASES[name]
    row = decoded[name]
    assert (row.reason or row.collection_time) == expected
    assert row.body == (content if row.reason else None)


def test_mistyped_fields_decode_as_null_and_integer_serial_as_string(decoded):
    row = decoded["mistyped members"]
    assert (row[POWER], row.device_state, row.rated_power, row.device_type) == (
        None,
        None,
        None,
        None,
    )
    assert decoded["numeric serial"].device_sn == "12345"


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def _make_corrupted_copies(text: str, num_copies: int) -> list[str]:
    """Return copies of `text`, each with at most one character randomly deleted, replaced or inserted."""
    rng = Random(5)
    positions = (rng.randrange(len(text)) for _ in range(num_copies))
    replacements = ["", *"{}[]\",:\\\t\n 0-.e'x"]
    return [
        text[:pos] + rng.choice(replacements) + text[pos + rng.randrange(2) :]
        for pos in positions
    ]


def test_bad_json_detection_matches_stdlib_parser_for_corrupted_messages(spark):
    payloads = _make_corrupted_copies(
        make.body(note=["x", {"y": None}]).decode(), 4_000
    )
    decoded_df = messages.decode(
        make.live_messages(spark, *(payload.encode() for payload in payloads))
    )
    rejected_ids = {
        row.message_id
        for row in decoded_df.where(F.col("reason") == "bad_json")
        .select("message_id")
        .collect()
    }
    assert [
        payload
        for i, payload in enumerate(payloads)
        if (i in rejected_ids) == _is_json_object(payload)
    ] == []


def test_bad_json_detection_matches_stdlib_parser_for_corrupted_polls(spark):
    payloads = _make_corrupted_copies(
        make.live_payload(make.entry(dataList=[make.point()])), 2_000
    )
    validated_df = live.validate_polls(make.polls(spark, *payloads))
    rejected_ids = {
        row.poll_id
        for row in validated_df.where(F.col("error_code") == "bad_json")
        .select("poll_id")
        .collect()
    }
    assert [
        payload
        for i, payload in enumerate(payloads)
        if (i in rejected_ids) == _is_json_object(payload)
    ] == []


def test_republished_messages_round_trip_to_lake_rows(spark, folder):
    lake_rows = keyed(Snapshot(spark, folder).lake()).collect()
    rows_by_key = {
        (row.device_sn, row.collection_time): row.asDict() for row in lake_rows
    }
    published = republish_lake_messages(spark, folder).collect()
    assert sorted((row.device_sn, row.collection_time) for row in published) == sorted(
        rows_by_key
    )
    for message in published:
        row = rows_by_key[message.device_sn, message.collection_time]
        expected = {
            name: row[name]
            for name in METRIC_COLUMNS
            if row[name] is not None and math.isfinite(row[name])
        }
        expected |= {"device_sn": row["device_sn"], "device_type": row["device_type"]}
        if row["source"] == "realtime":
            topic_fields = {
                "device_state": row["device_state"],
                "collection_time": row["collection_time"],
            }
            topic = "raw_data"
            expected = dict.fromkeys(METRIC_COLUMNS) | expected | topic_fields
        else:
            topic_fields = {
                "granularity": row["granularity"],
                "collection_time": str(row["collection_time"]),
            }
            topic = "h1_data"
            expected = expected | topic_fields
        assert (message.topic, message.member_count, json.loads(message.body)) == (
            topic,
            len(expected),
            expected,
        )
