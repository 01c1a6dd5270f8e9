"""Generate a small synthetic snapshot with a high proportion of edge cases.

Covers serials that differ only in case or whitespace, non-finite values, runs that span midnight,
pre-1970 timestamps, heavily duplicated keys, and messages with out-of-order arrival times.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests import builders as make
from tests.builders import ABSENT, MIDNIGHT, NOON
from tests.wire_cases import HISTORY_CASES, LIVE_CASES, MESSAGE_CASES
from wattloom.catalog import (
    METRIC_COLUMNS,
    METRIC_GROUPS,
    PERIOD_METRICS,
    POWER,
    TOTAL_COLUMNS,
)
from wattloom.functions.epochs import DAY, to_epoch_seconds
from wattloom.sources.snapshot import TABLE_SCHEMAS

_LISTED_SERIALS = ["A", "A ", "a", "", "\U0001f31e", "TB000000001"]
_REPORTING_SERIALS = [*_LISTED_SERIALS, "Ａ"]
_EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)


def _maybe_inject_edge_case(
    rng: Random, value: float, probability: float
) -> float | None:
    return rng.choice(_EDGE_CASE_VALUES) if rng.random() < probability else value


def _generate_lake_readings(rng: Random) -> list[dict]:
    rows = [
        make.reading(None, None),
        make.reading(None, MIDNIGHT),
        make.reading("A", None),
        make.reading("once", 5),
    ]
    for serial in _REPORTING_SERIALS:
        timestamps = [-3_000, -1_200, 946_684_800, MIDNIGHT - 8 * DAY]
        while timestamps[-1] < MIDNIGHT + DAY // 2:
            intervals = (1, 900, 1_799, 3_600, 3_601, 2 * DAY)
            timestamps.append(
                timestamps[-1]
                + rng.choices(intervals, weights=(4, 40, 40, 12, 3, 1))[0]
            )
        metrics, state = {}, 1
        for timestamp in timestamps:
            if not metrics or rng.random() < 0.7:
                dc_power = float(rng.randrange(0, 2_000, 50))
                metrics = dict.fromkeys(METRIC_COLUMNS, 0.0)
                metrics |= {name: float(rng.randrange(50)) for name in TOTAL_COLUMNS}
                metrics |= {
                    "rated_power": 3_000.0,
                    "dc_power_pv1": dc_power,
                    "dc_power_pv3": dc_power / 2 if serial != "a" else 0.0,
                    POWER: float(
                        rng.choice(
                            (3_000, round(dc_power * 1.4), round(dc_power * 1.3))
                        )
                    ),
                    "ac_voltage_rua": rng.choice(
                        (190.0, 207.0, 253.0, 260.0, 900.0, *[rng.gauss(230, 2)] * 25)
                    ),
                    "ac_output_frequency_r": rng.choice((49.0, 49.5, 50.0, 51.0, 52.0)),
                    "daily_active_production": float(rng.randrange(20)),
                }
                metrics = {
                    name: _maybe_inject_edge_case(rng, value, 0.02)
                    for name, value in metrics.items()
                }
                if rng.random() < 0.05:
                    metrics |= {
                        metric.column: None
                        for metric in rng.choice(list(METRIC_GROUPS.values()))
                    }
            state = rng.choice((1, 2, 3, None)) if rng.random() < 0.1 else state
            source = rng.choice(("realtime", "backfill", "Realtime"))
            device_type = rng.choice(("X", "unknown", None))
            rows.append(
                make.reading(
                    serial,
                    timestamp,
                    source=source,
                    device_type=device_type,
                    device_state=state,
                )
                | metrics
            )
    return rows


def _generate_lake_totals(rng: Random) -> list[dict]:
    periods = [
        ("h2", MIDNIGHT - days_ago * DAY)
        for days_ago in (*range(45), *range(360, 400, 3))
    ] + [("h2", MIDNIGHT - 5)]
    periods += [
        ("h3", to_epoch_seconds(datetime(year, month, 1)))
        for year in (2020, 2025, 2026)
        for month in (1, 9, 10)
    ]
    periods += [
        ("h4", to_epoch_seconds(datetime(year, 1, 1)))
        for year in (1969, 1999, 2000, 2026)
    ]
    rows = [
        {"tier": "h2"},
        {"tier": "h2"},
        {"tier": "h3", "device_sn": "A"},
        {"tier": "h4", "collection_time": 0},
    ]
    for serial in _REPORTING_SERIALS:
        for tier, timestamp in periods:
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                totals = {
                    name: _maybe_inject_edge_case(rng, float(rng.randrange(1, 12)), 0.1)
                    for name in TOTAL_COLUMNS
                }
                row = {
                    "tier": tier,
                    "device_sn": serial,
                    "collection_time": timestamp,
                    "granularity": int(tier[1]),
                } | totals
                rows += [
                    row | {"device_type": rng.choice(("X", "Y", None))}
                ] * rng.choice((1, 1, 1, 3))
    return rows


def _generate_serving_rows(
    rng: Random, lake_rows: list[dict], mismatch_column: str
) -> list[dict]:
    rows_by_key = {
        (row.get("tier"), row["device_sn"], row["collection_time"]): row
        for row in lake_rows
        if None not in (row.get("device_sn"), row.get("collection_time"))
        and row["collection_time"] < MIDNIGHT - 2 * DAY
    }
    sampled_rows = (row for row in rows_by_key.values() if rng.random() < 0.8)
    serving_rows = [
        row if rng.random() < 0.8 else row | {mismatch_column: 7.5}
        for row in sampled_rows
    ]
    serving_rows.append(serving_rows[-1] | {"device_sn": "only served"})
    return [
        row | {"time": datetime.fromtimestamp(row["collection_time"], UTC)}
        for row in serving_rows
    ]


def _generate_cursors() -> list[dict]:
    labels_by_granularity = {
        1: [
            "2026-10-01",
            " 2026-10-2\r\n",
            "2026-10-04",
            "2026-10-03",
            "2026-10-02",
            "2026-02-30",
        ],
        2: ["2026-10-1", "2026-10-02", "\t", "2026-10", "2026-10-03", None],
        3: ["2026-9", "2026-09", "2026-13", "2027-01"],
        4: ["2025", "2025\n", "202", "0000", "2027"],
        5: ["2026"],
    }
    return [
        {"device_sn": serial, "granularity": granularity, "last_period": label}
        for granularity, labels in labels_by_granularity.items()
        for serial, label in [*zip(_LISTED_SERIALS, labels), ("unlisted", "2026")]
    ]


def _generate_live_polls(rng: Random) -> list[dict]:
    payloads = [payload for payload, _, _ in LIVE_CASES.values()]
    for _ in range(30):
        entries = (
            make.entry(
                rng.choice(_REPORTING_SERIALS),
                make.point(
                    "TotalActiveACOutputPower",
                    rng.choice("123x"),
                    unit=rng.choice(("W", "kW")),
                ),
                collectionTime=MIDNIGHT + rng.randrange(3),
            )
            for _ in range(rng.randrange(6))
        )
        payloads.append(make.live_payload(*entries, success=rng.random() < 0.9))
    rows = [
        make.poll(
            i - 20, payload, device_list=rng.choices([*_REPORTING_SERIALS, None], k=4)
        )
        for i, payload in enumerate(payloads)
    ]
    return [
        *rows,
        make.poll(2**62, payloads[0], http_status=None),
        make.poll(2**62 + 1, payloads[0], http_status=503),
    ]


def _generate_history_responses(rng: Random) -> list[dict]:
    ids = count()
    rows = [
        make.response(next(ids), text, metric_group=rng.randint(1, 9))
        for text, _ in HISTORY_CASES.values()
    ]
    days = ["2026-10-01", "2026-10-02", "2026-10-03"]
    requests = [(1, day, group) for day in days for group in METRIC_GROUPS]
    requests += [(2, day, 0) for day in days] + [
        (3, "2026-09", 0),
        (3, "2026-10", 0),
        (4, "2025", 0),
        (4, "2026", 0),
    ]
    for serial in _REPORTING_SERIALS:
        for granularity, label, group in requests:
            metric_names = [
                metric.api_name
                for metric in METRIC_GROUPS.get(group, METRIC_GROUPS[8])
                + PERIOD_METRICS
            ]
            for _ in range(rng.choices((0, 1, 2, 5), weights=(1, 40, 5, 2))[0]):
                records = (
                    make.record(
                        rng.choice(("100", "0100", "200", label)),
                        *(
                            make.point(name, rng.choice((ABSENT, "1.5", 2, 3.25)))
                            for name in rng.choices(metric_names, k=rng.randrange(5))
                        ),
                    )
                    for _ in range(rng.randrange(4))
                )
                payload = make.history_payload(
                    *records,
                    deviceSn=rng.choice((serial, serial, "other")),
                    deviceType=rng.choice("XY"),
                    granularity=rng.choice((granularity, granularity, 1, 9)),
                )
                responses = ((200, payload), (200, "{}"), (500, payload), (None, None))
                status, payload = rng.choices(responses, (60, 1, 2, 1))[0]
                request = {
                    "device_sn": serial,
                    "granularity": granularity,
                    "period_label": label,
                }
                rows.append(
                    make.response(
                        next(ids),
                        payload,
                        http_status=status,
                        metric_group=group,
                        **request,
                    )
                )
    return rows


def _generate_topic_messages(rng: Random, lake_rows: list[dict]) -> list[dict]:
    messages = [(topic, content) for topic, content, _ in MESSAGE_CASES.values()]
    for i, (payload, _, _) in enumerate(LIVE_CASES.values()):
        dead_letter = (
            (payload or "")
            .replace("{", '{"_error": "refused", ', 1)
            .replace(", }", "}")
        )
        messages.append(
            (
                "dead_letter",
                dead_letter.replace(str(MIDNIGHT), str(MIDNIGHT + i // 2)).encode(),
            )
        )
    keys = [
        (row["device_sn"], row["collection_time"])
        for row in rng.sample(lake_rows[4:], 25)
    ]
    keys += [
        (rng.choice(_REPORTING_SERIALS[:3]), MIDNIGHT + rng.randrange(-12, 12) * 1_200)
        for _ in range(30)
    ]
    for serial, timestamp in rng.choices(keys, k=250) + keys[:1] * 120:
        power = rng.choice((None, "1", 0, 5.5, 5.5, 900))
        device_type = rng.choice(("X", "X", "X", None))
        fields = {
            "device_type": device_type,
            "daily_active_production": rng.choice((1, 1, None)),
        }
        if rng.random() < 0.7:
            state = rng.choice((1, 1, 2))
            messages.append(
                (
                    "raw_data",
                    make.body(serial, timestamp, power, device_state=state, **fields),
                )
            )
        else:
            messages.append(
                (
                    "h1_data",
                    make.body(serial, str(timestamp), power, granularity=1, **fields),
                )
            )
    periods = (
        (2, "2026-10-1"),
        (2, "2026-09-20"),
        (3, "2026-9"),
        (3, "2026-09"),
        (4, "2027"),
    )
    for _ in range(150):
        granularity, label = rng.choice(periods)
        totals_body = {
            "device_sn": rng.choice(_REPORTING_SERIALS[:3]),
            "granularity": granularity,
            "collection_time": label,
        }
        totals_body[TOTAL_COLUMNS[0]] = rng.choice((1, 1.0, 2, None))
        messages.append((f"h{granularity}_data", json.dumps(totals_body).encode()))
    rng.shuffle(messages)
    return [
        make.message(
            i * 1_000_003,
            content,
            topic,
            partition_no=i // 400,
            offset_no=i - 70,
            appended_at=NOON
            - timedelta(hours=20 * (1 - i / len(messages)) + rng.random()),
        )
        for i, (topic, content) in enumerate(messages)
    ]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    lake_readings = _generate_lake_readings(rng)
    lake_totals = _generate_lake_totals(rng)
    devices = [
        {"device_sn": serial, "device_type": rng.choice(("X", "all", None))}
        for serial in [*_LISTED_SERIALS, "mute"]
    ]
    tables = {
        "devices": devices,
        "backfill_cursors": _generate_cursors(),
        "live_polls": _generate_live_polls(rng),
        "history_responses": _generate_history_responses(rng),
        "topic_messages": _generate_topic_messages(rng, lake_readings),
        "lake_readings": lake_readings,
        "serving_readings": _generate_serving_rows(rng, lake_readings, POWER),
        "lake_totals": lake_totals,
        "serving_totals": _generate_serving_rows(rng, lake_totals, TOTAL_COLUMNS[1]),
    }
    for name, rows in tables.items():
        shuffled_rows = rng.sample(rows, len(rows))
        pq.write_table(
            make.arrow_table(shuffled_rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
