"""Synthetic payloads and message bodies with expected validation results. Most are intentionally malformed."""

from __future__ import annotations

import json

from tests.builders import (
    ABSENT,
    body,
    entry,
    history_payload,
    live_payload,
    point,
    record,
    required_points,
)

_VALID_LIVE_PAYLOAD = live_payload(entry())
_VALID_HISTORY_PAYLOAD = history_payload(record("100", point()))


def _live_payload_with_point(**overrides: object) -> str:
    return live_payload(entry("A", point("DCPowerPV2", "1") | overrides))


def _history_payload_with_item(item: object) -> str:
    return history_payload(record("100", point(), item))


# name: (payload, accepted reading count, dead-letter error codes)
LIVE_CASES: dict[str, tuple[str | None, int, list[str]]] = {
    "plain": (_VALID_LIVE_PAYLOAD, 1, []),
    "surrounded by white space": (f" \n{_VALID_LIVE_PAYLOAD}\t", 1, []),
    "escaped member name": (
        _VALID_LIVE_PAYLOAD.replace('"code"', '"\\u0063ode"'),
        1,
        [],
    ),
    "no entries": (live_payload(), 0, []),
    "unsuccessful": (live_payload(entry(dataList=[]), success=False), 0, []),
    "whole numbers in all spellings": (
        live_payload(
            entry("A", deviceState="02"),
            entry("B", deviceState=1.0),
            entry("C", collectionTime=1.79e9),
        ),
        3,
        [],
    ),
    "state with an exponent": (
        _VALID_LIVE_PAYLOAD.replace('"deviceState": 1', '"deviceState": 1e0'),
        1,
        [],
    ),
    "unknown metric with any text": (
        live_payload(entry("A", point("Mode", "auto"), point("ratedpower", "x"))),
        1,
        [],
    ),
    "period name": (live_payload(entry("A", point("Production", "n/a"))), 1, []),
    **{
        f"number {text!r}": (_live_payload_with_point(value=text), 1, [])
        for text in (" 1.50 ", "+2e3", "-.5", "7.", "1E-400")
    },
    "null": (None, 0, ["bad_json"]),
    "empty": ("", 0, ["bad_json"]),
    "error page": ("<html>sign in</html>", 0, ["bad_json"]),
    "cut": (_VALID_LIVE_PAYLOAD[:-9], 0, ["bad_json"]),
    "trailing text": (f"{_VALID_LIVE_PAYLOAD} x", 0, ["bad_json"]),
    "trailing bracket": (f"{_VALID_LIVE_PAYLOAD}]", 0, ["bad_json"]),
    "two objects": (_VALID_LIVE_PAYLOAD * 2, 0, ["bad_json"]),
    "two objects with a comma": (
        f"{_VALID_LIVE_PAYLOAD},{_VALID_LIVE_PAYLOAD}",
        0,
        ["bad_json"],
    ),
    "inside a list": (f"[{_VALID_LIVE_PAYLOAD}]", 0, ["bad_json"]),
    "json null": ("null", 0, ["bad_json"]),
    "single quotes": (_VALID_LIVE_PAYLOAD.replace('"', "'"), 0, ["bad_json"]),
    "empty object": ("{}", 0, ["bad_envelope"]),
    "extra member": (live_payload(entry(), traceId=None), 0, ["bad_envelope"]),
    "null message": (live_payload(entry(), msg=None), 0, ["bad_envelope"]),
    "numeric code": (live_payload(entry(), code=0), 0, ["bad_envelope"]),
    "success as text": (live_payload(entry(), success="true"), 0, ["bad_envelope"]),
    "unsuccessful without a list": (
        live_payload(success=False, deviceDataList=ABSENT),
        0,
        ["bad_envelope"],
    ),
    "entries as an object": (live_payload(deviceDataList=entry()), 0, ["bad_envelope"]),
    "only a null entry": (live_payload(None), 0, ["bad_envelope"]),
    **{
        f"second entry with {name}": (
            live_payload(entry(), invalid_entry),
            0,
            ["bad_envelope"],
        )
        for name, invalid_entry in {
            "nothing": None,
            "a numeric serial": entry(5),
            "an extra member": entry("B", firmware="1"),
            "no state": entry("B", deviceState=ABSENT),
            "a member in other case": entry("B", deviceType=ABSENT, devicetype="X"),
            "a fractional time": entry("B", collectionTime=1.5),
            "a state beyond 32 bits": entry("B", deviceState=2**31),
            "a time beyond 64 bits": entry("B", collectionTime=2**63),
            "a signed state as text": entry("B", deviceState="-1"),
            "a boolean state": entry("B", deviceState=True),
            "null points": entry("B", dataList=None),
            "a null point": entry("B", None),
            "a point without a unit": entry("B", point(unit=ABSENT)),
            "a numeric value": entry("B", point(value=1.5)),
            "a null value": entry("B", point(value=None)),
            "a named point": entry("B", point(name="x")),
        }.items()
    },
    "unrated sibling": (
        live_payload(entry("B", dataList=required_points()[1:]), entry()),
        1,
        ["missing_metric"],
    ),
    "no points": (live_payload(entry(dataList=[])), 0, ["missing_metric"]),
    "both faults": (
        live_payload(entry(dataList=[point(value="x")])),
        0,
        ["bad_number"],
    ),
    "bad number overridden": (
        live_payload(entry("A", point(value="x"), point(value="2"))),
        0,
        ["bad_number"],
    ),
    **{
        f"no number {text!r}": (_live_payload_with_point(value=text), 0, ["bad_number"])
        for text in (
            "",
            "n/a",
            "12,5",
            "1d",
            "1f",
            "1_000",
            "0x1F",
            "NaN",
            "Infinity",
            "1e999",
            "1\n",
            "١",
        )
    },
}

# name: (payload, expected validation result)
HISTORY_CASES: dict[str, tuple[str | None, str]] = {
    "plain": (_VALID_HISTORY_PAYLOAD, "ok"),
    "no records": (history_payload(), "ok"),
    "no items": (history_payload(record("unknown")), "ok"),
    "unsuccessful": (history_payload(record(), success=False), "ok"),
    "extra top-level member": (
        history_payload(record(), trace={"hops": [1, None]}),
        "ok",
    ),
    "whole numbers in other spellings": (
        history_payload(deviceId="7", granularity=1.0),
        "ok",
    ),
    "name instead of key": (
        _history_payload_with_item(point(ABSENT, name="GridFeed-in")),
        "ok",
    ),
    "numeric value": (_history_payload_with_item(point(value=1.5e-7)), "ok"),
    "absent value": (_history_payload_with_item(point(value=ABSENT)), "ok"),
    "null": (None, "bad_json"),
    "bytes literal": (f"b'{_VALID_HISTORY_PAYLOAD}'", "bad_json"),
    "trailing text": (f"{_VALID_HISTORY_PAYLOAD}}}", "bad_json"),
    "a list": ("[]", "bad_json"),
    "no device id": (history_payload(deviceId=ABSENT), "bad_shape"),
    "no list of records": (history_payload(dataList=ABSENT), "bad_shape"),
    "null serial": (history_payload(deviceSn=None), "bad_shape"),
    "null record": (history_payload(record(), None), "bad_shape"),
    "numeric time": (history_payload(record(), record(100)), "bad_shape"),
    "null items": (history_payload(record(), record(itemList=None)), "bad_shape"),
    "extra member in a record": (
        history_payload(record("1", point(), notes=[{"a": 1}])),
        "bad_shape",
    ),
    "null item": (_history_payload_with_item(None), "bad_shape"),
    "both key and name": (
        _history_payload_with_item(point(name="RatedPower")),
        "bad_shape",
    ),
    "null key beside a name": (
        _history_payload_with_item(point(None, name="RatedPower")),
        "bad_shape",
    ),
    "neither key nor name": (_history_payload_with_item(point(ABSENT)), "bad_shape"),
    "numeric key": (_history_payload_with_item(point(5)), "bad_shape"),
    "no unit": (_history_payload_with_item(point(unit=ABSENT)), "bad_shape"),
    "extra member after value": (
        _history_payload_with_item(point(zone="x")),
        "bad_shape",
    ),
    "bad shape before unknown metric": (
        history_payload(record("1", point("X"), point(unit=1))),
        "bad_shape",
    ),
    "unknown metric": (
        _history_payload_with_item(point("ratedPower")),
        "unknown_metric",
    ),
    "unknown metric before bad value": (
        history_payload(record("1", point(value="x"), point("X"))),
        "unknown_metric",
    ),
    **{
        f"value {value!r}": (
            _history_payload_with_item(point(value=value)),
            "bad_value",
        )
        for value in (None, "", "1d", True, [1])
    },
    "deeply nested value": (
        history_payload(record("1", point(value=json.loads("[" * 40 + "]" * 40)))),
        "bad_value",
    ),
    "member after a nested value": (
        history_payload(record("1", point(value=[1], zone=[2]))),
        "bad_shape",
    ),
    "record member after a nested value": (
        history_payload(record("1", point(value=[1]), more=[[[1]]])),
        "bad_shape",
    ),
    "only a nested value": (
        history_payload(record("1", point(value={"a": [1]}))),
        "bad_value",
    ),
}

# name: (topic, body, expected collection_time or rejection reason)
MESSAGE_CASES: dict[str, tuple[str, bytes | None, int | str]] = {
    "live": ("raw_data", body(time=1_790_000_000), 1_790_000_000),
    "numeric serial": ("raw_data", body(12345, 5), 5),
    "time before 1970": ("raw_data", body(time=-5), -5),
    "mistyped members": (
        "raw_data",
        body(time=6, power="12.5", device_state=1.5, rated_power=[1], device_type={}),
        6,
    ),
    "unknown member": ("raw_data", body(time=7, note={"a": [1, "]"]}), 7),
    "intraday": ("h1_data", body(time="0100", granularity=1), 100),
    "intraday with an integer": ("h1_data", body(time=101), 101),
    "day": ("h2_data", body(time="2026-5-30", granularity=2), 1_780_099_200),
    "month": ("h3_data", body(time="2026-5", granularity=3), 1_777_593_600),
    "padded month": ("h3_data", body(time="2026-05", granularity=3), 1_777_593_600),
    "year as an integer": ("h4_data", body(time=2026, granularity=4), 1_767_225_600),
    "year on the daily topic": (
        "h2_data",
        body(time="2026", granularity=4),
        1_767_225_600,
    ),
    "null": ("raw_data", None, "bad_json"),
    "empty": ("raw_data", b"", "bad_json"),
    "cut": ("raw_data", body()[:-1], "bad_json"),
    "trailing text": ("raw_data", body() + b" x", "bad_json"),
    "two objects": ("raw_data", body() + b"," + body(), "bad_json"),
    "a list": ("raw_data", b"[" + body() + b"]", "bad_json"),
    "a number": ("h1_data", b"5", "bad_json"),
    "json null": ("h2_data", b"null", "bad_json"),
    "not UTF-8": ("raw_data", body().replace(b"INVERTER", b"\xff\xfe"), "bad_json"),
    "UTF-16": ("raw_data", body().decode().encode("utf-16-le"), "bad_json"),
    "empty object": ("raw_data", b"{}", "no_serial"),
    "fractional serial": ("raw_data", body(1.0), "no_serial"),
    "boolean serial": ("raw_data", body(True), "no_serial"),
    "live time as text": ("raw_data", body(time="100"), "no_time"),
    "live time with a fraction": ("raw_data", body(time=100.0), "no_time"),
    "live time beyond 64 bits": ("raw_data", body(time=2**63), "no_time"),
    "null label": ("h3_data", body(time=None), "no_time"),
    "no granularity": ("h2_data", body(time="2026-05-30"), "bad_granularity"),
    "intraday granularity": (
        "h2_data",
        body(time="2026-05-30", granularity=1),
        "bad_granularity",
    ),
    "granularity as text": (
        "h2_data",
        body(time="2026-05-30", granularity="2"),
        "bad_granularity",
    ),
    **{
        f"digits {text!r}": ("h1_data", body(time=text), "bad_time")
        for text in ("", " 1", "-1", "1.0", str(2**63))
    },
    **{
        f"label {text!r}": ("h2_data", body(time=text, granularity=2), "bad_time")
        for text in (
            "2026-02-30",
            "2026-05",
            "26-05-30",
            "2026-05-30 ",
            "2026-05-30T00",
            "2026-05-30\n",
        )
    },
}
