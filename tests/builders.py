"""Test data builders. All serials, payloads and readings are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.catalog import METRICS, POWER

NOON = datetime(2026, 10, 3, 12, tzinfo=UTC)
MIDNIGHT = int(datetime(2026, 10, 3, tzinfo=UTC).timestamp())

# Sentinel for a field that should be omitted.
ABSENT = object()


def _apply_overrides(defaults: dict, overrides: dict) -> dict:
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    collected_rows = rows.select(*columns or rows.columns).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_pushed_filters(rows: DataFrame) -> str:
    """Return the filters pushed down to the file scan. Assumes the plan has a single scan."""
    return (
        rows._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )


def point(
    key: object = "RatedPower", value: object = "1.0", **overrides: object
) -> dict:
    return _apply_overrides({"key": key, "value": value, "unit": "W"}, overrides)


def required_points() -> list[dict]:
    return [
        point(metric.api_name, unit=metric.unit)
        for metric in METRICS
        if metric.required
    ]


def entry(serial: object = "A", *extra_points: object, **overrides: object) -> dict:
    """Build a valid device entry with the required metrics, followed by `extra_points`."""
    defaults = {
        "deviceSn": serial,
        "deviceType": "INVERTER",
        "deviceState": 1,
        "collectionTime": MIDNIGHT,
    }
    return _apply_overrides(
        defaults | {"dataList": [*required_points(), *extra_points]}, overrides
    )


def live_payload(*entries: object, **overrides: object) -> str:
    defaults = {
        "code": "0",
        "msg": "ok",
        "success": True,
        "requestId": "r",
        "deviceDataList": list(entries),
    }
    return json.dumps(_apply_overrides(defaults, overrides))


def record(time: object = "100", *items: object, **overrides: object) -> dict:
    return _apply_overrides({"time": time, "itemList": list(items)}, overrides)


def history_payload(*records: object, **overrides: object) -> str:
    defaults = {
        "code": "0",
        "msg": "ok",
        "success": True,
        "requestId": "r",
        "deviceSn": "A",
        "deviceId": 7,
    }
    return json.dumps(
        _apply_overrides(
            defaults
            | {"deviceType": "INVERTER", "granularity": 1, "dataList": list(records)},
            overrides,
        )
    )


def poll(poll_id: int, payload: str | None, **overrides: object) -> dict:
    request = {"poll_id": poll_id, "device_list": ["A"]}
    return (
        request
        | {"fetched_at": NOON, "http_status": 200, "payload": payload}
        | overrides
    )


def response(response_id: int, payload: str | None, **overrides: object) -> dict:
    request = {
        "device_sn": "A",
        "granularity": 1,
        "period_label": "2026-10-03",
        "metric_group": 1,
    }
    return (
        request
        | {
            "response_id": response_id,
            "fetched_at": NOON,
            "http_status": 200,
            "payload": payload,
        }
        | overrides
    )


def body(
    serial: object = "A",
    time: object = MIDNIGHT,
    power: object = 1.0,
    **overrides: object,
) -> bytes:
    defaults = {
        "device_sn": serial,
        "device_type": "INVERTER",
        "device_state": 1,
        "collection_time": time,
        POWER: power,
    }
    return json.dumps(_apply_overrides(defaults, overrides)).encode()


def message(
    message_id: int, content: bytes | None, topic: str = "raw_data", **overrides: object
) -> dict:
    metadata = {
        "message_id": message_id,
        "topic": topic,
        "partition_no": 0,
        "offset_no": message_id,
    }
    return metadata | {"appended_at": NOON, "body": content} | overrides


def reading(
    serial: str | None, time: int | None, power: float | None = 1.0, **overrides: object
) -> dict:
    return {
        "device_sn": serial,
        "collection_time": time,
        "source": "realtime",
        POWER: power,
    } | overrides


def polls(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return dataframe(
        spark,
        (poll(poll_id, payload) for poll_id, payload in enumerate(payloads)),
        schemas.LIVE_POLL,
    )


def live_messages(
    spark: SparkSession, *bodies: bytes | None, first_id: int = 0
) -> DataFrame:
    return dataframe(
        spark,
        (
            message(message_id, content)
            for message_id, content in enumerate(bodies, first_id)
        ),
        schemas.MESSAGE,
    )


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return dataframe(spark, rows, schemas.READING)
