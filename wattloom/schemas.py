"""Explicit schemas for all tables and messages. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY = ("device_sn", "collection_time")
REQUEST_KEY = ("device_sn", "granularity", "period_label", "metric_group")

_IDENTITY = schema(
    device_sn=STRING,
    device_type=STRING,
    device_state=INT,
    collection_time=BIGINT,
    granularity=INT,
    source=STRING,
)
READING = schema(_IDENTITY, **dict.fromkeys(METRIC_COLUMNS, DOUBLE))
PERIOD_TOTAL = schema(_IDENTITY, **dict.fromkeys(TOTAL_COLUMNS, DOUBLE))
SERVING_READING = schema(schema(time=TIMESTAMP), READING)
SERVING_PERIOD_TOTAL = schema(schema(time=TIMESTAMP), PERIOD_TOTAL)

DEVICE = schema(device_sn=STRING, device_id=BIGINT, device_type=STRING)
DEVICE_SITE = schema(device_sn=STRING, site_id=BIGINT)
SITE_IRRADIATION = schema(site_id=BIGINT, weather_day=DateType(), irradiation=DOUBLE)
CURSOR = schema(device_sn=STRING, granularity=INT, last_period=STRING)

LIVE_POLL = schema(
    poll_id=BIGINT,
    fetched_at=TIMESTAMP,
    device_list=ArrayType(STRING),
    http_status=INT,
    payload=STRING,
)
HISTORY_RESPONSE = schema(
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    device_sn=STRING,
    granularity=INT,
    period_label=STRING,
    metric_group=INT,
    http_status=INT,
    payload=STRING,
)

MESSAGE = schema(
    message_id=BIGINT,
    topic=STRING,
    partition_no=INT,
    offset_no=BIGINT,
    appended_at=TIMESTAMP,
    body=BinaryType(),
)
PUBLISHED_MESSAGE = schema(MESSAGE, key=STRING, headers=MapType(STRING, STRING))
# Sort key for messages in a topic that is not partitioned by device.
APPEND_POSITION = schema(appended_at=TIMESTAMP, partition_no=INT, offset_no=BIGINT)
