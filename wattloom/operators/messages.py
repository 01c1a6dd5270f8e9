"""Serialization and deserialization between flat rows and topic messages.

Live messages contain every metric and a numeric timestamp. History messages contain only the reported
metrics and keep the service's time format: epoch digits for intraday readings, otherwise a period label.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import METRIC_COLUMNS
from wattloom.functions import strict_json as strict
from wattloom.functions.epochs import day_start_epoch
from wattloom.functions.labels import parse_label
from wattloom.functions.numbers import parse_digits
from wattloom.operators.frames import (
    Steps,
    derive_columns,
    repartition_by_row_count,
    repartition_across_cores,
)
from wattloom.schemas import KEY
from wattloom.tiers import (
    BACKFILL,
    DEAD_LETTER_TOPIC,
    INTRADAY,
    LIVE_TOPIC,
    PERIOD_TIERS,
    REALTIME,
)

_IDENTITY_FIELDS = {
    "device_sn": "variant",
    "device_type": "variant",
    "collection_time": "variant",
    "device_state": "int",
    "granularity": "int",
}


def body_text() -> Column:
    """Return the message body as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("body").cast("string"))


def _to_json(
    field_exprs: Sequence[str], metrics: Sequence[str], omit_nulls: bool
) -> Column:
    finite_metric_exprs = (
        f"if(abs({name}) < double('inf'), {name}, null) as {name}" for name in metrics
    )
    return F.to_json(
        F.expr(f"struct({', '.join([*field_exprs, *finite_metric_exprs])})"),
        {"ignoreNullFields": str(omit_nulls)},
    )


def live_body() -> Column:
    """Serialize a reading to JSON with all 49 fields; missing and non-finite values become JSON null."""
    return _to_json(
        ("device_sn", "device_type", "device_state", "collection_time"),
        METRIC_COLUMNS,
        omit_nulls=False,
    )


def history_body(metrics: Sequence[str] = METRIC_COLUMNS) -> Column:
    """Serialize a reading or total to JSON with its four identity fields and only its finite metrics."""
    identity_cols = ("device_sn", "device_type", "granularity")
    null_preserving_exprs = (
        f"coalesce({name}::variant, parse_json('null')) as {name}"
        for name in identity_cols
    )
    return _to_json(
        (*null_preserving_exprs, "string(collection_time) as collection_time"),
        metrics,
        omit_nulls=True,
    )


def _dead_letter_body(payload: Column, error: Column, is_object: Column) -> Column:
    """Prepend an `_error` field to a rejected JSON object; wrap any other payload in a `_payload` field."""
    error_prefix = F.regexp_replace(
        F.to_json(F.struct(error.alias("_error"))), r"\}\z", ""
    )
    payload_suffix = F.regexp_replace(payload, r"\A\s*+\{\s*+", "")
    merged_json = F.concat(
        error_prefix,
        F.when(payload_suffix.startswith("}"), "").otherwise(","),
        payload_suffix,
    )
    return F.when(is_object, merged_json).otherwise(
        F.to_json(F.struct(error.alias("_error"), payload.alias("_payload")))
    )


def encode(
    df: DataFrame,
    topic: Column,
    body: Column,
    origin: Sequence[str] = (),
    reading: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a message keyed by device serial number.

    The `origin` columns record a row's provenance and are sent as headers. Rows with the same values in
    the `reading` columns are versions of one reading and must be published in `origin` order.
    """
    headers = F.create_map(
        *(part for name in origin for part in (F.lit(name), F.col(name).cast("string")))
    )
    ordering_cols = (
        [F.xxhash64(*reading).alias("reading"), F.struct(*origin).alias("arrival")]
        if reading
        else []
    )
    return df.select(
        topic.alias("topic"),
        F.col("device_sn").alias("key"),
        body.cast("binary").alias("body"),
        headers.cast("map<string, string>").alias("headers"),
        *ordering_cols,
    )


def encode_dead_letters(rejected_df: DataFrame, origin: Sequence[str]) -> DataFrame:
    """Encode rows with `payload`, `error_code` and `_error` columns as dead-letter messages."""
    body = _dead_letter_body(
        F.col("payload"), F.col("_error"), is_object=F.col("error_code") != "bad_json"
    )
    return encode(rejected_df, F.lit(DEAD_LETTER_TOPIC), body, origin, reading=origin)


def encode_stored(readings_df: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Re-encode keyed lake readings as the messages that would have produced them.

    Rows are repartitioned because a message is about 40x the size of its stored row, and a task that
    publishes to multiple topics sorts all of its messages.
    """
    is_live = F.col("source") == REALTIME
    topic = F.when(is_live, LIVE_TOPIC).otherwise(INTRADAY.topic)
    body = F.when(is_live, live_body()).otherwise(history_body())
    return encode(
        repartition_by_row_count(readings_df, rows_per_task, *KEY),
        topic,
        body,
        origin=["collection_time"],
    )


@cache
def _decoding_steps(metrics: tuple[str, ...]) -> Steps:
    fields = F.col("_members")
    time_text = F.col("_time_text")
    is_live = F.col("topic") == LIVE_TOPIC
    is_intraday = F.col("topic") == INTRADAY.topic
    has_period = (
        fields["granularity"]
        .isin([tier.granularity for tier in PERIOD_TIERS])
        .eqNullSafe(True)
    )
    collection_time = (
        F.when(is_live, strict.as_strict_integer(fields["collection_time"]))
        .when(is_intraday, parse_digits(time_text))
        .when(
            has_period, day_start_epoch(parse_label(time_text, fields["granularity"]))
        )
    )
    reason = (
        F.when(fields.isNull(), "bad_json")
        .when(F.isnull("_serial"), "no_serial")
        .when(F.isnotnull("_time"), None)
        .when(time_text.isNull(), "no_time")
        .when(is_intraday | has_period, "bad_time")
        .otherwise("bad_granularity")
    )
    return (
        {
            "_members": strict.parse_object(
                body_text(), _IDENTITY_FIELDS | dict.fromkeys(metrics, "double")
            )
        },
        {
            "_time_text": F.when(
                ~is_live, strict.coerce_string(fields["collection_time"])
            )
        },
        {
            "_serial": strict.coerce_string(fields["device_sn"]),
            "_time": collection_time,
        },
        {
            "reason": reason,
            "device_sn": F.col("_serial"),
            "device_type": strict.coerce_string(fields["device_type"]),
            "device_state": F.when(is_live, fields["device_state"]),
            "collection_time": F.col("_time"),
            "granularity": F.when(~is_live, fields["granularity"]),
            "source": F.when(is_live, REALTIME).when(is_intraday, BACKFILL),
            "_members": fields,
        },
    )


def decode(
    messages_df: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Decode messages from any data topic into lake rows with the given metrics.

    Fields of the wrong type become null. A message without a valid key gets a `reason` (bad_json, no_serial,
    no_time, bad_granularity or bad_time). The body is retained only for these invalid messages.
    """
    decoded_df = derive_columns(
        repartition_across_cores(messages_df, "message_id"),
        _decoding_steps(tuple(metrics)),
    )
    return decoded_df.selectExpr(
        "* except (body, _members)",
        "if(reason is null, null, body) as body",
        *(f"_members.{name}" for name in metrics),
    )


def valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return decoded messages with a valid key, keeping `message_id`, `topic` and `appended_at` for provenance."""
    return decoded_df.where(F.isnull("reason")).drop(
        "reason", "body", "partition_no", "offset_no", "key", "headers"
    )


def invalid_messages(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(F.isnotnull("reason"))


def first_arrivals(messages_df: DataFrame) -> DataFrame:
    """Return the `appended_at` of the first message for each key."""
    keys_df = valid_messages(decode(messages_df, metrics=()))
    return keys_df.groupBy(*KEY).agg(
        F.min_by("appended_at", "message_id").alias("appended_at")
    )


def header(name: str, data_type: str = "string") -> Column:
    """Extract an origin column from a published message's headers."""
    return F.col("headers")[name].cast(data_type).alias(name)


def parse_raw_history(
    messages_df: DataFrame, metrics: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Parse history messages into columns, leaving `collection_time` as the service's raw string."""
    identity_ddl = (
        "device_sn string, device_type string, granularity int, collection_time string"
    )
    body = F.from_json(
        body_text(), ", ".join([identity_ddl, *(f"{name} double" for name in metrics)])
    )
    return messages_df.select(*keep_cols, F.inline(F.array(body)))
