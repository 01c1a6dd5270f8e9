"""Strictly validate history API responses, flatten them and merge them into wide rows.

An *envelope* holds one *record* per timestamp, and a record holds one *item* per metric. The rules differ
from those for live responses: extra top-level fields are allowed, one invalid item rejects the whole
response, an item without a value defaults to 0.0, and a metric that was never sent stays null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.catalog import (
    API_NAMES,
    HISTORY_METRICS,
    METRIC_COLUMNS,
    METRICS,
    PERIOD_METRICS,
)
from wattloom.functions import strict_json as strict
from wattloom.functions.columns import all_of, all_not_null, translate
from wattloom.functions.epochs import day_start_epoch
from wattloom.functions.labels import parse_label
from wattloom.functions.numbers import is_finite, parse_decimal, parse_digits
from wattloom.operators.frames import (
    Steps,
    derive_columns,
    repartition_across_cores,
    pivot_to_columns,
)
from wattloom.operators.live import HTTP_OK
from wattloom.tiers import BACKFILL, INTRADAY, TIERS

OK = "ok"

_ITEM_SHAPE = strict.JsonSchema(
    "struct<key: string, name: string, value: string, unit: string>",
    rf"OBJECT<(?:key: STRING, )?(?:name: STRING, )?unit: STRING(?:, value: {strict.JSON_ANY.pattern})?>",
)
_RECORDS_SHAPE = strict.array_of(
    strict.object_of(time=strict.JSON_STRING, itemList=strict.array_of(_ITEM_SHAPE))
)
_TEXT_FIELDS = ("code", "msg", "requestId", "deviceSn", "deviceType")

_API_NAME_BY_COLUMN = {metric.column: metric.api_name for metric in METRICS}
_PERIOD_ALIASES = {
    metric.api_name: _API_NAME_BY_COLUMN[metric.column] for metric in PERIOD_METRICS
}


def _read_header(document: Column) -> Column:
    """Parse the envelope's device and granularity; return null if any header field is missing or mistyped."""

    def has_type(name: str, expected_type: str) -> Column:
        return F.schema_of_variant(strict.get_field(document, name)) == expected_type

    granularity = strict.coerce_integer(
        strict.get_field(document, "granularity"), "int"
    )
    device_id = strict.coerce_integer(strict.get_field(document, "deviceId"), "bigint")
    has_valid_types = all_of(
        has_type(name, "STRING") for name in _TEXT_FIELDS
    ) & has_type("success", "BOOLEAN")
    header = F.struct(
        strict.get_field(document, "deviceSn").cast("string").alias("device_sn"),
        strict.get_field(document, "deviceType").cast("string").alias("device_type"),
        granularity.alias("granularity"),
    )
    return F.when(has_valid_types & all_not_null(granularity, device_id), header)


def _read_item(item: Column) -> Column:
    """Parse an item; return null unless it has a unit and exactly one of `key` and `name`."""
    name = F.coalesce(item["key"], item["name"])
    value = F.when(item["value"].isNull(), 0.0).otherwise(parse_decimal(item["value"]))
    is_valid = item["unit"].isNotNull() & (
        item["key"].isNull() != item["name"].isNull()
    )
    return F.when(
        is_valid,
        F.struct(
            name.alias("api_name"), value.alias("value"), item["unit"].alias("unit")
        ),
    )


def _null_fields(payload: Column, document: Column) -> Column:
    """Return the item fields set to JSON null, which a struct cannot distinguish from missing ones. These are rare."""
    records = F.try_variant_get(
        document, "$.dataList", "array<struct<itemList: array<map<string, string>>>>"
    )
    fields = F.flatten(F.transform(F.flatten(records["itemList"]), F.map_entries))
    return F.when(
        payload.contains("null"),
        F.filter(fields, lambda field: field["value"].isNull())["key"],
    )


def _has_only_known_fields(document: Column) -> Column:
    """Check that records and items have no unexpected fields, which a nested value can mask in a schema signature."""
    records = F.try_variant_get(document, "$.dataList", "array<map<string, variant>>")
    items = F.try_variant_get(
        document, "$.dataList", "array<struct<itemList: array<map<string, variant>>>>"
    )

    def has_only_keys(objects: Column, allowed_keys: list[str]) -> Column:
        return (
            F.size(
                F.array_except(
                    F.flatten(F.transform(objects, F.map_keys)), F.lit(allowed_keys)
                )
            )
            == 0
        )

    item_fields = ["key", "name", "unit", "value"]
    return has_only_keys(records, ["time", "itemList"]) & has_only_keys(
        F.flatten(items["itemList"]), item_fields
    )


def _read_record(record: Column) -> Column:
    return F.struct(
        record["time"].alias("time"),
        F.transform(record["itemList"], _read_item).alias("items"),
    )


def is_rejected() -> Column:
    """Check whether a response was received successfully but failed validation."""
    return ~F.col("verdict").isin(OK, "http_error")


@cache
def _validation_steps() -> Steps:
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    payload = F.when(is_http_ok, F.col("payload"))
    document = F.col("_document")
    records = F.col("_records")
    invalid_items = F.col("_faulty")

    def is_known(item: Column) -> Column:
        return item["api_name"].isin(*(metric.api_name for metric in HISTORY_METRICS))

    def build_failure(
        verdict: str, reason: str, detail: Column | None = None
    ) -> Column:
        error = (
            F.lit(reason)
            if detail is None
            else F.concat_ws(": ", F.lit(reason), detail)
        )
        return F.struct(F.lit(verdict).alias("verdict"), error.alias("error"))

    def format_names(items: Column) -> Column:
        return F.array_join(F.array_distinct(items["api_name"]), ", ")

    is_object = document.isNotNull() & payload.rlike(r"\A\s*+\{")
    matches_schema = (
        _RECORDS_SHAPE.fits(F.col("_signature"))
        & (
            ~F.col("_signature").rlike("value: (?:ARRAY|OBJECT)<")
            | _has_only_known_fields(document)
        )
        & F.forall(
            records, lambda record: all_not_null(record["time"], record["items"])
        )
        & F.forall(invalid_items, F.isnotnull)
        & ~F.arrays_overlap("_nulls", F.lit(["key", "name"])).eqNullSafe(True)
    )
    unknown_items = F.filter(invalid_items, lambda item: ~is_known(item))
    failure = (
        F.when(
            ~is_http_ok,
            build_failure("http_error", "the request failed", F.col("http_status")),
        )
        .when(
            ~is_object, build_failure("bad_json", "the payload is not one JSON object")
        )
        .when(
            F.isnull("_envelope"),
            build_failure(
                "bad_shape", "a member of the envelope is missing or mistyped"
            ),
        )
        .when(
            ~matches_schema.eqNullSafe(True),
            build_failure("bad_shape", "malformed records", F.col("_signature")),
        )
        .when(
            F.size(unknown_items) > 0,
            build_failure(
                "unknown_metric", "not in the catalog", format_names(unknown_items)
            ),
        )
        .when(
            F.size(invalid_items) > 0,
            build_failure("bad_value", "not a number", format_names(invalid_items)),
        )
        .when(
            F.array_contains("_nulls", "value"),
            build_failure("bad_value", "a value is null"),
        )
    )
    is_valid = F.isnull("_fault")
    return (
        {
            "_document": strict.parse_value(payload),
            "_records": F.transform(
                strict.object_of(dataList=_RECORDS_SHAPE).read(payload)["dataList"],
                _read_record,
            ),
        },
        {
            "_envelope": _read_header(document),
            "_signature": F.schema_of_variant(strict.get_field(document, "dataList")),
            "_nulls": _null_fields(payload, document),
            "_faulty": F.filter(
                F.flatten(records["items"]),
                lambda item: ~(is_finite(item["value"]) & is_known(item)),
            ),
        },
        {"_fault": failure},
        {
            "verdict": F.coalesce("_fault.verdict", F.lit(OK)),
            "error": F.col("_fault.error"),
            "payload": F.when(~is_valid, payload),
            "envelope": F.when(is_valid, F.col("_envelope")),
            "records": F.when(is_valid, records),
        },
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `verdict` and `error` to each response, plus the parsed `envelope` and `records` for valid ones.

    The verdict is the first match among http_error, bad_json, bad_shape, unknown_metric, bad_value
    and ok. The raw payload is retained only for rejected responses.
    """
    return derive_columns(
        repartition_across_cores(responses, "response_id"), _validation_steps()
    )


def items(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item, including the metric's lake column name."""
    records = validated.select(
        "response_id", "envelope", F.posexplode("records").alias("record_no", "record")
    )
    exploded = records.select(
        "response_id",
        "envelope",
        "record_no",
        "record.time",
        F.posexplode("record.items").alias("item_no", "item"),
    )
    columns = {metric.api_name: metric.column for metric in HISTORY_METRICS}
    return exploded.select(
        "response_id",
        "record_no",
        "item_no",
        "envelope.device_sn",
        "envelope.granularity",
        F.col("time").alias("time_text"),
        "item.api_name",
        translate(F.col("item.api_name"), columns).alias("metric"),
        F.col("item.value").alias("metric_value"),
        "item.unit",
    )


def _parts(validated: DataFrame, keys: Sequence[Column | str], rank: str) -> DataFrame:
    """Return one row per record, with a `part` struct that sorts by response `rank` and then by record position."""
    records = validated.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    part = F.struct(
        rank,
        "record_no",
        "envelope",
        F.col("record.items.api_name").alias("names"),
        F.col("record.items.value").alias("values"),
    )
    return records.select(*keys, "record.time", part.alias("part"))


def _merge_parts(
    parts: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Merge parts into one wide row per key and time. Later parts override earlier ones and supply the envelope."""
    grouped = parts.groupBy(*keys, "time").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    names = F.flatten("parts.names")
    if aliases:
        names = F.transform(
            names, lambda name: F.coalesce(translate(name, aliases), name)
        )
    flattened = grouped.select(
        *keys,
        "time",
        F.element_at("parts", -1)["envelope"].alias("envelope"),
        names.alias("names"),
        F.flatten("parts.values").alias("values"),
    )
    return pivot_to_columns(flattened, columns)


def merge_period_responses(responses: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Merge one tier's validated responses into wide rows. Expects at most one response per request.

    A requested period produces one row per timestamp found in any of its responses. Failed requests
    leave their metrics null, while a single malformed response excludes the whole period. A period has at
    most nine responses, so the single shuffle produces only small groups.
    """
    keys = ("requested_sn", "period_label")
    has_rejection = F.bool_or(is_rejected()).over(Window.partitionBy(*keys))
    renamed = responses.withColumnRenamed("device_sn", "requested_sn")
    accepted = renamed.withColumn("withheld", has_rejection).where(~F.col("withheld"))
    columns = {_API_NAME_BY_COLUMN[column]: column for column in metrics}
    wide = _merge_parts(
        _parts(accepted, keys, rank="metric_group"), keys, columns, _PERIOD_ALIASES
    )
    return wide.selectExpr(*keys, "envelope.*", "time as collection_time", *metrics)


def merge_with_api_names(validated: DataFrame) -> DataFrame:
    """Merge all landed intraday responses into wide rows, using the API metric names as column names."""
    intraday = validated.where(F.col("envelope.granularity") == 1)
    parts = _parts(intraday, ["envelope.device_sn"], rank="response_id")
    wide = _merge_parts(
        _keep_latest_versions(parts, ["device_sn"]),
        ["device_sn"],
        dict(zip(API_NAMES, API_NAMES)),
        aliases={},
    )
    return wide.selectExpr("envelope.*", "time as ts", *API_NAMES)


def merge_to_lake_rows(validated: DataFrame) -> DataFrame:
    """Merge all landed responses into lake rows for every tier, keeping the latest value per key and column."""
    keys = ["device_sn", "granularity"]
    parts = _parts(validated, [f"envelope.{name}" for name in keys], rank="response_id")
    with_epoch = parts.withColumn(
        "time", _parse_epoch(F.col("time"), F.col("granularity"))
    ).where(F.isnotnull("time"))
    wide = _merge_parts(
        _keep_latest_versions(with_epoch, keys),
        keys,
        dict(zip(API_NAMES, METRIC_COLUMNS)),
        _PERIOD_ALIASES,
    )
    source = F.when(F.col("envelope.granularity") == INTRADAY.granularity, BACKFILL)
    return wide.select(
        "envelope.*",
        F.col("time").alias("collection_time"),
        source.alias("source"),
        *METRIC_COLUMNS,
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that `merge_to_lake_rows` drops, as JSON, with a `reason` of bad_granularity or bad_time."""
    granularity = F.col("envelope.granularity")
    records = validated.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    reason = F.when(
        granularity.isin([tier.granularity for tier in TIERS]), "bad_time"
    ).otherwise("bad_granularity")
    return records.where(
        _parse_epoch(F.col("record.time"), granularity).isNull()
    ).withColumns(
        {
            "device_sn": F.col("envelope.device_sn"),
            "reason": reason,
            "record": F.to_json("record"),
        }
    )


def _keep_latest_versions(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate refetched records. Only the latest per key, time and metric name list can affect the merge."""
    return parts.groupBy(*keys, "time", "part.names").agg(F.max("part").alias("part"))


def _parse_epoch(time: Column, granularity: Column) -> Column:
    label_epoch = day_start_epoch(parse_label(time, granularity))
    return F.when(granularity == INTRADAY.granularity, parse_digits(time)).otherwise(
        label_epoch
    )
