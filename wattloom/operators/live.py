"""Strict validation, flattening and dead-letter extraction for "latest reading" API responses.

An *envelope* holds one *entry* per device, and an entry holds one *point* per metric. A malformed
envelope is rejected entirely; an invalid entry is rejected without affecting the other entries. Validation
and flattening are row-level operations, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import API_NAMES, METRICS
from wattloom.functions import strict_json as strict
from wattloom.functions.columns import collection_literal, all_not_null
from wattloom.functions.numbers import is_finite, parse_decimal
from wattloom.operators.frames import (
    Steps,
    derive_columns,
    repartition_across_cores,
    pivot_to_columns,
)
from wattloom.operators.keyed import latest_per_key
from wattloom.tiers import REALTIME

HTTP_OK = 200
ENVELOPE_ENTRY_NO = -1

_ENTRY_COLUMNS = ("device_sn", "device_type", "device_state", "collection_time")


def _envelope_fields(
    string_schema: strict.JsonSchema,
    number_schema: strict.JsonSchema,
    boolean_schema: strict.JsonSchema,
) -> dict[str, strict.JsonSchema]:
    """Return the fields of the service's wire format, using the given schemas for leaf values."""
    point = strict.object_of(key=string_schema, value=string_schema, unit=string_schema)
    entry = strict.object_of(
        deviceSn=string_schema,
        deviceType=string_schema,
        deviceState=number_schema,
        collectionTime=number_schema,
        dataList=strict.array_of(point),
    )
    return {
        "code": string_schema,
        "msg": string_schema,
        "success": boolean_schema,
        "requestId": string_schema,
        "deviceDataList": strict.array_of(entry),
    }


_ENVELOPE_FIELDS = _envelope_fields(
    strict.JSON_STRING, strict.JSON_INTEGER_LIKE, strict.JSON_BOOLEAN
)
_ENVELOPE_SHAPE = strict.object_of(**_ENVELOPE_FIELDS)


def drop_unknown_fields(payload: Column) -> Column:
    """Return the payload JSON with only the wire-format fields at the envelope, entry and point levels."""
    fields = _envelope_fields(strict.JSON_ANY, strict.JSON_ANY, strict.JSON_ANY)
    parsed = strict.parse_object(
        payload, {name: field_schema.read_as for name, field_schema in fields.items()}
    )
    return F.to_json(parsed, {"ignoreNullFields": "true"})


def _read_entry(entry: Column) -> Column:
    points = entry["dataList"]
    return F.struct(
        entry["deviceSn"].alias("device_sn"),
        entry["deviceType"].alias("device_type"),
        strict.coerce_integer(entry["deviceState"], "int").alias("device_state"),
        strict.coerce_integer(entry["collectionTime"], "bigint").alias(
            "collection_time"
        ),
        points["key"].alias("names"),
        F.transform(points["value"], parse_decimal).alias("values"),
        points["unit"].alias("units"),
        F.forall(
            points,
            lambda point: all_not_null(point["key"], point["value"], point["unit"]),
        ).alias("points_whole"),
    )


def _is_complete(entry: Column) -> Column:
    return all_not_null(*(entry[name] for name in _ENTRY_COLUMNS)) & entry[
        "points_whole"
    ].eqNullSafe(True)


def _with_validation_errors(entry: Column) -> Column:
    """Add fields listing non-numeric catalog metrics (even if a later point overrides them) and missing required ones."""
    required = collection_literal(
        [metric.api_name for metric in METRICS if metric.required], "array<string>"
    )
    names, values = entry["names"], entry["values"]
    not_numeric = F.filter(
        names, lambda name, index: ~is_finite(values[index]) & name.isin(*API_NAMES)
    )
    return entry.withField("not_numeric", not_numeric).withField(
        "missing", F.array_except(required, names)
    )


def is_valid(entry: Column) -> Column:
    return (F.array_size(entry["not_numeric"]) == 0) & (
        F.array_size(entry["missing"]) == 0
    )


@cache
def _validation_steps() -> Steps:
    payload, signature, envelope, entries = map(
        F.col, ("payload", "_signature", "_envelope", "_entries")
    )
    is_object = signature.startswith("OBJECT").eqNullSafe(True)
    has_required_fields = all_not_null(
        *(envelope[name] for name in _ENVELOPE_FIELDS)
    ) & F.forall(entries, _is_complete)
    error = (
        F.when(~is_object, "the payload is not one JSON object")
        .when(
            ~_ENVELOPE_SHAPE.fits(signature),
            F.concat(F.lit("unexpected members or types: "), signature),
        )
        .when(
            ~has_required_fields,
            "a member is missing or null, or a state or time is not a whole number",
        )
    )
    is_well_formed = F.isnull("_error")
    return (
        {
            "_signature": F.schema_of_variant(strict.parse_value(payload)),
            "_envelope": _ENVELOPE_SHAPE.read(payload),
        },
        {
            "_entries": F.transform(
                F.transform(envelope["deviceDataList"], _read_entry),
                _with_validation_errors,
            )
        },
        {"_error": error},
        {
            "error_code": F.when(~is_object, "bad_json").when(
                ~is_well_formed, "bad_envelope"
            ),
            "error": F.col("_error"),
            "success": F.when(is_well_formed, envelope["success"]),
            "entries": F.when(is_well_formed, entries),
        },
    )


def validate_envelopes(df: DataFrame) -> DataFrame:
    """Validate each `payload`, adding `error_code` and `error` if it is malformed, otherwise `success` and `entries`."""
    return derive_columns(df, _validation_steps())


def validate_polls(polls_df: DataFrame) -> DataFrame:
    """Validate landed polls and add their `outcome`: http_error, refused, skipped or processed.

    The payload is retained only for polls that produce a dead letter.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    is_rejected = F.col("error_code").isNotNull()
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(is_rejected, "refused")
        .when(F.col("success"), "processed")
        .otherwise("skipped")
    )
    has_dead_letter = is_rejected | ~F.forall("entries", is_valid)
    validated_df = validate_envelopes(
        repartition_across_cores(polls_df, "poll_id").withColumn(
            "payload", F.when(is_http_ok, F.col("payload"))
        )
    )
    return validated_df.withColumns(
        {"outcome": outcome, "payload": F.when(has_dead_letter, F.col("payload"))}
    )


def explode_device_entries(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode well-formed, successful envelopes into one row per `entry`, with a zero-based `entry_no`."""
    return validated_df.where("success").select(
        *keep_cols, F.posexplode("entries").alias("entry_no", "entry")
    )


def readings(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each valid entry into one reading. Missing optional metrics default to 0.0."""
    valid_df = explode_device_entries(validated_df, *keep_cols).where(
        is_valid(F.col("entry"))
    )
    metric_arrays_df = valid_df.select(
        *keep_cols,
        "entry_no",
        *(f"entry.{name}" for name in (*_ENTRY_COLUMNS, "names", "values")),
    )
    return pivot_to_columns(
        metric_arrays_df,
        {metric.api_name: metric.column for metric in METRICS},
        absent=0.0,
    )


def to_lake_rows(validated_df: DataFrame, arrival_col: str) -> DataFrame:
    """Return the latest valid entry per key as a lake row, ranking by `arrival_col` and then by entry position."""
    latest_df = latest_per_key(
        readings(validated_df, arrival_col), F.struct(arrival_col, "entry_no")
    )
    return latest_df.withColumns(
        {"granularity": F.lit(None).cast("int"), "source": F.lit(REALTIME)}
    )


def explode_points(validated_df: DataFrame) -> DataFrame:
    """Explode well-formed envelopes into one row per point; `value` is null if it cannot be parsed as a number."""
    entries_df = validated_df.select(F.inline("entries"))
    points_df = entries_df.select(
        "device_sn",
        "collection_time",
        F.inline(F.arrays_zip("names", "values", "units")),
    )
    return points_df.withColumnsRenamed(
        {"names": "api_name", "values": "value", "units": "unit"}
    )


def extract_rejections(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per malformed envelope and one per invalid entry in a successful envelope."""

    def build_rejection(
        entry_no: Column, device_sn: Column, code: Column, error: Column
    ) -> Column:
        return F.struct(
            entry_no.alias("entry_no"),
            device_sn.alias("device_sn"),
            code.alias("error_code"),
            error.alias("_error"),
        )

    def build_entry_rejection(entry: Column, entry_no: Column) -> Column:
        def build_error_case(
            code: str, reason: str, names: Column
        ) -> tuple[Column, Column]:
            error = F.concat(F.lit(reason), F.array_join(names, ", "))
            return F.array_size(names) > 0, build_rejection(
                entry_no, entry["device_sn"], F.lit(code), error
            )

        bad_number = build_error_case(
            "bad_number", "not a number: ", entry["not_numeric"]
        )
        missing_metric = build_error_case(
            "missing_metric", "required but absent: ", entry["missing"]
        )
        return F.when(*bad_number).when(*missing_metric)

    envelope_rejection = build_rejection(
        F.lit(ENVELOPE_ENTRY_NO),
        F.lit(None).cast("string"),
        F.col("error_code"),
        F.col("error"),
    )
    rejections = F.when(
        F.col("error_code").isNotNull(), F.array(envelope_rejection)
    ).when(
        F.col("success"), F.array_compact(F.transform("entries", build_entry_rejection))
    )
    return validated_df.select(*keep_cols, F.inline(rejections))


def dead_letters(validated_polls_df: DataFrame) -> DataFrame:
    """Return the rejections from polls without an HTTP error, each with the poll's full payload."""
    return extract_rejections(
        validated_polls_df.where(F.col("outcome") != "http_error"),
        "poll_id",
        "fetched_at",
        "payload",
    )


def unmapped_names(validated_df: DataFrame) -> DataFrame:
    """Return occurrence statistics for metric names in successful envelopes that are not in the catalog."""
    unmapped_df = explode_points(validated_df.where("success")).where(
        ~F.col("api_name").isin(*API_NAMES)
    )
    return unmapped_df.groupBy("api_name").agg(
        F.count("*").alias("point_count"),
        F.count_if(is_finite("value")).alias("numeric_points"),
        F.count_distinct("device_sn").alias("device_count"),
        F.min("collection_time").alias("first_time"),
        F.max("collection_time").alias("last_time"),
    )
