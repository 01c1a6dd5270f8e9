"""Shared expressions and CTEs for the DuckDB SQL versions of the queries."""

from __future__ import annotations

from collections.abc import Iterable

from wattloom.catalog import (
    API_NAMES,
    DC_POWER_COLUMNS,
    HISTORY_METRICS,
    METRIC_COLUMNS,
    METRICS,
    TOTAL_COLUMNS,
)


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    return separator.join(template.format(item) for item in items)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def floor_to(seconds: str, step: int) -> str:
    return f"(floor({seconds} / {step})::BIGINT * {step})"


def epoch_to_date(seconds: str = "collection_time") -> str:
    return f"(DATE '1970-01-01' + floor({seconds} / 86400)::INTEGER)"


def timestamp_to_epoch(timestamp: str) -> str:
    return f"epoch(TIMESTAMP '{timestamp}')::BIGINT"


def parse_period_start(label: str, granularity: str) -> str:
    return f"""try_cast(CASE
        WHEN starts_with({label}, '0000') THEN NULL
        WHEN {granularity} IN (1, 2) AND regexp_full_match({label}, '[0-9]{{4}}(-[0-9][0-9]?){{2}}') THEN {label}
        WHEN {granularity} = 3 AND regexp_full_match({label}, '[0-9]{{4}}-[0-9][0-9]?') THEN {label} || '-01'
        WHEN {granularity} = 4 AND regexp_full_match({label}, '[0-9]{{4}}') THEN {label} || '-01-01'
    END AS DATE)"""


def _parse_json_object(text: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def _extract_string(document: str, field: str) -> str:
    return f"json_extract_string({document}, '$.{field}')"


def _has_json_type(document: str, field: str, *json_types: str) -> str:
    return f"coalesce(json_type({document}, '$.{field}') IN ({format_each('{!r}', json_types)}), false)"


def _has_string_fields(document: str, *fields: str) -> str:
    return " AND ".join(_has_json_type(document, field, "VARCHAR") for field in fields)


def _extract_integer(document: str, field: str, sql_type: str) -> str:
    text = _extract_string(document, field)
    return f"""CASE
        WHEN {_has_json_type(document, field, "BIGINT", "UBIGINT", "DOUBLE")} AND try_cast({text} AS DOUBLE) % 1 = 0
          OR {_has_json_type(document, field, "VARCHAR")} AND regexp_full_match({text}, '[0-9]+')
        THEN try_cast({text} AS {sql_type}) END"""


def _parse_double(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN {finite_or_null(f"try_cast({text} AS DOUBLE)")} END"""


METRIC_COLUMNS_SQL = format_each("{}", METRIC_COLUMNS)
TOTAL_COLUMNS_SQL = format_each("{}", TOTAL_COLUMNS)
IDENTITY_COLUMNS_SQL = (
    "device_sn, device_type, device_state, collection_time, granularity, source"
)
HAS_KEY = "device_sn IS NOT NULL AND collection_time IS NOT NULL"
READABLE_TIME = "strftime(make_timestamp(collection_time * 1000000), '%Y-%m-%d %H:%M:%S') AS readable_time"
APPENDED_EPOCH_SECONDS = "floor(epoch_us(appended_at) / 1000000)::BIGINT"
DC_INPUT = f"({' + '.join(f'coalesce({finite_or_null(name)}, 0)' for name in DC_POWER_COLUMNS)})"
API_NAMES_SQL = format_each("{!r}", API_NAMES)

READINGS = f"readings AS (SELECT * FROM lake_readings WHERE {HAS_KEY})"

CATALOG = f"""catalog(api_name, metric, expected_unit) AS (
    VALUES {format_each("({0.api_name!r}, {0.column!r}, {0.unit!r})", HISTORY_METRICS)})"""

DEDUPLICATED_TOTALS = f"""totals AS (
    SELECT tier, device_sn, max(device_type) AS device_type, max(device_state) AS device_state, collection_time,
           max(granularity) AS granularity, max(source) AS source, {format_each("max({0}) AS {0}", TOTAL_COLUMNS)}
    FROM lake_totals WHERE {HAS_KEY} AND tier IN ('h2', 'h3', 'h4') GROUP BY tier, device_sn, collection_time)"""

DAILY_PRODUCTION = f"""daily AS (
    SELECT device_sn, {epoch_to_date()} AS production_day, max(total_active_production) AS production_kwh
    FROM lake_totals WHERE tier = 'h2' AND {HAS_KEY} AND isfinite(total_active_production) GROUP BY ALL)"""


def build_live_envelope_ctes(source: str, allow_unknown_members: bool = False) -> str:
    """Build the `envelopes`, `points` and `entries` CTEs from a source query with `id` and `text` columns."""

    def has_field_count(document: str, count: int) -> str:
        return (
            "true"
            if allow_unknown_members
            else f"coalesce(len(json_keys({document})) = {count}, false)"
        )

    last_value_template = "coalesce(arg_max(number, point_no) FILTER (api_name = {0.api_name!r}), 0) AS {0.column}"
    required_names = [metric.api_name for metric in METRICS if metric.required]
    return f"""
live_documents AS MATERIALIZED (SELECT id, {_parse_json_object("text")} AS doc FROM ({source})),
raw_entries AS MATERIALIZED (
    SELECT *, {_extract_string("entry", "deviceSn")} AS device_sn, {_extract_string("entry", "deviceType")} AS device_type,
           {_extract_integer("entry", "deviceState", "INTEGER")} AS device_state,
           {_extract_integer("entry", "collectionTime", "BIGINT")} AS collection_time
    FROM (SELECT id, (generate_subscripts(listed, 1) - 1)::INTEGER AS entry_no, unnest(listed) AS entry
          FROM (SELECT id, json_extract(doc, '$.deviceDataList[*]') AS listed FROM live_documents))),
raw_points AS MATERIALIZED (
    SELECT id, entry_no, generate_subscripts(listed, 1) AS point_no, unnest(listed) AS point
    FROM (SELECT id, entry_no, json_extract(entry, '$.dataList[*]') AS listed FROM raw_entries)),
misshapen AS (
    SELECT id FROM live_documents
    WHERE NOT ({has_field_count("doc", 5)} AND {_has_string_fields("doc", "code", "msg", "requestId")}
               AND {_has_json_type("doc", "success", "BOOLEAN")} AND {_has_json_type("doc", "deviceDataList", "ARRAY")})
    UNION SELECT id FROM raw_entries
    WHERE NOT ({has_field_count("entry", 5)} AND {_has_string_fields("entry", "deviceSn", "deviceType")}
               AND device_state IS NOT NULL AND collection_time IS NOT NULL AND {_has_json_type("entry", "dataList", "ARRAY")})
    UNION SELECT id FROM raw_points
    WHERE NOT ({has_field_count("point", 3)} AND {_has_string_fields("point", "key", "value", "unit")})),
envelopes AS MATERIALIZED (
    SELECT id, CASE WHEN doc IS NULL THEN 'bad_json' WHEN id IN (FROM misshapen) THEN 'bad_envelope' END AS fault,
           {_extract_string("doc", "success")} = 'true' AS success
    FROM live_documents),
points AS MATERIALIZED (
    SELECT id, success, entry_no, device_sn, device_type, device_state, collection_time, point_no,
           {_extract_string("point", "key")} AS api_name, {_parse_double(_extract_string("point", "value"))} AS number,
           {_extract_string("point", "unit")} AS unit
    FROM envelopes JOIN raw_entries USING (id) LEFT JOIN raw_points USING (id, entry_no) WHERE fault IS NULL),
entries AS (
    SELECT id, entry_no, device_sn, device_type, device_state, collection_time, {format_each(last_value_template, METRICS)},
           CASE WHEN bool_or(api_name IN ({API_NAMES_SQL}) AND number IS NULL) THEN 'bad_number'
                WHEN count(DISTINCT api_name) FILTER (api_name IN ({format_each("{!r}", required_names)})) < {len(required_names)}
                THEN 'missing_metric' END AS fault
    FROM points WHERE success GROUP BY id, entry_no, device_sn, device_type, device_state, collection_time)"""


LIVE_POLLS = build_live_envelope_ctes(
    "SELECT poll_id AS id, payload AS text FROM live_polls WHERE http_status = 200"
)

# Defines `verdicts` (one row per response) and `history_items` (a record without items gets one row with null item fields).
HISTORY_RESPONSES = f"""{CATALOG},
history_documents AS MATERIALIZED (SELECT * EXCLUDE (payload), {_parse_json_object("payload")} AS doc FROM history_responses),
raw_records AS MATERIALIZED (
    SELECT response_id, (generate_subscripts(listed, 1) - 1)::INTEGER AS record_no, unnest(listed) AS record
    FROM (SELECT response_id, json_extract(doc, '$.dataList[*]') AS listed FROM history_documents)),
raw_items AS MATERIALIZED (
    SELECT *, coalesce({_extract_string("item", "key")}, {_extract_string("item", "name")}) AS api_name, {_extract_string("item", "unit")} AS unit,
           CASE WHEN json_exists(item, '$.value') THEN {_parse_double(_extract_string("item", "value"))} ELSE 0 END AS metric_value
    FROM (SELECT response_id, record_no, (generate_subscripts(listed, 1) - 1)::INTEGER AS item_no,
                 unnest(listed) AS item
          FROM (SELECT response_id, record_no, json_extract(record, '$.itemList[*]') AS listed FROM raw_records))),
misshapen_responses AS (
    SELECT response_id FROM history_documents
    WHERE NOT ({_has_string_fields("doc", "code", "msg", "requestId", "deviceSn", "deviceType")}
               AND {_has_json_type("doc", "success", "BOOLEAN")} AND {_has_json_type("doc", "dataList", "ARRAY")}
               AND {_extract_integer("doc", "deviceId", "BIGINT")} IS NOT NULL
               AND {_extract_integer("doc", "granularity", "INTEGER")} IS NOT NULL)
    UNION SELECT response_id FROM raw_records
    WHERE NOT ({_has_string_fields("record", "time")} AND {_has_json_type("record", "itemList", "ARRAY")} AND len(json_keys(record)) = 2)
    UNION SELECT response_id FROM raw_items
    WHERE NOT ({_has_string_fields("item", "unit")} AND ({_has_string_fields("item", "key")} OR {_has_string_fields("item", "name")})
               AND len(json_keys(item)) = 2 + json_exists(item, '$.value')::INTEGER)),
verdicts AS MATERIALIZED (
    SELECT * EXCLUDE (doc), {_extract_string("doc", "deviceSn")} AS own_sn, {_extract_string("doc", "deviceType")} AS own_type,
           {_extract_integer("doc", "granularity", "INTEGER")} AS own_granularity,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN response_id IN (FROM misshapen_responses) THEN 'bad_shape'
                WHEN response_id IN (SELECT response_id FROM raw_items ANTI JOIN catalog USING (api_name))
                THEN 'unknown_metric'
                WHEN response_id IN (SELECT response_id FROM raw_items WHERE metric_value IS NULL) THEN 'bad_value'
                ELSE 'ok' END AS verdict
    FROM history_documents),
history_items AS (
    SELECT verdicts.*, record_no, item_no, {_extract_string("record", "time")} AS time_text, api_name, metric, metric_value, unit
    FROM verdicts JOIN raw_records USING (response_id) LEFT JOIN raw_items USING (response_id, record_no)
         LEFT JOIN catalog USING (api_name)
    WHERE verdict = 'ok')"""


def _extract_typed_field(field: str, sql_type: str, *extra_json_types: str) -> str:
    has_valid_type = _has_json_type(
        "doc", field, "BIGINT", "UBIGINT", *extra_json_types
    )
    return f"CASE WHEN {has_valid_type} THEN try_cast({_extract_string('doc', field)} AS {sql_type}) END"


# Defines `decoded` (every data message with its rejection `reason`, if any) and `usable` (messages with a valid key).
MESSAGES = f"""
message_documents AS MATERIALIZED (
    SELECT * EXCLUDE (body), {_parse_json_object("try(decode(body))")} AS doc FROM topic_messages
    WHERE topic IN ('raw_data', 'h1_data', 'h2_data', 'h3_data', 'h4_data')),
members AS (
    SELECT * EXCLUDE (doc), doc IS NOT NULL AS is_object,
           {_extract_typed_field("device_sn", "VARCHAR", "VARCHAR")} AS device_sn,
           {_extract_typed_field("device_type", "VARCHAR", "VARCHAR")} AS device_type,
           CASE WHEN topic = 'raw_data' THEN {_extract_typed_field("device_state", "INTEGER")} END AS device_state,
           CASE WHEN topic = 'raw_data' THEN ({_extract_typed_field("collection_time", "BIGINT")})::VARCHAR
                ELSE {_extract_typed_field("collection_time", "VARCHAR", "VARCHAR")} END AS time_text,
           CASE WHEN topic <> 'raw_data' THEN {_extract_typed_field("granularity", "INTEGER")} END AS granularity,
           CASE topic WHEN 'raw_data' THEN 'realtime' WHEN 'h1_data' THEN 'backfill' END AS source,
           {", ".join(f"{_extract_typed_field(name, 'DOUBLE', 'DOUBLE')} AS {name}" for name in METRIC_COLUMNS)}
    FROM message_documents),
decoded AS (
    SELECT *, CASE WHEN topic = 'raw_data' THEN 'h1' ELSE left(topic, 2) END AS tier,
           CASE WHEN topic = 'raw_data' OR topic = 'h1_data' AND regexp_full_match(time_text, '[0-9]+')
                THEN try_cast(time_text AS BIGINT)
                WHEN topic <> 'h1_data' AND granularity > 1
                     THEN epoch({parse_period_start("time_text", "granularity")})::BIGINT
           END AS collection_time,
           CASE WHEN NOT is_object THEN 'bad_json' WHEN device_sn IS NULL THEN 'no_serial'
                WHEN time_text IS NULL THEN 'no_time'
                WHEN tier <> 'h1' AND coalesce(granularity NOT IN (2, 3, 4), true) THEN 'bad_granularity'
                WHEN collection_time IS NULL THEN 'bad_time' END AS reason
    FROM members),
usable AS (SELECT * FROM decoded WHERE reason IS NULL)"""


def select_latest_messages(condition: str, partition_by: str = "topic") -> str:
    """Build a subquery that selects the latest valid message per key among those matching `condition`."""
    return f"""(SELECT * FROM usable WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {partition_by}, device_sn, collection_time ORDER BY message_id DESC) = 1)"""


def select_first_messages(topic: str) -> str:
    return f"""(SELECT * FROM usable WHERE topic = '{topic}'
        QUALIFY row_number() OVER (PARTITION BY device_sn, collection_time ORDER BY message_id) = 1)"""
