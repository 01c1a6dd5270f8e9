"""DuckDB SQL equivalents of the load and sync queries."""

from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    DEDUPLICATED_TOTALS,
    HAS_KEY,
    HISTORY_RESPONSES,
    IDENTITY_COLUMNS_SQL,
    LIVE_POLLS,
    MESSAGES,
    READINGS,
    TOTAL_COLUMNS_SQL,
    format_each,
    timestamp_to_epoch,
    parse_period_start,
    build_live_envelope_ctes,
    select_latest_messages,
)

_TIME_COLUMN = 'to_timestamp(collection_time) AS "time"'
_HIGH_WATER_MARK = "(SELECT coalesce(max(collection_time), 0) FROM serving_readings)"
_TIER_KEY = "tier, device_sn, collection_time"
_DEAD_LETTERS = "SELECT message_id AS id, try(decode(body)) AS text FROM topic_messages WHERE topic = 'dead_letter'"

LOAD_INTRADAY = f"""
WITH {MESSAGES}, {READINGS}, winners AS {select_latest_messages("topic = 'h1_data'")}
SELECT {IDENTITY_COLUMNS_SQL}, {METRIC_COLUMNS_SQL} FROM winners
UNION ALL SELECT * FROM readings ANTI JOIN winners USING (device_sn, collection_time)
"""

LOAD_PERIODS = f"""
WITH {MESSAGES}, winners AS (SELECT tier, {IDENTITY_COLUMNS_SQL}, {TOTAL_COLUMNS_SQL} FROM {select_latest_messages("tier <> 'h1'")})
SELECT 'lake' AS store, * FROM winners
UNION ALL SELECT 'lake', * FROM lake_totals ANTI JOIN winners USING ({_TIER_KEY}) WHERE {HAS_KEY}
UNION ALL SELECT 'serving', * EXCLUDE ("time") FROM serving_totals
UNION ALL SELECT 'serving', * FROM winners ANTI JOIN serving_totals USING ({_TIER_KEY})
"""

REPLAY_DEAD_LETTERS = f"""
WITH {build_live_envelope_ctes(_DEAD_LETTERS, allow_unknown_members=True)}
SELECT device_sn, device_type, device_state, collection_time, NULL::INTEGER AS granularity, 'realtime' AS source,
       {METRIC_COLUMNS_SQL}
FROM entries ANTI JOIN lake_readings USING (device_sn, collection_time) WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY device_sn, collection_time ORDER BY id DESC, entry_no DESC) = 1
"""

RUN_LOADER = f"""
WITH {MESSAGES},
sent AS MATERIALIZED (SELECT {_TIER_KEY}, source, CASE WHEN topic = 'raw_data' THEN 3 ELSE 1 END AS step FROM usable),
lake AS (
    SELECT 'h1' AS tier, device_sn, collection_time, source, 0 AS step FROM lake_readings WHERE {HAS_KEY}
    UNION ALL SELECT {_TIER_KEY}, source, 0 FROM lake_totals WHERE {HAS_KEY}
    UNION ALL SELECT * FROM sent),
streamed AS (
    SELECT 'h1' AS tier, device_sn, collection_time, source, 0 AS step FROM serving_readings
    UNION ALL SELECT {_TIER_KEY}, source, 0 FROM serving_totals
    UNION ALL SELECT * FROM sent WHERE tier <> 'h1' OR step = 3
    UNION ALL SELECT {_TIER_KEY}, arg_max_null(source, step), 2 FROM lake
              WHERE tier = 'h1' AND step < 2 AND collection_time > {_HIGH_WATER_MARK} GROUP BY {_TIER_KEY}),
final_lake AS (SELECT {_TIER_KEY}, arg_max_null(source, step) AS source FROM lake GROUP BY ALL),
synced AS (
    SELECT * FROM streamed
    UNION ALL SELECT *, 4 FROM final_lake
              WHERE collection_time > (SELECT coalesce(max(collection_time), 0) FROM streamed
                                       WHERE tier = final_lake.tier)),
stores AS (
    SELECT 'lake' AS store, * FROM final_lake
    UNION ALL SELECT 'serving', {_TIER_KEY}, arg_min_null(source, step) FROM synced GROUP BY {_TIER_KEY})
SELECT store, tier, device_sn, count(*) AS key_count, count(*) FILTER (source = 'realtime') AS realtime_keys,
       min(collection_time) AS first_time, max(collection_time) AS last_time
FROM stores GROUP BY ALL
"""

SYNC_INCREMENTAL = f"""
WITH {READINGS}
SELECT {_TIME_COLUMN}, * FROM readings WHERE collection_time > {_HIGH_WATER_MARK}
"""

SYNC_PERIOD_TIERS = f"""
WITH {DEDUPLICATED_TOTALS}
SELECT tier, {_TIME_COLUMN}, * EXCLUDE (tier) FROM totals
WHERE collection_time > (SELECT coalesce(max(collection_time), 0) FROM serving_totals WHERE tier = totals.tier)
"""

SYNC_RECONCILE = f"""
WITH {READINGS}
SELECT {_TIME_COLUMN}, *, collection_time <= {_HIGH_WATER_MARK} AS below_mark
FROM readings ANTI JOIN serving_readings USING (device_sn, collection_time)
WHERE collection_time >= {timestamp_to_epoch("2026-09-26")}
"""

PROPAGATE_TOTAL_CORRECTIONS = f"""
WITH {DEDUPLICATED_TOTALS}
SELECT {_TIER_KEY}, CASE WHEN served."time" IS NULL THEN 'insert' ELSE 'update' END AS action,
       served.total_active_production AS old_production, {format_each("totals.{}", TOTAL_COLUMNS)}
FROM totals LEFT JOIN serving_totals served USING ({_TIER_KEY})
WHERE served."time" IS NULL OR {format_each("served.{0} IS DISTINCT FROM totals.{0}", TOTAL_COLUMNS, " OR ")}
"""

LOAD_SERVING_STAGED = f"""
WITH {DEDUPLICATED_TOTALS}
SELECT * FROM serving_totals
UNION ALL SELECT tier, {_TIME_COLUMN}, * EXCLUDE (tier) FROM totals ANTI JOIN serving_totals USING ({_TIER_KEY})
"""


def _select_latest_value(metric: str) -> str:
    granularity_filter = "true" if metric in TOTAL_COLUMNS else "own_granularity = 1"
    return f"arg_max(metric_value, place) FILTER (metric = '{metric}' AND {granularity_filter}) AS {metric}"


REBUILD_FROM_RESPONSES = f"""
WITH {HISTORY_RESPONSES}, {LIVE_POLLS},
timed AS (
    SELECT *, [response_id, record_no, item_no] AS place,
           CASE WHEN own_granularity <> 1 THEN epoch({parse_period_start("time_text", "own_granularity")})::BIGINT
                WHEN regexp_full_match(time_text, '[0-9]+') THEN try_cast(time_text AS BIGINT) END AS collection_time
    FROM history_items),
stitched AS (
    SELECT 'h' || own_granularity AS tier, own_sn AS device_sn, arg_max(own_type, response_id) AS device_type,
           NULL::INTEGER AS device_state, collection_time, own_granularity AS granularity,
           CASE WHEN own_granularity = 1 THEN 'backfill' END AS source, {", ".join(map(_select_latest_value, METRIC_COLUMNS))}
    FROM timed WHERE collection_time IS NOT NULL GROUP BY own_granularity, own_sn, collection_time),
polled AS (
    SELECT 'h1' AS tier, device_sn, device_type, device_state, collection_time, NULL, 'realtime', {METRIC_COLUMNS_SQL}
    FROM entries WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY device_sn, collection_time ORDER BY id DESC, entry_no DESC) = 1)
FROM stitched ANTI JOIN polled USING ({_TIER_KEY}) UNION ALL FROM polled
"""
