"""DuckDB SQL that computes the streaming queries' final results over all messages in a single batch."""

from wattloom.catalog import METRIC_COLUMNS, POWER
from wattloom.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    APPENDED_EPOCH_SECONDS,
    IDENTITY_COLUMNS_SQL,
    MESSAGES,
    READINGS,
    epoch_to_date,
    format_each,
    timestamp_to_epoch,
    finite_or_null,
    select_first_messages,
    floor_to,
    select_latest_messages,
)

_KEY = "device_sn, collection_time"
_IS_LIVE = "topic = 'raw_data'"
_SIX_HOUR_BUCKET = floor_to(APPENDED_EPOCH_SECONDS, 6 * 3600)
_AFTER_STOP = (
    f"({APPENDED_EPOCH_SECONDS} >= {timestamp_to_epoch('2026-10-03 06:00:00')})"
)
_LATEST_PER_BUCKET = f"""winners AS (
    SELECT {_KEY}, {_SIX_HOUR_BUCKET} AS block, {POWER} AS power FROM {select_latest_messages(_IS_LIVE, _SIX_HOUR_BUCKET)})"""
_CONTENT = ("device_type", "device_state", *METRIC_COLUMNS)

STREAM_DUAL_WRITE = f"""
WITH {MESSAGES}, {READINGS}, winners AS {select_latest_messages(_IS_LIVE)}
SELECT {IDENTITY_COLUMNS_SQL}, {METRIC_COLUMNS_SQL}, true AS in_serving FROM winners
UNION ALL SELECT readings.*, served."time" IS NOT NULL
FROM readings ANTI JOIN winners USING ({_KEY}) LEFT JOIN serving_readings served USING ({_KEY})
"""

STREAM_CHECKPOINT_RESUME = f"""
WITH {MESSAGES}
SELECT {_KEY}, message_id, {POWER}, count(*) FILTER (NOT {_AFTER_STOP}) OVER same_key AS run1_messages,
       count(*) FILTER ({_AFTER_STOP}) OVER same_key AS run2_messages
FROM usable WHERE {_IS_LIVE} WINDOW same_key AS (PARTITION BY {_KEY})
QUALIFY row_number() OVER (same_key ORDER BY {_AFTER_STOP} DESC, message_id DESC) = 1
"""

STREAM_LATE_UPSERT = f"""
WITH {MESSAGES}, {_LATEST_PER_BUCKET},
streamed AS (
    SELECT {_KEY}, count(*) AS batches, arg_min_null(power, block) AS first_power,
           arg_max_null(power, block) AS last_power
    FROM winners GROUP BY ALL)
SELECT {_KEY}, batches, lake.device_sn IS NOT NULL AS was_in_lake, served.device_sn IS NOT NULL AS was_in_serving,
       last_power AS lake_power, CASE WHEN was_in_serving THEN served.{POWER} ELSE first_power END AS serving_power
FROM streamed LEFT JOIN lake_readings lake USING ({_KEY}) LEFT JOIN serving_readings served USING ({_KEY})
"""

STREAM_SERVING_RECOVERY = f"""
WITH {MESSAGES}, {READINGS}, {_LATEST_PER_BUCKET},
offers AS (
    SELECT {_KEY}, 'existing' AS origin, source, {POWER}, [0, 0] AS turn FROM serving_readings
    UNION ALL SELECT {_KEY}, 'stream', 'realtime', power, [1, block] FROM winners
              WHERE block <> {timestamp_to_epoch("2026-10-02 12:00:00")}
    UNION ALL SELECT {_KEY}, 'repair', 'realtime', power, [2, -block] FROM winners
    UNION ALL SELECT {_KEY}, 'repair', source, {POWER}, [3, 0] FROM readings)
SELECT * EXCLUDE (turn) FROM offers WHERE origin <> 'repair' OR collection_time >= {timestamp_to_epoch("2026-09-26")}
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY turn) = 1
"""

RESTART_LOADER = f"""
WITH {MESSAGES},
writes AS (
    SELECT *, CASE WHEN topic = 'h1_data' THEN 2 WHEN {_AFTER_STOP} THEN 3 ELSE 1 END AS turn FROM usable
    WHERE tier = 'h1')
SELECT {_KEY}, message_id, source, device_state, {POWER},
       arg_min(source, turn) FILTER (NOT {_AFTER_STOP}) OVER same_key AS source_before
FROM writes WINDOW same_key AS (PARTITION BY {_KEY})
QUALIFY row_number() OVER (same_key ORDER BY turn DESC, message_id DESC) = 1
"""

STREAM_DEDUPE_READINGS = f"""
WITH {MESSAGES},
passed AS (
    SELECT * FROM usable WHERE {_IS_LIVE} WINDOW in_order AS (PARTITION BY {_KEY} ORDER BY message_id)
    QUALIFY row_number() OVER in_order = 1 OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER in_order", _CONTENT, " OR ")})
SELECT message_id, {_KEY}, (row_number() OVER (PARTITION BY {_KEY} ORDER BY message_id))::INTEGER AS version_no, {POWER}
FROM passed
"""

STREAM_POWER_WINDOWS = f"""
WITH {MESSAGES},
windowed AS (
    SELECT {floor_to("collection_time", 900)} - unnest([0, 900, 1800, 2700]) AS window_start,
           coalesce(device_type, 'unknown') AS device_type, device_sn, {POWER} AS power
    FROM {select_first_messages("raw_data")} WHERE isfinite({POWER}))
SELECT window_start, device_type, count(*) AS readings, count(DISTINCT device_sn) AS device_count,
       avg(power) AS mean_power, max(power) AS max_power
FROM windowed GROUP BY ALL
"""

STREAM_DEVICE_STATUS = f"""
WITH {MESSAGES},
judged AS (
    SELECT *, collection_time < max(collection_time) OVER (PARTITION BY device_sn ORDER BY message_id) AS is_late
    FROM usable WHERE {_IS_LIVE})
SELECT {_KEY}, device_state, {POWER}, daily_active_production,
       count(*) OVER device AS messages, count(*) FILTER (is_late) OVER device AS late_messages
FROM judged WINDOW device AS (PARTITION BY device_sn)
QUALIFY row_number() OVER (device ORDER BY collection_time DESC, message_id DESC) = 1
"""

STREAM_REPORTING_SESSIONS = f"""
WITH {MESSAGES},
steps AS (
    SELECT *, collection_time - lag(collection_time) OVER (PARTITION BY device_sn ORDER BY collection_time) AS step
    FROM (SELECT DISTINCT {_KEY} FROM usable WHERE {_IS_LIVE})),
numbered AS (
    SELECT *, count(*) FILTER (step >= 3600) OVER (PARTITION BY device_sn ORDER BY collection_time) AS session_no
    FROM steps)
SELECT device_sn, min(collection_time) AS start_time, max(collection_time) AS end_time, count(*) AS readings
FROM numbered GROUP BY device_sn, session_no
"""

STREAM_LIVE_BACKFILL_MATCH = f"""
WITH {MESSAGES}
SELECT {_KEY},
       CASE WHEN history.message_id IS NULL THEN 'live_only' WHEN live.message_id IS NULL THEN 'history_only'
            WHEN live.{POWER} IS DISTINCT FROM history.{POWER} THEN 'differ' ELSE 'agree' END AS status,
       live.message_id AS live_message_id, history.message_id AS history_message_id,
       live.{POWER} AS live_power, history.{POWER} AS history_power
FROM {select_first_messages("raw_data")} live FULL JOIN {select_first_messages("h1_data")} history USING ({_KEY})
"""

STREAM_DAILY_SUMMARY = f"""
WITH {MESSAGES}
SELECT device_sn, {epoch_to_date()} AS reading_day, count(*) AS readings, count(*) FILTER (device_state = 2) AS alarm_readings,
       avg({finite_or_null(POWER)}) AS mean_power, max({finite_or_null(POWER)}) AS peak_power,
       arg_max({finite_or_null("daily_active_production")}, collection_time) AS production_kwh
FROM {select_latest_messages(_IS_LIVE)} GROUP BY ALL
"""


def _end_offset_at(cutoff: str) -> str:
    return f"coalesce(max(offset_no) FILTER ({APPENDED_EPOCH_SECONDS} < {timestamp_to_epoch(cutoff)}) + 1, 0)"


STREAM_EXPIRED_OFFSETS = f"""
WITH {MESSAGES},
ends AS (
    SELECT partition_no, {_end_offset_at("2026-10-02 12:00:00")} AS start_offset,
           {_end_offset_at("2026-10-02 15:00:00")} AS saved_offset, {_end_offset_at("2026-10-03 06:00:00")} AS resume_offset
    FROM topic_messages WHERE {_IS_LIVE} GROUP BY partition_no),
consumed AS (
    SELECT *, offset_no >= resume_offset AS is_second,
           reason IS NULL AND row_number() OVER (
               PARTITION BY {_KEY}, reason ORDER BY appended_at DESC, partition_no DESC, offset_no DESC) = 1 AS wins
    FROM decoded JOIN ends USING (partition_no)
    WHERE {_IS_LIVE} AND (offset_no >= start_offset AND offset_no < saved_offset OR offset_no >= resume_offset))
SELECT ends.*, ends.resume_offset - ends.saved_offset AS lost_offsets, count(*) FILTER (NOT is_second) AS run1_messages,
       count(*) FILTER (is_second) AS run2_messages, count(*) FILTER (wins) AS lake_rows
FROM ends LEFT JOIN consumed USING (partition_no) GROUP BY ALL
"""
