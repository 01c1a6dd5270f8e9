"""DuckDB SQL versions of the queries over retained topic messages."""

from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    APPENDED_EPOCH_SECONDS,
    IDENTITY_COLUMNS_SQL,
    MESSAGES,
    TOTAL_COLUMNS_SQL,
    epoch_to_date,
    format_each,
    select_first_messages,
    floor_to,
    select_latest_messages,
)

SCAN_TOPIC_OFFSETS = """
WITH steps AS (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1 AS skipped,
           coalesce(octet_length(body), 0) AS bytes
    FROM topic_messages)
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS holes,
       count(*) FILTER (bytes = 0) AS empty_bodies, sum(bytes)::BIGINT AS body_bytes
FROM steps GROUP BY ALL
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, topic, partition_no, offset_no, reason FROM decoded WHERE reason IS NOT NULL
"""

UNIFY_BACKFILL_AND_LIVE = f"""
WITH {MESSAGES}
SELECT {IDENTITY_COLUMNS_SQL}, {METRIC_COLUMNS_SQL}, count(*) FILTER (topic = 'raw_data') OVER same_key AS live_messages,
       count(*) FILTER (topic = 'h1_data') OVER same_key AS history_messages
FROM usable WHERE tier = 'h1' WINDOW same_key AS (PARTITION BY device_sn, collection_time)
QUALIFY message_id = max(message_id) OVER same_key
"""

BATCH_ROW_COUNTS = f"""
WITH {MESSAGES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY topic, reason, device_sn, collection_time, hour_start) AS copy_no,
           min(hour_start) OVER (PARTITION BY topic, reason, device_sn, collection_time) AS first_hour
    FROM (SELECT topic, reason, device_sn, collection_time, {floor_to(APPENDED_EPOCH_SECONDS, 3600)} AS hour_start
          FROM decoded))
SELECT topic, hour_start, count(*) AS messages, count(reason) AS unusable,
       count(*) FILTER (reason IS NULL AND copy_no > 1) AS repeats,
       count(*) FILTER (reason IS NULL AND copy_no = 1 AND hour_start = first_hour) AS new_keys,
       count(*) FILTER (reason IS NULL AND copy_no = 1 AND hour_start > first_hour) AS known_keys
FROM placed GROUP BY ALL
"""

PERIOD_TOTAL_REVISIONS = f"""
WITH {MESSAGES},
changes AS (
    SELECT tier, device_sn, collection_time, message_id, appended_at, {TOTAL_COLUMNS_SQL},
           row_number() OVER in_order AS position, count(*) OVER same_key AS stated
    FROM usable WHERE tier <> 'h1'
    WINDOW same_key AS (PARTITION BY tier, device_sn, collection_time), in_order AS (same_key ORDER BY message_id)
    QUALIFY position = 1 OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER in_order", TOTAL_COLUMNS, " OR ")})
SELECT tier, device_sn, collection_time, (row_number() OVER in_order)::INTEGER AS version_no, {TOTAL_COLUMNS_SQL},
       coalesce(lead(position) OVER in_order, stated + 1) - position AS messages,
       appended_at AS valid_from, lead(appended_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY tier, device_sn, collection_time ORDER BY message_id)
"""

BACKFILL_OVERWRITE_LOSS = f"""
WITH {MESSAGES},
pairs AS (
    SELECT device_sn, collection_time, lake.device_state, unnest([{format_each("lake.{}", METRIC_COLUMNS)}]) AS stored,
           unnest([{format_each("sent.{}", METRIC_COLUMNS)}]) AS offered
    FROM {select_latest_messages("topic = 'h1_data'")} sent JOIN lake_readings lake USING (device_sn, collection_time)
    WHERE lake.source = 'realtime')
SELECT device_sn, {epoch_to_date()} AS reading_day, count(DISTINCT collection_time) AS replaced_rows,
       count(DISTINCT collection_time) FILTER (device_state IS NOT NULL) AS states_lost,
       count(stored) FILTER (offered IS NULL) AS values_blanked,
       count(*) FILTER (offered IS NULL AND stored <> 0) AS nonzero_blanked,
       count(*) FILTER (stored <> offered) AS values_changed
FROM pairs GROUP BY ALL
"""

APPROX_HEAVY_SENDERS = f"""
WITH {MESSAGES}
SELECT topic, device_sn, estimated_messages, (sum(estimated_messages) OVER (PARTITION BY topic))::BIGINT AS topic_total
FROM (SELECT topic, device_sn, count(*) AS estimated_messages FROM usable GROUP BY ALL)
QUALIFY estimated_messages * 100 > topic_total
"""

SORTED_ARRIVAL_LAGS = f"""
WITH {MESSAGES}
SELECT {floor_to(APPENDED_EPOCH_SECONDS, 3600)} AS hour_start, list_sort(list({APPENDED_EPOCH_SECONDS} - collection_time)) AS lags
FROM {select_first_messages("raw_data")} GROUP BY ALL
"""
