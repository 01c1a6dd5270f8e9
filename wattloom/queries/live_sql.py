"""DuckDB SQL equivalents of the live poll queries."""

from wattloom.queries.common_sql import (
    HISTORY_RESPONSES,
    API_NAMES_SQL,
    LIVE_POLLS,
    READABLE_TIME,
)

_OUTCOMES = """outcomes AS (
    SELECT poll_id, device_list,
           CASE WHEN id IS NULL THEN 'http_error' WHEN fault IS NOT NULL THEN 'refused'
                WHEN success THEN 'processed' ELSE 'skipped' END AS outcome
    FROM live_polls LEFT JOIN envelopes ON id = poll_id)"""

LATEST_FROM_RAW_POLLS = f"""
WITH {LIVE_POLLS}
SELECT device_sn, device_type, 'realtime' AS source, {READABLE_TIME}, collection_time,
       total_active_ac_output_power, daily_active_production, total_consumption_power
FROM entries WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY device_sn, collection_time ORDER BY id DESC, entry_no DESC) = 1
ORDER BY collection_time DESC, device_sn LIMIT 5
"""

INGEST_LATEST = f"""
WITH {LIVE_POLLS}
SELECT id AS poll_id, * EXCLUDE (id, fault) FROM entries WHERE fault IS NULL
"""

DEAD_LETTERS_WITHOUT_ERROR_TEXT = f"""
WITH {LIVE_POLLS},
refused AS (
    SELECT id, -1 AS entry_no, NULL AS device_sn, fault FROM envelopes
    UNION ALL SELECT id, entry_no, device_sn, fault FROM entries)
SELECT poll_id, entry_no, device_sn, fault AS error_code, payload
FROM refused JOIN live_polls ON id = poll_id WHERE fault IS NOT NULL
"""

STREAM_INGEST_LATEST = f"""
WITH {LIVE_POLLS}, {_OUTCOMES}
SELECT poll_id, outcome, count(id) - count(fault) AS published,
       count(fault) + (outcome = 'refused')::INTEGER AS dead_letters
FROM outcomes LEFT JOIN entries ON id = poll_id GROUP BY poll_id, outcome
"""

AUDIT_UNMAPPED_METRICS = f"""
WITH {LIVE_POLLS}
SELECT api_name, count(*) AS point_count, count(number) AS numeric_points, count(DISTINCT device_sn) AS device_count,
       min(collection_time) AS first_time, max(collection_time) AS last_time
FROM points WHERE success AND api_name NOT IN ({API_NAMES_SQL}) GROUP BY api_name
"""

AUDIT_METRIC_UNITS = f"""
WITH {LIVE_POLLS}, {HISTORY_RESPONSES},
sent AS (
    SELECT 'live' AS origin, api_name, unit, device_sn FROM points WHERE api_name IN ({API_NAMES_SQL})
    UNION ALL SELECT 'history', api_name, unit, own_sn FROM history_items)
SELECT origin, api_name, unit, expected_unit, unit = expected_unit AS is_expected,
       count(*) AS value_count, count(DISTINCT device_sn) AS device_count
FROM sent JOIN catalog USING (api_name) GROUP BY ALL
"""

POLL_HEALTH = f"""
WITH {LIVE_POLLS}, {_OUTCOMES},
asked AS (SELECT DISTINCT * FROM (SELECT poll_id AS id, outcome, unnest(device_list) AS device_sn FROM outcomes)),
answered AS (
    SELECT id, device_sn, outcome, count(entry_no) AS own, count(entry_no) - count(fault) AS valid
    FROM asked LEFT JOIN entries USING (id, device_sn) WHERE device_sn IS NOT NULL GROUP BY ALL),
brought AS (
    SELECT device_sn, count(DISTINCT collection_time) AS readings, max(collection_time) AS newest_time
    FROM asked JOIN entries USING (id, device_sn) WHERE fault IS NULL GROUP BY ALL)
SELECT device_sn, count(*) AS polls, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'refused') AS malformed, count(*) FILTER (outcome = 'skipped') AS unsuccessful,
       count(*) FILTER (outcome = 'processed' AND own = 0) AS "absent",
       count(*) FILTER (own > 0 AND valid = 0) AS invalid,
       count(*) FILTER (valid > 0) AS delivered, coalesce(max(readings), 0) AS distinct_readings,
       max(newest_time) AS newest_time
FROM answered LEFT JOIN brought USING (device_sn) GROUP BY device_sn
"""
