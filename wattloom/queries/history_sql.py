"""DuckDB SQL equivalents of the history backfill queries."""

from wattloom.catalog import API_NAMES, METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.queries.common_sql import (
    HISTORY_RESPONSES,
    API_NAMES_SQL,
    LIVE_POLLS,
    format_each,
    parse_period_start,
)

_REQUEST_KEY = "device_sn, granularity, period_label, metric_group"

_REQUESTS = f"""
period_kinds(granularity, unit, step, width) AS (
    VALUES (1, 'day', INTERVAL 1 DAY, 10), (2, 'day', INTERVAL 1 DAY, 10),
           (3, 'month', INTERVAL 1 MONTH, 7), (4, 'year', INTERVAL 1 YEAR, 4)),
starts AS (
    SELECT device_sn, granularity, step, width, last_period,
           trim(last_period, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed,
           {parse_period_start("trimmed", "granularity")} AS stored_day,
           coalesce(stored_day, date_trunc(unit, DATE '2026-04-01')::DATE) AS start_day
    FROM (SELECT device_sn, unnest([1, 2, 3, 4]) AS granularity FROM devices)
         JOIN period_kinds USING (granularity) LEFT JOIN backfill_cursors USING (device_sn, granularity)),
periods AS (
    SELECT device_sn, granularity,
           left(unnest(generate_series(start_day, TIMESTAMP '2026-10-03', step))::VARCHAR, width) AS period_label
    FROM starts),
requests AS (
    SELECT *, unnest(CASE WHEN granularity = 1 THEN generate_series(1, 9) ELSE [0] END)::INTEGER AS metric_group
    FROM periods)"""

MATCHED_RESPONSES = f"""{HISTORY_RESPONSES}, {_REQUESTS},
answers AS (
    SELECT * FROM verdicts SEMI JOIN requests USING ({_REQUEST_KEY})
    QUALIFY row_number() OVER (PARTITION BY {_REQUEST_KEY} ORDER BY response_id DESC) = 1),
malformed AS (SELECT * FROM answers WHERE verdict NOT IN ('ok', 'http_error')),
released AS (
    SELECT * FROM history_items SEMI JOIN answers USING (response_id)
             ANTI JOIN malformed USING (device_sn, granularity, period_label))"""


def _merge_metric_groups(metrics: tuple[str, ...], condition: str) -> str:
    last_value_template = "arg_max(metric_value, [metric_group, record_no, item_no]) FILTER (metric = '{0}') AS {0}"
    return f"""(
    SELECT 'h' || released.granularity || '_data' AS topic, released.device_sn AS requested_sn, period_label,
           arg_max(own_sn, metric_group) AS device_sn, arg_max(own_type, metric_group) AS device_type,
           arg_max(own_granularity, metric_group) AS granularity, time_text AS collection_time,
           {format_each(last_value_template, metrics)}
    FROM released WHERE {condition} GROUP BY released.granularity, released.device_sn, period_label, time_text)"""


VALIDATE_HISTORY_RESPONSES = f"""
WITH {HISTORY_RESPONSES}
SELECT response_id, verdict, CASE WHEN verdict = 'ok' THEN count(DISTINCT record_no) END AS record_count,
       CASE WHEN verdict = 'ok' THEN count(item_no) END AS item_count
FROM verdicts LEFT JOIN history_items USING (response_id, verdict) GROUP BY response_id, verdict
"""

NORMALIZE_HISTORY_ITEMS = f"""
WITH {HISTORY_RESPONSES}
SELECT response_id, record_no, item_no, own_sn AS device_sn, own_granularity AS granularity, time_text,
       api_name, metric, metric_value, unit
FROM history_items WHERE item_no IS NOT NULL
"""

PIVOT_SOURCE_NAMES = f"""
WITH {HISTORY_RESPONSES}
SELECT own_sn AS device_sn, arg_max(own_type, response_id) AS device_type, 1 AS granularity, time_text AS ts,
       {format_each("arg_max(metric_value, [response_id, record_no, item_no]) FILTER (api_name = '{0}') AS {0}", API_NAMES)}
FROM history_items WHERE own_granularity = 1 GROUP BY own_sn, time_text
"""

RESOLVE_CURSORS = f"""
WITH {_REQUESTS}
SELECT device_sn, granularity,
       CASE WHEN coalesce(trimmed, '') = '' THEN 'missing' WHEN stored_day IS NULL THEN 'corrupt'
            ELSE 'stored' END AS origin,
       left(start_day::VARCHAR, width) AS start_label, start_day
FROM starts
"""

PLAN_BACKFILL_REQUESTS = f"""
WITH {_REQUESTS}
SELECT *, CASE WHEN metric_group > 0
               THEN array_to_string([{API_NAMES_SQL}][metric_group * 5 - 4 : metric_group * 5], ',') END AS measure_points
FROM requests
"""

FETCH_HISTORY_WITH_RETRIES = f"""
WITH {HISTORY_RESPONSES}, {_REQUESTS},
tries AS (
    SELECT *, row_number() OVER (PARTITION BY {_REQUEST_KEY} ORDER BY response_id) AS attempt FROM verdicts
    QUALIFY attempt <= 3),
last_tries AS (
    SELECT * FROM tries WINDOW request AS (PARTITION BY {_REQUEST_KEY})
    QUALIFY attempt = coalesce(min(attempt) FILTER (verdict = 'ok') OVER request, max(attempt) OVER request))
SELECT {_REQUEST_KEY}, coalesce(attempt, 0)::INTEGER AS attempts,
       CASE WHEN verdict IS NULL THEN 'unanswered' WHEN verdict = 'ok' THEN 'ok' ELSE 'failed' END AS outcome,
       response_id, http_status
FROM requests LEFT JOIN last_tries USING ({_REQUEST_KEY})
"""

ADVANCE_CURSORS = f"""
WITH {MATCHED_RESPONSES},
outcomes AS (
    SELECT device_sn, granularity, period_label, bool_and(verdict IS NOT DISTINCT FROM 'ok') AS finished
    FROM requests LEFT JOIN answers USING ({_REQUEST_KEY}) GROUP BY ALL),
progress AS (
    SELECT *, bool_and(finished) OVER (PARTITION BY device_sn, granularity ORDER BY period_label) AS done FROM outcomes)
SELECT device_sn, granularity, count(period_label) AS periods_due, count(*) FILTER (done) AS periods_done,
       coalesce(max(period_label) FILTER (done), max(last_period)) AS last_period
FROM starts LEFT JOIN progress USING (device_sn, granularity) GROUP BY device_sn, granularity
"""

INGEST_HISTORY_INTRADAY = f"""
WITH {MATCHED_RESPONSES}
SELECT * EXCLUDE (topic) FROM {_merge_metric_groups(METRIC_COLUMNS, "released.granularity = 1")}
"""

INGEST_HISTORY_PERIODS = f"""
WITH {MATCHED_RESPONSES}
SELECT * FROM {_merge_metric_groups(TOTAL_COLUMNS, "released.granularity > 1")}
"""

RUN_COLLECTOR = f"""
WITH {MATCHED_RESPONSES}, {LIVE_POLLS},
published AS (
    SELECT 'h' || granularity || '_data' AS topic, device_sn FROM released
    GROUP BY granularity, device_sn, period_label, time_text
    UNION ALL SELECT 'raw_data', device_sn FROM entries WHERE fault IS NULL
    UNION ALL SELECT 'dead_letter', '' FROM entries WHERE fault IS NOT NULL
    UNION ALL SELECT 'dead_letter', '' FROM envelopes WHERE fault IS NOT NULL
    UNION ALL SELECT 'dead_letter', '' FROM malformed)
SELECT topic, device_sn, count(*) AS messages FROM published GROUP BY ALL
"""
