"""DuckDB SQL equivalents of the intraday lake queries, using plain windows over each device's full history."""

from wattloom.catalog import DC_POWER_COLUMNS, METRIC_COLUMNS, METRIC_GROUPS, POWER
from wattloom.queries.common_sql import (
    METRIC_COLUMNS_SQL,
    DC_INPUT,
    READINGS,
    epoch_to_date,
    format_each,
    timestamp_to_epoch,
    finite_or_null,
    floor_to,
)

_DEVICE_TIME_WINDOW = "(PARTITION BY device_sn ORDER BY collection_time)"
_POWER_POINTS = f"points AS (SELECT device_sn, collection_time, {POWER} AS watts FROM readings WHERE isfinite({POWER}))"
_NOW = timestamp_to_epoch("2026-10-03 12:00:00")
_MISSING_GROUP_CHECKS = ", ".join(
    format_each("{.column} IS NULL", group, " AND ") for group in METRIC_GROUPS.values()
)

METRIC_PROFILE = f"""
WITH cells AS (
    SELECT source, metric, {finite_or_null("cell")} AS cell
    FROM (SELECT source, unnest([{format_each("{!r}", METRIC_COLUMNS)}]) AS metric, unnest([{METRIC_COLUMNS_SQL}]) AS cell
          FROM lake_readings))
SELECT source, metric, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(*) FILTER (cell = 0) AS zero_count,
       min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value, stddev_pop(cell) AS stddev_value
FROM cells GROUP BY ALL
"""

PLAN_GAP_REFETCH = f"""
WITH checked AS (
    SELECT device_sn, {epoch_to_date()} AS period, unnest(generate_series(1, 9)) AS metric_group,
           unnest([{_MISSING_GROUP_CHECKS}]) AS lost
    FROM lake_readings SEMI JOIN devices USING (device_sn)
    WHERE collection_time >= {timestamp_to_epoch("2026-04-01")} AND collection_time < {timestamp_to_epoch("2026-10-04")}),
spanned AS (
    SELECT device_sn, unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
    FROM checked GROUP BY device_sn)
SELECT device_sn, period::VARCHAR AS period_label, metric_group::INTEGER AS metric_group, 'missing_group' AS reason,
       count(*) AS affected_rows
FROM checked WHERE lost GROUP BY ALL
UNION ALL SELECT device_sn, period::VARCHAR, unnest(generate_series(1, 9))::INTEGER, 'missing_day', 0
FROM spanned ANTI JOIN checked USING (device_sn, period)
"""

DEVICE_LATEST_STATUS = f"""
WITH {READINGS},
newest AS (
    SELECT device_sn, max(collection_time) AS last_time, arg_max_null(source, collection_time) AS source,
           arg_max_null({POWER}, collection_time) AS {POWER}, arg_max(device_state, collection_time) AS last_known_state
    FROM readings WHERE collection_time <= {_NOW} GROUP BY device_sn)
SELECT device_sn, devices.device_sn IS NOT NULL AS is_listed,
       CASE WHEN last_time IS NULL THEN 'never' WHEN {_NOW} - last_time > 86400 THEN 'silent'
            ELSE 'reporting' END AS status,
       last_time, source, {POWER}, last_known_state
FROM newest FULL JOIN devices USING (device_sn)
"""

READING_GAPS = f"""
WITH {READINGS},
intervals AS (
    SELECT device_sn, lag(collection_time) OVER {_DEVICE_TIME_WINDOW} AS gap_start, collection_time AS gap_end,
           gap_end - gap_start AS gap_seconds
    FROM readings QUALIFY gap_start IS NOT NULL),
usual AS (
    SELECT device_sn, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_seconds
    FROM intervals GROUP BY device_sn)
SELECT *, {epoch_to_date("gap_start")} = {epoch_to_date("gap_end")} AS same_day
FROM intervals JOIN usual USING (device_sn) WHERE gap_seconds > 3 * usual_seconds
"""

DEVICE_STATE_INTERVALS = f"""
WITH {READINGS},
islands AS (
    SELECT device_sn, collection_time, device_state,
           row_number() OVER {_DEVICE_TIME_WINDOW}
           - row_number() OVER (PARTITION BY device_sn, device_state ORDER BY collection_time) AS island
    FROM readings WHERE device_state IS NOT NULL),
runs AS (
    SELECT device_sn, min(collection_time) AS start_time, device_state, max(collection_time) AS last_time,
           count(*) AS readings
    FROM islands GROUP BY device_sn, device_state, island)
SELECT *, lead(start_time) OVER in_order AS end_time, lead(device_state) OVER in_order AS next_state,
       end_time - start_time AS duration_seconds
FROM runs WINDOW in_order AS (PARTITION BY device_sn ORDER BY start_time)
"""

FROZEN_READINGS = f"""
WITH {READINGS},
compared AS (
    SELECT device_sn, collection_time, {POWER} AS watts,
           {format_each("{0} IS DISTINCT FROM lag({0}) OVER in_time", METRIC_COLUMNS, " OR ")} AS changed
    FROM readings WINDOW in_time AS {_DEVICE_TIME_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (changed) OVER {_DEVICE_TIME_WINDOW} AS run_no FROM compared)
SELECT device_sn, min(collection_time) AS start_time, max(collection_time) AS end_time, count(*) AS readings,
       watts AS frozen_power
FROM numbered WHERE isfinite(watts) AND watts > 0 GROUP BY device_sn, run_no, watts HAVING count(*) >= 3
"""

DOWNSAMPLE_HOURLY = f"""
WITH {READINGS}
SELECT device_sn, {floor_to("collection_time", 3600)} AS hour_start, count(*) AS readings,
       count(*) FILTER (device_state = 2) AS alarm_readings, avg({finite_or_null(POWER)}) AS mean_power,
       min({finite_or_null(POWER)}) AS min_power, max({finite_or_null(POWER)}) AS max_power,
       avg({finite_or_null("total_consumption_power")}) AS mean_load,
       arg_max({finite_or_null("daily_active_production")}, collection_time) AS last_daily_production,
       arg_max({finite_or_null("total_active_production")}, collection_time) AS last_total_production
FROM readings GROUP BY ALL
"""

RESAMPLE_POWER = f"""
WITH {READINGS}, {_POWER_POINTS},
pairs AS (
    SELECT *, lead(collection_time) OVER {_DEVICE_TIME_WINDOW} AS next_time, lead(watts) OVER {_DEVICE_TIME_WINDOW} AS next_watts
    FROM points QUALIFY next_time - collection_time <= 3600),
inside AS (SELECT *, unnest(range({floor_to("collection_time", 900)} + 900, next_time, 900)) AS grid_time FROM pairs)
SELECT device_sn, grid_time,
       watts + (next_watts - watts) * (grid_time - collection_time) / (next_time - collection_time) AS power,
       true AS interpolated
FROM inside
UNION ALL SELECT device_sn, collection_time, watts, false FROM points WHERE collection_time % 900 = 0
"""

FLEET_POWER_CURVE = f"""
WITH {READINGS}, {_POWER_POINTS},
held AS (SELECT *, least(lead(collection_time) OVER {_DEVICE_TIME_WINDOW}, collection_time + 3600) AS until FROM points)
SELECT grid_time, count(*) AS device_count, sum(watts) AS total_power, max(watts) AS max_power
FROM (SELECT watts, unnest(range(ceil(collection_time / 900)::BIGINT * 900, until, 900)) AS grid_time FROM held)
GROUP BY grid_time
"""

CONVERSION_EFFICIENCY_CURVE = f"""
WITH {READINGS}
SELECT coalesce(device_type, 'unknown') AS device_type,
       least(floor(10 * {POWER} / rated_power), 9)::INTEGER AS load_band,
       count(*) AS readings, count(DISTINCT device_sn) AS device_count, avg({POWER}) AS mean_output,
       sum({POWER}) / sum({DC_INPUT}) AS efficiency
FROM readings WHERE {DC_INPUT} > 0 AND isfinite(rated_power) AND {POWER} > 0 AND {POWER} <= rated_power GROUP BY ALL
"""

PV_STRING_BALANCE = f"""
WITH {READINGS},
inputs AS (
    SELECT device_sn, collection_time, input_no, {finite_or_null("watts")} AS watts
    FROM (SELECT device_sn, collection_time, unnest(generate_series(1, 8))::INTEGER AS input_no,
                 unnest([{format_each("{}", DC_POWER_COLUMNS)}]) AS watts FROM readings)),
connected AS (SELECT * FROM inputs QUALIFY max(watts) OVER (PARTITION BY device_sn, input_no) > 0),
complete AS (
    SELECT * FROM connected WINDOW reading AS (PARTITION BY device_sn, collection_time)
    QUALIFY count(*) OVER reading >= 2 AND count(watts) OVER reading = count(*) OVER reading),
means AS (
    SELECT device_sn, {epoch_to_date()} AS reading_day, input_no, count(*) AS readings, avg(watts) AS mean_power
    FROM complete GROUP BY ALL)
SELECT *, CASE WHEN max(mean_power) OVER same_day > 0
               THEN mean_power / max(mean_power) OVER same_day END AS share_of_best
FROM means WINDOW same_day AS (PARTITION BY device_sn, reading_day)
"""

GRID_EXCURSIONS = f"""
WITH {READINGS},
sided AS (
    SELECT *, CASE WHEN measured < low THEN 'low' WHEN measured > high THEN 'high' END AS side
    FROM (SELECT device_sn, collection_time, 'ac_voltage_rua' AS metric, ac_voltage_rua AS measured,
                 207 AS low, 253 AS high
          FROM readings
          UNION ALL SELECT device_sn, collection_time, 'ac_output_frequency_r', ac_output_frequency_r, 49.5, 50.5
                    FROM readings)
    WHERE isfinite(measured) AND measured > 0),
compared AS (
    SELECT *, side IS DISTINCT FROM lag(side) OVER in_time
              OR collection_time - lag(collection_time) OVER in_time > 3600 AS opens
    FROM sided WINDOW in_time AS (PARTITION BY device_sn, metric ORDER BY collection_time)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_sn, metric ORDER BY collection_time) AS episode
    FROM compared)
SELECT device_sn, metric, min(collection_time) AS start_time, max(collection_time) AS end_time, side,
       count(*) AS readings,
       CASE side WHEN 'low' THEN min(measured) ELSE max(measured) END AS extreme
FROM numbered WHERE side IS NOT NULL GROUP BY device_sn, metric, episode, side
"""

_CLIPPING_PASSES = ", ".join(
    f"""kept_{iteration} AS MATERIALIZED (
    SELECT device_sn, volts, {iteration} AS passes FROM kept_{iteration - 1} WINDOW device AS (PARTITION BY device_sn)
    QUALIFY abs(volts - avg(volts) OVER device) <= 3 * stddev_pop(volts) OVER device + 1e-10)"""
    for iteration in range(1, 11)
)

CLIPPED_VOLTAGE_BASELINE = f"""
WITH {READINGS},
kept_0 AS (
    SELECT device_sn, ac_voltage_rua AS volts, 0 AS passes FROM readings
    WHERE isfinite(ac_voltage_rua) AND ac_voltage_rua > 0),
{_CLIPPING_PASSES},
stages AS (
    SELECT device_sn, passes, count(*) AS size, avg(volts) AS mean, stddev_pop(volts) AS spread
    FROM ({format_each("SELECT * FROM kept_{}", range(11), " UNION ALL ")}) GROUP BY ALL)
SELECT device_sn, max(size) AS readings, min(size) AS kept, (count(DISTINCT size) - 1)::INTEGER AS rounds,
       arg_max(mean, passes) AS baseline, arg_max(spread, passes) AS deviation
FROM stages GROUP BY device_sn
"""

EXACT_ACTIVE_DEVICES = f"""
WITH {READINGS},
seen AS (SELECT device_sn, {epoch_to_date()} AS seen_on, count(*) AS readings FROM readings GROUP BY ALL),
aged AS (SELECT *, unnest(range(30))::INTEGER AS days_ago FROM seen)
SELECT seen_on + days_ago AS reading_day, (sum(readings) FILTER (days_ago = 0))::BIGINT AS readings,
       {format_each("count(DISTINCT device_sn) FILTER (days_ago < {0}) AS devices_{0}d", (1, 7, 30))}
FROM aged GROUP BY reading_day HAVING min(days_ago) = 0
"""

DAILY_AVAILABILITY = f"""
WITH {READINGS},
spans AS (
    SELECT device_sn, device_state, collection_time AS since, lead(collection_time) OVER {_DEVICE_TIME_WINDOW} AS next_time,
           least(next_time, since + 3600) AS until, {floor_to("since", 86400)} + 86400 AS midnight
    FROM readings WHERE device_state IS NOT NULL QUALIFY next_time IS NOT NULL),
parts AS (
    SELECT device_sn, device_state, since, least(until, midnight) - since AS held FROM spans
    UNION ALL SELECT device_sn, device_state, midnight, until - midnight FROM spans WHERE until > midnight)
SELECT device_sn, {epoch_to_date("since")} AS reading_day, sum(held)::BIGINT AS observed_seconds,
       sum(if(device_state = 1, held, 0))::BIGINT AS normal_seconds,
       sum(if(device_state = 2, held, 0))::BIGINT AS alarm_seconds,
       sum(if(device_state = 3, held, 0))::BIGINT AS offline_seconds, normal_seconds / observed_seconds AS availability
FROM parts GROUP BY device_sn, reading_day"""
