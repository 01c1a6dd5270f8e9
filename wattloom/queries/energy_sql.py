"""DuckDB SQL equivalents of the energy queries."""

from wattloom.catalog import POWER, TOTAL_COLUMNS
from wattloom.queries.common_sql import (
    DAILY_PRODUCTION,
    HAS_KEY,
    READINGS,
    TOTAL_COLUMNS_SQL,
    epoch_to_date,
    format_each,
    finite_or_null,
)

_REPORTED_TOTALS = f"""stated AS (
    SELECT tier, device_sn, collection_time, max(total_active_production) AS stated_kwh
    FROM lake_totals WHERE {HAS_KEY} AND isfinite(total_active_production) GROUP BY ALL)"""

DAILY_ENERGY_FROM_COUNTERS = f"""
WITH {READINGS},
counters AS (
    SELECT device_sn, collection_time, unnest([{format_each("{!r}", TOTAL_COLUMNS)}]) AS counter, unnest([{TOTAL_COLUMNS_SQL}]) AS kwh
    FROM readings),
changes AS (
    SELECT *, kwh - lag(kwh) OVER (PARTITION BY device_sn, counter ORDER BY collection_time) AS change
    FROM counters WHERE isfinite(kwh) AND kwh > 0)
SELECT device_sn, counter, {epoch_to_date()} AS reading_day, count(*) AS readings,
       coalesce(sum(change) FILTER (change > 0), 0) AS energy_kwh, count(*) FILTER (change < 0) AS restarts
FROM changes GROUP BY ALL
"""

RECONCILE_INTRADAY_DAILY = f"""
WITH {READINGS}, {_REPORTED_TOTALS},
days AS (
    SELECT device_sn, {epoch_to_date()} AS reading_day, max({finite_or_null("daily_active_production")}) AS counter_kwh
    FROM readings GROUP BY ALL),
pairs AS (
    SELECT device_sn, {epoch_to_date()} AS reading_day, collection_time - lag(collection_time) OVER in_time AS length,
           ({POWER} + lag({POWER}) OVER in_time) / 2 AS watts
    FROM readings WHERE isfinite({POWER})
    WINDOW in_time AS (PARTITION BY device_sn, {epoch_to_date()} ORDER BY collection_time)),
integrals AS (
    SELECT device_sn, reading_day, sum(length)::BIGINT AS covered, sum(length * watts) / 3600000 AS kwh
    FROM pairs WHERE length <= 3600 GROUP BY ALL)
SELECT days.device_sn, reading_day, coalesce(covered, 0) AS covered_seconds, coalesce(kwh, 0) AS integrated_kwh,
       counter_kwh, stated_kwh, CASE WHEN stated_kwh > 0 THEN integrated_kwh / stated_kwh END AS ratio
FROM days LEFT JOIN integrals USING (device_sn, reading_day)
     LEFT JOIN stated ON tier = 'h2' AND stated.device_sn = days.device_sn AND collection_time = epoch(reading_day)
"""

RECONCILE_PERIOD_TIERS = f"""
WITH {_REPORTED_TOTALS},
children AS (
    SELECT CASE tier WHEN 'h2' THEN 'h3' ELSE 'h4' END AS tier, device_sn,
           epoch(date_trunc(CASE tier WHEN 'h2' THEN 'month' ELSE 'year' END, {epoch_to_date()}))::BIGINT AS collection_time,
           count(*) AS children, sum(stated_kwh) AS summed_kwh
    FROM stated WHERE tier IN ('h2', 'h3') GROUP BY ALL)
SELECT tier, device_sn, collection_time, stated_kwh, coalesce(children, 0) AS child_count, summed_kwh,
       CASE WHEN stated_kwh > 0 THEN summed_kwh / stated_kwh END AS ratio
FROM (SELECT * FROM stated WHERE tier IN ('h3', 'h4')) FULL JOIN children USING (tier, device_sn, collection_time)
"""

ENERGY_BALANCE_ROLLUP = f"""
WITH days AS (
    SELECT device_sn, collection_time, {format_each("max({0}) FILTER (isfinite({0})) AS {0}", TOTAL_COLUMNS)}
    FROM lake_totals WHERE tier = 'h2' AND {HAS_KEY} GROUP BY ALL),
labelled AS (
    SELECT days.*, coalesce(device_type, 'unknown') AS kind, strftime({epoch_to_date()}, '%Y-%m') AS period
    FROM days LEFT JOIN devices USING (device_sn)),
summed AS (
    SELECT CASE WHEN kind IS NULL AND period IS NULL THEN 'fleet' WHEN kind IS NULL THEN 'month'
                WHEN period IS NULL THEN 'type' ELSE 'type_month' END AS scope,
           coalesce(kind, 'all') AS device_type, coalesce(period, 'all') AS month_label,
           count(DISTINCT device_sn) AS device_count, count(*) AS device_days, {format_each("sum({0}) AS {0}", TOTAL_COLUMNS)}
    FROM labelled GROUP BY CUBE (kind, period))
SELECT *, CASE WHEN total_consumption > 0 THEN 1 - total_energy_purchased / total_consumption END AS self_sufficiency
FROM summed
"""

ROLLING_PRODUCTION = f"""
WITH {DAILY_PRODUCTION},
looked_back AS (
    SELECT today.*, earlier.production_kwh AS kwh, today.production_day - earlier.production_day AS days_ago
    FROM daily today JOIN daily earlier
      ON earlier.device_sn = today.device_sn
           AND earlier.production_day BETWEEN today.production_day - 365 AND today.production_day)
SELECT device_sn, production_day, production_kwh, avg(kwh) FILTER (days_ago < 7) AS mean_7d,
       avg(kwh) FILTER (days_ago < 30) AS mean_30d, count(*) FILTER (days_ago < 30) AS days_30d,
       sum(kwh) FILTER (days_ago < day(production_day)) AS month_to_date,
       max(kwh) FILTER (days_ago = 365) AS year_before_kwh
FROM looked_back GROUP BY device_sn, production_day, production_kwh
"""

DAILY_YIELD_RANKING = f"""
WITH {READINGS}, {DAILY_PRODUCTION},
ratings AS (
    SELECT device_sn, arg_max(rated_power, collection_time) AS rating
    FROM readings WHERE isfinite(rated_power) AND rated_power > 0 GROUP BY ALL),
yields AS (
    SELECT device_sn, production_day, round(production_kwh * 1000 / rating, 6) AS specific_yield
    FROM daily JOIN ratings USING (device_sn))
SELECT *, rank() OVER (PARTITION BY production_day ORDER BY specific_yield DESC) AS yield_rank,
       median(specific_yield) OVER (PARTITION BY production_day) AS fleet_median
FROM yields
"""

OUTAGE_ENERGY_LOSS = f"""
WITH {DAILY_PRODUCTION},
fleet AS (SELECT production_day, avg(production_kwh) AS fleet_kwh FROM daily WHERE production_kwh > 0 GROUP BY ALL),
multiples AS (
    SELECT device_sn, sum(production_kwh) / sum(fleet_kwh) AS multiple
    FROM daily JOIN fleet USING (production_day) WHERE production_kwh > 0 GROUP BY device_sn),
idle AS (
    SELECT *, production_day - 1 IS DISTINCT FROM lag(production_day) OVER by_day AS opens
    FROM daily WHERE production_kwh = 0 WINDOW by_day AS (PARTITION BY device_sn ORDER BY production_day)),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY device_sn ORDER BY production_day) AS outage FROM idle)
SELECT device_sn, min(production_day) AS first_day, max(production_day) AS last_day, count(*) AS days,
       sum(multiple * coalesce(fleet_kwh, 0)) AS lost_kwh
FROM numbered LEFT JOIN fleet USING (production_day) LEFT JOIN multiples USING (device_sn) GROUP BY device_sn, outage"""
