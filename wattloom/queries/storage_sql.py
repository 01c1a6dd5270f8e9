"""DuckDB SQL equivalents of the storage queries."""

from wattloom.catalog import METRIC_COLUMNS
from wattloom.queries.common_sql import (
    DEDUPLICATED_TOTALS,
    READABLE_TIME,
    READINGS,
    TOTAL_COLUMNS_SQL,
    epoch_to_date,
    format_each,
    timestamp_to_epoch,
    floor_to,
)


def _build_keys_cte(store: str) -> str:
    return f"""{store} AS (
    SELECT 'h1' AS tier, device_sn, collection_time FROM {store}_readings
    UNION ALL SELECT tier, device_sn, collection_time FROM {store}_totals)"""


# Requires a `serving` relation of keys. Defines CTEs `placed` (each key with its chunk) and `chunks` (per-chunk statistics).
_CHUNK_ASSIGNMENT = f"""
policies(tier, span, compress_after, retain_for) AS (
    VALUES ('h1', INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 7 DAY),
           ('h2', INTERVAL 30 DAY, INTERVAL 90 DAY, INTERVAL 365 DAY),
           ('h3', INTERVAL 1 YEAR, INTERVAL 1 YEAR, INTERVAL 5 YEAR), ('h4', INTERVAL 10 YEAR, NULL, INTERVAL 20 YEAR)),
placed AS (
    SELECT *, CASE tier WHEN 'h1' THEN {epoch_to_date()} WHEN 'h2' THEN {epoch_to_date(floor_to("collection_time", 30 * 86400))}
                        WHEN 'h3' THEN make_date(year({epoch_to_date()}), 1, 1)
                        ELSE make_date(year({epoch_to_date()}) // 10 * 10, 1, 1) END AS chunk_start
    FROM serving),
chunks AS (
    SELECT tier, chunk_start, (chunk_start + span)::DATE AS chunk_end, count(*) AS row_count,
           count(DISTINCT device_sn) AS device_count, min(collection_time) AS first_time,
           max(collection_time) AS last_time,
           coalesce(chunk_start + span <= TIMESTAMP '2026-10-03 12:00:00' - compress_after, false) AS aged,
           chunk_start + span <= TIMESTAMP '2026-10-03 12:00:00' - retain_for AS expired
    FROM placed JOIN policies USING (tier) GROUP BY ALL)"""
_CHUNKS = f"{_build_keys_cte('serving')}, {_CHUNK_ASSIGNMENT}"

LATEST_READINGS = f"""
WITH {READINGS}
SELECT device_sn, device_type, source, {READABLE_TIME}, collection_time,
       total_active_ac_output_power, daily_active_production, total_consumption_power
FROM readings ORDER BY collection_time DESC, device_sn LIMIT 5
"""

LATEST_PERIOD_TOTALS = f"""
WITH {DEDUPLICATED_TOTALS}
SELECT tier, device_sn, device_type, source, {READABLE_TIME}, collection_time, {TOTAL_COLUMNS_SQL} FROM totals
QUALIFY row_number() OVER (PARTITION BY tier ORDER BY collection_time DESC, device_sn) <= 5
"""

LOOKUP_BY_DEVICE = f"""
SELECT * FROM serving_readings
WHERE device_sn = 'TB000000001'
  AND epoch("time") >= {timestamp_to_epoch("2026-09-29 06:00:00")} AND epoch("time") < {timestamp_to_epoch("2026-10-01 06:00:00")}
"""

CHECK_KEY_CONSTRAINTS = """
WITH versions AS (
    SELECT 'h1' AS tier, device_sn, collection_time, copies
    FROM (SELECT *, count(*) AS copies FROM lake_readings GROUP BY ALL)
    UNION ALL
    SELECT tier, device_sn, collection_time, copies FROM (SELECT *, count(*) AS copies FROM lake_totals GROUP BY ALL))
SELECT tier, device_sn, collection_time,
       CASE WHEN device_sn IS NULL AND collection_time IS NULL THEN 'null_both'
            WHEN device_sn IS NULL THEN 'null_serial'
            WHEN collection_time IS NULL THEN 'null_time' WHEN sum(copies) > 1 THEN 'repeated_key' END AS violation,
       sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM versions GROUP BY tier, device_sn, collection_time HAVING violation IS NOT NULL
"""

HIGH_WATER_MARKS = f"""
WITH {_build_keys_cte("lake")}, {_build_keys_cte("serving")},
marks AS (
    SELECT tier, device_sn,
           (SELECT coalesce(max(collection_time), 0) FROM serving WHERE tier = listed.tier) AS tier_mark,
           (SELECT coalesce(max(collection_time), 0) FROM serving
            WHERE tier = listed.tier AND device_sn = listed.device_sn) AS device_mark
    FROM (SELECT unnest(['h1', 'h2', 'h3', 'h4']) AS tier, device_sn FROM devices) listed)
SELECT tier, device_sn, tier_mark, device_mark,
       count(DISTINCT collection_time) FILTER (collection_time > tier_mark) AS above_tier_mark,
       count(DISTINCT collection_time) FILTER (collection_time > device_mark) AS above_device_mark
FROM marks LEFT JOIN lake USING (tier, device_sn) GROUP BY ALL
"""

_COMPARED_COLUMNS = (
    "device_type",
    "device_state",
    "granularity",
    "source",
    *METRIC_COLUMNS,
)

LAKE_SERVING_DRIFT = f"""
WITH {READINGS},
lake AS (
    SELECT * FROM readings WHERE collection_time BETWEEN (SELECT min(collection_time) FROM serving_readings)
                                                     AND (SELECT max(collection_time) FROM serving_readings)),
differences AS (
    SELECT device_sn, collection_time,
           concat_ws(',', {format_each("CASE WHEN lake.{0} IS DISTINCT FROM served.{0} THEN '{0}' END", _COMPARED_COLUMNS)}) AS names
    FROM lake JOIN serving_readings served USING (device_sn, collection_time))
SELECT device_sn, collection_time, 'differs' AS status, len(string_split(names, ','))::INTEGER AS differing_count,
       names AS differing_columns
FROM differences WHERE names <> ''
UNION ALL SELECT device_sn, collection_time, 'lake_only', NULL, NULL
          FROM lake ANTI JOIN serving_readings USING (device_sn, collection_time)
UNION ALL SELECT device_sn, collection_time, 'serving_only', NULL, NULL
          FROM serving_readings ANTI JOIN lake USING (device_sn, collection_time)
"""


def _describe_tables(store: str, tiers: str, relation: str) -> str:
    return f"""
    SELECT '{store}' AS store, unnest({tiers}) AS tier, *
    FROM (SELECT (row_number() OVER ())::INTEGER AS column_no, column_name, column_type FROM (DESCRIBE {relation}))"""


ENSURE_TABLES = f"""
WITH described AS (
    {_describe_tables("lake", "['h1']", "lake_readings")}
    UNION ALL {_describe_tables("serving", "['h1']", "serving_readings")}
    UNION ALL {_describe_tables("lake", "['h2', 'h3', 'h4']", "SELECT * EXCLUDE (tier) FROM lake_totals")}
    UNION ALL {_describe_tables("serving", "['h2', 'h3', 'h4']", "SELECT * EXCLUDE (tier) FROM serving_totals")})
SELECT store, tier, column_no, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
       CASE store || ' ' || tier WHEN 'lake h1' THEN (SELECT count(*) FROM lake_readings)
                                 WHEN 'serving h2' THEN (SELECT count(*) FROM serving_totals WHERE tier = 'h2')
                                 ELSE 0 END AS row_count
FROM described
"""

PARTITION_BY_TIME_CHUNK = f"""
WITH {_CHUNKS}
SELECT * EXCLUDE (aged, expired) FROM chunks
"""

COMPACTED_CHUNKS_WITHOUT_SIZES = f"""
WITH {_CHUNKS}
SELECT tier, chunk_start, aged AS compacted, row_count, device_count FROM chunks
"""

APPLY_RETENTION = f"""
WITH {_CHUNKS}
SELECT tier, chunk_start, chunk_end, expired AS dropped, row_count AS rows_before,
       CASE WHEN expired THEN 0 ELSE row_count END AS rows_after
FROM chunks
"""

RUN_MAINTENANCE = f"""
WITH {READINGS}, {DEDUPLICATED_TOTALS},
offered AS (
    SELECT 'h1' AS tier, device_sn, collection_time, [] AS stated FROM readings
    UNION ALL SELECT tier, device_sn, collection_time, [{TOTAL_COLUMNS_SQL}] FROM totals),
held AS (
    SELECT 'h1' AS tier, device_sn, collection_time, [] AS served FROM serving_readings
    UNION ALL SELECT tier, device_sn, collection_time, [{TOTAL_COLUMNS_SQL}] FROM serving_totals),
serving AS (
    FROM (FROM offered WHERE collection_time <= {timestamp_to_epoch("9999-12-31 23:59:59")})
    FULL JOIN held USING (tier, device_sn, collection_time)),
{_CHUNK_ASSIGNMENT}
SELECT tier, chunk_start, count(served) AS rows_before, count(served) FILTER (expired) AS rows_dropped,
       count(*) FILTER (served IS NULL) AS rows_inserted,
       count(served) FILTER (NOT expired AND stated IS NOT NULL AND stated IS DISTINCT FROM served) AS rows_updated,
       count(*) FILTER (NOT expired) AS rows_after
FROM placed JOIN chunks USING (tier, chunk_start) WHERE served IS NOT NULL OR NOT expired GROUP BY ALL
"""
