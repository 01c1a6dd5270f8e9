"""DuckDB SQL equivalents of the repair queries."""

from __future__ import annotations

from wattloom.catalog import METRIC_COLUMNS
from wattloom.queries.common_sql import (
    APPENDED_EPOCH_SECONDS,
    MESSAGES,
    READINGS,
    format_each,
    timestamp_to_epoch,
    select_first_messages,
    floor_to,
    select_latest_messages,
)

_KEY = "device_sn, collection_time"
_NORMALIZED_SERIAL = r"upper(regexp_replace(device_sn, '[ \t\r\n]', '', 'g'))"
_REGISTERED_SERIALS = f"""listed AS (
    SELECT {_NORMALIZED_SERIAL} AS spelling, min(device_sn) AS listed_sn FROM devices GROUP BY ALL HAVING count(*) = 1)"""

MATCH_MISSPELT_SERIALS = f"""
WITH {READINGS}, {_REGISTERED_SERIALS},
unlisted AS (SELECT {_KEY}, {_NORMALIZED_SERIAL} AS spelling FROM readings ANTI JOIN devices USING (device_sn)),
own AS (SELECT device_sn AS listed_sn, collection_time, true AS is_taken FROM readings)
SELECT device_sn, listed_sn, count(*) AS readings, min(collection_time) AS first_time,
       max(collection_time) AS last_time, count(is_taken) AS clashes
FROM unlisted LEFT JOIN listed USING (spelling) LEFT JOIN own USING (listed_sn, collection_time) GROUP BY ALL"""

RETIME_FAULTY_CLOCKS = f"""
WITH {MESSAGES},
arrivals AS (SELECT {_KEY}, {APPENDED_EPOCH_SECONDS} AS arrival_time FROM {select_first_messages("raw_data")}),
lags AS (
    SELECT device_sn, floor(avg(arrival_time - collection_time))::BIGINT AS usual_lag FROM arrivals
    WHERE collection_time BETWEEN arrival_time - 3600 AND arrival_time GROUP BY device_sn)
SELECT {_KEY},
       CASE WHEN collection_time < {timestamp_to_epoch("2001-01-01")} THEN 'reset'
            WHEN collection_time > arrival_time + 300 THEN 'ahead' END AS fault,
       arrival_time, usual_lag, arrival_time - coalesce(usual_lag, 0) AS estimated_time
FROM arrivals LEFT JOIN lags USING (device_sn) WHERE fault IS NOT NULL"""

_PROVENANCE_COLUMNS = ("device_type", "device_state", "granularity", "source")

PATCH_INTRADAY_HISTORY = f"""
WITH {MESSAGES}
SELECT {_KEY}, if(kept.source IS NULL, 'insert', 'patch') AS action,
       {format_each("(kept.{0} IS NULL AND sent.{0} IS NOT NULL)::INTEGER", METRIC_COLUMNS, " + ")} AS values_added,
       {format_each("if(kept.source IS NULL, sent.{0}, kept.{0}) AS {0}", _PROVENANCE_COLUMNS)},
       {format_each("coalesce(kept.{0}, sent.{0}) AS {0}", METRIC_COLUMNS)}
FROM {select_latest_messages("topic = 'h1_data'")} AS sent LEFT JOIN lake_readings AS kept USING ({_KEY})
WHERE action = 'insert' OR values_added > 0"""


def _with_canonical_serials(relation: str) -> str:
    return f"""(
    SELECT stored.* REPLACE (coalesce(listed_sn, device_sn) AS device_sn)
    FROM {relation} stored LEFT JOIN listed ON spelling = {_NORMALIZED_SERIAL})"""


FILL_DAILY_TOTALS = f"""
WITH {READINGS}, {_REGISTERED_SERIALS},
derived AS (
    SELECT device_sn, {floor_to("collection_time", 86400)} AS day_start,
           arg_max(device_type, (collection_time, device_type)) AS device_type, max(daily_active_production) AS kwh
    FROM {_with_canonical_serials("readings")}
    WHERE isfinite(daily_active_production) AND collection_time < {timestamp_to_epoch("2026-10-03")}
    GROUP BY device_sn, day_start),
stated AS (SELECT device_sn, collection_time AS day_start FROM {_with_canonical_serials("lake_totals")} WHERE tier = 'h2')
SELECT device_sn, day_start AS collection_time, device_type, 2 AS granularity, 'derived' AS source,
       kwh AS total_active_production
FROM derived ANTI JOIN stated USING (device_sn, day_start)"""
