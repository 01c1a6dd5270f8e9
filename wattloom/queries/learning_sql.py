"""DuckDB SQL equivalent of the conversion model, the only model with a closed-form solution in DuckDB."""

from wattloom.catalog import DC_POWER_COLUMNS, POWER
from wattloom.queries.common_sql import DC_INPUT, READINGS, format_each

FIT_CONVERSION_MODEL = f"""
WITH {READINGS},
points AS (
    SELECT device_sn, {DC_INPUT} AS x, {POWER} AS y FROM readings
    WHERE {format_each("isfinite({})", ("rated_power", *DC_POWER_COLUMNS), " AND ")} AND x > 0 AND y BETWEEN 0 AND rated_power)
SELECT device_sn, count(*) AS readings, CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY device_sn
"""
