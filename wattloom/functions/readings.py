"""Column expressions for device readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.catalog import DC_POWER_COLUMNS, POWER
from wattloom.functions.epochs import to_utc_date
from wattloom.functions.numbers import finite_sum, is_finite


def reading_time() -> Column:
    return F.col("collection_time")


def reading_day() -> Column:
    return to_utc_date(reading_time()).alias("reading_day")


def device_type_or_unknown() -> Column:
    return F.coalesce("device_type", F.lit("unknown")).alias("device_type")


def dc_input() -> Column:
    """Sum DC power across all PV strings that report a finite value."""
    return finite_sum(DC_POWER_COLUMNS)


def has_plausible_power() -> Column:
    """Check that output power is between 0 and a finite rated power, which excludes spikes. Never returns null."""
    return is_finite("rated_power") & F.col(POWER).between(
        0, F.col("rated_power")
    ).eqNullSafe(True)


def latest_non_null(value: Column) -> Column:
    """Return the latest non-null value in a group, ordered by reading time."""
    return F.max_by(value, F.when(value.isNotNull(), reading_time()))
