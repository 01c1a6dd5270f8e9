"""Detect and correct reading keys with a misspelled serial or a timestamp from a faulty clock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.epochs import HOUR, to_epoch_seconds
from wattloom.functions.readings import reading_time
from wattloom.operators.joins import lookup_join
from wattloom.operators.keyed import keyed
from wattloom.operators.messages import first_arrivals
from wattloom.schemas import KEY
from wattloom.sources.scratch import materialize

# After a power loss, a logger's clock resets to its factory date, which is earlier than this cutoff.
_CLOCK_RESET_CUTOFF = date(2001, 1, 1)


def _find_unlisted_rows(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Return rows whose serial is not in `devices`, with `listed_sn` set if exactly one normalized serial matches."""
    normalized_sn = F.upper(F.regexp_replace("device_sn", r"[ \t\r\n]", "")).alias(
        "spelling"
    )
    serial_lookup = devices.groupBy(normalized_sn).agg(
        F.when(F.count("*") == 1, F.min("device_sn")).alias("listed_sn")
    )
    unlisted = df.join(devices, "device_sn", "left_anti")
    return (
        unlisted.select("*", normalized_sn)
        .join(serial_lookup, "spelling", "left")
        .drop("spelling")
    )


def correct_serials(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Replace each misspelled serial with the matching serial from `devices`."""
    corrections = materialize(
        _find_unlisted_rows(df.select("device_sn").distinct(), devices).dropna()
    )
    joined = lookup_join(df, corrections, ["device_sn"], "left")
    return joined.withColumn("device_sn", F.coalesce("listed_sn", "device_sn")).select(
        df.columns
    )


def match_unlisted_serials(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Match each unlisted serial in `readings` to a serial in `devices`, ignoring case and whitespace.

    `listed_sn` is null unless there is exactly one match. `clashes` counts the readings that share a timestamp
    with a reading from the listed device, where correcting the serial would create a duplicate key.
    """
    keys = keyed(readings).select(*KEY)
    serial_stats = keys.groupBy("device_sn").agg(
        F.count("*").alias("readings"),
        F.min(reading_time()).alias("first_time"),
        F.max(reading_time()).alias("last_time"),
    )
    unlisted = materialize(
        _find_unlisted_rows(serial_stats, devices).select(
            "device_sn", "listed_sn", *serial_stats.columns[1:]
        )
    )
    matched = lookup_join(
        keys, unlisted.select("device_sn", "listed_sn").dropna(), ["device_sn"]
    )
    corrected_key = ["listed_sn", "collection_time"]
    collisions = (
        matched.join(keys.toDF(*corrected_key), corrected_key)
        .groupBy("device_sn")
        .count()
    )
    return unlisted.join(collisions, "device_sn", "left").select(
        *unlisted.columns, F.zeroifnull("count").alias("clashes")
    )


def correct_clock_errors(
    live_messages: DataFrame, max_clock_skew: int = 300, max_lag: int = HOUR
) -> DataFrame:
    """Find live readings whose clock was `reset` or ran `ahead`, and estimate their actual collection time.

    The estimate is the first arrival time minus `usual_lag`, the mean lag of the device's readings that arrived
    within `max_lag` seconds. If the device has no such readings, the arrival time is used.
    """
    arrival_time = F.unix_seconds("appended_at")
    arrivals = materialize(first_arrivals(live_messages))
    on_time = arrivals.where(
        reading_time().between(arrival_time - max_lag, arrival_time)
    )
    lags = materialize(
        on_time.groupBy("device_sn").agg(
            F.floor(F.avg(arrival_time - reading_time())).alias("usual_lag")
        )
    )
    fault = F.when(
        reading_time() < to_epoch_seconds(_CLOCK_RESET_CUTOFF), "reset"
    ).when(reading_time() > arrival_time + max_clock_skew, "ahead")
    return lookup_join(
        arrivals.where(fault.isNotNull()), lags, ["device_sn"], "left"
    ).select(
        *KEY,
        fault.alias("fault"),
        arrival_time.alias("arrival_time"),
        "usual_lag",
        (arrival_time - F.zeroifnull("usual_lag")).alias("estimated_time"),
    )
