"""Planning the backfill of a fleet: from stored cursors to due requests, and on to the next cursors.

A cursor names the last period that was fetched. That period may still have been open, so every run
starts with it again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import METRIC_GROUPS
from wattloom.functions.columns import collection_literal
from wattloom.functions.labels import (
    add_periods,
    format_label,
    parse_label,
    period_start,
    periods_between,
)
from wattloom.operators.frames import stack
from wattloom.operators.history import OK
from wattloom.schemas import REQUEST_KEY
from wattloom.tiers import INTRADAY, TIERS

CURSOR_KEY = ("device_sn", "granularity")

# Where the history of a device without a usable cursor begins, by granularity.
DEFAULT_STARTS = {tier.granularity: date(2026, 4, 1) for tier in TIERS}

MAX_WINDOWS = 8


def resolve_cursors(
    devices: DataFrame,
    cursors: DataFrame,
    default_starts: Mapping[int, date] = DEFAULT_STARTS,
) -> DataFrame:
    """Where each device starts in each granularity of `default_starts`, and the `origin` of that choice."""
    granularity = F.col("granularity")
    wanted = devices.select(
        "device_sn",
        stack(
            granularity=map(F.lit, default_starts),
            default_start=map(F.lit, default_starts.values()),
        ),
    )
    text = F.btrim("last_period", F.lit(" \t\r\n"))
    stored = parse_label(text, granularity)
    start = F.coalesce(stored, period_start(F.col("default_start"), granularity))
    return wanted.join(cursors, list(CURSOR_KEY), "left").select(
        *CURSOR_KEY,
        F.when(stored.isNotNull(), "stored")
        .when(text != "", "corrupt")
        .otherwise("missing")
        .alias("origin"),
        format_label(start, granularity).alias("start_label"),
        start.alias("start_day"),
        "last_period",
    )


def _count_due_periods(today: date) -> Column:
    return F.greatest(
        periods_between(F.col("start_day"), F.lit(today), F.col("granularity")) + 1,
        F.lit(0),
    )


def _period_label_at(position: Column) -> Column:
    granularity = F.col("granularity")
    return format_label(
        add_periods(F.col("start_day"), position, granularity), granularity
    )


def due_periods(starts: DataFrame, today: date, limit: int | None = None) -> DataFrame:
    """The periods from each resolved start through the one that holds `today`, or the first `limit` of them."""
    due = (
        _count_due_periods(today)
        if limit is None
        else F.least(_count_due_periods(today), F.lit(limit))
    )
    positions = starts.select(
        *CURSOR_KEY,
        "start_day",
        F.explode(F.when(due > 0, F.sequence(F.lit(0), due - 1))),
    )
    return positions.select(
        *CURSOR_KEY, _period_label_at(F.col("col")).alias("period_label")
    )


def window_lengths(
    starts: DataFrame,
    today: date,
    periods_per_window: int,
    max_windows: int = MAX_WINDOWS,
) -> Iterator[int]:
    """Divide all due periods into windows, each of which takes every device equally many periods further.

    A window has about `periods_per_window` periods over the whole fleet, but at least one for each unfinished device.
    Where that would make more than `max_windows`, the windows grow instead, since each costs a fixed number of jobs.
    """
    devices_by_due = dict(starts.groupBy(_count_due_periods(today)).count().collect())
    length = periods = 0
    unfinished = sum(devices_by_due.values())
    periods_left = sum(due * devices for due, devices in devices_by_due.items())
    windows_left = max_windows
    for position in range(max(devices_by_due, default=0)):
        unfinished -= devices_by_due.get(position, 0)
        if length and periods + unfinished > max(
            periods_per_window, periods_left // windows_left
        ):
            yield length
            periods_left = periods_left - periods
            windows_left = windows_left - 1
            length = periods = 0
        length, periods = length + 1, periods + unfinished
    if length:
        yield length


def advance_starts(starts: DataFrame, length: int) -> DataFrame:
    """The starts moved on by so many periods."""
    return starts.withColumn(
        "start_day",
        add_periods(F.col("start_day"), F.lit(length), F.col("granularity")),
    )


def _measure_points() -> Column:
    """The names that a request's metric group asks for; null for group 0."""
    names = [
        ",".join(metric.api_name for metric in metrics)
        for metrics in METRIC_GROUPS.values()
    ]
    return F.get(
        collection_literal(names, "array<string>"), F.col("metric_group") - 1
    ).alias("measure_points")


def build_requests(periods: DataFrame) -> DataFrame:
    """One request per metric group for an intraday period, and one with group 0 for any other."""
    groups = F.when(
        F.col("granularity") == INTRADAY.granularity, F.lit(list(METRIC_GROUPS))
    ).otherwise(F.lit([0]))
    return periods.withColumn("metric_group", F.explode(groups)).select(
        *REQUEST_KEY, _measure_points()
    )


def build_retry_requests(responses: DataFrame) -> DataFrame:
    """The requests that these responses answered."""
    return responses.select(*REQUEST_KEY, _measure_points())


def advance_cursors(
    starts: DataFrame, answers: DataFrame, today: date, *keep: str
) -> DataFrame:
    """Move each cursor over the unbroken run of finished periods, so that no failed one is skipped.

    `answers` holds at most one judged response for each due request. A period is finished once all its
    requests have a well-formed answer. Where the first is not, the stored text stays as it is.
    """
    needed = F.when(
        F.col("granularity") == INTRADAY.granularity, len(METRIC_GROUPS)
    ).otherwise(1)
    finished = (
        answers.where(F.col("verdict") == OK)
        .groupBy(*CURSOR_KEY, "period_label")
        .count()
        .where(F.col("count") == needed)
        .groupBy(*CURSOR_KEY)
        .agg(F.sort_array(F.collect_list("period_label")).alias("finished"))
    )
    # The list holds at most one label per calendar day. After a hole, no label is at its own position.
    unbroken = F.filter(
        "finished", lambda label, position: label == _period_label_at(position)
    )
    return starts.join(finished, list(CURSOR_KEY), "left").select(
        *CURSOR_KEY,
        _count_due_periods(today).cast("bigint").alias("periods_due"),
        F.coalesce(F.array_size(unbroken), F.lit(0))
        .cast("bigint")
        .alias("periods_done"),
        F.coalesce(F.array_max(unbroken), "last_period").alias("last_period"),
        *keep,
    )
