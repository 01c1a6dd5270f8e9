"""Period labels: `2026-09-03` at granularities 1 and 2, `2026-09` at 3 and `2026` at 4."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"\A(?!0000)[0-9]{4}"
_MONTH_OR_DAY_PATTERN = "-[0-9]{1,2}"


def _choose_by_granularity(
    granularity: Column, day: Column, month: Column, year: Column
) -> Column:
    return (
        F.when(granularity.isin(1, 2), day)
        .when(granularity == 3, month)
        .when(granularity == 4, year)
    )


def parse_label(label: Column, granularity: Column) -> Column:
    """Parse a label into its period's start date, or null if invalid for the granularity. Zero-padding is optional."""
    matches_format = _choose_by_granularity(
        granularity,
        day=label.rlike(
            rf"{_YEAR_PATTERN}{_MONTH_OR_DAY_PATTERN}{_MONTH_OR_DAY_PATTERN}\z"
        ),
        month=label.rlike(rf"{_YEAR_PATTERN}{_MONTH_OR_DAY_PATTERN}\z"),
        year=label.rlike(rf"{_YEAR_PATTERN}\z"),
    )
    return F.when(matches_format, label.try_cast("date"))


def format_label(day: Column, granularity: Column) -> Column:
    """Return the zero-padded label of the period containing `day`."""
    width = _choose_by_granularity(
        granularity, day=F.lit(10), month=F.lit(7), year=F.lit(4)
    )
    return F.left(day.cast("string"), width)


def period_start(day: Column, granularity: Column) -> Column:
    """Return the first day of the period containing `day`."""
    return _choose_by_granularity(
        granularity, day=day, month=F.trunc(day, "month"), year=F.trunc(day, "year")
    )


def add_periods(start: Column, num_periods: Column, granularity: Column) -> Column:
    return _choose_by_granularity(
        granularity,
        day=F.date_add(start, num_periods),
        month=F.add_months(start, num_periods),
        year=F.add_months(start, num_periods * 12),
    )


def periods_between(start: Column, end: Column, granularity: Column) -> Column:
    """Return the number of periods from the one containing `start` to the one containing `end`."""
    years = F.year(end) - F.year(start)
    return _choose_by_granularity(
        granularity,
        day=F.datediff(end, start),
        month=years * 12 + F.month(end) - F.month(start),
        year=years,
    )
