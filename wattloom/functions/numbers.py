"""Parsing of device-reported numbers, and arithmetic that ignores non-finite values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DIGITS_PATTERN = r"\A[0-9]++\z"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite; never null. Relies on Spark sorting NaN above infinity."""
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"if(abs(`{column}`) < double('inf'), `{column}`, null)")


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def finite_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the finite values in `columns`, or 0.0 if there are none."""
    return total(F.coalesce(finite_or_null(column), F.lit(0.0)) for column in columns)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def approx_median(value: Column) -> Column:
    """Estimate the median in bounded memory, averaging the lower and upper medians to avoid bias in small groups."""
    return (F.percentile_approx(value, 0.5) - F.percentile_approx(-value, 0.5)) / 2


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal as a double, or null if invalid. Overflow yields infinity, so check with `is_finite`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, or null if it is invalid or overflows."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))
