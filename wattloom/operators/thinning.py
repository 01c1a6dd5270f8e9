"""Downsample a curve by piecewise linear approximation within a tolerance."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_breakpoints(
    times: Sequence[int], values: Sequence[float], tolerance: float
) -> list[int]:
    """Return breakpoint indices, extending each segment while its slope keeps all skipped points within tolerance."""
    breakpoints = [0]
    min_slope, max_slope = -math.inf, math.inf
    for index in range(1, len(times)):
        if (
            not min_slope
            <= (values[index] - values[breakpoints[-1]])
            / (times[index] - times[breakpoints[-1]])
            <= max_slope
        ):
            breakpoints.append(index - 1)
            min_slope, max_slope = -math.inf, math.inf
        rise = values[index] - values[breakpoints[-1]]
        run = times[index] - times[breakpoints[-1]]
        min_slope = max(min_slope, (rise - tolerance) / run)
        max_slope = min(max_slope, (rise + tolerance) / run)
    return breakpoints if len(times) == 1 else [*breakpoints, len(times) - 1]


def breakpoint_indices(times: Column, values: Column, tolerance: float) -> Column:
    """Return the indices to keep from two parallel arrays sorted by time, including both endpoints.

    Each breakpoint depends on the previous one, which window functions cannot express, so a pandas UDF
    makes one linear pass per array.
    """

    @F.pandas_udf("array<int>")
    def find_breakpoints_udf(
        time_arrays: pd.Series, value_arrays: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _find_breakpoints(t.tolist(), v.tolist(), tolerance)
                for t, v in zip(time_arrays, value_arrays)
            ]
        )

    return find_breakpoints_udf(times, values)
