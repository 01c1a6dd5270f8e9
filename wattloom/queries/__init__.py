"""Predefined queries over a snapshot. Each takes a SparkSession and the snapshot directory and returns a DataFrame.

Snapshots are read-only. Queries that run a write job use a private copy in scratch space and return the
data read back from it, so they also serve as dry runs of those jobs. Each module has a companion `_sql`
module with the equivalent DuckDB SQL; the tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.queries import (
    energy,
    history,
    learning,
    live,
    readings,
    repairs,
    storage,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]
