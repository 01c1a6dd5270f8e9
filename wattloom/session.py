"""Recommended Spark session settings. They are optional and do not affect results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Whole-stage code generation compiles a stage over 51-column readings into one very large method, which the JVM
# takes tens of seconds to optimise. Above this field limit, Spark falls back to per-operator code.
_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"

SETTINGS = {
    _MAX_FIELDS_KEY: "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Stored readings expand more than tenfold in memory, so Spark's default 128 MB split spills when sorted.
_SPLIT_BYTES = 24 << 20

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_wide_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the recommended codegen field limit, unless the session already sets one."""
    return _use_default_conf(spark, _MAX_FIELDS_KEY, SETTINGS[_MAX_FIELDS_KEY])


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use input splits small enough to sort in memory, unless the session already sets a split size."""
    return _use_default_conf(
        spark, "spark.sql.files.maxPartitionBytes", str(_SPLIT_BYTES)
    )


@contextmanager
def _use_default_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _lock:
        is_managed = (spark, name) in _conf_ref_counts or spark.conf.get(
            name, None
        ) is None
        if is_managed:
            _conf_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            if is_managed:
                _conf_ref_counts[spark, name] -= 1
                if not _conf_ref_counts[spark, name]:
                    del _conf_ref_counts[spark, name]
                    spark.conf.unset(name)
