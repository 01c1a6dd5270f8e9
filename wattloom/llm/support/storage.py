"""Intermediate table storage in the shared `spark.checkpoint.dir` directory, and direct file access from tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.support.shipping import ship_library
from wattloom.sources import scratch

# A materialized step's shuffle files are never read again, so clean them up without waiting for garbage collection.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
# A single row can be megabytes. Small row groups and frequent size checks limit writer and reader buffering.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


class Workspace:
    """Manages a job's intermediate tables, which truncate lineage, survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        ship_library(spark)
        self._folder = scratch.create_scratch_folder(spark, "corpus")
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        scratch.discard(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = (self._folder / f"step-{self._tables}").uri
        with _step_spark_conf(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a result and keep it until the application ends."""
    return Workspace(df.sparkSession).store(df)


@contextmanager
def _step_spark_conf(spark: SparkSession) -> Iterator[None]:
    missing_keys = [
        key for key in _STEP_SPARK_CONF if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STEP_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location's `qualified_uri`."""
    if local_match := re.fullmatch(r"file:(?://)?(/.*)", uri):
        return pyarrow.fs.LocalFileSystem(), local_match[1]
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))
