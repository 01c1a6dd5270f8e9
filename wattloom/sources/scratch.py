"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`.

Intermediate results are materialized as Parquet. Unlike cached data, they survive executor loss
and are unaffected by changes to their source tables. This is the only module that deletes
files, and it only does so within folders that it created in the current process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattloom.session import use_wide_row_settings
from wattloom.sources.files import Location

_made_here: set[str] = set()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder that is deleted when the application exits."""
    return _make_folder(_get_shared_root(spark), f"wattloom-{purpose}")


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Yield a new folder and delete it when the block exits. Its name hides it from readers of `parent`."""
    folder = _make_folder(parent, "_wattloom")
    try:
        yield folder
    finally:
        discard(folder)


@contextmanager
def recovery_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Yield a new folder and delete it if the block succeeds. On failure, it is kept even after the application exits."""
    folder = _make_folder(parent, prefix)
    folder.file_system.cancelDeleteOnExit(folder.hadoop_path)
    yield folder
    discard(folder)


def _make_folder(parent: Location, prefix: str) -> Location:
    folder = (parent / f"{prefix}-{uuid.uuid4().hex}").make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    _made_here.add(folder.uri)
    return folder


def is_scratch_location(location: Location) -> bool:
    """Return whether the location is within a folder that this module created in the current process."""
    parts = location.uri.split("/")
    ancestor_uris = ("/".join(parts[:length]) for length in range(1, len(parts) + 1))
    return ".." not in parts and not _made_here.isdisjoint(ancestor_uris)


def discard(location: Location) -> bool:
    """Delete the location and return True if it is within one of this process's scratch folders, else return False."""
    if not is_scratch_location(location):
        return False
    location.file_system.delete(location.hadoop_path, True)
    location.file_system.cancelDeleteOnExit(location.hadoop_path)
    _made_here.discard(location.uri)
    return True


def store(rows: DataFrame, location: Location) -> DataFrame:
    """Write the rows to a new Parquet table and return a DataFrame that reads from it."""
    with use_wide_row_settings(rows.sparkSession):
        rows.write.parquet(location.uri)
    return location.spark.read.schema(rows.schema).parquet(location.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows in scratch storage until the application exits."""
    return store(rows, create_scratch_folder(rows.sparkSession, "rows") / "data")


@contextmanager
def staged(rows: DataFrame, parent: Location | None = None) -> Iterator[DataFrame]:
    """Materialize the rows under `parent` or the shared folder for the duration of a `with` block."""
    with temporary_folder(parent or _get_shared_root(rows.sparkSession)) as folder:
        yield store(rows, folder / "data")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a `with` block. Only safe if recomputation is deterministic."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
