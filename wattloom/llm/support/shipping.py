"""Make the library importable in the executors' Python workers, whether or not it is installed there."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import wattloom
from wattloom.sources import scratch

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, at most once per Spark application."""
    sc = spark.sparkContext
    package_dir = Path(wattloom.__file__).parent
    with _lock:
        # A package that is not a directory was imported from an archive, which `--py-files` has already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch_dir = scratch.create_scratch_folder(spark, "source")
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.create(buffer.getvalue())
        sc.addPyFile(zip_path.qualified_uri)
        _shipped_app_ids.add(sc.applicationId)
