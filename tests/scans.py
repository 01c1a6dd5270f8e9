"""Record the Parquet tables a job scans by inspecting the physical plans of its writes and collects."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class Scan(NamedTuple):
    """A scanned table's first root path and all columns in its data schema, before column pruning."""

    folder: str
    columns: list[str]


def _find_parquet_scans(df: DataFrame) -> Iterator[Scan]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            relation = leaf.relation()
            yield Scan(
                relation.location().rootPaths().head().toString(),
                list(relation.dataSchema().fieldNames()),
            )


@contextmanager
def record_scans() -> Iterator[list[Scan]]:
    scans = []
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        scans.extend(list(_find_parquet_scans(writer._df)))
        original_write(writer, *args, **kwargs)

    def record_and_collect(df: DataFrame) -> list:
        scans.extend(list(_find_parquet_scans(df)))
        return original_collect(df)

    with patch.object(DataFrameWriter, "parquet", record_and_write), patch.object(
        DataFrame, "collect", record_and_collect
    ):
        yield scans
