"""General helpers for reshaping and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Steps = Sequence[dict[str, Column]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with nulls."""
    existing = set(df.columns)
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return df.withColumns(missing).select(schema.names)


def repartition_across_cores(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    JSON compresses so well that one row group can take minutes to parse while adjacent splits are empty.
    Scans with more than two splits per core are balanced by task scheduling and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > 2 * cores:
        return df
    return df.repartition(cores, *partition_columns)


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, *partition_columns: str
) -> DataFrame:
    """Repartition to one partition per core, or more if a partition would exceed about `rows_per_task` rows.

    Use this when processing expands rows far beyond their on-disk size, so split size is not a useful bound.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(cores, -(-df.count() // rows_per_task)), *partition_columns
    )


def derive_columns(df: DataFrame, steps: Steps) -> DataFrame:
    """Add the columns of the last step, evaluated once per row. Earlier steps define intermediate columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would re-parse
    a document for every reference in a downstream filter. The generator used here blocks that pushdown.
    """
    *intermediate, final = steps
    derived = F.struct(*(column.alias(name) for name, column in final.items()))
    passthrough = (name for name in df.columns if name not in final)
    return reduce(lambda acc, step: acc.withColumns(step), intermediate, df).select(
        *passthrough, F.inline(F.array(derived))
    )


def stack(**columns: Iterable[Column]) -> Column:
    """Return a generator column that emits one row per index of the equal-length input lists."""
    rows = zip(*columns.values(), strict=True)
    return F.inline(
        F.array(
            *(
                F.struct(*(cell.alias(name) for name, cell in zip(columns, row)))
                for row in rows
            )
        )
    )


def pivot_to_columns(
    df: DataFrame, columns: Mapping[str, str], absent: float | None = None
) -> DataFrame:
    """Pivot the parallel arrays `names` and `values` into one column per name, without a shuffle.

    Duplicate names use the last value. `columns` maps each name to extract to its output column.
    """
    fallback = "null" if absent is None else f"{absent}d"
    last_values = ", ".join(
        f"coalesce(get(sent.values, int(array_position(sent.names, '{name}')) - 1), {fallback}) as `{column}`"
        for name, column in columns.items()
    )
    # Passing the arrays to a lambda evaluates them once and keeps the lookups out of one oversized codegen method.
    reversed_arrays = "struct(reverse(names) as names, reverse(values) as values)"
    return df.selectExpr(
        "* except (names, values)",
        f"inline(transform(array({reversed_arrays}), sent -> struct({last_values})))",
    )
