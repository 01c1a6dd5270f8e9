"""Helpers for passing documents to Python workers in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.llm.support.arrays import lengths_to_offsets
from wattloom.llm.support.shipping import ship_library

BATCH_BYTES = 4 << 20


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting other columns in the `rest` struct so new columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def unpack_extra_columns(df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns from the `rest` struct, using `text` as the text column."""
    return df.select(F.col("rest").withField("text", text).alias("rest")).select(
        "rest.*"
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into similarly sized slices. Rows are never split, so a slice's last row may push it over `limit`."""
    offsets = lengths_to_offsets(sizes)
    n_slices = max(-(-int(offsets[-1]) // limit), 1)
    starts = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * offsets[-1] // n_slices
    )
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(sizes)])
        if start < end
    )


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly `limit` bytes of `text`."""
    for batch in batches:
        for chunk in slice_by_size(_value_sizes(batch["text"]), limit):
            yield batch[chunk]


def annotate(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns that `batch_fn` computes from batches of `input_col`. Only that column is sent to Python."""
    ship_library(df.sparkSession)
    fields = StructType.fromDDL(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(_value_sizes(values), BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    list(batch_fn(values[chunk])), fields.names
                )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(annotate_batches, fields).asNondeterministic()
    temp_col = fields.names[0]
    return df.withColumn(temp_col, udf(input_col)).withColumns(
        {name: F.col(temp_col)[name] for name in fields.names}
    )


def split_nulls(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split nullable integers into values and a null mask. Inverse of `with_nulls`."""
    return ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)


def with_nulls(values: np.ndarray, is_null: np.ndarray) -> pa.Array:
    return pa.array(values, mask=is_null.astype(bool))


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
