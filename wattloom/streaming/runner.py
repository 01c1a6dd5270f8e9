"""Run checkpointed micro-batch streaming queries.

Spark replays the last batch after a crash, so every handler must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.sources.files import Location

BatchHandler = Callable[[DataFrame, int], None]


def _writer(
    stream: DataFrame, handler: BatchHandler, checkpoint: Location
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint.uri
    )


def follow(
    stream: DataFrame, handler: BatchHandler, checkpoint: Location, every_seconds: float
) -> StreamingQuery:
    """Start a query that processes new rows at a fixed interval until it is stopped."""
    return (
        _writer(stream, handler, checkpoint)
        .trigger(processingTime=f"{every_seconds} seconds")
        .start()
    )


def catch_up(stream: DataFrame, handler: BatchHandler, checkpoint: Location) -> None:
    """Process all data available since the last checkpoint, commit the new offsets and stop."""
    query = _writer(stream, handler, checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
