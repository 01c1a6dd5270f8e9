"""Replay recorded rows through a streaming job batch by batch, to rebuild its tables or simulate a restart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.operators.series import quantile_slices
from wattloom.sources import scratch
from wattloom.sources.journal import Journal


class Replay:
    """Stages recorded rows until their batch is delivered. Rows are copied once, regardless of the batch count."""

    def __init__(self, records: DataFrame, batch_no: Column):
        scratch_dir = scratch.create_scratch_folder(records.sparkSession, "replay")
        self.delivered = Journal(scratch_dir / "delivered", records.schema)
        self._waiting = scratch_dir / "waiting"
        records.withColumn("batch_no", batch_no).write.partitionBy("batch_no").parquet(
            self._waiting.uri
        )
        self.batches = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names("batch_no=*")
        )

    @classmethod
    def in_order_of(cls, records: DataFrame, order_col: str, batches: int) -> Replay:
        """Create a replay with batches of roughly equal size, ordered by `order_col`."""
        return cls(records, quantile_slices(records, order_col, batches))

    def deliver(self, batch_no: int) -> None:
        if batch_no in self.batches:
            self.delivered.take_over(
                self._waiting / f"batch_no={batch_no}", f"batch-{batch_no}"
            )

    def feed(self, query: StreamingQuery) -> None:
        """Deliver all batches to a running query, waiting for each to be processed, then stop the query."""
        try:
            for batch_no in self.batches:
                self.deliver(batch_no)
                query.processAllAvailable()
        finally:
            query.stop()

    def read(self, *topics: str) -> DataFrame:
        return self.delivered.read().where(F.col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        return self.delivered.stream().where(F.col("topic").isin(*topics))
