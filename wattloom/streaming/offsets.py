"""Offset tracking for a partitioned log, including starting offsets and handling of expired offsets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.schemas import BIGINT, INT, schema
from wattloom.sources.files import Location
from wattloom.sources.layouts import HashBuckets
from wattloom.sources.scratch import staged
from wattloom.sources.tables import ParquetTable
from wattloom.sources.topics import ConsumerSettings
from wattloom.streaming import runner

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "partition_no"


class OffsetsExpiredError(RuntimeError):
    """Raised when messages expired from the log before they were consumed."""


class OffsetConsumer:
    """Tracks one topic's committed offsets (`positions`) and expired ranges (`lost`) per partition under `root`.

    `retained_offsets` is a snapshot of the log's available ranges: `partition_no`, `first_offset` and `end_offset`.
    """

    def __init__(self, root: Location, settings: ConsumerSettings):
        self.settings = settings
        self._checkpoint = root / "checkpoint"
        single_bucket = HashBuckets(_PARTITION_COLUMN, 1)
        positions_schema = schema(partition_no=INT, next_offset=BIGINT)
        lost_schema = schema(partition_no=INT, first_offset=BIGINT, end_offset=BIGINT)
        self.positions = ParquetTable(
            root / "positions", positions_schema, single_bucket, [_PARTITION_COLUMN]
        )
        self.lost = ParquetTable(
            root / "lost",
            lost_schema,
            single_bucket,
            [_PARTITION_COLUMN, "first_offset"],
        )
        self.positions.ensure()
        self.lost.ensure()

    def seek(self, retained_offsets: DataFrame) -> None:
        """Seek to each partition's committed offset, or to the configured starting position if it has none.

        If the settings tolerate data loss, an expired offset is reset to the earliest retained offset and the lost
        range is recorded. Otherwise `OffsetsExpiredError` is raised and nothing is written.
        """
        committed = F.col("next_offset")
        earliest = F.col("first_offset")
        with staged(
            retained_offsets.join(self.positions.read(), _PARTITION_COLUMN, "left")
        ) as offsets:
            lost = (
                offsets.where(committed < earliest)
                .select(_PARTITION_COLUMN, committed, earliest)
                .toDF(*self.lost.schema.names)
            )
            if lost_count := lost.selectExpr("sum(end_offset - first_offset)").first()[
                0
            ]:
                if not self.settings.tolerate_loss:
                    raise OffsetsExpiredError(
                        f"{lost_count} offsets expired before they were consumed"
                    )
                log.warning("%d offsets expired before they were consumed", lost_count)
                self.lost.upsert(lost)
            initial = (
                F.col("end_offset")
                if self.settings.first_position == "latest"
                else earliest
            )
            self.positions.upsert(
                offsets.withColumn(
                    "next_offset", F.greatest(F.coalesce(committed, initial), earliest)
                )
            )

    def catch_up(self, stream: DataFrame, handler: runner.BatchHandler) -> None:
        """Process messages from the committed offsets onward, committing only after `handler` succeeds."""

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            joined = messages.join(
                F.broadcast(self.positions.read()), _PARTITION_COLUMN, "left"
            )
            pending = joined.where(
                F.col("offset_no") >= F.coalesce("next_offset", "offset_no")
            ).drop("next_offset")
            handler(pending, batch_id)
            with staged(
                pending.groupBy(_PARTITION_COLUMN).agg(
                    (F.max("offset_no") + 1).alias("next_offset")
                )
            ) as next_offsets:
                self.positions.upsert(next_offsets)

        runner.catch_up(stream, process_batch, self._checkpoint)
