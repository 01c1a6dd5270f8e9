"""Message topics between the collector and the loader, backed by Kafka or a shared directory.

Consumers receive `schemas.PUBLISHED_MESSAGE` rows, in which `message_id` orders the versions of a reading. When
versions may span partitions, an additional `arrival` column orders them instead.

Producers supply `topic`, `key`, `body` and `headers`. If a batch may contain several versions of one
reading, they also supply `reading` to identify it and `arrival` to order its versions.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom import schemas
from wattloom.operators.frames import union_all
from wattloom.session import use_wide_row_settings
from wattloom.sources.files import Location
from wattloom.sources.journal import Journal
from wattloom.sources.scratch import temporary_folder


class MessageSource(Protocol):
    def read(self, *topics: str) -> DataFrame:
        """Read all retained messages in the topics, from the earliest offset to the latest."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream the topics, starting at the earliest offset or resuming from a checkpoint."""


class Topics(MessageSource, Protocol):
    def publish(self, messages: DataFrame, batch_label: str) -> None:
        """Append a batch of messages. `batch_label` identifies the batch so that duplicates can be detected."""


@dataclass(frozen=True)
class ConsumerSettings:
    """The starting position when no offsets are saved, and whether to continue when saved offsets have expired."""

    first_position: Literal["earliest", "latest"] = "earliest"
    tolerate_loss: bool = False


class FileTopics:
    """Topics in a shared directory, for a single producer process. A retried batch is published exactly once.

    Each topic has its own directory. Each file is a separate log partition, numbered after all earlier ones, and a
    message ID is its partition followed by its offset. Streams read about `bytes_per_trigger` per micro-batch.
    """

    # `monotonically_increasing_id` puts the row index in the low 33 bits and the task's partition ID above them.
    _OFFSET_BITS = 33

    def __init__(self, location: Location, bytes_per_trigger: int = 256 << 20):
        self.location = location
        self.bytes_per_trigger = bytes_per_trigger
        self._numbering = threading.Lock()
        self._next_partition: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return union_all(self._journal(topic).read() for topic in topics)

    def stream(self, *topics: str) -> DataFrame:
        return union_all(
            self._journal(topic).stream(self.bytes_per_trigger) for topic in topics
        )

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        with self._numbering, temporary_folder(self.location) as temp_dir:
            first_partition = self._first_free_partition()
            batch_dir = temp_dir / batch_label
            numbered = self._numbered(
                _sort_reading_versions(messages), first_partition
            ).withColumn("folder", F.col("topic"))
            with use_wide_row_settings(messages.sparkSession):
                numbered.write.partitionBy("folder").parquet(batch_dir.uri)
            self._next_partition = first_partition + self._partitions_taken(batch_dir)
            for name in batch_dir.names("folder=*"):
                if not (journal := self._journal(name.partition("=")[2])).has(
                    batch_label
                ):
                    journal.take_over(batch_dir / name, batch_label)

    def _journal(self, topic: str) -> Journal:
        return Journal(self.location / topic, schemas.PUBLISHED_MESSAGE)

    def _first_free_partition(self) -> int:
        if self._next_partition is None:
            topics = [
                name.partition("/")[0] for name in self.location.names("[^_]*/batches")
            ]
            self._next_partition = (
                self._partition_after(self.read(*topics), 0) if topics else 0
            )
        return self._next_partition

    def _numbered(self, messages: DataFrame, first_partition: int) -> DataFrame:
        message_id = F.col("message_id")
        position_cols = {
            "partition_no": F.shiftright(message_id, self._OFFSET_BITS).cast("int"),
            "offset_no": message_id % (1 << self._OFFSET_BITS),
            "appended_at": F.current_timestamp(),
        }
        id_expr = F.monotonically_increasing_id() + (
            first_partition << self._OFFSET_BITS
        )
        return (
            messages.withColumn("message_id", id_expr)
            .withColumns(position_cols)
            .select(schemas.PUBLISHED_MESSAGE.names)
        )

    @staticmethod
    def _partitions_taken(batch_dir: Location) -> int:
        """Infer the batch's log partition count from Spark's `part-<task>-...` file names, without reading data."""
        file_names = (
            path.rpartition("/")[2] for path in batch_dir.names("folder=*/part-*")
        )
        return max(
            (int(file_name.split("-")[1]) + 1 for file_name in file_names), default=0
        )

    @staticmethod
    def _partition_after(messages: DataFrame, default: int) -> int:
        return messages.agg(
            F.coalesce(F.max("partition_no") + 1, F.lit(default))
        ).first()[0]


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires the `spark-sql-kafka` package.

    Delivery is at-least-once, which is safe because every consumer writes by key. Set `keyed=False` if an external
    producer publishes without keys. `options` are passed through to the connector and override the defaults set
    here, which cap a micro-batch at one million messages and split large partitions across several tasks.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    settings: ConsumerSettings = ConsumerSettings()
    keyed: bool = True

    def read(self, *topics: str) -> DataFrame:
        offset_range = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        return self._messages(
            self.spark.read.load(
                format="kafka", **self.subscription(*topics) | offset_range
            )
        )

    def stream(self, *topics: str) -> DataFrame:
        return self._messages(
            self.spark.readStream.load(format="kafka", **self.subscription(*topics))
        )

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self._connection()
        )

    def subscription(self, *topics: str) -> dict[str, str]:
        """Return the Kafka connector options for consuming the topics."""
        defaults = {
            "subscribe": ",".join(topics),
            "includeHeaders": "true",
            "startingOffsets": self.settings.first_position,
            "failOnDataLoss": str(not self.settings.tolerate_loss).lower(),
            "maxOffsetsPerTrigger": "1000000",
            "minPartitions": str(2 * self.spark.sparkContext.defaultParallelism),
        }
        return defaults | self._connection()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _messages(self, records: DataFrame) -> DataFrame:
        return (
            from_kafka(records)
            if self.keyed
            else with_arrival_order(from_kafka(records))
        )


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add an `arrival` column that orders an unkeyed topic's messages by timestamp, partition and offset."""
    return messages.withColumn("arrival", F.struct(*schemas.APPEND_POSITION.names))


def _sort_reading_versions(messages: DataFrame) -> DataFrame:
    """Colocate each reading's versions in one partition, oldest first. No other ordering is required."""
    if "arrival" not in messages.columns:
        return messages
    return messages.repartition("reading").sortWithinPartitions("arrival")


_MAX_KAFKA_PARTITIONS = 1 << 16


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A device's messages share a partition, so offsets order their versions."""
    headers = F.transform(
        "headers",
        lambda header: F.struct(header["key"], header["value"].cast("string")),
    )
    deduplicated_headers = F.filter(
        headers,
        lambda header, index: F.array_position(F.col("headers.key"), header["key"])
        == index + 1,
    )
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("body"),
        F.col("key").cast("string").alias("key"),
        F.map_from_entries(deduplicated_headers).alias("headers"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return _sort_reading_versions(messages).select(
        "topic",
        "key",
        F.col("body").alias("value"),
        F.map_entries("headers")
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )
