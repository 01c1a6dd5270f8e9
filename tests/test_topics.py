"""Tests for publishing and consuming messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import sorted_tuples
from wattloom.catalog import POWER
from wattloom.operators import messages
from wattloom.parallel import parallel_map
from wattloom.schemas import KEY
from wattloom.sources.topics import ConsumerSettings, FileTopics, from_kafka, to_kafka
from wattloom.streaming import runner
from wattloom.streaming.offsets import OffsetConsumer, OffsetsExpiredError


def _make_reading_versions(spark, *powers: float):
    """Build one message per power value for the same reading, using power as the arrival order."""
    readings_df = make.readings(
        spark, *(make.reading("A", 1, float(power)) for power in powers)
    ).repartition(3)
    return messages.encode(
        readings_df,
        F.lit("raw_data"),
        messages.live_body(),
        origin=[POWER],
        reading=KEY,
    )


def test_message_ids_follow_arrival_order_within_batch_and_across_restarts(spark, root):
    FileTopics(root).publish(_make_reading_versions(spark, 3, 1, 4, 2), "first")
    reopened = FileTopics(root)
    reopened.publish(_make_reading_versions(spark), "empty")
    reopened.publish(_make_reading_versions(spark, 6, 5), "second")
    reopened.publish(_make_reading_versions(spark, 9), "first")
    consumed_rows = sorted_tuples(
        messages.decode(reopened.read("raw_data")), "message_id", POWER
    )
    assert [power for _, power in consumed_rows] == [1, 2, 3, 4, 5, 6]
    assert reopened.read("h1_data").isEmpty()


def test_concurrently_published_batches_get_distinct_message_ids(spark, root):
    topics = FileTopics(root)
    parallel_map(
        spark,
        lambda label: topics.publish(_make_reading_versions(spark, 1, 2), label),
        "abcd",
    )
    assert topics.read("raw_data").select("message_id").distinct().count() == 8


def test_kafka_format_round_trip_preserves_order_body_and_headers(spark):
    # Simulate the metadata columns that the broker would add.
    kafka_df = to_kafka(_make_reading_versions(spark, 2, 3, 1)).withColumns(
        {
            "partition": F.lit(4),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
        }
    )
    consumed_df = messages.decode(from_kafka(kafka_df)).orderBy("message_id")
    assert [(row.key, row[POWER], row.headers) for row in consumed_df.collect()] == [
        ("A", power, {POWER: str(power)}) for power in (1.0, 2.0, 3.0)
    ]


def test_backlog_is_fully_consumed_in_order_across_triggers(spark, root):
    topics = FileTopics(root / "topics", bytes_per_trigger=1)
    batches = []
    for power in (1, 2, 3):
        topics.publish(_make_reading_versions(spark, power), f"batch-{power}")

    def consume(batch_df, batch_id: int) -> None:
        batches.append(sorted_tuples(messages.decode(batch_df, [POWER]), POWER))

    runner.catch_up(topics.stream("raw_data"), consume, root / "position")
    assert batches == [[(1,)], [(2,)], [(3,)]]


def test_saved_offset_overrides_starting_offset_and_expiry_raises_unless_data_loss_is_allowed(
    spark, root
):
    def seek(first_offset: int, end_offset: int, *settings) -> OffsetConsumer:
        consumer = OffsetConsumer(root, ConsumerSettings(*settings))
        consumer.seek(
            spark.createDataFrame(
                [(0, first_offset, end_offset)],
                "partition_no int, first_offset long, end_offset long",
            )
        )
        return consumer

    seek(2, 5, "latest")
    consumer = seek(3, 9, "earliest")
    with pytest.raises(OffsetsExpiredError, match="3 offsets"):
        seek(8, 9, "latest")
    assert (
        sorted_tuples(consumer.positions.read()),
        sorted_tuples(consumer.lost.read()),
    ) == ([(0, 5)], [])
    seek(8, 9, "latest", True)
    assert (
        sorted_tuples(consumer.positions.read()),
        sorted_tuples(consumer.lost.read()),
    ) == ([(0, 8)], [(0, 5, 8)])


def test_encode_stored_limits_rows_per_partition(spark):
    row_count = 150_000 * spark.sparkContext.defaultParallelism
    template_df = F.broadcast(
        make.readings(spark, make.reading("A", 0)).drop("collection_time")
    )
    encoded_df = messages.encode_stored(
        spark.range(row_count).toDF("collection_time").crossJoin(template_df)
    )
    partition_sizes = [
        size
        for _, size in encoded_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 110_000
