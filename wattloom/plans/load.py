"""Batch loads from topics into the warehouse. All loads are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.operators import live
from wattloom.operators.frames import repartition_across_cores
from wattloom.operators.keyed import latest_per_key
from wattloom.operators.messages import (
    body_text,
    decode,
    invalid_messages,
    valid_messages,
)
from wattloom.operators.pruning import prune_to_batch
from wattloom.parallel import TierFailures, for_each_tier
from wattloom.plans.sync import sync_above_high_water_mark, with_time_column
from wattloom.schemas import KEY, MESSAGE
from wattloom.sources.scratch import materialize, staged
from wattloom.sources.topics import MessageSource
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import (
    DEAD_LETTER_TOPIC,
    INTRADAY,
    PERIOD_TIERS,
    PERIOD_TOPICS,
    Tier,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DecodedBatch:
    """Decoded messages, deduplicated by topic and key. `topics` holds the topics with at least one valid message."""

    decoded: DataFrame
    topics: set[str]
    has_unusable: bool

    def rows(self, topic: str) -> DataFrame:
        """Return the topic's latest valid message per key, with the key's message count in `messages`."""
        return valid_messages(self.decoded).where(F.col("topic") == topic)

    def quarantine(self, warehouse: Warehouse) -> None:
        if self.has_unusable:
            warehouse.refused_messages.insert_absent(invalid_messages(self.decoded))


@contextmanager
def prepare_batch(
    messages: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> Iterator[DecodedBatch]:
    """Decode, deduplicate and count messages in one pass. Invalid messages are grouped by ID so that each is kept."""
    is_invalid = F.isnotnull("reason")
    invalid_message_id = F.when(is_invalid, F.col("message_id"))
    order_column = "arrival" if "arrival" in messages.columns else "message_id"
    decoded = decode(messages.drop("key", "headers"), metrics).withColumn(
        "alone", invalid_message_id
    )
    with staged(
        latest_per_key(
            decoded,
            order_column,
            ("topic", *KEY, "alone"),
            also=[F.count("*").alias("messages")],
        )
    ) as df:
        counts = (
            df.groupBy("topic").agg(F.sum("messages"), F.count_if(is_invalid)).collect()
        )
        for topic, total, invalid in counts:
            log.info("%s: %d messages, %d of them unusable", topic, total, invalid)
        loadable_topics = {topic for topic, total, invalid in counts if total > invalid}
        yield DecodedBatch(
            df, loadable_topics, has_unusable=any(invalid for _, _, invalid in counts)
        )


def load_periods(warehouse: Warehouse, source: MessageSource) -> TierFailures:
    """Load the daily, monthly and yearly topics, upserting into the lake and inserting only new keys into serving."""
    spark = warehouse.root.spark
    with prepare_batch(source.read(*PERIOD_TOPICS), TOTAL_COLUMNS) as batch:
        tiers = [tier for tier in PERIOD_TIERS if tier.topic in batch.topics]

        def load_tier(tier: Tier) -> None:
            warehouse.lake[tier].upsert(batch.rows(tier.topic))
            warehouse.serving[tier].insert_absent(
                with_time_column(batch.rows(tier.topic))
            )

        batch.quarantine(warehouse)
        return for_each_tier(spark, load_tier, tiers)


def load_intraday(warehouse: Warehouse, source: MessageSource) -> None:
    """Upsert intraday history into the lake and sync serving. Matching rows, even live ones, are fully overwritten."""
    with prepare_batch(source.read(INTRADAY.topic)) as batch:
        batch.quarantine(warehouse)
        if INTRADAY.topic in batch.topics:
            warehouse.lake[INTRADAY].upsert(batch.rows(INTRADAY.topic))
    sync_above_high_water_mark(
        warehouse.lake[INTRADAY], warehouse.serving[INTRADAY], INTRADAY
    )


def replay_dead_letters(warehouse: Warehouse, source: MessageSource) -> DataFrame:
    """Judge dead letters again with unknown members tolerated, and add the readings that the lake lacks.

    Returns the keys that were added. What is still refused goes to the quarantine with its reason.
    """
    lake = warehouse.lake[INTRADAY]
    dead_letters = repartition_across_cores(
        source.read(DEAD_LETTER_TOPIC), "message_id"
    )
    cleaned = dead_letters.withColumn("payload", live.drop_unknown_fields(body_text()))
    with staged(live.validate_envelopes(cleaned).drop("payload")) as validated:
        warehouse.refused_dead_letters.insert_absent(
            live.extract_rejections(validated, *MESSAGE.names)
        )
        existing = prune_to_batch(lake.read(), validated.select(F.inline("entries")))
        missing = materialize(
            live.to_lake_rows(validated, "message_id").join(
                existing, list(KEY), "left_anti"
            )
        )
    lake.insert_absent(missing)
    return missing.select(*KEY)
