"""Collector job that ingests data from the device service into the topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.operators.messages import header
from wattloom.parallel import TierFailures
from wattloom.plans.history_backfill import BackfillSettings, HistoryBackfill
from wattloom.plans.live_ingest import LiveIngest
from wattloom.sources.device_api import DeviceApi
from wattloom.sources.files import Location
from wattloom.sources.recorded import HistoryService
from wattloom.sources.topics import Topics
from wattloom.streaming.poller import POLL_INTERVAL_SECONDS, Poller
from wattloom.tiers import DATA_TOPICS, DEAD_LETTER_TOPIC


class Collector:
    """Backfills all tiers, then ingests live readings. Stores cursors, landed responses and quarantine tables under `root`."""

    def __init__(
        self,
        root: Location,
        history: HistoryService,
        topics: Topics,
        settings: BackfillSettings,
    ):
        self.root = root
        self.topics = topics
        self.backfill = HistoryBackfill(root, history, topics, settings)
        self.live = LiveIngest(root, topics)

    def run(
        self, devices_df: DataFrame, polls_df: DataFrame, label: str
    ) -> TierFailures:
        """Run the backfill, then ingest previously landed polls. Return the tiers whose backfill failed."""
        failures = self.backfill.run(devices_df)
        self.live.ingest(polls_df, label)
        return failures

    def follow(
        self,
        api: DeviceApi,
        get_devices: Callable[[], DataFrame],
        poll_seconds: float = POLL_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Run the backfill, then poll and ingest until the returned query is stopped."""
        self.backfill.run(get_devices())
        return Poller(self.root, api, get_devices, on_landed=self.live).start(
            poll_seconds
        )

    def published_counts(self) -> DataFrame:
        """Count messages per topic and requested device; dead letters are counted under an empty serial number."""
        device_sn = F.when(F.col("topic") == DEAD_LETTER_TOPIC, "").otherwise(
            F.coalesce(header("requested_sn"), "key")
        )
        published_df = self.topics.read(*DATA_TOPICS, DEAD_LETTER_TOPIC)
        return published_df.groupBy("topic", device_sn.alias("device_sn")).agg(
            F.count("*").alias("messages")
        )
