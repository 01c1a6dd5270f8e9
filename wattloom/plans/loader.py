"""Orchestration of batch and streaming loads from topics into the warehouse."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from wattloom.parallel import TierFailures, for_each_tier, run_concurrently
from wattloom.plans import sync
from wattloom.plans.load import load_intraday, load_periods
from wattloom.plans.repair import patch_intraday
from wattloom.sources.topics import MessageSource
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming import runner
from wattloom.streaming.dual_write import DualWriter
from wattloom.tiers import INTRADAY, LIVE_TOPIC, TIERS, Tier


@dataclass(frozen=True)
class LoaderSettings:
    """With `reconcile`, a sync also backfills rows below serving's high-water mark, but must scan all retained keys.

    With `patch_history`, intraday history fills null metrics and missing readings instead of overwriting lake rows.
    """

    batch_seconds: float = 30
    sync_seconds: float = 300
    reconcile: bool = False
    patch_history: bool = False


class Loader:
    """Warehouse loader. Each run replays history from the beginning and resumes the live stream from its checkpoint."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: MessageSource,
        settings: LoaderSettings | None = None,
    ):
        self.warehouse = warehouse
        self.source = source
        self.settings = settings or LoaderSettings()
        self._writer = DualWriter(warehouse)
        self._checkpoint = warehouse.checkpoint("live")
        # Serialize micro-batch writes and syncs, since a Parquet table supports only one writer at a time.
        self._turn = threading.Lock()

    def catch_up(self) -> TierFailures:
        """Load all messages published so far, sync serving and return the tiers that failed."""
        failures = self._load_history()
        runner.catch_up(
            self.source.stream(LIVE_TOPIC), self._write_batch, self._checkpoint
        )
        return failures | self.sync()

    def follow(self) -> None:
        """Load history, then stream the live topic until the query is stopped or a lake write fails."""
        self._load_history()
        stream = self.source.stream(LIVE_TOPIC)
        query = runner.follow(
            stream, self._write_batch, self._checkpoint, self.settings.batch_seconds
        )
        try:
            while not query.awaitTermination(self.settings.sync_seconds):
                self.sync()
        finally:
            query.stop()

    def sync(self) -> TierFailures:
        with self._turn:
            return for_each_tier(self.warehouse.root.spark, self._sync_tier, TIERS)

    def _load_history(self) -> TierFailures:
        self.warehouse.ensure()
        load_period_tiers = partial(load_periods, self.warehouse, self.source)
        failures, _ = run_concurrently(
            self.warehouse.root.spark, load_period_tiers, self._load_intraday
        )
        return failures

    def _load_intraday(self) -> None:
        if self.settings.patch_history:
            patch_intraday(self.warehouse, self.source)
            self._sync_tier(INTRADAY)
        else:
            load_intraday(self.warehouse, self.source)

    def _write_batch(self, messages: DataFrame, batch_id: int) -> None:
        with self._turn:
            self._writer(messages, batch_id)

    def _sync_tier(self, tier: Tier) -> None:
        lake = self.warehouse.lake[tier]
        serving = self.warehouse.serving[tier]
        if self.settings.reconcile:
            sync.reconcile(lake, serving, tier, datetime.now(UTC))
        else:
            sync.sync_above_high_water_mark(lake, serving, tier)
