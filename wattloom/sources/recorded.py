"""Replay recorded history responses to rerun a backfill without calling the device service."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.schemas import REQUEST_KEY
from wattloom.sources.scratch import materialize

_PERIOD_KEY = ["granularity", "period_label"]


class HistoryService(Protocol):
    def fetch(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Return at most one `schemas.HISTORY_RESPONSE` row per request."""


@dataclass(frozen=True)
class RecordedHistoryService:
    """Replays the n-th recorded response for attempt n of a request, ordered newest or oldest first.

    If at most `max_broadcast_requests` requests have a response, only their payloads are shuffled. Otherwise,
    responses are prefiltered by period, since the number of periods to broadcast is independent of fleet size.
    """

    responses: DataFrame
    newest_first: bool = True
    max_broadcast_requests: int = 500_000

    def fetch(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        order = F.desc("response_id") if self.newest_first else F.asc("response_id")
        key = list(REQUEST_KEY)
        # Force a sort-merge join: Spark estimates the requests' size from their source cursors and would broadcast them.
        matched_keys = materialize(
            self.responses.select(key)
            .distinct()
            .join(requests.hint("merge"), key)
            .select(key)
        )
        filter_key = (
            key if matched_keys.count() <= self.max_broadcast_requests else _PERIOD_KEY
        )
        candidates = self.responses.join(
            F.broadcast(matched_keys.select(filter_key).distinct()),
            filter_key,
            "left_semi",
        )
        # Spark pushes the rank limit below the shuffle, so each task keeps at most `attempt` rows per request.
        ranked = candidates.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy(order))
        )
        return (
            ranked.where(F.col("rank") == attempt)
            .drop("rank")
            .join(matched_keys.hint("merge"), key, "left_semi")
        )
