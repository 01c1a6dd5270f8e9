"""From stored cursors to the history topics."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom import schemas
from wattloom.catalog import METRIC_GROUPS
from wattloom.operators import backfill, history, messages
from wattloom.operators.backfill import CURSOR_KEY
from wattloom.operators.frames import union_all
from wattloom.operators.keyed import latest_per_key
from wattloom.parallel import TierFailures, for_each_tier, run_concurrently
from wattloom.schemas import KEY, REQUEST_KEY
from wattloom.sources.files import Location
from wattloom.sources.journal import Journal
from wattloom.sources.layouts import DayChunks, HashBuckets
from wattloom.sources.recorded import HistoryService
from wattloom.sources.scratch import staged
from wattloom.sources.tables import ChunkedTable, ParquetTable
from wattloom.sources.topics import Topics
from wattloom.tiers import TIERS, Tier

_ORIGIN_COLUMNS = ("period_label", "requested_sn")


@dataclass(frozen=True)
class BackfillSettings:
    """A granularity missing from `default_starts` is not backfilled; `attempts` is the limit per request.

    Progress is saved after about `requests_per_window` requests, or after each period if the fleet needs more for one.
    A tier whose backlog would need more than `max_windows` such windows is divided into that many larger ones.
    """

    today: date = field(default_factory=lambda: datetime.now(UTC).date())
    default_starts: Mapping[int, date] = field(
        default_factory=backfill.DEFAULT_STARTS.copy
    )
    attempts: int = 3
    requests_per_window: int = 100_000
    max_windows: int = backfill.MAX_WINDOWS


class HistoryBackfill:
    """Fetches every due period of the fleet, a window of periods at a time.

    Each window is landed, published and only then marked in the cursors. A run that stops half way therefore
    resumes at the window it stopped in, and never skips a period.
    """

    def __init__(
        self,
        root: Location,
        service: HistoryService,
        topics: Topics,
        settings: BackfillSettings,
    ):
        self.service = service
        self.topics = topics
        self.settings = settings
        self.responses = response_journal(root)
        self.cursors = cursor_table(root)
        self.refused = rejected_response_table(root)
        # Tiers take turns at the service, so that its load stays bounded. The rest of their work overlaps.
        self._turn = threading.Lock()

    def run(self, devices: DataFrame, tiers: Sequence[Tier] = TIERS) -> TierFailures:
        """Backfill the tiers and return those that failed, whose cursors stay at their last finished window."""
        tiers = [
            tier for tier in tiers if tier.granularity in self.settings.default_starts
        ]
        if not tiers:
            return {}
        with staged(
            self.starts(devices, tiers).withColumn("is_unbroken", F.lit(True))
        ) as starts:
            return for_each_tier(
                devices.sparkSession, partial(self._run_tier, starts), tiers
            )

    def starts(self, devices: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
        defaults = {
            tier.granularity: self.settings.default_starts[tier.granularity]
            for tier in tiers
        }
        return backfill.resolve_cursors(devices, self.cursors.read(), defaults)

    def progress(self, devices: DataFrame) -> DataFrame:
        """Per device and granularity, the `start_label` of the next run and its `messages` that the topics hold."""
        published = union_all(
            self.topics.read(tier.topic).select(
                messages.header("requested_sn"), F.lit(tier.granularity).alias("tier")
            )
            for tier in TIERS
        )
        counts = published.toDF(*CURSOR_KEY).groupBy(*CURSOR_KEY).count()
        reached = self.starts(devices).join(counts, list(CURSOR_KEY), "left")
        return reached.select(
            *CURSOR_KEY, "start_label", F.zeroifnull("count").alias("messages")
        )

    def requests(self, starts: DataFrame, periods: int | None = None) -> DataFrame:
        return backfill.build_requests(
            backfill.due_periods(starts, self.settings.today, periods)
        )

    @contextmanager
    def fetched(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Each request's last response, judged and with its `attempt`. Only failed requests are repeated.

        Responses are landed before anything reads them, so no recomputation can call the service again.
        """
        with ExitStack() as stages:
            received: list[DataFrame] = []
            pending = requests
            for attempt in range(1, self.settings.attempts + 1):
                label = f"fetch-{uuid.uuid4().hex}"
                with self._turn:
                    self.responses.add(self.service.fetch(pending, attempt), label)
                judged = stages.enter_context(
                    staged(history.validate_responses(self.responses.read(label)))
                )
                received.append(judged.withColumn("attempt", F.lit(attempt)))
                failed = judged.where(F.col("verdict") != history.OK)
                if attempt == self.settings.attempts or failed.isEmpty():
                    break
                pending = backfill.build_retry_requests(failed)
            yield (
                received[0]
                if len(received) == 1
                else latest_per_key(union_all(received), "attempt", REQUEST_KEY)
            )

    def save_cursors(self, advanced: DataFrame) -> None:
        self.cursors.upsert(advanced.where(F.col("periods_done") > 0))

    def _run_tier(self, starts: DataFrame, tier: Tier) -> None:
        """After a device's first unfinished period its later ones are still fetched, but its cursor stays."""
        today = self.settings.today
        starts = starts.where(F.col("granularity") == tier.granularity)
        periods = self.settings.requests_per_window // (
            len(METRIC_GROUPS) if tier.is_intraday else 1
        )
        with ExitStack() as stages:
            for length in backfill.window_lengths(
                starts, today, periods, self.settings.max_windows
            ):
                with stages.pop_all(), self.fetched(
                    self.requests(starts, length)
                ) as answers:
                    # Unlike `isEmpty`, this stops at the first file that has a row.
                    is_answered = answers.select("granularity").first() is not None
                    if is_answered:
                        self._publish(tier, answers)
                    advanced = backfill.advance_cursors(
                        starts, answers, today, "start_day", "is_unbroken"
                    )
                    progress = stages.enter_context(staged(advanced))
                if is_answered:
                    self.save_cursors(progress.where("is_unbroken"))
                is_unbroken = F.col("is_unbroken") & (F.col("periods_done") == length)
                unfinished = progress.where(F.col("periods_due") > length)
                starts = backfill.advance_starts(
                    unfinished.withColumn("is_unbroken", is_unbroken), length
                )

    def _publish(self, tier: Tier, answers: DataFrame) -> None:
        """The malformed answers are picked out once, for both their dead letters and the quarantine."""
        with staged(
            answers.where(history.is_rejected()).select(self.refused.schema.names)
        ) as refused:
            run_concurrently(
                answers.sparkSession,
                partial(
                    self.topics.publish,
                    _messages(tier, answers, refused),
                    f"{tier.name}-{uuid.uuid4().hex}",
                ),
                partial(self.refused.insert_absent, refused),
            )


def _messages(tier: Tier, answers: DataFrame, refused: DataFrame) -> DataFrame:
    rows = history.merge_period_responses(answers, tier.metrics)
    letters = refused.selectExpr(
        "device_sn",
        "device_sn as requested_sn",
        "period_label",
        "payload",
        "verdict as error_code",
        "error as _error",
    )
    published = messages.encode(
        rows,
        F.lit(tier.topic),
        messages.history_body(tier.metrics),
        _ORIGIN_COLUMNS,
        reading=KEY,
    )
    return published.unionByName(messages.encode_dead_letters(letters, _ORIGIN_COLUMNS))


def response_journal(root: Location) -> Journal:
    """Every history response as it was received, with its request."""
    return Journal(root / "history_responses", schemas.HISTORY_RESPONSE)


def cursor_table(root: Location) -> ParquetTable:
    table = ParquetTable(
        root / "cursors", schemas.CURSOR, HashBuckets("granularity", 16), CURSOR_KEY
    )
    table.ensure()
    return table


def rejected_response_table(root: Location) -> ChunkedTable:
    """Malformed history responses with their payload and error, by the day they were fetched."""
    table = ChunkedTable(
        root / "quarantine" / "history",
        schemas.schema(
            schemas.HISTORY_RESPONSE, verdict=schemas.STRING, error=schemas.STRING
        ),
        DayChunks(1, "unix_seconds(fetched_at)"),
        key=(*REQUEST_KEY, "response_id"),
    )
    table.ensure()
    return table
