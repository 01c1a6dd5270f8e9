"""The four telemetry resolution tiers, with their topics and storage policies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from dateutil.relativedelta import relativedelta as age
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.catalog import METRIC_COLUMNS, TOTAL_COLUMNS
from wattloom.functions.epochs import to_epoch_seconds
from wattloom.sources.layouts import (
    DayChunks,
    SubdividedDayChunks,
    TimeChunks,
    YearChunks,
)

LIVE_TOPIC = "raw_data"
DEAD_LETTER_TOPIC = "dead_letter"

# Values of the `source` column.
REALTIME = "realtime"
BACKFILL = "backfill"
DERIVED = "derived"


@dataclass(frozen=True)
class Tier:
    """A resolution tier. `compress_after` and `retain_for` apply only to the serving layer; the lake keeps all data."""

    name: str
    granularity: int
    chunks: TimeChunks
    compress_after: age | None
    retain_for: age

    @property
    def topic(self) -> str:
        return f"{self.name}_data"

    @property
    def is_intraday(self) -> bool:
        return self.granularity == 1

    @property
    def metrics(self) -> tuple[str, ...]:
        return METRIC_COLUMNS if self.is_intraday else TOTAL_COLUMNS

    @property
    def lake_schema(self) -> StructType:
        return schemas.READING if self.is_intraday else schemas.PERIOD_TOTAL

    @property
    def serving_schema(self) -> StructType:
        return (
            schemas.SERVING_READING
            if self.is_intraday
            else schemas.SERVING_PERIOD_TOTAL
        )

    def retained_from(self, now: datetime) -> date:
        """Return the start date of the oldest chunk to keep. A chunk spanning the retention cutoff is kept in full."""
        return self.chunks.holding(to_epoch_seconds(now - self.retain_for))

    def young_from(self, now: datetime) -> date:
        """Return the start date of the oldest chunk that is not yet due for compaction."""
        return (
            self.chunks.holding(to_epoch_seconds(now - self.compress_after))
            if self.compress_after
            else date.min
        )


INTRADAY = Tier(
    "h1", 1, SubdividedDayChunks(), compress_after=age(days=7), retain_for=age(days=7)
)
DAILY = Tier(
    "h2", 2, DayChunks(30), compress_after=age(days=90), retain_for=age(days=365)
)
MONTHLY = Tier(
    "h3", 3, YearChunks(1), compress_after=age(years=1), retain_for=age(years=5)
)
YEARLY = Tier("h4", 4, YearChunks(10), compress_after=None, retain_for=age(years=20))

PERIOD_TIERS = (DAILY, MONTHLY, YEARLY)
TIERS = (INTRADAY, *PERIOD_TIERS)

PERIOD_TOPICS = tuple(tier.topic for tier in PERIOD_TIERS)
DATA_TOPICS = (LIVE_TOPIC, INTRADAY.topic, *PERIOD_TOPICS)


def get_tier_by_name(name: str) -> Tier:
    for tier in TIERS:
        if tier.name == name:
            return tier
    raise ValueError(
        f"unknown tier {name!r}; choose from {', '.join(tier.name for tier in TIERS)}"
    )
