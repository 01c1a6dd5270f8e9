"""Ingest landed polls into the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators import live, messages
from wattloom.parallel import run_concurrently
from wattloom.schemas import BIGINT, INT, KEY, STRING, TIMESTAMP, schema
from wattloom.sources.files import Location
from wattloom.sources.journal import Journal
from wattloom.sources.layouts import DayChunks
from wattloom.sources.scratch import staged
from wattloom.sources.tables import ChunkedTable
from wattloom.sources.topics import Topics
from wattloom.tiers import LIVE_TOPIC

_ORIGIN_COLUMNS = ("poll_id", "entry_no")

_DEAD_LETTER_SCHEMA = schema(
    poll_id=BIGINT,
    entry_no=INT,
    device_sn=STRING,
    error_code=STRING,
    payload=STRING,
    _error=STRING,
    fetched_at=TIMESTAMP,
)
_UNMAPPED_NAME_SCHEMA = schema(
    api_name=STRING,
    point_count=BIGINT,
    numeric_points=BIGINT,
    device_count=BIGINT,
    first_time=BIGINT,
    last_time=BIGINT,
)


class LiveIngest:
    """Publishes valid readings, quarantines rejected records and stores the outcome of every poll.

    Invalid input never fails the job, and replaying a batch with the same label is idempotent.
    """

    def __init__(self, root: Location, topics: Topics):
        self.topics = topics
        self.outcomes = Journal(
            root / "poll_outcomes",
            schema(poll_id=BIGINT, fetched_at=TIMESTAMP, outcome=STRING),
        )
        self.unmapped_names = Journal(root / "unmapped_names", _UNMAPPED_NAME_SCHEMA)
        self.dead_letters = dead_letter_table(root)

    def __call__(self, polls_df: DataFrame, batch_id: int) -> None:
        self.ingest(polls_df, f"polls-{batch_id}")

    def ingest(self, polls_df: DataFrame, label: str) -> None:
        with (
            staged(live.validate_polls(polls_df.drop("device_list"))) as validated_df,
            staged(live.dead_letters(validated_df)) as rejected_df,
        ):
            readings_df = live.readings(validated_df, "poll_id")
            messages_df = messages.encode(
                readings_df,
                F.lit(LIVE_TOPIC),
                messages.live_body(),
                _ORIGIN_COLUMNS,
                reading=KEY,
            )
            run_concurrently(
                polls_df.sparkSession,
                lambda: self.topics.publish(
                    messages_df.union(
                        messages.encode_dead_letters(rejected_df, _ORIGIN_COLUMNS)
                    ),
                    label,
                ),
                lambda: self.dead_letters.insert_absent(rejected_df),
                lambda: self.unmapped_names.add(
                    live.unmapped_names(validated_df), label
                ),
                lambda: self.outcomes.add(validated_df, label),
            )


def dead_letter_table(root: Location) -> ChunkedTable:
    """Return the quarantine table of rejected envelopes and entries with their full payload, partitioned by fetch date."""
    daily_layout = DayChunks(1, "unix_seconds(fetched_at)")
    table = ChunkedTable(
        root / "quarantine" / "polls",
        _DEAD_LETTER_SCHEMA,
        daily_layout,
        key=_ORIGIN_COLUMNS,
    )
    table.ensure()
    return table
