"""Disaster recovery: rebuild the lake from landed responses when it is lost and topic retention has expired."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.operators import history, live
from wattloom.operators.frames import conform_to_schema
from wattloom.parallel import TierFailures, for_each_tier, run_concurrently
from wattloom.plans.history_backfill import rejected_response_table
from wattloom.plans.live_ingest import dead_letter_table
from wattloom.schemas import BIGINT, INT, KEY, STRING, TIMESTAMP, schema
from wattloom.sources.files import Location
from wattloom.sources.layouts import DayChunks
from wattloom.sources.scratch import staged
from wattloom.sources.tables import ChunkedTable
from wattloom.sources.warehouse import Warehouse
from wattloom.tiers import TIERS, Tier


def rebuild_lake(
    warehouse: Warehouse, responses: DataFrame, polls: DataFrame
) -> TierFailures:
    """Rebuild every tier from the valid history responses and polls, and quarantine the invalid ones.

    Live readings take precedence over history rows with the same key. The rebuild is idempotent, makes no API
    requests and does not advance any cursor. Returns the tiers that failed.
    """
    root = warehouse.root
    with (
        staged(history.validate_responses(responses)) as validated_responses,
        staged(live.validate_polls(polls.drop("device_list"))) as validated_polls,
        staged(history.merge_to_lake_rows(validated_responses)) as history_df,
    ):
        run_concurrently(
            root.spark,
            lambda: rejected_response_table(root).insert_absent(
                validated_responses.where(history.is_rejected())
            ),
            lambda: unroutable_record_table(root).insert_absent(
                history.rejected_records(validated_responses)
            ),
            lambda: dead_letter_table(root).insert_absent(
                live.dead_letters(validated_polls)
            ),
        )

        def write_tier(tier: Tier) -> None:
            df = conform_to_schema(
                history_df.where(history_df["granularity"] == tier.granularity),
                tier.lake_schema,
            )
            if tier.is_intraday:
                live_df = live.to_lake_rows(validated_polls, "poll_id").select(
                    df.columns
                )
                df = df.join(live_df, list(KEY), "left_anti").unionByName(live_df)
            warehouse.lake[tier].ensure()
            warehouse.lake[tier].upsert(df)

        return for_each_tier(root.spark, write_tier, TIERS)


def unroutable_record_table(root: Location) -> ChunkedTable:
    """Return the quarantine table for unroutable records, partitioned by fetch date.

    These records come from valid history responses but have no matching tier or no parsable time.
    """
    table_schema = schema(
        response_id=BIGINT,
        record_no=INT,
        fetched_at=TIMESTAMP,
        device_sn=STRING,
        reason=STRING,
        record=STRING,
    )
    layout = DayChunks(1, "unix_seconds(fetched_at)")
    table = ChunkedTable(
        root / "quarantine" / "records",
        table_schema,
        layout,
        key=("response_id", "record_no"),
    )
    table.ensure()
    return table
