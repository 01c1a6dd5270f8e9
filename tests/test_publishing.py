"""Test publishing with synthetic polls and messages."""

from __future__ import annotations

from tests import builders as make
from tests.builders import sorted_tuples
from tests.scans import record_scans
from wattloom import schemas
from wattloom.plans.live_ingest import LiveIngest
from wattloom.sources.topics import FileTopics


def test_ingest_computes_rejections_once_without_rereading_messages(spark, root):
    ingest = LiveIngest(root, FileTopics(root / "topics"))
    with record_scans() as scans:
        ingest(
            make.polls(
                spark, make.live_payload(make.entry("A"), make.entry("B", dataList=[]))
            ),
            0,
        )
    # One scan each for readings, rejected records, unmapped names and outcomes.
    assert [
        sum(column in scan.columns for scan in scans) for column in ("entries", "body")
    ] == [4, 0]


def test_null_empty_and_duplicate_polls_are_routed_to_topics_and_quarantine(
    spark, root
):
    mixed_poll = make.poll(
        0, make.live_payload(make.entry("A"), make.entry("B", dataList=[]))
    )
    invalid_polls = [
        make.poll(1, None),
        make.poll(2, "", fetched_at=None),
        make.poll(3, "", http_status=None),
    ]
    ingest = LiveIngest(root, FileTopics(root / "topics"))
    ingest(make.polls(spark), 0)
    ingest(
        make.dataframe(
            spark, [mixed_poll, mixed_poll, *invalid_polls], schemas.LIVE_POLL
        ),
        1,
    )
    assert sorted_tuples(ingest.topics.read("raw_data"), "key") == [("A",), ("A",)]
    assert sorted_tuples(ingest.topics.read("dead_letter"), "key") == [
        ("B",),
        ("B",),
        (None,),
        (None,),
    ]
    quarantined = sorted_tuples(ingest.dead_letters.read(), "poll_id", "payload")
    assert quarantined == [
        (0, mixed_poll["payload"]),
        (0, mixed_poll["payload"]),
        (1, None),
        (2, ""),
    ]


def test_partition_numbers_continue_from_last_non_empty_task(spark, root):
    topic_expr = "if(id = 3, 'h1-data', 'raw_data') as topic"
    columns = (topic_expr, "'A' as key", "binary('') as body", "map('', '') as headers")
    one_row_per_task_df = spark.range(5, numPartitions=5)
    topics = FileTopics(root)
    for label, predicate in (
        ("first", "id in (1, 3)"),
        ("empty", "id < 0"),
        ("second", "id = 0"),
        ("third", "id = 0"),
    ):
        topics.publish(one_row_per_task_df.where(predicate).selectExpr(*columns), label)
    assert sorted_tuples(topics.read("raw_data", "h1-data"), "partition_no") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
