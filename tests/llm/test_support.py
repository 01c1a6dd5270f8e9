from __future__ import annotations

import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from tests.llm.corpora import EDGE_CASE_TEXTS
from wattloom.llm.support import arrays, tally
from wattloom.llm.support.batches import slice_by_size
from wattloom.llm.support.components import connected_components
from wattloom.llm.support.joins import skew_aware_join
from wattloom.llm.support.planes import pack, unpack
from wattloom.llm.support.shipping import ship_library
from wattloom.llm.support.storage import Workspace
from wattloom.llm.support.words import TokenizedTexts, split_terms, split_words
from wattloom.sources.files import Location


def decode_words(words: TokenizedTexts) -> list[list[str]]:
    return arrays.list_array(
        words.vocabulary.take(words.index), words.counts
    ).to_pylist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.integers(0, 2**64 - 1)),
    st.lists(st.booleans()),
)
def test_pack_unpack_round_trip(signed, unsigned, flags):
    packed = pack(
        np.array(signed, np.int64), np.array(unsigned, np.uint64), np.array(flags, bool)
    )
    assert [array.tolist() for array in unpack(packed)] == [signed, unsigned, flags]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_slices_cover_each_row_once_within_size_limit(sizes, limit):
    slices = list(slice_by_size(np.array(sizes, np.int64), limit))
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][:-1]) <= limit for row_slice in slices)


def test_only_ascii_whitespace_separates_words():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert decode_words(split_words(pa.array(texts)[2:])) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[2:]
    ]


def test_terms_ignore_case_and_punctuation():
    assert decode_words(
        split_terms(pa.array(["skipped", "«ÉCOLE»—it's 4_2", "", "…"])[1:])
    ) == [
        ["école", "it", "s", "4", "2"],
        [],
        [],
    ]


def resolve_counts_and_owners(_: int, block: list[np.ndarray]) -> tally.Dialogue:
    [owner], values = block
    keys, key_indices = arrays.distinct(arrays.mix64(values.astype(np.uint64)))
    request = tally.AggregateRequest(
        keys, [np.bincount(key_indices)], [np.full(len(keys), owner)]
    )
    requests = [
        request,
        request._replace(largest_only=True),
        tally.AggregateRequest(keys[:0], [values[:0]]),
    ]
    [counts, owners], [argmax], [empty_result] = yield requests
    assert not len(empty_result) and (argmax == (owners > counts)).all()
    return pa.table(
        {"number": values, "total": counts[key_indices], "owner": owners[key_indices]}
    )


@pytest.mark.parametrize("hop_bits", [1, 10])
def test_blocks_receive_global_aggregates_regardless_of_hop_count(spark, rng, hop_bits):
    block_values = [
        [],
        *([0] * 40 + [rng.randrange(150) for _ in range(60)] for _ in range(11)),
    ]
    packed = [
        (pack(np.array([owner]), np.array(values, np.int64)),)
        for owner, values in enumerate(block_values)
    ]
    blocks_df = spark.createDataFrame(packed, "data binary")
    totals = Counter(sum(block_values, []))
    with tally.run(
        blocks_df,
        resolve_counts_and_owners,
        1,
        "number long, total long, owner long",
        hop_bits,
    ) as result_df:
        actual = Counter(map(tuple, result_df.collect()))
    min_owners = {
        value: owner
        for owner, values in reversed(list(enumerate(block_values)))
        for value in values
    }
    assert actual == {
        (value, total, min_owners[value]): total for value, total in totals.items()
    }


def test_connected_components_of_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(-5, 35), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
        (500, 100),
    ]
    with Workspace(spark) as workspace:
        roots = connected_components(
            spark.createDataFrame(edges, "one long, other long"), workspace
        ).collect()
    expected = dict.fromkeys(range(-4, 35), -5) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(map(tuple, roots)) == sorted(expected.items())


def test_workspace_deletes_files_and_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark) as workspace:
        files = workspace.store(spark.range(3)).inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert spark.conf.getAll == original_conf


def test_join_with_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, 0) as key"
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_ship_library_distributes_package_archive_once(spark):
    for _ in range(2):
        ship_library(spark)
    [archive_name] = (
        file.rpartition("/")[2]
        for file in spark.sparkContext.listFiles
        if file.endswith(".zip")
    )
    with zipfile.ZipFile(SparkFiles.get(archive_name)) as archive:
        assert "wattloom/llm/support/tally.py" in archive.namelist()
