"""Compare skew-resistant operators with reference loops over unpartitioned series."""

from __future__ import annotations

import math
from itertools import groupby, product, zip_longest
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import dataframe, sorted_tuples
from wattloom.functions.columns import fingerprint
from wattloom.operators.joins import lookup_join
from wattloom.operators.series import (
    Series,
    running_last,
    running_max,
    quantile_slices,
    find_runs,
    running_sum,
    with_preceding_aggregates,
)
from wattloom.schemas import BIGINT, DOUBLE, STRING, schema

POINT_SCHEMA = schema(name=STRING, at=BIGINT, value=BIGINT)
SLICE_WIDTHS = [1, 7, 40, 10**6]


@pytest.fixture(scope="module")
def points() -> list[dict]:
    rng, rows, value = Random(3), [], None
    for name, size in (("hot", 600), ("few", 20), ("one", 1)):
        for time in sorted(rng.sample(range(-500, 500), size)):
            value = rng.choice((None, 1, 2)) if rng.random() < 0.25 else value
            rows.append({"name": name, "at": time, "value": value})
    return rows


def _make_series(width: int) -> Series:
    return Series(["name"], "at", F.floor(F.col("at") / width))


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_preceding_aggregates_match_reference_for_any_slice_width(spark, points, width):
    expected = set()
    for name, rows in groupby(points, itemgetter("name")):
        seen = []
        for row in rows:
            expected.add(
                (
                    name,
                    row["at"],
                    *((seen[-1], max(seen), sum(seen)) if seen else (None,) * 3),
                )
            )
            seen += [] if row["value"] is None else [row["value"]]
    value = F.col("value")
    aggregates = {
        "last": running_last(value),
        "most": running_max(value),
        "total": running_sum(value),
    }
    result = sorted_tuples(
        with_preceding_aggregates(
            dataframe(spark, points, POINT_SCHEMA), _make_series(width), **aggregates
        ),
        "name",
        "at",
        *aggregates,
    )
    assert len(result) == len(expected) and set(result) == expected


@pytest.mark.parametrize("max_step, min_length", [(None, 1), (3, 1), (2, 3)])
@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_runs_match_reference_for_any_slice_width(
    spark, points, width, max_step, min_length
):
    expected = set()
    for name, rows in groupby(points, itemgetter("name")):
        runs, previous = [], None
        for row in rows:
            if (
                not previous
                or previous["value"] != row["value"]
                or (max_step and row["at"] - previous["at"] > max_step)
            ):
                runs.append([])
            runs[-1].append(row["at"])
            previous = row
        for run_no, (run, next_run) in enumerate(zip_longest(runs, runs[1:]), start=1):
            if len(run) >= min_length:
                expected.add(
                    (
                        name,
                        run_no,
                        len(run),
                        run[0],
                        run[-1],
                        next_run and next_run[0],
                        sum(run),
                    )
                )
    rows = dataframe(spark, points, POINT_SCHEMA).withColumn("total", F.col("at"))
    limits = {"max_step": max_step, "min_length": min_length}
    runs_df = find_runs(
        rows, _make_series(width), F.col("value"), measures={"total": F.sum}, **limits
    )
    result = sorted_tuples(
        runs_df, "name", "run_no", "length", "first.at", "last", "next.at", "total"
    )
    assert len(result) == len(expected) and set(result) == expected


def test_quantile_slices_are_ordered_and_balanced_despite_outlier(spark):
    ids = spark.range(1_000).union(spark.range(2**62, 2**62 + 1))
    slices = [
        slice_no
        for _, slice_no in sorted_tuples(
            ids.select("id", quantile_slices(ids, "id", 10).alias("slice"))
        )
    ]
    assert slices == sorted(slices)
    assert all(95 <= slices.count(slice_no) <= 105 for slice_no in range(10))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_without_broadcast_matches_plain_join(spark, points, how):
    df = dataframe(spark, points, POINT_SCHEMA)
    lookup_df = dataframe(
        spark,
        [{"name": "hot", "size": 1}, {"name": "one"}, {"name": "x"}],
        schema(name=STRING, size=BIGINT),
    )
    joined_df = lookup_join(
        df,
        lookup_df,
        ["name"],
        how,
        spread_by=["at"],
        broadcast_bytes=0,
        rows_per_task=50,
    )
    assert sorted_tuples(joined_df) == sorted_tuples(df.join(lookup_df, "name", how))


def test_fingerprints_are_equal_iff_rows_are_equal(spark):
    numbers = (None, 0.0, -0.0, 1.0, math.nan, -math.nan, math.inf)
    rows = product((None, "", "x"), numbers, numbers)
    df = dataframe(
        spark,
        (dict(zip("abc", row)) for row in rows),
        schema(a=STRING, b=DOUBLE, c=DOUBLE),
    )
    fingerprinted_df = df.withColumn("mark", fingerprint("abc"))
    assert (
        fingerprinted_df.select("mark").distinct().count()
        == fingerprinted_df.distinct().count()
        == 3 * 5 * 5
    )
