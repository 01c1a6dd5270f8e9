from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    WORDS,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from wattloom.llm import quality, queries

SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark, rng):
    line = generate_text(rng, 9)
    random_texts = [
        " ".join(rng.choices("ab", k=count)) for count in (*range(5, 60), 300)
    ]
    texts = [
        *random_texts,
        f"{line}\n \n \n{line}\r\n{line}\n#<a>|",
        "a bc " * 5 + "ab c " * 5,
        generate_text(rng, 50_000) * 2,
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_documents_df(spark, rows, "lang words lines group kept").withColumn(
        "source", F.lit(None)
    )

    quality_df = quality.evaluate_quality(docs_df)

    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = Counter(map(tuple, quality_df.select("doc_id", *metric_columns).collect()))
    assert actual == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (quality_df, quality.compute_text_metrics(docs_df))
    )
    assert not re.search("EvalPython|InPandas|InArrow", plans)


def test_quality_thresholds_are_computed_per_group(spark, rng):
    styles = {
        "prose": WORDS,
        "code": [f"${word}" for word in WORDS],
        "compounds": [word * 3 for word in WORDS],
    }
    group_styles = {
        ("aa", "news"): "prose",
        ("aa", "blog"): "prose",
        ("aa", None): "code",
        ("bb", "news"): "compounds",
    }
    rows = [
        (0, generate_text(rng, 80, styles[style]), *group)
        for group, style in group_styles.items()
        for _ in range(60)
    ]
    cases = [
        ("code", "aa", None),
        ("code", "aa", "news"),
        ("compounds", "bb", "rare"),
        ("compounds", "aa", "rare"),
    ]
    rows += [
        (doc_id, generate_text(rng, 80, styles[style]), *group)
        for doc_id, (style, *group) in enumerate(cases, 1)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)

    quality_df = quality.evaluate_quality(docs_df, min_documents=50)

    failures = {(row.doc_id, tuple(row.failed_rules)) for row in quality_df.collect()}
    assert failures == {
        (0, ()),
        (1, ()),
        (2, ("symbols",)),
        (3, ()),
        (4, ("word_length",)),
    }
    assert {
        row.doc_id for row in quality.filter_documents(docs_df, quality_df).collect()
    } == {0, 1, 3}


def test_sketches_merge_exactly_with_bounded_quartile_error(spark):
    values = np.random.default_rng(3).lognormal(0, 2, 2_000)
    rules = [quality.QualityRule("value", "amount", "one", 0.0)]
    metrics_df = spark.createDataFrame(
        enumerate(values.tolist()), "id long, amount double"
    ).selectExpr(
        "*",
        "1 AS one",
        "false AS base_failed",
        "'aa' AS lang",
        "string(id % 3) AS source",
    )
    partial_sketches = (
        quality.build_sketches(metrics_df.where(F.col("id") % 2 == parity), rules)
        for parity in (0, 1)
    )
    merged_df = quality.merge_sketches(*partial_sketches)
    assert sorted(merged_df.collect()) == sorted(
        quality.build_sketches(metrics_df, rules).collect()
    )
    expected = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    actual = (
        quality.compute_quartiles(merged_df, ["lang"]).select("lower", "upper").first()
    )
    assert list(actual) == pytest.approx(expected.tolist(), rel=quality.RELATIVE_ERROR)


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_quality_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, tables
):
    labelled_df = queries.quality_verdicts(spark, tables).join(
        queries.read_table(spark, tables, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2
