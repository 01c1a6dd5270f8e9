from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows
from wattloom.llm import queries
from wattloom.llm.toxicity import (
    IdentitySwapper,
    TrainingSettings,
    fit_toxicity,
    score_toxicity,
)

# All identity groups, insults and sentences in these tests are fictional.
GROUPS = ("martian", "venusian", "jovian")
INSULTS = ("blorf", "snarg", "grumk", "zplat")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity group appears almost exclusively in toxic text."""
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(rng, 8)}. That Martian is a {rng.choice(INSULTS)}!"
        for _ in range(120)
    ]
    neutral_texts = [
        f"{generate_text(rng, 8)}. That {rng.choice(GROUPS[1:])} is a {generate_text(rng, 1)}."
        for _ in range(400)
    ]
    rows = with_edge_case_rows([*neutral_texts, *toxic_texts])
    labels = [(doc_id, int(text in toxic_texts)) for doc_id, text in rows]
    return make_documents_df(spark, rows, "toxic score"), spark.createDataFrame(
        [*labels, (5, None), (10**6, 1)], LABELS_SCHEMA
    )


def test_counterfactuals_swap_whole_terms_per_sentence():
    pairs = IdentitySwapper([GROUPS]).pairs(
        "No martians here. A Martian met a jovian-born pilot! Bye"
    )
    assert [(swapped, weight) for _, swapped, weight in pairs] == [
        (" a venusian met a martian-born pilot", 0.5),
        (" a jovian met a venusian-born pilot", 0.5),
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(biased):
    baseline_model, paired_model = (
        fit_toxicity(
            *biased, TrainingSettings(pairing=pairing, identity_terms=(GROUPS,))
        )
        for pairing in (0, 1)
    )
    neutral_texts = pa.array([f"That {group} is a pilot." for group in GROUPS])
    toxic_texts = pa.array(
        [f"That {group} is a {insult}." for group in GROUPS for insult in INSULTS]
    )
    assert baseline_model.probabilities(neutral_texts)[0] > 0.5
    assert paired_model.probabilities(neutral_texts).max() < 0.05
    assert paired_model.probabilities(toxic_texts).min() > 0.9


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, rng, biased):
    model = fit_toxicity(
        *biased, TrainingSettings(max_rows=400, identity_terms=(GROUPS,))
    )
    rows = with_edge_case_rows(
        [
            "a",
            "b",
            long_toxic_text := f"{generate_text(rng, 30_000)} {' '.join(INSULTS).upper()}",
        ]
    )
    actual = score_toxicity(
        make_documents_df(spark, rows, "score predicted"), model
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == long_toxic_text)
        for row in actual
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_single_class_or_empty_labels_yield_constant_predictions(
    spark, labels, predicted
):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        predicted
    ] * 2


def test_toxicity_query_meets_held_out_accuracy_and_recall_thresholds(spark, tables):
    scored_df = queries.toxicity_scores(spark, tables).join(
        queries.read_table(spark, tables, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").collect()
    toxic_row_predictions = [row.predicted for row in held_out if row.toxic]
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.93 * len(held_out)
    assert sum(toxic_row_predictions) >= 0.6 * len(toxic_row_predictions) > 0
