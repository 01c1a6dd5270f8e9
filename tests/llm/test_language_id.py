from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    vocabulary,
    with_edge_case_rows,
)
from wattloom.llm import queries
from wattloom.llm.language_id import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)

# Synthetic languages that share an alphabet but use different syllables.
LANGUAGES = {
    "aa": vocabulary("ta ne ri so lu ma"),
    "bb": vocabulary("at en ir os ul am"),
    "cc": vocabulary("st ea ou rn il m"),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture
def labelled(spark, rng):
    rows = [
        (generate_text(rng, 60, words), lang)
        for lang, words in LANGUAGES.items()
        for _ in range(30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "dd"), ("123", "ee"), (generate_text(rng, 60), None)],
        LABELLED_SCHEMA,
    )


def test_classifies_unseen_and_edge_case_texts(spark, rng, piece_model, labelled):
    model = fit_languages(labelled, piece_model)
    assert model.languages == tuple(LANGUAGES)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1)

    lang_by_text = {
        generate_text(rng, num_words, words).upper(): lang
        for lang, words in LANGUAGES.items()
        for num_words in (12, 20, 20_000)
    }
    rows = with_edge_case_rows(
        [
            *lang_by_text,
            unknown_lang_text := "Съешь ещё этих мягких булок",
            "at" * 5_000,
        ]
    )
    docs = make_documents_df(spark, rows, "score lang_pred rest")
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.text not in lang_by_text or (
            row.lang_pred == lang_by_text[row.text] and row.score > 0.99
        )

    identified_rows = drop_unidentified(docs, model).collect()
    assert {row[2:] for row in identified_rows} == {("junk",) * 3}
    assert set(lang_by_text) <= {row.text for row in identified_rows} and not {
        unknown_lang_text,
        None,
        "",
    } & {row.text for row in identified_rows}


def test_word_scores_are_not_reused_across_models(spark, rng, piece_model, labelled):
    model = fit_languages(labelled, piece_model, iterations=1)
    reversed_model = replace(model, log_probabilities=model.log_probabilities[::-1])
    docs = make_documents_df(spark, [(1, generate_text(rng, 60, LANGUAGES["aa"]))])
    first_pass_df = identify_languages(docs, model).withColumnRenamed(
        "lang_pred", "first"
    )
    assert identify_languages(first_pass_df, reversed_model).select(
        "first", "lang_pred"
    ).collect() == [("aa", "cc")]


def test_handles_empty_training_set_and_rejects_too_many_languages(
    spark, piece_model, labelled
):
    model = fit_languages(spark.createDataFrame([], LABELLED_SCHEMA), piece_model)
    docs = make_documents_df(spark, [(1, "some words"), (2, "42")])
    assert (
        identify_languages(docs, model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert drop_unidentified(docs, model).collect() == [(1, "some words")]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(labelled, piece_model, max_languages=2)


def test_language_query_is_accurate_on_held_out_documents(spark, tables):
    predictions_df = queries.predicted_languages(spark, tables).where("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, tables, "documents"), "doc_id"
    )
    num_docs, num_correct = joined_df.agg(
        F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))
    ).first()
    assert num_docs > 200 and num_correct >= 0.98 * num_docs
