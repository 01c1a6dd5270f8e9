from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, make_documents_df, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(
    spark, rng, tmp_path, piece_model
):
    clean_rows = [
        (doc_id, generate_text(rng, 20_000 if doc_id == 5 else 200))
        for doc_id in (*range(30), None)
    ]
    benchmark_text = generate_text(rng, 40)
    passage = f"<{generate_text(rng, 70)}>"
    prefix_rows = [
        (200, f"{generate_text(rng, 90)}:"),
        (201, f"{generate_text(rng, 90)};"),
    ]
    rows = [
        *clean_rows,
        *enumerate([None, "", "12 345 !!", "Съешь ещё этих мягких булок"], 100),
        (110, clean_rows[0][1]),
        (111, apply_random_edits(rng, clean_rows[1][1], 2)),
        *((doc_id, text + passage) for doc_id, text in prefix_rows),
        (300, f"{generate_text(rng, 100)} {benchmark_text.upper()}"),
    ]
    docs_df = make_documents_df(spark, rows, "score rest kept ids").withColumn(
        "lang", F.when(F.col("doc_id") < 30, "aa")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    decode = SentencePieceProcessor(model_file=piece_model).decode
    assert Counter((row.doc_id, decode(row.ids)) for row in encoded) == Counter(
        [*clean_rows, *prefix_rows]
    )


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(
    spark, rng
):
    tiny, at_limit, unique = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (51, 50, 80)
    )
    short = "\n".join(rng.choices(["the", "é", "also"], k=55))
    long = f"<{generate_text(rng, 70)}>"
    templates = {
        tiny: "",
        short: "",
        at_limit: at_limit,
        f"{tiny} {{0}}{long}{{0}} {short}": " {0}{0} ",
    }
    cases = [
        (
            f"{marker} {text.format(marker)} {marker}",
            f"{marker} {expected.format(marker)} {marker}",
        )
        for marker, (text, expected) in zip(
            "ABCDEFGH", [*templates.items()] * 2, strict=True
        )
    ]
    cases += [
        (unique, unique),
        (tiny[:49], tiny[:49]),
        (tiny[50:], tiny[50:]),
        (None, None),
    ]
    rows = [
        *((doc_id or None, text) for doc_id, (text, _) in enumerate(cases)),
        (99, tiny),
    ]

    deduplicated_df = corpus_pipeline.remove_duplicate_passages(
        spark, make_documents_df(spark, rows), ""
    )

    assert dict(deduplicated_df.collect()) == {
        doc_id or None: expected for doc_id, (_, expected) in enumerate(cases)
    }


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    spark.createDataFrame([], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string, n_chars long"
    )
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.collect() == [] for result in results)
