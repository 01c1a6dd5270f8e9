"""Predefined corpus queries. Each takes a Spark session and a folder with one Parquet dataset per table.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url). Queries that train a model hold out one fold of the ids and flag those rows in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_codec,
    quality,
    repeats,
    shared_passages,
    suffix_tree,
    token_store,
    toxicity,
    url_filter,
)
from wattloom.llm.support.storage import get_tokenizer_path
from wattloom.sources import scratch

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on 90% of the corpus."""
    return suffix_tree.score_documents(
        read_table(spark, folder, "documents"), ~_in_fold(0, 10)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read_table(spark, folder, "documents")
    matches = decontamination.find_matches(docs, read_table(spark, folder, "benchmark"))
    return decontamination.flag_documents(docs.select("doc_id"), matches)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def stored_token_ids(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, to a scratch folder by default, and return each document's location and checksum."""
    output = output or scratch.create_scratch_folder(spark, "tokens").uri
    docs = read_table(spark, folder, "documents")
    token_store.write_tokens(
        docs, output, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    tokens = token_store.read_tokens(spark, output, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    model = language_id.fit_languages(
        docs.where(~is_held_out), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the default URL rules."""
    rule_index = url_filter.index_rules(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    classified = url_filter.classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rule_index
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, folder, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return piece_codec.encode_documents(
        docs, piece_codec.load_codec(get_tokenizer_path(SENTENCEPIECE_MODEL))
    ).drop("text")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose 4-word shingle sets have Jaccard similarity of at least 0.85."""
    return jaccard_join.find_similar_groups(
        read_table(spark, folder, "documents"), 4, 0.85
    ).members


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much 400-byte substring deduplication removes from each document, with a digest of the remainder.

    A passage of more than 50 words can be shorter than 400 bytes and survive deduplication. `n_shared_words` therefore
    counts the words in all passages of more than 50 words that also occur in another document, removed or not.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    with_spans = repeats.find_duplicate_spans(docs, 400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    span_stats = with_spans.withColumn("kept_bytes", repeats.kept_bytes()).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        shared_passages.text_digest(),
    )
    joined = span_stats.join(
        shared_passages.count_shared_words(docs, 51), "digest", "left"
    ).drop("digest")
    n_shared_words = F.zeroifnull("n_shared_words")
    return joined.withColumns(
        {"n_shared_words": n_shared_words, "has_repeated_passage": n_shared_words > 0}
    )
