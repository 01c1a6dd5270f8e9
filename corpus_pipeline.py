"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. No stage drops rows because of nulls unless its docstring says so, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_codec,
    repeats,
)
from wattloom.llm.queries import SENTENCEPIECE_MODEL, read_table
from wattloom.llm.support.storage import Workspace, get_tokenizer_path

# Roughly 40-50 words of prose.
MIN_REPEAT_BYTES = 250
# Repeated passages longer than 50 words count as duplicates regardless of byte length.
MIN_REPEAT_WORDS = 51


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' labels. Drop texts with no letters or in an unrecognized language."""
    return language_id.drop_unidentified(
        docs, language_id.fit_languages(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on five-word shingles and keep the smallest ID per cluster."""
    return jaccard_join.drop_near_copies(
        docs, jaccard_join.find_similar_groups(docs, shingle_words=5, threshold=0.8)
    )


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop any documents left empty as a result."""
    deduped_df = repeats.remove_duplicate_spans(
        docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the `benchmark` table."""
    matches = decontamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, matches)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count, and whether decoding reproduces the original text."""
    codec = piece_codec.load_codec(get_tokenizer_path(SENTENCEPIECE_MODEL))
    return piece_codec.encode_documents(docs.select("doc_id", "text"), codec).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated_documents),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is kept as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        with workspace:
            workspace = Workspace(spark)
            docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
