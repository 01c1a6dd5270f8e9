"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "123 456 !!!",
    "  Leading, TRAILING   and\tinner\r\nspace  ",
    "no\xa0break\u2003em\x85next\x1cfile nul\x00byte",
    "ÉCOLE école ΟΔΟΣ İstanbul e\u0301 \u0301x 日本語のテキスト 🙂🙂 𝔘",
    "<|endoftext|> <s> it's <0x41>",
]


def vocabulary(syllables: str = "ka lo mi nu pe ra si to vu we xa yo zé") -> list[str]:
    return [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables.split(), repeat=length)
    ]


WORDS = vocabulary()


def generate_text(
    rng: random.Random, num_words: int, words: Sequence[str] = WORDS
) -> str:
    """Generate text from independently sampled words, heavily skewed toward the start of the vocabulary."""
    return " ".join(
        words[int(len(words) ** rng.random()) - 1] for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[Document]:
    """Assign unique IDs to `texts` and the edge cases, then append a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -3))
    rng = random.Random(0)
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(rng, 120)),
        (None, generate_text(rng, 110)),
        (None, None),
    ]


def shared_words(rows: Sequence[Document], ngram_size: int) -> list[int]:
    """Count, by brute force, the words in each row covered by an n-gram that also appears in another row."""
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [
            b" ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized_docs
    ]
    doc_freqs = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    starts_by_doc = (
        [i for i, ngram in enumerate(ngrams) if doc_freqs[ngram] > 1]
        for ngrams in ngrams_by_doc
    )
    return [
        len({pos for start in starts for pos in range(start, start + ngram_size)})
        for starts in starts_by_doc
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], conflicting_columns: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame with a dummy column for each name in `conflicting_columns`."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(conflicting_columns.split(), F.lit("junk")))
