"""Detect verbatim and paraphrased benchmark items in a corpus.

Every passage of every document is embedded in a latent semantic space (see `latent_space`) and compared with the items
by cosine similarity. Surrounding text can dilute the similarity of a short copy, so copies are also looked up by n-gram
hash (see `verbatim`). Each candidate is then verified against its context. It matches if the longest common subsequence
(LCS) covers nearly the whole item, or if it covers a substantial part and the answer is also present. A long verbatim
quote from an item always matches.

Texts are compared as terms, ignoring case, punctuation and whitespace. Long items are split into *excerpts*,
any of which may match. The corpus is tokenized once, and its terms are scanned but never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm import latent_space
from wattloom.llm.latent_space import (
    PASSAGE_TERMS,
    STRIP_TERMS,
    LatentSpace,
    Strips,
    to_buckets,
    hash_terms,
)
from wattloom.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from wattloom.llm.support.batches import doc_id, whole_text
from wattloom.llm.support.storage import Workspace, materialize_result
from wattloom.llm.verbatim import RunIndex

EXCERPT_TERMS = 64

# Minimum fraction of the excerpt's weight, scaled to one passage, that a candidate must match.
# Cosine similarity alone is not enough, as a single rare word can make it high.
_MIN_WEIGHT = 0.25
_COSINE_BATCH_SIZE = 1 << 18
_NGRAM_BATCH_SIZE = 4_096
_SAMPLE_PASSAGES_PER_TASK = 16_384
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_term": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Match thresholds and index size settings.

    A match shares at least `min_terms` terms with an excerpt, in order. These must cover `copy_overlap` of the excerpt,
    or `paraphrase_overlap` if the answer is also found. A verbatim quote of `quote_terms` consecutive terms of an item
    matches regardless of overlap.

    By default, term frequencies, the SVD and the search cover every passage of the corpus. Setting `sample_passages`
    fits the SVD on a hash-based sample of distinct texts with about that many passages. To bound the broadcast size,
    the benchmark is processed in blocks of about `block_bytes`, each with its own latent space and corpus scans.
    """

    min_cosine: float = 0.5
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.4
    min_terms: int = 6
    rank: int = 128
    common_terms: int = 16_384
    sample_passages: int | None = None
    block_bytes: int = 2 << 20
    quote_terms: int = 13


class Excerpt(NamedTuple):
    """A chunk of a benchmark item, stored as hashed terms.

    `key_terms` maps the rarest third of its terms to their IDF and is the fallback when there is no `answer`.
    `terms_after` is the number of terms in the item's subsequent excerpts.
    """

    item_id: int | None
    terms: list[int]
    answer: list[int]
    key_terms: dict[int, float]
    terms_after: int

    def has_answer_in(self, terms: list[int]) -> bool:
        """Check whether `terms` contains the exact answer or, if the item has none, over half the key term weight."""
        if self.answer:
            return any(
                terms[start : start + len(self.answer)] == self.answer
                for start in range(len(terms))
            )
        return 2 * sum(
            self.key_terms[term] for term in self.key_terms.keys() & terms
        ) > sum(self.key_terms.values())


def find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the best match between each row of `docs` and each `benchmark` item it contains.

    `benchmark` has an integer `item_id`, a `text` and optionally an `answer`. Returns `doc_id`, `item_id`, the
    `first_term` of the passage, its `cosine`, the `overlap` with the excerpt, and `answer_found`.

    Null and empty texts, and items with fewer than `min_terms` terms, never match. Items are deduplicated.
    Duplicate documents are matched independently, null ids are preserved, and ties go to the earliest passage. If
    either table is empty, there are no matches.
    """
    spark = docs.sparkSession
    texts_df = docs.select(doc_id(), whole_text())
    answer = (
        whole_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items_df = benchmark.select(F.col("item_id").cast("long"), whole_text(), answer)
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // settings.block_bytes)

    match_dfs = [spark.createDataFrame(_MATCHES_SCHEMA.empty_table())]
    with Workspace(spark) as workspace:
        training_df = corpus_df = workspace.store(
            latent_space.build_term_blocks(texts_df)
        )
        frequencies = latent_space.count_frequencies(corpus_df)
        if settings.sample_passages is not None:
            training_df = workspace.store(
                _sample_texts(texts_df, frequencies.passages, settings.sample_passages)
            )
        for block in range(num_blocks):
            block_items = (
                items_df.where(
                    F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block
                )
                .distinct()
                .toArrow()
            )
            excerpts = list(
                _excerpts(block_items, frequencies.idf(), settings.min_terms)
            )
            if not excerpts:
                continue
            queries = _excerpts_to_matrix(excerpts)
            space = latent_space.fit_space(
                training_df, queries, frequencies, settings.rank, settings.common_terms
            )
            broadcast_index = spark.sparkContext.broadcast(
                _BenchmarkIndex(settings, space, excerpts, space.embed(queries))
            )
            try:
                match_dfs.append(
                    materialize_result(
                        corpus_df.mapInArrow(
                            partial(_search_batches, broadcast_index),
                            from_arrow_schema(_MATCHES_SCHEMA),
                        )
                    )
                )
            finally:
                broadcast_index.destroy()
    return reduce(DataFrame.union, match_dfs)


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a `contaminated` flag and the sorted matching `item_ids`, using a null-safe join on `doc_id`."""
    item_ids_df = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
    joined_df = (
        docs.drop("contaminated", "item_ids")
        .alias("docs")
        .join(item_ids_df.alias("found"), join_condition, "left")
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<long>"))
    return joined_df.select(
        "docs.*",
        F.col("item_ids").isNotNull().alias("contaminated"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that have a match, using a null-safe anti join on `doc_id`."""
    return docs.join(matches, docs["doc_id"].eqNullSafe(matches["doc_id"]), "left_anti")


def longest_common_subsequence(pattern: Sequence[int], terms: Sequence[int]) -> int:
    """Return the LCS length using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks = _build_position_masks(tuple(pattern))
    unmatched = full_mask = (1 << len(pattern)) - 1
    for term_mask in filter(None, map(position_masks.get, terms)):
        matched = unmatched & term_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


@lru_cache(maxsize=256)
def _build_position_masks(pattern: tuple[int, ...]) -> dict[int, int]:
    """Map each term to a bitmask of its positions. Cached because a candidate's windows all use the same pattern."""
    masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        masks[term] = masks.get(term, 0) | 1 << position
    return masks


def _sample_texts(
    df: DataFrame, total_passages: int, target_passages: int
) -> DataFrame:
    num_buckets = 1 << 40
    is_sampled = F.pmod(
        F.xxhash64("text"), F.lit(num_buckets)
    ) < num_buckets * target_passages // max(total_passages, target_passages, 1)
    num_partitions = (
        min(total_passages, target_passages) // _SAMPLE_PASSAGES_PER_TASK + 1
    )
    return df.where(is_sampled).select("text").distinct().repartition(num_partitions)


def _excerpts(items: pa.Table, idf: np.ndarray, min_terms: int) -> Iterator[Excerpt]:
    items = items.sort_by([(name, "ascending") for name in items.column_names])
    texts, answers = (
        _extract_term_lists(items[name].combine_chunks()) for name in ("text", "answer")
    )
    for item_id, terms, answer in zip(
        items["item_id"].to_pylist(), texts, answers, strict=True
    ):
        if len(terms) < max(min_terms, 1):
            continue
        terms_after = len(terms)
        for chunk in np.array_split(terms, -(-len(terms) // EXCERPT_TERMS)):
            weights = Counter(
                dict(zip(chunk.tolist(), idf[to_buckets(chunk)].tolist(), strict=True))
            )
            key_terms = dict(weights.most_common(len(weights) // 3 + 1))
            terms_after -= len(chunk)
            yield Excerpt(
                item_id, chunk.tolist(), answer.tolist(), key_terms, terms_after
            )


def _extract_term_lists(texts: pa.Array) -> list[np.ndarray]:
    terms, term_counts = hash_terms(texts)
    return [
        terms[start:end] for start, end in pairwise(lengths_to_offsets(term_counts))
    ]


def _excerpts_to_matrix(excerpts: list[Excerpt]) -> np.ndarray:
    matrix = np.zeros((len(excerpts), EXCERPT_TERMS), np.int32)
    for row, excerpt in zip(matrix, excerpts, strict=True):
        row[: len(excerpt.terms)] = to_buckets(np.array(excerpt.terms, np.uint64))
    return matrix


def _build_ngram_index(
    excerpts: list[Excerpt], ngram_size: int
) -> tuple[RunIndex, np.ndarray]:
    """Index each item's n-grams (or the whole item if shorter) and map each n-gram to the excerpt at its midpoint."""
    lengths = np.array([len(excerpt.terms) for excerpt in excerpts])
    remaining_lengths = lengths + [excerpt.terms_after for excerpt in excerpts]
    is_first_excerpt = np.roll(remaining_lengths == lengths, 1)
    widths = np.where(
        is_first_excerpt, np.minimum(remaining_lengths, ngram_size), ngram_size
    )
    ngram_counts = np.clip(remaining_lengths - widths + 1, 0, lengths)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    widths = np.repeat(widths, ngram_counts)
    terms = np.fromiter(
        chain.from_iterable(excerpt.terms for excerpt in excerpts), np.uint64
    )
    return (
        RunIndex(terms, starts, widths),
        lengths_to_row_indices(lengths)[starts + widths // 2],
    )


class _BenchmarkIndex:
    """Search index for one block of the benchmark, broadcast to the executors."""

    def __init__(
        self,
        settings: SearchSettings,
        space: LatentSpace,
        excerpts: list[Excerpt],
        vectors: np.ndarray,
    ):
        self._settings = settings
        self._space = space
        self._excerpts = excerpts
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self._directions = np.ascontiguousarray((vectors / norms[:, None]).T)
        passage_fraction = np.minimum(
            [PASSAGE_TERMS / len(excerpt.terms) for excerpt in excerpts], 1
        )
        self._least_products = (_MIN_WEIGHT * passage_fraction * norms).astype(
            np.float32
        )
        self._runs, self._quoted = _build_ngram_index(
            excerpts, max(settings.quote_terms, settings.min_terms, 1)
        )

    def matches(
        self, doc_ids: pa.Array, terms: np.ndarray, term_counts: np.ndarray
    ) -> list[dict]:
        offsets = lengths_to_offsets(term_counts)
        ids = doc_ids.to_pylist()
        best_scores: dict[tuple[int, int | None], tuple] = {}
        strips = Strips.of(terms, term_counts)
        quotes = zip(self._quotes(strips, terms, term_counts), repeat(True))
        for (doc_index, first_term, excerpt, cosine), is_quote in chain(
            quotes, zip(self._candidates(strips), repeat(False))
        ):
            key = (doc_index, excerpt.item_id)
            tiebreaker = (-first_term, cosine)
            best_score = best_scores.get(key, ())
            if best_score >= (1.0, True, *tiebreaker):
                continue
            margin = len(excerpt.terms) + len(excerpt.answer)
            doc_terms = terms[offsets[doc_index] : offsets[doc_index + 1]]
            context = doc_terms[
                max(first_term - margin, 0) : first_term + PASSAGE_TERMS + margin
            ].tolist()
            # The score of the full context is an upper bound on the score of any window within it.
            upper_bound = self._evidence(excerpt, context, is_quote)
            if (
                upper_bound
                and best_score < (*upper_bound, *tiebreaker)
                and (
                    score := self._local_evidence(
                        excerpt, context, is_quote, upper_bound
                    )
                )
            ):
                best_scores[key] = max(best_score, (*score, *tiebreaker))
        return [
            dict(
                zip(
                    _MATCHES_SCHEMA.names,
                    (
                        ids[doc_index],
                        item_id,
                        -neg_first_term,
                        cosine,
                        overlap,
                        has_answer,
                    ),
                    strict=True,
                )
            )
            for (doc_index, item_id), (
                overlap,
                has_answer,
                neg_first_term,
                cosine,
            ) in best_scores.items()
        ]

    def _local_evidence(
        self,
        excerpt: Excerpt,
        terms: list[int],
        is_quote: bool,
        upper_bound: tuple[float, bool],
    ) -> tuple[float, bool] | None:
        """Return the best score over sliding windows of 1.5 times the excerpt length plus the answer length.

        Terms spread further apart are treated as chance matches.
        """
        slack = len(excerpt.terms) // 2
        window_size = len(excerpt.terms) + slack + len(excerpt.answer)
        scores = []
        for start in range(0, len(terms), slack // 2 + 1):
            scores.append(
                self._evidence(excerpt, terms[start : start + window_size], is_quote)
            )
            if scores[-1] == upper_bound:
                break
        return max(filter(None, scores), default=None)

    def _evidence(
        self, excerpt: Excerpt, terms: list[int], is_quote: bool
    ) -> tuple[float, bool] | None:
        """Return the score `(overlap, has_answer)`, or None if below the match thresholds. Quotes always match."""
        has_answer = excerpt.has_answer_in(terms)
        min_overlap = (
            self._settings.paraphrase_overlap
            if has_answer
            else self._settings.copy_overlap
        )
        if (
            not is_quote
            and sum(map(set(terms).__contains__, excerpt.terms)) / len(excerpt.terms)
            < min_overlap
        ):
            return None
        lcs_length = longest_common_subsequence(excerpt.terms, terms)
        overlap = lcs_length / len(excerpt.terms)
        is_match = is_quote or (
            lcs_length >= self._settings.min_terms and overlap >= min_overlap
        )
        return (overlap, has_answer) if is_match else None

    def _quotes(
        self, strips: Strips, terms: np.ndarray, term_counts: np.ndarray
    ) -> Iterator[tuple[int, int, Excerpt, float]]:
        """Like `_candidates`, but yield each passage where a verbatim quote starts, regardless of cosine similarity."""
        for doc_indices, positions, ngram_indices in self._runs.find(
            terms, term_counts
        ):
            strip_indices = (
                np.searchsorted(strips.texts, doc_indices) + positions // STRIP_TERMS
            )
            # The last strip of a multi-strip document does not start a passage, so use the previous strip's passage.
            strip_indices = np.where(
                strips.opens_passage[strip_indices], strip_indices, strip_indices - 1
            )
            pair_keys = np.unique(
                strip_indices * len(self._excerpts) + self._quoted[ngram_indices]
            )
            for start in range(0, len(pair_keys), _NGRAM_BATCH_SIZE):
                passages, excerpt_indices = np.divmod(
                    pair_keys[start : start + _NGRAM_BATCH_SIZE], len(self._excerpts)
                )
                vectors = self._space.embed(
                    strips.buckets[passages]
                ) + self._space.embed(strips.buckets[passages + 1])
                dot_products = np.einsum(
                    "ij,ji->i", vectors, self._directions[:, excerpt_indices]
                )
                yield from zip(
                    strips.texts[passages].tolist(),
                    strips.first_terms[passages].tolist(),
                    map(self._excerpts.__getitem__, excerpt_indices.tolist()),
                    (
                        dot_products / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                    ).tolist(),
                    strict=True,
                )

    def _candidates(self, strips: Strips) -> Iterator[tuple[int, int, Excerpt, float]]:
        """Yield `(doc_index, first_term, excerpt, cosine)` for each passage that is similar to an excerpt."""
        batch_size = min(max(_COSINE_BATCH_SIZE // len(self._excerpts), 64), 1024)
        for start in range(0, len(strips.buckets) - 1, batch_size):
            strip_vectors = self._space.embed(
                strips.buckets[start : start + batch_size + 1]
            )
            vectors = strip_vectors[:-1] + strip_vectors[1:]
            dot_products = vectors @ self._directions
            rows, excerpt_indices = np.divmod(
                np.flatnonzero(dot_products >= self._least_products),
                len(self._excerpts),
            )
            cosines = (
                dot_products[rows, excerpt_indices]
                / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[rows]
            )
            is_candidate = (
                cosines >= self._settings.min_cosine
            ) & strips.opens_passage[start + rows]
            passages = start + rows[is_candidate]
            yield from zip(
                strips.texts[passages].tolist(),
                strips.first_terms[passages].tolist(),
                map(self._excerpts.__getitem__, excerpt_indices[is_candidate].tolist()),
                cosines[is_candidate].tolist(),
                strict=True,
            )


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in latent_space.read_blocks(batches):
        yield pa.RecordBatch.from_pylist(shared.value.matches(*block), _MATCHES_SCHEMA)
