"""Latent semantic analysis (LSA) of passages: TF-IDF reduced by randomised SVD (Halko, Martinsson and Tropp, 2011).

Each text is split into *strips* of 12 terms, and a *passage* is a sliding window of two adjacent strips. Terms are
hashed into a fixed number of buckets, so collected and broadcast arrays do not grow with the corpus.

A *corpus* is either a DataFrame with a `text` column or the output of `build_term_blocks`, which avoids tokenizing the
texts again on every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support.arrays import (
    differs_from_previous,
    distinct,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    stable_argsort,
)
from wattloom.llm.support.batches import split_nulls, with_nulls
from wattloom.llm.support.planes import unpack
from wattloom.llm.support.shipping import ship_library
from wattloom.llm.support.tally import pack_blocks
from wattloom.llm.support.words import split_terms

STRIP_TERMS = 12
PASSAGE_TERMS = 2 * STRIP_TERMS
# Bucket 0 is reserved for padding short passages and has zero weight.
BUCKETS = 1 << 20

_OVERSAMPLING = 8
_PASSAGES_PER_PRODUCT = 128
_STRIPS_PER_PRODUCT = 8_192
# Small enough for the gathered rows to stay in the CPU cache until they are summed.
_ROWS_PER_GATHER = 768
_TERMS_PER_CHUNK = 256
# Each task emits one matrix row per vocabulary term (about 10 MB in total), however few passages it reads.
_PASSAGES_PER_TASK = 1 << 19


class Strips(NamedTuple):
    """Rows of term buckets. Passage i spans rows i and i + 1 and starts at term `first_terms[i]` of text `texts[i]`.

    A padding row follows each text. `opens_passage` marks the rows where a passage starts.
    """

    buckets: np.ndarray
    texts: np.ndarray
    first_terms: np.ndarray
    opens_passage: np.ndarray

    @classmethod
    def of(cls, term_hashes: np.ndarray, term_counts: np.ndarray) -> Strips:
        strip_counts = -(-term_counts // STRIP_TERMS)
        row_counts = strip_counts + 1
        buckets = np.zeros(row_counts.sum() * STRIP_TERMS, np.int32)
        buckets[
            concat_ranges(
                lengths_to_offsets(row_counts)[:-1] * STRIP_TERMS, term_counts
            )
        ] = to_buckets(term_hashes)
        text_idx = lengths_to_row_indices(row_counts)
        strip_idx = concat_ranges(0, row_counts)
        passage_counts = np.where(strip_counts > 1, strip_counts - 1, strip_counts)
        return cls(
            buckets.reshape(-1, STRIP_TERMS),
            text_idx,
            strip_idx * STRIP_TERMS,
            strip_idx < passage_counts[text_idx],
        )

    def passages(self) -> np.ndarray:
        starts = np.flatnonzero(self.opens_passage)
        return np.hstack([self.buckets[starts], self.buckets[starts + 1]])


class DocumentFrequencies(NamedTuple):
    """The number of passages containing each bucket (`counts`) and the total number in the corpus (`passages`)."""

    counts: np.ndarray
    passages: int

    def idf(self) -> np.ndarray:
        weights = (1 + np.log((1 + self.passages) / (1 + self.counts))).astype(
            np.float32
        )
        weights[0] = 0
        return weights


@dataclass(frozen=True)
class LatentSpace:
    """`vectors[rows[bucket]]` is a term's IDF times its right singular vector, or zero for out-of-vocabulary terms."""

    rows: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding of each row of `buckets`."""
        return _sum_rows(self.vectors, self.rows[buckets])


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all terms in order, and the number of terms in each text."""
    terms = split_terms(texts)
    return terms.hashes()[terms.index], terms.counts


def to_buckets(term_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(term_hashes & np.uint64(BUCKETS - 1), 1).astype(np.int32)


def build_term_blocks(docs: DataFrame) -> DataFrame:
    """Pack each document's `doc_id` and hashed terms into a `data` column, with one row per few megabytes of `text`."""

    def tokenize_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [*split_nulls(batch["doc_id"]), *split_terms(batch["text"]).hashed()]

    ship_library(docs.sparkSession)
    return pack_blocks(docs, tokenize_batch)


def read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, term hashes and term counts (as in `hash_terms`) of each `build_term_blocks` row."""
    for batch in batches:
        for block in batch["data"]:
            ids, is_null, hash_deltas, term_idx, term_counts = unpack(block.as_py())
            yield with_nulls(ids, is_null), np.cumsum(hash_deltas)[
                term_idx
            ], term_counts


def _as_blocks(corpus: DataFrame) -> DataFrame:
    return (
        build_term_blocks(corpus.select(F.lit(0).alias("doc_id"), "text"))
        if "text" in corpus.columns
        else corpus
    )


def count_frequencies(corpus: DataFrame) -> DocumentFrequencies:
    """Compute document frequencies over all passages in the corpus. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        n_passages = 0
        for _, term_hashes, term_counts in read_blocks(batches):
            sorted_buckets = np.sort(
                Strips.of(term_hashes, term_counts).passages()
            ).ravel()
            is_first = differs_from_previous(sorted_buckets)
            is_first[::PASSAGE_TERMS] = True
            counts += np.bincount(sorted_buckets[is_first], minlength=BUCKETS)
            n_passages += len(sorted_buckets) // PASSAGE_TERMS
        counts[0] = n_passages
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = _as_blocks(corpus).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("count")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return DocumentFrequencies(counts, int(counts[0]))


def fit_space(
    corpus: DataFrame,
    queries: np.ndarray,
    frequencies: DocumentFrequencies,
    rank: int,
    common_terms: int,
) -> LatentSpace:
    """Fit a truncated SVD to the matrix A of L2-normalised TF-IDF rows of all corpus passages and `queries`.

    The queries, given as rows of buckets, are upweighted to the total weight of the corpus so that the space can
    distinguish them. The vocabulary consists of the query terms and the `common_terms` most frequent corpus terms. A is
    never materialized. It is used in two distributed products: one to estimate its range by random projection, and one
    to decompose it within that range.
    """
    top_buckets = np.argsort(-frequencies.counts, kind="stable")[:common_terms]
    vocabulary, _ = distinct(
        np.concatenate(
            [[0], queries.ravel(), top_buckets[frequencies.counts[top_buckets] > 0]]
        )
    )
    rows = np.zeros(BUCKETS, np.int32)
    rows[vocabulary] = np.arange(len(vocabulary))
    idf = frequencies.idf()[vocabulary]
    blocks = _as_blocks(corpus).coalesce(frequencies.passages // _PASSAGES_PER_TASK + 1)

    random_matrix = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + _OVERSAMPLING), np.float32
    )
    product, n_passages = _distributed_product(
        blocks, rows, idf, random_matrix, _strip_gram_product
    )
    query_weight = max(n_passages / len(queries), 1)
    basis = np.ascontiguousarray(
        np.linalg.qr(
            product + query_weight * _gram_product(rows[queries], idf, random_matrix)
        ).Q
    )
    moments, _ = _distributed_product(blocks, rows, idf, basis, _strip_second_moments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments + query_weight * (basis.T @ _gram_product(rows[queries], idf, basis))
    )
    top_components = np.argsort(-eigenvalues)[:rank]
    vectors = np.ascontiguousarray(
        idf[:, None] * (basis @ eigenvectors[:, top_components])
    )
    return LatentSpace(
        rows, vectors, np.sqrt(np.maximum(eigenvalues[top_components], 0))
    )


def _gram_product(
    passages: np.ndarray, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ directions`, where A holds the L2-normalised TF-IDF vector of each passage.

    Each row of `passages` holds vocabulary indices.
    """
    product = np.zeros_like(directions)
    for start in range(0, len(passages), _PASSAGES_PER_PRODUCT):
        chunk = passages[start : start + _PASSAGES_PER_PRODUCT]
        terms, column_idx = distinct(chunk.ravel())
        tfidf = np.zeros((len(chunk), len(terms)), np.float32)
        np.add.at(
            tfidf,
            (np.arange(chunk.size) // chunk.shape[1], column_idx),
            idf[chunk.ravel()],
        )
        tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)
        product[terms] += tfidf.T @ (tfidf @ directions[terms])
    return product


def _sum_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` selected by each row of `indices`."""
    sums = np.empty((len(indices), values.shape[1]), np.float32)
    chunk_size = -(-_ROWS_PER_GATHER // indices.shape[1])
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        values.take(indices[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


def _squared_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each row of vocabulary indices."""
    columns = np.ascontiguousarray(np.sort(passages).T)
    idf_squared = np.square(idf)
    odd_factors = np.ones(len(passages), np.float32)
    norms = idf_squared.take(columns[0])
    # Accumulate squared term counts incrementally: n squared is the sum of the first n odd numbers.
    for previous, column in pairwise(columns):
        odd_factors = (odd_factors + 1) * (column == previous) + 1
        norms += odd_factors * idf_squared.take(column)
    return norms


def _add_to_terms(totals: np.ndarray, strips: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add each strip's row of `values` into `totals` at each of its terms, in place.

    Terms with the same frequency are summed in one batch, which is many times faster than `np.add.at`.
    """
    nonzero_idx = np.flatnonzero(strips)
    terms = strips.ravel()[nonzero_idx]
    counts = np.bincount(terms)[terms]
    order = stable_argsort(counts * len(totals) + terms)
    terms = terms[order]
    counts = counts[order]
    strip_idx = nonzero_idx[order] // STRIP_TERMS
    for start, end in pairwise(
        [*np.flatnonzero(differs_from_previous(counts)), len(counts)]
    ):
        totals[terms[start : end : counts[start]]] += _sum_rows(
            values, strip_idx[start:end].reshape(-1, counts[start])
        )


def _projections(
    strips: Strips, idf: np.ndarray, directions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Project the passages' TF-IDF rows onto `directions`, one chunk of strips at a time.

    Yield each chunk, its projected passages and the inverse squared norms of their TF-IDF rows.
    """
    scales = np.zeros((len(strips.buckets), 1), np.float32)
    scales[strips.opens_passage, 0] = 1 / np.maximum(
        _squared_norms(strips.passages(), idf), 1
    )
    weighted_directions = idf[:, None] * directions
    for start in range(0, len(strips.buckets) - 1, _STRIPS_PER_PRODUCT):
        chunk = strips.buckets[start : start + _STRIPS_PER_PRODUCT + 1]
        strip_vectors = _sum_rows(weighted_directions, chunk)
        yield chunk, strip_vectors[:-1] + strip_vectors[1:], scales[
            start : start + len(chunk) - 1
        ]


def _strip_second_moments(
    strips: Strips, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute the small square matrix `directions.T @ _strip_gram_product(...)` without per-term totals."""
    moments = np.zeros((directions.shape[1],) * 2, np.float32)
    for _, passage_vectors, scales in _projections(strips, idf, directions):
        passage_vectors *= np.sqrt(scales)
        moments += passage_vectors.T @ passage_vectors
    return moments


def _strip_gram_product(
    strips: Strips, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute `_gram_product` from strips of vocabulary indices, without materializing the passages' TF-IDF rows."""
    product = np.zeros_like(directions)
    for chunk, passage_vectors, scales in _projections(strips, idf, directions):
        passage_vectors *= scales
        strip_sums = np.empty((len(chunk), directions.shape[1]), np.float32)
        strip_sums[0], strip_sums[-1] = passage_vectors[0], passage_vectors[-1]
        np.add(passage_vectors[:-1], passage_vectors[1:], out=strip_sums[1:-1])
        _add_to_terms(product, chunk, strip_sums)
    product *= idf[:, None]
    return product


def _distributed_product(
    blocks: DataFrame,
    rows: np.ndarray,
    idf: np.ndarray,
    directions: np.ndarray,
    multiply: Callable[..., np.ndarray],
) -> tuple[np.ndarray, int]:
    """Return the sum of `multiply` over all passages in `blocks`, and the passage count.

    The tasks' partial products are aggregated in chunks of rows.
    """
    schema = "first long, passages long, slab binary"
    broadcast_arrays = blocks.sparkSession.sparkContext.broadcast(
        (rows, idf, directions)
    )
    try:
        partial_products = blocks.mapInArrow(
            partial(_compute_product_chunks, broadcast_arrays, multiply), schema
        )
        chunks = (
            partial_products.groupBy("first")
            .applyInArrow(_sum_chunks, schema)
            .toArrow()
            .sort_by("first")
        )
    finally:
        broadcast_arrays.destroy()
    if not len(chunks):
        return np.zeros((), np.float32), 0
    product = np.frombuffer(b"".join(chunks["slab"].to_pylist()), np.float32).reshape(
        -1, directions.shape[1]
    )
    return product, chunks["passages"][0].as_py()


def _compute_product_chunks(
    shared: Broadcast,
    multiply: Callable[..., np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    product, n_passages = 0, 0
    for _, term_hashes, term_counts in read_blocks(batches):
        rows, idf, directions = shared.value
        strips = Strips.of(term_hashes, term_counts)
        product += multiply(
            strips._replace(buckets=rows[strips.buckets]), idf, directions
        )
        n_passages += int(strips.opens_passage.sum())
    if n_passages:
        starts = range(0, len(product), _TERMS_PER_CHUNK)
        chunks = [
            product[start : start + _TERMS_PER_CHUNK].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {
                "first": list(starts),
                "passages": [n_passages] * len(chunks),
                "slab": chunks,
            }
        )


def _sum_chunks(group: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(chunk.as_py(), np.float32).astype(np.float64)
        for chunk in group["slab"]
    )
    n_passages = sum(group["passages"].to_pylist())
    return pa.table(
        {
            "first": group["first"][:1],
            "passages": [n_passages],
            "slab": [total.astype(np.float32).tobytes()],
        }
    )
