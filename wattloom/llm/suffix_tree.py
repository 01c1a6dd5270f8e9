"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. The root of the tree is the
unigram distribution with additive smoothing, where all unseen words map to one unknown token. Every other node is a
*context*: the preceding few tokens, possibly including the start of the text. Its distribution is

    P(token | context) = weight * count(context, token) / count(context) + (1 - weight) * P(token | parent),

where the parent is its longest proper suffix in the tree. A context is retained if it is frequent and diverges from
its parent. The test statistic is its count times the Kullback-Leibler divergence, using a leave-one-out estimate;
otherwise any sparse context would pass. The same estimate selects the node's interpolation weight from
`TreeSettings.trusts`. Each token is scored using its longest retained context.

The tree grows with the corpus, so it is never collected on one machine. Nodes are identified by 64-bit hashes, and
each block of documents fetches counts and pruning decisions only for the nodes it contains, one depth at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from operator import call
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support import tally
from wattloom.llm.support.arrays import (
    distinct,
    extend,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from wattloom.llm.support.batches import doc_id, split_nulls, whole_text, with_nulls
from wattloom.llm.support.storage import materialize_result
from wattloom.llm.support.tally import AggregateRequest
from wattloom.llm.support.words import split_words

_END_SENTINEL = np.uint64(2**64 - 1)
# Sum divergences as fixed-point integers so pruning decisions do not depend on how the corpus is partitioned.
_UNITS_PER_NAT = 4096
# Larger blocks contain more repeated words and contexts, which makes local aggregation more effective.
_BLOCK_BYTES = 6 << 20
# Small enough for one chunk's arrays to fit in the CPU cache.
_TOKENS_PER_STEP = 1 << 14
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double, mean_depth double"
)


@dataclass(frozen=True)
class TreeSettings:
    """`min_divergence` is in nats, summed over a context's occurrences; `trusts` are candidate interpolation weights."""

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 4.0
    trusts: tuple[float, ...] = (0.03, 0.15, 0.5, 0.9)
    pseudo_count: float = 0.1

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_count < 2 or self.pseudo_count <= 0:
            raise ValueError(
                "max_depth must be at least 1, min_count at least 2 and pseudo_count positive"
            )
        if not self.trusts or not all(0 < weight < 1 for weight in self.trusts):
            raise ValueError("trusts must lie strictly between 0 and 1")


def score_documents(
    docs: DataFrame, is_training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit the tree on the rows where `is_training` is true, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the text's log10
    probability at the root (`base_score`) and in the tree (`score`), `perplexity`, and its contexts' `mean_depth`.

    Null text is treated as empty and has only the end token. Rows with a null `is_training` are held out. Duplicate
    rows are each counted and scored, and null ids pass through. With no training rows, every token is unknown and
    has probability 1. Empty input returns no rows.
    """
    input_df = docs.select(
        doc_id(), whole_text(), F.coalesce(is_training, F.lit(False)).alias("trains")
    )
    blocks = tally.pack_blocks(input_df, _build_token_block, _BLOCK_BYTES)
    with tally.run(
        blocks,
        partial(_fit_and_score, settings),
        settings.max_depth + 2,
        _SCORES_SCHEMA,
    ) as scores:
        return materialize_result(scores)


def _build_token_block(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(batch["text"]))
    return [
        *split_nulls(batch["doc_id"]),
        batch["trains"].to_numpy(zero_copy_only=False),
        *words.hashed(),
    ]


class _BlockTokens(NamedTuple):
    """A block's tokens as indices into its `vocabulary` of hashes. `trains` is the per-token training mask."""

    vocabulary: np.ndarray
    index: np.ndarray
    trains: np.ndarray


class _TreeLevel(NamedTuple):
    """A block's frequent contexts at one depth, their counts, and the positions (`at`) of the tokens following them."""

    at: np.ndarray
    nodes: np.ndarray
    node_of: np.ndarray
    supports: np.ndarray

    @classmethod
    def of(
        cls,
        positions: np.ndarray,
        context_idx: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        min_count: int,
    ) -> _TreeLevel:
        """Build a level. Every context in `context_idx` must have a count of at least `min_count`."""
        frequent_idx = np.flatnonzero(counts >= min_count)
        key_to_node = np.empty(len(keys), np.int32)
        key_to_node[frequent_idx] = np.arange(len(frequent_idx))
        return cls(
            positions,
            keys.take(frequent_idx),
            key_to_node.take(context_idx),
            counts.take(frequent_idx),
        )


class _CountedLevel(NamedTuple):
    """A level with its (context, token) n-gram counts. `gram_of` maps each token to its index in `gram_counts`."""

    level: _TreeLevel
    gram_of: np.ndarray
    gram_counts: np.ndarray

    def where(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (positions, node indices, n-gram counts, context counts) for tokens selected by `mask`."""
        level = self.level
        for start in range(0, len(mask), _TOKENS_PER_STEP):
            selected = start + np.flatnonzero(mask[start : start + _TOKENS_PER_STEP])
            node_idx = level.node_of.take(selected)
            ngram_counts = self.gram_counts.take(self.gram_of.take(selected))
            yield level.at.take(selected), node_idx, ngram_counts, level.supports.take(
                node_idx
            )


class _PartialTree:
    """The subset of the tree that a block has fetched so far.

    A block's program is replayed in every round, so probabilities are computed only where that round needs them.
    """

    def __init__(
        self,
        settings: TreeSettings,
        tokens: _BlockTokens,
        counts: np.ndarray,
        total: int,
        vocab_size: int,
    ):
        self.settings = settings
        self.tokens = tokens
        self.counts = counts
        self.mass = total + settings.pseudo_count * (vocab_size + 1)
        self.levels: list[tuple[_CountedLevel, np.ndarray]] = []

    def test(self, counted_level: _CountedLevel) -> AggregateRequest:
        """Build a request for each node's argmax over its per-weight divergences and the pruning threshold."""
        nodes = counted_level.level.nodes
        threshold = np.full(
            len(nodes), round(self.settings.min_divergence * _UNITS_PER_NAT)
        )
        return AggregateRequest(
            nodes, self._divergences(counted_level), [threshold], largest_only=True
        )

    def at_root(self, left_out: int = 0) -> np.ndarray:
        """Return each vocabulary word's smoothed unigram probability, excluding `left_out` of its occurrences."""
        pseudo_count = self.settings.pseudo_count
        return (np.maximum(self.counts - left_out, 0) + pseudo_count) / max(
            self.mass - left_out, pseudo_count
        )

    def states(
        self, mask: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability and depth at its longest retained context (the root if `mask` is false)."""
        probs = self.at_root(left_out).take(self.tokens.index)
        weights = np.array(self.settings.trusts)
        depths = np.zeros(len(probs), np.int16)
        for depth, (counted_level, weight_idx) in enumerate(self.levels, 1):
            update_mask = (weight_idx < len(weights))[
                counted_level.level.node_of
            ] & mask.take(counted_level.level.at)
            for (
                positions,
                node_idx,
                ngram_counts,
                context_counts,
            ) in counted_level.where(update_mask):
                weight = weights.take(weight_idx.take(node_idx))
                context_term = (
                    weight
                    * np.maximum(ngram_counts - left_out, 0)
                    / (context_counts - left_out)
                )
                probs[positions] = context_term + (1 - weight) * probs.take(positions)
                depths[positions] = depth
        return probs, depths

    def _divergences(self, counted_level: _CountedLevel) -> Iterator[np.ndarray]:
        """For each candidate weight, yield this block's contribution to each node's divergence from its parent."""
        level = counted_level.level
        weights = self.settings.trusts
        is_training = self.tokens.trains.take(level.at)
        token_mask = np.zeros_like(self.tokens.trains)
        token_mask[level.at] = is_training
        parent_probs, _ = self.states(token_mask, left_out=1)
        divergences = np.zeros((len(weights), len(level.nodes)), np.int64)
        for positions, node_idx, ngram_counts, context_counts in counted_level.where(
            is_training
        ):
            ratio = (
                (ngram_counts - 1) / (context_counts - 1) / parent_probs.take(positions)
            )
            for weight, divergence in zip(weights, divergences, strict=True):
                gain = np.rint(np.log(weight * ratio + (1 - weight)) * _UNITS_PER_NAT)
                np.add.at(divergence, node_idx, gain.astype(np.int64))
        yield from divergences


def _fit_and_score(
    settings: TreeSettings, block: int, arrays: list[np.ndarray]
) -> tally.Dialogue:
    ids, is_null, is_training, hash_deltas, token_ids, n_words = arrays
    n_tokens = n_words + 1
    is_training = is_training.astype(bool)
    min_count = settings.min_count
    vocabulary = np.append(np.cumsum(hash_deltas), _END_SENTINEL)
    token_ids = np.insert(token_ids, lengths_to_offsets(n_words)[1:], len(hash_deltas))
    tokens = _BlockTokens(vocabulary, token_ids, np.repeat(is_training, n_tokens))
    is_word = token_ids < len(hash_deltas)

    [[counts, first_block]] = yield [_word_count_request(block, tokens)]
    block_totals = [
        n_tokens[is_training].sum(keepdims=True),
        (first_block == block).sum(keepdims=True),
    ]

    # The preceding end token doubles as a text's start token, since both have the same count.
    positions = np.flatnonzero(np.roll((counts >= min_count).take(token_ids), 1))
    level = _TreeLevel.of(
        positions, token_ids.take(positions - 1), vocabulary, counts, min_count
    )
    ngram_request, ngram_idx = _ngram_count_request(level, tokens)
    [[total], [vocab_size]], [ngram_counts] = yield [
        AggregateRequest(np.array([_END_SENTINEL]), block_totals),
        ngram_request,
    ]
    tree = _PartialTree(settings, tokens, counts, total, vocab_size)

    for depth in range(1, settings.max_depth + 1):
        counted_level = _CountedLevel(level, ngram_idx, ngram_counts)
        if depth < settings.max_depth:
            extendable = np.flatnonzero(
                is_word.take(level.at) & (ngram_counts >= min_count).take(ngram_idx)
            )
            level = _TreeLevel.of(
                level.at.take(extendable) + 1,
                ngram_idx.take(extendable),
                ngram_request.keys,
                ngram_counts,
                min_count,
            )
            ngram_request, ngram_idx = _ngram_count_request(level, tokens)
            [weight_idx], [ngram_counts] = yield [
                tree.test(counted_level),
                ngram_request,
            ]
        else:
            [[weight_idx]] = yield [tree.test(counted_level)]
        tree.levels.append((counted_level, weight_idx))

    probs, depths = tree.states(np.ones(len(token_ids), bool))
    doc_idx = lengths_to_row_indices(n_tokens)
    score = np.bincount(doc_idx, np.log10(probs, out=probs))
    return pa.table(
        {
            "doc_id": with_nulls(ids, is_null),
            "held_out": ~is_training,
            "n_tokens": n_tokens,
            "n_known": row_sums((counts > 0).take(token_ids), n_tokens),
            "train_tokens": np.full(len(ids), total),
            "base_score": np.bincount(
                doc_idx, np.log10(tree.at_root()).take(token_ids)
            ),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
            "mean_depth": row_sums(depths, n_tokens) / n_tokens,
        }
    )


def _word_count_request(block: int, tokens: _BlockTokens) -> AggregateRequest:
    """Request each word's training count and first training block, which counts it toward the vocabulary size."""

    @cache
    def count_words() -> np.ndarray:
        return np.bincount(
            tokens.index[tokens.trains], minlength=len(tokens.vocabulary)
        )

    def get_block_ids() -> np.ndarray:
        return np.where(count_words() > 0, block, tally.NO_MINIMUM)

    return AggregateRequest(
        tokens.vocabulary, map(call, [count_words]), map(call, [get_block_ids])
    )


def _ngram_count_request(
    level: _TreeLevel, tokens: _BlockTokens
) -> tuple[AggregateRequest, np.ndarray]:
    """Return a request for (context, token) n-gram counts, and each token's index into the request's keys."""
    ngram_hashes = np.empty(len(level.at), np.uint64)
    for start in range(0, len(ngram_hashes), _TOKENS_PER_STEP):
        chunk = slice(start, start + _TOKENS_PER_STEP)
        token_hashes = tokens.vocabulary.take(tokens.index.take(level.at[chunk]))
        ngram_hashes[chunk] = extend(
            level.nodes.take(level.node_of[chunk]), token_hashes
        )
    keys, ngram_idx = distinct(ngram_hashes)

    def count_ngrams() -> Iterator[np.ndarray]:
        yield np.bincount(ngram_idx[tokens.trains.take(level.at)], minlength=len(keys))

    return AggregateRequest(keys, count_ngrams()), ngram_idx
