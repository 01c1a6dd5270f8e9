from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows
from wattloom.llm import suffix_tree
from wattloom.llm.suffix_tree import TreeSettings, score_documents

START, END = "start", "end"


def tokenize(text: str | None) -> list[bytes | str]:
    return [*(text or "").encode().lower().split(), END]


class ReferenceSuffixTree:
    """In-memory reference implementation of the suffix tree language model."""

    def __init__(self, texts: list[str | None], settings: TreeSettings):
        self.settings = settings
        self.follows = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for length in range(len(history) + 1):
                    self.follows[history[len(history) - length :]][token] += 1
        self.counts = Counter(
            {context: tokens.total() for context, tokens in self.follows.items()}
        )
        self.trust = cache(self._trust)

    def events(self, text: str | None):
        tokens = [START, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i]

    def probability(self, context: tuple, token, n_held_out: int = 0) -> float:
        if not context:
            root = self.follows[()]
            return (root[token] - n_held_out + 0.1) / (
                self.counts[()] - n_held_out + 0.1 * (len(root) + 1)
            )
        return self._mixed(self.trust(context), context, token, n_held_out)

    def score(self, text: str | None, depth: int) -> float:
        return sum(
            math.log10(self.probability(history[::-1][:depth][::-1], token))
            for history, token in self.events(text)
        )

    def _mixed(self, weight: float, context: tuple, token, n_held_out: int) -> float:
        context_prob = weight and (self.follows[context][token] - n_held_out) / (
            self.counts[context] - n_held_out
        )
        return weight * context_prob + (1 - weight) * self.probability(
            context[1:], token, n_held_out
        )

    def _trust(self, context: tuple) -> float:
        def divergence(weight: float) -> float:
            return sum(
                count
                * math.log(
                    self._mixed(weight, context, token, 1)
                    / self.probability(context[1:], token, 1)
                )
                for token, count in self.follows[context].items()
            )

        if self.counts[context] < self.settings.min_count:
            return 0
        best_weight = max(self.settings.trusts, key=divergence)
        return (
            best_weight
            if divergence(best_weight) >= self.settings.min_divergence
            else 0
        )


def test_scores_match_in_memory_reference(spark, rng):
    phrases = ["Red sky at night", "blue sky at noon", "grey sea at dawn"]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {rng.choice(phrases)} {generate_text(rng, 9)}"
        for _ in range(300)
    ]
    rows = [
        *with_edge_case_rows([*texts, generate_text(rng, 30_000)]),
        (1000, "red sky at night"),
        (1010, "red sky at noon"),
    ]
    is_train = {doc_id: doc_id is not None and doc_id % 10 != 0 for doc_id, _ in rows}
    tree = ReferenceSuffixTree(
        [text for doc_id, text in rows if is_train[doc_id]], TreeSettings()
    )

    scores = score_documents(
        make_documents_df(spark, rows, "score trains data asker"),
        F.col("doc_id") % 10 != 0,
    ).collect()

    actual = {(row.doc_id, row.n_tokens): row for row in scores}
    assert len(scores) == len(rows)
    for doc_id, text in rows:
        row = actual[doc_id, len(tokenize(text))]
        n_known = sum(token in tree.follows[()] for token in tokenize(text))
        assert (row.held_out, row.n_known, row.train_tokens) == (
            not is_train[doc_id],
            n_known,
            tree.counts[()],
        )
        assert (row.base_score, row.score) == pytest.approx(
            (tree.score(text, 0), tree.score(text, 3))
        )
    assert (
        tree.trust((b"red", b"sky", b"at"))
        and actual[1000, 5].score > actual[1010, 5].score + 1
    )


def test_independent_words_back_off_to_unigram_model(spark, rng):
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in range(200)]
    scores_df = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") >= 20, TreeSettings(max_depth=1)
    ).where("held_out")
    depth, score, base_score = scores_df.agg(
        F.avg("mean_depth"), F.sum("score"), F.sum("base_score")
    ).first()
    assert depth < 0.02 and score == pytest.approx(base_score, rel=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_empty_training_set_yields_probability_one(spark, rows):
    scores = score_documents(
        make_documents_df(spark, rows), F.lit(False), TreeSettings(max_depth=1)
    ).collect()
    assert [(row.n_known, row.train_tokens, row.score) for row in scores] == [
        (0, 0, 0.0)
    ] * len(rows)


def test_scoring_is_deferred_until_final_round(rng, monkeypatch):
    settings = TreeSettings()
    texts = [generate_text(rng, 500), "red sky at night " * 20]
    block = suffix_tree._build_token_block(
        pa.record_batch({"doc_id": [1, 2], "text": texts, "trains": [True, True]})
    )
    monkeypatch.setattr(np, "log10", log10_spy := Mock(wraps=np.log10))
    coroutine, responses = suffix_tree._fit_and_score(settings, 0, block), None
    for _ in range(settings.max_depth + 2):
        requests = [
            ([*request.sums, *request.minima], request.largest_only)
            for request in coroutine.send(responses)
        ]
        responses = [
            [np.argmax(columns, axis=0)] if largest_only else columns
            for columns, largest_only in requests
        ]
    assert log10_spy.call_count == 0
    with pytest.raises(StopIteration):
        coroutine.send(responses)
    assert log10_spy.call_count == 2
