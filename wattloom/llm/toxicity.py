"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias (Garg et al., 2019).

Abusive text mentions some groups far more often than others, so a standard classifier learns that the identity terms
themselves are toxic. To counter this, every labelled sentence with an identity term is rewritten with the other terms
in its category, and the squared logit difference is added to the logistic regression loss.

The features are text length plus the terms and stems that are significantly more frequent in toxic texts. Feature
selection, counterfactual generation and scoring are distributed; only the final optimisation, on a bounded number of
sparse rows, runs on the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support.arrays import (
    distinct,
    list_array,
    mix64,
    lengths_to_row_indices,
)
from wattloom.llm.support.batches import annotate, limit_batch_bytes, doc_id, whole_text
from wattloom.llm.support.storage import Workspace
from wattloom.llm.support.words import split_terms

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "straight",
        "heterosexual",
        "gay",
        "lesbian",
        "homosexual",
        "bisexual",
        "queer",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "protestants",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "african",
        "asian",
        "european",
        "american",
        "arab",
        "hispanic",
        "mexican",
        "indian",
        "chinese",
    ),
    ("young", "old", "elderly", "blind", "deaf", "disabled"),
    ("man", "woman", "boy", "girl", "person", "immigrant", "refugee"),
    ("men", "women", "boys", "girls", "people", "immigrants", "refugees"),
    ("male", "female"),
)

_STEM_LETTERS = 6
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_SWAPPED_BATCH_BYTES = 1 << 18
_TYPICAL_TERMS = 300
# Prior variances of the intercept and the text length weight.
_BASE_VARIANCES = (100.0, 1.0)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training uses at most `max_rows` labels, sampled by id hash, and `max_features` features.

    A feature needs a G statistic of at least `min_evidence`. The prior variance of its weight approaches `variance` as
    that statistic exceeds the maximum expected by chance across all features. `pairing` weights a sentence's mean
    squared logit difference against a document's log loss; 0 disables counterfactual logit pairing.
    """

    max_rows: int = 50_000
    max_features: int = 2_000
    min_evidence: float = 10.0
    variance: float = 20.0
    pairing: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (`features`) and their `weights`, followed by the intercept and the length weight."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(_build_design_matrix(self.features, texts).times(self.weights))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Labels with nulls or no matching document are ignored. Texts are deduplicated and their labels averaged. A null
    text is treated as empty. With no valid labels, the model predicts non-toxic for every text.
    """
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("double")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(settings.max_rows)
    )
    labelled_docs = docs.select(doc_id(), whole_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            labelled_docs.groupBy("text").agg(F.avg("toxic").alias("toxic"))
        )
        n_texts, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
        if not n_texts:
            return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf, 0]))
        features, confidence = _select_features(
            workspace.store(_count_features(sample)), n_texts, n_toxic, settings
        )
        design, targets = _collect_design_matrix(sample, features, settings.max_rows)
        penalty = settings.pairing * _counterfactual_penalty(
            sample, features, settings.identity_terms
        )

    penalty += np.diag(1 / np.append(settings.variance * confidence, _BASE_VARIANCES))
    return ToxicityModel(features, _minimize_log_loss(design, targets, penalty))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`: 1 if `score` >= 0.5, else 0.

    A null text is treated as empty. Rows are scored independently, so duplicate rows and null ids are preserved and
    empty input returns no rows.
    """
    scored = annotate(
        docs, whole_text(), lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class IdentitySwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._kinds = {
            term: category for category in identity_terms for term in category
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield (sentence, counterfactual, weight) for sentences with identity terms. Weights sum to 1 per sentence."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = re.split(r"([\W_]+)", sentence)
            positions = [i for i, word in enumerate(words) if word in self._kinds]
            shifts = range(
                1, max((len(self._kinds[words[i]]) for i in positions), default=1)
            )
            for shift in shifts:
                swapped = words.copy()
                for i in positions:
                    category = self._kinds[words[i]]
                    swapped[i] = category[
                        (category.index(words[i]) + shift) % len(category)
                    ]
                yield sentence, "".join(swapped), 1 / len(shifts)

    def mentions(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain an identity term."""
        terms = split_terms(texts)
        return (
            terms.where(
                pc.is_in(terms.vocabulary, pa.array(self._kinds, pa.large_string()))
            ).counts
            > 0
        )


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted feature hashes, each term's and stem's index into them, and the term count per text."""
    terms = split_terms(texts)
    stems = terms._replace(
        vocabulary=pc.utf8_slice_codeunits(terms.vocabulary, 0, _STEM_LETTERS)
    )
    hashes, hash_indices = distinct(
        np.column_stack([terms.hashes(), mix64(stems.hashes())]).view(np.int64).ravel()
    )
    return hashes, hash_indices.reshape(-1, 2)[terms.index].ravel(), terms.counts


def _build_design_matrix(features: np.ndarray, texts: pa.Array) -> SparseMatrix:
    """Build one row per text: log-scaled feature counts, a constant 1 for the intercept, and log-scaled length."""
    hashes, hash_indices, counts = _occurrences(texts)
    n_columns = len(features) + len(_BASE_VARIANCES)
    is_selected = np.isin(hashes, features, assume_unique=True)[hash_indices]
    flat_indices = (
        lengths_to_row_indices(2 * counts)[is_selected] * n_columns
        + np.searchsorted(features, hashes)[hash_indices[is_selected]]
    )
    intercept_indices = np.arange(len(texts)) * n_columns + len(features)
    flat_indices, inverse = distinct(
        np.concatenate([flat_indices, intercept_indices, intercept_indices + 1])
    )
    (rows, columns), values = np.divmod(flat_indices, n_columns), np.log2(
        1 + np.bincount(inverse)
    )
    values[columns == n_columns - 1] = np.log1p(counts / _TYPICAL_TERMS)
    return SparseMatrix(rows, columns, values, (len(texts), n_columns))


def _count_features(sample: DataFrame) -> DataFrame:
    """Compute each `feature`'s document frequency, overall (`texts`) and in toxic texts (`toxic`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes, hash_indices, counts = _occurrences(batch["text"])
            feature_indices, text_indices = np.divmod(
                distinct(
                    hash_indices * len(batch) + lengths_to_row_indices(2 * counts)
                )[0],
                len(batch),
            )
            toxic_counts = np.bincount(
                feature_indices, batch["toxic"].to_numpy()[text_indices]
            ).astype(float)
            yield pa.record_batch(
                {
                    "feature": hashes,
                    "texts": np.bincount(feature_indices),
                    "toxic": toxic_counts,
                }
            )

    by_feature = sample.mapInArrow(
        count_partition, "feature long, texts long, toxic double"
    ).groupBy("feature")
    return by_feature.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    ).where("texts > 1")


def _select_features(
    counts: DataFrame, n_texts: int, n_toxic: float, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features most associated with toxicity by G-test, and a confidence from 0 to 1 for each."""

    def log_likelihood(positives: Column, support: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / support)).otherwise(0)
            for count in (positives, support - positives)
        )

    positives = F.col("toxic")
    support = F.col("texts")
    alt_log_likelihood = log_likelihood(positives, support) + log_likelihood(
        n_toxic - positives, n_texts - support
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    candidates = counts.where(positives * n_texts > support * n_toxic).select(
        "feature", g_statistic.alias("evidence")
    )
    ranked = candidates.where(F.col("evidence") >= settings.min_evidence).orderBy(
        F.desc("evidence"), "feature"
    )
    selected = ranked.limit(settings.max_features).toArrow().sort_by("feature")
    noise_threshold = 2 * math.log(max(counts.count(), 1))
    return selected["feature"].to_numpy(), _sigmoid(
        (selected["evidence"].to_numpy() - noise_threshold) / 2
    )


def _collect_design_matrix(
    sample: DataFrame, features: np.ndarray, max_rows: int
) -> tuple[SparseMatrix, np.ndarray]:
    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            matrix = _build_design_matrix(features, batch["text"])
            row_sizes = np.bincount(matrix.rows)
            arrays = [
                list_array(matrix.columns.astype(np.int32), row_sizes),
                list_array(matrix.values.astype(np.float32), row_sizes),
            ]
            yield pa.record_batch(
                [batch["draw"], batch["toxic"], *arrays],
                ["draw", "toxic", "columns", "values"],
            )

    schema = "draw long, toxic double, columns array<int>, values array<float>"
    vectorized = sample.withColumn("draw", F.xxhash64("text")).mapInArrow(
        vectorize_partition, schema
    )
    table = vectorized.orderBy("draw").limit(max_rows).toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return (
        SparseMatrix(*coo_arrays, (len(table), len(features) + len(_BASE_VARIANCES))),
        table["toxic"].to_numpy(),
    )


def _counterfactual_penalty(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return P such that `w.T @ P @ w` sums each sentence's mean squared logit difference from its counterfactuals."""
    compute_partials = partial(
        _squared_changes, features, IdentitySwapper(identity_terms)
    )
    partial_sums = sample.mapInArrow(
        compute_partials, "row long, column long, value double"
    )
    rows, columns, values = (
        array.to_numpy()
        for array in partial_sums.groupBy("row", "column")
        .sum("value")
        .toArrow()
        .columns
    )
    penalty = np.zeros([len(features) + len(_BASE_VARIANCES)] * 2)
    penalty[rows, columns] = values
    return penalty


def _squared_changes(
    features: np.ndarray, swapper: IdentitySwapper, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _SWAPPED_BATCH_BYTES):
        texts = batch["text"].filter(swapper.mentions(batch["text"])).to_pylist()
        if pairs := [pair for text in texts for pair in swapper.pairs(text)]:
            *sentence_lists, pair_weights = zip(*pairs, strict=True)
            original, swapped = (
                _build_design_matrix(features, pa.array(sentences))
                for sentences in sentence_lists
            )
            n_columns = original.shape[1]
            flat_indices, inverse = distinct(
                np.concatenate(
                    [
                        matrix.rows * n_columns + matrix.columns
                        for matrix in (original, swapped)
                    ]
                )
            )
            deltas = np.bincount(inverse, np.append(original.values, -swapped.values))
            pair_indices, column_indices = np.divmod(
                flat_indices[deltas != 0], n_columns
            )
            changed_columns, dense_columns = distinct(column_indices)
            dense_deltas = np.zeros((len(pairs), len(changed_columns)))
            dense_deltas[pair_indices, dense_columns] = deltas[deltas != 0]
            rows, columns = np.meshgrid(changed_columns, changed_columns, indexing="ij")
            values = (dense_deltas.T * pair_weights) @ dense_deltas
            yield pa.record_batch(
                {
                    "row": rows.ravel(),
                    "column": columns.ravel(),
                    "value": values.ravel(),
                }
            )


def _minimize_log_loss(
    design: SparseMatrix, targets: np.ndarray, penalty: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Find the weights w that minimise log loss plus `w.T @ penalty @ w / 2` using the damped Newton method."""

    def loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + weights @ penalty @ weights / 2
        )

    def apply_hessian(variances: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return (
            design.transposed_times(variances * design.times(vector)) + penalty @ vector
        )

    weights, squared_design = np.zeros(design.shape[1]), design._replace(
        values=design.values**2
    )
    for _ in range(max_iter):
        predicted = _sigmoid(design.times(weights))
        gradient, variances = design.transposed_times(
            predicted - targets
        ) + penalty @ weights, predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            partial(apply_hessian, variances),
            squared_design.transposed_times(variances) + penalty.diagonal(),
            gradient,
        )
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in rhs:
        if error <= 1e-4 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
