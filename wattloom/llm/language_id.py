"""Language identification with one unigram model per language over a shared vocabulary of pieces (Kudo, 2018).

A text's likelihood is the sum over all its segmentations into pieces, which the forward algorithm gives. So no
language is favoured by how a tokenizer happens to split its words. Piece probabilities are fitted by expectation
maximisation on the word counts of all training documents.

A text is read as its words that have a letter, in lower case. Punctuation and layout say little about a language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattloom.llm.lattice import Lattice, PieceMatcher
from wattloom.llm.piece_codec import text_pieces
from wattloom.llm.support.arrays import distinct, owners_of
from wattloom.llm.support.batches import (
    annotate,
    bounded,
    restored,
    set_aside,
    slices,
    whole_text,
)
from wattloom.llm.support.memo import worker_memo
from wattloom.llm.support.storage import Workspace
from wattloom.llm.support.words import Words, split_terms

UNDETERMINED = "und"

# The shares of a language's probability that follow all languages together, and that are spread evenly.
_POOLED_SHARE = 0.01
_EVEN_SHARE = 0.001
# A lattice takes about two hundred times the bytes of its text.
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """`log_probabilities` has a row for each language, a column for each piece and one for unknown characters."""

    matcher: PieceMatcher
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_languages(
    labelled: DataFrame,
    vocabulary_file: str,
    *,
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Learn from the `text` of all rows with a `lang`, over the pieces of a SentencePiece model file.

    Rows without a language or without a letter teach nothing, and repeated rows count each time. If nothing is left,
    the model knows no language. The model is sent to every task, so more than `max_languages` labels are an error.
    """
    matcher = PieceMatcher(
        text_pieces(SentencePieceProcessor(model_file=vocabulary_file))
    )
    rows = labelled.where(F.col("lang").isNotNull()).select(
        whole_text("lang"), whole_text()
    )
    counted = rows.mapInArrow(
        partial(_count_segments, matcher), "lang string, text binary, count long"
    )

    with Workspace(labelled.sparkSession) as work:
        segments = work.store(
            counted.groupBy("lang", "text").agg(F.sum("count").alias("count"))
        )
        found = (
            segments.select("lang")
            .distinct()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(found) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        languages = tuple(row.lang for row in found)
        model = LanguageModel(
            matcher, languages, np.tile(_even(matcher), (len(languages), 1))
        )
        for _ in range(iterations if languages else 0):
            parts = segments.mapInArrow(
                partial(_expect_pieces, model),
                "language long, piece long, count double",
            )
            totals = parts.groupBy("language", "piece").agg(F.sum("count")).toArrow()
            language, piece, count = (column.to_numpy() for column in totals.columns)
            counts = np.zeros_like(model.log_probabilities)
            counts[language, piece] = count
            model = LanguageModel(matcher, languages, _smoothed(counts))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the likeliest language `lang_pred` and its posterior probability `score`.

    All languages are equally likely beforehand. So is "none of them", a model in which all pieces are equally
    probable; a text in a foreign script therefore scores near 0. A tie goes to the first language in code order.

    A null text, a text without a letter and any text under a model without languages are `und` with score 0. Rows are
    judged independently and whole, so repeated rows and null ids pass through and an empty table gives no rows.
    """
    return annotate(
        docs,
        whole_text(),
        partial(_identify, model, uuid.uuid4().hex),
        "lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The rows whose language has at least `min_score`. A model without languages keeps all texts with a letter."""
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return restored(
        identify_languages(set_aside(docs), model).where(is_identified), F.col("text")
    )


def forward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """For each node, the log of the summed probability of all paths up to it, given each edge's log probability."""
    reach = np.full(lattice.node_count, -np.inf)
    reach[lattice.first_nodes] = 0
    totals = np.zeros(lattice.node_count)
    for step in lattice.steps():
        ends = lattice.ends[step]
        offers = reach[lattice.starts[step]] + weights[step]
        np.maximum.at(reach, ends, offers)
        largest = reach[ends]
        np.add.at(totals, ends, np.exp(offers - largest))
        reach[ends] = largest + np.log(totals[ends])
    return reach


def _backward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    rest = np.full(lattice.node_count, -np.inf)
    rest[lattice.last_nodes] = 0
    for step in reversed(list(lattice.steps())):
        starts = lattice.starts[step]
        rest[starts] = np.logaddexp(
            rest[starts], weights[step] + rest[lattice.ends[step]]
        )
    return rest


def _segments(matcher: PieceMatcher, texts: pa.Array) -> Words:
    terms = split_terms(texts)
    words = terms.where(pc.match_substring_regex(terms.vocabulary, r"\pL"))
    return words.split_into(
        matcher.segments(pc.binary_replace_slice(words.vocabulary, 0, 0, " "))
    )


def _count_segments(
    matcher: PieceMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        segments = _segments(matcher, batch["text"])
        labels = batch["lang"].dictionary_encode()
        label_of = np.repeat(labels.indices.to_numpy(), segments.counts)
        pairs, pair_of = distinct(
            segments.index.astype(np.int64) * len(labels.dictionary) + label_of
        )
        segment, label = np.divmod(pairs, len(labels.dictionary))
        text = segments.vocabulary.take(segment).cast(pa.binary())
        yield pa.record_batch(
            {
                "lang": labels.dictionary.take(label),
                "text": text,
                "count": np.bincount(pair_of),
            }
        )


def _expect_pieces(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """How often each language uses each piece, averaged over the segmentations by their probability."""
    expected = np.zeros_like(model.log_probabilities)
    for batch in bounded(batches, _LATTICE_BYTES):
        lattice = model.matcher.lattice(batch["text"])
        row = owners_of(lattice.last_nodes - lattice.first_nodes + 1)[lattice.starts]
        cells = (
            pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()[row],
            lattice.pieces,
        )
        weights = model.log_probabilities[cells]
        reach = forward(lattice, weights)
        rest = _backward(lattice, weights)
        share = np.exp(
            reach[lattice.starts]
            + weights
            + rest[lattice.ends]
            - reach[lattice.last_nodes][row]
        )
        np.add.at(expected, cells, share * batch["count"].to_numpy()[row])
    language, piece = expected.nonzero()
    yield pa.record_batch(
        {"language": language, "piece": piece, "count": expected[language, piece]}
    )


def _smoothed(counts: np.ndarray) -> np.ndarray:
    own = counts / counts.sum(axis=1, keepdims=True)
    shared = _POOLED_SHARE * own.mean(axis=0) + _EVEN_SHARE / counts.shape[1]
    return np.log((1 - _POOLED_SHARE - _EVEN_SHARE) * own + shared)


def _even(matcher: PieceMatcher) -> np.ndarray:
    return np.full(matcher.size + 1, -np.log(matcher.size + 1))


def _log_likelihoods(model: LanguageModel, segments: pa.Array) -> pa.FixedSizeListArray:
    """For each segment, its log likelihood in each language and then in none of them."""
    found = np.zeros((len(segments), len(model.languages) + 1))
    for part in slices(pc.binary_length(segments).to_numpy(), _LATTICE_BYTES):
        lattice = model.matcher.lattice(segments[part])
        for column, log_probabilities in enumerate(
            [*model.log_probabilities, _even(model.matcher)]
        ):
            found[part, column] = forward(lattice, log_probabilities[lattice.pieces])[
                lattice.last_nodes
            ]
    return pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1])


def _identify(
    model: LanguageModel, memo_owner: str, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    if not model.languages:
        return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
    segments = _segments(model.matcher, texts)
    recalled = worker_memo(memo_owner).recall(
        segments.vocabulary, partial(_log_likelihoods, model)
    )
    of_segments = (
        recalled.flatten().to_numpy().reshape(-1, len(model.languages) + 1).T.copy()
    )
    text_of = owners_of(segments.counts)
    likelihoods = np.array(
        [np.bincount(text_of, own[segments.index], len(texts)) for own in of_segments],
        float,
    )

    has_letter = segments.counts > 0
    best = np.where(has_letter, likelihoods[:-1].argmax(axis=0), len(model.languages))
    posterior = np.exp(likelihoods[:-1].max(axis=0) - np.logaddexp.reduce(likelihoods))
    return [
        pa.array([*model.languages, UNDETERMINED]).take(best),
        np.where(has_letter, posterior, 0.0),
    ]
