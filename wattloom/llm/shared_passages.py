"""Count the words of each text that fall in long passages shared with other rows, regardless of byte length.

Comparing every word window would shuffle one key per word in the corpus. Instead, texts are first compared by their
*anchors*, or winnowing fingerprints: the minimum hash of any 16 consecutive words in each window (Schleimer et al.,
2003). Equal windows have equal anchors, so no passage is missed, and most adjacent windows share an anchor, so there
are few to shuffle. Only texts that share an anchor are then compared window by window, using 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support import arrays, tally
from wattloom.llm.support.batches import whole_text
from wattloom.llm.support.storage import Workspace, materialize_result
from wattloom.llm.support.words import split_words

_ANCHOR_WORDS = 16


def text_digest() -> Column:
    """Return the text hash used as the join key for the output of `count_shared_words`."""
    return F.xxhash64("text").alias("digest")


def count_shared_words(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return `digest` and `n_shared_words` for each distinct text that shares a passage with another row.

    A word counts if it is part of `min_words` consecutive words that also occur in another row, including an exact
    duplicate of this one. Words are delimited by ASCII whitespace, and whitespace differences are ignored. Passages
    repeated only within a single text do not count. Null texts never match, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(text_digest(), whole_text())
    with Workspace(docs.sparkSession) as work:
        blocks = tally.pack_blocks(texts, partial(_build_anchor_block, min_words))
        with tally.run(blocks, _find_candidates, 1, "digest long") as result:
            candidates = work.store(result)
        blocks = tally.pack_blocks(
            texts.join(candidates, "digest", "left_semi"), _build_word_block
        )
        with tally.run(
            blocks,
            partial(_count_block_shared_words, min_words),
            1,
            "digest long, n_shared_words long",
        ) as result:
            return materialize_result(result.distinct())


def _reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _window_positions(
    word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the row index of every window that fits within a single text."""
    n_windows = np.maximum(word_counts - width + 1, 0)
    return arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts)[:-1], n_windows
    ), arrays.lengths_to_row_indices(n_windows)


def _build_anchor_block(min_words: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Compute anchors from each word's length, first byte and last byte. Collisions can only add extra candidates."""
    data, offsets = arrays.to_byte_buffers(batch["text"])
    data = np.insert(data, offsets, 0x20)
    word_boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    )
    first = word_boundaries[::2] + 1
    last = word_boundaries[1::2]
    word_signatures = ((last - first + 1) << 8 | data[first]) << 8 | data[last]
    ngram_size = min(_ANCHOR_WORDS, min_words)
    hashes = _reduce_windows(word_signatures.view(np.uint64), ngram_size, arrays.extend)
    starts, row_idx = _window_positions(
        np.diff(np.searchsorted(first, offsets + np.arange(len(offsets)))), min_words
    )
    anchors = _reduce_windows(hashes, min_words - ngram_size + 1, np.minimum)[starts]
    is_new = arrays.differs_from_previous(anchors) | arrays.differs_from_previous(
        row_idx
    )
    # Minimum hashes are biased towards small values, so rehash them to avoid skew in the first shards.
    return [batch["digest"].to_numpy(), row_idx[is_new], arrays.mix64(anchors[is_new])]


def _build_word_block(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch["digest"].to_numpy(), *split_words(batch["text"]).hashed()]


def _occurs_in_multiple_rows(
    hashes: np.ndarray, row_idx: np.ndarray
) -> Generator[list[tally.AggregateRequest], list, np.ndarray]:
    """Return a mask of the block's hashes that also occur in another row of any block."""
    keys, key_idx = arrays.distinct(hashes)
    last_row = arrays.reduce_by_group(np.maximum, key_idx, row_idx, len(keys))
    capped_row_counts = np.ones(len(keys), np.int64)
    capped_row_counts[key_idx[row_idx != last_row[key_idx]]] = 2
    [[total_counts]] = yield [tally.AggregateRequest(keys, [capped_row_counts])]
    return total_counts[key_idx] > 1


def _find_candidates(_: int, block: list[np.ndarray]) -> tally.Dialogue:
    digests, row_idx, anchors = block
    is_shared = yield from _occurs_in_multiple_rows(anchors, row_idx)
    return pa.table({"digest": np.unique(digests[row_idx[is_shared]])})


def _count_block_shared_words(
    min_words: int, _: int, block: list[np.ndarray]
) -> tally.Dialogue:
    digests, hash_deltas, hash_idx, word_counts = block
    starts, row_idx = _window_positions(word_counts, min_words)
    window_hashes = _reduce_windows(
        np.cumsum(hash_deltas)[hash_idx], min_words, arrays.extend
    )[starts]
    is_shared = yield from _occurs_in_multiple_rows(window_hashes, row_idx)
    n_new_words = np.minimum(np.diff(starts[is_shared], prepend=-min_words), min_words)
    n_shared_words = arrays.reduce_by_group(
        np.add, row_idx[is_shared], n_new_words, len(digests)
    )
    return pa.table(
        {
            "digest": digests[n_shared_words > 0],
            "n_shared_words": n_shared_words[n_shared_words > 0],
        }
    )
