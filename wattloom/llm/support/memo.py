"""Per-worker cache of results by word. Most distinct words in a batch also appear in earlier batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 << 20


class WordCache:
    """Cache of one function's results by word. Above `max_bytes`, words not in the latest batch are evicted."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def recall(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return `compute(words)`, passing only cache misses to `compute`. `words` must be distinct."""
        cached = [] if self._known is None else [self._known]
        cache_idx = self._places(words)
        is_new = cache_idx < 0
        new_words = words.filter(is_new)
        entries = pa.concat_batches(
            [
                *cached,
                pa.record_batch({"word": new_words, "result": compute(new_words)}),
            ]
        )
        cache_idx[is_new] = np.arange(len(entries) - len(new_words), len(entries))
        self._known = (
            entries if entries.nbytes <= self._max_bytes else entries.take(cache_idx)
        )
        return entries["result"].take(cache_idx)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. The hash table is built on the batch, the smaller side."""
        cache_idx = np.full(len(words), -1)
        if self._known is not None:
            batch_idx = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
            hits = np.flatnonzero(batch_idx >= 0)
            cache_idx[batch_idx[hits]] = hits
        return cache_idx


@lru_cache(maxsize=1)
def get_worker_cache(owner: str, max_bytes: int = MAX_CACHE_BYTES) -> WordCache:
    """Return the cache this worker reuses across tasks. A task with a different `owner` replaces it."""
    return WordCache(max_bytes)
