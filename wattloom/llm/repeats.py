"""Exact substring deduplication: remove long byte strings that occur more than once (based on Lee et al., 2022).

A byte-level suffix array would be many times the size of the corpus, so this one is built over phrases (see
`phrases`). The algorithm has four steps:

1. Drop phrases that occur only once, since they cannot be part of a duplicate. This leaves *runs* of repeated phrases.
2. Sort the suffixes of the distinct runs with the difference-cover algorithm (see `suffix_array`).
3. Compute the longest common prefix (LCP) of adjacent suffixes. A window inside a common prefix is a duplicate; a
   window whose body is not shared is not.
4. Resolve the windows that extend past a common prefix, either by part of a phrase or beyond the sort depth. Comparing
   them with the other windows that have the same body makes the result byte-exact.

Phrases and the windows in step 4 are compared by 64-bit hashes. A collision cannot cause a false negative, and can only
cause a false positive for a window that is already partly duplicated.

An optional word threshold is also supported. Windows that meet it but fall below the byte threshold are rare in prose,
so they are simply grouped by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.phrases import MIN_WINDOW_BYTES, Phrases, hash_windows
from wattloom.llm.suffix_array import compute_neighbour_lcp, sort_suffixes
from wattloom.llm.support import arrays, tally
from wattloom.llm.support.batches import (
    limit_batch_bytes,
    doc_id,
    unpack_extra_columns,
    pack_extra_columns,
    split_nulls,
    with_nulls,
)
from wattloom.llm.support.storage import Workspace, materialize_result
from wattloom.llm.support.tally import AggregateRequest

# Key rows by id and text digest so that null or duplicate ids cannot conflate different texts.
_ROW_KEY = ["doc_id", "digest"]
_RUNS_SCHEMA = "doc_id long, digest long, first_phrase long, symbols array<long>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOWS_SCHEMA = "doc_id long, digest long, start long, end long, name long"
# Keep blocks small because step 4 may need one hash per byte.
_EDGE_BLOCK_BYTES = 2 << 20


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    depth: int = 18,
) -> DataFrame:
    """Add `removed_spans`: the maximal byte ranges [start, end) of each text covered by duplicate substrings.

    A byte of the UTF-8 text is covered if it lies in a substring of `min_bytes` bytes that also occurs at another
    position in any row. All occurrences count, including overlapping ones. Substrings never cross document boundaries.
    If `min_words` is set, a duplicate substring of that many whole words also counts, regardless of its byte length.
    Words are delimited by ASCII whitespace.

    Suffixes are sorted by their first `depth` phrases, which does not affect the result. A window of prose spans about
    a dozen phrases regardless of its length; only periodic text is split into many more.

    Null texts have no spans, nor do texts shorter than `min_bytes` unless they match on `min_words`. Duplicate rows
    count as separate occurrences, and rows with null or duplicate ids are each processed by their own text. Empty input
    returns no rows.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    all_texts = docs.select(
        doc_id(), F.xxhash64(_text_bytes()).alias("digest"), _text_bytes().alias("text")
    )
    long_texts = all_texts.where(F.length("text") >= min_bytes)

    with Workspace(docs.sparkSession) as work:
        blocks = tally.pack_blocks(long_texts, partial(_build_phrase_block, min_bytes))
        with tally.run(blocks, _find_repeated_runs, 1, _RUNS_SCHEMA) as result:
            runs = work.store(result)
        with Workspace(docs.sparkSession) as sort_work:
            shared_prefixes = work.store(
                _compute_shared_prefixes(runs, depth, sort_work)
            )
        candidates = _join_to_docs(long_texts, shared_prefixes, "runs", "inner")
        blocks = tally.pack_blocks(
            candidates, partial(_build_edge_block, min_bytes, depth), _EDGE_BLOCK_BYTES
        )
        schema = f"doc_id long, digest long, spans {_SPANS_TYPE}"
        with tally.run(
            blocks, partial(_find_block_spans, min_bytes), 2, schema
        ) as result:
            spans = materialize_result(
                result.distinct().withColumnRenamed("spans", "removed_spans")
            )
        if min_words is not None:
            windows = work.store(
                all_texts.mapInArrow(
                    partial(_hash_short_windows, min_words, min_bytes), _WINDOWS_SCHEMA
                )
            )
            duplicate_hashes = windows.groupBy("name").count().where("count > 1")
            spans = materialize_result(
                _merge_spans(spans, windows.join(duplicate_hashes, "name", "left_semi"))
            )

    with_spans = _join_to_docs(
        docs.drop("removed_spans"), spans, "removed_spans", "left"
    )
    return with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    )


def kept_bytes(whole_characters: bool = False) -> Column:
    """Return the bytes outside a row's `removed_spans`. With `whole_characters`, also drop partly covered characters."""

    def remove_spans(data: Column) -> Column:
        starts = F.col("removed_spans")["start"]
        ends = F.col("removed_spans")["end"]
        if whole_characters:
            starts = F.transform(
                starts, lambda start: _character_boundary(data, start, -1)
            )
            ends = F.transform(ends, lambda end: _character_boundary(data, end, 1))
        # Casts between binary and string do not validate UTF-8, so partial characters pass through unchanged.
        segments = F.zip_with(
            F.array_prepend(ends, F.lit(0).cast("long")),
            F.array_append(starts, F.length(data).cast("long")),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", segments).cast("binary")

    # Bind the text as a lambda argument so it is copied to bytes once rather than once per span.
    return F.transform(F.array(_text_bytes()), remove_spans)[0]


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 400, *, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, dropping documents that become blank as a result."""
    is_unchanged = F.size("removed_spans") == 0
    with_spans = find_duplicate_spans(
        pack_extra_columns(docs), min_bytes, min_words=min_words
    )
    with_spans = with_spans.withColumn("kept", kept_bytes(True).cast("string"))
    remaining = with_spans.where(is_unchanged | F.col("kept").rlike(r"\S"))
    return unpack_extra_columns(
        remaining, F.when(is_unchanged, F.col("text")).otherwise(F.col("kept"))
    )


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `direction`, starting from `offset` inclusive."""
    positions = [offset + direction * distance for distance in range(4)]
    return F.coalesce(
        *(
            F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in positions
        ),
        offset,
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _join_to_docs(
    docs: DataFrame, results: DataFrame, column: str, how: str
) -> DataFrame:
    join_condition = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("found.doc_id"))
    join_condition &= F.xxhash64(_text_bytes()) == F.col("found.digest")
    return (
        docs.alias("docs")
        .join(results.alias("found"), join_condition, how)
        .select("docs.*", f"found.{column}")
    )


def _hash_short_windows(
    words: int, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range and hash of every window of `words` words that is shorter than `min_bytes` bytes."""
    for batch in limit_batch_bytes(batches, _EDGE_BLOCK_BYTES):
        data, offsets = arrays.to_byte_buffers(batch["text"])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        # Insert a separator before each text so words cannot span texts. This shifts text i by i + 1.
        word_boundaries = (
            np.flatnonzero(np.diff(np.insert(in_word, offsets, False))) + 1
        )
        ends = word_boundaries[1::2][words - 1 :]
        starts = word_boundaries[::2][: len(ends)]
        is_short = ends - starts < min_bytes
        starts = starts[is_short]
        ends = ends[is_short]
        separator_offsets = offsets + np.arange(len(offsets))
        rows = np.searchsorted(separator_offsets, starts) - 1
        in_bounds = ends <= separator_offsets[rows + 1]
        starts, ends, rows = (
            (starts - rows - 1)[in_bounds],
            (ends - rows - 1)[in_bounds],
            rows[in_bounds],
        )
        hashes = arrays.hash_slices(data.tobytes(), starts, ends).view(np.int64)
        row_keys = {name: batch[name].take(rows) for name in _ROW_KEY}
        yield pa.record_batch(
            {
                **row_keys,
                "start": starts - offsets[rows],
                "end": ends - offsets[rows],
                "name": hashes,
            }
        )


def _merge_spans(spans: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge each row's `removed_spans` and `windows` into maximal non-overlapping ranges."""
    intervals = spans.select(*_ROW_KEY, F.inline("removed_spans")).unionByName(
        windows.drop("name")
    )
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn("follows_gap", F.col("start") > previous_max_end)
    with_span_ids = intervals.withColumn(
        "span", F.count_if("follows_gap").over(window_spec)
    )
    merged = with_span_ids.groupBy(*_ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")
    )


def _build_phrase_block(min_bytes: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = arrays.to_byte_buffers(batch["text"])
    phrases = Phrases(data.tobytes(), offsets, min_bytes)
    doc_columns = [
        *split_nulls(batch["doc_id"]),
        batch["digest"].to_numpy(),
        np.diff(phrases.first_phrases),
    ]
    return [
        *doc_columns,
        phrases.names,
        np.diff(phrases.cuts),
        np.array([phrases.shortest_body]),
    ]


def _find_repeated_runs(_: int, block: list[np.ndarray]) -> tally.Dialogue:
    """Find the maximal runs of repeated phrases that are long enough to contain a window body."""
    ids, is_null, digests, phrase_counts, hashes, lengths, [min_body_bytes] = block
    keys, key_idx = arrays.distinct(hashes)
    [[occurrences]] = yield [AggregateRequest(keys, [np.bincount(key_idx)])]

    is_repeated = occurrences[key_idx] > 1
    row_idx = arrays.lengths_to_row_indices(phrase_counts)
    offsets = arrays.lengths_to_offsets(lengths)
    starts = np.flatnonzero(
        arrays.differs_from_previous(is_repeated)
        | arrays.differs_from_previous(row_idx)
    )
    ends = np.append(starts[1:], len(hashes))
    is_run = is_repeated[starts] & (offsets[ends] - offsets[starts] >= min_body_bytes)
    starts, ends = starts[is_run], ends[is_run]

    run_rows = row_idx[starts]
    run_sizes = ends - starts
    phrase_idx = arrays.concat_ranges(starts, run_sizes)
    return pa.table(
        {
            "doc_id": with_nulls(ids[run_rows], is_null[run_rows]),
            "digest": digests[run_rows],
            "first_phrase": starts - arrays.lengths_to_offsets(phrase_counts)[run_rows],
            "symbols": arrays.list_array(
                (hashes[phrase_idx] >> np.uint64(1)).astype(np.int64), run_sizes
            ),
        }
    )


def _compute_shared_prefixes(runs: DataFrame, depth: int, work: Workspace) -> DataFrame:
    """Collect each row's `runs`, with the number of leading phrases of each suffix known to occur elsewhere."""
    distinct_runs = runs.groupBy("symbols").agg(F.count("*").alias("copies"))
    strings = work.store(
        distinct_runs.withColumn("string", F.monotonically_increasing_id())
    )
    # Repartition by string before exploding so that windows over adjacent symbols need no extra shuffle.
    symbols = strings.repartition("string").select(
        "string", F.posexplode("symbols").alias("position", "symbol")
    )
    suffix_lcp = compute_neighbour_lcp(
        strings, sort_suffixes(symbols, depth, work), depth
    )
    lcp_array = F.sort_array(F.collect_list(F.struct("position", "shared")))["shared"]
    lcp_by_string = work.store(
        suffix_lcp.where("copies = 1").groupBy("string").agg(lcp_array.alias("shared"))
    )
    singleton_runs = (
        strings.where("copies = 1")
        .join(lcp_by_string, "string")
        .select("symbols", "shared")
    )

    # If a run has an exact duplicate, each of its suffixes is shared in full.
    shared_lengths = F.coalesce(
        "shared", F.sequence(F.size("symbols"), F.lit(1), F.lit(-1))
    )
    runs_by_doc = runs.join(singleton_runs, "symbols", "left").groupBy(_ROW_KEY)
    return runs_by_doc.agg(
        F.collect_set(F.struct("first_phrase", shared_lengths.alias("shared"))).alias(
            "runs"
        )
    )


def _build_edge_block(
    min_bytes: int, depth: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Pack texts with their candidate duplicate ranges, precomputed because `_find_block_spans` runs three times."""
    first_phrases, lcp = batch["runs"].flatten().flatten()
    columns = [
        batch["runs"].value_lengths(),
        first_phrases,
        lcp.value_lengths(),
        lcp.flatten(),
    ]
    run_counts, first_phrases, run_sizes, lcp = (
        column.to_numpy() for column in columns
    )
    data, offsets = arrays.to_byte_buffers(batch["text"])
    phrases = Phrases(data.tobytes(), offsets, min_bytes)
    phrase_offsets = phrases.cuts
    hashes = phrases.names
    lcp_end = np.arange(len(hashes))
    lcp_end[
        arrays.concat_ranges(
            np.repeat(phrases.first_phrases[:-1], run_counts) + first_phrases, run_sizes
        )
    ] += lcp

    ranges = phrases.stretches()
    is_candidate = lcp_end[ranges.body_start] >= np.minimum(
        ranges.body_end, ranges.body_start + depth
    )
    start, end, lead_phrase, body_start, body_end = (
        column[is_candidate] for column in ranges
    )
    confirmed_end = np.clip(
        phrase_offsets[lcp_end[lead_phrase]] - min_bytes + 1, start, end
    )

    body_bytes = (phrase_offsets[body_end] - phrase_offsets[body_start]).astype(
        np.uint64
    )
    body_keys, body_idx = arrays.distinct(
        arrays.extend(
            arrays.extend(hashes[body_start], hashes[body_end - 1]), body_bytes
        )
    )
    doc_columns = [
        *split_nulls(batch["doc_id"]),
        batch["digest"].to_numpy(),
        data,
        offsets,
    ]
    return [
        *doc_columns,
        start - np.append(0, end)[:-1],
        end - start,
        end - confirmed_end,
        body_keys,
        body_idx,
    ]


def _find_block_spans(
    min_bytes: int, _: int, block: list[np.ndarray]
) -> tally.Dialogue:
    (
        ids,
        is_null,
        digests,
        data,
        offsets,
        gaps,
        sizes,
        n_unconfirmed,
        body_keys,
        body_idx,
    ) = block
    # A confirmed duplicate may be the only match for an unconfirmed window, so compare all windows with the same body.
    [[unconfirmed_per_body]] = yield [
        AggregateRequest(
            body_keys,
            [np.bincount(body_idx[n_unconfirmed > 0], minlength=len(body_keys))],
        )
    ]

    start = np.cumsum(gaps + sizes) - sizes
    needs_check = unconfirmed_per_body[body_idx] > 0
    window_starts = arrays.concat_ranges(start[needs_check], sizes[needs_check])
    keys, key_idx = arrays.distinct(
        hash_windows(data.astype(np.uint8).tobytes(), window_starts, min_bytes)
    )
    [[occurrences]] = yield [AggregateRequest(keys, [np.bincount(key_idx)])]

    duplicate_starts = window_starts[(occurrences > 1)[key_idx]]
    has_confirmed = n_unconfirmed < sizes
    is_span_start = np.diff(duplicate_starts, prepend=-2) > 1
    first_window = np.append(start[has_confirmed], duplicate_starts[is_span_start])
    last_window = np.append(
        (start + sizes - n_unconfirmed - 1)[has_confirmed],
        duplicate_starts[np.roll(is_span_start, -1)],
    )
    spans = _merge_byte_ranges(offsets, first_window, last_window + min_bytes)
    return pa.table(
        {"doc_id": with_nulls(ids, is_null), "digest": digests, "spans": spans}
    )


def _merge_byte_ranges(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent byte ranges per text. Input ranges must not cross text boundaries."""
    start, end = np.sort(start), np.sort(end)
    row_idx = np.searchsorted(offsets, start, "right") - 1
    is_span_start = arrays.differs_from_previous(row_idx)
    is_span_start[1:] |= start[1:] > end[:-1]
    row_idx = row_idx[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [start - offsets[row_idx], end - offsets[row_idx]], ["start", "end"]
    )
    return arrays.list_array(spans, np.bincount(row_idx, minlength=len(offsets) - 1))
