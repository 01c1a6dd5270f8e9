"""Aggregate by key across the corpus and return the totals to the document blocks that contain each key.

This is equivalent to `groupBy(key)` joined back to its input, optimized for about one key per word. As rows, those
keys would take several times the space of the corpus. Instead, each block pre-aggregates its keys and shuffles them
as sorted, compressed arrays, one per *shard* of the key space. Replies keep the same order, so they omit the keys.

Even a hot key is sent only once per block, and there are about as many shards as blocks, so no group grows with
the corpus. A block sends to at most `2 ** hop_bits` shards, which keeps the arrays long. With more shards, totals are
computed over several hops, as in a tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support.arrays import (
    differs_from_previous,
    distinct,
    reduce_by_group,
    lengths_to_offsets,
)
from wattloom.llm.support.batches import BATCH_BYTES, limit_batch_bytes
from wattloom.llm.support.planes import pack, unpack
from wattloom.llm.support.storage import Workspace

HOP_BITS = 10
NO_MINIMUM = np.iinfo(np.int64).max

_MESSAGE_SCHEMA = "asker long, topic long, shard long, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"asker": pa.int64(), "topic": pa.int64(), "shard": pa.int64(), "data": pa.binary()}
)


class AggregateRequest(NamedTuple):
    """A block's sorted, distinct 64-bit hash keys and the integer columns to aggregate by sum and by minimum.

    The response holds the same columns aggregated over all blocks or, with `largest_only`, a single column with their
    argmax (the first on ties). Columns supplied by a generator are evaluated lazily.
    """

    keys: np.ndarray
    sums: Iterable[np.ndarray]
    minima: Iterable[np.ndarray] = ()
    largest_only: bool = False


type Dialogue = Generator[list[AggregateRequest], list[list[np.ndarray]], pa.Table]
type Program = Callable[[int, list[np.ndarray]], Dialogue]


def pack_blocks(
    df: DataFrame,
    to_arrays: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row of packed arrays for roughly every `block_bytes` of the `text` column."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, block_bytes):
            yield pa.record_batch({"data": [pack(*to_arrays(batch))]})

    return df.mapInArrow(pack_batches, "data binary")


@contextmanager
def run(
    blocks: DataFrame,
    program: Program,
    rounds: int,
    schema: str,
    hop_bits: int = HOP_BITS,
) -> Iterator[DataFrame]:
    """Run `program` on every block and yield the combined result, which is valid only inside the `with` block.

    The program is a generator function that takes a block's unique id and its arrays. It yields a list of requests
    `rounds` times and receives their responses. It must be deterministic: tasks are stateless, so it is replayed from
    the start in every round, using the stored block and the stored responses.
    """
    with Workspace(blocks.sparkSession) as workspace:
        sentinel_cols = [
            F.lit(-1).cast("long").alias(name) for name in ("topic", "shard")
        ]
        state = workspace.store(
            blocks.select(
                F.monotonically_increasing_id().alias("asker"), *sentinel_cols, "data"
            )
        )
        bits_per_hop = _shard_bits_per_hop(state.count(), hop_bits)

        def emit_requests(group: pa.Table) -> pa.Table:
            block_id, n_completed, requests = _replay(program, group)
            indexed = enumerate(requests, n_completed)
            return _table(
                row
                for request_id, request in indexed
                for row in _shard_request(
                    block_id, request_id, request, bits_per_hop[0]
                )
            )

        def compute_result(group: pa.Table) -> pa.Table:
            return _replay(program, group)[2]

        for _ in range(rounds):
            messages = state.groupBy("asker").applyInArrow(
                emit_requests, _MESSAGE_SCHEMA
            )
            with Workspace(blocks.sparkSession) as relay_workspace:
                state = state.unionByName(
                    workspace.store(
                        _aggregate_messages(messages, bits_per_hop, relay_workspace)
                    )
                )
        yield state.groupBy("asker").applyInArrow(compute_result, schema)


def _shard_bits_per_hop(blocks: int, hop_bits: int) -> list[int]:
    """Return the number of leading key bits that identify the shard after each hop."""
    total_bits = max((blocks - 1).bit_length() - 1, 1)
    n_hops = -(-total_bits // hop_bits)
    return [total_bits * (hop + 1) // n_hops for hop in range(n_hops)]


def _replay(
    program: Program, group: pa.Table
) -> tuple[int, int, list[AggregateRequest] | pa.Table]:
    """Replay `program` and return the block id, its completed request count, and its next requests or final result."""
    block, *replies = sorted(group.to_pylist(), key=itemgetter("topic", "shard"))
    responses = (
        _concat_replies(parts) for _, parts in groupby(replies, itemgetter("topic"))
    )
    n_completed = n_remaining = replies[-1]["topic"] + 1 if replies else 0
    generator = program(block["asker"], unpack(block["data"]))
    try:
        requests = next(generator)
        while n_remaining:
            n_remaining -= len(requests)
            requests = generator.send([next(responses) for _ in requests])
    except StopIteration as stop:
        return block["asker"], n_completed, stop.value
    return block["asker"], n_completed, requests


def _aggregate_messages(
    messages: DataFrame, bits_per_hop: list[int], workspace: Workspace
) -> DataFrame:
    """Aggregate the messages over one or more hops and return one reply per message."""
    shard_bits, *next_bits = bits_per_hop
    if not next_bits:
        return messages.groupBy("topic", "shard").applyInArrow(
            _reply_with_totals, _MESSAGE_SCHEMA
        )

    def merge_and_reshard(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        return _table(
            _shard_request(
                rows[0]["relay"], rows[0]["topic"], _merge(rows)[0], next_bits[0]
            )
        )

    relayed = workspace.store(
        messages.withColumn(
            "relay",
            F.pmod(F.xxhash64("asker"), F.lit(1 << bits_per_hop[-1] - shard_bits)),
        )
    )
    merged = relayed.groupBy("relay", "topic", "shard").applyInArrow(
        merge_and_reshard, _MESSAGE_SCHEMA
    )
    replies = _aggregate_messages(merged, next_bits, workspace).select(
        F.col("asker").alias("relay"),
        "topic",
        F.col("shard").alias("part"),
        F.shiftright("shard", next_bits[0] - shard_bits).alias("shard"),
        "data",
    )
    combined = relayed.unionByName(replies, allowMissingColumns=True)
    return combined.groupBy("relay", "topic", "shard").applyInArrow(
        _propagate_totals, _MESSAGE_SCHEMA
    )


def _reply_with_totals(group: pa.Table) -> pa.Table:
    messages = group.to_pylist()
    merged, key_indices = _merge(messages)
    totals = [*merged.sums, *merged.minima]
    return _build_replies(
        messages,
        key_indices,
        [np.argmax(totals, axis=0)] if merged.largest_only else totals,
    )


def _propagate_totals(group: pa.Table) -> pa.Table:
    rows = group.to_pylist()
    messages = [row for row in rows if row["part"] is None]
    totals = _concat_replies(
        sorted((row for row in rows if row["part"] is not None), key=itemgetter("part"))
    )
    return _build_replies(messages, _merge(messages)[1], totals)


def _build_replies(
    messages: list[dict], key_indices: list[np.ndarray], totals: list[np.ndarray]
) -> pa.Table:
    return _table(
        message | {"data": pack(*(column[idx] for column in totals))}
        for message, idx in zip(messages, key_indices, strict=True)
    )


def _shard_request(
    sender_id: int, request_id: int, request: AggregateRequest, shard_bits: int
) -> Iterator[dict]:
    """Yield one message per non-empty shard. A request with no keys still yields one so that it gets a reply."""
    keys, sums = request.keys, list(request.sums)
    header = np.array([len(sums), request.largest_only])
    columns = [*sums, *request.minima]
    shards = keys >> np.uint64(64 - shard_bits)
    starts = np.flatnonzero(differs_from_previous(shards)).tolist() or [0]
    for start, end in pairwise([*starts, len(keys)]):
        shard_keys = keys[start:end]
        data = pack(
            header,
            shard_keys[:1],
            np.diff(shard_keys),
            *(column[start:end] for column in columns),
        )
        yield {
            "asker": sender_id,
            "topic": request_id,
            "shard": int(shards[start]) if len(shard_keys) else 0,
            "data": data,
        }


def _merge(messages: list[dict]) -> tuple[AggregateRequest, list[np.ndarray]]:
    """Merge the messages into one request and return it with each message's indices into the merged keys."""
    payloads = [unpack(message["data"]) for message in messages]
    keys_per_message = [np.cumsum(np.concatenate(payload[1:3])) for payload in payloads]
    merged_keys, inverse = distinct(np.concatenate(keys_per_message))
    columns = [
        np.concatenate(chunks)
        for chunks in zip(*(payload[3:] for payload in payloads), strict=True)
    ]
    n_sums, largest_only = payloads[0][0]
    sums = [
        reduce_by_group(np.add, inverse, column, len(merged_keys))
        for column in columns[:n_sums]
    ]
    minima = [
        reduce_by_group(np.minimum, inverse, column, len(merged_keys), NO_MINIMUM)
        for column in columns[n_sums:]
    ]
    key_indices = np.split(
        inverse, lengths_to_offsets([len(keys) for keys in keys_per_message])[1:-1]
    )
    return AggregateRequest(merged_keys, sums, minima, bool(largest_only)), key_indices


def _concat_replies(replies: Iterable[dict]) -> list[np.ndarray]:
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack(reply["data"]) for reply in replies), strict=True)
    ]


def _table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _MESSAGE_ARROW_SCHEMA)
