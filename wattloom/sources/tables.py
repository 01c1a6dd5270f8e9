"""Keyed table interfaces and their default implementation: plain partitioned Parquet that any engine can read."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.columns import fingerprint
from wattloom.functions.epochs import in_time_range
from wattloom.operators.pruning import (
    SATURATED_SLOT,
    split_by_key_filter,
    build_range_predicate,
)
from wattloom.schemas import KEY
from wattloom.session import use_small_splits, use_wide_row_settings
from wattloom.sources import scratch
from wattloom.sources.files import Location
from wattloom.sources.layouts import PartitionLayout, TimeChunks

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_RECOVERY_PREFIX = "_rewrite"
_APPLIED = "_APPLIED"
_SMALL_FILE_BYTES = 4 << 20
_FAST_CODEC = "snappy"
_COMPACT_CODEC = "zstd"


class ReadableTable(Protocol):
    def read(self) -> DataFrame: ...

    def read_between(self, start: int, end: int | None = None) -> DataFrame:
        """Return the rows with `start <= collection_time < end`."""


class TierTable(ReadableTable, Protocol):
    """Storage-independent interface that the loader uses for lake and serving tables."""

    def ensure(self) -> None:
        """Create an empty table with the expected schema if it does not exist."""

    def high_water_mark(self) -> int:
        """Return the maximum `collection_time`, or 0 if the table is empty."""

    def upsert(self, rows: DataFrame) -> None:
        """Overwrite all columns of rows with matching keys, even with nulls, and insert rows with new keys."""

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""


class ServingTable(TierTable, Protocol):
    def drop_before(self, day: date) -> list[Location]:
        """Drop rows older than `day`. Return any directories that must be deleted by their owner instead."""


class BatchExtent(NamedTuple):
    """A batch's row count per partition and a SQL predicate that covers all its timestamps."""

    partitions: dict[str, int]
    times: str


class ParquetTable:
    """A single-writer Parquet table. Writes scan only the partitions and time ranges of the incoming keys.

    New keys are appended, unchanged rows are skipped, and a partition is rewritten only if one of its rows changes.
    Input to `upsert` and `insert_absent` must have unique, non-null keys. It is evaluated several times, so stage it
    first if it is expensive to compute or derived from this table. Passing a precomputed `extent`, as returned by
    `footprint` on any table with the same layout, saves one pass.
    """

    # `merge_small_files` compacts a partition of small files once its file count exceeds this threshold.
    max_small_files = 32
    # `upsert` shuffles existing rows only if it updates more than this many keys at once.
    max_broadcast_keys = 1_000_000

    def __init__(
        self,
        location: Location,
        schema: StructType,
        layout: PartitionLayout,
        key: Sequence[str] = KEY,
    ):
        self.location = location
        self.schema = schema
        self.layout = layout
        self.key = list(key)
        self._parts = layout.fields.names
        # Serialize writes: concurrent Spark jobs writing to one directory would share its temporary files.
        self._lock = threading.RLock()

    def ensure(self) -> None:
        """Create the table if it is missing. An existing table keeps its rows and must match the schema and layout."""
        schema_file = self.location / _SCHEMA_FILE
        definition = self.schema.jsonValue() | {"layout": repr(self.layout)}
        if not schema_file.exists():
            schema_file.create_text(json.dumps(definition))
        elif (stored := json.loads(schema_file.read_text())) != definition:
            columns = self.stored_schema().simpleString()
            raise ValueError(
                f"{self.location} holds another schema or layout: {columns} in {stored.get('layout')}"
            )
        self._finish_interrupted_overwrites()

    def stored_schema(self) -> StructType:
        return StructType.fromJson(
            json.loads((self.location / _SCHEMA_FILE).read_text())
        )

    def partitions(self) -> list[str]:
        """List the existing partition directories in sorted order."""
        return self.location.names(self.layout.pattern())

    def footprint(self, rows: DataFrame) -> BatchExtent:
        time = self.layout.time if isinstance(self.layout, TimeChunks) else "null"
        by_partition = rows.groupBy(
            *(value.alias(name) for name, value in self.layout.partition().items())
        )
        summary = by_partition.agg(
            F.count("*").alias("rows"),
            F.expr(f"array(min({time}), max({time})) as span"),
        )
        partition_stats = summary.select(
            self.layout.folder_name(), "rows", "span"
        ).collect()
        time_ranges = [time_range for _, _, time_range in partition_stats]
        time_predicate = (
            "true"
            if [None, None] in time_ranges
            else build_range_predicate(time_ranges, time)
        )
        return BatchExtent(
            {name: count for name, count, _ in partition_stats}, time_predicate
        )

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their partition columns, listing files only in the requested partitions."""
        return self._files(self.location, self._stored_among(partitions))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.scan(partitions).drop(*self._parts)

    def read_near(self, extent: BatchExtent) -> DataFrame:
        """Read rows that may share a key with a batch. Parquet statistics skip files outside its time ranges."""
        return self.read(extent.partitions).where(extent.times)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        with self._writing():
            self._save(self._balanced(rows), self.location, "append")

    def insert_absent(self, rows: DataFrame, extent: BatchExtent | None = None) -> None:
        with self._writing():
            self._insert_absent(rows, extent or self.footprint(rows))

    def upsert(self, rows: DataFrame, extent: BatchExtent | None = None) -> None:
        with self._writing(), use_small_splits(self.location.spark):
            batch_extent = extent or self.footprint(rows)
            if self._stored_among(batch_extent.partitions):
                with scratch.staged(
                    self._compare(rows, batch_extent), self.location
                ) as matched_keys:
                    self._write_differences(rows, batch_extent, matched_keys)
            elif batch_extent.partitions:
                self.append(rows)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `combine` to `rows` plus existing rows with the same keys and write the result. Keys may repeat."""
        keys = rows.select(self.key).distinct()
        extent = self.footprint(rows)
        with self._writing():
            existing = self.read_near(extent).join(keys, self.key, "left_semi")
            combined = combine(existing.unionByName(rows, allowMissingColumns=True))
            self.replace_matching(keys, combined, extent.partitions)

    def replace_matching(
        self,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete existing rows that match `keys` on all its columns, and insert `rows`.

        The result must not leave any partition empty. Passing the affected `partitions` saves a pass over `keys`.
        """
        partitions = (
            self.footprint(keys).partitions if partitions is None else partitions
        )
        with self._writing():
            unchanged = self.read(partitions).join(keys, keys.columns, "left_anti")
            self.replace_partitions(
                unchanged.unionByName(rows.selectExpr(*self.schema.names))
            )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite every partition present in `rows`. The input may be derived from this table."""
        self._overwrite(self._balanced(rows))

    def merge_small_files(self) -> None:
        """Compact partitions that have accumulated small files from repeated appends."""
        with self._writing():
            if fragmented := list(filter(self._is_fragmented, self.partitions())):
                self.replace_partitions(self.read(fragmented))

    def _is_fragmented(self, partition: str) -> bool:
        partition_dir = self.location / partition
        file_count = len(partition_dir.names("*.parquet"))
        return (
            file_count > self.max_small_files
            and partition_dir.size() < file_count * _SMALL_FILE_BYTES
        )

    def _stored_among(self, partitions: Iterable[str] | None) -> set[str]:
        existing = set(self.partitions())
        return existing if partitions is None else existing.intersection(partitions)

    def _files(self, root: Location, partitions: Collection[str]) -> DataFrame:
        read_schema = StructType([*self.schema, *self.layout.fields])
        if not partitions:
            return (
                root.spark.range(0)
                .select(F.lit(None).cast(read_schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        paths = [(root / partition).uri for partition in sorted(partitions)]
        return (
            root.spark.read.schema(read_schema)
            .option("basePath", root.uri)
            .parquet(*paths)
        )

    def _compare(self, rows: DataFrame, extent: BatchExtent) -> DataFrame:
        """Return incoming keys that already exist. `differs` flags changed rows and keys duplicated in the table."""
        row_hash = fingerprint(self.schema.names)
        candidates, _ = split_by_key_filter(
            self.read_near(extent),
            rows.select(self.key),
            sum(extent.partitions.values()),
        )
        existing = candidates.select(*self.key, row_hash.alias("stored"))
        matched = existing.join(
            rows.select(*self.key, row_hash.alias("offered")), self.key
        )
        differs = (F.count("*") > 1) | F.bool_or(F.col("stored") != F.col("offered"))
        return matched.groupBy(self.key).agg(differs.alias("differs"))

    def _write_differences(
        self, rows: DataFrame, extent: BatchExtent, matched_keys: DataFrame
    ) -> None:
        """Rewrite partitions in which a matched key `differs`, and append new rows to the other partitions."""
        by_partition = matched_keys.withColumns(self.layout.partition()).groupBy(
            self._parts
        )
        summary = by_partition.agg(
            F.count("*").alias("keys"), F.count_if("differs").alias("stale")
        )
        partition_stats = summary.select(
            self.layout.folder_name(), "keys", "stale"
        ).collect()
        stale_counts = {
            name: stale_count for name, _, stale_count in partition_stats if stale_count
        }
        fully_matched = {
            name
            for name, key_count, _ in partition_stats
            if key_count == extent.partitions[name]
        }
        changes = rows.join(matched_keys.where("not differs"), self.key, "left_anti")
        if stale_counts:
            self._correct(
                stale_counts,
                matched_keys.where("differs").select(self.key),
                self._within(changes, stale_counts),
            )
        if (
            append_partitions := extent.partitions.keys()
            - stale_counts.keys()
            - fully_matched
        ):
            self.append(self._within(changes, append_partitions))

    def _correct(
        self,
        stale_counts: dict[str, int],
        stale_keys: DataFrame,
        replacements: DataFrame,
    ) -> None:
        """Replace the rows of `stale_keys`. `stale_counts` maps each partition to rewrite to its stale key count."""
        num_stale = sum(stale_counts.values())
        if num_stale > SATURATED_SLOT * self.max_broadcast_keys:
            self.replace_matching(stale_keys, replacements, stale_counts)
            return
        if num_stale > self.max_broadcast_keys:
            candidates, unchanged = split_by_key_filter(
                self.scan(stale_counts), stale_keys, num_stale, self.max_broadcast_keys
            )
            replacements = replacements.unionByName(
                candidates.join(stale_keys.hint("merge"), self.key, "left_anti")
            )
        else:
            unchanged = self.scan(stale_counts).join(
                F.broadcast(stale_keys), self.key, "left_anti"
            )
        # Unchanged rows are already partitioned correctly, so they are rewritten without a shuffle.
        self._overwrite(self._balanced(replacements).unionByName(unchanged))

    def _insert_absent(self, rows: DataFrame, extent: BatchExtent) -> None:
        if extent.partitions:
            # Keep the table on the left of the semi join so that a small batch never causes it to be shuffled.
            existing_keys = (
                self.read_near(extent)
                .select(self.key)
                .join(rows, self.key, "left_semi")
            )
            self.append(rows.join(existing_keys, self.key, "left_anti"))

    def _within(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        return self._laid_out(rows).where(
            self.layout.folder_name().isin(sorted(partitions))
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names).withColumns(self.layout.partition())

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; adaptive execution splits large partitions and coalesces small ones."""
        return self._laid_out(rows).hint("rebalance", *self._parts)

    def _save(
        self, rows: DataFrame, target: Location, mode: str, codec: str = _FAST_CODEC
    ) -> None:
        """Write files sorted by key, so that Parquet statistics limit a single-device lookup to a few pages."""
        writer = rows.sortWithinPartitions(*self._parts, *self.key).write.partitionBy(
            self._parts
        )
        with use_wide_row_settings(rows.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                target.uri, mode, compression=codec
            )

    def _overwrite(self, rows: DataFrame, codec: str = _FAST_CODEC) -> None:
        """Overwrite via a recovery copy, because Spark deletes a partition before its replacement is in place."""
        with self._lock, scratch.recovery_folder(
            self.location, _RECOVERY_PREFIX
        ) as copy:
            self._save(rows, copy, "append", codec)
            self._apply(copy, codec)

    def _apply(self, copy: Location, codec: str = _FAST_CODEC) -> None:
        """Apply a recovery copy: by rename in this process's scratch space, otherwise by a Spark overwrite."""
        if not scratch.is_scratch_location(self.location):
            self._write_from(copy, codec)
            return
        for partition in copy.names(self.layout.pattern()):
            scratch.discard(self.location / partition)
            (self.location / partition.rpartition("/")[0]).make_folder()
            (copy / partition).rename_to(self.location / partition)
        self.location.spark.catalog.refreshByPath(self.location.uri)

    def _write_from(self, copy: Location, codec: str = _FAST_CODEC) -> None:
        self._save(
            self._files(copy, copy.names(self.layout.pattern())),
            self.location,
            "overwrite",
            codec,
        )

    def _finish_interrupted_overwrites(self) -> None:
        """Apply each complete leftover recovery copy once. Incomplete copies have not modified the table."""
        for marker in self.location.names(f"{_RECOVERY_PREFIX}-*/_SUCCESS"):
            copy = self.location / marker.partition("/")[0]
            if not (copy / _APPLIED).exists():
                log.warning("finishing an interrupted write from %s", copy)
                self._write_from(copy)
                if not scratch.discard(copy):
                    (copy / _APPLIED).create_text("")

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with self._lock:
            self._finish_interrupted_overwrites()
            yield


class ChunkedTable(ParquetTable):
    """A time-partitioned Parquet table whose old chunks can be compacted or dropped individually."""

    layout: TimeChunks

    def read_between(self, start: int, end: int | None = None) -> DataFrame:
        first = self.layout.holding(start)
        last = date.max if end is None else self.layout.holding(end - 1)
        rows = self.read(
            name
            for name in self.partitions()
            if str(first) <= _parse_chunk_name(name) <= str(last)
        )
        return rows.where(in_time_range(F.expr(self.layout.time), start, end))

    def insert_absent(
        self,
        rows: DataFrame,
        extent: BatchExtent | None = None,
        *,
        since: int | None = None,
    ) -> None:
        """Insert rows with new keys. With `since`, `rows` must be a full extract from that time on, with none older.

        Such an extract is read only once. It spans all later chunks and matches most of their keys, so extra passes
        to prune partitions or keys are not worth the cost.
        """
        if since is None:
            super().insert_absent(rows, extent)
            return
        with self._writing():
            self.append(
                rows.join(
                    self.read_between(since).select(self.key), self.key, "left_anti"
                )
            )

    def high_water_mark(self) -> int:
        last_chunk = self.read(self._in_chunks(self.chunks_before(date.max)[-1:]))
        return last_chunk.agg(F.max(F.expr(self.layout.time))).first()[0] or 0

    def chunks_before(self, day: date) -> list[str]:
        return sorted(
            {
                chunk
                for chunk in map(_parse_chunk_name, self.partitions())
                if chunk < str(day)
            }
        )

    def storage(self) -> DataFrame:
        """Return each chunk's size in `bytes` and whether all its files are `compacted`."""
        if not self.partitions():
            return self.scan().selectExpr(
                "chunk_start", "0L as bytes", "false as compacted"
            )
        return (
            self.scan()
            .select("chunk_start", "_metadata.file_path", "_metadata.file_size")
            .distinct()
            .groupBy("chunk_start")
            .agg(
                F.sum("file_size").alias("bytes"),
                F.bool_and(
                    F.col("file_path").endswith(f".{_COMPACT_CODEC}.parquet")
                ).alias("compacted"),
            )
        )

    def compact_before(self, day: date) -> list[str]:
        """Compact chunks before `day` into highly compressed files range-partitioned by key; return those rewritten.

        Partitions that are already compacted are skipped unless they have since received late-arriving rows.
        """
        with self._writing():
            files = self.location.names(
                f"{self.layout.pattern()}/*.{_FAST_CODEC}.parquet"
            )
            if uncompacted := {
                file.rpartition("/")[0]
                for file in files
                if _parse_chunk_name(file) < str(day)
            }:
                self._overwrite(
                    self.scan(uncompacted).repartitionByRange(*self._parts, *self.key),
                    _COMPACT_CODEC,
                )
        return sorted(set(map(_parse_chunk_name, uncompacted)))

    def drop_before(self, day: date) -> list[Location]:
        """Delete chunks before `day` if this process created the table in its scratch space.

        The library never deletes a user-supplied directory. In that case the chunks and their rows are left intact,
        and their locations are returned for the owner to delete.
        """
        chunk_dirs = (
            self.location / f"chunk_start={chunk}" for chunk in self.chunks_before(day)
        )
        return [chunk_dir for chunk_dir in chunk_dirs if not scratch.discard(chunk_dir)]

    def _in_chunks(self, chunks: Collection[str]) -> list[str]:
        return [name for name in self.partitions() if _parse_chunk_name(name) in chunks]


def _parse_chunk_name(path: str) -> str:
    return path.partition("/")[0].partition("=")[2]
