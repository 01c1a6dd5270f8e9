"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests.

Spark hashes the rules and writes the arrays to files. Each executor fetches the files once and memory-maps them, so
all its Python workers share one copy in the page cache and classifying URLs needs no shuffle. Digests found by binary
search are verified against the stored string to rule out hash collisions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support.arrays import binary_array, to_byte_buffers
from wattloom.llm.support.batches import annotate, whole_text
from wattloom.llm.support.storage import Workspace, resolve_filesystem
from wattloom.sources import scratch

VERDICTS = ("allow", "block")
ABSENT = -1

# Must match the seed of Spark's `xxhash64`, which is used to build the arrays.
_SEED = 42
# Appended to a host to form a sentinel key marking that it has rules. Never occurs in a host or path.
_HAS_RULES_MARKER = "#"


class DigestArray:
    """A memory-mapped lookup file. Layout: entry count, sorted digests, string offsets, one-byte values, string data."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count = int(data[:8].view("<i8")[0])
        _, digests, offsets, self._values, strings = np.split(
            data, np.cumsum([8, 8 * count, 8 * count + 8, count])
        )
        self._digests = digests.view("<i8")
        self._strings = binary_array(strings, offsets.view("<i8"))

    @staticmethod
    def serialize(digests: np.ndarray, strings: pa.Array, values: np.ndarray) -> bytes:
        order = np.argsort(digests)
        data, offsets = to_byte_buffers(strings.take(order))
        header = np.concatenate([[len(order)], digests[order], offsets]).astype("<i8")
        return b"".join(
            section.tobytes()
            for section in (header, values[order].astype(np.uint8), data)
        )

    def find(self, digests: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return the value for each string, or `ABSENT`. Hash collisions are resolved by linear probing."""
        strings = strings.cast(pa.large_binary())
        values = np.full(len(digests), ABSENT)
        pending = np.arange(len(digests))
        positions = np.searchsorted(self._digests, digests)
        while len(pending):
            is_hit = positions < len(self._digests)
            is_hit[is_hit] = (
                self._digests[positions[is_hit]] == digests[pending[is_hit]]
            )
            pending = pending[is_hit]
            positions = positions[is_hit]
            is_match = pc.equal(
                self._strings.take(positions), strings.take(pending)
            ).to_numpy(zero_copy_only=False)
            values[pending[is_match]] = self._values[positions[is_match]]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
        return values


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index for lookups on the application's executors. An entry is in `files[digest % shards]`."""

    files: dict[int, str]
    shards: int
    longest_host: int
    path_lengths: tuple[int, ...]

    def find(self, keys: list[str]) -> np.ndarray:
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        strings = pa.array(keys, pa.large_string())
        shard_ids = digests % self.shards
        values = np.full(len(keys), ABSENT)
        for shard, file_name in self.files.items():
            indices = np.flatnonzero(shard_ids == shard)
            values[indices] = DigestArray(SparkFiles.get(file_name)).find(
                digests[indices], strings.take(indices)
            )
        return values


def index_rules(
    rules: DataFrame, *, entries_per_file: int = 1_000_000, max_bytes: int = 16 << 30
) -> RuleIndex:
    """Index rules with the columns `host`, `path` and `verdict` (allow or block) for the application's lifetime.

    A null or empty path matches every URL on the host. Rules with no host or an unknown verdict are ignored. If
    duplicate rules conflict, block takes precedence. The index is copied to every executor's disk, so exceeding
    `max_bytes` raises ValueError.
    """
    spark = rules.sparkSession
    path = F.regexp_replace(whole_text("path"), r"^(?=[^/])", "/")
    verdict_code = (
        F.array_position(
            F.array(*map(F.lit, VERDICTS)), F.col("verdict").cast("string")
        )
        - 1
    )
    normalized = rules.select(
        _lower_ascii(whole_text("host")).alias("host"),
        path.alias("path"),
        verdict_code.alias("value"),
    )
    folder = scratch.create_scratch_folder(spark, "url-rules").qualified_uri

    def write_shard(group: pa.Table) -> pa.Table:
        file_name = f"url-rules-{uuid.uuid4().hex}.digests"
        keys = group["key"].combine_chunks()
        data = DigestArray.serialize(
            group["digest"].to_numpy(), keys, group["value"].to_numpy()
        )
        file_system, output_path = resolve_filesystem(f"{folder}/{file_name}")
        with file_system.open_output_stream(output_path) as stream:
            stream.write(data)
        return pa.table(
            {"shard": group["shard"][:1], "name": [file_name], "size": [len(data)]}
        )

    with Workspace(spark) as workspace:
        normalized = workspace.store(normalized.where("host <> '' AND value >= 0"))
        n_rules, max_host_length, path_lengths = normalized.agg(
            F.count("*"), F.max(F.length("host")), F.collect_set(F.length("path"))
        ).first()
        n_shards = max(-(-2 * n_rules // entries_per_file), 1)
        keys = F.explode(
            F.array(
                F.concat("host", "path"), F.concat("host", F.lit(_HAS_RULES_MARKER))
            )
        )
        entries = (
            normalized.select(keys.alias("key"), "value")
            .groupBy("key")
            .agg(F.max("value").alias("value"))
        )
        sharded = entries.withColumn("digest", F.xxhash64("key")).withColumn(
            "shard", F.pmod("digest", F.lit(n_shards))
        )
        files = (
            sharded.groupBy("shard")
            .applyInArrow(write_shard, "shard long, name string, size long")
            .collect()
        )

    if (total_bytes := sum(file.size for file in files)) > max_bytes:
        raise ValueError(
            f"the rules take {total_bytes} bytes on every executor, more than max_bytes"
        )
    for file in files:
        spark.sparkContext.addFile(f"{folder}/{file.name}")
    return RuleIndex(
        {file.shard: file.name for file in files},
        n_shards,
        max_host_length or 0,
        tuple(sorted(path_lengths)),
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` parsed from the `url` column, the matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased; the path then runs to `?` or
    `#`. A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties broken
    by the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null or empty URL, or one without `://`, has an empty host and path. Rows are classified independently, so
    duplicates are preserved and empty input returns no rows. Lookup cost per URL is bounded by the longest rule.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(whole_text("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    return annotate(
        parsed,
        F.concat("host", "path"),
        partial(_match_rules, index, default),
        "rule string, verdict string",
    )


def _match_rules(index: RuleIndex, default: str, addresses: pa.Array) -> list[pa.Array]:
    """Return each address's matching rule and verdict, checking path prefixes only for domains that have rules."""
    domains = []
    for row, address in enumerate(addresses.to_pylist()):
        host, slash, rest = address.partition("/")
        domains += [
            (row, domain, slash + rest)
            for domain in _candidate_domains(host, index.longest_host)
        ]
    has_rules = (
        index.find([domain + _HAS_RULES_MARKER for _, domain, _ in domains]) != ABSENT
    )
    candidates = [
        (len(domain) + length, len(domain), row, domain + path[:length])
        for row, domain, path in (domains[i] for i in np.flatnonzero(has_rules))
        for length in index.path_lengths
        if length <= len(path)
    ]
    verdict_codes = index.find([rule for *_, rule in candidates])

    rules = [None] * len(addresses)
    verdicts = [default] * len(addresses)
    for i in sorted(
        np.flatnonzero(verdict_codes != ABSENT), key=candidates.__getitem__
    ):
        *_, row, rule = candidates[i]
        rules[row], verdicts[row] = rule, VERDICTS[verdict_codes[i]]
    return [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]


def _candidate_domains(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than `max_length`."""
    labels = f".{host}"[-max_length - 1 :].split(".")[1:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
