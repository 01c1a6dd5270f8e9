"""Exact Jaccard similarity self-join on word shingles, grouping near-duplicate documents into connected components.

1. Generate candidates from documents that share a PartEnum signature (see `partenum`). Overlapping candidate sets are
   merged into *neighbourhoods*, so each text is shuffled roughly once rather than once per signature.
2. Verify candidates exactly, in *tiles* of bounded size. Most neighbourhoods fit in one tile. Larger ones are
   hash-partitioned into blocks with two different salts, which connects any number of near-duplicates in linear time.
3. In each large neighbourhood, verify the members outside the largest component against all members, block by block.
   Members with too many unique shingles to reach the threshold are pruned first.

The result is exact without materializing all matching pairs (*links*): each tile emits only a spanning forest. Only
step 3 can be quadratic, in the number of documents whose pairwise similarities fall just below the threshold. Shingles
are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.partenum import SignatureScheme, ShingleSets, build_shingle_sets
from wattloom.llm.support import arrays, tally
from wattloom.llm.support.batches import (
    limit_batch_bytes,
    doc_id,
    split_nulls,
    whole_text,
    with_nulls,
)
from wattloom.llm.support.components import connected_components
from wattloom.llm.support.joins import skew_aware_join
from wattloom.llm.support.storage import Workspace, materialize_result
from wattloom.llm.support.tally import AggregateRequest
from wattloom.llm.support.words import split_words

# Approximate maximum number of documents per block, however short they are. Bounds the size of a tile's matrices.
_MAX_BLOCK_SIZE = 750
_COLUMNS_PER_PRODUCT = 1024
# Signatures are truncated to the bit length of the document count plus this margin. A collision only adds a candidate.
_EXTRA_SIGNATURE_BITS = 24
_LINKS_SCHEMA = "doc_id long, other_id long, jaccard double"


class SimilarGroups(NamedTuple):
    """Groups of near-duplicate documents and the links that connect them.

    `members` has `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for every input row.
    `links` has `doc_id`, `other_id` and their exact `jaccard` similarity for enough pairs to connect every group.
    """

    members: DataFrame
    links: DataFrame


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 400_000,
) -> SimilarGroups:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. `block_shingles` bounds task memory and does not affect the groups.

    Null texts and texts without words match nothing. Rows with a null id also match nothing and get a null
    `component_id`. Rows with the same id belong to the same group, and each produces an output row. Empty input
    produces empty output.
    """
    input_df = docs.select(doc_id(), whole_text())
    join = _SimilarityJoin.of(input_df, shingle_words, threshold, block_shingles)
    with Workspace(docs.sparkSession) as workspace:
        doc_leaders = join.sign(input_df, workspace)
        members = workspace.store(join.neighbourhoods(doc_leaders))
        candidates = input_df.join(members, "doc_id", "left_semi")
        texts = workspace.store(
            candidates.withColumn("row", F.monotonically_increasing_id())
        )

        links = materialize_result(join.verify(_assign_initial_tiles(members), texts))
        roots = connected_components(links.select("doc_id", "other_id"), workspace)
        if not (multi_block_members := members.where("blocks > 1")).isEmpty():
            unresolved = workspace.store(
                _find_unresolved_members(_with_component(multi_block_members, roots))
            )
            if not unresolved.isEmpty():
                tiles = join.remaining_tiles(
                    workspace.store(join.able_to_link(unresolved, texts))
                )
                extra_links = materialize_result(join.verify(tiles, texts))
                roots = connected_components(
                    roots.union(extra_links.select("doc_id", "other_id")), workspace
                )
                links = links.union(extra_links)
        return SimilarGroups(
            materialize_result(_with_component(doc_leaders.drop("leaders"), roots)),
            links.distinct(),
        )


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other rows it matches as in `find_similar_groups`.

    Identical texts are deduplicated before comparison. Distinct texts in a neighbourhood are compared block by block.
    Pairs are never materialized but, unlike grouping, counting is quadratic in the size of a near-duplicate group.

    Ids do not affect matching: duplicate rows match each other, and null ids pass through. Null texts and texts without
    words have no links. Empty input produces empty output.
    """
    input_df = docs.select(doc_id(), whole_text())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    with Workspace(docs.sparkSession) as workspace:
        text_counts = input_df.groupBy("text").agg(F.count("*").alias("copies"))
        texts = workspace.store(
            text_counts.select(
                F.monotonically_increasing_id().alias("doc_id"),
                digest,
                "text",
                "copies",
            )
        )
        join = _SimilarityJoin.of(texts, shingle_words, threshold, block_shingles)
        doc_leaders = join.sign(texts.select("doc_id", "text"), workspace)
        match_counts = join.count_partners(
            workspace.store(join.neighbourhoods(doc_leaders)), texts
        )

        n_exact_duplicates = F.when(
            F.col("n_shingles") > 0, F.col("copies") - 1
        ).otherwise(0)
        n_links = (n_exact_duplicates + F.coalesce("partners", F.lit(0))).alias(
            "n_links"
        )
        counts = (
            texts.join(doc_leaders, "doc_id")
            .join(match_counts, "doc_id", "left")
            .select("digest", n_links)
        )
        return materialize_result(
            skew_aware_join(input_df.select("doc_id", digest), counts, "digest").select(
                "doc_id", "n_links"
            )
        )


def drop_near_copies(docs: DataFrame, groups: SimilarGroups) -> DataFrame:
    """Drop near-duplicates from `docs`, keeping rows with the smallest id in their group and rows with a null id."""
    duplicate_ids = groups.members.where("doc_id <> component_id").select("doc_id")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    scheme: SignatureScheme
    shingle_words: int
    block_shingles: int
    signature_bits: int

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float, block_shingles: int
    ) -> _SimilarityJoin:
        if shingle_words < 1:
            raise ValueError("shingle_words must be positive")
        scheme = SignatureScheme(Fraction(threshold).limit_denominator(10_000))
        return cls(
            scheme,
            shingle_words,
            block_shingles,
            min(docs.count().bit_length() + _EXTRA_SIGNATURE_BITS, 64),
        )

    def sign(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        schema = "doc_id long, n_shingles long, leaders array<long>"
        with tally.run(
            tally.pack_blocks(docs, _tokenize_batch), self.find_leaders, 1, schema
        ) as doc_leaders:
            return workspace.store(doc_leaders)

    def find_leaders(self, _: int, block: list[np.ndarray]) -> tally.Dialogue:
        """Find the *leader* (smallest document id) of every shared signature in each document's prefix."""
        ids, is_null, hash_deltas, word_idx, word_counts = block
        sets = build_shingle_sets(
            np.cumsum(hash_deltas)[word_idx], word_counts, self.shingle_words
        )
        has_id = is_null == 0
        signatures = self.scheme.signatures(
            ShingleSets(
                sets.elements[np.repeat(has_id, sets.sizes)], sets.sizes * has_id
            )
        )
        keys, key_idx = arrays.distinct(
            signatures.keys << np.uint64(64 - self.signature_bits)
        )
        entry_idx = arrays.lengths_to_row_indices(signatures.counts)
        min_ids = arrays.reduce_by_group(
            np.minimum,
            key_idx,
            ids[signatures.owners][entry_idx],
            len(keys),
            tally.NO_MINIMUM,
        )
        [[frequencies, leaders]] = yield [
            AggregateRequest(keys, [np.bincount(key_idx)], [min_ids])
        ]

        # Signatures are ordered by ascending frequency, so unique signatures fill the prefix first.
        is_shared = frequencies[key_idx] > 1
        remaining_slots = signatures.prefixes - arrays.row_sums(
            ~is_shared, signatures.counts
        )
        is_candidate = is_shared & (remaining_slots[entry_idx] > 0)
        entry = entry_idx[is_candidate]
        key = key_idx[is_candidate]
        key = key[np.lexsort((key, frequencies[key], entry))]
        in_prefix = arrays.concat_ranges(0, np.bincount(entry)) < remaining_slots[entry]

        leader_ids, leader_idx = arrays.distinct(leaders[key[in_prefix]])
        pairs, _ = arrays.distinct(
            signatures.owners[entry[in_prefix]] * len(leader_ids) + leader_idx
        )
        pair_doc_idx, pair_leader_idx = np.divmod(pairs, max(len(leader_ids), 1))
        doc_leaders = arrays.list_array(
            leader_ids[pair_leader_idx], np.bincount(pair_doc_idx, minlength=len(ids))
        )
        return pa.table(
            {
                "doc_id": with_nulls(ids, is_null),
                "n_shingles": sets.sizes,
                "leaders": doc_leaders,
            }
        )

    def neighbourhoods(self, doc_leaders: DataFrame) -> DataFrame:
        """Return the members of each neighbourhood and the number of `blocks` it needs.

        Documents that share a leader are assigned to that leader's `home`, the neighbourhood key, which is the smallest
        id in the leader's own `leaders`.
        """
        candidates = doc_leaders.where(F.size("leaders") > 0)
        leader_homes = candidates.groupBy(F.col("doc_id").alias("leader")).agg(
            F.min(F.array_min("leaders")).alias("home")
        )
        exploded = candidates.select(
            "doc_id", "n_shingles", F.explode("leaders").alias("leader")
        )
        assignments = skew_aware_join(exploded, leader_homes, "leader", "left")
        members = assignments.select(
            F.coalesce("home", "leader").alias("home"), "doc_id", "n_shingles"
        ).distinct()
        sizes = members.groupBy("home").agg(
            F.count("*").alias("size"), self._blocks(F.lit(True)).alias("blocks")
        )
        return skew_aware_join(members, sizes.where("size > 1").drop("size"), "home")

    def able_to_link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the members whose upper bound on Jaccard similarity reaches the threshold.

        The bound relies on a shingle unique to one text counting towards all its unions but none of its intersections.
        """

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_bytes(batches):
                sets = self._sets(batch["text"])
                elements = arrays.list_array(sets.elements.view(np.int64), sets.sizes)
                yield pa.record_batch({"row": batch["row"], "shingles": elements})

        member_texts = texts.join(members, "doc_id", "left_semi")
        sets = member_texts.select("row", "text").mapInArrow(
            extract_shingles, "row long, shingles array<long>"
        )
        by_shingle = sets.select("row", F.explode("shingles").alias("shingle")).groupBy(
            "shingle"
        )
        unique_shingles = by_shingle.agg(
            F.count("*").alias("holders"), F.min("row").alias("row")
        ).where("holders = 1")
        row_unique_counts = texts.select("row", "doc_id").join(
            unique_shingles.groupBy("row").count(), "row", "left"
        )
        doc_unique_counts = row_unique_counts.groupBy("doc_id").agg(
            F.min(F.coalesce("count", F.lit(0))).alias("private")
        )

        min_sizes = members.groupBy("home").agg(F.min("n_shingles").alias("smallest"))
        max_intersection = F.col("n_shingles") - F.col("private")
        min_union = F.greatest("n_shingles", F.col("smallest") + F.col("private"))
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        bounds = skew_aware_join(members, min_sizes, "home").join(
            doc_unique_counts, "doc_id"
        )
        return bounds.where(
            max_intersection * denominator >= min_union * numerator
        ).select(members.columns)

    def remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block of `is_loose` members with itself and every later block. These blocks are numbered first."""
        is_loose = F.col("is_loose")
        loose_blocks = F.col("loose_blocks")
        block = F.col("block")
        block_counts = [
            self._blocks(is_loose).alias("loose_blocks"),
            self._blocks(~is_loose).alias("main_blocks"),
        ]
        with_counts = skew_aware_join(
            members,
            members.groupBy("home").agg(*block_counts).where(loose_blocks > 0),
            "home",
        )
        id_hash = F.xxhash64("doc_id")
        block_id = F.when(is_loose, F.pmod(id_hash, loose_blocks)).otherwise(
            loose_blocks + F.pmod(id_hash, "main_blocks")
        )
        n_tiles = F.when(is_loose, loose_blocks + F.col("main_blocks")).otherwise(
            loose_blocks
        )
        paired = with_counts.withColumn("block", block_id).withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
        )
        tile_keys = [
            F.least(block, "other").alias("tile_row"),
            F.greatest(block, "other").alias("tile_column"),
        ]
        return paired.select("home", *tile_keys, "doc_id")

    def verify(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute exact similarities within each tile and return a spanning forest of its matching pairs."""

        def find_tile_links(tile: pa.Table) -> pa.Table:
            order = np.argsort(tile["doc_id"].to_numpy())
            ids = tile["doc_id"].to_numpy()[order]
            sets = self._sets(tile["text"].combine_chunks().take(order))
            intersection_sizes = _compute_intersection_sizes(sets)
            child, parent = _build_spanning_forest(
                self._linked(intersection_sizes, sets)
            )
            overlap = intersection_sizes[child, parent]
            jaccard = overlap / (sets.sizes[child] + sets.sizes[parent] - overlap)
            return pa.table(
                {"doc_id": ids[child], "other_id": ids[parent], "jaccard": jaccard}
            )

        tiles_with_text = tiles.join(texts.select("doc_id", "text"), "doc_id")
        return tiles_with_text.groupBy("home", "tile_row", "tile_column").applyInArrow(
            find_tile_links, _LINKS_SCHEMA
        )

    def count_partners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Sum `copies` over each text's matches. A pair is counted only in the smallest `home` the two texts share."""

        def count_tile_matches(tile: pa.Table) -> pa.Table:
            sets = self._sets(tile["text"].combine_chunks())
            earlier = tile["earlier"].combine_chunks()
            already_compared = (
                _compute_intersection_sizes(
                    ShingleSets(
                        earlier.flatten().to_numpy(), earlier.value_lengths().to_numpy()
                    )
                )
                > 0
            )
            should_count = (
                tile["block"].to_numpy() == tile["other"].to_numpy()[:, None]
            ) & ~already_compared
            np.fill_diagonal(should_count, False)
            match_counts = (
                self._linked(_compute_intersection_sizes(sets), sets) & should_count
            ) @ tile["copies"].to_numpy()
            return pa.table({"doc_id": tile["doc_id"], "partners": match_counts})

        doc_homes = members.groupBy("doc_id").agg(F.collect_list("home").alias("homes"))
        paired = (
            members.join(doc_homes, "doc_id")
            .join(texts, "doc_id")
            .withColumns(
                {
                    "earlier": F.filter("homes", lambda home: home < F.col("home")),
                    "block": F.pmod(F.xxhash64("doc_id"), "blocks"),
                    "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                }
            )
        )
        tile_keys = [
            F.least("block", "other").alias("tile_row"),
            F.greatest("block", "other").alias("tile_column"),
        ]
        tiles = paired.select(
            "home", *tile_keys, "block", "other", "earlier", "doc_id", "text", "copies"
        )
        partial_counts = tiles.groupBy("home", "tile_row", "tile_column").applyInArrow(
            count_tile_matches, "doc_id long, partners long"
        )
        return partial_counts.groupBy("doc_id").agg(F.sum("partners").alias("partners"))

    def _linked(self, intersection_sizes: np.ndarray, sets: ShingleSets) -> np.ndarray:
        return self.scheme.links(
            intersection_sizes, sets.sizes[:, None], sets.sizes
        ) & (intersection_sizes > 0)

    def _blocks(self, condition: Column) -> Column:
        """Count the blocks needed for the members matching `condition`. A very long text counts as one full block."""
        block_fraction = F.least(
            F.col("n_shingles") / self.block_shingles + 1 / _MAX_BLOCK_SIZE, F.lit(1.0)
        )
        return F.ceil(
            F.sum(F.when(condition, block_fraction.cast("decimal(12, 9)")).otherwise(0))
        ).cast("long")

    def _sets(self, texts: pa.Array) -> ShingleSets:
        words = split_words(pc.ascii_lower(texts))
        return build_shingle_sets(
            words.hashes()[words.index], words.counts, self.shingle_words
        )


def _tokenize_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        *split_nulls(batch["doc_id"]),
        *split_words(pc.ascii_lower(batch["text"])).hashed(),
    ]


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    salted = members.withColumn(
        "tile_row", F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    )
    block = F.pmod(F.xxhash64("doc_id", "tile_row"), "blocks")
    return salted.select("home", "tile_row", block.alias("tile_column"), "doc_id")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, F.col("doc_id") == F.col("node"), "left")
    return joined.select(
        *df.columns, F.coalesce("root", "doc_id").alias("component_id")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of neighbourhoods with multiple components, flagging those outside the largest as `is_loose`."""
    sizes_by_home = members.groupBy("home", "component_id").count().groupBy("home")
    largest_component = F.max(F.struct("count", "component_id"))["component_id"]
    disconnected = sizes_by_home.agg(
        F.count("*").alias("groups"), largest_component.alias("main")
    ).where("groups > 1")
    is_loose = F.col("component_id") != F.col("main")
    return skew_aware_join(members, disconnected, "home").select(
        "home", "doc_id", "n_shingles", is_loose.alias("is_loose")
    )


def _compute_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute all pairwise intersection sizes as a product of incidence matrices.

    Elements that occur in exactly the same sets are collapsed into one weighted column.
    """
    n_sets = len(sets.sizes)
    set_idx = arrays.lengths_to_row_indices(sets.sizes)
    elements, element_idx = arrays.distinct(sets.elements)
    set_hashes = arrays.mix64(np.arange(1, n_sets + 1, dtype=np.uint64)).view(np.int64)
    _, element_to_column = arrays.distinct(
        arrays.reduce_by_group(np.add, element_idx, set_hashes[set_idx], len(elements))
    )
    weights = np.bincount(element_to_column)
    column_idx = element_to_column[element_idx]

    intersection_sizes = np.zeros((n_sets, n_sets))
    for start in range(0, len(weights), _COLUMNS_PER_PRODUCT):
        chunk_weights = weights[start : start + _COLUMNS_PER_PRODUCT]
        in_chunk = (column_idx >= start) & (column_idx < start + len(chunk_weights))
        incidence = np.zeros((n_sets, len(chunk_weights)))
        incidence[set_idx[in_chunk], column_idx[in_chunk] - start] = 1
        intersection_sizes += (incidence * chunk_weights) @ incidence.T
    return intersection_sizes.astype(np.int64)


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the child and parent indices of a BFS spanning forest. Each tree is rooted at its lowest-indexed node."""
    parents = np.full(len(adjacency), -1)
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = np.array([unvisited.argmax()])
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents[next_frontier] = frontier[
                adjacency[np.ix_(frontier, next_frontier)].argmax(axis=0)
            ]
            frontier = next_frontier
    children = np.flatnonzero(parents >= 0)
    return children, parents[children]
