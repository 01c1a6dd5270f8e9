"""Build a suffix array over many integer strings with the difference-cover algorithm (Kärkkäinen and Sanders, 2003).

Positions 1 and 2 modulo 3 form a difference cover: for any two suffixes, a common offset of at most two puts both on
such *sampled* positions. The sampled triples are sorted and replaced by order-preserving ids, the resulting strings are
sorted recursively, and the remaining suffixes are merged in. Every step is a Spark sort, join or window over one row
per suffix.

A row keeps its `string` and `position` at every recursion level. At stride 3 ** level, positions that are congruent
modulo the stride form one string of that level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.llm.support.storage import Workspace

_SUFFIX_KEY = ["string", "position"]
_TRIPLE_COLUMNS = ["symbol", "symbol_1", "symbol_2"]
_END_SENTINEL = -1
# Up to this depth, suffixes are sorted directly by their leading symbols, without recursion.
_DIRECT_DEPTH = 6
_SUFFIXES_PER_WINDOW = 256
_LANE_BITS = 3


def sort_suffixes(symbols: DataFrame, depth: int, work: Workspace) -> DataFrame:
    """Sort suffixes by their first `depth` symbols and return each one's zero-based sort index as `place`.

    `symbols` has one row per zero-based `position` of each `string`, with a non-negative `symbol`. A suffix stops at
    the end of its string and sorts before any longer suffix it is a prefix of. Suffixes that are equal up to `depth`
    are adjacent, in unspecified order.
    """
    with Workspace(symbols.sparkSession) as ranking_work:
        return _sort_by_rank(_rank_suffixes(symbols, 1, depth, ranking_work), work)


def compute_neighbour_lcp(
    strings: DataFrame, suffix_order: DataFrame, depth: int
) -> DataFrame:
    """Compute `shared`: each suffix's longest common prefix (LCP) length with either neighbour, capped at `depth`.

    `strings` holds the `symbols` array for each `string`. Its other columns are passed through to the output.
    """
    sort_index = F.col("place")

    def get_bucket(offset: int) -> Column:
        return F.floor((sort_index + offset) / _SUFFIXES_PER_WINDOW)

    prefix = F.slice("symbols", F.col("position") + 1, depth)
    suffixes = (
        strings.join(suffix_order, "string")
        .withColumn("prefix", prefix)
        .drop("symbols")
    )
    # Replicate boundary suffixes into the adjacent bucket so lag and lead can see both neighbours.
    bucketed = suffixes.withColumn(
        "window", F.explode(F.sequence(get_bucket(-1), get_bucket(1)))
    )
    window_spec = Window.partitionBy("window").orderBy(sort_index)
    mismatch_cases = " ".join(
        f"WHEN get(prefix, {i}) <> get(below, {i}) THEN {i}" for i in range(depth)
    )
    previous_lcp = F.expr(
        f"CASE {mismatch_cases} ELSE least(size(prefix), coalesce(array_size(below), 0)) END"
    )
    with_previous = bucketed.withColumn(
        "below", F.lag("prefix").over(window_spec)
    ).withColumn("common", previous_lcp)
    max_lcp = F.greatest("common", F.lead("common").over(window_spec))
    with_lcp = with_previous.withColumn("shared", max_lcp).where(
        F.col("window") == get_bucket(0)
    )
    return with_lcp.select(*strings.drop("symbols").columns, "position", "shared")


def _rank_suffixes(
    symbols: DataFrame, stride: int, depth: int, work: Workspace
) -> DataFrame:
    """Assign each suffix a (`rank`, `tie`) sort key that preserves the order of its first `depth` symbols."""
    if depth <= _DIRECT_DEPTH:
        return _as_ranks(_numbered(symbols, stride, depth, work))

    context_columns = {
        **_lead_columns("symbol", stride, 2),
        **_lag_columns("symbol", stride, 2),
    }
    triples = work.store(symbols.withColumns(context_columns))
    sample = triples.where(_residue(stride) != 0)
    with Workspace(symbols.sparkSession) as encoding_work:
        triple_ids = encoding_work.store(
            _sort_with_serial(
                sample.select(_TRIPLE_COLUMNS).distinct(), _TRIPLE_COLUMNS
            )
        )
        encoded = (
            sample.join(triple_ids, _TRIPLE_COLUMNS)
            .drop(*_TRIPLE_COLUMNS)
            .withColumnRenamed("serial", "symbol")
        )
        sample = _numbered(encoded, 3 * stride, -(-depth // 3), work)
    return _merge_ranks(triples, sample, stride, work)


def _numbered(
    symbols: DataFrame, stride: int, depth: int, work: Workspace
) -> DataFrame:
    """Replace each row's `symbol` with `place`, the sort index of its suffix."""
    if depth <= _DIRECT_DEPTH:
        next_symbols = _lead_columns("symbol", stride, depth - 1)
        sorted_df = _sort_with_serial(
            symbols.withColumns(next_symbols), ["symbol", *next_symbols, *_SUFFIX_KEY]
        ).drop("symbol", *next_symbols)
        return _make_serials_contiguous(
            sorted_df.withColumnRenamed("serial", "place").withColumn("lane", F.lit(0)),
            ["place"],
            work,
        )

    symbols = work.store(symbols)
    with Workspace(symbols.sparkSession) as ranking_work:
        suffix_order = _sort_by_rank(
            _rank_suffixes(
                symbols.select(*_SUFFIX_KEY, "symbol"), stride, depth, ranking_work
            ),
            work,
        )
    return symbols.drop("symbol").join(suffix_order, _SUFFIX_KEY)


def _merge_ranks(
    triples: DataFrame, sample: DataFrame, stride: int, work: Workspace
) -> DataFrame:
    """Rank all suffixes, given the sort indices of the sampled ones.

    Residues 0 and 1 are compared by one symbol and the `place` of the suffix that follows it; residues 0 and 2 by two
    symbols and the `place` of the suffix that follows those. Each residue pair is sorted as a separate group (`lane`).
    A sampled row carries its preceding symbols, so it provides the sort key of one suffix per lane without a join.
    Together, the lanes give the number of sampled suffixes before each unsampled one, which is its merge position.
    """

    def build_sort_entry(
        lane: int, steps_back: int, first: str, second: str, next_rank: Column
    ) -> Column:
        position = (F.col("position") - steps_back * stride).alias("position")
        symbols = F.col(first).alias("first"), (
            F.col(second) if lane == 2 else F.lit(0)
        ).alias("second")
        return F.struct(
            F.lit(lane).alias("lane"), position, *symbols, next_rank.alias("after")
        )

    predecessors = [
        build_sort_entry(lane, lane, f"before_{lane}", "before_1", F.col("place"))
        for lane in (1, 2)
    ]
    entries = sample.select("string", F.inline(F.array(*predecessors))).where(
        "position >= 0"
    )
    for lane in (1, 2):
        tail_suffixes = triples.where(
            _residue(stride).isin(0, lane) & (F.col(f"symbol_{lane}") == _END_SENTINEL)
        )
        tail_entry = build_sort_entry(
            lane, 0, "symbol", "symbol_1", F.lit(_END_SENTINEL)
        )
        entries = entries.unionByName(
            tail_suffixes.select("string", F.inline(F.array(tail_entry)))
        )

    indexed = _placed(
        entries, ["first", "second", "after"], work, subset=_residue(stride) == 0
    )
    # An unsampled suffix takes the rank of the preceding sampled suffix. Either lane can be used to break ties.
    rank = F.sum(F.col("place") - F.col("subset_place")) - 1
    tiebreaker = F.max(F.when(F.col("lane") == 1, F.col("subset_place") + 1))
    unsampled = (
        indexed.where("subset_place IS NOT NULL")
        .groupBy(_SUFFIX_KEY)
        .agg(rank.alias("rank"), tiebreaker.alias("tie"))
    )
    return _as_ranks(sample).unionByName(unsampled)


def _as_ranks(suffix_order: DataFrame) -> DataFrame:
    return suffix_order.select(
        *_SUFFIX_KEY, F.col("place").alias("rank"), F.lit(0).alias("tie")
    )


def _sort_by_rank(ranks: DataFrame, work: Workspace) -> DataFrame:
    return _placed(
        ranks.withColumn("lane", F.lit(0)), ["rank"], work, ties=["tie"]
    ).select(*_SUFFIX_KEY, "place")


def _residue(stride: int) -> Column:
    return F.expr(f"position DIV {stride} % 3")


def _stride_window(stride: int) -> WindowSpec:
    return Window.partitionBy("string", F.col("position") % stride).orderBy("position")


def _lead_columns(name: str, stride: int, steps: int) -> dict[str, Column]:
    return {
        f"{name}_{step}": F.lead(name, step, _END_SENTINEL).over(_stride_window(stride))
        for step in range(1, steps + 1)
    }


def _lag_columns(name: str, stride: int, steps: int) -> dict[str, Column]:
    return {
        f"before_{step}": F.lag(name, step).over(_stride_window(stride))
        for step in range(1, steps + 1)
    }


def _sort_with_serial(
    rows: DataFrame, keys: list[str], *sort_prefix: Column
) -> DataFrame:
    """Sort by `keys` and add an increasing `serial`. Keys must be unique so that task retries assign the same values.

    Sorting is fast when the first column resolves most comparisons. If the first key rarely does, pass a more selective
    `sort_prefix` that preserves the key order.
    """
    sorted_df = rows.repartitionByRange(*keys).sortWithinPartitions(*sort_prefix, *keys)
    return sorted_df.withColumn("serial", F.monotonically_increasing_id())


def _placed(
    suffixes: DataFrame,
    keys: list[str],
    work: Workspace,
    *,
    ties: Sequence[str] = (),
    subset: Column | None = None,
) -> DataFrame:
    """Compute each suffix's sort index within its `lane` (`place`) and among the lane's `subset` rows (`subset_place`).

    Equal keys are ordered by `ties` and then by the suffix key, which spreads them across tasks to avoid skew.
    """
    lane_and_key = F.shiftleft(
        F.col("lane").cast("long"), 63 - _LANE_BITS
    ) + F.shiftright(keys[0], _LANE_BITS)
    sorted_df = _sort_with_serial(
        suffixes, ["lane", *keys, *ties, *_SUFFIX_KEY], lane_and_key
    )
    serials = {"place": F.col("serial")}
    if subset is not None:
        # A `when` branch is evaluated only for matching rows, so this id increments only within the subset.
        serials["subset_place"] = F.when(subset, F.monotonically_increasing_id())
    return _make_serials_contiguous(
        sorted_df.withColumns(serials).select(*_SUFFIX_KEY, "lane", *serials),
        list(serials),
        work,
    )


def _make_serials_contiguous(
    sorted_df: DataFrame, serials: list[str], work: Workspace
) -> DataFrame:
    """Materialize sorted rows and renumber `serials` from 0 within each `lane`, closing the gaps between partitions."""
    stored = work.store(sorted_df.withColumn("part", F.spark_partition_id()))
    partition_stats = [
        F.struct(F.count(name).alias("size"), F.max(name).alias("last")).alias(name)
        for name in serials
    ]
    running_window = Window.partitionBy("lane").orderBy("part")
    offsets = {
        f"{name}_shift": F.sum(f"{name}.size").over(running_window)
        - 1
        - F.col(f"{name}.last")
        for name in serials
    }
    partition_offsets = (
        stored.groupBy("lane", "part")
        .agg(*partition_stats)
        .withColumns(offsets)
        .drop(*serials)
    )
    renumbered = {name: F.col(name) + F.col(f"{name}_shift") for name in serials}
    return (
        stored.join(F.broadcast(partition_offsets), ["lane", "part"])
        .withColumns(renumbered)
        .select(sorted_df.columns)
    )
