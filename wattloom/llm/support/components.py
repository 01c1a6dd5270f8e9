"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.support.joins import skew_aware_join
from wattloom.llm.support.storage import Workspace


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    Neighbors are only aggregated and joined, never collected, so there is no limit on node degree.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node <> root")
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.where("is_larger = 1 AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges), F.col("root") == F.col("centre"), "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges), F.col("node") == F.col("centre")
    )
    node_col = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node_col.alias("node"), F.col("lowest").alias("root"))
