"""Join an aggregate back to its input rows when the join key may be skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that lets adaptive query execution (AQE) split hot keys across tasks.

    AQE handles skew only if both sides are shuffled for the join. An aggregate is already partitioned by its key and
    would skip that shuffle, so it is rebalanced first to discard its partitioning.
    """
    return df.join(agg_df.hint("rebalance"), on, how)
