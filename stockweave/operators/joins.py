"""Joins that handle key skew on the larger side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``summary_df`` that was aggregated by the same ``join_keys``.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise
    splits skewed partitions. Skew handling requires both sides to come directly from a shuffle,
    but the summary would reuse the partitioning of its aggregation. Rebalancing the summary, which
    is the smaller side, adds the required shuffle.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)
