"""Helpers for joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_SHUFFLE_PARTITIONS_UPPER_BOUND = 2**24


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys while allowing AQE to split skewed partitions.

    AQE skew join handling requires both sides to come directly from a shuffle, but an aggregate normally
    reuses its existing partitioning. A summary that is small at runtime is still broadcast.
    """
    return df.join(hide_partitioning(summary), list(join_keys), how)


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any rows."""
    return df.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)
