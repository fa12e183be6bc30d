"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def exact_median(
    df: DataFrame, group_by: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Compute the median of `column` per group as a double, averaging the two middle values for an even count.

    Only one count per distinct value is shuffled, and no group is ever held in memory.
    """
    counts = df.groupBy(*group_by, column).agg(count("*").alias("occurrences"))
    return median_of_counts(counts, group_by, column, alias)


def median_of_counts(
    df: DataFrame, group_by: Sequence[str], column: str, alias: str, *aggs: Column
) -> DataFrame:
    """Compute the median per group from the `occurrences` of each distinct value, plus any additional `aggs`."""
    window = Window.partitionBy(*group_by).orderBy(column)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = df.withColumns(
        {
            "_last": F.sum("occurrences").over(running),
            "_size": F.sum("occurrences").over(unbounded),
        }
    )
    is_middle = "2 * _last >= _size and 2 * (_last - occurrences) <= _size"
    return ranked.groupBy(*group_by).agg(
        expr(f"avg(if({is_middle}, double({column}), null)) as {alias}"), *aggs
    )


def twice_median_sql(values: str) -> str:
    """Return SQL for twice the median of a sorted array (null if empty). Not halving keeps integers exact."""
    return f"(get({values}, int((size({values}) - 1) div 2)) + get({values}, int(size({values}) div 2)))"
