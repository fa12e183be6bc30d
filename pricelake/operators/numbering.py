"""Sequential IDs and ranks for tables of any size, without a global window."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from pricelake.sources.scratch import materialize_observing


def highest(rows: DataFrame, column: str) -> int:
    """Return the maximum of an ID or count column, or 0 if it has no values."""
    return rows.agg(F.max(column)).first()[0] or 0


def materialize_numbered(
    rows: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_observing`, but also number the rows from 1 in write order.

    Only one count per partition is collected, to convert partition-local positions into global row numbers.
    The positions are materialized, so task retries cannot change them.
    """
    indexed = rows.withColumns(
        {"_task": spark_partition_id(), "_slot": monotonically_increasing_id()}
    )
    indexed, observed = materialize_observing(
        indexed, _last_task=F.max("_task"), **metrics
    )
    offsets = [1] * (1 + (observed.pop("_last_task") or 0))
    if len(offsets) > 1:
        running_count = 0
        for partition, min_id, count in sorted(
            indexed.groupBy("_task").agg(F.min("_slot"), F.count("*")).collect()
        ):
            offsets[partition] = running_count + 1 - min_id
            running_count += count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return (
        indexed.withColumn(name, expr(f"_slot + array({offsets_sql})[_task]")).drop(
            "_task", "_slot"
        ),
        observed,
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at `after + 1`.

    The rows are globally sorted and materialized once, so the result is cheap to scan repeatedly.
    """
    numbered, _ = materialize_numbered(rows.orderBy(*order_by), name)
    return numbered.withColumn(name, col(name) + after)
