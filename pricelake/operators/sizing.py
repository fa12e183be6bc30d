"""Size-based heuristics for broadcasting and repartitioning."""

from pyspark.sql import DataFrame, SparkSession

# Below this size, shuffling a table is cheaper than any optimization that avoids the shuffle.
NEGLIGIBLE_BYTES = 2**20

# Spark's minimum file split size is 4 MiB by default, so an input below this size gets one or two tasks.
_FEW_SPLITS_BYTES = 8 * 2**20
_MAX_SMALL_INPUT_PARTITIONS = 32
_KEY_BYTES = 8
_SORTED_BYTES_PER_TASK = 4 * 2**20
_MAX_SORT_TASKS = 2**16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is a batch DataFrame that only one or two tasks would read."""
    return not rows.isStreaming and estimated_bytes(rows) < _FEW_SPLITS_BYTES


def can_broadcast_keys(spark: SparkSession, count: int) -> bool:
    """Whether so many 64-bit ids or hashes stay within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's own check goes by the size of the files that they come from, which says little about them.
    """
    return (
        count * _KEY_BYTES
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to `keys` (at most `count` 64-bit IDs or hashes) if they fit within the threshold."""
    return (
        keys.hint("broadcast") if can_broadcast_keys(keys.sparkSession, count) else keys
    )


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input to parallelize parsing. Larger inputs are returned unchanged.

    Passing the downstream grouping key avoids an extra shuffle: the existing one just moves ahead of the parsing.
    """
    if not is_small(rows):
        return rows
    return rows.repartition(
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            _MAX_SMALL_INPUT_PARTITIONS,
        ),
        *key
    )


def repartition_for_sort(
    rows: DataFrame, *key: str, taken_from: DataFrame | None = None
) -> DataFrame:
    """Repartition by key, scaling the partition count with input size to keep the sort volume per task steady.

    Rows with repeated names are about 30 times larger in memory than on disk, so partitions that Spark sizes by
    compressed bytes get very large. Tiny inputs and those with an implausible estimate are returned unchanged.
    Joins make the estimate unreliable, so for rows filtered by a join, pass their source table as `taken_from`.
    """
    num_partitions = (
        estimated_bytes(rows if taken_from is None else taken_from)
        // _SORTED_BYTES_PER_TASK
        + 1
    )
    if not 1 < num_partitions <= _MAX_SORT_TASKS:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )
