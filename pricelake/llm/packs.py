"""Batch small records into binary values to reduce shuffle overhead.

Spark's shuffles and sorts have a per-row cost, however narrow the row. Here each record is a few 64-bit words, and
a batch's records for one logical partition (`part`) are serialized into a single row, called a pack. Partitions are
distributed evenly across tasks and need no sorting.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

PACK_SCHEMA = "part int, records binary"
RECORDS_PER_PART = 2**18

_PARTS_PER_TASK = 4


def plan_partitions(spark: SparkSession, num_records: int) -> tuple[int, int]:
    """Return task and logical partition counts that keep the number of records per task bounded."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_records // (RECORDS_PER_PART * _PARTS_PER_TASK),
    )
    return num_tasks, num_tasks * min(
        num_records // (RECORDS_PER_PART * num_tasks) + 1, _PARTS_PER_TASK
    )


def partition_by_key(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort records by partition, and the partition sizes. Equal keys share a partition."""
    partition_ids = (keys - keys // parts * parts).astype(np.min_scalar_type(parts))
    return np.argsort(partition_ids, kind="stable"), np.bincount(partition_ids)


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Serialize records (one per array row) to `PACK_SCHEMA`. Order and `sizes` must come from `partition_by_key`."""
    partition_ids = np.flatnonzero(sizes)
    packs = to_binary_array(
        records.ravel().view(np.uint8),
        lengths_to_offsets(sizes[partition_ids]) * records.shape[1] * records.itemsize,
    )
    return pa.record_batch({"part": partition_ids.astype(np.int32), "records": packs})


def unpack_records(
    batches: Iterable[pa.RecordBatch], words_per_record: int
) -> Iterator[np.ndarray]:
    """Deserialize a task's packs into one record array per partition. Packs may arrive in any order."""
    packs_by_partition = defaultdict(list)
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["records"])
        for partition_id, pack in zip(
            batch["part"].to_pylist(), np.split(data, offsets[1:-1])
        ):
            packs_by_partition[partition_id].append(pack)
    for partition_id in sorted(packs_by_partition):
        yield np.concatenate(packs_by_partition.pop(partition_id)).view(
            np.int64
        ).reshape(-1, words_per_record)
