import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm.arrays import coalesce_batches
from pricelake.llm.packs import (
    partition_by_key,
    pack_records,
    plan_partitions,
    unpack_records,
)


@pytest.mark.parametrize("parts", [1, 7, 256, 300])
def test_round_trip_preserves_records_and_colocates_keys(parts):
    rng = np.random.default_rng(1)
    keys = rng.choice(
        [-(2**63), 2**63 - 1, -1, 0, *rng.integers(-(2**63), 2**63, 200)], 3000
    )
    records = np.column_stack([keys, np.arange(len(keys))])
    packed_batches = []
    for batch in np.split(records, [0, 1, 1000]):
        order, sizes = partition_by_key(batch[:, 0], parts)
        packed_batches.append(pack_records(batch[order], sizes))
    partitions = list(unpack_records(packed_batches, 2))
    assert max(map(len, packed_batches)) <= parts
    assert sorted(np.concatenate(partitions).tolist()) == sorted(records.tolist())
    assert sum(len(set(partition[:, 0])) for partition in partitions) == len(set(keys))


@pytest.mark.parametrize("records", [0, 1, 10**7, 10**10])
def test_records_per_task_and_partition_are_bounded(spark, records):
    n_tasks, n_partitions = plan_partitions(spark, records)
    assert (
        n_partitions % n_tasks == 0
        and records / n_tasks < 2**21
        and records / n_partitions < 2**19
    )


def test_coalesce_batches_merges_small_batches_and_keeps_remainder():
    batches = [
        pa.record_batch({"n": pa.array(values, pa.int64())})
        for values in ([1], [], [2, 3, 4], [5], [6])
    ]
    assert [batch["n"].to_pylist() for batch in coalesce_batches(batches, 3)] == [
        [1, 2, 3, 4],
        [5, 6],
    ]
