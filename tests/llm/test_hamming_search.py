import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import pigeonhole, vantage_tree
from tests.llm.corpora import reference_connected_components


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints with near-duplicates, plus a dense cluster that varies in only nine bits."""
    rng = np.random.default_rng(1)
    fingerprints = np.repeat(rng.integers(-(2**63), 2**63, 400), 4)
    for _ in range(2):
        fingerprints ^= rng.integers(0, 2, len(fingerprints)) << rng.integers(
            0, 64, len(fingerprints)
        )
    return np.unique(np.concatenate([fingerprints, np.arange(512) << 55, [0, -1]]))


def reference_pairs(fingerprints: np.ndarray, max_distance: int) -> list[tuple]:
    bits = fingerprints.view(np.uint64)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    return sorted(map(tuple, fingerprints[pair_indices].tolist()))


@pytest.mark.parametrize(
    "search, max_distance", [(vantage_tree.near_pairs, 2), (pigeonhole.near_pairs, 3)]
)
def test_finds_each_near_pair_once_across_split_shards(spark, search, max_distance):
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = reference_pairs(fingerprints, max_distance)
    assert (
        sorted(
            tuple(sorted(row)) for row in search(df, max_distance, False, 100).collect()
        )
        == expected
    )

    forest = [tuple(sorted(row)) for row in search(df, max_distance, True).collect()]
    assert set(forest) < set(expected) and len(forest) < 2 * len(fingerprints)
    assert reference_connected_components(
        fingerprints.tolist(), forest
    ) == reference_connected_components(fingerprints.tolist(), expected)
