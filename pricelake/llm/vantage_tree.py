"""Exact search for fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node partitions its fingerprints at their median distance from one of them, the vantage point. By the triangle
inequality, two close fingerprints are at nearly the same distance from it, so a search crosses the split only near
the boundary. The top levels are built with DataFrames until each leaf, or shard, fits in one task; tasks then build
the subtrees locally. Each fingerprint is a primary point in one shard and is replicated, with `visitor` set, to the
shards whose boundary it overlaps.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pricelake.llm.arrays import find_runs
from pricelake.llm.frames import record, stored_result
from pricelake.llm.graph import link_batch, spanning_links
from pricelake.sources.scratch import materialize, materialize_observing

SHARD_SIZE = 2**16

_LEAF_SIZE = 64


@stored_result
def near_pairs(
    prints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within `max_distance` bits once, as `node` and `other`.

    With `spanning`, each shard returns only enough pairs to preserve its connected components, so a dense
    cluster produces about as many rows as it has members.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(_iter_shard_chunks(batches), itemgetter(0)):
            pairs = _find_pairs_in_shard(shard, max_distance)
            yield from map(link_batch, [spanning_links(pairs)] if spanning else pairs)

    shards = _split_into_shards(prints, max_distance, shard_size).repartition("shard")
    primaries_first = shards.sortWithinPartitions(
        "shard", "visitor", xxhash64("fingerprint")
    )
    return primaries_first.mapInArrow(search_partition, "node long, other long")


class VantageTree:
    """A vantage-point tree over distinct unsigned fingerprints, which must be supplied in random order."""

    def __init__(self, points: np.ndarray, max_distance: int):
        self._max_distance = max_distance
        self._leaf = points if len(points) <= _LEAF_SIZE else None
        if self._leaf is None:
            self._vantage = points[len(points) // 2]
            distances = np.bitwise_count(points ^ self._vantage)
            self._radius = min(int(np.median(distances)), int(distances.max()) - 1)
            is_inside = distances <= self._radius
            self._inner = VantageTree(points[is_inside], max_distance)
            self._outer = VantageTree(points[~is_inside], max_distance)
            self._just_outside = points[
                ~is_inside & (distances <= self._radius + max_distance)
            ]

    def pairs(
        self, queries: np.ndarray, with_own: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (query, point) pairs within `max_distance`. `with_own` adds pairs of indexed points."""
        if self._leaf is not None:
            yield from self._pairs_in_leaf(queries, with_own)
        elif with_own or len(queries):
            distances = np.bitwise_count(queries ^ self._vantage)
            inner_queries = queries[distances <= self._radius + self._max_distance]
            yield from self._inner.pairs(
                (
                    np.concatenate([inner_queries, self._just_outside])
                    if with_own
                    else inner_queries
                ),
                with_own,
            )
            yield from self._outer.pairs(
                queries[distances > self._radius - self._max_distance], with_own
            )

    def _pairs_in_leaf(
        self, queries: np.ndarray, with_own: bool
    ) -> Iterator[np.ndarray]:
        all_queries = np.concatenate([self._leaf, queries]) if with_own else queries
        query_idx, point_idx = np.nonzero(
            np.bitwise_count(all_queries[:, None] ^ self._leaf) <= self._max_distance
        )
        if with_own:
            query_idx, point_idx = (
                query_idx[query_idx > point_idx],
                point_idx[query_idx > point_idx],
            )
        if len(query_idx):
            yield np.column_stack([all_queries[query_idx], self._leaf[point_idx]]).view(
                np.int64
            )


def _split_into_shards(
    prints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split shards level by level until none has more than `shard_size` primary points.

    When a split separates two nearby primary points, only the outer one is replicated across the boundary.
    """
    distance = expr("bit_count(fingerprint ^ vantage)")
    radius = col("radius")
    is_replica = col("visitor")
    branches = array(
        when(radius.isNull(), record(shard=col("shard"), visitor=is_replica)),
        when(
            distance <= radius + max_distance,
            record(
                shard=xxhash64("shard", lit("inner")),
                visitor=is_replica | (distance > radius),
            ),
        ),
        when(
            distance > when(is_replica, radius - max_distance).otherwise(radius),
            record(shard=xxhash64("shard", lit("outer")), visitor=is_replica),
        ),
    )
    sharded = materialize(
        prints.select("fingerprint")
        .distinct()
        .selectExpr("*", "0L as shard", "false as visitor")
    )
    while True:
        primaries = sharded.filter(~is_replica)
        vantage = min_by("fingerprint", xxhash64("fingerprint", "shard")).alias(
            "vantage"
        )
        sizes = primaries.groupBy("shard").agg(vantage, count("*").alias("homes"))
        oversized, metrics = materialize_observing(
            sizes.filter(col("homes") > shard_size), shards=count("*")
        )
        if not metrics["shards"]:
            return sharded
        median = least(floor(F.median(distance)), F.max(distance) - 1).alias("radius")
        splits = materialize(
            primaries.join(oversized, "shard").groupBy("shard", "vantage").agg(median)
        )
        routed = sharded.join(splits, "shard", "left").select(
            "fingerprint", inline(branches)
        )
        sharded = materialize(routed.filter("shard is not null"))


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_replica = batch["visitor"].to_numpy(zero_copy_only=False)
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        for start, length in zip(*find_runs(shards, is_replica)):
            yield shards[start], is_replica[start], points[start : start + length]


def _find_pairs_in_shard(
    chunks: Iterable[tuple[int, bool, np.ndarray]], max_distance: int
) -> Iterator[np.ndarray]:
    """Index and self-join the primary points, which must come first, then stream any number of replicas as queries."""
    chunk_groups = groupby(chunks, itemgetter(1))
    _, primary_chunks = next(chunk_groups)
    tree = VantageTree(
        np.concatenate([points for _, _, points in primary_chunks]), max_distance
    )
    yield from tree.pairs(np.empty(0, np.uint64), with_own=True)
    for _, replica_chunks in chunk_groups:
        for _, _, queries in replica_chunks:
            yield from tree.pairs(queries)
