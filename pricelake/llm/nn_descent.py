"""Cosine similarity self-join using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours, initialized from the leaves of random projection trees. Each
iteration runs a **local join**, which compares a vector's neighbours pairwise, and updates the lists with closer
candidates. An edge at or above the threshold is a **link**. A list containing only links may be truncated, so its
capacity doubles. When an iteration finds almost no new links, recall is measured against a brute-force search on a
sample; if it is below target, new trees are built and the search continues. The estimate is unreliable when links
are rare, so the forest is sized to reach the target recall on its own: deeper trees require a larger forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    xxhash64,
)

from pricelake.llm.arrays import find_runs, rebatch_by_key
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize, materialize_observing

_EDGE_SCHEMA = "node long, other long, cosine double"
_CODE_BITS = 48
_MIN_TREES = 6
_MIN_PROBABILITY = 1e-9
_AUDIT_ROWS = 2**10
_COSINES_PER_BATCH = 2**20


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    - `neighbours`: initial capacity of each neighbour list.
    - `offers`: number of top candidates a vector considers per local join, even if they are below the threshold.
    - `trees`, `leaf_size`: random projection trees per forest, and expected vectors per leaf. If `trees` is None,
      enough are built for a pair at the threshold to share a leaf with probability `target_recall`.
    - `block_size`: approximate vectors per block when splitting a large list or leaf. Each task joins two blocks.
    - `tolerance`: the search has converged when an iteration's new links are at most this fraction of linked vectors.
    - `audit_share`: fraction of vectors, sampled by hash, that are compared with all others to measure recall.
    - `audit_size`: approximate number of sampled vectors per broadcast, and the minimum sample size.
    - `min_audited`: minimum linked vectors in the sample to report recall, unless the sample is the whole table.
    - `target_recall`: recall at which the search stops. Recall below `min_recall` after `max_passes` raises an error.
    """

    threshold: float = 0.93
    neighbours: int = 10
    offers: int = 3
    trees: int | None = None
    leaf_size: int = 64
    block_size: int = 256
    tolerance: float = 0.001
    audit_size: int = 2048
    target_recall: float = 0.99
    min_recall: float = 0.9
    max_passes: int = 24
    seed: int = 0
    audit_share: float = 0.02
    min_audited: int = 30


def find_similarity_links(
    points: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the distinct links found, with `node` greater than `other`, and the estimated recall.

    `points` must have a unique `node`, a finite non-zero `vector`, a `space` and that space's row count as
    `population`. Points are only compared within a space, where all vectors must have the same dimension. Recall is
    None if the sample has too few links for a reliable estimate; the recall checks still apply to those links.
    """
    num_points = points.count()
    sample_size = max(config.audit_size, math.ceil(config.audit_share * num_points))
    ground_truth = _exact_links_of_sample(points, sample_size, num_points, config)
    is_reliable = (
        sample_size >= num_points
        or ground_truth.select("node").distinct().count() >= config.min_audited
    )
    candidates = _local_joins(
        _assign_tree_leaves(points, 0, config),
        points.withColumn("floor", lit(-np.inf)),
        config,
    )
    knn_graph = materialize(
        _select_nearest_neighbours(candidates.withColumn("fresh", lit(True)), config)
    )
    converged, recall = False, 0.0
    for iteration in range(1, config.max_passes + 1):
        members = _neighbourhoods(knn_graph, iteration, config).union(
            _enlarged_neighbourhoods(knn_graph, iteration, config)
        )
        if converged:
            members = members.union(_assign_tree_leaves(points, iteration, config))
        min_cosines = knn_graph.filter("rank = capacity").selectExpr(
            "node", "cosine as floor"
        )
        candidates = _local_joins(
            members,
            points.join(min_cosines, "node", "left").fillna(-np.inf, "floor"),
            config,
        )
        existing_edges = knn_graph.selectExpr(
            "node", "other", "cosine", "false as fresh"
        )
        knn_graph, metrics = materialize_observing(
            _select_nearest_neighbours(
                existing_edges.union(candidates.withColumn("fresh", lit(True))), config
            ),
            gained=expr("count_if(fresh and rank <= links)"),
            linked=expr("count_if(rank = links)"),
        )
        converged = metrics["gained"] <= config.tolerance * metrics["linked"]
        if converged or iteration == config.max_passes:
            recall = _estimate_recall(ground_truth, knn_graph)
            if recall is None or recall >= config.target_recall:
                break
    if recall is None and sample_size >= num_points:
        recall = 1.0
    if recall is not None and recall < config.min_recall:
        raise RuntimeError(
            f"recall is {recall:.3f} after {config.max_passes} passes; allow more passes or trees"
        )
    links = knn_graph.filter("rank <= links").selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    )
    return materialize(links.distinct()), recall if is_reliable else None


def tree_counts(depths: np.ndarray, config: NNDescentConfig) -> np.ndarray:
    """Return the forest size for each depth. A random hyperplane separates two vectors with probability angle / pi."""
    if config.trees is not None:
        return np.full(len(depths), config.trees)
    collision_prob = (1 - np.arccos(np.clip(config.threshold, 0, 1)) / np.pi) ** depths
    max_miss_prob = max(1 - config.target_recall, _MIN_PROBABILITY)
    required_trees = np.log(max_miss_prob) / np.log1p(
        -np.minimum(collision_prob, 1 - _MIN_PROBABILITY)
    )
    return np.maximum(np.ceil(required_trees), _MIN_TREES).astype(int)


def _select_nearest_neighbours(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Deduplicate edges and keep each node's top `capacity` by `rank`, doubling `capacity` until it exceeds `links`."""
    by_edge = edges.repartition("node").groupBy("node", "other")
    deduplicated = by_edge.agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    link_count = count_if(col("cosine") >= config.threshold).over(unbounded_window)
    doublings = ceil(log2(floor(col("links") / config.neighbours) + 1))
    ranked = deduplicated.withColumns(
        {"rank": row_number().over(rank_window), "links": link_count}
    )
    return ranked.withColumn(
        "capacity", config.neighbours * F.pow(2, doublings)
    ).filter("rank <= capacity")


def _assign_tree_leaves(
    points: DataFrame, iteration: int, config: NNDescentConfig
) -> DataFrame:
    """Assign points to the leaves of a new forest, tiling oversized leaves so that all their pairs are still compared.

    An explicit `trees` value implies a fixed compute budget, so oversized leaves are split randomly instead, leaving
    later iterations to find the pairs that span splits.
    """

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _unit_vectors(batches):
            depths = (
                np.log2(
                    np.maximum(batch["population"].to_numpy() / config.leaf_size, 1)
                )
                .round()
                .astype(int)
            )
            num_trees = tree_counts(depths, config)
            for tree in range(num_trees.max()):
                rng = np.random.default_rng([config.seed, iteration, tree])
                sign_bits = (
                    vectors @ rng.standard_normal((vectors.shape[1], _CODE_BITS)) > 0
                )
                codes = (sign_bits @ (1 << np.arange(_CODE_BITS))) & ((1 << depths) - 1)
                leaves = batch.select(["node", "space"]).append_column(
                    "leaf", pa.array(codes * num_trees + tree)
                )
                yield leaves.filter(tree < num_trees)

    assignments = materialize(
        points.mapInArrow(assign_leaves, "node long, space long, leaf long")
    )
    leaf_stats = assignments.groupBy("space", "leaf").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members = join_summary(assignments, leaf_stats, ["space", "leaf"])
    if config.trees is None:
        return _assign_tiles(
            members.withColumn("blocks", ceil(col("size") / config.block_size)),
            "'leaf', leaf",
        )
    salt_expr = (
        f"pmod(xxhash64(node, leaf, {iteration}), ceil(size / {2 * config.leaf_size}))"
    )
    return members.selectExpr(
        "pivot", f"xxhash64('leaf', leaf, {salt_expr}) as tile", "0 as side", "node"
    )


def _neighbourhoods(
    knn_graph: DataFrame, iteration: int, config: NNDescentConfig
) -> DataFrame:
    """Group each node whose neighbourhood changed with its nearest neighbours and reverse neighbours.

    Reverse neighbours are capped and resampled in each iteration so that high-degree nodes do not become hot keys.
    """
    sample_window = Window.partitionBy("other").orderBy(
        xxhash64("node", "other", lit(iteration))
    )
    nearest = knn_graph.filter(col("rank") <= config.neighbours).withColumn(
        "lot", row_number().over(sample_window)
    )
    undirected = nearest.filter(col("lot") <= 2 * config.neighbours).selectExpr(
        "stack(2, node, other, other, node) as (pivot, member)", "fresh"
    )
    grouped = undirected.groupBy("pivot").agg(
        collect_set("member").alias("members"), F.max("fresh").alias("fresh")
    )
    return grouped.filter("fresh").selectExpr(
        "pivot",
        "0L as tile",
        "0 as side",
        "explode(array_append(members, pivot)) as node",
    )


def _enlarged_neighbourhoods(
    knn_graph: DataFrame, iteration: int, config: NNDescentConfig
) -> DataFrame:
    """Select pivots among the nodes with enlarged neighbour lists and split their links into two-block tiles.

    Lists in a dense cluster are nearly identical, so joining all of them would be cubic in the cluster size. Instead,
    each node that is still gaining links selects one as its pivot by min-hash, so neighbours tend to pick the same one.
    """
    links = knn_graph.filter(
        (col("links") >= config.neighbours) & (col("rank") <= col("links"))
    )
    pivot = min_by("other", xxhash64("other", lit(iteration))).alias("pivot")
    pivots = (
        links.groupBy("node")
        .agg(pivot, F.max("fresh").alias("fresh"))
        .filter("fresh")
        .select("pivot")
        .distinct()
    )
    members = join_summary(
        links.withColumnRenamed("node", "pivot"), pivots, ["pivot"]
    ).selectExpr(
        "pivot", "other as node", f"ceil(links / {config.block_size}) as blocks"
    )
    return _assign_tiles(members, "'block'")


def _assign_tiles(members: DataFrame, key_expr: str) -> DataFrame:
    """Hash members into `blocks` blocks, with one tile per block pair. `key_expr` is SQL that identifies the group."""
    tiles = members.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) as own",
        "explode(sequence(0, blocks - 1)) as met",
    )
    tile_expr = f"xxhash64({key_expr}, least(own, met), greatest(own, met)) as tile"
    return tiles.selectExpr("pivot", tile_expr, "int(sign(own - met)) as side", "node")


def _local_joins(
    members: DataFrame, points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compare pairs in each pivot and tile whose `side` values sum to 0, i.e. within one block or across two."""

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _unit_vectors(rebatch_by_key(batches, "pivot", "tile")):
            starts, sizes = find_runs(
                batch["pivot"].to_numpy(), batch["tile"].to_numpy()
            )
            for size in np.unique(sizes[sizes > 1]):
                tiles = starts[sizes == size, None] + np.arange(size)
                tiles_per_batch = max(_COSINES_PER_BATCH // size**2, 1)
                for start in range(0, len(tiles), tiles_per_batch):
                    yield _propose_edges(
                        batch, vectors, tiles[start : start + tiles_per_batch], config
                    )

    partitioned = members.join(
        points.select("node", "vector", "floor"), "node"
    ).repartition("pivot", "tile")
    return partitioned.sortWithinPartitions("pivot", "tile", "node").mapInArrow(
        join_tiles, _EDGE_SCHEMA
    )


def _propose_edges(
    batch: pa.RecordBatch,
    vectors: np.ndarray,
    tiles: np.ndarray,
    config: NNDescentConfig,
) -> pa.RecordBatch:
    """Return all links in equal-sized tiles, plus each member's top candidates that improve its neighbour list."""
    nodes, sides, min_cosines = (
        batch[name].to_numpy()[tiles] for name in ("node", "side", "floor")
    )
    cosines = vectors[tiles] @ vectors[tiles].transpose(0, 2, 1)
    cosines[
        (sides[:, :, None] != -sides[:, None, :])
        | (nodes[:, :, None] == nodes[:, None, :])
    ] = -np.inf
    top_k = min(config.offers, tiles.shape[1])
    kth_cosine = np.partition(cosines, -top_k, axis=2)[:, :, -top_k, None]
    is_candidate = (cosines >= config.threshold) | (
        (cosines >= kth_cosine) & (cosines > min_cosines[:, :, None])
    )
    tile, src, dst = np.nonzero(is_candidate)
    return pa.record_batch(
        {
            "node": nodes[tile, src],
            "other": nodes[tile, dst],
            "cosine": cosines[is_candidate],
        }
    )


def _exact_links_of_sample(
    points: DataFrame, sample_size: int, num_points: int, config: NNDescentConfig
) -> DataFrame:
    """Compute the exact links for a hash sample of about `sample_size` points, one block at a time."""
    bucket = pmod(xxhash64(lit(config.seed), "node"), lit(max(num_points, 1)))
    sample = points.filter(bucket < sample_size).withColumn(
        "block", floor(bucket / config.audit_size)
    )
    blocks = (
        sample.filter(col("block") == block)
        for block in range(math.ceil(sample_size / config.audit_size))
    )
    return reduce(
        DataFrame.union, (_exact_links(block, points, config) for block in blocks)
    )


def _exact_links(
    sample: DataFrame, points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    sample_broadcast = points.sparkSession.sparkContext.broadcast(
        sample.select("node", "space", "vector").toArrow()
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_batches = sample_broadcast.value.combine_chunks().to_batches()
        queries_by_dim = {
            vectors.shape[1]: (batch, vectors)
            for batch, vectors in _unit_vectors(sample_batches)
        }
        blocks = (
            batch.slice(start, _AUDIT_ROWS)
            for batch in batches
            for start in range(0, len(batch), _AUDIT_ROWS)
        )
        for block, vectors in _unit_vectors(blocks):
            if vectors.shape[1] in queries_by_dim:
                queries, query_vectors = queries_by_dim[vectors.shape[1]]
                same_space = (
                    queries["space"].to_numpy()[:, None] == block["space"].to_numpy()
                )
                src, dst = np.nonzero(
                    same_space & (query_vectors @ vectors.T >= config.threshold)
                )
                yield pa.record_batch(
                    {
                        "node": queries["node"].take(src),
                        "other": block["node"].take(dst),
                    }
                )

    links = materialize(
        points.mapInArrow(find_links, "node long, other long").filter("node != other")
    )
    sample_broadcast.destroy()
    return links


def _estimate_recall(ground_truth: DataFrame, knn_graph: DataFrame) -> float | None:
    """Return the lower of overall recall and mean per-node recall, or None if the sample has no links."""
    joined = ground_truth.join(
        knn_graph.filter("rank <= links"), ["node", "other"], "left"
    )
    by_node = joined.groupBy("node").agg(
        count("rank").alias("found"), count("*").alias("all")
    )
    return by_node.selectExpr("least(sum(found) / sum(all), avg(found / all))").first()[
        0
    ]


def _unit_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield the rows with their L2-normalized float64 vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = (
                rows["vector"].flatten().to_numpy().reshape(-1, dim).astype(np.float64)
            )
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
