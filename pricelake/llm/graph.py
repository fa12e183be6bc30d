"""Distributed connected components over 64-bit node IDs. Each task holds only its own partition of the edges."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    count,
    explode,
    lit,
    pmod,
)

from pricelake.llm.frames import stored_result
from pricelake.sources.scratch import materialize_observing

LINKS_PER_TASK = 2**18


def spanning_links(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce a stream of arrays with one edge per row to a spanning forest."""
    buffered = [np.empty((0, 2), np.int64)]
    num_added = 0
    for links in batches:
        buffered.append(links)
        num_added += len(links)
        if num_added > LINKS_PER_TASK:
            buffered = [_spanning_forest(np.concatenate(buffered))]
            num_added = 0
    return _spanning_forest(np.concatenate(buffered))


def link_batch(links: np.ndarray) -> pa.RecordBatch:
    """Convert an array with one edge per row to a record batch with columns `node` and `other`."""
    return pa.record_batch({"node": links[:, 0], "other": links[:, 1]})


@stored_result
def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Label each endpoint of the (`node`, `other`) edges with a representative node as its `component`.

    Self-loops are ignored. Nodes are hash-partitioned. In each pass, a partition finds the components of its incident
    edges and replaces them with two-level stars: nodes point to the lowest-ranked node in their partition, and those
    point to the lowest-ranked node overall. However large a component is, its root therefore has one edge to each
    other partition (Park, Myaeng and Kang, 2016). Nodes are ranked by hash, so long chains contract quickly whatever
    their IDs are. A high-degree node in the input must be on the `other` side.
    """
    links, metrics = materialize_observing(
        links.select("node", "other").filter("node != other"), count=count("*")
    )
    if not metrics["count"]:
        return links.withColumnRenamed("other", "component")
    parts = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["count"] / links_per_task),
    )

    def build_stars(key: tuple, table: pa.Table) -> pa.Table:
        return _two_level_stars(table, key[0].as_py(), parts)

    def run_pass(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
        ranked = edges.filter("node != other").selectExpr(
            "node",
            "other",
            "xxhash64(node) as node_rank",
            "xxhash64(other) as other_rank",
        )
        partition_ids = array_distinct(
            array(*(pmod(f"{name}_rank", lit(parts)) for name in endpoint_cols))
        )
        partitioned = (
            ranked.withColumn("part", explode(partition_ids))
            .repartition(parts, "part")
            .groupBy("part")
        )
        return partitioned.applyInArrow(
            build_stars,
            "node long, other long, component long, owned boolean, moved boolean",
        )

    stars = run_pass(links, "node")
    while True:
        stars, metrics = materialize_observing(
            run_pass(stars, "node", "other"), moved=bool_or("moved")
        )
        if not metrics["moved"]:
            return stars.filter("owned").select("node", "component")


def _two_level_stars(links: pa.Table, partition_id: int, parts: int) -> pa.Table:
    ranks, endpoints = np.unique(
        np.column_stack([links["node_rank"], links["other_rank"]]), return_inverse=True
    )
    nodes = np.empty_like(ranks)
    nodes[endpoints] = np.column_stack([links["node"], links["other"]])
    roots, _ = find_connected_components(endpoints, len(nodes))
    _, local_roots, group_ids = np.unique(
        roots * parts + ranks % parts, return_index=True, return_inverse=True
    )
    parents = np.where(
        local_roots[group_ids] == np.arange(len(nodes)), roots, local_roots[group_ids]
    )
    changed = (parents[endpoints.max(axis=1)] != endpoints.min(axis=1)).any()
    return pa.table(
        {
            "node": nodes,
            "other": nodes[parents],
            "component": nodes[roots],
            "owned": ranks % parts == partition_id,
            "moved": np.full(len(nodes), changed),
        }
    )


def _spanning_forest(links: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(links, return_inverse=True)
    return links[find_connected_components(endpoints, len(nodes))[1]]


def find_connected_components(
    edges: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest node in each node's component and a mask of spanning forest edges. Nodes are 0-indexed."""
    roots = np.arange(num_nodes)
    in_forest = np.zeros(len(edges), bool)
    active = np.flatnonzero(edges[:, 0] != edges[:, 1])
    while len(active):
        low, high = np.sort(roots[edges[active]], axis=1).T
        np.minimum.at(roots, high, low)
        merged = roots[high] == low
        in_forest[active[merged][np.unique(high[merged], return_index=True)[1]]] = True
        while (roots[roots] != roots).any():
            roots = roots[roots]
        active = active[roots[low] != roots[high]]
    return roots, in_forest
