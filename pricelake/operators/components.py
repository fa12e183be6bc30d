"""Connected components of a graph whose edges stay within a scope, such as a district."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize_observing

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame,
    scope_cols: Sequence[str] = (),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label each node in the (`node`, `other`) edge list with `component`, the smallest node in its component.

    Scopes with at most `max_edges_per_task` edges use union-find in a single task. Larger scopes use
    iterative joins, with a number of iterations that grows logarithmically with their size.
    """
    links, metrics = materialize_observing(
        links.select(*scope_cols, "node", "other"), count=count("*")
    )
    if metrics["count"] <= max_edges_per_task:
        return _solve_per_scope(links, scope_cols)
    if not scope_cols:
        return _contract_to_stars(links, scope_cols)
    large_scopes = (
        links.groupBy(*scope_cols).count().filter(col("count") > max_edges_per_task)
    )
    labels = _solve_per_scope(
        join_summary(links, large_scopes, scope_cols, "left_anti"), scope_cols
    )
    return labels.unionByName(
        _contract_to_stars(
            join_summary(links, large_scopes, scope_cols, "left_semi"), scope_cols
        )
    )


def _solve_per_scope(links: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return links.groupBy(*scope_cols).applyInArrow(
        _union_find, links.withColumnRenamed("other", "component").schema
    )


def _union_find(links: pa.Table) -> pa.Table:
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(links["node"].to_pylist(), links["other"].to_pylist()):
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    nodes = list(parent)
    node_type = links["node"].type
    scope = {
        name: pa.repeat(links[name][0], len(nodes)) for name in links.column_names[:-2]
    }
    return pa.table(
        {
            **scope,
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find, nodes), node_type),
        }
    )


def _contract_to_stars(links: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014) until convergence."""
    node_key = [*scope_cols, "node"]

    def with_min_neighbor(edges: DataFrame) -> DataFrame:
        return join_summary(
            edges,
            edges.groupBy(*node_key).agg(expr("min(least(node, other)) as lowest")),
            node_key,
        )

    def link_to_min_neighbor(edges: DataFrame, source_expr: str) -> DataFrame:
        return edges.selectExpr(
            *scope_cols, f"{source_expr} as node", "lowest as other"
        ).distinct()

    previous_fingerprint = None
    while True:
        symmetric_edges = links.union(links.select(*scope_cols, "other", "node"))
        large_star_edges = link_to_min_neighbor(
            with_min_neighbor(symmetric_edges).filter("other >= node"), "other"
        )
        links, fingerprint = materialize_observing(
            link_to_min_neighbor(
                with_min_neighbor(large_star_edges), "explode(array(node, other))"
            ),
            count=count("*"),
            checksum=bit_xor(xxhash64(*node_key, "other")),
        )
        if fingerprint == previous_fingerprint:
            return links.withColumnRenamed("other", "component")
        previous_fingerprint = fingerprint
