"""Test operators that split skewed groups against brute-force results. Small block sizes force the splitting."""

import random
import statistics
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, count, desc, expr

from pricelake.analytics.pairs import market_pairs, pack_series
from pricelake.operators.components import connected_components
from pricelake.operators.medians import exact_median
from pricelake.operators.merge import MergeRule
from pricelake.operators.numbering import materialize_numbered, number_rows
from pricelake.operators.ordered import KeyOrder
from pricelake.quality.audit_trail import find_offset_gaps
from pricelake.schema import AUDIT
from pricelake.sources.lakehouse import read_table
from tests.builders import bronze, collect_sorted, make_series_rows, table


@pytest.fixture
def draw():
    return random.Random(1)


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = (
        spark.range(400_000, numPartitions=5)
        .selectExpr("id", "sha2(string(id), 256) as filler")
        .repartition(7)
    )
    numbered_df = number_rows(df, [desc("id")], "number", after=2**33)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted(numbered_df.groupBy(expr("id + number")).count()) == [
        (2**33 + 400_000, 400_000)
    ]


def test_unsorted_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(5_000, numPartitions=10).filter(
        "id >= 1200 and id not between 2000 and 3100"
    )
    numbered_df, metrics = materialize_numbered(df, "number", count=count("*"))
    assert collect_sorted(numbered_df, "number") == [
        (number + 1,) for number in range(metrics["count"])
    ]


@pytest.mark.parametrize("longest, block_size", [(None, 7), (200, 7), (200, 200)])
def test_lag_and_running_total_span_block_boundaries(spark, draw, longest, block_size):
    positions = {
        key: sorted(draw.sample(range(-90, 300), size))
        for key, size in (("hot", 200), ("sparse", 6), ("one", 1))
    }
    values = {
        key: [draw.choice([None, 1, 2, 5]) for _ in key_positions]
        for key, key_positions in positions.items()
    }
    rows = [
        (key, position, value)
        for key in positions
        for position, value in zip(positions[key], values[key])
    ]
    expected = [
        (key, *row)
        for key in positions
        for row in zip(
            positions[key],
            [None, *values[key]],
            accumulate(value or 0 for value in values[key]),
        )
    ]
    order = KeyOrder(["key"], "place", longest, block_size)
    result_df = order.with_previous(
        table(spark, "key string, place bigint, value int", rows), "value", "last"
    )
    result_df = order.with_running_total(result_df, "coalesce(value, 0)", "total")
    assert collect_sorted(result_df, "key", "place", "last", "total") == sorted(
        expected
    )


def test_offset_gaps_do_not_depend_on_block_size(spark, odd_tables):
    audit_df = read_table(spark, odd_tables, AUDIT)
    assert (
        collect_sorted(find_offset_gaps(audit_df, block_size=8))
        == collect_sorted(find_offset_gaps(audit_df))
        != []
    )


def test_medians_are_exact(spark, draw):
    groups = {size: [draw.randint(-3, 6) for _ in range(size)] for size in range(1, 40)}
    df = table(
        spark,
        "size int, value int",
        [(size, value) for size in groups for value in groups[size]],
    )
    assert collect_sorted(exact_median(df, ["size"], "value", "median")) == [
        (size, statistics.median(values)) for size, values in groups.items()
    ]


@pytest.mark.parametrize("max_links_per_task", [20, 1_000])
def test_connected_components_match_label_propagation(spark, draw, max_links_per_task):
    path = draw.sample(range(60), 60)
    edges = [("path", a, b) for a, b in zip(path, path[1:])]
    edges += [("random", draw.randrange(90), draw.randrange(90)) for _ in range(50)]
    edges += [("small", 1, 2), ("small", 2, 1), ("small", 7, 7)]
    labels = {(scope, node): node for scope, *endpoints in edges for node in endpoints}
    for _ in edges:
        for scope, a, b in edges:
            labels[scope, a] = labels[scope, b] = min(
                labels[scope, a], labels[scope, b]
            )

    edges_df = table(spark, "scope string, node int, other int", edges)
    components_df = connected_components(edges_df, ["scope"], max_links_per_task)
    assert collect_sorted(components_df, "scope", "node", "component") == sorted(
        (*node, label) for node, label in labels.items()
    )


def test_tiling_large_district_yields_each_pair_once(spark):
    names = [f"Market {n:02}" for n in range(17)]
    rows = [
        row for name in names for row in make_series_rows([1, 2], market=name)
    ] + make_series_rows([1, 2], district="Vale")
    pairs_df = market_pairs(
        pack_series(bronze(spark, rows), 1), min_overlap=2, tile_size=3
    )
    assert collect_sorted(pairs_df, "market_a", "market_b") == list(
        combinations(names, 2)
    )


def test_batch_merge_matches_sequential_upserts(spark, draw):
    ddl = "key int, label int, price int"
    versions = [
        (draw.randrange(12), draw.choice([None, 1, 2]), draw.choice([None, 3, 4]), seq)
        for seq in range(60)
    ]
    target_rows = [(key, draw.choice([None, 9]), 9) for key in range(6, 18)]
    expected = {key: (label, price, "kept") for key, label, price in target_rows}
    for key, label, price, _ in versions:
        first_label = expected[key][0] if key in expected else label
        expected[key] = (first_label, price, "inserted" if key < 6 else "updated")

    rule = MergeRule(("key",), update=("price",), keep=("label",))
    changes_df = rule.collapse(
        table(spark, f"{ddl}, turn int", versions).repartition(5), col("turn")
    )
    merged_df = rule.upsert(table(spark, ddl, target_rows), changes_df)
    assert collect_sorted(merged_df) == [
        (key, *expected[key]) for key in sorted(expected)
    ]
