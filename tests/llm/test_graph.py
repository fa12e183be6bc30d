import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricelake.llm.graph import components, spanning_links
from tests.llm.corpora import reference_connected_components


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_spanning_links_returns_spanning_forest(edges):
    forest = list(
        map(tuple, spanning_links([np.array(edges, np.int64).reshape(-1, 2)]).tolist())
    )
    component_by_node = reference_connected_components(range(-15, 16), edges)
    assert (
        set(forest) <= set(edges)
        and reference_connected_components(range(-15, 16), forest) == component_by_node
    )
    assert len(forest) == len(component_by_node) - len(set(component_by_node.values()))


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (node, 1000) for node in range(1001, 4000)
    ] * 2
    edges += [tuple(rng.sample(range(-2000, 0), 2)) for _ in range(1100)]
    actual = components(
        spark.createDataFrame(edges, "node long, other long"), links_per_task=600
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(row.node for row in actual) == sorted(expected)
    assert all(expected[row.node] == expected[row.component] for row in actual)
    assert len({row.component for row in actual}) == len(set(expected.values()))
