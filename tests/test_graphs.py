"""Test graph algorithms on inputs partitioned into many small blocks against in-memory reference implementations."""

import math
from graphlib import TopologicalSorter

import numpy as np
import pytest

from sievelab.operators import graphs, paths
from sievelab.runtime import create_small_table
from tests.support import rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def make_ids_df(spark, ids):
    return create_small_table(spark, zip(ids), "id bigint")


def test_connected_components_of_shuffled_chain_star_and_isolated_vertex(spark):
    chain = np.random.default_rng(11).permutation(3_000).tolist()
    edges = [(a, b, 1) for a, b in zip(chain, chain[1:])] + [
        (4_500, leaf, 1) for leaf in range(3_000, 4_500)
    ]
    actual_df = graphs.connected_components(
        make_ids_df(spark, range(4_502)),
        create_small_table(spark, edges, EDGE_SCHEMA),
        200,
    )
    components = [range(3_000), range(3_000, 4_501), range(4_501, 4_502)]
    assert rows(actual_df) == [
        (vertex, component[0], len(component))
        for component in components
        for vertex in component
    ]


def test_shortest_paths_match_bellman_ford(spark):
    rng = np.random.default_rng(12)
    weights = {
        (int(a), int(b)): int(rng.integers(1, 4))
        for a, b in rng.integers(0, 60, (150, 2))
        if a != b
    }
    weights |= {(7, spoke): 5 for spoke in range(20, 70)}
    cost = {0: 0, 1: 0}
    for _ in range(70):
        for (a, b), weight in weights.items():
            if cost.get(a, math.inf) + weight < cost.get(b, math.inf):
                cost[b] = cost[a] + weight
    tight_edges = [
        (a, b)
        for (a, b), weight in weights.items()
        if a in cost and cost[a] + weight == cost[b]
    ]
    expected = sorted(
        (v, total, min((a for a, b in tight_edges if b == v), default=None))
        for v, total in cost.items()
    )
    edges = create_small_table(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )
    assert (
        rows(paths.shortest_paths(edges, make_ids_df(spark, [0, 1, 1]), block_size=15))
        == expected
    )


def test_finds_and_reconstructs_long_paths(spark):
    edges = create_small_table(
        spark, [(vertex, vertex + 1, 2) for vertex in range(600)], EDGE_SCHEMA
    )
    tree = paths.shortest_paths(edges, make_ids_df(spark, [0]))
    routes = rows(paths.reconstruct_paths(tree, make_ids_df(spark, [0, 1, 256, 600])))
    assert routes == [
        (target, step, step)
        for target in (0, 1, 256, 600)
        for step in range(target + 1)
    ]


def test_hop_counts_respect_edge_direction_and_allow_isolated_sources(spark):
    edges = create_small_table(spark, [(1, 2, 9), (2, 3, 9), (4, 1, 9)], EDGE_SCHEMA)
    assert rows(paths.hop_counts(edges, make_ids_df(spark, [1, 8]))) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (8, 0),
    ]
    assert paths.hop_counts(edges, make_ids_df(spark, [])).isEmpty()


def test_critical_path_matches_topological_traversal(spark):
    rng = np.random.default_rng(13)
    layers = rng.permutation(50).reshape(5, 10).tolist()
    cost = {task: int(rng.integers(-2, 4)) for task in range(54)}
    pairs = [
        (a, b)
        for layer, next_layer in zip(layers, layers[1:])
        for a in layer
        for b in next_layer
        if rng.random() < 0.2
    ]
    weights = {
        pair: int(rng.integers(0, 3))
        for pair in pairs + [(task, 50) for task in range(50)]
    }
    cyclic_edges = [(0, 51, 1), (51, 52, 1), (52, 51, 1), (52, 53, 1)]

    expected = {task: (None, None, None) for task in (51, 52, 53)}
    predecessors = {task: [a for a, b in weights if b == task] for task in range(51)}
    for task in TopologicalSorter(predecessors).static_order():
        negated_start, previous = min(
            ((-expected[a][1] - weights[a, task], a) for a in predecessors[task]),
            default=(0, None),
        )
        expected[task] = (
            max((expected[a][0] + 1 for a in predecessors[task]), default=0),
            cost[task] - negated_start,
            previous,
        )

    edges = create_small_table(
        spark,
        [(*edge, weight) for edge, weight in weights.items()] + cyclic_edges,
        EDGE_SCHEMA,
    )
    actual_df = paths.critical_path(
        create_small_table(spark, cost.items(), "id bigint, cost int"),
        edges,
        block_size=12,
    )
    assert rows(actual_df) == [(task, *expected[task]) for task in range(54)]


def test_merge_vertices_combines_edges(spark):
    vertices = create_small_table(
        spark, [(1, "a"), (2, "a"), (3, "b")], "id bigint, name string"
    )
    edges = create_small_table(spark, [(1, 2, 1), (1, 3, 4), (2, 3, 1)], EDGE_SCHEMA)
    merged_vertices, merged_edges = graphs.merge_vertices(vertices, edges, "name")
    assert (rows(merged_vertices), rows(merged_edges)) == (
        [("a", 1, 2), ("b", 3, 1)],
        [(1, 3)],
    )
    assert rows(graphs.build_adjacency_list(edges, directed=False))[-1] == (
        3,
        [1, 2],
        [4, 1],
    )
    assert rows(graphs.degree_ranking(edges, 1)) == [(3, 2, 1)]
