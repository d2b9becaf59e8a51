"""Tests for balanced partitioning of graphs whose ids carry no locality, and its effect on path search iterations."""

import numpy as np
import pyarrow as pa

from sievelab.operators import partitioning, paths
from sievelab.plans import transit, transit_sql
from sievelab.runtime import checkpoint_to_parquet, create_small_table
from tests.support import to_pandas, read_report, rows, run_sql


def make_shuffled_grid(spark, height: int, width: int):
    """Return a grid graph's shuffled id matrix, vertex DataFrame and bidirectional edge DataFrame."""
    ids = np.random.default_rng(0).permutation(height * width).reshape(height, width)
    adjacent_pairs = [
        *zip(ids[1:].flat, ids[:-1].flat),
        *zip(ids[:, 1:].flat, ids[:, :-1].flat),
    ]
    edge_rows = [
        (*pair[::direction], 1.0) for pair in adjacent_pairs for direction in (1, -1)
    ]
    edges = create_small_table(spark, edge_rows, "src long, dst long, weight double")
    return ids, spark.range(ids.size), checkpoint_to_parquet(edges)


def test_shuffled_grid_partitions_are_balanced_with_few_cut_edges(spark):
    _, vertices, edges = make_shuffled_grid(spark, 40, 40)
    order = partitioning.locality_order(vertices.union(spark.range(-3, 0)), edges)
    assert sorted(to_pandas(order).position) == list(range(1_603))
    cut = to_pandas(
        partitioning.flag_cut_edges(
            edges, partitioning.assign_balanced_partitions(order, 8)
        )
    )
    assert (
        cut.part.nunique() == 8
        and np.ptp(cut.part.value_counts().to_numpy()) <= 8
        and cut.crosses.mean() < 0.15
    )
    id_range_cut = partitioning.flag_cut_edges(
        edges, vertices.selectExpr("id", "id div 200")
    )
    assert to_pandas(id_range_cut).crosses.mean() > 0.8


def test_locality_order_gives_same_hop_counts_in_fewer_iterations(spark, monkeypatch):
    ids, vertices, edges = make_shuffled_grid(spark, 1, 28)
    source = spark.range(ids[0, 0], ids[0, 0] + 1)
    original_cheapest = paths._cheapest
    iteration_counts = []

    def cheapest_spy(*args):
        iteration_counts[-1] += 1
        return original_cheapest(*args)

    monkeypatch.setattr(paths, "_cheapest", cheapest_spy)
    for order in (None, partitioning.locality_order(vertices, edges)):
        iteration_counts.append(0)
        assert rows(paths.hop_counts(edges, source, 18, order)) == sorted(
            zip(ids[0], range(28))
        )
    assert 2 * iteration_counts[1] < iteration_counts[0]


def test_relax_block_uses_lowest_cost_regardless_of_row_order():
    edges = pa.table({"src": [1], "dst": [2], "weight": [1.0]})
    for costs in ([3.0, 9.0], [9.0, 3.0]):
        vertex_costs = pa.table({"id": [1, 1], "cost": costs, "fresh": [True, True]})
        assert paths._relax_block((pa.scalar(0),), edges, vertex_costs)[
            "cost"
        ].to_pylist() == [3.0, 4.0]


def test_graph_without_edges_has_single_partition(spark):
    order = partitioning.locality_order(
        spark.range(3), create_small_table(spark, [], "src long, dst long")
    )
    assert rows(partitioning.assign_balanced_partitions(order, 4)) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_transit_districts_are_balanced_and_give_shortest_travel_times(
    spark, data, output
):
    stops = to_pandas(transit.transit_districts(spark, data, output), "stop_id")
    expected = (
        run_sql(data, transit_sql.TRAVEL_TIMES)
        .to_pandas()
        .sort_values("stop_id", ignore_index=True)
    )
    assert stops.stop_id.equals(expected.stop_id) and np.allclose(
        stops.cost, expected.cost, equal_nan=True
    )
    edge_counts, cut_counts = (
        np.array([int(row[name]) for row in read_report(output)])
        for name in ("links", "border_links")
    )
    assert len(edge_counts) == 8 and edge_counts.max() < 1.3 * edge_counts.mean()
    assert cut_counts.sum() == stops.border_links.sum() < 0.3 * edge_counts.sum()
