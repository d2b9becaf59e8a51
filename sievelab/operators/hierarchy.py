"""Hierarchical density clustering via the mutual reachability minimum spanning forest (Campello et al. 2013).

The edge weight between two points is the maximum of their distance and their two core distances. The forest is exact
and is built with Boruvka's algorithm, in which every component selects its minimum outgoing edge in each round:

- Each search cell first runs local rounds for the components whose minimum edge must lie within the cell.
- In each later round, the minimum intra-cell edges bound every component's search radius. Its points probe other cells
  only within that radius, and skip cells that lie entirely in their own component.

Points are rows of `id`, `point`, `core` (the core distance) and `label` (the component).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.operators.blocks import Block, to_block, to_list_array
from sievelab.operators.density import cluster_numbers
from sievelab.operators.graphs import component_roots, union_components
from sievelab.operators.joins import lookup_join, union_all
from sievelab.operators.neighbours import (
    Layout,
    by_locality,
    neighbour_distances,
    probe_cells,
)
from sievelab.operators.space import (
    MAX_UNROTATED_DIMENSIONS,
    CellIndex,
    exact_distances,
    top_k_per_row,
)
from sievelab.runtime import (
    run_concurrently,
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)
from sievelab.sources.stages import load_document, save_document

_POINT_COLUMNS = ("id", "point", "core", "label")
_CANDIDATE_EDGE_SCHEMA = (
    "label bigint, join_radius double, id_a bigint, id_b bigint, target bigint"
)
_RESOLVED_POINT_SCHEMA = "id bigint, point array<double>, core double, label bigint, join_radius double, id_a bigint, id_b bigint"
_EDGE_COLUMNS = ("id_a", "id_b", "join_radius")


class _Cell:
    """The points of one search cell, sorted by id."""

    def __init__(self, *columns: np.ndarray):
        self.own = dict(zip(_POINT_COLUMNS, columns, strict=True))
        self.index = CellIndex(self.own["id"], self.own["point"])

    def lightest(self, probes: Block, radius_scale: float = 1.0) -> Block:
        """For each probe label, find the minimum edge within `radius` to a point in this cell with a different label.

        Edges are totally ordered by `join_radius`, `id_a` and `id_b`, so the selected edges never form a cycle.
        """
        cell_points, candidates = self.own, []
        for batch in by_locality(self.index, probes):
            radii = radius_scale * batch["radius"]
            for rows, members in self.index.meetings(
                batch["point"], radii, batch["label"], cell_points["label"]
            ):
                deltas = (
                    probe_coords[:, None] - cell_coords
                    for probe_coords, cell_coords in zip(
                        batch["point"][rows].T, cell_points["point"][members].T
                    )
                )
                weights = np.maximum(
                    np.sqrt(sum(delta * delta for delta in deltas)),
                    cell_points["core"][members],
                )
                np.maximum(weights, batch["core"][rows, None], out=weights)
                weights[batch["label"][rows, None] == cell_points["label"][members]] = (
                    np.inf
                )
                nearest = members[weights.argmin(axis=1)]
                min_weights = weights.min(axis=1)
                is_valid = (min_weights <= batch["radius"][rows]) & np.isfinite(
                    min_weights
                )
                candidates.append(
                    (
                        batch["label"][rows[is_valid]],
                        min_weights[is_valid],
                        batch["id"][rows[is_valid]],
                        nearest[is_valid],
                    )
                )
        empty_columns = (
            cell_points["id"][:0],
            cell_points["core"][:0],
            cell_points["id"][:0],
            cell_points["id"][:0],
        )
        labels, weights, ids, nearest = map(
            np.concatenate, zip(empty_columns, *candidates, strict=True)
        )
        min_ids = np.minimum(ids, cell_points["id"][nearest])
        max_ids = np.maximum(ids, cell_points["id"][nearest])
        edges = {
            "label": labels,
            "join_radius": weights,
            "id_a": min_ids,
            "id_b": max_ids,
            "target": cell_points["label"][nearest],
        }
        selected = top_k_per_row(labels, 1, weights, min_ids, max_ids)
        return {name: values[selected] for name, values in edges.items()}

    def inner_links(self, weight_limits: np.ndarray) -> Block:
        """Find each component's minimum outgoing edge in this cell, if within all of its points' `weight_limits`."""
        cell_points, (labels, components) = self.own, np.unique(
            self.own["label"], return_inverse=True
        )
        bounds = np.full(len(labels), np.inf)
        np.minimum.at(bounds, components, weight_limits)
        # Consecutive points in spatial order with different labels form an edge, giving every search an initial bound.
        order = self.index.spatial_order(cell_points["point"])
        transitions = np.flatnonzero(np.diff(components[order]))
        left = order[transitions]
        right = order[transitions + 1]
        distances = exact_distances(
            cell_points["point"][left], cell_points["point"][right]
        )
        weights = np.maximum(
            distances, np.maximum(cell_points["core"][left], cell_points["core"][right])
        )
        np.minimum.at(
            bounds, components[np.concatenate([left, right])], np.tile(weights, 2)
        )
        for radius_scale in (0.0, 1.0):
            within_bound = cell_points["core"] <= bounds[components]
            probes = {
                name: values[within_bound]
                for name, values in (
                    cell_points | {"radius": bounds[components]}
                ).items()
            }
            edges = self.lightest(probes, radius_scale)
            bounds[np.searchsorted(labels, edges["label"])] = edges["join_radius"]
        return edges

    def _outward_floors(self) -> np.ndarray:
        """Return a lower bound, per point, on the weight of any edge to another cell."""
        points = self.own["point"]
        core_distances = self.own["core"]
        if points.shape[1] > MAX_UNROTATED_DIMENSIONS:
            return core_distances
        # Unrotated cells are axis-aligned, so no other cell has a point inside the bounding box of this cell's points.
        margins = np.minimum(
            points - points.min(axis=0), points.max(axis=0) - points
        ).min(axis=1)
        return np.maximum(core_distances, margins * (1 - 1e-9))

    def settled(self, max_radius: float) -> dict:
        """Merge components along local edges guaranteed to be in the forest and return the relabelled points.

        The edges are returned alongside the points, at most one per row, with unused rows zero-padded.
        """
        ids = self.own["id"]
        weight_limits = np.minimum(self._outward_floors(), max_radius)
        edges_by_round = []
        roots = np.arange(len(ids))
        while not edges_by_round or len(edges_by_round[-1]["label"]):
            self.own["label"] = ids[roots]
            edges_by_round.append(self.inner_links(weight_limits))
            roots = union_components(
                roots,
                *(
                    np.searchsorted(ids, edges_by_round[-1][endpoint])
                    for endpoint in ("id_a", "id_b")
                ),
            )
        edges = {
            name: np.concatenate([round_edges[name] for round_edges in edges_by_round])
            for name in ("join_radius", "id_a", "id_b")
        }
        unique_indices = np.unique(
            np.column_stack([edges["id_a"], edges["id_b"]]), axis=0, return_index=True
        )[1]
        padded = {
            name: np.pad(values[unique_indices], (0, len(ids) - len(unique_indices)))
            for name, values in edges.items()
        }
        return self.own | {"point": to_list_array(self.own["point"])} | padded


def _apply_per_cell(
    layout: Layout, points: DataFrame, cell_fn: Callable[[_Cell], dict], schema: str
) -> DataFrame:
    """Group the points by cell, apply `cell_fn` to each cell, and checkpoint the result."""

    def process_cell(cell_points: pa.Table) -> pa.Table:
        (batch,) = (
            cell_points.sort_by("id")
            .select(_POINT_COLUMNS)
            .combine_chunks()
            .to_batches()
        )
        return pa.table(cell_fn(_Cell(*to_block(batch).values())))

    rows = layout.routed(points.withColumn("radius", F.lit(0.0)), None).filter(
        "NOT is_probe"
    )
    return checkpoint_to_parquet(
        rows.repartition(2 * layout.tasks, "cell")
        .groupBy("cell")
        .applyInArrow(process_cell, schema)
    )


def _find_min_outgoing_edges(
    layout: Layout, points: DataFrame, max_radius: float
) -> DataFrame:
    """Return a checkpoint of each component's minimum outgoing edge within `max_radius`, if any, with its `target`."""
    intra_cell_edges = _apply_per_cell(
        layout,
        points,
        lambda cell: cell.inner_links(np.full(len(cell.index.ids), max_radius)),
        _CANDIDATE_EDGE_SCHEMA,
    )
    bounds = intra_cell_edges.groupBy("label").agg(F.min("join_radius").alias("radius"))
    points_with_radius = lookup_join(
        points, bounds, ["label"], defaults={"radius": max_radius}
    )
    rows = layout.routed(points_with_radius, 1.0, layout.spans(points))
    rows = layout.partitioned(
        rows.filter("NOT is_probe OR (NOT at_home AND core <= radius)")
    )
    cross_cell_edges = probe_cells(
        rows,
        _Cell,
        lambda cell, probes: [cell.lightest(probes)],
        _CANDIDATE_EDGE_SCHEMA,
        held=_POINT_COLUMNS,
    )
    min_edge_expr = F.min(F.struct("join_radius", "id_a", "id_b", "target")).alias(
        "link"
    )
    min_edges = checkpoint_to_parquet(
        intra_cell_edges.union(cross_cell_edges)
        .groupBy("label")
        .agg(min_edge_expr)
        .select("label", "link.*")
    )
    delete_checkpoints(intra_cell_edges)
    return min_edges


def _build_spanning_forest(
    core_points: DataFrame, max_radius: float, cell_size: int | None
) -> DataFrame:
    """Return forest edges (`id_a`, `id_b`, `join_radius`) for distinct points whose `core` is within `max_radius`."""
    if not (point_count := core_points.count()):
        return core_points.selectExpr("id AS id_a", "id AS id_b", "core AS join_radius")
    layout = Layout(core_points.select("id", "point"), point_count, cell_size)
    singletons = core_points.withColumn("label", F.col("id")).select(*_POINT_COLUMNS)
    locally_merged = _apply_per_cell(
        layout,
        singletons,
        lambda cell: cell.settled(max_radius),
        _RESOLVED_POINT_SCHEMA,
    )
    points = locally_merged.select(*_POINT_COLUMNS)
    edge_dfs = [locally_merged.filter("id_a < id_b").select(*_EDGE_COLUMNS)]
    while not (
        min_edges := _find_min_outgoing_edges(layout, points, max_radius)
    ).isEmpty():
        edge_dfs.append(min_edges.select(*_EDGE_COLUMNS))
        roots = component_roots(
            min_edges.selectExpr("label AS src", "target AS dst")
        ).toDF("label", "root")
        # A component with no outgoing edge is a complete tree, so the inner join drops its points from the search.
        merged = lookup_join(points, roots, ["label"], "inner").withColumn(
            "label", F.col("root")
        )
        previous_points = points
        points = checkpoint_to_parquet(merged.select(*_POINT_COLUMNS))
        delete_checkpoints(previous_points)
        if points.selectExpr("min(label) = max(label)").first()[0]:
            break
    delete_checkpoints(points)
    return union_all(edge_dfs).distinct()


@dataclass(frozen=True)
class DensityHierarchy:
    """The clusters of core points at every radius up to `max_radius`.

    `cores` holds every point's `id` and `core` distance, which is null if the table has too few points. `links` holds
    the forest edges: `id_a` < `id_b` and the `join_radius` at which the two points merge into one cluster.
    """

    cores: DataFrame
    links: DataFrame
    max_radius: float

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        min_points: int,
        max_radius: float,
        cell_size: int | None = None,
    ) -> "DensityHierarchy":
        """Build the hierarchy from rows of `id` and `point`.

        A point's core distance is the smallest radius containing `min_points` points, including itself. Points with
        identical coordinates are deduplicated for the search, and each duplicate is then connected to the first.
        """
        max_radius = float(max_radius)
        with eager_shuffle_cleanup(points.sparkSession):
            distinct_points = checkpoint_to_parquet(
                neighbour_distances(points, {"core": min_points - 1}, cell_size)
            )
        forest = _build_spanning_forest(
            distinct_points.filter(F.col("core") <= max_radius), max_radius, cell_size
        )
        representatives = distinct_points.filter("copies > 1").withColumnRenamed(
            "id", "first_id"
        )
        duplicates = lookup_join(
            points.select("id", "point"), representatives, ["point"], "inner"
        ).filter("id != first_id")
        edges_to_duplicates = duplicates.filter(F.col("core") <= max_radius).select(
            "first_id", "id", "core"
        )
        core_distances = distinct_points.select("id", "core").union(
            duplicates.select("id", "core")
        )
        return cls(
            checkpoint_to_parquet(core_distances),
            checkpoint_to_parquet(forest.union(edges_to_duplicates)),
            max_radius,
        )

    def cut(self, radii: Sequence[float]) -> DataFrame:
        """Cut the hierarchy at each radius and return `radius`, `id` and `cluster_no` for the core points.

        Cluster numbers match `density_clusters`, but no neighbour search is needed.
        """
        if max(radii) > self.max_radius:
            raise ValueError(
                f"The hierarchy reaches only to a radius of {self.max_radius}."
            )

        def cut_at_radius(radius: float) -> DataFrame:
            edges = self.links.filter(F.col("join_radius") <= radius).selectExpr(
                "id_a AS src", "id_b AS dst"
            )
            clusters = cluster_numbers(
                self.cores.filter(F.col("core") <= radius), edges
            )
            return clusters.select(F.lit(radius).alias("radius"), "id", "cluster_no")

        return union_all(
            run_concurrently(self.links.sparkSession, cut_at_radius, map(float, radii))
        )

    def save(self, path: str) -> None:
        self.cores.write.parquet(f"{path}/cores")
        self.links.write.parquet(f"{path}/links")
        save_document(
            self.links.sparkSession, {"max_radius": self.max_radius}, f"{path}/reach"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DensityHierarchy":
        core_distances, edges = (
            spark.read.parquet(f"{path}/{name}") for name in ("cores", "links")
        )
        return cls(
            core_distances, edges, load_document(spark, f"{path}/reach")["max_radius"]
        )
