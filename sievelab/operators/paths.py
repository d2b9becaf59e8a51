"""Shortest and longest paths over an edge table with columns `src`, `dst` (bigint) and `weight`.

Advancing one edge per shuffle would take as many shuffles as the longest path has edges. Instead, edges are partitioned
into bounded blocks of neighbouring ids, and each task traverses as far as possible within its block (the block-centric
model of Yan et al. 2014). A shuffle is needed only where a path crosses a block boundary. If ids do not reflect graph
locality, pass an `order` from `partitioning.locality_order`; it can be reused across searches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.blocks import rebatch
from sievelab.operators.graphs import EDGES_PER_BLOCK, partition_edges
from sievelab.operators.joins import lookup_join, union_all
from sievelab.runtime import (
    checkpoint,
    pinned,
    delete_checkpoints,
    checkpoint_to_parquet,
)

_BLOCK_COSTS_SCHEMA = "block bigint, id bigint, cost double, fresh boolean"
_MAX_RETAINED_STEPS = 32


class _Subgraph:
    """A block's edges with its vertices renumbered from 0."""

    def __init__(self, edges: pa.Table | pa.RecordBatch):
        self.ids, local_ids = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        self.src, self.dst = np.split(local_ids, 2)
        self._by_src = np.argsort(self.src, kind="stable")
        self._first = np.searchsorted(
            self.src[self._by_src], np.arange(len(self.ids) + 1)
        )

    def leaving(self, vertices: np.ndarray) -> np.ndarray:
        """Return the row indices of all outgoing edges of the given vertices."""
        degrees = self._first[vertices + 1] - self._first[vertices]
        return self._by_src[
            np.arange(degrees.sum())
            + np.repeat(self._first[vertices + 1] - degrees.cumsum(), degrees)
        ]


def _relax_block(key: tuple, edges: pa.Table, known: pa.Table) -> pa.Table:
    """Relax a block's edges from its `fresh` vertices and return its minimum costs, marking improved ones `fresh`."""
    graph = _Subgraph(edges)
    weight = edges["weight"].to_numpy()
    vertex = np.searchsorted(graph.ids, known["id"].to_numpy())
    candidate_cost = known["cost"].to_numpy()
    unchanged = ~known["fresh"].to_numpy()
    initial_cost = np.full(len(graph.ids), np.inf)
    initial_cost[vertex[unchanged]] = candidate_cost[unchanged]
    improved = candidate_cost < initial_cost[vertex]
    # A vertex can have two `fresh` rows: one from this block's last iteration and one from another block's update.
    frontier = np.unique(vertex[improved])
    np.minimum.at(initial_cost, vertex[improved], candidate_cost[improved])
    cost = initial_cost.copy()
    while len(frontier):
        edge_idx = graph.leaving(frontier)
        target = graph.dst[edge_idx]
        candidate_cost = cost[graph.src[edge_idx]] + weight[edge_idx]
        improved = candidate_cost < cost[target]
        np.minimum.at(cost, target[improved], candidate_cost[improved])
        frontier = np.unique(target[improved])
    result = pa.table(
        {
            "block": pa.repeat(key[0], len(cost)),
            "id": graph.ids,
            "cost": cost,
            "fresh": cost < initial_cost,
        }
    )
    return result.filter(np.isfinite(cost))


def _cheapest(offers: DataFrame, tiebreak: str) -> DataFrame:
    """Return the row with the minimum `cost` for each `id`, breaking ties by the smallest `tiebreak`."""
    return (
        offers.groupBy("id")
        .agg(F.min(F.struct("cost", tiebreak)).alias("best"))
        .select("id", "best.*")
    )


def shortest_costs(
    edges: DataFrame,
    sources: DataFrame,
    block_size: int = EDGES_PER_BLOCK,
    order: DataFrame | None = None,
) -> DataFrame:
    """Return each reachable `id` with its minimum path `cost` from any `id` in `sources`. Weights must be non-negative.

    Edges are partitioned once. Each block keeps its own cost state, and each iteration sends it only the costs that
    another block has just improved. Blocks with no updates are neither read nor written.
    """
    source_costs = (
        sources.select("id").distinct().selectExpr("bigint(id)", "0D AS cost")
    )
    # `finder` is the block that just improved a cost; every other block with edges out of that vertex becomes active.
    frontier = source_costs.withColumn("finder", F.lit(-1))
    partitioned_edges = partition_edges(edges, block_size, order)
    vertex_blocks = checkpoint_to_parquet(
        partitioned_edges.select(F.col("src").alias("id"), "block").distinct()
    )
    # Each checkpointed step and the blocks whose latest costs it holds. Blocks have millions of edges, so are few.
    steps: list[tuple[DataFrame, set[int]]] = []

    def filter_blocks(df: DataFrame, block_ids: set[int]) -> DataFrame:
        return df.filter(f"block IN ({', '.join(map(str, block_ids))})")

    with pinned(partitioned_edges, "block") as blocks, pinned(
        vertex_blocks, "id"
    ) as routing_table:
        while True:
            updates = routing_table.join(frontier, "id").filter("block != finder")
            updates = checkpoint_to_parquet(
                updates.selectExpr("block", "id", "cost", "true AS fresh")
            )
            active = {row.block for row in updates.select("block").distinct().collect()}
            if not active:
                break
            known_costs = union_all(
                [
                    updates,
                    *(
                        filter_blocks(step, block_ids & active)
                        for step, block_ids in steps
                        if block_ids & active
                    ),
                ]
            )
            cogrouped = (
                filter_blocks(blocks, active)
                .groupBy("block")
                .cogroup(known_costs.groupBy("block"))
            )
            latest_costs = checkpoint_to_parquet(
                cogrouped.applyInArrow(_relax_block, _BLOCK_COSTS_SCHEMA)
            )
            delete_checkpoints(
                updates, *(step for step, block_ids in steps if block_ids <= active)
            )
            steps = [
                *(
                    (step, block_ids - active)
                    for step, block_ids in steps
                    if block_ids - active
                ),
                (latest_costs, active),
            ]
            frontier = _cheapest(
                latest_costs.filter("fresh").withColumnRenamed("block", "finder"),
                "finder",
            )
    candidates = union_all(
        [source_costs, *(step.select("id", "cost") for step, _ in steps)]
    )
    costs = checkpoint_to_parquet(
        candidates.groupBy("id").agg(F.min("cost").alias("cost"))
    )
    delete_checkpoints(updates, vertex_blocks, *(step for step, _ in steps))
    return costs


def hop_counts(
    edges: DataFrame,
    sources: DataFrame,
    block_size: int = EDGES_PER_BLOCK,
    order: DataFrame | None = None,
) -> DataFrame:
    """Return each reachable `id` with the minimum number of `hops` along directed edges from any source."""
    costs = shortest_costs(
        edges.withColumn("weight", F.lit(1.0)), sources, block_size, order
    )
    return costs.select("id", F.col("cost").cast("int").alias("hops"))


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    block_size: int = EDGES_PER_BLOCK,
    order: DataFrame | None = None,
) -> DataFrame:
    """Return `shortest_costs` with each vertex's `predecessor` on a shortest path. Weights must be positive.

    Ties resolve to the smallest predecessor id. Sources have a null predecessor.
    """
    costs = shortest_costs(edges, sources, block_size, order)
    reachable_edges = lookup_join(edges, costs.toDF("src", "cost"), ["src"], "inner")
    candidates = reachable_edges.selectExpr(
        "dst AS id", "cost + weight AS cost", "src AS predecessor"
    )
    source_costs = costs.filter("cost = 0").withColumn("predecessor", F.lit(None))
    return _cheapest(candidates.union(source_costs), "predecessor")


def reconstruct_paths(paths: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the path to each `id` in `targets` as rows of `target`, `step_no` (0 at the source) and `id`.

    All paths are backtracked together by pointer doubling, so paths of n steps take log2(n) joins. One table holds both
    the path vertices found so far (non-null `target`) and each vertex's ancestor `stride` steps back (null `target`).
    """
    target_rows = (
        targets.select("id")
        .distinct()
        .selectExpr("id AS target", "id AS origin", "id", "0L AS back")
    )
    pointers = paths.filter("predecessor IS NOT NULL").selectExpr(
        "NULL", "id", "predecessor", "0L"
    )
    state = checkpoint(target_rows.union(pointers))
    stride = 1
    previous_pointer_count = None
    while True:
        pointer_count, max_depth = state.selectExpr(
            "count_if(target IS NULL)", "max(if(target IS NULL, -1, back))"
        ).first()
        if not pointer_count or max_depth < stride - 1:
            break
        if pointer_count == previous_pointer_count:
            raise ValueError("The predecessors form a cycle.")
        ancestors = state.filter("target IS NULL").selectExpr(
            "origin AS id", "id AS ancestor"
        )
        advanced = lookup_join(state, ancestors, ["id"], "inner")
        advanced = advanced.select(
            "target", "origin", "ancestor", F.col("back") + stride
        )
        previous_state = state
        state = checkpoint_to_parquet(
            state.filter("target IS NOT NULL").union(advanced)
        )
        delete_checkpoints(previous_state)
        stride = 2 * stride
        previous_pointer_count = pointer_count
    path_vertices = state.filter("target IS NOT NULL")
    lengths = path_vertices.groupBy("target").agg(F.max("back").alias("length"))
    return lookup_join(path_vertices, lengths, ["target"], "inner").selectExpr(
        "target", "int(length - back) AS step_no", "id"
    )


def _resolve_block_sources(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the edges whose source `level` and `total` are known or can be resolved from this block alone."""
    graph = _Subgraph(block)
    weight = block["weight"].to_numpy()
    level, total, vertex_cost, remaining_in_degree = np.zeros(
        (4, len(graph.ids)), dtype=np.int64
    )
    vertex_cost[graph.dst], remaining_in_degree[graph.dst] = (
        block["own_cost"],
        block["in_degree"],
    )
    total[:] = np.iinfo(np.int64).min

    seed_edges = block.filter(block["level"].is_valid())
    seed_vertices = np.searchsorted(graph.ids, seed_edges["src"].to_numpy())
    level[seed_vertices], total[seed_vertices] = (
        seed_edges["level"],
        seed_edges["total"],
    )
    frontier = np.unique(seed_vertices)
    resolved = np.zeros(len(graph.ids), dtype=bool)
    while len(frontier):
        resolved[frontier] = True
        edge_idx = graph.leaving(frontier)
        source = graph.src[edge_idx]
        target = graph.dst[edge_idx]
        np.maximum.at(level, target, level[source] + 1)
        np.maximum.at(
            total, target, total[source] + weight[edge_idx] + vertex_cost[target]
        )
        np.subtract.at(remaining_in_degree, target, 1)
        frontier = np.unique(target[remaining_in_degree[target] == 0])
    columns = {name: block[name] for name in block.schema.names}
    return pa.record_batch(
        columns | {"level": level[graph.src], "total": total[graph.src]}
    ).filter(resolved[graph.src])


def critical_path(
    vertices: DataFrame, edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Compute the dependency `level`, longest-path `total` and `predecessor` for vertices of `id` and integer `cost`.

    A total is the vertex's own cost plus the largest sum of a predecessor's total and that edge's weight; ties resolve
    to the smallest predecessor id. Sorting by level gives a topological order. All three are null for a vertex on
    or downstream of a cycle. Edges must be distinct and reference only ids in `vertices`.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_resolve_block_sources, rebatch(batches, block_size))

    in_degrees = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree")
    )
    vertices = checkpoint(
        vertices.selectExpr("id", "bigint(cost) AS own_cost").join(
            in_degrees, "id", "left"
        )
    )
    frontier = vertices.filter("in_degree IS NULL")
    frontier = frontier.selectExpr(
        "id", "0L AS level", "own_cost AS total", "bigint(NULL) AS predecessor"
    )
    targets = vertices.withColumnRenamed("id", "dst")
    pending = lookup_join(
        edges.selectExpr("src", "dst", "bigint(weight)"), targets, ["dst"], "inner"
    )
    pending = pending.selectExpr("*", "bigint(NULL) AS level", "bigint(NULL) AS total")
    resolved = [frontier]
    # Each iteration keeps only the edges into unresolved vertices and joins them only to the newly resolved ones.
    while not frontier.isEmpty():
        unresolved = lookup_join(
            pending, frontier.selectExpr("id AS dst"), ["dst"], "left_anti"
        )
        updated = lookup_join(
            unresolved,
            frontier.selectExpr("id AS src", "struct(level, total) AS news"),
            ["src"],
        )
        updated = updated.withColumns(
            {name: F.coalesce(name, f"news.{name}") for name in ("level", "total")}
        ).drop("news")
        previous_pending = pending
        pending = checkpoint_to_parquet(updated)
        delete_checkpoints(previous_pending)
        if pending.isEmpty():
            break
        frontier = checkpoint_to_parquet(
            pending.repartitionByRange("dst", "src")
            .sortWithinPartitions("dst")
            .mapInArrow(resolve_partition, pending.schema)
            .groupBy("dst", "in_degree", "own_cost")
            .agg(
                F.count("*").alias("arrived"),
                F.max("level").alias("level"),
                F.expr("min(struct(-(total + weight) AS lead, src)) AS way"),
            )
            .filter("arrived = in_degree")
            .selectExpr(
                "dst AS id",
                "level + 1 AS level",
                "own_cost - way.lead AS total",
                "way.src AS predecessor",
            )
        )
        if len(resolved) == _MAX_RETAINED_STEPS:
            old_checkpoints = resolved
            resolved = [checkpoint_to_parquet(union_all(resolved))]
            delete_checkpoints(*old_checkpoints)
        resolved.append(frontier)
    delete_checkpoints(pending)
    return vertices.select("id").join(union_all(resolved), "id", "left")
