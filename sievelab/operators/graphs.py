"""Graph operators on edge tables with columns `src`, `dst` and, where needed, `weight`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievelab.operators.blocks import rebatch
from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import top_k
from sievelab.runtime import checkpoint

EDGES_PER_BLOCK = 2**21


def build_adjacency_list(edges: DataFrame, directed: bool = True) -> DataFrame:
    """Return the `neighbours` (ascending) and corresponding `weights` of each `id` with outgoing edges."""
    sorted_edges = F.sort_array(F.collect_list(F.struct("dst", "weight")))
    adjacency = (
        (edges if directed else both_ways(edges))
        .groupBy(F.col("src").alias("id"))
        .agg(sorted_edges.alias("links"))
    )
    return adjacency.select(
        "id",
        F.col("links.dst").alias("neighbours"),
        F.col("links.weight").alias("weights"),
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    endpoints = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return edges.select(
        endpoints, *[name for name in edges.columns if name not in ("src", "dst")]
    )


def degree_ranking(edges: DataFrame, k: int) -> DataFrame:
    """Return the top `k` vertices by in-degree as `place`, `id` and `in_degree`."""
    degrees = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree")
    )
    return top_k(degrees, [F.desc("in_degree"), "id"], k)


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both appear in the `id` column of `vertices`."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, vertices.select(F.col("id").alias(endpoint)), [endpoint], "left_semi"
        )
    return edges


def merge_vertices(
    vertices: DataFrame, edges: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Merge vertices with the same `key` into one vertex, identified by their smallest id.

    Return the merged vertices (`id`, `key`, `members`) and the remapped edges, without duplicates or self-loops.
    """
    merged = vertices.groupBy(key).agg(
        F.min("id").alias("id"), F.count("*").alias("members")
    )
    id_mapping = lookup_join(
        vertices, merged.select(key, F.col("id").alias("merged_id")), [key], "inner"
    )
    edges = edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            id_mapping.select(F.col("id").alias(endpoint), "merged_id"),
            [endpoint],
            "inner",
        )
        edges = edges.withColumn(endpoint, F.col("merged_id")).drop("merged_id")
    return merged, edges.filter("src != dst").distinct()


def partition_edges(
    edges: DataFrame, block_size: int, vertex_order: DataFrame | None = None
) -> DataFrame:
    """Sort weighted edges by `src`, assign each to a `block` of at most `block_size` edges, and checkpoint them.

    If `vertex_order` gives a `position` for every `id`, source vertices are sorted by that instead.
    """
    edges = edges.selectExpr("src", "dst", "double(weight)")
    sort_keys = ["src", "dst"]
    if vertex_order is not None:
        edges = lookup_join(
            edges, vertex_order.selectExpr("id AS src", "position"), ["src"]
        )
        sort_keys = ["position", *sort_keys]
    sorted_edges = edges.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return checkpoint(
        sorted_edges.withColumn(
            "block", F.expr(f"monotonically_increasing_id() div {block_size}")
        ).drop("position")
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run in-memory union-find on the edges (`left`, `right`); return each vertex's root, its component's minimum."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _find_block_roots(block: pa.RecordBatch) -> pa.RecordBatch:
    """Map each vertex to the `root` of its component within the block, which is the member with the smallest hash."""
    endpoints = pa.concat_arrays([block["src"], block["dst"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate([block["src_hash"], block["dst_hash"]])
    sort_keys = [("hash", "ascending"), ("id", "ascending")]
    order = pc.sort_indices(
        pa.table({"hash": hashes, "id": endpoints.dictionary}), sort_keys
    ).to_numpy()
    roots = union_components(
        np.arange(len(order)), *np.split(np.argsort(order)[codes], 2)
    )
    ids = endpoints.dictionary.take(order)
    return pa.record_batch({"id": ids, "root": ids.take(roots)})


def component_roots(edges: DataFrame, block_size: int = EDGES_PER_BLOCK) -> DataFrame:
    """Map each `id` that appears in an edge to a `root` that identifies its connected component.

    Each block of edges is contracted to the roots of its local components. Roots that share a vertex are connected,
    and the resulting, much smaller graph is contracted in turn. Choosing roots by hash keeps the number of levels
    logarithmic regardless of path length (compare Lulli et al. 2015). The edges of a high-degree vertex may span
    many blocks.
    """

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_block_roots, rebatch(batches, block_size))

    id_type = edges.schema["src"].dataType.simpleString()
    levels = []
    while not levels or not edges.isEmpty():
        local_roots = checkpoint(
            both_ways(edges.select("src", "dst"))
            .repartitionByRange("src", "dst")
            .sortWithinPartitions("src")
            .withColumns({"src_hash": F.xxhash64("src"), "dst_hash": F.xxhash64("dst")})
            .mapInArrow(contract_blocks, f"id {id_type}, root {id_type}")
            # A vertex has at most one row per block, so this window is small even for high-degree vertices.
            .withColumn(
                "parent",
                F.min(F.struct(F.xxhash64("root"), "root")).over(
                    Window.partitionBy("id")
                )["root"],
            )
        )
        levels.append(local_roots.select("id", "parent").distinct())
        edges = (
            local_roots.filter("root != parent")
            .selectExpr("root AS src", "parent AS dst")
            .distinct()
        )
    roots = levels.pop().toDF("id", "root")
    for parents in reversed(levels):
        roots = lookup_join(parents, roots.toDF("parent", "root"), ["parent"])
        roots = roots.select("id", F.coalesce("root", "parent").alias("root"))
    return roots


def connected_components(
    vertices: DataFrame, edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each vertex's `component_id` (the smallest member id) and `component_size`, ignoring edge direction."""
    self_loops = vertices.selectExpr("id AS src", "id AS dst")
    roots = component_roots(edges.select("src", "dst").union(self_loops), block_size)
    components = roots.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, ["root"], "inner").drop("root")
