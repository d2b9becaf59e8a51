"""Balanced graph partitioning with a small edge cut, regardless of how vertex ids are assigned.

At each level, every cluster merges with its most strongly connected neighbour, until each component is one cluster.
The leaf order of this hierarchy places related vertices together, and equal ranges of that order form balanced
partitions (Aydin et al. 2016). Each level at least halves the number of clusters, so few levels are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.graphs import both_ways, component_roots
from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import with_running_values
from sievelab.runtime import (
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        links.groupBy("src", "dst").agg(F.sum("links").alias("links"))
    )


def _find_parent_clusters(links: DataFrame) -> DataFrame:
    """Return the `parent` of each cluster `id` that has a neighbour, using inter- and intra-cluster link counts.

    Counts are normalised by the destination's volume, so small clusters merge first and hubs do not absorb everything.
    """
    volumes = links.groupBy(F.col("src").alias("dst")).agg(
        F.sum("links").alias("volume")
    )
    candidates = lookup_join(links.filter("src != dst"), volumes, ["dst"], "inner")
    affinity_expr = (
        "struct(links / volume, xxhash64(least(src, dst), greatest(src, dst)))"
    )
    best_neighbours = candidates.groupBy("src").agg(
        F.expr(f"max_by(dst, {affinity_expr}) AS dst")
    )
    return checkpoint_to_parquet(component_roots(best_neighbours).toDF("id", "parent"))


def locality_order(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a checkpointed table of each vertex `id` and its zero-based `position` in a locality-preserving order.

    `share` is the fraction of edges whose source is an earlier vertex. The order ignores edge directions and weights.
    """
    with eager_shuffle_cleanup(edges.sparkSession):
        links, levels = (
            _sum_link_counts(
                both_ways(edges.select("src", "dst")).withColumn("links", F.lit(1))
            ),
            [],
        )
        while not links.filter("src != dst").isEmpty():
            levels.append(_find_parent_clusters(links))
            merged = links
            for endpoint in ("src", "dst"):
                merged = lookup_join(
                    merged, levels[-1].toDF(endpoint, "parent"), [endpoint], "inner"
                )
                merged = merged.withColumn(endpoint, F.col("parent")).drop("parent")
            previous_links, links = links, _sum_link_counts(merged)
            delete_checkpoints(previous_links)

    lineages = vertices.limit(0).selectExpr("id", "array(id) AS lineage")
    for parents in reversed(levels):
        children = lookup_join(parents, lineages.toDF("parent", "lineage"), ["parent"])
        lineages = children.selectExpr(
            "id", "array_append(coalesce(lineage, array(parent)), id) AS lineage"
        )
    out_degrees = edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("degree")
    )
    vertex_attrs = (
        vertices.select("id")
        .join(lineages, "id", "left")
        .join(out_degrees, "id", "left")
    )
    vertex_attrs = checkpoint_to_parquet(
        vertex_attrs.selectExpr(
            "id",
            "coalesce(lineage, array(id)) AS lineage",
            "zeroifnull(degree) AS degree",
        )
    )
    running_totals = with_running_values(
        vertex_attrs, ["lineage"], sums={"position": F.lit(1), "passed": "degree"}
    )
    share_expr = "zeroifnull(try_divide(passed - degree, passed_total)) AS share"
    order = checkpoint_to_parquet(
        running_totals.selectExpr("id", "position - 1 AS position", share_expr)
    )
    delete_checkpoints(links, vertex_attrs, *levels)
    return order


def assign_balanced_partitions(order: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each `id` in a `locality_order` a zero-based `part`, balancing out-edges to within one vertex's degree."""
    return order.selectExpr(
        "id",
        f"int(least(floor(share * {num_partitions}), {num_partitions - 1})) AS part",
    )


def flag_cut_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each edge's source partition as `part`, and a `crosses` flag for edges that span two partitions."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, assignments.toDF(endpoint, f"{endpoint}_part"), [endpoint], "inner"
        )
    return edges.selectExpr(
        "* EXCEPT (src_part, dst_part)",
        "src_part AS part",
        "src_part != dst_part AS crosses",
    )
