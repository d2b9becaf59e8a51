"""Near-duplicate detection for embeddings: filter candidates on quantized codes, then verify on full vectors.

1. Each distinct vector gets a code from `sign_codes` and a bucket in each of several random-hyperplane LSH bands.
   Larger groups use more planes per band to keep bucket sizes stable, and more bands to maintain recall.
2. A bucket's codes are compared in a tile. A vector is a candidate if a confidence bound allows a match in that tile.
3. Only candidates are joined to their full vectors and verified by exact cosine similarity. A tile emits one count and
   one edge per vector instead of all pairs, and a pair is counted only in the first band where it collides.

Dense clusters of near-duplicates (the `crowd` column) skip pairwise comparison. Two vectors within half the threshold
angle of the same centroid match by the triangle inequality, so their links are counted from the cluster size. A bucket
too large for one tile is split into slices, and two slices are compared unless they belong to the same dense cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievelab.llm.arrays import from_binary, rows_to_binary
from sievelab.llm.sign_codes import SignQuantizer, Codes
from sievelab.llm.tasks import (
    FINITE_VECTOR_EXPR,
    limit_arrow_batch_size,
    cache_per_worker,
)
from sievelab.operators.blocks import to_list_array, to_matrix
from sievelab.operators.graphs import component_roots, union_components
from sievelab.operators.joins import lookup_join
from sievelab.operators.sampling import sample_vectors
from sievelab.runtime import (
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

_NO_CLUSTER = -1
_MIN_CLUSTER_SAMPLES = 4
_DENSITY_THRESHOLD = 1 / 64
_BUCKET_KEYS = ["group", "band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "first", "second"]
_ENCODED_SCHEMA = (
    "id long, group long, vector binary, code binary, buckets array<long>, crowd int"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Two vectors are linked if their cosine similarity is at least `threshold`.

    `risk` bounds the false negative probability for a pair at the threshold. `bucket_size` is the target bucket size
    for uniformly distributed vectors, and buckets larger than `slice_size` are split into slices. Dense cluster
    centroids are estimated from a sample of `crowd_sample` vectors; they reduce work without lowering recall.
    """

    threshold: float = 0.93
    risk: float = 1e-4
    bucket_size: int = 512
    slice_size: int = 1024
    crowd_sample: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.risk < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the risk between 0 and 1."
            )

    def banding(self, group_size: int) -> tuple[int, int]:
        """Return (bands, planes per band) for a group. LSH uses 90% of the `risk` budget, and the codes the rest."""
        n_planes = max(math.ceil(math.log2(group_size / self.bucket_size)), 0)
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(0.9 * self.risk) / math.log(miss_prob))
            if miss_prob
            else 1
        ), n_planes


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _decode_matrix(cells: pa.ChunkedArray, dtype) -> np.ndarray:
    return from_binary(cells, dtype)[0].reshape(len(cells), -1)


def find_dense_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit-length centroids of the sample's near-duplicate clusters, largest cluster first."""
    unit_vectors = _units(_rescale_vectors(sample))
    centroids = []
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    degrees = adjacency.sum(axis=1)
    while degrees.max() >= _MIN_CLUSTER_SAMPLES:
        members = np.flatnonzero(adjacency[degrees.argmax()] & (degrees > 0))
        centroids.append(unit_vectors[members].sum(axis=0))
        degrees -= adjacency[members].sum(axis=0)
        degrees[members] = 0
    return _units(np.reshape(centroids, (-1, sample.shape[1])))


def _assign_dense_clusters(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first centroid within half the threshold angle of each vector, or `_NO_CLUSTER`."""
    if not len(centres) or centres.shape[1] != unit_vectors.shape[1]:
        return np.full(len(unit_vectors), _NO_CLUSTER)
    in_cluster = unit_vectors @ centres.T > math.sqrt((1 + threshold) / 2) + 1e-9
    return np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), _NO_CLUSTER)


def _encode_vectors(
    rows: DataFrame, centres: np.ndarray, search: SearchConfig
) -> DataFrame:
    """Add a `node` id, quantized code, LSH buckets and dense cluster id to each row, and checkpoint the result."""
    get_quantizers = cache_per_worker(rows.sparkSession, dict, ())

    def encode_batch(
        batch: pa.RecordBatch, dim: int, n_bands: int, n_planes: int
    ) -> pa.RecordBatch:
        if dim not in get_quantizers():
            get_quantizers()[dim] = SignQuantizer(dim, search.seed)
        vectors = _rescale_vectors(to_matrix(batch["vector"]))
        unit_vectors = _units(vectors)
        normals = np.random.default_rng([search.seed, dim, 1]).standard_normal(
            (dim, n_bands * n_planes)
        )
        sign_bits = (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), n_bands, n_planes
        )
        columns = {
            "vector": rows_to_binary(vectors),
            "code": rows_to_binary(get_quantizers()[dim].encode(unit_vectors)),
            "buckets": to_list_array(sign_bits @ (1 << np.arange(n_planes))),
            "crowd": _assign_dense_clusters(
                unit_vectors, centres, search.threshold
            ).astype(np.int32),
        }
        return pa.record_batch({"id": batch["id"], "group": batch["group"]} | columns)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, inverse = np.unique(batch["members"].to_numpy(), return_inverse=True)
            row_params = np.column_stack(
                [
                    batch["length"].to_numpy(),
                    np.array(list(map(search.banding, sizes)))[inverse],
                ]
            )
            for params in np.unique(row_params, axis=0):
                yield encode_batch(
                    batch.filter((row_params == params).all(axis=1)), *params.tolist()
                )

    encoded_df = rows.select("id", "group", "members", "length", "vector").mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    encoded_df = encoded_df.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "digest": F.unhex(F.sha2("vector", 256)),
        }
    )
    return checkpoint_to_parquet(encoded_df, compression="zstd")


def replicate_to_tiles(distinct_df: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each vector's code to all of its tiles. A tile compares slices `first` and `second` of a bucket."""
    df = distinct_df.select(
        "group",
        F.posexplode("buckets").alias("band", "bucket"),
        "crowd",
        "node",
        "code",
    )
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    slices_df = (
        df.groupBy(*_BUCKET_KEYS, "crowd")
        .count()
        .withColumn("slices", F.ceil(F.col("count") / slice_size))
        .withColumn(
            "origin",
            F.sum("slices").over(bucket_window.orderBy("crowd")) - F.col("slices"),
        )
        .withColumns(
            {
                "all_slices": F.sum("slices").over(bucket_window),
                "count": F.sum("count").over(bucket_window),
            }
        )
        .filter(F.col("count") > slice_size)
        .withColumn("skipped", F.expr(f"if(crowd = {_NO_CLUSTER}, 0, slices)"))
    )
    unsliced_defaults = {"slices": 1, "origin": 0, "all_slices": 1, "skipped": 0}
    df = lookup_join(
        df,
        checkpoint_to_parquet(slices_df),
        [*_BUCKET_KEYS, "crowd"],
        defaults=unsliced_defaults,
    ).filter("skipped < all_slices")
    df = df.withColumn("own", F.expr("origin + pmod(xxhash64(node), slices)"))
    df = df.withColumn(
        "other", F.expr("explode(sequence(0, all_slices - skipped - 1))")
    )
    df = df.withColumn("other", F.expr("if(other < origin, other, other + skipped)"))
    slice_exprs = "least(own, other) AS first", "greatest(own, other) AS second", "own"
    return df.selectExpr(*_BUCKET_KEYS, *slice_exprs, "crowd", "node", "code")


def _find_candidate_pairs(
    tile: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two slices and a mask of the unique pairs that the codes cannot rule out."""
    left, right = (
        np.flatnonzero(tile["own"].to_numpy() == tile[side][0].as_py())
        for side in ("first", "second")
    )
    if not len(left) or not len(right):
        return left, right, np.zeros((len(left), len(right)), dtype=bool)
    codes = _decode_matrix(tile["code"], np.uint8)
    cluster_ids = tile["crowd"].to_numpy()
    left_codes = Codes(codes[left])
    right_codes = Codes(codes[right])
    bound_args = (search.threshold, search.risk / 20)
    mask = left_codes.may_reach(right_codes, *bound_args)
    mask = (
        np.triu(mask & mask.T, 1)
        if left[0] == right[0]
        else mask & right_codes.may_reach(left_codes, *bound_args).T
    )
    return (
        left,
        right,
        mask
        & (
            (cluster_ids[left, None] != cluster_ids[right])
            | (cluster_ids[right] == _NO_CLUSTER)
        ),
    )


def suspects(seats: DataFrame, search: SearchConfig) -> DataFrame:
    """Filter the tile assignments in `seats` to vectors that have at least one candidate pair in their tile."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile, search)
        return tile.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    return seats.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, seats.schema)


def _find_tile_edges(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Return each linked `node` in a tile, its number of matching rows (`links`) and its local component `root`."""
    left, right, candidate_mask = _find_candidate_pairs(tile, search)
    for earlier_buckets in to_matrix(tile["buckets"].combine_chunks()).T[
        : tile["band"][0].as_py()
    ]:
        candidate_mask &= earlier_buckets[left, None] != earlier_buckets[right]
    vectors, (row_idx, col_idx) = _decode_matrix(tile["vector"], float), np.nonzero(
        candidate_mask
    )
    src = left[row_idx]
    dst = right[col_idx]
    norms = np.linalg.norm(vectors, axis=1)
    if len(row_idx) > _DENSITY_THRESHOLD * candidate_mask.size:
        dot_products = (vectors[left] @ vectors[right].T)[candidate_mask]
    else:
        dot_products = np.einsum("ij,ij->i", vectors[src], vectors[dst])
    is_match = dot_products / (norms[src] * norms[dst]) >= search.threshold
    src = src[is_match]
    dst = dst[is_match]
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = union_components(np.arange(len(tile)), src, dst)
    edges = pa.table(
        {
            "node": tile["node"],
            "links": link_counts.astype(np.int64),
            "root": tile["node"].take(roots),
        }
    )
    return edges.filter(link_counts > 0)


def _find_edges(
    encoded_df: DataFrame, distinct_df: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return checkpointed `node`, `links` and `root` rows, one per tile or dense cluster in which a node has links."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, search)

    vectors_df = distinct_df.select("node", "copies").join(
        encoded_df.select("node", "vector", "buckets"), "node"
    )
    candidates_df = lookup_join(
        suspects(replicate_to_tiles(distinct_df, search.slice_size), search),
        vectors_df,
        ["node"],
        "inner",
    )
    tile_edges_df = candidates_df.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node long, links long, root long"
    )

    clustered_df = distinct_df.filter(F.col("crowd") != _NO_CLUSTER).select(
        "group", "crowd", "node", "copies"
    )
    clusters_df = clustered_df.groupBy("group", "crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    cluster_edges_df = lookup_join(
        clustered_df, clusters_df, ["group", "crowd"], "inner"
    ).selectExpr("node", "size - copies", "root")
    return checkpoint_to_parquet(tile_edges_df.union(cluster_edges_df))


def find_embedding_components(
    df: DataFrame,
    key: str,
    vector: str,
    within: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each row's `id`, its link count `n_links`, and `component_id`, the minimum id in its connected component.

    Two rows are linked if their double-precision cosine similarity is at least the threshold, their vectors have the
    same dimension, and they have the same value in the `within` column. Pairs below the threshold are never linked.

    A row has no links if its `within` value is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite element. Duplicate rows are kept and linked like any other exact match. Rows with a null id are linked
    too, but never supply a `component_id`. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    input_df = df.select(
        F.col(key).cast("long"), F.col(vector).cast("array<double>"), within or F.lit(0)
    )
    is_valid = (
        f"scope IS NOT NULL AND {FINITE_VECTOR_EXPR} AND exists(vector, x -> x != 0)"
    )
    input_df = input_df.toDF("id", "vector", "scope").withColumn(
        "length", F.expr(f"if({is_valid}, size(vector), 0)")
    )

    with eager_shuffle_cleanup(spark):
        groups_df = (
            input_df.groupBy("scope", "length")
            .agg(F.count("*").alias("members"))
            .filter("length > 0 AND members > 1")
        )
        groups_df = checkpoint_to_parquet(
            groups_df.withColumn("group", F.monotonically_increasing_id())
        )
        singletons_df = lookup_join(
            input_df.drop("vector"), groups_df, ["scope", "length"], "left_anti"
        )
        singletons_df = singletons_df.selectExpr(
            "id", "0L AS n_links", "id AS component_id"
        )
        most_common_dim = (
            groups_df.groupBy("length")
            .agg(F.sum("members").alias("n"))
            .orderBy(F.desc("n"), "length")
            .first()
        )
        if not most_common_dim:
            return singletons_df
        sample = sample_vectors(
            input_df.filter(F.col("length") == most_common_dim.length),
            "vector",
            search.crowd_sample,
        )
        grouped_df = lookup_join(input_df, groups_df, ["scope", "length"], "inner")
        encoded_df = _encode_vectors(
            grouped_df, find_dense_cluster_centroids(sample, search.threshold), search
        )

        representative = F.min(F.struct("node", "code", "buckets", "crowd")).alias(
            "first"
        )
        distinct_df = encoded_df.groupBy("group", "digest").agg(
            representative, F.count("*").alias("copies"), F.min("id").alias("id")
        )
        distinct_df = checkpoint_to_parquet(
            distinct_df.select("group", "digest", "first.*", "copies", "id")
        )
        edges_df = _find_edges(encoded_df, distinct_df, search)

    roots_df = component_roots(edges_df.selectExpr("node AS src", "root AS dst")).toDF(
        "node", "root"
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.join(link_counts_df, "node", "left").join(
        roots_df, "node", "left"
    )
    node_exprs = (
        "copies - 1 + zeroifnull(links) AS n_links",
        "coalesce(root, node) AS root",
    )
    nodes_df = checkpoint_to_parquet(
        nodes_df.selectExpr("group", "digest", "id", *node_exprs)
    )
    delete_checkpoints(distinct_df, edges_df)
    labeled_df = lookup_join(
        nodes_df.drop("id"),
        nodes_df.groupBy("root").agg(F.min("id").alias("component_id")),
        ["root"],
    )
    members_df = lookup_join(
        encoded_df.select("id", "group", "digest"), labeled_df, ["group", "digest"]
    )
    return members_df.select(singletons_df.columns).union(singletons_df)
