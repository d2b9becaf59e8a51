"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is therefore represented by its nearest pivots,
sorted by distance, and added to each pivot's posting list with that pivot's rank. A query reads the posting lists of
its own nearest pivots, ranks the candidates by Spearman's footrule, and reranks only the best by exact cosine.

Pivots are grouped into clusters (the `district` column), whose number grows with the table. Posting lists are sharded
by cluster, and a query probes only its nearest clusters. The number of probes is calibrated on a bounded sample of the
queries: few for clustered data, nearly all for uniformly distributed data. Large clusters are split into shards by id
hash, so duplicate vectors cannot skew a task. Each task searches one block of queries against one shard group (the
`rack` column), so a query is shuffled at most once per shard group, and only its top results there are shuffled back.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
    rows_to_binary,
    find_run_bounds,
    to_binary,
)
from sievelab.llm.districts import (
    ShardLayout,
    compute_cluster_centroids,
    find_nearest_pivots,
    smallest_k_indices,
)
from sievelab.operators.blocks import to_matrix
from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import top_k
from sievelab.operators.sampling import sample_vectors
from sievelab.operators.space import top_k_per_row
from sievelab.runtime import (
    broadcast_model,
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
    create_small_table,
    get_target_parallelism,
)

_MAX_CELLS_PER_BATCH = 2**17
_BLOCK_BYTES = 2**25
_FEWEST_PIVOTS, _MOST_PIVOTS = 2**12, 2**16
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": pa.float64(),
        "district": pa.int32(),
    }
)


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _decode_matrix(column: pa.Array | pa.ChunkedArray, dtype=float) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)


class PivotPostingLists:
    """Inverted index for one shard, mapping each pivot to the vectors that list it and its rank in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._depth = permutations.shape
        self._members, self._places = np.divmod(
            permutations.ravel().argsort(kind="stable"), self._depth
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        self._starts = sizes_to_bounds(self._lengths)

    def footrule(self, queries: np.ndarray) -> np.ndarray:
        """Return the footrule distance per query and vector: the sum of rank differences over the vector's pivots.

        A pivot missing from the query is ranked just after the query's last pivot, so only the posting lists of the
        query's own pivots need to be read.
        """
        num_queries, query_depth = queries.shape
        lengths = self._lengths[queries]
        postings = concat_ranges(self._starts[queries].ravel(), lengths.ravel())
        ranks = self._places[postings]
        query_ranks = np.tile(np.arange(query_depth), num_queries).repeat(
            lengths.ravel()
        )
        flat_indices = (np.arange(num_queries) * self._size).repeat(
            lengths.sum(axis=1)
        ) + self._members[postings]
        reductions = np.bincount(
            flat_indices,
            np.abs(query_depth - ranks) - np.abs(query_ranks - ranks),
            num_queries * self._size,
        )
        return np.abs(query_depth - np.arange(self._depth)).sum() - reductions.reshape(
            num_queries, -1
        ).astype(np.int64)


def _compute_permutations(rows: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    """Return a checkpointed table of `id`, `vector` and `permutation`, deduplicated by id.

    Vectors whose dimension differs from that of the pivots are dropped.
    """
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rescale_vectors(to_matrix(batch["vector"]))
            permutations = rows_to_binary(
                find_nearest_pivots(vectors, broadcast_pivots.value, depth)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": rows_to_binary(vectors),
                    "permutation": permutations,
                }
            )

    rows = top_k(
        rows.filter(F.size("vector") == pivots.shape[1]), ["vector"], 1, by=["id"]
    )
    with eager_shuffle_cleanup(rows.sparkSession):
        return checkpoint_to_parquet(
            rows.mapInArrow(
                encode_partition, "id long, vector binary, permutation binary"
            )
        )


def _assign_shards(
    entries: DataFrame, centres: np.ndarray, shard_size: int
) -> tuple[ShardLayout, DataFrame]:
    """Return a layout with up to about `shard_size` entries per shard, and the entries with `district` and `shard`."""
    spark = entries.sparkSession
    shard_counts = np.ones(len(centres), np.int64)

    def apply_layout(layout: ShardLayout) -> DataFrame:
        broadcast_layout = broadcast_model(spark, layout)

        def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            cluster_ids = (
                find_nearest_pivots(
                    _decode_matrix(batch["vector"]), broadcast_layout.value.centres, 1
                )
                .ravel()
                .astype(np.int32)
            )
            shards = broadcast_layout.value.shards_of(
                batch["id"].to_numpy(), cluster_ids
            )
            return batch.append_column("district", pa.array(cluster_ids)).append_column(
                "shard", pa.array(shards)
            )

        schema = f"{entries.schema.toDDL()}, district int, shard long"
        return entries.mapInArrow(lambda batches: map(assign_batch, batches), schema)

    for cluster_id, size in (
        apply_layout(ShardLayout(centres, shard_counts.copy()))
        .groupBy("district")
        .count()
        .collect()
    ):
        shard_counts[cluster_id] = math.ceil(size / shard_size)
    layout = ShardLayout(centres, shard_counts)
    return layout, apply_layout(layout)


def _route_queries(
    queries: DataFrame, layout: ShardLayout, num_probes: int, num_groups: int
) -> DataFrame:
    """Replicate each query to every shard group (`rack`) covering its nearest clusters, with the `shards` to read."""
    broadcast_layout = broadcast_model(queries.sparkSession, layout)
    num_shards = int(layout.shard_counts.sum())
    max_shards_per_query = int(np.sort(layout.shard_counts)[-num_probes:].sum())

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(
                _BLOCK_BYTES * len(batch) // (batch.nbytes * max_shards_per_query), 1
            )
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                rows, shards = broadcast_layout.value.visits(
                    _decode_matrix(chunk["vector"]), num_probes
                )
                group_ids = shards * num_groups // num_shards
                bounds = find_run_bounds(rows, group_ids)
                routed = chunk.take(rows[bounds[:-1]]).append_column(
                    "rack", pa.array(group_ids[bounds[:-1]])
                )
                yield routed.append_column("shards", to_binary(shards, bounds))

    return queries.mapInArrow(
        route_partition, f"{queries.schema.toDDL()}, rack long, shards binary"
    )


def _unpack_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and permutations as arrays, sorted by id."""
    rows = rows.sort_by("id")
    return (
        rows["id"].to_numpy(),
        _decode_matrix(rows["vector"]),
        _decode_matrix(rows["permutation"], np.uint16),
    )


def _search_shard(
    queries: tuple, shard: pa.Table, pivots: int, k: int, candidates: int
) -> Iterator[pa.RecordBatch]:
    (ids, vectors, permutations), (query_ids, query_vectors, query_permutations) = (
        _unpack_rows(shard),
        queries,
    )
    posting_lists = PivotPostingLists(permutations, pivots)
    norms = _l2_norms(vectors)
    chunk_size = max(
        _MAX_CELLS_PER_BATCH
        // max(len(ids), min(candidates, len(ids)) * vectors.shape[1]),
        1,
    )
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_ids), chunk_size)
    ):
        sort_keys = posting_lists.footrule(query_permutations[chunk]) * len(
            ids
        ) + np.arange(len(ids))
        shortlist = np.sort(
            smallest_k_indices(sort_keys, max(candidates, k) + 1), axis=1
        )
        dot_products = np.einsum("qcd,qd->qc", vectors[shortlist], query_vectors[chunk])
        scores = dot_products / (
            norms[shortlist] * _l2_norms(query_vectors[chunk])[:, None]
        )
        scores[ids[shortlist] == query_ids[chunk, None]] = -np.inf
        top_indices = (-scores).argsort(axis=1, kind="stable")[:, :k]
        scores, neighbour_ids = (
            np.take_along_axis(values, top_indices, axis=1)
            for values in (scores, ids[shortlist])
        )
        is_valid = scores > -np.inf
        result_query_ids = query_ids[chunk].repeat(is_valid.sum(axis=1))
        cluster_ids = pa.repeat(shard["district"][0], len(result_query_ids))
        yield pa.record_batch(
            {
                "query_id": result_query_ids,
                "id": neighbour_ids[is_valid],
                "score": scores[is_valid],
                "district": cluster_ids,
            }
        )


def _search_shard_group(
    query_block: pa.Table, shard_group: pa.Table, pivots: int, k: int, candidates: int
) -> pa.Table:
    """Return the top `k` results for each query in a block, across the shards it probes in this shard group."""
    top_results = _RESULT_SCHEMA.empty_table()
    if len(query_block) and len(shard_group):
        (probed_shards, bounds), shards = (
            from_binary(query_block["shards"], np.int64),
            shard_group["shard"].to_numpy(),
        )
        query_rows = bounds_to_row_indices(bounds)
        for shard in np.intersect1d(shards, probed_shards):
            queries = _unpack_rows(query_block.take(query_rows[probed_shards == shard]))
            shard_results = _search_shard(
                queries, shard_group.filter(shards == shard), pivots, k, candidates
            )
            top_results = pa.concat_tables(
                [top_results, pa.Table.from_batches(shard_results, _RESULT_SCHEMA)]
            )
            query_ids, ids, scores, _ = (
                column.to_numpy() for column in top_results.columns
            )
            top_results = top_results.take(top_k_per_row(query_ids, k, -scores, ids))
    return top_results


def _search_tiles(
    routed_queries: DataFrame, indexed: DataFrame, block_size: int, search_fn: Callable
) -> DataFrame:
    """Split each shard group's queries into blocks, and run `search_fn` on each block with a copy of that group."""
    block_counts = checkpoint_to_parquet(
        routed_queries.groupBy("rack").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    routed_queries = lookup_join(
        routed_queries, block_counts, ["rack"], "inner"
    ).selectExpr("*", "pmod(xxhash64(id), blocks) AS block")
    replicas = block_counts.selectExpr(
        "rack", "explode(sequence(0, blocks - 1)) AS block"
    )
    indexed = lookup_join(indexed, replicas, ["rack"], "inner")
    tiles = routed_queries.groupBy("rack", "block").cogroup(
        indexed.groupBy("rack", "block")
    )
    return tiles.applyInArrow(
        search_fn, "query_id long, id long, score double, district int"
    )


@dataclass(frozen=True)
class SearchResults:
    """Each query's `nearest` rows, with the number of clusters probed (`reach`) out of the total (`districts`)."""

    nearest: DataFrame
    reach: int
    districts: int


@dataclass(frozen=True)
class PermutationIndex:
    """Permutation index consisting of the `pivots` and the checkpointed `entries` of all indexed vectors.

    Rows are skipped, both when indexing and querying, if the id is null or the vector is null, is zero, contains a
    null or non-finite component, or differs from the most common indexed dimension. Rows are deduplicated by id,
    choosing the vector deterministically. Other columns are ignored, and an empty index returns no results.
    """

    pivots: np.ndarray
    entries: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str,
        vector: str,
        *,
        pivots: int | None = None,
        depth: int = 32,
    ) -> "PermutationIndex":
        """Index every row by its `depth` nearest pivots, sampling at most `pivots` rows to use as pivots.

        `pivots` defaults to four times the square root of the row count, clamped to between 4,096 and 65,536.
        """
        if pivots is not None and not 0 < pivots <= _MOST_PIVOTS:
            raise ValueError("There must be between 1 and 65,536 pivots.")
        rows = _filter_valid_vectors(vectors, key, vector)
        dimension_counts = rows.groupBy(F.size("vector").alias("length")).count()
        dimension, size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        pivots = pivots or min(max(4 * math.isqrt(size), _FEWEST_PIVOTS), _MOST_PIVOTS)
        pivot_vectors = sample_vectors(
            rows.filter(F.size("vector") == dimension), "vector", pivots
        )
        pivot_vectors = _rescale_vectors(pivot_vectors.reshape(-1, dimension))
        pivot_vectors = np.unique(
            pivot_vectors / _l2_norms(pivot_vectors)[:, None], axis=0
        )
        return cls(
            pivot_vectors, _compute_permutations(rows, pivot_vectors, depth), size
        )

    def search(
        self, queries: DataFrame, key: str, vector: str, k: int, **options
    ) -> DataFrame:
        """Return each query's approximate `k` nearest: `query_id`, 1-based `rank`, `id` and the exact cosine `score`.

        A query never matches its own id, and ties are broken by the smaller id. `options` are passed to `answer`.
        """
        return self.answer(queries, key, vector, k, **options).nearest

    def answer(
        self,
        queries: DataFrame,
        key: str,
        vector: str,
        k: int,
        *,
        depth: int = 128,
        candidates: int = 256,
        coverage: float = 0.99,
        sample_size: int = 256,
        shard_size: int = 4096,
        block_size: int | None = None,
    ) -> SearchResults:
        """Return the same neighbours as `search`, along with the number of clusters probed.

        There is one cluster per `shard_size` rows, up to one per pivot. Up to `sample_size` queries first search all
        clusters to estimate how many of the nearest clusters contain a `coverage` fraction of their results; 1 means
        all clusters. Every query then probes that many, falling back to all clusters if it finds fewer than `k` rows.

        In each probed shard, a query reads the posting lists of its `depth` nearest pivots, and the top `candidates`
        are reranked; increase either for higher recall. A task holds about `block_size` queries (32 MiB of them by
        default) and whole shards totalling up to about as many vectors. Neither `block_size` nor the size of the Spark
        cluster affects the result.
        """
        if not (0 < coverage <= 1 and sample_size > 0):
            raise ValueError(
                "The coverage must be above 0 and at most 1, and there must be a scout."
            )
        spark = queries.sparkSession
        num_pivots = len(self.pivots)
        if not num_pivots:
            return SearchResults(
                create_small_table(
                    spark, [], "query_id long, rank int, id long, score double"
                ),
                0,
                0,
            )
        queries = _compute_permutations(
            _filter_valid_vectors(queries, key, vector), self.pivots, depth
        )
        centres = compute_cluster_centroids(
            self.pivots, math.ceil(self.size / shard_size)
        )
        layout, indexed = _assign_shards(self.entries, centres, shard_size)
        block_size = (
            block_size or _BLOCK_BYTES // (8 * self.pivots.shape[1] + 2 * depth) + 1
        )
        num_shards = int(layout.shard_counts.sum())
        num_groups = min(
            max(
                math.ceil(num_shards * shard_size / block_size),
                get_target_parallelism(spark),
            ),
            num_shards,
        )
        indexed = indexed.selectExpr(
            "*", f"shard * {num_groups} div {num_shards} AS rack"
        )

        def search_tile(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
            return _search_shard_group(
                query_block, shard_group, num_pivots, k, candidates
            )

        def run_search(query_df: DataFrame, num_probes: int) -> DataFrame:
            with eager_shuffle_cleanup(spark):
                results = _search_tiles(
                    _route_queries(query_df, layout, num_probes, num_groups),
                    indexed,
                    block_size,
                    search_tile,
                )
                return checkpoint_to_parquet(
                    top_k(results, [F.desc("score"), "id"], k, by=["query_id"])
                )

        num_probes = len(centres)
        if coverage < 1 < num_probes:
            sample_queries = checkpoint_to_parquet(
                queries.orderBy(F.xxhash64("id"), "id").limit(sample_size)
            )
            sample_results = run_search(sample_queries, num_probes)
            result_clusters = sample_results.groupBy(F.col("query_id").alias("id")).agg(
                F.collect_list("district").alias("homes")
            )
            sample_rows = (
                result_clusters.join(sample_queries, "id")
                .select("vector", "homes")
                .collect()
            )
            probes_needed = [
                layout.reach_needed(np.frombuffer(row.vector), row.homes)
                for row in sample_rows
            ]
            num_probes = (
                int(
                    np.quantile(
                        np.concatenate(probes_needed), coverage, method="higher"
                    )
                )
                if probes_needed
                else num_probes
            )
            delete_checkpoints(sample_queries, sample_results)
        nearest = run_search(queries, num_probes)
        if num_probes < len(centres):
            incomplete_queries = queries.join(
                nearest.filter(F.col("place") == k).selectExpr("query_id AS id"),
                "id",
                "left_anti",
            )
            if not incomplete_queries.isEmpty():
                complete_results = nearest.join(
                    incomplete_queries.selectExpr("id AS query_id"),
                    "query_id",
                    "left_anti",
                )
                nearest = complete_results.unionByName(
                    run_search(incomplete_queries, len(centres))
                )
        return SearchResults(
            nearest.select("query_id", F.col("place").alias("rank"), "id", "score"),
            num_probes,
            len(centres),
        )

    def recall(
        self, queries: DataFrame, key: str, vector: str, k: int, **options
    ) -> float:
        """Return the recall@k of `search`, counting score ties as hits. This requires a brute-force search."""
        exact = self.search(
            queries, key, vector, k, depth=1, candidates=self.size, coverage=1
        )
        score_thresholds = exact.groupBy("query_id").agg(
            F.min("score").alias("bar"), F.count("*").alias("wanted")
        )
        approximate = self.search(queries, key, vector, k, **options).join(
            score_thresholds, "query_id"
        )
        hits = approximate.groupBy("query_id", "wanted").agg(
            F.count_if(F.expr("score >= bar")).alias("hits")
        )
        return hits.agg(
            F.coalesce(F.try_divide(F.sum("hits"), F.sum("wanted")), F.lit(1.0))
        ).first()[0]
