"""Matrix factorisation for implicit feedback (Hu, Koren and Volinsky 2008) and exact top-k recommendation.

MLlib's ALS takes only 32-bit ids, keeps all ratings of an item in one task, and recommends through a cross join.
Here each half-step is a join and a partial aggregation, so a heavily skewed item is spread across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations_with_replacement, groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.functions.vectors import dot
from sievelab.operators.blocks import Block, Blocks, map_vectors, rebatch, to_matrix
from sievelab.operators.joins import lookup_join
from sievelab.operators.neighbours import probe_cells
from sievelab.operators.ordering import top_k
from sievelab.operators.sampling import sample_vectors
from sievelab.operators.space import top_k_per_row
from sievelab.operators.sparse import (
    BROADCAST_BYTES,
    BYTES_PER_TASK,
    SparseMatrix,
    partition_entries,
    laid_out,
)
from sievelab.runtime import (
    collect_bounded,
    run_concurrently,
    delete_checkpoints,
    checkpoint_to_parquet,
    create_small_table,
    get_target_parallelism,
)

RECOMMENDATION_SCHEMA = "id bigint, suggested_id bigint, score double"
_MIN_NORM_CLASS = -400
_MAX_NORM_CLASSES = 4_096
_MAX_CONES = 256
_SUBJECTS_PER_GROUP = 50_000
_SUBJECTS_PER_BATCH = 2_048
_BOUND_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FactorModel:
    """User and item factor tables (`id`, `factors`). A pair's score is the dot product of its factors."""

    users: DataFrame
    items: DataFrame

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` column to (`user`, `item`) pairs; the score is null if either is unknown."""
        pairs = lookup_join(pairs, self.users.toDF("user", "_user_factors"), ["user"])
        pairs = lookup_join(pairs, self.items.toDF("item", "_item_factors"), ["item"])
        return pairs.withColumn("score", dot("_user_factors", "_item_factors")).drop(
            "_user_factors", "_item_factors"
        )

    def save(self, path: str) -> None:
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
        )


def _solve_factors(
    matrix: SparseMatrix, fixed_factors: DataFrame, rank: int, regularisation: float
) -> DataFrame:
    """Run one ALS half-step: solve for the row factors while holding the column factors fixed."""
    gram = Blocks(fixed_factors.select("factors")).summarise(
        lambda block: block["factors"].T @ block["factors"]
    )
    upper = np.triu_indices(rank)
    agg_exprs = (
        ["sum(liked)"]
        + [f"sum(liked * (1 + trust) * y{i})" for i in range(rank)]
        + [
            f"sum(trust * y{i} * y{j})"
            for i, j in combinations_with_replacement(range(rank), 2)
        ]
    )

    def solve_normal_equations(sums: np.ndarray) -> np.ndarray:
        positive_counts, rhs, products = np.hsplit(sums, [1, 1 + rank])
        lhs = np.empty((len(sums), rank, rank))
        lhs[:, upper[0], upper[1]] = lhs[:, upper[1], upper[0]] = products
        lhs += gram + regularisation * np.maximum(positive_counts, 1)[
            :, :, None
        ] * np.eye(rank)
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

    entries = matrix.with_vectors(
        fixed_factors.selectExpr("id", *[f"factors[{i}] AS y{i}" for i in range(rank)])
    )
    sums = entries.groupBy(F.col("row").alias("id")).agg(
        F.expr(f"array({', '.join(agg_exprs)}) AS sums")
    )
    return checkpoint_to_parquet(
        sums.select("id", map_vectors("sums", solve_normal_equations).alias("factors"))
    )


def implicit_als(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 3,
    regularisation: float = 0.01,
    alpha: float = 1.0,
    seed: int = DEFAULT_SEED,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> FactorModel:
    """Fit alternating least squares to rows of `user`, `item` and `strength`, summing duplicate pairs.

    A pair with positive strength has preference 1 and confidence 1 + `alpha` * strength. The regularisation of a
    user's or item's factors scales with its number of positive preferences.
    """
    interactions = checkpoint_to_parquet(
        ratings.groupBy("user", "item")
        .agg(F.sum("strength").cast("double").alias("strength"))
        .select(
            "user",
            "item",
            F.expr("double(strength > 0) AS liked"),
            (alpha * F.abs("strength")).alias("trust"),
        )
    )
    entry_count, user_count, item_count = interactions.agg(
        F.count("*"), *map(F.approx_count_distinct, ("user", "item"))
    ).first()
    entry_dfs = [
        interactions.withColumnsRenamed(dict(zip(("user", "item"), axes)))
        for axes in permutations(("row", "col"))
    ]
    bytes_per_vector = 8 * (rank + 2)
    by_user, by_item = run_concurrently(
        ratings.sparkSession,
        lambda df: partition_entries(df, entry_count, bytes_per_vector),
        entry_dfs,
    )
    random_init_expr = f"transform(sequence(1, {rank}), at -> xxhash64({seed}, at, id) / 1e19) AS factors"
    users = items = checkpoint_to_parquet(
        interactions.selectExpr("item AS id")
        .distinct()
        .selectExpr("id", random_init_expr)
    )
    delete_checkpoints(interactions)
    with (
        laid_out(
            by_user, item_count * bytes_per_vector, broadcast_bytes
        ) as user_matrix,
        laid_out(
            by_item, user_count * bytes_per_vector, broadcast_bytes
        ) as item_matrix,
    ):
        for _ in range(iterations if item_count else 0):
            previous_factors = users, items
            users = _solve_factors(user_matrix, items, rank, regularisation)
            items = _solve_factors(item_matrix, users, rank, regularisation)
            delete_checkpoints(*previous_factors)
    return FactorModel(users, items)


def _local_top_k(
    residents: tuple[np.ndarray, np.ndarray], probes: Block, k: int
) -> Iterator[dict]:
    """Yield each probe's top `k` candidates in this cell that score at least its `floor`, breaking ties by lower id."""
    ids, factors = residents
    scores = probes["point"] @ factors.T
    thresholds = probes["floor"].copy()
    rows_over_k = np.flatnonzero((scores >= thresholds[:, None]).sum(axis=1) > k)
    if len(rows_over_k):
        thresholds[rows_over_k] = np.partition(scores[rows_over_k], -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    selected = top_k_per_row(rows, k, -scores[rows, columns], ids[columns])
    rows, columns = rows[selected], columns[selected]
    yield {
        "id": probes["id"][rows],
        "suggested_id": ids[columns],
        "score": scores[rows, columns],
    }


def _normalise_rows(factors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(factors, axis=1, keepdims=True)
    return factors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class _Cone:
    """Pruning bounds for the candidates around one `axis`, grouped into classes of decreasing norm.

    The candidates occupy consecutive buckets starting at `first_shelf`. For each class, `ceilings` holds its norm
    upper bound, `angles` its maximum angle from the axis, and `last_shelves` its last bucket. A zero axis is
    orthogonal to every vector, which disables pruning by direction.
    """

    axis: np.ndarray
    first_shelf: int
    ceilings: np.ndarray
    angles: np.ndarray
    last_shelves: np.ndarray

    def last_needed(self, factors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the last bucket in which a candidate could meet each subject's score threshold, or -1 if none."""
        axis_angles = np.arccos(np.clip(_normalise_rows(factors) @ self.axis, -1, 1))
        cosines = np.cos(
            np.clip(axis_angles[:, None] - self.angles - _ANGLE_TOLERANCE, 0, np.pi / 2)
        )
        upper_bounds = (
            np.outer(np.linalg.norm(factors, axis=1), self.ceilings) * cosines
        )
        return np.where(upper_bounds >= thresholds[:, None], self.last_shelves, -1).max(
            axis=1
        )


def _assign_cones(
    candidates: DataFrame, count: int, squared_norm_cutoff: float
) -> tuple[DataFrame, np.ndarray]:
    """Add each candidate's `cone` and its `cosine` to that cone's axis; also return the sampled axes.

    Cone 0 has a zero axis. It holds the candidates whose squared norm (`square`) is at least the cutoff, since most
    subjects need to score them.
    """
    axes = _normalise_rows(sample_vectors(candidates, "factors", count))

    def find_nearest_axis(factors: np.ndarray) -> np.ndarray:
        cosines = _normalise_rows(factors) @ axes.T
        return np.column_stack([cosines.argmax(axis=1) + 1, cosines.max(axis=1)])

    assignment = F.when(
        F.col("square") < squared_norm_cutoff, map_vectors("factors", find_nearest_axis)
    ).otherwise(F.expr("array(0D, 0D)"))
    assigned = candidates.withColumn("found", assignment).selectExpr(
        "*", "int(found[0]) AS cone", "found[1] AS cosine"
    )
    return checkpoint_to_parquet(assigned.drop("found")), np.vstack(
        [np.zeros_like(axes[0]), axes]
    )


def _assign_buckets(
    candidates: DataFrame, axes: np.ndarray, shelf_size: int
) -> tuple[DataFrame, list[_Cone]]:
    """Split each cone's candidates into numbered buckets (`shelf`) of about `shelf_size` rows, largest norms first.

    Norms are binned into logarithmic classes, four per doubling, which avoids sorting the candidates.
    """
    binned = candidates.withColumn(
        "class", F.greatest(F.ceil(2 * F.log2("square")), F.lit(_MIN_NORM_CLASS))
    )
    class_stats = binned.groupBy("cone", "class").agg(F.count("*"), F.min("cosine"))
    class_stats = sorted(
        collect_bounded(class_stats, _MAX_NORM_CLASSES * len(axes), "length classes"),
        reverse=True,
    )
    cones, class_ranges, next_bucket = [], [], 0
    for cone, rows in groupby(class_stats, lambda row: row.cone):
        _, norm_classes, sizes, cosines = zip(*rows)
        offsets = list(accumulate(sizes, initial=next_bucket * shelf_size))
        class_ranges += [
            (cone, *class_range) for class_range in zip(norm_classes, sizes, offsets)
        ]
        max_norms = 2.0 ** (np.array(norm_classes) / 4) * (1 + _BOUND_TOLERANCE)
        angles = np.arccos(np.clip(cosines, -1, 1))
        cones.append(
            _Cone(
                axes[cone],
                next_bucket,
                max_norms,
                angles,
                (np.array(offsets[1:]) - 1) // shelf_size,
            )
        )
        next_bucket = math.ceil(offsets[-1] / shelf_size)
    class_ranges = create_small_table(
        candidates.sparkSession,
        class_ranges,
        "cone int, class bigint, size bigint, start bigint",
    )
    with_ranges = binned.join(F.broadcast(class_ranges), ["cone", "class"])
    return (
        with_ranges.selectExpr(
            "id",
            "factors",
            f"(start + pmod(xxhash64(id), size)) div {shelf_size} AS shelf",
        ),
        cones,
    )


def _shelf_probes(
    subjects: DataFrame, leaders: np.ndarray, cones: list[_Cone], k: int
) -> DataFrame:
    """Return one probe row per subject and bucket (`shelf`) that could meet the subject's score threshold.

    The threshold (`floor`) is the subject's k-th highest score against `leaders`, the largest-norm candidates.
    """
    max_norm = np.linalg.norm(leaders, axis=1).max()

    def compute_bucket_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SUBJECTS_PER_BATCH):
            factors = to_matrix(batch["factors"])
            thresholds = np.full(len(batch), -np.inf)
            if len(leaders) >= k:
                thresholds = np.partition(factors @ leaders.T, -k, axis=1)[:, -k]
                thresholds = (
                    thresholds
                    - _BOUND_TOLERANCE * np.linalg.norm(factors, axis=1) * max_norm
                )
            for cone in cones:
                last_buckets = cone.last_needed(factors, thresholds)
                bounds = {
                    "floor": thresholds,
                    "first": np.full(len(batch), cone.first_shelf),
                    "last": last_buckets,
                }
                yield pa.record_batch(
                    {"id": batch["id"], "factors": batch["factors"]} | bounds
                ).filter(last_buckets >= 0)

    schema = "id bigint, factors array<double>, floor double, first bigint, last bigint"
    bucket_ranges = checkpoint_to_parquet(
        subjects.select(F.col("id").cast("bigint"), "factors").mapInArrow(
            compute_bucket_ranges, schema
        )
    )
    return bucket_ranges.select(
        "id", "factors", "floor", F.explode(F.sequence("first", "last")).alias("shelf")
    )


def _partition_by_cell(
    probes: DataFrame, bucketed: DataFrame, shelf_size: int, rank: int
) -> DataFrame:
    """Union probes with bucketed candidates and repartition by `cell`, using enough partitions to bound task size.

    Each bucket is replicated to one cell per group of subjects that probe it, so buckets with no probes are dropped.
    """
    probe_counts = checkpoint_to_parquet(
        probes.groupBy("shelf")
        .count()
        .withColumn("lots", F.ceil(F.col("count") / _SUBJECTS_PER_GROUP))
    )
    totals = probe_counts.selectExpr(
        f"sum(count + lots * {shelf_size})", "sum(lots)", "max(lots)"
    ).first()
    estimated_rows, cell_count, stride = (total or 1 for total in totals)
    probes, bucketed = (
        lookup_join(df, probe_counts, ["shelf"], "inner") for df in (probes, bucketed)
    )
    salted_cell_expr = f"shelf * {stride} + pmod(xxhash64(id), lots) AS cell"
    replica_cells_expr = (
        f"explode(sequence(shelf * {stride}, shelf * {stride} + lots - 1))"
    )
    rows = probes.selectExpr(
        salted_cell_expr, "true AS is_probe", "id", "factors AS point", "floor"
    )
    rows = rows.union(
        bucketed.selectExpr(replica_cells_expr, "false", "id", "factors", "0D")
    )
    partition_count = max(
        get_target_parallelism(rows.sparkSession),
        math.ceil(estimated_rows * 8 * (rank + 4) / BYTES_PER_TASK),
    )
    return rows.repartition(min(partition_count, cell_count), "cell")


def recommend(
    subjects: DataFrame, candidates: DataFrame, k: int, shelf_size: int = 2_048
) -> DataFrame:
    """Return the exact top `k` candidates for each subject as `id`, `place`, `suggested_id` and `score`.

    Both tables have `id` and `factors`. A score is the product of two norms and a cosine, so bucketing candidates by
    direction and norm gives an upper bound on it (Teflioudi et al. 2015; Ram and Gray 2012). The largest-norm
    candidates, overall and per direction, give a lower bound on a subject's k-th score, and the subject then probes
    only the buckets that could reach that bound.
    """
    candidates = candidates.select(
        "id", "factors", dot("factors", "factors").alias("square")
    )
    by_norm_desc = [F.desc("square"), "id"]
    top_by_norm = candidates.orderBy(*by_norm_desc).limit(shelf_size).collect()
    if not top_by_norm:
        return create_small_table(
            subjects.sparkSession,
            [],
            "id bigint, place int, suggested_id bigint, score double",
        )
    # Grouping by direction is only worthwhile when every cone fills several buckets and serves many subjects.
    subject_count = subjects.count()
    if cone_count := min(
        candidates.count() // (8 * shelf_size), subject_count // 8, _MAX_CONES
    ):
        candidates, axes = _assign_cones(candidates, cone_count, top_by_norm[-1].square)
        top_by_norm += top_k(
            candidates.filter("cone > 0"), by_norm_desc, k, by=["cone"]
        ).collect()
    else:
        candidates = candidates.selectExpr("*", "0 AS cone", "0D AS cosine")
        axes = np.zeros_like([top_by_norm[0].factors])
    bucketed, cones = _assign_buckets(candidates, axes, shelf_size)
    probes = _shelf_probes(
        subjects, np.array([row.factors for row in top_by_norm]), cones, k
    )
    rows = _partition_by_cell(probes, bucketed, shelf_size, axes.shape[1])
    search = partial(_local_top_k, k=k)
    scored = probe_cells(
        rows,
        lambda *residents: residents,
        search,
        RECOMMENDATION_SCHEMA,
        probes_held=shelf_size,
    )
    return top_k(scored, [F.desc("score"), "suggested_id"], k, by=["id"]).select(
        "id", "place", "suggested_id", "score"
    )
