"""Centroid-based clustering of a `point` column: k-means with seeded or random initialisation, and k-medoids.

MLlib's k-means does not accept initial centres and rescans the data for each k. Here a single pass updates the centres
of any number of clusterings, and tasks return only per-centre sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import bind_once, literal_array
from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.functions.vectors import distance
from sievelab.operators.blocks import Block, Blocks
from sievelab.operators.kernels import squared_distances
from sievelab.operators.ordering import top_k
from sievelab.runtime import collect_bounded

MAX_CENTRES = 2_000
INIT_ROUNDS = 4
INIT_SAMPLES_PER_ROUND = 128


def _compute_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the distance from each centre to each point, using the same arithmetic as `nearest_centre`."""
    diffs = (
        column - centre[:, None]
        for column, centre in zip(points.T.copy(), centres.T, strict=True)
    )
    return np.sqrt(sum(diff * diff for diff in diffs))


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _compute_distances(points, centres)
    return distances.argmin(axis=0), distances.min(axis=0)


def _sums(
    points: np.ndarray, labels: np.ndarray, k: int, weights: np.ndarray | float = 1.0
) -> tuple:
    membership = (labels == np.arange(k)[:, None]) * weights
    return membership.sum(axis=1), membership @ points


def _update_centres(
    centres: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        sums, weights[:, None], out=centres.copy(), where=weights[:, None] > 0
    )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the 0-based `number` (lowest on ties) and `distance` of the centre nearest to `point`."""
    dimensions = centres.shape[1]
    flat_centres = literal_array(centres.ravel())
    offsets = literal_array(range(1, centres.size + 1, dimensions))
    return bind_once(
        F.transform(
            offsets,
            lambda offset: distance("point", F.slice(flat_centres, offset, dimensions)),
        ),
        lambda distances: F.struct(
            (F.array_position(distances, F.array_min(distances)) - 1)
            .cast("int")
            .alias("number"),
            F.array_min(distances).alias("distance"),
        ),
    )


def seeded_kmeans(
    points: DataFrame,
    class_col: str,
    dimensions: int,
    max_iter: int = 100,
    max_classes: int = MAX_CENTRES,
) -> DataFrame:
    """Run k-means, initialised with the mean of each labelled class, until the assignments stop changing.

    Adds `cluster_name`, the class that seeded the cluster (smallest on ties), and the cluster's final `centre`.
    Raises an error if there are more than `max_classes` classes.
    """
    means = F.array(*[F.avg(F.col("point")[axis]) for axis in range(dimensions)])
    class_means = points.filter(F.isnotnull(class_col)).groupBy(class_col).agg(means)
    seeds = sorted(
        collect_bounded(class_means, max_classes, "classes to start clusters from")
    )
    if not seeds:
        return points.filter(F.lit(False)).withColumns(
            {"cluster_name": F.col(class_col), "centre": F.col("point")}
        )

    def summarise_block(
        block: Block, centres: np.ndarray, previous: np.ndarray | None
    ) -> tuple:
        labels, _ = _assign_clusters(block["point"], centres)
        changes = (
            1
            if previous is None
            else np.count_nonzero(
                labels != _assign_clusters(block["point"], previous)[0]
            )
        )
        return changes, *_sums(block["point"], labels, len(centres))

    prev_centres, centres = None, np.array([mean for _, mean in seeds])
    with Blocks(points.select("point")).kept() as blocks:
        for _ in range(max_iter):
            changes, counts, sums = blocks.summarise(
                partial(summarise_block, centres=centres, previous=prev_centres)
            )
            prev_centres, centres = centres, _update_centres(centres, counts, sums)
            if not changes:
                break
    return (
        points.withColumn("_number", nearest_centre(prev_centres)["number"])
        .withColumn(
            "cluster_name", F.get(literal_array(name for name, _ in seeds), "_number")
        )
        .withColumn(
            "centre",
            F.slice(
                literal_array(centres.ravel()),
                F.col("_number") * dimensions + 1,
                dimensions,
            ),
        )
        .drop("_number")
    )


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with each cluster's size (`members`) and total cost (`costs`)."""

    centres: np.ndarray
    members: np.ndarray
    costs: np.ndarray


def _compute_cluster_stats(
    points: np.ndarray,
    clusterings: Sequence[np.ndarray],
    power: int,
    sample_weights: np.ndarray | float = 1.0,
) -> list[tuple]:
    """Return each clustering's cluster sizes, costs (summed distance ** `power`) and weighted sums for the update step.

    For power 2 the sums give the mean. For power 1 they give a Weiszfeld step towards the geometric median.
    `sample_weights` is the number of observations each point represents.
    """
    origin = clusterings[0].mean(axis=0)
    columns = (points - origin).T.copy()
    sq_norms = np.einsum("ij,ij->j", columns, columns)

    def compute_stats(centres: np.ndarray) -> tuple:
        k, centres = len(centres), centres - origin
        # Squared distances without the point's squared norm, which is the same for every centre.
        partial_sq_dists = (centres * centres).sum(axis=1)[
            :, None
        ] - 2 * centres @ columns
        labels = partial_sq_dists.argmin(axis=0)
        dists = np.sqrt(np.maximum(partial_sq_dists.min(axis=0) + sq_norms, 0))
        costs = np.bincount(labels, sample_weights * dists**power, k)
        mean_dist = np.average(
            dists, weights=np.broadcast_to(sample_weights, dists.shape)
        )
        weights = (
            sample_weights
            if power == 2
            else sample_weights / np.maximum(dists, 0.05 * mean_dist + 1e-100)
        )
        return (
            np.bincount(labels, minlength=k),
            costs,
            *_sums(points, labels, k, weights),
        )

    return [compute_stats(centres) for centres in clusterings]


def _to_blocks_with_random_draws(
    points: DataFrame, seed: int, *extra_cols: str
) -> Blocks:
    draws = [
        F.xxhash64(F.lit(seed), F.lit(round_idx), "point") / 2.0**64 + 0.5
        for round_idx in range(INIT_ROUNDS)
    ]
    return Blocks(points.select("point", F.array(*draws).alias("draws"), *extra_cols))


def _sample_candidate_centres(
    blocks: Blocks, power: int, samples_per_round: int
) -> np.ndarray | None:
    """Sample candidate centres from the whole table, as in scalable k-means++ (Bahmani et al. 2012).

    Each round samples points in proportion to their distance from the nearest candidate, raised to `power`, so even
    small, distant clusters are represented. Returns None if there are no points.
    """

    def merge_samples(*samples: np.ndarray) -> np.ndarray:
        samples = np.vstack(samples)
        return samples[
            np.unique(samples[:, 0], return_index=True)[1][:samples_per_round]
        ]

    def sample_block(
        block: Block, round_idx: int, centres: np.ndarray | None
    ) -> np.ndarray:
        points = block["point"]
        costs = (
            np.ones(len(points))
            if centres is None
            else squared_distances(points, centres).min(axis=1) ** (power / 2)
        )
        sampling_keys = (
            -np.log(block["draws"][costs > 0, round_idx] + 2.0**-64) / costs[costs > 0]
        )
        return merge_samples(np.column_stack([sampling_keys, points[costs > 0]]))

    centres = None
    for round_idx in range(INIT_ROUNDS):
        sampled = blocks.summarise(
            partial(sample_block, round_idx=round_idx, centres=centres), merge_samples
        )
        if sampled is None:
            return None
        centres = np.unique(
            sampled[:, 1:] if centres is None else np.vstack([centres, sampled[:, 1:]]),
            axis=0,
        )
    return centres


def _starts(
    blocks: Blocks, k_values: Sequence[int], power: int, seed: int, tries: int
) -> dict[int, np.ndarray]:
    """Return the best of `tries` k-means++ initialisations for each k (Arthur and Vassilvitskii 2007).

    Centres are refined on a sample, each candidate weighted by the number of points nearest to it.
    Returns an empty dict if there are no points.
    """
    sample = _sample_candidate_centres(
        blocks, power, max(INIT_SAMPLES_PER_ROUND, 2 * max(k_values))
    )
    if sample is None:
        return {}
    sample_weights = blocks.summarise(
        lambda block: np.bincount(
            squared_distances(block["point"], sample).argmin(axis=1),
            minlength=len(sample),
        )
    )
    sample_weights = np.maximum(sample_weights, 1).astype(float)

    def run_trial(k: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
        centres = sample[
            [rng.choice(len(sample), p=sample_weights / sample_weights.sum())]
        ]
        while (
            len(centres) < k
            and (
                costs := sample_weights * _assign_clusters(sample, centres)[1] ** power
            ).any()
        ):
            candidates = sample[rng.choice(len(sample), 4, p=costs / costs.sum())]
            new_costs = np.minimum(
                sample_weights * _compute_distances(sample, candidates) ** power, costs
            ).sum(axis=1)
            centres = np.vstack([centres, candidates[new_costs.argmin()]])
        for _ in range(20):
            _, costs, weights, sums = _compute_cluster_stats(
                sample, [centres], power, sample_weights
            )[0]
            centres = _update_centres(centres, weights, sums)
        return costs.sum(), centres

    def select_best_centres(k: int) -> np.ndarray:
        rng = np.random.default_rng([seed, k])
        return min(
            (run_trial(k, rng) for _ in range(tries)), key=lambda trial: trial[0]
        )[1]

    return {k: select_best_centres(k) for k in k_values}


def _optimise_centres(
    blocks: Blocks,
    init_centres: dict,
    power: int,
    max_iter: int | None,
    tolerance: float,
) -> dict:
    """Update all clusterings together until no centre moves more than `tolerance` times its clustering's radius.

    A clustering also stops when an iteration does not reduce its cost, or after `max_iter` iterations if set.
    """
    active, results = init_centres, {}
    for iteration in islice(count(1), max_iter if init_centres else 0):
        trials = list(active.values())
        stats = blocks.summarise(
            lambda block, trials=trials: _compute_cluster_stats(
                block["point"], trials, power
            )
        )
        current, active = active, {}
        for (key, centres), (sizes, costs, weights, sums) in zip(
            current.items(), stats, strict=True
        ):
            if key in results and not costs.sum() < results[key].costs.sum():
                continue
            results[key], new_centres = Clustering(
                centres, sizes, costs
            ), _update_centres(centres, weights, sums)
            radius = (costs.sum() / sizes.sum()) ** (1 / power)
            if (
                iteration == 1
                or np.linalg.norm(new_centres - centres, axis=1).max()
                > tolerance * radius
            ):
                active[key] = new_centres
        if not active:
            break
    return results


def kmeans(
    points: DataFrame,
    k_values: Sequence[int],
    max_iter: int = 100,
    tolerance: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means for each k, reporting the within-cluster sums of squares as `costs`.

    Each iteration scans all points to reduce the costs; at most `max_iter` iterations are run.
    Returns an empty dict if there are no points.
    """
    if not k_values:
        return {}
    with _to_blocks_with_random_draws(points, seed).kept() as blocks:
        return _optimise_centres(
            blocks, _starts(blocks, k_values, 2, seed, tries=4), 2, max_iter, tolerance
        )


def _select_medoids(
    unique_points: DataFrame, centres: np.ndarray
) -> dict[int, list[float]]:
    """Greedily match each centre to its nearest unused point, and return those points keyed by id."""
    k, dimensions = centres.shape
    centre = F.slice(
        literal_array(centres.ravel()), F.col("number") * dimensions + 1, dimensions
    )
    pairs = unique_points.withColumn(
        "number", F.explode(literal_array(range(k)))
    ).withColumn("gap", distance("point", centre))
    # The k nearest points per centre are enough to give every centre a distinct medoid.
    candidates = top_k(pairs, ["gap", "id"], k, by=["number"]).select(
        "gap", "id", "number", "point"
    )
    medoids, matched_centres = {}, set()
    for _, point_id, centre_idx, point in sorted(
        collect_bounded(candidates, k * k, "candidate medoids")
    ):
        if centre_idx not in matched_centres and point_id not in medoids:
            matched_centres.add(centre_idx)
            medoids[point_id] = point
    return dict(sorted(medoids.items()))


def k_medoids(
    points: DataFrame, k: int, tolerance: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select `k` distinct points as medoids, and add each row's nearest `medoid_id` and the `distance` to it.

    Centres are first fitted as geometric medians, which minimise total distance and are robust to outliers.
    Each centre is then replaced by its nearest data point.
    """
    unique_points = points.groupBy("point").agg(F.min("id").alias("id"))
    with _to_blocks_with_random_draws(points, seed).kept() as blocks:
        clusterings = _optimise_centres(
            blocks, _starts(blocks, [k], 1, seed, tries=8), 1, None, tolerance
        )
    if not clusterings:
        return points.withColumns({"medoid_id": F.col("id"), "distance": F.lit(0.0)})
    medoids = _select_medoids(unique_points, clusterings[k].centres)
    assigned = points.withColumn(
        "_nearest", nearest_centre(np.array(list(medoids.values())))
    )
    medoid_id = F.get(literal_array(medoids), F.col("_nearest.number")).cast("bigint")
    return assigned.withColumns(
        {"medoid_id": medoid_id, "distance": F.col("_nearest.distance")}
    ).drop("_nearest")


def silhouette(
    points: DataFrame,
    cluster_col: str,
    max_cells: int = 1_024,
    seed: int = DEFAULT_SEED,
) -> float | None:
    """Approximate the mean Euclidean silhouette score. Returns None if there are fewer than two clusters.

    To avoid pairwise distances, each cluster is summarised in up to `max_cells` cells, and points are compared with
    those. A point's mean distance to a cell's points lies between its distance to their centroid and its RMS distance
    to them. Using the midpoint limits the error to half the cell's radius. Points in singleton clusters score 0.
    """
    labels = [
        label
        for (label,) in collect_bounded(
            points.select(cluster_col).distinct(), MAX_CENTRES, "clusters"
        )
    ]
    if len(labels) < 2:
        return None
    indexed = points.withColumn(
        "number", F.array_position(literal_array(labels), F.col(cluster_col)) - 1
    )
    with _to_blocks_with_random_draws(indexed, seed, "number").kept() as blocks:
        anchors = _sample_candidate_centres(blocks, 2, max_cells // INIT_ROUNDS)

        def compute_cell_moments(block: Block) -> np.ndarray:
            nearest = squared_distances(block["point"], anchors).argmin(axis=1)
            offsets = block["point"] - anchors[nearest]
            cell_ids = block["number"] * len(anchors) + nearest
            terms = np.ones(len(cell_ids)), (offsets * offsets).sum(axis=1), *offsets.T
            return np.array(
                [
                    np.bincount(cell_ids, term, len(labels) * len(anchors))
                    for term in terms
                ]
            )

        sums = blocks.summarise(compute_cell_moments)
        nonempty_cells = np.flatnonzero(sums[0])
        sizes = sums[0, nonempty_cells]
        mean_offsets = (sums[2:, nonempty_cells] / sums[0, nonempty_cells]).T
        means = anchors[nonempty_cells % len(anchors)] + mean_offsets
        variances = np.maximum(
            sums[1, nonempty_cells] / sizes - (mean_offsets * mean_offsets).sum(axis=1),
            0,
        )
        membership = (
            nonempty_cells[:, None] // len(anchors) == np.arange(len(labels))
        ) * sizes[:, None]

        def sum_silhouette_scores(block: Block) -> float:
            sq_dists = squared_distances(block["point"], means)
            is_member = block["number"][:, None] == np.arange(len(labels))
            peer_counts = membership.sum(axis=0) - is_member
            dists = (
                (np.sqrt(sq_dists) + np.sqrt(sq_dists + variances))
                / 2
                @ membership
                / np.maximum(peer_counts, 1)
            )
            intra = dists[is_member]
            inter = np.where(is_member, np.inf, dists).min(axis=1)
            return ((inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300))[
                peer_counts[is_member] > 0
            ].sum()

        return float(blocks.summarise(sum_silhouette_scores) / sizes.sum())
