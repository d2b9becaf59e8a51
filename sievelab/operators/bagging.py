"""Random forests that support out-of-bag evaluation, so no holdout set is needed (Breiman 2001).

A row's bootstrap weight in each tree is a Poisson count derived from a hash of its key, so any task can recompute it
and the forest depends only on the data and the seed. All trees are trained together, one level per pass: tasks build
histograms of binned features, executors choose the splits, and only the splits are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.operators.blocks import map_vectors, rebatch, to_list_array, to_matrix
from sievelab.operators.sampling import sample_vectors
from sievelab.runtime import (
    NoDataError,
    broadcast_model,
    delete_checkpoints,
    checkpoint_to_parquet,
)

MAX_LEAF_VALUES = 2**24
# Sentinel threshold for a node that cannot be split; it routes every row to the left child.
_NO_SPLIT = 127
_ROWS_PER_BATCH = 2**17
_SUMS_PER_TASK = 2**24
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2.0**64
)


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a forest of `trees` trees with `depth` levels.

    Set `classes` for classification with labels from 0 to `classes` - 1, or leave it unset for regression.
    Each node considers `tried` random features, by default the square root of the feature count for classification
    and a third for regression. Features are discretised into `bins` quantile bins, and a split must leave at least
    `min_leaf` bootstrap samples on each side.
    """

    trees: int = 200
    depth: int = 8
    classes: int | None = None
    tried: int | None = None
    min_leaf: int = 1
    bins: int = 32
    bin_sample: int = 20_000
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.trees, self.depth, self.min_leaf) < 1
            or not 2 <= self.bins <= _NO_SPLIT
        ):
            raise ValueError(
                f"Trees, depth and leaf size must be positive, with 2 to {_NO_SPLIT} bins."
            )
        if self.trees * 2**self.depth * self.outputs > MAX_LEAF_VALUES:
            raise ValueError(
                f"A forest is sent to every task, so its leaves may hold {MAX_LEAF_VALUES:,} values."
            )

    @property
    def outputs(self) -> int:
        return self.classes or 1

    def draws(self, hashes: np.ndarray, tree: int) -> np.ndarray:
        """Return the tree's bootstrap count for each row hash, or 0 for out-of-bag rows."""
        offset, *factors = (
            np.random.default_rng([self.seed, tree]).integers(
                2**64, size=3, dtype=np.uint64
            )
            | 1
        )
        mixed = hashes.view(np.uint64) + offset
        for factor in factors:
            mixed = (mixed ^ mixed >> 32) * factor
        return np.searchsorted(_POISSON_THRESHOLDS, mixed.astype(float))

    def candidates(self, tree: int, level: int, width: int) -> np.ndarray:
        """Return the candidate feature indices for each node in a level."""
        subset_size = self.tried or max(
            math.isqrt(width) if self.classes else width // 3, 1
        )
        return (
            np.random.default_rng([self.seed, tree, level + 1])
            .random((2**level, width))
            .argsort(axis=1)[:, :subset_size]
        )


def _find_best_splits(sums: np.ndarray, candidates: np.ndarray, min_leaf: int) -> dict:
    """Return each node's best split and the mean targets of its children.

    `sums` is indexed by statistic (bootstrap count, then targets), node, candidate feature and bin. The gain is the
    decrease in squared error, which equals the decrease in Gini impurity for one-hot class targets.
    """

    def compute_purity(stats: np.ndarray) -> np.ndarray:
        return (stats[1:] ** 2).sum(axis=0) / np.maximum(stats[0], 1)

    left = sums.cumsum(axis=3)
    nodes = np.arange(len(candidates))
    parent = left[..., -1:]
    gains = (
        compute_purity(left) + compute_purity(parent - left) - compute_purity(parent)
    )
    gains[
        (np.minimum(left[0], parent[0] - left[0]) < min_leaf)
        | (gains <= 1e-12 * compute_purity(parent))
    ] = 0
    best_candidates, thresholds = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), sums.shape[3]
    )
    best_gain = gains[nodes, best_candidates, thresholds]
    total = parent[:, :, 0, 0]
    best_left = np.where(
        best_gain > 0, left[:, nodes, best_candidates, thresholds], total
    )
    # Among thresholds that split the node's rows identically, the middle one generalises best.
    thresholds += (
        (left[0, nodes, best_candidates] == best_left[0][:, None]).sum(axis=1) - 1
    ) // 2
    children = np.stack([best_left, total - best_left], axis=2).reshape(len(sums), -1)
    means = (children[1:] / np.maximum(children[0], 1)).T.ravel()
    thresholds[best_gain == 0] = _NO_SPLIT
    return {
        "features": candidates[nodes, best_candidates],
        "cuts": thresholds,
        "gains": best_gain,
        "means": means,
    }


@dataclass
class BaggedForest:
    """A forest of full binary trees over binned features. The root is node 1, and node n has children 2n and 2n + 1.

    A row goes right if its bin for the node's split feature (`features`) exceeds the threshold (`cuts`). `leaves`
    holds the mean label or class proportions, and `gains` holds each tree's impurity decrease per feature.
    """

    growth: ForestConfig
    edges: list[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, key: str, config: ForestConfig) -> "BaggedForest":
        """Train on rows with a unique `key`, a `label` and finite `features`. Only bin edges come from a sample."""
        vectors_df = rows.selectExpr(
            key, "array_append(features, double(label)) AS row"
        )
        sample = sample_vectors(vectors_df, "row", config.bin_sample)
        if not len(sample):
            raise NoDataError("There are no rows to train on.")
        *columns, labels = sample.T
        shape = config.trees, 2**config.depth
        edges = [compute_bin_edges(column, config.bins) for column in columns]
        gains = np.zeros((config.trees, len(columns)))
        forest = cls(
            config,
            edges,
            np.zeros(shape, np.int32),
            np.zeros(shape, np.int8),
            np.zeros(0),
            gains,
        )
        # Centre labels on an observed value so that integers sum exactly and large values keep their precision.
        origin = 0.0 if config.classes else np.quantile(labels, 0.5, method="lower")
        binned_df = checkpoint_to_parquet(forest.binned(rows, key).hint("rebalance"))
        for level in range(config.depth):
            means = forest._grow_level(binned_df, level, origin)
        delete_checkpoints(binned_df)
        forest.leaves = means + origin
        return forest

    def binned(self, rows: DataFrame, key: str) -> DataFrame:
        """Return each row's key `hash`, `label` and feature `bins`."""
        edges = self.edges

        @F.arrow_udf("array<tinyint>")
        def bin_features(vectors: pa.Array) -> pa.Array:
            return to_list_array(to_bins(to_matrix(vectors), edges))

        return rows.select(
            F.xxhash64(key).alias("hash"),
            F.col("label").cast("double"),
            bin_features("features").alias("bins"),
        )

    def places(self, tree: int, bins: np.ndarray, levels: int) -> np.ndarray:
        """Return the node each binned row reaches at depth `levels`, as a zero-based index within that level."""
        features = self.features[tree]
        thresholds = self.cuts[tree]
        flat_bins = bins.ravel()
        nodes = np.ones(len(bins), np.int64)
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        for _ in range(levels):
            nodes = 2 * nodes + (
                flat_bins.take(row_offsets + features.take(nodes))
                > thresholds.take(nodes)
            )
        return nodes - 2**levels

    def votes(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """Return a tree's prediction per row: a regression estimate or a one-hot class (the smallest on a tie)."""
        leaves = self.leaves[tree]
        leaf_predictions = (
            np.eye(self.growth.classes)[leaves.argmax(axis=1)]
            if self.growth.classes
            else leaves
        )
        return leaf_predictions[self.places(tree, bins, self.growth.depth)]

    def prediction(self, features: str = "features") -> Column:
        """Return the prediction column: the mean over trees for regression, or the majority vote for classification."""

        def predict_batch(vectors: np.ndarray) -> np.ndarray:
            bins = to_bins(vectors, self.edges)
            totals = sum(self.votes(tree, bins) for tree in range(self.growth.trees))
            return (
                totals.argmax(axis=1, keepdims=True) * 1.0
                if self.growth.classes
                else totals / self.growth.trees
            )

        return map_vectors(features, predict_batch)[0]

    def impurity_importances(self) -> np.ndarray:
        """Return each feature's fraction of the forest's total impurity decrease."""
        return self.gains.sum(axis=0) / (self.gains.sum() or 1.0)

    def _sums(
        self,
        tree: int,
        level: int,
        hashes: np.ndarray,
        bins: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Sum the bootstrap counts and weighted targets of a tree's in-bag rows by node, candidate feature and bin."""
        weights = self.growth.draws(hashes, tree)
        candidates = self.growth.candidates(tree, level, bins.shape[1])
        in_bag = np.flatnonzero(weights)
        subset_size = candidates.shape[1]
        nodes = self.places(tree, bins[in_bag], level)
        offsets = (
            nodes[:, None] * subset_size + np.arange(subset_size)
        ) * self.growth.bins
        cells = (offsets + bins[in_bag[:, None], candidates[nodes]]).ravel()
        size = candidates.size * self.growth.bins
        return np.array(
            [
                np.bincount(cells, values.repeat(subset_size), size)
                for values in targets[:, in_bag] * weights[in_bag]
            ]
        )

    def _splits(
        self,
        binned_df: DataFrame,
        trees: range,
        num_shards: int,
        level: int,
        origin: float,
    ) -> pa.Table:
        """Find the best splits for one level of `trees`. With multiple shards, partition work by tree, not by row."""
        forest_bc = broadcast_model(binned_df.sparkSession, self)
        config = self.growth
        width = len(self.edges)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in rebatch(batches, _ROWS_PER_BATCH):
                labels = batch["label"].to_numpy()
                hashes = batch["hash"].to_numpy()
                bins = to_matrix(batch["bins"])
                values = (
                    labels == np.arange(config.classes)[:, None]
                    if config.classes
                    else labels - origin
                )
                targets = np.vstack([np.ones(len(labels)), values])
                for tree in trees[batch["lane"][0].as_py() :: num_shards]:
                    sums[tree] = forest_bc.value._sums(
                        tree, level, hashes, bins, targets
                    ) + sums.get(tree, 0)
            for tree, hist in sums.items():
                cells = np.flatnonzero(hist[0]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "tree": [tree],
                        "cells": [cells.tobytes()],
                        "sums": [hist[:, cells].tobytes()],
                    }
                )

        def select_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            candidates = config.candidates(key[0].as_py(), level, width)
            sums = np.zeros((1 + config.outputs, candidates.size * config.bins))
            for part in (row for batch in batches for row in batch.to_pylist()):
                sums[:, np.frombuffer(part["cells"], np.int32)] += np.frombuffer(
                    part["sums"]
                ).reshape(len(sums), -1)
            splits = _find_best_splits(
                sums.reshape(len(sums), *candidates.shape, -1),
                candidates,
                config.min_leaf,
            )
            list_columns = {
                name: to_list_array(values[None]) for name, values in splits.items()
            }
            yield pa.record_batch({"tree": [key[0].as_py()]} | list_columns)

        replicated_df = binned_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        replicated_df = (
            replicated_df.repartitionById(num_shards, "lane")
            if num_shards > 1
            else replicated_df
        )
        by_tree = replicated_df.mapInArrow(
            build_histograms, "tree bigint, cells binary, sums binary"
        ).groupBy("tree")
        schema = "tree bigint, features array<bigint>, cuts array<bigint>, gains array<double>, means array<double>"
        splits = by_tree.applyInArrow(select_splits, schema).toArrow()
        forest_bc.destroy()
        return splits

    def _grow_level(
        self, binned_df: DataFrame, level: int, origin: float
    ) -> np.ndarray:
        """Split the nodes at `level` in every tree and return the mean targets of their children."""
        config = self.growth
        parallelism = binned_df.sparkSession.sparkContext.defaultParallelism
        num_shards = (
            min(parallelism, config.trees)
            if binned_df.rdd.getNumPartitions() == 1
            else 1
        )
        sums_per_tree = (
            config.candidates(0, level, len(self.edges)).size
            * config.bins
            * (1 + config.outputs)
        )
        batch_size = num_shards * max(_SUMS_PER_TASK // sums_per_tree, 1)
        trees = range(config.trees)
        tables = [
            self._splits(
                binned_df, trees[i : i + batch_size], num_shards, level, origin
            )
            for i in trees[::batch_size]
        ]
        splits = pa.concat_tables(tables).sort_by("tree")
        features, thresholds, gains, means = (
            to_matrix(column.combine_chunks()) for column in splits.columns[1:]
        )
        (
            self.features[:, 2**level : 2 ** (level + 1)],
            self.cuts[:, 2**level : 2 ** (level + 1)],
        ) = (features, thresholds)
        np.add.at(self.gains, (np.arange(config.trees)[:, None], features), gains)
        return means.reshape(config.trees, -1, config.outputs)


def compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values that define at most `bins` bins of roughly equal frequency."""
    distinct = np.unique(values)
    lower = (
        distinct
        if len(distinct) <= bins
        else np.quantile(values, np.arange(1, bins) / bins, method="lower")
    )
    indices = np.unique(np.minimum(np.searchsorted(distinct, lower), len(distinct) - 2))
    return (distinct[indices] + distinct[indices + 1]) / 2


def to_bins(vectors: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, vectors.T, strict=True)]
    ).astype(np.int8)
