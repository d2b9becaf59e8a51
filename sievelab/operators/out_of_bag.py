"""Out-of-bag evaluation of a `BaggedForest`: each training row is scored only by trees that did not sample it.

Uses squared error for regression and 0-1 loss for classification. All metrics are computed in a single pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array
from sievelab.operators.bagging import BaggedForest
from sievelab.operators.blocks import to_matrix
from sievelab.operators.ordering import top_k
from sievelab.runtime import (
    broadcast_model,
    checkpoint_to_parquet,
    get_target_parallelism,
)

_TREE_STATS_SCHEMA = "tree bigint, rows bigint, left_out bigint, scored bigint, forest_loss double, rises array<double>"


def _compute_loss(forest: BaggedForest, votes: np.ndarray, labels: np.ndarray) -> float:
    """Return the total loss given each row's mean votes. Ties resolve to the lowest class index."""
    return float(
        np.sum(
            votes.argmax(axis=1) != labels
            if forest.growth.classes
            else (votes[:, 0] - labels) ** 2
        )
    )


def _compute_tree_stats(forest: BaggedForest, block: pa.Table) -> pa.Table:
    """For each tree, compute the ensemble loss up to that tree and its own loss increase per permuted feature."""
    block = block.sort_by("hash")
    config = forest.growth
    tree_stats = []
    hashes = block["hash"].to_numpy()
    labels = block["label"].to_numpy()
    bins = to_matrix(block["bins"].combine_chunks())
    vote_sums = np.zeros((len(block), config.outputs))
    vote_counts = np.zeros((len(block), 1))
    rng = np.random.default_rng([config.seed, config.trees, block["block"][0].as_py()])
    for tree in range(config.trees):
        oob_idx = np.flatnonzero(config.draws(hashes, tree) == 0)
        oob_bins = bins[oob_idx]
        oob_labels = labels[oob_idx]
        loss_increases = []
        votes = forest.votes(tree, oob_bins)
        for feature in range(bins.shape[1]):
            permuted = oob_bins.copy()
            permuted[:, feature] = rng.permutation(oob_bins[:, feature])
            loss_increases.append(
                _compute_loss(forest, forest.votes(tree, permuted), oob_labels)
                - _compute_loss(forest, votes, oob_labels)
            )
        vote_sums[oob_idx] += votes
        vote_counts[oob_idx] += 1
        scored_idx = np.flatnonzero(vote_counts)
        loss = _compute_loss(
            forest, vote_sums[scored_idx] / vote_counts[scored_idx], labels[scored_idx]
        )
        tree_stats.append(
            (tree, len(block), len(oob_idx), len(scored_idx), loss, loss_increases)
        )
    return pa.table(
        list(map(list, zip(*tree_stats))),
        ["tree", "rows", "left_out", "scored", "forest_loss", "rises"],
    )


@dataclass(frozen=True)
class OutOfBag:
    """A forest and its aggregated out-of-bag statistics. `tallies` has one row per tree and feature."""

    forest: BaggedForest
    tallies: DataFrame

    @classmethod
    def of(
        cls, forest: BaggedForest, df: DataFrame, key: str, block_size: int = 8_192
    ) -> "OutOfBag":
        """Compute out-of-bag statistics for a forest from its training data.

        Rows are hash-partitioned into blocks of about `block_size`. Each block is therefore a random sample, so
        permuting a feature among its out-of-bag rows gives each row the value of a randomly chosen one.
        """
        spark = df.sparkSession
        num_blocks = math.ceil(df.count() / block_size)
        broadcast_forest = broadcast_model(spark, forest)
        blocks = forest.binned(df, key).withColumn(
            "block", F.pmod("hash", F.lit(num_blocks))
        )
        blocks = blocks.repartition(4 * get_target_parallelism(spark), "block").groupBy(
            "block"
        )
        stats = blocks.applyInArrow(
            lambda block: _compute_tree_stats(broadcast_forest.value, block),
            _TREE_STATS_SCHEMA,
        )
        stats = stats.select(
            "*", F.posexplode("rises").alias("feature", "rise")
        ).groupBy("tree", "feature")
        sums = [
            F.sum(name).alias(name)
            for name in ("rows", "left_out", "scored", "forest_loss", "rise")
        ]
        return cls(forest, checkpoint_to_parquet(stats.agg(*sums)))

    def error_curve(self) -> DataFrame:
        """Return the number of rows `scored` by any of the first `tree_count` trees and their mean loss `oob_error`."""
        metric_exprs = (
            "int(tree + 1) AS tree_count",
            "scored",
            "try_divide(forest_loss, scored) AS oob_error",
        )
        return self.tallies.filter("feature = 0").selectExpr(*metric_exprs)

    def summary(self) -> DataFrame:
        """Return one row with `oob_share`, the out-of-bag fraction of (row, tree) pairs, and the final `oob_error`."""
        error_expr = "max_by(try_divide(forest_loss, scored), tree) AS oob_error"
        return self.tallies.filter("feature = 0").selectExpr(
            "sum(left_out) / sum(rows) AS oob_share", error_expr
        )

    def importances(self, feature_names: Sequence[str]) -> DataFrame:
        """Return the permutation `importance`, its `std_error` and its rank (`place`) for each `feature_name`.

        Importance is the increase in a tree's mean loss, averaged over trees. For comparison, `impurity_importance`
        is the feature's share of the impurity decrease on in-bag rows.
        """
        loss_increase = F.zeroifnull(F.try_divide("rise", "left_out"))
        std_error = F.stddev_pop(loss_increase) / math.sqrt(self.forest.growth.trees)
        scores = self.tallies.groupBy("feature").agg(
            F.avg(loss_increase).alias("importance"), std_error.alias("std_error")
        )
        impurity = F.get(
            literal_array(self.forest.impurity_importances().tolist()), "feature"
        ).alias("impurity_importance")
        feature_name = F.get(literal_array(feature_names), "feature").alias(
            "feature_name"
        )
        scores = scores.select(feature_name, "importance", "std_error", impurity)
        return top_k(scores, [F.desc("importance"), "feature_name"], len(feature_names))
