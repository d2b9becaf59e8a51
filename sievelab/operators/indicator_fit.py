"""Regularised logistic regression on rows with a 0/1 `label` and the `indices` of their active binary features.

Rows are packed into blocks once and are not reshuffled between iterations. The same optimiser is used for every model
size. Only the weight storage differs: either a single vector sent to all blocks, or a sharded table from which each
block receives only the weights it uses.
"""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.blocks import Block, Blocks, rebatch
from sievelab.operators.indicator_solvers import Solver, SolverPass
from sievelab.operators.joins import lookup_join
from sievelab.runtime import (
    checkpoint,
    pinned,
    delete_checkpoints,
    checkpoint_to_parquet,
)

_ROWS_PER_BLOCK = 2**15
_VALUES_PER_SLICE = 2**13
_MOST_VALUES_FETCHED = 2**17
_MESSAGE_SCHEMA = "block bigint, shard bigint, box binary"


def _unpickle_rows(rows: pa.Table | pa.RecordBatch) -> list:
    return [pickle.loads(payload.as_buffer()) for payload in rows["box"]]


def _unpickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (value for batch in batches for value in _unpickle_rows(batch))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into pickled blocks of `labels`, row `sizes`, distinct `features` and their dictionary `codes`."""
    for batch in rebatch(batches, _ROWS_PER_BLOCK):
        features, codes = np.unique(
            batch["indices"].flatten().to_numpy(), return_inverse=True
        )
        sizes = batch["indices"].value_lengths().to_numpy()
        block = {
            "labels": batch["label"].to_numpy(),
            "sizes": sizes,
            "features": features,
            "codes": codes.astype("i4"),
        }
        yield pa.record_batch({"box": [pickle.dumps(block)]})


def _sum_task_vectors(
    examples: DataFrame, share: Callable[[Iterator[Block]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `share` computes for each partition.

    The reduction runs on the executors unless the vectors are small enough to collect to the driver.
    """
    if examples.rdd.getNumPartitions() * size <= _MOST_VALUES_FETCHED:
        return Blocks(examples, lambda batches: [_unpickle_batches(batches)]).summarise(
            share
        )
    offsets = np.arange(0, size, _VALUES_PER_SLICE)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = np.split(share(_unpickle_batches(batches)), offsets[1:])
        yield pa.record_batch(
            {"start": offsets, "box": list(map(pickle.dumps, slices))}
        )

    def sum_slices(slices: pa.Table) -> pa.Table:
        return pa.table(
            {
                "start": slices["start"][:1],
                "box": [pickle.dumps(sum(_unpickle_rows(slices.sort_by("task"))))],
            }
        )

    slices = examples.mapInArrow(compute_slices, "start bigint, box binary").withColumn(
        "task", F.spark_partition_id()
    )
    totals = (
        slices.groupBy("start")
        .applyInArrow(sum_slices, "start bigint, box binary")
        .collect()
    )
    return np.concatenate([pickle.loads(row.box) for row in sorted(totals)])


def _fit_as_vector(
    examples: DataFrame, size: int, count: int, solver: Solver
) -> DataFrame:
    basis = np.zeros((1, size))

    def run_pass(solver_pass: SolverPass) -> tuple:
        nonlocal basis
        trial_weights = solver_pass.trial(basis, 0)

        def compute_gradient_and_loss(blocks: Iterator[Block]) -> np.ndarray:
            total_loss, gradient = 0.0, np.zeros(size)
            for block in blocks:
                block_loss, block_gradient = solver_pass.measure(
                    block, trial_weights[block["features"]]
                )
                total_loss += block_loss
                gradient[block["features"]] += block_gradient
            return np.append(gradient, total_loss)

        sums = _sum_task_vectors(examples, compute_gradient_and_loss, size + 1)
        basis, summary = solver_pass.update(basis, 0, sums[-1], sums[:-1])
        return summary

    examples.persist()
    try:
        coefficients = solver.solve(run_pass, count)
    finally:
        examples.unpersist()
    return examples.sparkSession.createDataFrame(
        pa.table({"feature": np.arange(size), "weight": coefficients @ basis})
    )


def _fit_as_table(
    examples: DataFrame, size: int, count: int, solver: Solver, shard_size: int
) -> DataFrame:
    def split_by_shard(
        features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        shard_ids, offsets = np.unique(features // shard_size, return_index=True)
        return shard_ids, list(
            zip(
                np.split(features % shard_size, offsets[1:]),
                np.split(values, offsets[1:]),
            )
        )

    def decode_basis(shard: pa.Table) -> np.ndarray:
        width = min(shard_size, size - shard["shard"][0].as_py() * shard_size)
        return np.frombuffer(shard["basis"][0].as_py() or bytes(8 * width)).reshape(
            -1, width
        )

    def build_weight_requests(rows: pa.Table) -> pa.Table:
        (block,) = _unpickle_rows(rows)
        shard_ids, slices = split_by_shard(block["features"], block["features"])
        payloads = [pickle.dumps(local_indices) for local_indices, _ in slices]
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(shard_ids)),
                "shard": shard_ids,
                "box": payloads,
            }
        )

    def run_pass(solver_pass: SolverPass) -> tuple:
        nonlocal state

        def compute_block_gradient(
            rows: pa.Table, weight_messages: pa.Table
        ) -> pa.Table:
            (block,) = _unpickle_rows(rows)
            loss, gradient = solver_pass.measure(
                block, np.concatenate(_unpickle_rows(weight_messages.sort_by("shard")))
            )
            shard_ids, slices = split_by_shard(block["features"], gradient)
            payloads = [
                pickle.dumps((0.0 if i else loss, *shard_slice))
                for i, shard_slice in enumerate(slices)
            ]
            return pa.table(
                {"block": weight_messages["block"], "shard": shard_ids, "box": payloads}
            )

        def serve_weight_requests(shard: pa.Table, requests: pa.Table) -> pa.Table:
            trial_weights = solver_pass.trial(
                decode_basis(shard), shard["shard"][0].as_py() * shard_size
            )
            payloads = pa.array(
                [
                    pickle.dumps(trial_weights[local_indices])
                    for local_indices in _unpickle_rows(requests)
                ],
                pa.binary(),
            )
            return requests.select(["block", "shard"]).append_column("box", payloads)

        def update_shard(shard: pa.Table, gradient_messages: pa.Table) -> pa.Table:
            basis, (losses, local_indices, block_gradients) = decode_basis(shard), zip(
                *_unpickle_rows(gradient_messages.sort_by("block"))
            )
            gradient = np.bincount(
                np.concatenate(local_indices),
                np.concatenate(block_gradients),
                basis.shape[1],
            )
            basis, summary = solver_pass.update(
                basis, shard["shard"][0].as_py() * shard_size, sum(losses), gradient
            )
            return pa.table(
                {
                    "shard": shard["shard"],
                    "basis": [basis.tobytes()],
                    "box": [pickle.dumps(summary)],
                }
            )

        shards = state.select("shard", "basis")
        weight_messages = (
            shards.groupBy("shard")
            .cogroup(weight_requests.groupBy("shard"))
            .applyInArrow(serve_weight_requests, _MESSAGE_SCHEMA)
        )
        gradient_messages = (
            blocks.groupBy("block")
            .cogroup(weight_messages.groupBy("block"))
            .applyInArrow(compute_block_gradient, _MESSAGE_SCHEMA)
        )
        shards_with_gradients = shards.groupBy("shard").cogroup(
            gradient_messages.groupBy("shard")
        )
        previous_state, state = state, checkpoint_to_parquet(
            shards_with_gradients.applyInArrow(
                update_shard, "shard bigint, basis binary, box binary"
            )
        )
        delete_checkpoints(previous_state)
        return Blocks(state.select("box"), _unpickle_batches).summarise(tuple)

    def compute_shard_weights(shard: pa.Table) -> pa.Table:
        weights = coefficients @ decode_basis(shard)
        features = shard["shard"][0].as_py() * shard_size + np.arange(len(weights))
        return pa.table({"feature": features, "weight": weights})

    state = examples.sparkSession.range(math.ceil(size / shard_size)).selectExpr(
        "id AS shard", "X'' AS basis"
    )
    with pinned(examples, "block") as blocks:
        with pinned(
            checkpoint(
                blocks.groupBy("block").applyInArrow(
                    build_weight_requests, _MESSAGE_SCHEMA
                )
            ),
            "shard",
        ) as weight_requests:
            coefficients = solver.solve(run_pass, count)
    return state.groupBy("shard").applyInArrow(
        compute_shard_weights, "feature bigint, weight double"
    )


def fit_indicators(
    encoded: DataFrame, width: int, solver: Solver, vector_limit: int, shard_size: int
) -> tuple[DataFrame, float]:
    """Fit the model and return a table of `feature_index` and `weight`, along with the intercept.

    Every index below `width` must occur in the input. Up to `vector_limit` weights are stored as a single vector;
    larger models are split into shards of `shard_size`.
    """
    spark = encoded.sparkSession
    rows = encoded.selectExpr(
        "label", "array_prepend(transform(indices, index -> index + 1), 0L) AS indices"
    )
    examples = checkpoint(
        rows.mapInArrow(_pack_blocks, "box binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    count = Blocks(examples, _unpickle_batches).summarise(
        lambda block: len(block["labels"])
    )
    if not count:
        return spark.range(0).selectExpr("id AS feature_index", "0D AS weight"), 0.0
    if width <= vector_limit:
        weights = _fit_as_vector(examples, width + 1, count, solver)
    else:
        weights = _fit_as_table(examples, width + 1, count, solver, shard_size)
    weights = checkpoint_to_parquet(
        weights.selectExpr("feature - 1 AS feature_index", "weight")
    )
    return (
        weights.filter("feature_index >= 0"),
        weights.filter("feature_index < 0").first().weight,
    )


def assign_row_blocks(encoded: DataFrame) -> DataFrame:
    """Add a `_block` id that splits each partition into bounded runs of consecutive rows, and checkpoint the result."""
    return checkpoint(
        encoded.withColumn(
            "_block", F.expr(f"monotonically_increasing_id() div {_ROWS_PER_BLOCK}")
        )
    )


def _row_sums(indices: pa.Array, values: np.ndarray) -> pa.Array:
    end_offsets = indices.value_lengths().to_numpy().cumsum()
    return pa.array(
        np.diff(np.append(0, values.cumsum())[end_offsets], prepend=0), pa.int64()
    )


def with_fixed_point_sums(
    blocks: DataFrame, weights: DataFrame, width: int, vector_limit: int
) -> DataFrame:
    """Replace each row's `indices` with `ticks`, the sum of its features' fixed-point weights.

    `blocks` comes from `assign_row_blocks`, and `weights` has an integer `ticks` value for every `feature_index` below
    `width`. Up to `vector_limit` weights are sent to all tasks as a single vector. Above that limit, a block receives
    each weight it uses once, regardless of how many of its rows contain the feature.
    """
    if width <= vector_limit:
        weight_vector = weights.toArrow().sort_by("feature_index")["ticks"].to_numpy()

        @F.arrow_udf("bigint")
        def sum_weights(indices: pa.Array) -> pa.Array:
            return _row_sums(indices, weight_vector[indices.flatten().to_numpy()])

        return blocks.withColumn("ticks", sum_weights("indices")).drop(
            "indices", "_block"
        )

    def sum_joined_weights(rows: pa.Table, block_weights: pa.Table) -> pa.Table:
        indices = rows["indices"].combine_chunks()
        block_weights = block_weights.sort_by("feature_index")
        positions = np.searchsorted(
            block_weights["feature_index"].to_numpy(), indices.flatten().to_numpy()
        )
        sums = _row_sums(indices, block_weights["ticks"].to_numpy()[positions])
        return rows.drop_columns(["indices", "_block"]).append_column("ticks", sums)

    block_features = blocks.select(
        "_block", F.explode("indices").alias("feature_index")
    ).distinct()
    block_weights = lookup_join(
        block_features, weights, ["feature_index"], "inner"
    ).withColumnRenamed("_block", "asker")
    schema = (
        blocks.drop("indices", "_block")
        .withColumn("ticks", F.lit(None).cast("bigint"))
        .schema
    )
    return (
        blocks.groupBy("_block")
        .cogroup(block_weights.groupBy("asker"))
        .applyInArrow(sum_joined_weights, schema)
    )
