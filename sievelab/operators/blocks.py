"""Dense linear algebra inside tasks.

A table of numbers is handed to NumPy one Arrow batch at a time. Only model-sized summaries leave the tasks, and
they are merged in a second stage if there are many.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName
from sievelab.runtime import checkpoint, has_few_partitions

Block = dict[str, np.ndarray]

_MAX_COLLECTED_SUMMARIES = 64


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_block(batch: pa.RecordBatch) -> Block:
    """A batch's columns as NumPy arrays: matrices for list columns, with NaN for null numbers."""
    return {
        name: (
            to_matrix(column)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for name, column in zip(batch.schema.names, batch.columns, strict=True)
    }


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A partition's rows in consecutive blocks of at most `size`, which bounds what a task holds at once."""
    held, room = [], size
    for batch in batches:
        while batch.num_rows >= room:
            yield pa.concat_batches([*held, batch[:room]])
            held, batch, room = [], batch[room:], size
        held, room = [*held, batch], room - batch.num_rows
    if room < size:
        yield pa.concat_batches(held)


def map_vectors(
    vector: ColumnOrName, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function, row for row, to a column of equally long non-null vectors."""

    @F.arrow_udf("array<double>")
    def mapped(vectors: pa.Array) -> pa.Array:
        return to_list_array(transform(to_matrix(vectors))) if len(vectors) else vectors

    return mapped(vector)


def add(left: Any, right: Any) -> Any:
    """The sum of two numbers or arrays, or of two equally nested lists and tuples of them."""
    if isinstance(left, list | tuple):
        return type(left)(add(a, b) for a, b in zip(left, right, strict=True))
    return left + right


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch([pa.array([cloudpickle.dumps(value)], pa.binary())], ["box"])


def _unpickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(box.as_buffer()) for batch in batches for box in batch.column(0)
    )


def _batches_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (to_block(batch) for batch in batches if batch.num_rows)


def _merged(values: Iterator[Any], merge: Callable) -> Iterator[pa.RecordBatch]:
    for first in values:
        yield _pickle_to_batch(reduce(merge, values, first))


class Blocks:
    """A table seen as blocks of rows, each a dictionary of NumPy arrays."""

    def __init__(self, df: DataFrame, read: Callable = _batches_to_blocks):
        self._df = df
        self._read = read

    def summarise(self, summary: Callable[[Block], Any], merge: Callable = add) -> Any:
        """`summary` of every block, combined by `merge`, in one pass. None if the table is empty."""
        read = self._read
        parts = self._df.mapInArrow(
            lambda batches: _merged(map(summary, read(batches)), merge), "box binary"
        )
        tasks = parts.rdd.getNumPartitions()
        if tasks > _MAX_COLLECTED_SUMMARIES:
            parts = parts.repartition(math.isqrt(tasks))
            parts = parts.mapInArrow(
                lambda batches: _merged(_unpickle_batches(batches), merge), "box binary"
            )
        summaries = [pickle.loads(row.box) for row in parts.collect()]
        return reduce(merge, summaries) if summaries else None

    @contextmanager
    def kept(self) -> Iterator["Blocks"]:
        """The same blocks, converted once and cached, for algorithms that pass over them many times."""
        read = self._read
        packed = self._df.mapInArrow(
            lambda batches: map(_pickle_to_batch, read(batches)), "box binary"
        )
        packed = checkpoint(
            packed.hint("rebalance") if has_few_partitions(self._df) else packed
        ).persist()
        try:
            yield Blocks(packed, _unpickle_batches)
        finally:
            packed.unpersist()
