"""A sparse matrix that is partitioned once so iterative solvers can repeatedly multiply it by a table of vectors."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import partition_by_range
from sievelab.runtime import (
    pinned,
    delete_checkpoints,
    checkpoint_to_parquet,
    using_setting,
)

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_TASK = 128 * 2**20
_ENTRIES_PER_CHUNK = 2**22


@dataclass(frozen=True)
class SparseMatrix:
    """Matrix `entries` keyed by `row` and `col`, range-partitioned into equal chunks. A skewed row spans several.

    `needs` lists the columns that each chunk references, or is None if the vectors are small enough to broadcast.
    """

    entries: DataFrame
    needs: DataFrame | None

    def with_vectors(self, vectors: DataFrame) -> DataFrame:
        """Join each entry to the vector for its column. `vectors` has an `id` followed by double columns.

        The entries are never shuffled: each vector is sent once to every chunk that references it. The result stays
        partitioned by chunk, so a sum by `row` is almost entirely aggregated map-side.
        """
        vectors = vectors.withColumnRenamed("id", "col")
        if self.needs is None:
            return self.entries.join(F.broadcast(vectors), "col")
        chunk_vectors = lookup_join(self.needs, vectors, ["col"], "inner")
        chunk_vectors = chunk_vectors.repartitionById(
            max(self.entries.rdd.getNumPartitions(), 1), "_chunk"
        )
        return self.entries.join(chunk_vectors.hint("merge"), ["_chunk", "col"])


def partition_entries(
    entries: DataFrame, size: int, bytes_per_vector: int = 8
) -> DataFrame:
    """Range-partition `size` entries by `row` and `col`.

    A task reads one chunk and up to one vector per entry, so the chunk count is chosen to bound both.
    """
    num_chunks = math.ceil(
        size * max(1 / _ENTRIES_PER_CHUNK, bytes_per_vector / BYTES_PER_TASK)
    )
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return partition_by_range(
        entries,
        ["row", "col"],
        max(num_chunks, parallelism) if num_chunks > 1 else None,
    )


@contextmanager
def laid_out(
    chunks: DataFrame, vector_bytes: int, broadcast_bytes: int = BROADCAST_BYTES
) -> Iterator[SparseMatrix]:
    """Yield a matrix of `partition_by_range` output, prepared for joins with vectors totalling `vector_bytes`."""
    if vector_bytes <= broadcast_bytes:
        yield SparseMatrix(chunks, None)
        return
    chunk_columns = checkpoint_to_parquet(chunks.select("_chunk", "col").distinct())
    # By default, Spark reshuffles both sides of a join unless they are partitioned by all of the join keys.
    with using_setting(
        chunks.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        with pinned(chunks, "_chunk", numbered=True) as entries:
            yield SparseMatrix(entries, chunk_columns)
    delete_checkpoints(chunk_columns)
