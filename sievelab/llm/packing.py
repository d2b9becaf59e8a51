"""Packing related documents into training sequences by BM25 retrieval (compare Zhao et al. 2024).

Documents are routed to shards by the MinHash of their words, so those that share vocabulary tend to meet. Every
shard has an inverted index, weighted by statistics of the whole corpus. A seed document asks it for unused
neighbours, which fill the seed's window best first. The one that overflows is cut and seeds the next window, so
only a shard's last window needs padding. Shards own their documents, so no two tasks compete for one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievelab.llm.arrays import (
    sizes_to_bounds,
    count_pairs,
    from_binary,
    iter_batch_slices,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
    to_binary,
)
from sievelab.llm.byte_bpe import Encoder, Spelling, get_token_id_dtype
from sievelab.llm.tasks import (
    VECTOR_ROWS_SCHEMA,
    limit_arrow_batch_size,
    cache_per_worker,
    vector_to_rows,
    sum_vectors,
    sanitize_text,
)
from sievelab.runtime import checkpoint_to_parquet, eager_shuffle_cleanup

TERM_BITS = 20
NUM_TOPICS = 2**16
SEQUENCES_PER_SHARD = 2**32
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_TOKENIZED_SCHEMA = (
    f"doc_id long, ids binary, tokens long, topic long, {VECTOR_ROWS_SCHEMA}"
)
_MAX_IDS_PER_BATCH = 2**15
# Adding a full row costs as much as a fixed number of postings, plus one for this share of its columns.
_POSTINGS_PER_CALL = 64
_COMMON_TERM_FRACTION = 1 / 8
_BLOCK_SIZE = 8
_STALE_FRACTION = 1 / 3
_MIN_STALE_COUNT = 100
_MAX_SINGLE_SELECTIONS = 8
_SORT_BATCH_SIZE = 16


@dataclass(frozen=True)
class RetrievalConfig:
    """BM25's `k1` and `b`. A query is all of a seed's terms."""

    k1: float = 1.2
    b: float = 0.75


class InvertedIndex:
    """BM25 over one shard, whose documents drop out as they are used. They are rows of `terms`, cut by `bounds`.

    Every document's terms are added in the same order, so copies tie exactly.
    """

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        how: RetrievalConfig,
    ):
        terms, holders, counts = count_pairs(terms, bounds_to_row_indices(bounds))
        damping = how.k1 * (1 - how.b + how.b * np.diff(bounds) / mean_length)
        lists = find_run_bounds(terms)
        impacts = (idf[terms[lists[:-1]]] * (how.k1 + 1)).repeat(np.diff(lists))
        impacts *= counts
        impacts /= damping[holders] + counts
        self._bounds = sizes_to_bounds(
            np.bincount(holders, minlength=len(damping))
        ).tolist()
        terms = bounds_to_row_indices(lists)
        holders = holders.astype(np.min_scalar_type(len(damping)))
        self._terms = terms[holders.argsort(kind="stable")]
        self._term_count = len(lists) - 1
        self._postings = terms, holders, impacts
        self.unused = np.ones(len(damping), dtype=bool)
        self._lay_out()

    def _lay_out(self) -> None:
        """Give each unused document a column. A common term gets a full row, which adds up faster than a list.

        The other lists are padded with zeros to whole blocks, so that a query fetches many postings at a time.
        """
        terms, holders, impacts = self._postings
        self._documents, self._stale = np.flatnonzero(self.unused), 0
        columns = (self.unused.cumsum() - 1).astype(holders.dtype).take(holders)
        sizes = np.bincount(terms, minlength=self._term_count)
        common = sizes > _POSTINGS_PER_CALL + _COMMON_TERM_FRACTION * len(
            self._documents
        )
        self._row_numbers, in_row = np.where(
            common, common.cumsum(dtype=np.int32) - 1, -1
        ), common.repeat(sizes)
        rows = np.zeros((common.sum(), len(self._documents)))
        rows[np.arange(len(rows)).repeat(sizes[common]), columns[in_row]] = impacts[
            in_row
        ]
        self._rows = list(rows)

        sizes[common] = 0
        self._first_blocks = sizes_to_bounds(-(-sizes // _BLOCK_SIZE))
        slots = concat_ranges(self._first_blocks[:-1] * _BLOCK_SIZE, sizes)
        shape = (self._first_blocks[-1], _BLOCK_SIZE)
        # The type is not taken from `impacts`: one that was unpickled with a broadcast makes `np.add.at` far slower.
        self._columns, self._impacts = np.zeros(shape, columns.dtype), np.zeros(shape)
        self._columns.ravel()[slots], self._impacts.ravel()[slots] = (
            columns[~in_row],
            impacts[~in_row],
        )

    def use(self, document: int) -> None:
        self.unused[document] = False
        self._stale += 1

    def _scores(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that have a column, and their scores for a seed's query; used ones score 0."""
        if self._stale > max(_STALE_FRACTION * len(self._documents), _MIN_STALE_COUNT):
            kept = np.flatnonzero(self.unused.take(self._postings[1]))
            self._postings = tuple(values.take(kept) for values in self._postings)
            self._lay_out()
        query = self._terms[self._bounds[seed] : self._bounds[seed + 1]]
        scores = np.zeros(len(self._documents))
        rows = self._row_numbers.take(query)
        for row in rows[rows >= 0].tolist():
            scores += self._rows[row]
        firsts = self._first_blocks.take(query)
        blocks = concat_ranges(firsts, self._first_blocks[1:].take(query) - firsts)
        columns = self._columns.take(blocks, axis=0).ravel().astype(np.intp)
        np.add.at(scores, columns, self._impacts.take(blocks, axis=0).ravel())
        return self._documents, scores * self.unused.take(self._documents)

    def ranked(self, seed: int) -> Iterator[int]:
        """The unused documents that match a used one's query, best first and ties in order.

        Nearly all match and few are needed, so they are sorted only as far as they are read.
        """
        documents, scores = self._scores(seed)
        for _ in range(min(_MAX_SINGLE_SELECTIONS, len(scores))):
            if scores[best := scores.argmax()] <= 0:
                return
            yield int(documents[best])
            scores[best] = 0
        count = _SORT_BATCH_SIZE
        while scores.max(initial=0) > 0:
            floor = np.partition(scores, -count)[-count] if count < len(scores) else 0
            best = np.flatnonzero((scores >= floor) & (scores > 0))
            yield from map(int, documents[best[(-scores[best]).argsort(kind="stable")]])
            scores[best], count = 0, count * _SORT_BATCH_SIZE

    def neighbours(self, seed: int) -> np.ndarray:
        """The whole ranking for a seed."""
        return np.fromiter(self.ranked(seed), np.int64)


def compute_packing_order(
    index: InvertedIndex, lengths: list[int], window: int
) -> np.ndarray:
    """The order in which documents fill consecutive windows. Where a seed has no neighbour, the next unused goes on."""
    order, filled = [], 0
    spare = (document for document in range(len(lengths)) if index.unused[document])
    while len(order) < len(lengths):
        found = index.ranked(order[-1]) if order else ()
        first = next(chain(found, spare))
        for document in chain([first], found):
            index.use(document)
            order.append(document)
            filled += lengths[document]
            if filled >= window:
                filled %= window
                break
    return np.array(order)


def _hash_words(
    spelling: Spelling, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = [], []
    for rows in iter_batch_slices(np.diff(bounds), _MAX_IDS_PER_BATCH):
        own = bounds[rows.start : rows.stop + 1]
        words, word_bounds = spelling.words(ids[own[0] : own[-1]], own - own[0])
        hashes.append(words)
        sizes.append(np.diff(word_bounds))
    return np.concatenate(hashes), sizes_to_bounds(np.concatenate(sizes))


def _terms(
    spelling: Spelling, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = _hash_words(spelling, ids, bounds)
    return (hashes >> (64 - TERM_BITS)).view(np.int64), bounds


def _iter_document_terms(
    hashes: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Each term once for every document that holds it. So few documents go at a time that a pair fits 32 bits."""
    row_bits = 32 - TERM_BITS
    for first in range(0, len(bounds) - 1, 2**row_bits):
        own = bounds[first : first + 2**row_bits + 1]
        pairs = (hashes[own[0] : own[-1]] >> (64 - TERM_BITS)).astype(
            np.uint32
        ) << row_bits
        pairs |= np.arange(len(own) - 1, dtype=np.uint32).repeat(np.diff(own))
        pairs.sort()
        yield pairs.take(find_run_bounds(pairs)[:-1]) >> row_bits


def _tokenize_documents(
    docs: DataFrame, definition: str, spelling: Spelling, end_id: int
) -> tuple[DataFrame, DataFrame]:
    """Two parts of one saved table, so that the words are hashed once for both.

    The documents have `doc_id`, `ids`, their number `tokens`, and the `topic` that routes them. The tallies are each
    task's vector of the holders of every term, followed by its numbers of documents and of words.
    """
    encoder = cache_per_worker(docs.sparkSession, Encoder, definition)
    columns = StructType.fromDDL(_TOKENIZED_SCHEMA)
    schema = to_arrow_schema(columns)

    def widened(some: pa.RecordBatch) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(len(some), field.type) for field in schema}
        return pa.record_batch(
            nulls | dict(zip(some.column_names, some.columns, strict=True))
        )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(2**TERM_BITS + 2, np.int64)
        for batch in batches:
            ids, bounds = encoder().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            hashes, word_bounds = _hash_words(spelling, ids, bounds)
            for terms in _iter_document_terms(hashes, word_bounds):
                np.add.at(tally, terms.astype(np.intp), 1)
            tally[-2:] += len(batch), len(hashes)
            least = np.full(len(batch), np.iinfo(np.uint64).max)
            worded = np.flatnonzero(np.diff(word_bounds))
            least[worded] = np.minimum.reduceat(hashes, word_bounds[worded])
            found = {
                "ids": to_binary(ids, bounds),
                "tokens": np.diff(bounds),
                "topic": (least % NUM_TOPICS).view(np.int64),
            }
            yield widened(pa.record_batch({"doc_id": batch["doc_id"]} | found))
        if tally[-2]:
            yield widened(vector_to_rows(tally))

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    saved = checkpoint_to_parquet(
        texts.mapInArrow(encoded, columns), compression="zstd"
    )
    return (
        saved.where("start IS NULL").drop("start", "values"),
        saved.select("start", "values").dropna(),
    )


def _compute_corpus_statistics(tallies: DataFrame) -> tuple[np.ndarray, float]:
    """Every hashed term's inverse document frequency, and the mean number of words, over all documents."""
    with eager_shuffle_cleanup(tallies.sparkSession):
        counts = sum_vectors(tallies, 2**TERM_BITS + 2)
    holders, (documents, words) = counts[:-2], counts[-2:]
    return np.log1p((documents - holders + 0.5) / (holders + 0.5)), max(words, 1) / max(
        documents, 1
    )


def _assign_shards(tokenised: DataFrame, shard_tokens: int) -> DataFrame:
    """Lay the topics end to end, each as long as its tokens, and put every document at a hashed point of its own.

    Equal stretches of that line are the shards: small topics share one, and a huge topic spreads over many.
    """
    topics = (
        tokenised.groupBy("topic")
        .agg(F.sum("tokens").alias("span"))
        .toArrow()
        .sort_by("topic")
    )
    topics = topics.append_column(
        "origin", pa.array(sizes_to_bounds(topics["span"].to_numpy())[:-1])
    )
    placed = tokenised.join(
        F.broadcast(tokenised.sparkSession.createDataFrame(topics)), "topic"
    )
    shard = F.expr(f"(origin + pmod(xxhash64(doc_id, ids), span)) div {shard_tokens}")
    return placed.select(shard.alias("shard"), "doc_id", "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 2**22,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Cut `docs` (`doc_id`, `text`) into pieces that fill sequences of `window` tokens.

    A document is its ids under a byte-level BPE tokenizer, then `end_id`; `doc_tokens` counts them. A piece is
    `length` of them from `start` on, held in `ids` as little-endian 32-bit numbers, and lies at `offset` in the
    sequence `sequence_id`. Sequence ids have gaps. The result does not depend on the layout of the table.

    A null or empty text is the end id alone, and a long one runs on through consecutive sequences. Equally good
    neighbours go by id. Every row is packed, also one that is repeated or has no id; other columns are ignored.
    An empty table gives an empty table.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    spelling = Spelling.of(definition)
    if not 0 <= end_id < len(spelling.hash):
        raise ValueError(f"The tokenizer has no id {end_id}.")
    tokenised, tallies = _tokenize_documents(docs, definition, spelling, end_id)
    statistics = docs.sparkSession.sparkContext.broadcast(
        _compute_corpus_statistics(tallies)
    )

    def packed(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, bounds = from_binary(shard["ids"], get_token_id_dtype(len(spelling.hash)))
        index = InvertedIndex(
            *_terms(spelling, ids, bounds), *statistics.value, retrieval
        )
        shard = shard.take(
            compute_packing_order(index, np.diff(bounds).tolist(), window)
        )
        ids, bounds = from_binary(shard["ids"], ids.dtype)
        cuts = np.union1d(bounds, np.arange(0, len(ids), window))
        starts = cuts[:-1]
        rows = np.searchsorted(bounds, starts, side="right") - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": starts - bounds[rows],
                "length": np.diff(cuts),
                "doc_tokens": np.diff(bounds)[rows],
                "sequence_id": shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
                + starts // window,
                "offset": starts % window,
                "ids": to_binary(ids.astype("<u4"), cuts),
            }
        )

    return (
        _assign_shards(tokenised, shard_tokens)
        .groupBy("shard")
        .applyInArrow(packed, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Per `sequence_id`: its unpadded `ids`, and the `doc_ids` and `offsets` of its pieces for attention masks."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda joined, more: F.concat(joined, more)
    )
    sequences = pieces.groupBy("sequence_id").agg(ordered)
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )
