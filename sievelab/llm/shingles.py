"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

Texts are hash-partitioned into blocks. Each block emits its distinct shingles and their local counts, packed into one
row per hash range, and receives the corpus-wide totals in the same order. This pre-aggregation limits skew: even a
very common shingle adds only one entry per block to its range, and no text or document ID is shuffled with it.
"""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    bounds_to_row_indices,
    find_run_bounds,
    to_binary,
)
from sievelab.llm.weighted_minhash import ROUNDING_TOLERANCE, WeightedMinHashSampler
from sievelab.llm.words import Words, iter_character_batches, hash_ngrams
from sievelab.operators.blocks import to_list_array
from sievelab.runtime import get_target_parallelism

PROFILE_SCHEMA = (
    "text_id long, total double, private double, rarity double, size long, leading long, reach double, "
    "shingles binary, weights binary, buckets array<long>"
)

# Well above the rounding error of the cumulative sums. The tolerance can only lengthen a prefix, never shorten it.
_PREFIX_TOLERANCE = 1e-5


class _ShingleBlock:
    """A block's inverted index: (`rows`, `shingles`, `occurrences`) sorted by hash, with shingle bounds in `runs`."""

    def __init__(self, block: pa.Table, shingle_words: int):
        texts_by_id = defaultdict(set)
        for text_id, text in zip(
            block["id"].to_numpy().tolist(), block["text"].to_numpy(), strict=True
        ):
            texts_by_id[text_id].add(text)
        self.ids = np.array(
            sorted(
                text_id for text_id, texts in texts_by_id.items() if None not in texts
            ),
            np.int64,
        )
        texts = [
            min(
                texts_by_id[text_id],
                key=lambda text: hashlib.sha256(text.encode()).digest(),
            )
            for text_id in self.ids.tolist()
        ]

        chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        row_offset = 0
        for characters in iter_character_batches(texts):
            words = Words.of(characters)
            shingles, rows = hash_ngrams(words.hashes(), words.bounds, shingle_words)
            chunks.append((shingles, rows + row_offset))
            row_offset += len(characters)
        shingles, rows = map(np.concatenate, zip(*chunks, strict=True))
        order = np.argsort(shingles, kind="stable")
        shingles, rows = shingles[order], rows[order]
        entry_bounds = find_run_bounds(shingles, rows)
        self.shingles = shingles[entry_bounds[:-1]]
        self.rows = rows[entry_bounds[:-1]]
        self.occurrences = np.diff(entry_bounds)
        self.runs = find_run_bounds(self.shingles)


def _sum_shingle_counts(requests: pa.Table) -> pa.Table:
    shingles, bounds = from_binary(requests["shingles"], np.uint64)
    codes = pd.factorize(shingles)[0]
    totals = np.bincount(codes, from_binary(requests["counts"], np.int32)[0]).astype(
        np.float32
    )
    return requests.select(["block", "range"]).append_column(
        "totals", to_binary(totals[codes], bounds)
    )


def _suffix_sums(weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the inclusive suffix sums of `weights` within each row."""
    prefix_sums = np.append(0, weights.cumsum(dtype=float))
    return prefix_sums[bounds[1:]].repeat(np.diff(bounds)) - prefix_sums[:-1]


def _median_document_frequency(
    block: _ShingleBlock, doc_freqs: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Return the median shingle document frequency of each text selected by `row_mask`, and 1 for all other texts."""
    entries = np.flatnonzero(row_mask[block.rows])
    sorted_keys = np.sort(
        block.rows[entries] << 40 | doc_freqs[entries].astype(np.int64)
    )
    bounds = find_run_bounds(sorted_keys >> 40)
    medians = np.ones(len(row_mask))
    rows, row_medians = np.divmod(sorted_keys[(bounds[:-1] + bounds[1:]) // 2], 2**40)
    medians[rows] = row_medians
    return medians


def build_weighted_profiles(
    texts: DataFrame,
    members: DataFrame,
    *,
    shingle_words: int,
    threshold: float,
    bands: int,
    band_size: int,
    block_bytes: int,
    template_share: float,
) -> DataFrame:
    """Compute weighted shingles and LSH band `buckets` for each distinct text that could have a near-duplicate.

    `texts` has `id` and `text`; `members` has each `id`, its size in `bytes` and the canonical ID of its text
    (`original`). A shingle's weight is `occurrences * (1 + ln(distinct texts / document frequency))`. Only shingles
    shared with another text are stored. `total` also includes the weight of the unshared ones (`private`), and
    `rarity` is the mean weight per occurrence. A text whose shared fraction of the total weight is below `threshold`
    cannot reach that similarity with any other text, so it gets no profile.

    A second profile per text uses capped IDF: the cap is the IDF of the text's median shingle, or that of a shingle
    found in `template_share` of the texts, whichever is greater. The two profile types use different shingle hashes,
    so they never match each other. Each profile has a unique `id` as well as its `text_id`.

    Shingles are sorted by ascending document frequency, in one global order, for prefix filtering (Chaudhuri et al.
    2006). The prefix, of length `leading`, contains the shingles whose suffix sum is at least `threshold` of the total
    weight, so any two texts with that similarity share a prefix shingle. `reach` is the sum of the document
    frequencies in the prefix.
    """
    distinct_count, total_bytes = members.agg(
        F.count_if(F.expr("id = original")), F.sum(F.col("bytes") + 64)
    ).first()
    block_count = max(
        math.ceil((total_bytes or 0) / block_bytes),
        min(get_target_parallelism(texts.sparkSession), distinct_count),
        1,
    )

    def count_block_shingles(rows: pa.Table) -> pa.Table:
        block = _ShingleBlock(rows, shingle_words)
        shingles = block.shingles[block.runs[:-1]]
        range_ids = ((shingles >> 32) * block_count >> 32).view(np.int64)
        bounds = find_run_bounds(range_ids)
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(bounds) - 1),
                "range": range_ids[bounds[:-1]],
                "shingles": to_binary(shingles, bounds),
                "counts": to_binary(np.diff(block.runs).astype(np.int32), bounds),
            }
        )

    def compute_profiles(
        block: _ShingleBlock,
        doc_freqs: np.ndarray,
        effective_freqs: np.ndarray,
        hashes: np.ndarray,
    ) -> pa.Table:
        """Build profiles that identify shingles by `hashes` and compute their IDF from `effective_freqs`."""
        weights = (
            block.occurrences
            * (1 + np.log(distinct_count / effective_freqs.astype(float)))
        ).astype(np.float32)
        occurrence_count, total_weight, private_weight = (
            np.bincount(block.rows, values, len(block.ids)).astype(float)
            for values in (block.occurrences, weights, weights * (doc_freqs == 1))
        )
        is_candidate = (total_weight > 0) & (
            total_weight - private_weight
            >= (threshold - 4 * ROUNDING_TOLERANCE) * total_weight
        )
        shared_entries = np.flatnonzero((doc_freqs > 1) & is_candidate[block.rows])
        shared_entries = shared_entries[
            np.argsort(
                block.rows[shared_entries] << 40
                | doc_freqs[shared_entries].astype(np.int64),
                kind="stable",
            )
        ]
        shingles, weights, bounds = (
            hashes[shared_entries],
            weights[shared_entries],
            find_run_bounds(block.rows[shared_entries]),
        )
        prefix_entries = shared_entries[
            _suffix_sums(weights, bounds)
            >= (threshold - _PREFIX_TOLERANCE)
            * total_weight[block.rows[shared_entries]]
        ]

        # Shingles unique to a text can never match, so collapse them into one placeholder with their combined weight.
        placeholders = np.zeros(len(block.ids), np.uint64)
        np.maximum.at(placeholders, block.rows, hashes * (doc_freqs == 1))
        has_private = private_weight[is_candidate] > 0
        signatures = WeightedMinHashSampler(bands * band_size).signatures(
            np.insert(
                shingles,
                bounds[1:][has_private],
                placeholders[is_candidate][has_private],
            ),
            np.insert(
                weights,
                bounds[1:][has_private],
                private_weight[is_candidate][has_private],
            ),
            bounds + sizes_to_bounds(has_private),
        )
        return pa.table(
            {
                "text_id": block.ids[is_candidate],
                "total": total_weight[is_candidate],
                "private": private_weight[is_candidate],
                "rarity": total_weight[is_candidate] / occurrence_count[is_candidate],
                "size": np.diff(bounds),
                "leading": np.bincount(
                    block.rows[prefix_entries], minlength=len(is_candidate)
                )[is_candidate],
                "reach": np.bincount(
                    block.rows[prefix_entries],
                    doc_freqs[prefix_entries],
                    len(is_candidate),
                ).astype(float)[is_candidate],
                "shingles": to_binary(shingles, bounds),
                "weights": to_binary(weights, bounds),
                "buckets": to_list_array(
                    signatures.reshape(-1, bands, band_size).sum(axis=2).view(np.int64)
                ),
            }
        )

    def build_block_profiles(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        block = _ShingleBlock(rows, shingle_words)
        doc_freqs = from_binary(global_counts.sort_by("range")["totals"], np.float32)[
            0
        ][bounds_to_row_indices(block.runs)]
        is_mostly_shared = (
            np.bincount(block.rows, (doc_freqs > 1) - 0.5, len(block.ids)) >= 0
        )
        doc_freq_floor = np.minimum(
            _median_document_frequency(block, doc_freqs, is_mostly_shared),
            template_share * distinct_count,
        )
        capped_profiles = compute_profiles(
            block,
            doc_freqs,
            np.maximum(doc_freqs, doc_freq_floor[block.rows]),
            ~block.shingles,
        )
        return pa.concat_tables(
            [
                compute_profiles(block, doc_freqs, doc_freqs, block.shingles),
                capped_profiles,
            ]
        )

    # Partition by ID so that exact duplicates do not skew one block. A null-text row is a tombstone that tells its
    # block to skip that duplicate.
    tombstones_df = members.where("id != original").select(
        "id", F.lit(None).cast("string").alias("text")
    )
    blocks_df = texts.unionByName(tombstones_df).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(block_count))
    )
    local_counts_df = blocks_df.groupBy("block").applyInArrow(
        count_block_shingles, "block long, range long, shingles binary, counts binary"
    )
    global_counts_df = local_counts_df.groupBy("range").applyInArrow(
        _sum_shingle_counts, "block long, range long, totals binary"
    )
    profiles_df = (
        blocks_df.groupBy("block")
        .cogroup(global_counts_df.groupBy("block"))
        .applyInArrow(build_block_profiles, PROFILE_SCHEMA)
    )
    return profiles_df.withColumn("id", F.monotonically_increasing_id())
