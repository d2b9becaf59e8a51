"""Detect toxic passages as maximal-scoring segments of words.

Each word is scored by its log-odds of appearing in toxic rather than clean text, smoothed with a Dirichlet prior
(Monroe et al. 2008). Ordinary words score slightly below zero, so a segment only scores highly where toxic words are
close together. A single linear scan finds all maximal segments (Ruzzo and Tompa 1999). In clean text, the number of
segments scoring at least `s` decays as `exp(-decay * s)` and grows with text length (Karlin and Altschul 1990). This
null model is fitted to the clean examples and determines which segments are significant, so text length alone causes
neither false negatives nor false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import bounds_to_row_indices, to_list, to_struct
from sievelab.llm.supervision import (
    CALIBRATION_FOLDS,
    MAX_EXAMPLES,
    Calibration,
    sample_labelled_texts,
)
from sievelab.llm.tasks import sanitize_text, with_computed_columns
from sievelab.llm.words import CharacterBatch, Words, iter_character_batches
from sievelab.runtime import collect_bounded, delete_checkpoints, checkpoint_to_parquet

STEM_LENGTH = 4
OUTPUT_SCHEMA = (
    "score double, evidence double, n_words long, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)

_CONTEXT_BITS = 63


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and total score of every maximal-scoring segment, in order.

    A maximal segment starts and ends on a positive score, so only those positions are scanned. Each segment links to
    the nearest earlier one that starts at a lower cumulative score, which keeps the search linear.
    """
    prefix_sums = np.concatenate([[0.0], scores.cumsum()])
    positive = np.flatnonzero(scores > 0)
    firsts, lasts, lows, highs, links = segment_columns = [], [], [], [], []
    for last, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        first, link = last, len(firsts) - 1
        while True:
            while link >= 0 and lows[link] >= low:
                link = links[link]
            if link < 0 or highs[link] >= high:
                break
            merge_start, first, low, link = link, firsts[link], lows[link], links[link]
            for column in segment_columns:
                del column[merge_start:]
        for column, value in zip(segment_columns, (first, last, low, high, link)):
            column.append(value)
    return [
        (first, last, high - low)
        for first, last, low, high in zip(firsts, lasts, lows, highs)
    ]


def _compute_token_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return hash keys for each word (even) and its stem (odd). Stems let unseen forms of a toxic word be scored."""
    return (
        words.hashes().view(np.int64) & ~1,
        words.hashes(STEM_LENGTH).view(np.int64) | 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens by label, counting each word once per text.

    `contexts` is a bitmap of the words that precede the token in toxic texts.
    """
    for batch in batches:
        for label in np.unique(batch["label"]).tolist():
            token_keys, context_bits = [], []
            for characters in iter_character_batches(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                words = Words.of(characters)
                (word_keys, stem_keys), rows = _compute_token_keys(
                    words
                ), bounds_to_row_indices(words.bounds)
                first_indices = np.unique(word_keys + rows, return_index=True)[1]
                prev_keys = np.where(
                    first_indices > words.bounds[rows[first_indices]],
                    word_keys[first_indices - 1],
                    0,
                )
                token_keys += [word_keys[first_indices], stem_keys[first_indices]]
                context_bits += 2 * [label << (prev_keys >> 32) % _CONTEXT_BITS]
            tokens, inverse, counts = np.unique(
                np.concatenate(token_keys), return_inverse=True, return_counts=True
            )
            contexts = np.zeros(len(tokens), np.int64)
            np.bitwise_or.at(contexts, inverse, np.concatenate(context_bits))
            counts_by_label = {"toxic": counts * label, "clean": counts * (1 - label)}
            yield pa.record_batch(
                {"token": tokens, "contexts": contexts} | counts_by_label
            )


@dataclass(frozen=True)
class Lexicon:
    """Sorted `tokens` with their `log_odds`. `other` is the pooled log-odds of all out-of-vocabulary words."""

    tokens: np.ndarray
    log_odds: np.ndarray
    other: float

    @classmethod
    def fit(
        cls, examples: DataFrame, prior: float, min_log_odds: float, max_tokens: int
    ) -> "Lexicon":
        counts = examples.mapInArrow(
            _count_tokens, "token long, contexts long, toxic long, clean long"
        )
        aggs = (
            F.bit_or("contexts").alias("contexts"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        counts = checkpoint_to_parquet(counts.groupBy("token").agg(*aggs))
        num_tokens, total_toxic, total_clean = counts.agg(
            F.count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        rows, other = [], -1.0
        if total_toxic and total_clean:
            # Near-duplicates of one toxic text would make its harmless rare words look toxic. They also repeat the
            # preceding word, so cap each token's count at its number of distinct preceding words, estimated from the
            # bitmap by linear counting.
            unset_fraction = 1 - F.bit_count("contexts") / _CONTEXT_BITS
            toxic = F.least(
                "toxic",
                F.when(unset_fraction > 0, -_CONTEXT_BITS * F.log(unset_fraction)),
            )
            clean = F.col("clean")
            toxic_fraction = total_toxic / (total_toxic + total_clean)
            log_odds = F.log(
                (toxic / toxic_fraction + prior)
                / (clean / (1 - toxic_fraction) + prior)
            )
            likelihood_ratio = sum(
                F.when(
                    count > 0, count * F.log(count / ((toxic + clean) * expected))
                ).otherwise(0.0)
                for count, expected in [
                    (toxic, toxic_fraction),
                    (clean, 1 - toxic_fraction),
                ]
            )
            # Correct for multiple testing: fewer than one token is expected to pass this threshold by chance.
            significant = counts.filter(
                (log_odds >= min_log_odds) & (likelihood_ratio >= math.log(num_tokens))
            )
            rows = sorted(
                collect_bounded(
                    significant.withColumn("log_odds", log_odds),
                    max_tokens,
                    "toxic tokens",
                )
            )
            other = math.log(
                (
                    (total_toxic - sum(row.toxic for row in rows)) / toxic_fraction
                    + prior
                )
                / (
                    (total_clean - sum(row.clean for row in rows))
                    / (1 - toxic_fraction)
                    + prior
                )
            )
        delete_checkpoints(counts)
        return cls(
            np.array([row.token for row in rows], np.int64),
            np.array([row.log_odds for row in rows]),
            other,
        )

    def scores(self, words: Words) -> np.ndarray:
        """Look up the log-odds of each word, falling back to its stem and then to `other`."""
        scores = np.full(len(words.starts), self.other)
        prefilter = np.zeros(2**18, dtype=bool)
        prefilter[self.tokens >> 46] = True
        for tokens in reversed(_compute_token_keys(words)):
            candidates = np.flatnonzero(prefilter[tokens >> 46])
            indices = np.searchsorted(self.tokens, tokens[candidates], side="right") - 1
            hits = self.tokens[indices] == tokens[candidates]
            scores[candidates[hits]] = self.log_odds[indices[hits]]
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic passage detector that tests segment scores against a null model of clean text.

    A clean text of `n` words is expected to have `n * exp(log_rate - decay * s)` segments scoring at least `s`.
    """

    lexicon: Lexicon
    log_rate: float = 0.0
    decay: float = 1.0
    significance: float = 1.0
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        prior: float = 1.0,
        min_log_odds: float = 1.0,
        significance: float = 0.05,
        max_examples: int = MAX_EXAMPLES,
        max_tokens: int = 1_000_000,
        folds: int = CALIBRATION_FOLDS,
    ) -> "ToxicityModel":
        """Train on the `docs` (`doc_id`, `text`) that have a match in `labels` (`doc_id`, `label`; 1 is toxic).

        At most `max_examples` labelled documents are sampled. `prior` is the Dirichlet pseudo-count per token, split
        between the classes in proportion to their sizes. A token enters the lexicon if its log-odds are significant
        and at least `min_log_odds`; more than `max_tokens` such tokens raise an error. A segment is reported as a
        passage if its p-value, relative to clean text of the same length, is at most `significance`. Evidence is
        mapped to a score by a calibration cross-fitted over `folds` folds. If either class has no examples, the model
        finds no passages and gives every text the same score.
        """

        def fit_uncalibrated(train_df: DataFrame) -> ToxicityModel:
            model = cls(Lexicon.fit(train_df, prior, min_log_odds, max_tokens))
            excess = F.aggregate(
                "passages.log_odds",
                F.lit(0.0),
                lambda acc, score: acc + score - min_log_odds,
            )
            totals = [
                F.zeroifnull(F.sum(value)) + 1
                for value in (F.size("passages"), excess, "n_words")
            ]
            num_segments, excess, num_words = (
                model.score(train_df.filter("label = 0")).agg(*totals).first()
            )
            decay = num_segments / excess
            log_rate = math.log(num_segments / num_words) + decay * min_log_odds
            return replace(
                model, log_rate=log_rate, decay=decay, significance=significance
            )

        def fit_and_score(
            train_df: DataFrame, holdout_df: DataFrame
        ) -> tuple[np.ndarray, np.ndarray]:
            scored = (
                fit_uncalibrated(train_df)
                .score(holdout_df)
                .select("evidence", "label")
                .toArrow()
            )
            return np.log1p(scored["evidence"]), scored["label"].to_numpy()

        examples = sample_labelled_texts(docs, labels, max_examples)
        model = fit_uncalibrated(examples)
        calibration = Calibration.cross_fit(
            examples, F.xxhash64("text"), folds, fit_and_score
        )
        delete_checkpoints(examples)
        return replace(model, calibration=calibration)

    def _scored(self, characters: CharacterBatch) -> pa.StructArray:
        words = Words.of(characters)
        scores = self.lexicon.scores(words)
        lengths = np.diff(words.bounds)
        bounds = words.bounds.tolist()
        segments = [
            (row, bounds[row] + first, bounds[row] + last, total)
            for row in np.unique(
                bounds_to_row_indices(words.bounds)[scores > 0]
            ).tolist()
            for first, last, total in find_maximal_segments(
                scores[bounds[row] : bounds[row + 1]]
            )
        ]
        segments = np.array(
            segments, [("row", int), ("first", int), ("last", int), ("total", float)]
        )
        neg_log_e_values = (
            self.decay * segments["total"]
            - self.log_rate
            - np.log(lengths[segments["row"]])
        )
        p_values = -np.expm1(-np.exp(-neg_log_e_values))
        significant = p_values <= self.significance
        rows, firsts, lasts, totals = (
            segments[name][significant] for name in segments.dtype.names
        )
        evidence = np.bincount(
            rows, np.maximum(neg_log_e_values[significant], 0), len(characters)
        ).astype(float)
        passages = to_struct(
            start=words.starts[firsts] - characters.bounds[rows],
            end=words.ends[lasts] - characters.bounds[rows],
            log_odds=totals,
            p_value=p_values[significant],
        )
        return to_struct(
            score=self.calibration(np.log1p(evidence)),
            evidence=evidence,
            n_words=lengths,
            passages=to_list(
                passages, np.searchsorted(rows, np.arange(len(characters) + 1))
            ),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each row's significant `passages`, their summed `evidence`, `n_words`, and a `score` from 0 to 1.

        A passage spans the code points from `start` (inclusive) to `end` (exclusive). Its evidence is the negative log
        of its E-value, the number of such segments expected by chance. Null and empty texts get the same score as any
        other text without passages. Rows are scored independently, without truncation or deduplication. Empty input
        returns an empty DataFrame, and existing columns with the same names as the output columns are replaced.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            return pa.concat_arrays(
                [
                    self._scored(characters)
                    for characters in iter_character_batches(texts)
                ]
            )

        return with_computed_columns(
            docs, score_batch, OUTPUT_SCHEMA, sanitize_text(text_col)
        )
