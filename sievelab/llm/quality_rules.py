"""Rule-based quality filters that reject texts which are statistical outliers for their language.

Each text is summarised by two histograms: one over character classes and one over the language's most frequent words.
Both are compared with the language's reference distributions by Jensen-Shannon distance. The references are estimated
from the corpus, so no word lists or labels are needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import bounds_to_row_indices, to_struct
from sievelab.llm.tasks import (
    limit_arrow_batch_size,
    sanitize_text,
    with_computed_columns,
)
from sievelab.llm.words import CharacterBatch, iter_character_batches, is_word_character
from sievelab.operators.ordering import top_k
from sievelab.runtime import (
    collect_bounded,
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-–—…‘’“”„«»¿¡。、，"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "punctuation",
    "digit",
    "capital",
    "letter",
    "other",
)
OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, compared_with string, class_distance double, word_distance double"
)

# Fixed-point scale. Square roots of frequencies are summed as integers, so the result is independent of sum order.
_PARTS = 2**20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in repeated trigrams.
    The distance limits apply only to texts with at least `class_guard` characters or `word_guard` words respectively.
    Each limit is relaxed by `noise_allowance` times the divergence expected from sampling noise at that text length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    class_guard: int = 200
    word_guard: int = 80
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's relative frequencies of character classes and of common `words`, plus a last bin for other words."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the distance (0 to 1) between each row of `counts` and `reference_probs`, or NaN for an all-zero row."""
    with np.errstate(divide="ignore", invalid="ignore"):
        row_probs = counts / counts.sum(axis=1, keepdims=True)
        mixture = (row_probs + reference_probs) / 2
        kl_terms = sum(
            np.where(probs == 0, 0, probs * np.log2(probs / mixture))
            for probs in (row_probs, reference_probs)
        )
    return np.sqrt(np.clip(kl_terms.sum(axis=1) / 2, 0, 1))


def _classify_character(character: str) -> int:
    matches = [character in charset for charset in (WHITE_SPACE, SYMBOLS, PUNCTUATION)]
    return [
        *matches,
        character.isdigit(),
        character.isupper(),
        is_word_character(character),
        True,
    ].index(True)


def _count_character_classes(characters: CharacterBatch) -> np.ndarray:
    flat_indices = bounds_to_row_indices(characters.bounds) * len(
        CHARACTER_CLASSES
    ) + characters.mapped(_classify_character)
    counts = np.bincount(
        flat_indices, minlength=len(characters) * len(CHARACTER_CLASSES)
    ).reshape(-1, len(CHARACTER_CLASSES))
    counts[:, CHARACTER_CLASSES.index("space")] -= 1
    return counts


def _dictionary_encode(
    string_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of each non-blank element, along with the dictionary."""
    encoded = string_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    return (
        bounds_to_row_indices(string_lists.offsets.to_numpy())[non_blank],
        codes[non_blank],
        encoded.dictionary,
    )


class _TextStats:
    """Character and word statistics for a batch of texts. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array, limits: QualityThresholds):
        self.size = len(texts)
        self.classes = np.concatenate(
            [
                _count_character_classes(characters)
                for characters in iter_character_batches(texts)
            ]
        )
        self.rows, self.codes, raw_vocabulary = _dictionary_encode(
            pc.ascii_split_whitespace(texts)
        )
        self.vocabulary = pc.utf8_trim(pc.utf8_lower(raw_vocabulary), PUNCTUATION)
        self.n_words = np.bincount(self.rows, minlength=self.size)
        self.n_repeat_words = self._repeated_words()
        is_repetitive = (
            100 * self.n_repeat_words > limits.max_repeat_percent * self.n_words
        )
        self.base_failed = (self.n_words < limits.min_words) | is_repetitive

    def _repeated_words(self) -> np.ndarray:
        starts = np.flatnonzero(self.rows[:-2] == self.rows[2:])
        ngram_ids = self.rows[starts]
        # An n-gram can repeat only if its prefix does, so prune the candidates after each added word.
        for offset in range(3):
            ngram_ids = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.codes[starts + offset]
            )[0]
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        in_repeated_trigram = np.zeros(len(self.rows), dtype=bool)
        in_repeated_trigram[starts[:, None] + np.arange(3)] = True
        return np.bincount(self.rows[in_repeated_trigram], minlength=self.size)

    def word_counts(self, words: list[str]) -> np.ndarray:
        num_bins = len(words) + 1
        bin_indices = (
            pc.index_in(self.vocabulary, pa.array(words, self.vocabulary.type))
            .fill_null(len(words))
            .to_numpy()
        )
        return np.bincount(
            self.rows * num_bins + bin_indices[self.codes],
            minlength=self.size * num_bins,
        ).reshape(-1, num_bins)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    rows, codes, lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    return np.bincount(
        rows[pd.Index(rows * len(lines) + codes).duplicated()], minlength=len(texts)
    )


def _compute_reference_counts(
    batch: pa.RecordBatch, limits: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    """Yield per-language partial aggregates over the texts in `batch` that pass the base rules."""
    stats = _TextStats(batch["text"], limits)
    languages = batch["language"].to_numpy(zero_copy_only=False)
    is_valid = ~stats.base_failed & (stats.n_words > 0)
    encoded_words = stats.vocabulary.dictionary_encode()
    for language in set(languages[is_valid]):
        language_mask = is_valid & (languages == language)
        class_counts = stats.classes[language_mask]
        sqrt_freqs = np.rint(
            np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True)) * _PARTS
        ).astype(np.int64)
        word_counts = np.bincount(
            encoded_words.indices.to_numpy()[stats.codes[language_mask[stats.rows]]]
        )
        observed_codes = np.flatnonzero(word_counts)
        for kind, keys, amounts in [
            ("total", ["texts", "words"], [language_mask.sum(), word_counts.sum()]),
            ("class", CHARACTER_CLASSES, sqrt_freqs.sum(axis=0)),
            (
                "word",
                encoded_words.dictionary.take(observed_codes),
                word_counts[observed_codes],
            ),
        ]:
            group_columns = {
                "language": pa.repeat(language, len(keys)),
                "kind": pa.repeat(kind, len(keys)),
            }
            yield pa.record_batch(group_columns | {"key": keys, "amount": amounts})


def _language_column(column: str | None) -> Column:
    return F.col(column).cast("string") if column else F.lit("")


@dataclass(frozen=True)
class QualityRules:
    references: dict[str, ReferenceDistribution]
    limits: QualityThresholds = QualityThresholds()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str | None = "lang",
        *,
        limits: QualityThresholds = QualityThresholds(),
        common_words: int = 24,
        min_texts: int = 10,
        max_languages: int = 10_000,
    ) -> "QualityRules":
        """Estimate reference distributions from all texts that pass the base rules and have a non-null language.

        A reference is built for each language with at least `min_texts` such texts. Ties in word frequency are broken
        alphabetically. Character class frequencies are averaged as square roots, which is robust to a minority of
        low-quality texts. Without a `language` column the corpus is treated as monolingual. The references are sent
        to every task, so exceeding `max_languages` raises an error. Empty input produces no references.
        """

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                partial_counts
                for batch in batches
                for partial_counts in _compute_reference_counts(batch, limits)
            )

        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            sanitize_text(text).alias("text"),
            _language_column(language).alias("language"),
        )
        schema = "language string, kind string, key string, amount long"
        totals = (
            texts.where("language IS NOT NULL")
            .mapInArrow(count_batches, schema)
            .groupBy("language", "kind", "key")
        )
        totals = totals.agg(F.sum("amount").alias("amount"))
        top_counts_df = top_k(
            totals,
            [F.desc("amount"), "key"],
            max(common_words, len(CHARACTER_CLASSES)),
            by=["language", "kind"],
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            top_counts_df = checkpoint_to_parquet(top_counts_df)
        eligible_languages_df = top_counts_df.where(
            F.expr("kind = 'total' AND key = 'texts'") & (F.col("amount") >= min_texts)
        )
        collect_bounded(
            eligible_languages_df, max_languages, "languages with a reference"
        )
        reference_counts_df = top_counts_df.join(
            eligible_languages_df.select("language"), "language"
        )
        counts_by_language = defaultdict(lambda: defaultdict(dict))
        for row in sorted(
            reference_counts_df.collect(), key=lambda row: (row.language, row.place)
        ):
            counts_by_language[row.language][row.kind][row.key] = row.amount
        delete_checkpoints(top_counts_df)

        def build_reference(counts: dict[str, dict[str, int]]) -> ReferenceDistribution:
            class_weights = (
                np.array(
                    [counts["class"][name] for name in CHARACTER_CLASSES], dtype=float
                )
                ** 2
            )
            words = list(counts["word"])[:common_words]
            total = counts["total"]["words"]
            word_counts = [counts["word"][word] for word in words]
            return ReferenceDistribution(
                class_weights / class_weights.sum(),
                words,
                np.array([*word_counts, total - sum(word_counts)]) / total,
            )

        return cls(
            {
                name: build_reference(counts)
                for name, counts in counts_by_language.items()
            },
            limits,
        )

    def _strain(
        self,
        counts: np.ndarray,
        reference_probs: np.ndarray,
        limit: float,
        min_sample_size: int,
    ) -> tuple[np.ndarray, ...]:
        """Return each row's distance and its ratio to the noise-adjusted limit (0 for rows below `min_sample_size`)."""
        distance = jensen_shannon_distance(counts, reference_probs)
        sample_size = counts.sum(axis=1)
        sampling_noise = (len(reference_probs) - 1) / (
            8 * math.log(2) * np.maximum(sample_size, 1)
        )
        adjusted_limit = np.sqrt(
            limit**2 + self.limits.noise_allowance * sampling_noise
        )
        return distance, np.where(
            sample_size >= max(min_sample_size, 1), distance / adjusted_limit, 0.0
        )

    def _judged(self, texts: pa.Array, languages: pa.Array) -> pa.StructArray:
        limits = self.limits
        reference_names = pa.array(list(self.references), languages.type)
        stats = _TextStats(texts, limits)
        language_indices = (
            pc.index_in(languages, reference_names).fill_null(-1).to_numpy()
        )
        is_unsupported = (language_indices < 0) & (
            pc.binary_length(languages).fill_null(0).to_numpy() > 0
        )
        best_reference = np.full(len(texts), -1)
        limit_ratio = np.zeros(len(texts))
        best_cost = np.full(len(texts), np.inf)
        best_distances = np.full((2, len(texts)), np.inf)
        for index, reference in enumerate(self.references.values()):
            rows = np.flatnonzero((language_indices == index) | (language_indices < 0))
            if not len(rows):
                continue
            class_counts = stats.classes[rows]
            word_counts = stats.word_counts(reference.words)[rows]
            class_metrics = self._strain(
                class_counts,
                reference.class_shares,
                limits.max_class_distance,
                limits.class_guard,
            )
            word_metrics = self._strain(
                word_counts,
                reference.word_shares,
                limits.max_word_distance,
                limits.word_guard,
            )
            distances, ratios = np.stack([class_metrics, word_metrics], axis=1)
            # For a language with no reference, word distance must not reject a text, either directly or by selecting
            # a reference that fails the character class check.
            ratios[1, is_unsupported[rows]] = 0
            match_cost = distances.sum(axis=0) + len(distances) * (
                is_unsupported[rows] & (ratios[0] > 1)
            )
            is_closer = match_cost < best_cost[rows]
            rows = rows[is_closer]
            best_cost[rows] = match_cost[is_closer]
            best_reference[rows], limit_ratio[rows], best_distances[:, rows] = (
                index,
                ratios.max(axis=0)[is_closer],
                distances[:, is_closer],
            )
        return to_struct(
            n_words=stats.n_words,
            word_chars=stats.classes.sum(axis=1)
            - stats.classes[:, CHARACTER_CLASSES.index("space")],
            n_symbols=stats.classes[:, CHARACTER_CLASSES.index("symbol")],
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=stats.n_repeat_words,
            base_failed=stats.base_failed,
            kept=~stats.base_failed & (limit_ratio <= 1),
            compared_with=reference_names.take(
                pa.array(best_reference, mask=best_reference < 0)
            ),
            class_distance=pa.array(best_distances[0], mask=best_reference < 0),
            word_distance=pa.array(best_distances[1], mask=best_reference < 0),
        )

    def judge(
        self, docs: DataFrame, text: str = "text", language: str | None = "lang"
    ) -> DataFrame:
        """Add text statistics, both distances to the reference language (`compared_with`), and the `kept` flag.

        The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
        earlier one) and `n_repeat_words` (words in a trigram that occurs more than once).

        A text whose language is null or empty is compared with the nearest reference, with ties broken by name. A text
        whose language has no reference is compared with the nearest one that passes the character class check, if
        any, and its word distance is not enforced. If there are no references, only the base rules apply.

        A null or blank text has no words or distances and fails the base rules. Rows are evaluated independently,
        without truncation or deduplication. Empty input produces empty output, and existing columns with the same
        names are replaced.
        """
        return with_computed_columns(
            docs,
            self._judged,
            OUTPUT_SCHEMA,
            sanitize_text(text),
            _language_column(language),
        )
