"""A support vector classifier on naive Bayes features (NBSVM; Wang and Manning 2012).

Each text is represented as a set of token n-grams and token shape n-grams. Shape features capture all-caps text,
markup and repetition even in unseen words. Each binary feature is scaled by its log-count ratio between the classes,
the vector is L2-normalised, and a hinge-loss model is fitted by dual coordinate descent (Hsieh et al. 2008).

Coordinate descent is sequential, but most examples do not become support vectors. Training therefore alternates
between scoring all examples in parallel against the broadcast weights and optimising a bounded working set of KKT
violators in a single task, until no violations remain (Joachims 1999). This converges to the optimum over all
examples, regardless of the working set size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import (
    sizes_to_bounds,
    count_pairs,
    from_binary,
    bounds_to_row_indices,
    find_run_bounds,
    to_binary,
    to_struct,
)
from sievelab.llm.supervision import MAX_EXAMPLES, Calibration, sample_labelled_texts
from sievelab.llm.tasks import (
    VECTOR_ROWS_SCHEMA,
    collect_vector,
    vector_to_rows,
    sum_vectors,
    sanitize_text,
    with_computed_columns,
)
from sievelab.llm.words import (
    CharacterBatch,
    iter_character_batches,
    is_word_character,
    lower_point,
    hash_ngrams,
    make_span_hasher,
)
from sievelab.runtime import (
    delete_checkpoints,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

TOKEN_NGRAM_ORDERS = (1, 2)
SHAPE_NGRAM_ORDERS = (2, 4)

_SPACE, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)
# Fixed memory overhead per example in a task, measured in n-grams.
_EXAMPLE_OVERHEAD = 32
_MIN_NORM = 1e-12
# Texts share many features, so exact coordinate steps undo each other. Over-relaxation (below 2) converges faster.
_OVER_RELAXATION_FACTOR = 1.6


class _BroadcastModel(NamedTuple):
    """Broadcast model parameters. The ratios are constant, so they are broadcast once and reused across iterations."""

    ratios: Broadcast
    solution: Broadcast

    @property
    def value(self) -> tuple[np.ndarray, np.ndarray]:
        return self.ratios.value, self.solution.value


def _classify_character(character: str) -> int:
    if is_word_character(character):
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _SPACE if character.isspace() else _SIGN


def indicators(characters: CharacterBatch, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams, hashed to `bits` bits, and the row bounds.

    A token is a lowercased run of letters and digits, or a run of other non-whitespace characters. Its shape encodes
    the classes of its first and last characters, whether it is longer than one character, and whether it repeats one
    of the previous two tokens.
    """
    char_classes = characters.mapped(_classify_character)
    run_bounds = find_run_bounds(np.minimum(char_classes, _LOWER))
    is_token = char_classes[run_bounds[:-1]] != _SPACE
    starts = run_bounds[:-1][is_token]
    ends = run_bounds[1:][is_token]
    bounds = np.searchsorted(starts, characters.bounds)
    tokens = make_span_hasher(characters.mapped(lower_point, np.uint32))(starts, ends)

    row_token_keys = tokens + bounds_to_row_indices(bounds).view(np.uint64)
    is_repeat = np.zeros(len(tokens), dtype=bool)
    for lag in (1, 2):
        is_repeat[lag:] |= row_token_keys[lag:] == row_token_keys[:-lag]
    shapes = (
        char_classes[starts]
        + 8 * char_classes[ends - 1]
        + 64 * (ends - starts > 1)
        + 128 * is_repeat
    )

    ngrams = [hash_ngrams(tokens, bounds, n) for n in TOKEN_NGRAM_ORDERS] + [
        hash_ngrams(shapes, bounds, n) for n in SHAPE_NGRAM_ORDERS
    ]
    hashes, rows = map(np.concatenate, zip(*ngrams, strict=True))
    rows, features, _ = count_pairs(rows, (hashes >> (64 - bits)).view(np.int64))
    return features, sizes_to_bounds(np.bincount(rows, minlength=len(characters)))


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(np.sqrt(values @ values), _MIN_NORM)


def _compute_margins(
    features: np.ndarray, bounds: np.ndarray, ratios: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    margins = np.full(len(bounds) - 1, solution[-1])
    non_empty = np.diff(bounds) > 0
    values = ratios.take(features)
    terms = values * solution.take(features), values * values
    dot_products, squared_norms = (
        np.add.reduceat(term, bounds[:-1][non_empty]) for term in terms
    )
    margins[non_empty] += dot_products / np.maximum(np.sqrt(squared_norms), _MIN_NORM)
    return margins


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    duals: list[float],
    solution: np.ndarray,
    cost: float,
    tolerance: float,
) -> tuple[np.ndarray, list[float]]:
    """Minimise `|w|² / 2 + cost * sum(hinge loss)` over the `duals` of the given rows, holding all others fixed.

    Each row is a sparse vector of distinct indices and their values. `solution` holds the current weights followed by
    the bias. Iterates until no projected gradient exceeds `tolerance`, then returns the updated solution and duals.
    Rows whose dual stays at a bound leave the active set until the remaining rows converge (shrinking).
    """
    weights = solution[:-1].copy()
    bias = float(solution[-1])
    duals = list(duals)
    curvatures = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active_rows = range(len(rows))
    while True:
        max_violation, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            (indices, values), sign, dual = rows[row], signs[row], duals[row]
            row_weights = weights[indices]
            gradient = sign * (float(row_weights @ values) + bias) - 1
            new_dual = min(
                max(dual - _OVER_RELAXATION_FACTOR * gradient / curvatures[row], 0.0),
                cost,
            )
            if new_dual != dual:
                weights[indices] = row_weights + (new_dual - dual) * sign * values
                bias += (new_dual - dual) * sign
                duals[row], max_violation = new_dual, max(max_violation, abs(gradient))
                updated_rows.append(row)
        if max_violation <= tolerance and len(active_rows) == len(rows):
            return np.append(weights, bias), duals
        active_rows = updated_rows if max_violation > tolerance else range(len(rows))


def _featurize_examples(examples: DataFrame, bits: int) -> DataFrame:
    """Checkpoint each example's unique ID (`number`), `label`, text and label hash (`draw`) and n-gram `features`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                indicators(characters, bits)
                for characters in iter_character_batches(batch["text"])
            )
            features = pa.concat_arrays(
                [
                    to_binary(indices.astype(np.int32), bounds)
                    for indices, bounds in chunks
                ]
            )
            yield batch.drop_columns("text").append_column("features", features)

    hashed_df = examples.select(
        "text", "label", F.xxhash64("text", "label").alias("draw")
    )
    features_df = hashed_df.mapInArrow(
        extract_features, "label int, draw long, features binary"
    )
    return checkpoint_to_parquet(
        features_df.withColumn("number", F.monotonically_increasing_id()),
        compression="zstd",
    )


def _compute_log_count_ratios(
    examples: DataFrame, bits: int, smoothing: float
) -> np.ndarray:
    """Compute the smoothed log-count ratio of each feature.

    The pseudo-count is split between the classes in proportion to their sizes, so an unseen n-gram has a ratio of zero.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**bits), np.int64)
        for batch in batches:
            for label in (0, 1):
                features, _ = from_binary(
                    batch["features"].filter(batch["label"].to_numpy() == label),
                    np.int32,
                )
                np.add.at(counts[label], features, 1)
        yield vector_to_rows(counts.ravel())

    counts = sum_vectors(
        examples.mapInArrow(count_features, VECTOR_ROWS_SCHEMA), 2 * 2**bits
    ).reshape(2, -1)
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts *= totals.sum() / totals
    counts += smoothing
    negative_counts, positive_counts = counts
    return np.log(np.divide(positive_counts, negative_counts, out=positive_counts))


def _score_examples(examples: DataFrame, model: _BroadcastModel) -> pa.Table:
    """Score all examples with `model` and collect their `number`, `label`, `draw`, `size` and `margin`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, bounds = from_binary(batch["features"], np.int32)
            metrics = {
                "size": np.diff(bounds) + _EXAMPLE_OVERHEAD,
                "margin": _compute_margins(features, bounds, *model.value),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("number", "label", "draw")} | metrics
            )

    scored_df = examples.mapInArrow(
        score_batches, "number long, label int, draw long, size long, margin double"
    )
    return scored_df.toArrow().sort_by([("draw", "ascending"), ("number", "ascending")])


def _optimize_working_set(
    examples: DataFrame,
    model: _BroadcastModel,
    duals: pa.Table,
    cost: float,
    tolerance: float,
) -> DataFrame:
    """Run coordinate descent in a single task on the examples listed in `duals`.

    Returns the updated solution followed by the updated duals, as one vector in `vector_to_rows` format.
    """

    def solve_subproblem(table: pa.Table) -> pa.Table:
        table, (ratios, solution) = (
            table.sort_by([("draw", "ascending"), ("number", "ascending")]),
            model.value,
        )
        features, bounds = from_binary(table["features"], np.int32)
        # Reindex features by first occurrence for cache locality: common n-grams share a few cache lines, and those
        # unique to a text are contiguous.
        encoded = pa.array(features).dictionary_encode()
        codes = encoded.indices.to_numpy()
        feature_ids = np.append(encoded.dictionary.to_numpy(), len(ratios))
        rows = [
            np.sort(codes[start:end]).astype(np.intp) for start, end in pairwise(bounds)
        ]
        rows = [(indices, _unit(ratios[feature_ids[indices]])) for indices in rows]
        signs = [2 * label - 1 for label in table["label"].to_pylist()]
        solution = solution.copy()
        warm_start = table["dual"].to_pylist(), solution[feature_ids]
        solution[feature_ids], new_duals = dual_coordinate_descent(
            rows, signs, *warm_start, cost, tolerance
        )
        return pa.Table.from_batches([vector_to_rows(np.append(solution, new_duals))])

    working_set_df = examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(duals)), "number"
    )
    return working_set_df.groupBy().applyInArrow(solve_subproblem, VECTOR_ROWS_SCHEMA)


def _minimize_hinge_loss(
    examples: DataFrame,
    ratios: np.ndarray,
    cost: float,
    tolerance: float,
    working_set: int,
) -> tuple[np.ndarray, pa.Table]:
    """Train the SVM and return the solution (weights followed by bias) and the final `_score_examples` output."""
    solution = np.zeros(len(ratios) + 1)
    duals = None
    spark = examples.sparkSession
    broadcast_ratios = spark.sparkContext.broadcast(ratios)
    while True:
        model = _BroadcastModel(
            broadcast_ratios, spark.sparkContext.broadcast(solution)
        )
        scored = _score_examples(examples, model)
        duals = np.zeros(len(scored)) if duals is None else duals
        gradients = (2 * scored["label"].to_numpy() - 1) * scored[
            "margin"
        ].to_numpy() - 1
        violations = np.maximum(-gradients * (duals < cost), gradients * (duals > 0))
        if violations.max(initial=0) <= tolerance:
            for broadcast_var in model:
                broadcast_var.destroy()
            return solution, scored
        # Interleave the worst KKT violators with the current support vectors, whose duals must adjust to them. Fill
        # any remaining capacity with the examples closest to the margin.
        violators = (-violations).argsort(kind="stable")[: np.count_nonzero(violations)]
        ranks = len(duals) + np.abs(gradients)
        support_indices = np.flatnonzero(duals)
        ranks[support_indices] = np.arange(len(support_indices)) + 0.5
        ranks[violators] = np.minimum(ranks[violators], np.arange(len(violators)))
        order = ranks.argsort(kind="stable")
        selected = np.sort(
            order[
                : np.searchsorted(
                    scored["size"].to_numpy()[order].cumsum(), working_set
                )
                + 1
            ]
        )
        selected_duals = pa.table(
            {"number": scored["number"].take(selected), "dual": duals[selected]}
        )
        optimized_df = _optimize_working_set(
            examples,
            model,
            selected_duals,
            cost,
            max(tolerance / 2, violations.max() / 10),
        )
        with eager_shuffle_cleanup(spark):
            solution, duals[selected] = np.split(
                collect_vector(optimized_df, len(solution) + len(selected)),
                [len(solution)],
            )
        model.solution.destroy()


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: a log-count ratio and weight per hashed n-gram, and the number of negative training examples."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    bad_examples: int
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        bits: int = 20,
        smoothing: float = 10.0,
        cost: float = 1.0,
        tolerance: float = 0.002,
        max_examples: int = MAX_EXAMPLES,
        working_set: int = 2**23,
    ) -> "QualityClassifier":
        """Train on the `docs` (`doc_id`, `text`) that have a match in `labels` (`doc_id`, `label`; 1 is good).

        At most `max_examples` labelled documents are sampled, and both the ratios and the weights are fitted on the
        whole sample. Training stops when no example violates the KKT conditions by more than `tolerance`. A single
        task holds about `working_set` n-grams at a time; a smaller working set only requires more passes. Unless both
        classes are present, all texts get the same score.
        """
        sampled_df = sample_labelled_texts(docs, labels, max_examples)
        examples = _featurize_examples(sampled_df, bits)
        delete_checkpoints(sampled_df)
        ratios = _compute_log_count_ratios(examples, bits, smoothing)
        solution, scored = _minimize_hinge_loss(
            examples, ratios, cost, tolerance, working_set
        )
        delete_checkpoints(examples)
        margins = scored["margin"].to_numpy()
        targets = scored["label"].to_numpy()
        num_negatives = int((targets == 0).sum())
        return cls(
            ratios,
            solution[:-1],
            float(solution[-1]),
            num_negatives,
            Calibration.fit(margins, targets),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add each row's signed `margin` and its `score`, the probability that the text is good.

        A null or empty text has no n-grams, so its margin equals the bias. Rows are scored independently, without
        truncation or deduplication. Empty input produces empty output, and existing columns with the same names are
        replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, np.append(self.weights, self.bias))
        )
        bits = len(self.ratios).bit_length() - 1
        calibration = self.calibration

        def score_batch(texts: pa.Array) -> pa.StructArray:
            margins = np.concatenate(
                [
                    _compute_margins(*indicators(chunk, bits), *broadcast_model.value)
                    for chunk in iter_character_batches(texts)
                ]
            )
            return to_struct(score=calibration(margins), margin=margins)

        return with_computed_columns(
            docs, score_batch, "score double, margin double", sanitize_text(text)
        )
