"""Batch fitting of many logistic regressions on the same dense data.

Grid search, cross-validation and learning curves need dozens of fits that differ only in their penalty, features
or rows. Fitting them separately scans the data thousands of times. Here each pass takes a Newton step for every
model, so the whole batch needs about ten passes.

Rows may also have a `level`: the code of a category whose cardinality is too high for dense one-hot encoding, or -1
for none. Each row has at most one level, so that block of the Hessian is diagonal and the cost is linear rather than
quadratic in the number of levels.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.functions.vectors import fixed_width_dot
from sievelab.operators.blocks import Block, Blocks
from sievelab.operators.regression import LinearModel
from sievelab.runtime import ConvergenceError, create_small_table

_MAX_PASSES = 1_000
_VALUES_PER_PASS = 2**20
_GAIN_TOLERANCE = 1e-10
WALD_SCHEMA = "term string, coefficient double, std_error double, z double, p_value double, significant boolean"


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise the total log loss of the selected `rows` plus `penalty` / 2 times the squared L2 norm of the weights.

    `rows` returns either a boolean mask or sample weights.
    Only the features at the indices in `columns` (ascending) are fitted. The intercept is never penalised.
    `l1_penalty` adds an L1 term, which drives some weights to exactly 0; it cannot be combined with levels.
    """

    columns: Sequence[int]
    penalty: float = 0.0
    rows: Callable[[Block], np.ndarray] | None = None
    start: LinearModel | None = None
    l1_penalty: float = 0.0


def exclude_fold(fold: int) -> Callable[[Block], np.ndarray]:
    return lambda block: block["fold_no"] != fold


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    """A linear model that adds a per-level offset from `effects` to each row's margin."""

    effects: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _compute_derivatives(
    block: Block, trials: Sequence[tuple[LogisticProblem, np.ndarray]]
) -> list[tuple]:
    """Evaluate each problem at its trial intercept, weights and effects. Return the block's total sample weight, loss
    and gradient, the Hessian's cross terms between dense features and levels, and the dense Hessian.
    """
    label = block["label"]
    full_design = np.vstack([np.ones(len(label)), block["features"].T]).copy(order="C")

    def evaluate_trial(problem: LogisticProblem, point: np.ndarray) -> tuple:
        sample_weights = (
            problem.rows(block).astype(float) if problem.rows else full_design[0]
        )
        dense_weights, effects = np.split(point, [len(problem.columns) + 1])
        design = (
            full_design
            if len(dense_weights) == len(full_design)
            else full_design[[0, *(column + 1 for column in problem.columns)]]
        )
        margin = dense_weights @ design + (
            np.append(effects, 0.0)[block["level"]] if len(effects) else 0.0
        )
        exp_term = np.exp(-np.abs(margin))
        residual = sample_weights * (
            np.where(margin >= 0, 1.0, exp_term) / (1 + exp_term) - label
        )
        loss = sample_weights @ (
            np.maximum(margin, 0) - label * margin + np.log1p(exp_term)
        )
        weighted = design * (sample_weights * exp_term / (1 + exp_term) ** 2)

        def sum_by_level(values: np.ndarray) -> np.ndarray:
            return (
                np.bincount(block["level"] + 1, values, len(effects) + 1)[1:]
                if len(effects)
                else effects
            )

        gradient = np.append(design @ residual, sum_by_level(residual))
        return (
            sample_weights.sum(),
            loss,
            gradient,
            np.array([sum_by_level(row) for row in weighted]),
            weighted @ design.T,
        )

    return [evaluate_trial(*trial) for trial in trials]


def _solve_newton_direction(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton direction by least squares on a unit diagonal, to handle unscaled or duplicate features."""
    scale = np.sqrt(np.maximum(np.diag(hessian), 0))
    scale[scale == 0] = 1.0
    return (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale), gradient / scale, rcond=1e-13
        )[0]
        / scale
    )


def _solve_l1_subproblem(
    hessian: np.ndarray,
    gradient: np.ndarray,
    start: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation around `start` plus the L1 norm weighted by `l1_penalties`.

    A coordinate descent pass with soft thresholding selects the active set. The active values are then solved jointly,
    stopping at the first sign change, so strongly correlated features do not need extra passes.
    """
    point = start.copy()
    diagonal = np.diag(hessian)
    rhs = hessian @ start - gradient
    for _ in range(_MAX_PASSES):
        for i in range(len(point)):
            partial_residual = rhs[i] - hessian[i] @ point + diagonal[i] * point[i]
            point[i] = (
                math.copysign(
                    max(abs(partial_residual) - l1_penalties[i], 0.0), partial_residual
                )
                / diagonal[i]
                if diagonal[i]
                else 0.0
            )
        active, step = point != 0, np.zeros(len(point))
        if active.any():
            step[active] = _solve_newton_direction(
                hessian[np.ix_(active, active)],
                (rhs - hessian @ point - l1_penalties * np.sign(point))[active],
            )
        zero_crossings = np.flatnonzero(
            (point * (point + step) < 0) & (l1_penalties > 0)
        )
        if len(zero_crossings):
            first_crossing = zero_crossings[
                (-point[zero_crossings] / step[zero_crossings]).argmin()
            ]
            point -= point[first_crossing] / step[first_crossing] * step
            point[first_crossing] = 0.0
            continue
        point += step
        if (np.abs(rhs - hessian @ point) <= l1_penalties * (1 + 1e-9))[~active].all():
            break
    return point + 0.0


class _NewtonState:
    """Newton solver state for one problem. Backtracks by halving each step until it lowers the objective."""

    def __init__(self, problem: LogisticProblem, levels: int):
        warm_start = problem.start
        columns = list(problem.columns)
        self.problem = problem
        self.penalties = np.array([0.0] + [problem.penalty] * (len(columns) + levels))
        if problem.l1_penalty and levels:
            raise ValueError(
                "An L1 penalty needs dense features; use the sparse models for many levels."
            )
        self.costs = np.array([0.0] + [problem.l1_penalty] * (len(columns) + levels))
        self.point = np.zeros(len(self.penalties))
        if warm_start:
            self.point[: len(columns) + 1] = (
                warm_start.intercept,
                *warm_start.weights[columns],
            )
        self.best_point = self.point
        self.best_objective = math.inf
        self.passes, self.finished = 0, False

    def advance(
        self,
        total_weight: int,
        loss: float,
        gradient: np.ndarray,
        cross_terms: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        self.passes += 1
        if self.passes > _MAX_PASSES:
            raise ConvergenceError(
                f"A logistic fit has not settled after {_MAX_PASSES:,} Newton steps."
            )
        objective = (
            loss + self.penalties @ self.point**2 / 2 + self.costs @ np.abs(self.point)
        )
        if objective > self.best_objective * (1 + 1e-13):
            self.point = (self.point + self.best_point) / 2
            return
        gradient = gradient + self.penalties * self.point
        num_dense = len(hessian)
        # Eliminate the levels first (Schur complement), so the remaining system is only as large as the dense block.
        diagonal = np.maximum(cross_terms[0] + self.penalties[num_dense:], 1e-300)
        reduced_hessian = (
            hessian
            + np.diag(self.penalties[:num_dense])
            - cross_terms / diagonal @ cross_terms.T
        )
        if self.problem.l1_penalty:
            step = self.point - _solve_l1_subproblem(
                reduced_hessian, gradient, self.point, self.costs
            )
        else:
            step = _solve_newton_direction(
                reduced_hessian,
                gradient[:num_dense] - cross_terms @ (gradient[num_dense:] / diagonal),
            )
            step = np.append(
                step, (gradient[num_dense:] - step @ cross_terms) / diagonal
            )
        self.best_point, self.best_objective = self.point, objective
        self.point = self.point - step
        gain = gradient @ step + self.costs @ (
            np.abs(self.best_point) - np.abs(self.point)
        )
        self.finished = gain <= _GAIN_TOLERANCE * total_weight

    def model(self, num_features: int) -> LogisticModel:
        (intercept, *fitted_weights), effects = np.split(
            self.point, [len(self.problem.columns) + 1]
        )
        weights = np.zeros(num_features)
        weights[list(self.problem.columns)] = fitted_weights
        return LogisticModel(weights, intercept, effects)


def fit_logistic(
    blocks: Blocks, num_features: int, problems: Mapping, levels: int = 0
) -> dict:
    """Fit every problem on blocks with `features` and a 0/1 `label`, and return the models keyed like `problems`.

    With many `levels`, the number of problems per pass is limited to keep each task's aggregates near 8 MiB.
    """
    states = {key: _NewtonState(problem, levels) for key, problem in problems.items()}
    batch_size = max(
        _VALUES_PER_PASS // ((num_features + 2) * (num_features + 1 + levels)), 1
    )
    while active := [state for state in states.values() if not state.finished][
        :batch_size
    ]:
        trials = [(state.problem, state.point) for state in active]
        results = blocks.summarise(partial(_compute_derivatives, trials=trials))
        if results is None:
            break
        for state, result in zip(active, results, strict=True):
            state.advance(*result)
    return {key: state.model(num_features) for key, state in states.items()}


def with_margins(
    df: DataFrame,
    models: Mapping[tuple, LogisticModel],
    key_schema: str,
    on: Sequence[str],
) -> DataFrame:
    """Join each row to every model that matches on the `on` columns, adding the model's key and `margin`."""
    rows = [
        (*key, model.weights, model.intercept, model.effects)
        for key, model in models.items()
    ]
    schema = f"{key_schema}, _weights array<double>, _intercept double, _effects array<double>"
    num_features = max(len(model.weights) for model in models.values())
    margin = fixed_width_dot("features", "_weights", num_features) + F.col("_intercept")
    if "level" in df.columns:
        margin += F.zeroifnull(F.get("_effects", F.col("level").cast("int")))
    joined_df = df.join(
        F.broadcast(create_small_table(df.sparkSession, rows, schema)), list(on)
    )
    return joined_df.withColumn("margin", margin).drop(
        "_weights", "_intercept", "_effects"
    )


def _standard_errors(information: np.ndarray | None) -> np.ndarray | float:
    """Return the square roots of the inverse information matrix's diagonal, or NaN if it is missing or singular."""
    if information is None or not np.diag(information).all():
        return np.nan
    scale = np.sqrt(np.diag(information))
    normalised = information / np.outer(scale, scale)
    return (
        np.sqrt(np.diag(np.linalg.inv(normalised))) / scale
        if np.linalg.eigvalsh(normalised)[0] > 1e-12
        else np.nan
    )


def compute_wald_tests(
    df: DataFrame, names: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Fit an unpenalised model and run a Wald test on each term. Statistics are null if the estimate is not unique."""
    problem = LogisticProblem(range(len(names)))
    with Blocks(df.select("label", "features")).kept() as blocks:
        model = fit_logistic(blocks, len(names), {0: problem})[0]
        estimates = np.append(model.intercept, model.weights)
        information = blocks.summarise(
            lambda block: _compute_derivatives(block, [(problem, estimates)])[0][-1]
        )
    terms = ["intercept", *names]
    std_errors = np.broadcast_to(_standard_errors(information), estimates.shape)
    rows = []
    for term, estimate, std_error in zip(terms, estimates, std_errors, strict=True):
        p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
        stats = (
            (None, None, None, False)
            if np.isnan(std_error)
            else (std_error, estimate / std_error, p_value, p_value < alpha)
        )
        rows.append((term, estimate, *stats))
    return create_small_table(df.sparkSession, rows, WALD_SCHEMA)
