"""L2 and L1 solvers for `indicator_fit`. Neither materialises the full weight vector.

Each solver stores a small basis of vectors alongside the weights and updates it with passes over the rows. All basis
updates are element-wise per feature, so the basis can be sharded. Feature 0 is the intercept.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sievelab.operators.blocks import Block
from sievelab.operators.quasi_newton import minimise, search_direction
from sievelab.runtime import ConvergenceError


def loss_and_pull(block: Block, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return a block's total log loss and its gradient, given the weights of the block's features."""
    labels = block["labels"]
    sizes = block["sizes"]
    codes = block["codes"]
    margins = np.add.reduceat(weights[codes], sizes.cumsum() - sizes)
    residuals = np.exp(-np.logaddexp(0, -margins)) - labels
    return (np.logaddexp(0, margins) - labels * margins).sum(), np.bincount(
        codes, residuals.repeat(sizes)
    )


class SolverPass(NamedTuple):
    """Callbacks that define one pass over the data.

    `trial(basis, offset)` returns the trial weights for the features starting at `offset`, and `measure` evaluates
    them on each block. `update(basis, offset, loss, loss_gradient)` receives the summed results and returns the new
    basis and the shard's partial summary.
    """

    trial: Callable[[np.ndarray, int], np.ndarray]
    update: Callable[[np.ndarray, int, float, np.ndarray], tuple[np.ndarray, tuple]]
    measure: Callable[[Block, np.ndarray], tuple[float, np.ndarray]] = loss_and_pull


def _penalty_mask(basis: np.ndarray, offset: int) -> np.ndarray:
    return np.arange(basis.shape[1]) + offset > 0


@dataclass(frozen=True)
class Ridge:
    """Minimises mean log loss plus `strength` / 2 times the squared L2 norm, in at most `iterations` L-BFGS steps."""

    strength: float
    iterations: int

    def _sweep(self, coeffs: np.ndarray, num_rows: int) -> SolverPass:
        def update(
            basis: np.ndarray, offset: int, loss: float, loss_gradient: np.ndarray
        ) -> tuple:
            basis = coeffs @ basis
            penalised = (basis[0] + basis[-1]) * _penalty_mask(basis, offset)
            basis = np.vstack(
                [basis, loss_gradient / num_rows + self.strength * penalised - basis[1]]
            )
            return basis, (
                loss / num_rows + self.strength * (penalised @ penalised) / 2,
                basis @ basis.T,
            )

        return SolverPass(
            lambda basis, offset: (coeffs[0] + coeffs[-1]) @ basis, update
        )

    def solve(
        self, run_pass: Callable[[SolverPass], tuple], num_rows: int
    ) -> np.ndarray:
        """Fit the weights on `num_rows` rows and return them as coefficients over the final basis."""
        return minimise(
            lambda coeffs: run_pass(self._sweep(coeffs, num_rows)), self.iterations
        )


@dataclass(frozen=True)
class Lasso:
    """Minimises mean log loss plus `strength` times the L1 norm, using orthant-wise L-BFGS (Andrew and Gao 2007).

    A weight that would change sign during a step is clipped to exactly zero. Weights are scaled by the inverse square
    root of their feature's frequency, so rare and common features converge at a similar rate. The solver stops when no
    pseudo-gradient component exceeds `tolerance` in magnitude, and raises `ConvergenceError` after `most_passes`.
    """

    strength: float
    tolerance: float
    most_passes: int = 2_000
    memory: int = 10

    def _units(self, num_rows: int) -> SolverPass:
        def update(
            basis: np.ndarray, offset: int, loss: float, frequencies: np.ndarray
        ) -> tuple:
            return np.sqrt(num_rows / frequencies)[None], (0,)

        return SolverPass(
            lambda basis, offset: basis[0],
            update,
            lambda block, _: (0.0, np.bincount(block["codes"])),
        )

    def _sweep(self, coeffs: np.ndarray, num_rows: int) -> SolverPass:
        """Build a pass. The rows of `coeffs @ basis` are scales, point, gradient, pseudo-gradient, history, direction."""

        def project_to_orthant(basis: np.ndarray, offset: int) -> np.ndarray:
            point, pseudo_grad, direction = coeffs[[1, 3, -1]] @ basis
            orthant = np.where(point != 0, np.sign(point), -np.sign(pseudo_grad))
            candidate = point + direction
            return np.where(
                (candidate * orthant > 0) | ~_penalty_mask(basis, offset),
                candidate,
                0.0,
            )

        def update(
            basis: np.ndarray, offset: int, loss: float, loss_gradient: np.ndarray
        ) -> tuple:
            point = project_to_orthant(basis, offset)
            state = coeffs[:-1] @ basis
            scales, step = state[0], point - state[1]
            gradient = scales * loss_gradient / num_rows
            l1 = scales * self.strength * _penalty_mask(basis, offset)
            pseudo_grad = np.where(
                point != 0,
                gradient + l1 * np.sign(point),
                gradient - np.clip(gradient, -l1, l1),
            )
            basis = np.vstack(
                [
                    state,
                    step,
                    (gradient - state[2]) * (step != 0),
                    point,
                    gradient,
                    pseudo_grad,
                    scales * point,
                ]
            )
            num_unconverged = np.count_nonzero(
                np.abs(pseudo_grad) > scales * self.tolerance
            )
            return basis, (
                loss / num_rows + l1 @ np.abs(point),
                num_unconverged,
                basis @ basis.T,
            )

        return SolverPass(
            lambda basis, offset: coeffs[0] @ basis * project_to_orthant(basis, offset),
            update,
        )

    def solve(
        self, run_pass: Callable[[SolverPass], tuple], num_rows: int
    ) -> np.ndarray:
        """Fit the weights on `num_rows` rows and return them as coefficients over the final basis."""
        run_pass(self._units(num_rows))
        coeffs = np.eye(5, 1)
        objective = np.inf
        step_size = 1.0
        for _ in range(self.most_passes):
            trial_objective, num_unconverged, gram = run_pass(
                self._sweep(coeffs, num_rows)
            )
            rows = list(np.eye(len(gram)))
            state, history, (step, gradient_delta, *trial_state, weights) = (
                rows[1:4],
                rows[4:-6],
                rows[-6:],
            )
            if not num_unconverged:
                return weights
            if trial_objective <= objective + 1e-4 * min(state[-1] @ gram @ step, 0):
                if step @ gram @ gradient_delta > 0:
                    history = [*history, step, gradient_delta][-2 * self.memory :]
                state = trial_state
                objective = trial_objective
                step_size = 1.0
            else:
                step_size /= 2
            coeffs = np.array(
                [
                    rows[0],
                    *state,
                    *history,
                    step_size * search_direction(state[-1], history, gram),
                ]
            )
        raise ConvergenceError(
            f"{num_unconverged:,} weights have not settled after {self.most_passes:,} passes."
        )


Solver = Ridge | Lasso
