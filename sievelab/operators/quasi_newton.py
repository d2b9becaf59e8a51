"""Vector-free L-BFGS (Chen et al. 2014), independent of where the vectors are stored.

Every vector the method needs is a linear combination of a few basis vectors: the current point, its gradient, and
recent steps with their gradient differences. The method uses only the coefficients of these combinations and the
Gram matrix (pairwise dot products) of the basis, so it takes the same steps whether the basis is local or distributed.
"""

from collections.abc import Callable

import numpy as np

# Takes a coefficient matrix and replaces the basis with `coefficients @ basis`, whose first two rows are a point and
# its gradient and whose last row is a step. Appends the gradient difference over that step, then returns the objective
# after the step and the Gram matrix of the new basis. The initial basis is a single zero vector.
StepFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SUFFICIENT_DECREASE = 1e-4


def search_direction(
    gradient: np.ndarray, history: list[np.ndarray], gram: np.ndarray
) -> np.ndarray:
    """Compute the search direction by two-loop recursion. `history` alternates steps and gradient differences."""
    if not history:
        return -gradient / max(np.sqrt(gradient @ gram @ gradient), 1.0)
    pairs = [
        (step, grad_diff, step @ gram @ grad_diff)
        for step, grad_diff in zip(history[::2], history[1::2])
    ]
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(pairs):
        alphas.append(step @ gram @ direction / curvature)
        direction = direction - alphas[-1] * grad_diff
    _, grad_diff, curvature = pairs[-1]
    direction = direction * curvature / (grad_diff @ gram @ grad_diff)
    for step, grad_diff, curvature in pairs:
        direction = (
            direction + (alphas.pop() - grad_diff @ gram @ direction / curvature) * step
        )
    return direction


def minimise(
    step_fn: StepFunction,
    max_iter: int,
    history_size: int = 10,
    tolerance: float = 1e-10,
) -> np.ndarray:
    """Minimise a convex objective starting from zero and return the solution's coefficients in the final basis.

    Stops after `max_iter` steps, or once a step could lower the objective by no more than `tolerance`.
    """
    objective, gram = step_fn(np.zeros((3, 1)))
    (point, _, _, gradient), history = np.eye(4), []
    for _ in range(max_iter):
        step = search_direction(gradient, history, gram)
        while True:
            slope = gradient @ gram @ step
            if -slope <= tolerance:
                return point
            new_objective, gram = step_fn(np.array([point, gradient, *history, step]))
            point, gradient, *history, step, grad_diff = np.eye(len(gram))
            if new_objective <= objective + _SUFFICIENT_DECREASE * slope:
                break
            step = step / 2
        if step @ gram @ grad_diff > 0:
            history = [*history, step, grad_diff][-2 * history_size :]
        point = point + step
        gradient = gradient + grad_diff
        objective = new_objective
    return point
