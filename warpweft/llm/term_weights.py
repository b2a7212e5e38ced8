"""Sparse logistic regression with non-negative weights, for a sample of bounded size.

The L1 penalty selects the lexicon: words that merely co-occur with insults, such as rare words in a heavily duplicated
toxic text, add no predictive value and get zero weight. There is no cap on the number of terms with non-zero weight.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PENALTIES = (1.0, 0.3, 0.1, 0.03)
MAX_STEPS = 500

# The L2 penalty and the gradient tolerance for convergence, both as fractions of the L1 penalty.
_RIDGE, _FLAT = 0.2, 0.01
_CONJUGATE_GRADIENT_STEPS = 25

# Prior mean and precision of the bias and length weight: most texts are not toxic, and length is a weak predictor.
_BASE_MEAN = np.array([-3.0, 0.0])
_BASE_PRECISION = np.array([1.0, 10.0])


class TermWeights(NamedTuple):
    bias: float
    length_weight: float
    weights: np.ndarray


class TrainingExamples(NamedTuple):
    """Labelled texts with a length feature and a sparse term matrix in COO format, ``(rows, terms, values)``."""

    labels: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_terms: int

    def logits(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each text's logit. ``coefficients`` holds the bias, the length weight, and then the term weights."""
        term_scores = np.bincount(
            self.rows, self.values * coefficients[2:][self.terms], len(self.labels)
        )
        return coefficients[0] + coefficients[1] * self.lengths + term_scores

    def sums(self, text_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """For each coefficient, sum ``text_weights * feature**power`` over all texts."""
        term_sums = np.bincount(
            self.terms, self.values**power * text_weights[self.rows], self.n_terms
        )
        return np.append(
            [text_weights.sum(), (text_weights * self.lengths**power).sum()], term_sums
        )

    def losses(self, coefficients: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, self.logits(coefficients) * (1 - 2 * self.labels))


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_term_weights(
    examples: TrainingExamples, validation_mask: np.ndarray
) -> TermWeights:
    """Select the penalty in ``PENALTIES`` with the lowest validation loss, then refit on all examples."""
    coefficients = np.append(_BASE_MEAN, np.zeros(examples.n_terms))
    trials = []
    for penalty in PENALTIES:
        coefficients = minimise_loss(examples, ~validation_mask, penalty, coefficients)
        trials.append(
            (
                examples.losses(coefficients)[validation_mask].sum(),
                penalty,
                coefficients,
            )
        )
    _, penalty, coefficients = min(trials)
    coefficients = minimise_loss(
        examples, np.ones_like(validation_mask), penalty, coefficients
    )
    return TermWeights(*coefficients[:2].tolist(), coefficients[2:])


def minimise_loss(
    examples: TrainingExamples,
    train_mask: np.ndarray,
    penalty: float,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Take projected Newton steps until the projected gradient is within tolerance. Raise if it does not converge."""

    def build_vector(base_values: object, term_value: float) -> np.ndarray:
        return np.append(
            np.broadcast_to(base_values, 2), np.full(examples.n_terms, term_value)
        )

    means = build_vector(_BASE_MEAN, 0)
    precisions = build_vector(_BASE_PRECISION, _RIDGE * penalty)
    l1_penalties = build_vector(0, penalty)
    lower_bounds = build_vector(-np.inf, 0)

    def objective(x: np.ndarray) -> float:
        return (
            examples.losses(x)[train_mask].sum()
            + (l1_penalties * x + precisions * np.square(x - means) / 2).sum()
        )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return is_free * (
            examples.sums(variances * examples.logits(direction))
            + precisions * direction
        )

    for _ in range(MAX_STEPS):
        probabilities = logistic(examples.logits(coefficients))
        gradient = (
            examples.sums(train_mask * (probabilities - examples.labels))
            + l1_penalties
            + precisions * (coefficients - means)
        )
        if (
            np.abs(gradient[(coefficients > lower_bounds) | (gradient < 0)]).max()
            <= _FLAT * penalty
        ):
            return coefficients
        variances = train_mask * probabilities * (1 - probabilities)
        hessian_diag = examples.sums(variances, power=2) + precisions
        # Weights that a diagonal Newton step would push below 0 are updated independently; the rest are solved jointly.
        is_free = coefficients - gradient / hessian_diag > lower_bounds
        step = np.where(
            is_free,
            _solve_conjugate_gradient(apply_hessian, is_free * gradient, hessian_diag),
            gradient / hessian_diag,
        )
        current_loss = objective(coefficients)
        while (
            objective(candidate := np.maximum(coefficients - step, lower_bounds))
            > current_loss
        ):
            step /= 2
        coefficients = candidate
    raise RuntimeError(f"the term weights have not converged after {MAX_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = target`` using conjugate gradients with a diagonal (Jacobi) preconditioner."""
    solution = np.zeros_like(target)
    residual = target
    direction = target / diagonal
    sq_norm = initial_sq_norm = (residual * direction).sum()
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if sq_norm <= 1e-3 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = (residual * residual / diagonal).sum()
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
