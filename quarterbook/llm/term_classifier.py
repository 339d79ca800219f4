"""Logistic regression on term presence and term density features, fitted to soft labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from quarterbook.llm.label_model import sigmoid
from quarterbook.llm.terms import TermCounts, count_terms

_RIDGE_PENALTY = 0.02
_NEWTON_STEPS, _GRADIENT_STEPS = 16, 20

# A term's density feature saturates at one occurrence per this many words.
_DENSE = 50


@dataclass(frozen=True)
class TermClassifier:
    """A linear text classifier. `weights` holds the presence weights, the density weights, then the intercept."""

    terms: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, terms: Sequence[str], term_counts: TermCounts, labels: np.ndarray
    ) -> Self:
        """Minimise cross-entropy plus a ridge penalty by damped Newton steps. With no examples, all scores are low."""
        design = _DesignMatrix(term_counts, len(terms))
        prior = weights = np.append(np.zeros(2 * len(terms)), -2.0)

        def loss(candidate: np.ndarray) -> float:
            logits = design.times(candidate)
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + _RIDGE_PENALTY / 2 * np.square(candidate - prior).sum()

        for _ in range(_NEWTON_STEPS):
            scores = sigmoid(design.times(weights))
            gradient = design.transposed_times(scores - labels) + _RIDGE_PENALTY * (
                weights - prior
            )
            step = _solve_conjugate_gradient(design.curvature(scores), gradient)
            weights = min(
                (weights - step / 3**backtracks for backtracks in range(5)), key=loss
            )
        return cls(terms, weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 if the text has no words."""
        term_counts, _ = count_terms(texts, self.terms)
        return sigmoid(
            _DesignMatrix(term_counts, len(self.terms)).times(self.weights)
        ) * (term_counts.word_counts > 0)


class _DesignMatrix:
    """A sparse feature matrix in COO format, with one row per text and one column per weight."""

    def __init__(self, term_counts: TermCounts, num_terms: int):
        self.shape = num_texts, _ = len(term_counts.word_counts), 2 * num_terms + 1
        densities = np.minimum(
            _DENSE * term_counts.counts / term_counts.word_counts[term_counts.texts], 1
        )
        self.rows = np.concatenate(
            [term_counts.texts, term_counts.texts, np.arange(num_texts)]
        )
        self.columns = np.concatenate(
            [
                term_counts.terms,
                term_counts.terms + num_terms,
                np.full(num_texts, 2 * num_terms),
            ]
        )
        self.values = np.concatenate(
            [np.ones(len(densities)), densities, np.ones(num_texts)]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])

    def curvature(self, scores: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes Hessian-vector products of the loss at the given scores."""
        return (
            lambda vector: self.transposed_times(
                scores * (1 - scores) * self.times(vector)
            )
            + _RIDGE_PENALTY * vector
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system `matvec(x) = rhs` with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        if (squared_norm := residual @ residual) < 1e-18:
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
