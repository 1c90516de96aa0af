"""One-versus-one linear support vector machines on sparse features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Example = tuple[np.ndarray, np.ndarray]
"""A sparse feature vector, as distinct feature indices and their values."""

COST = 1.0
TOLERANCE = 0.05


@dataclass(frozen=True)
class OneVersusOne:
    """Multiclass SVM with one weight row per class pair. Positive margins favour the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, n_features: int
    ) -> "OneVersusOne":
        """Fit a binary SVM for each pair of classes, using only the examples of those classes."""
        classes = sorted(set(labels))
        pair_weights = []
        for positive_class, negative_class in combinations(classes, 2):
            indices = np.flatnonzero(
                (labels == positive_class) | (labels == negative_class)
            )
            targets = np.where(labels[indices] == positive_class, 1.0, -1.0)
            pair_weights.append(
                fit_svm([examples[i] for i in indices], targets, n_features)
            )
        return cls(classes, np.array(pair_weights, np.float32).reshape(-1, n_features))

    def elect(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class index and its minimum margin for each column of `margins`.

        The class with the most pairwise votes is chosen. Ties are broken by the largest minimum
        margin, then by class order. With only one class, the margin is infinite.
        """
        votes = np.zeros((len(self.classes), margins.shape[1]))
        min_margins = np.full(votes.shape, np.inf)
        for margin, pair in zip(
            margins, combinations(range(len(self.classes)), 2), strict=True
        ):
            for class_index, class_margin in zip(pair, (margin, -margin), strict=True):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        predictions = np.where(votes == votes.max(axis=0), min_margins, -np.inf).argmax(
            axis=0
        )
        return predictions, min_margins[predictions, np.arange(len(predictions))]


def fit_svm(
    examples: Sequence[Example],
    targets: np.ndarray,
    n_features: int,
    cost: float = COST,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Fit weights that minimize half their squared norm plus `cost` times the squared hinge loss.

    Dual coordinate descent (Hsieh et al., "A dual coordinate descent method for large-scale linear
    SVM", 2008) runs until no example violates the optimality conditions by more than `tolerance`.
    """
    weights = np.zeros(n_features, np.float32)
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in examples]

    def run_epoch(indices: np.ndarray) -> float:
        """Update each given example's dual variable once and return the largest violation."""
        max_violation = 0.0
        for i in rng.permutation(indices):
            features, values = examples[i]
            gradient = (
                targets[i] * (weights.take(features) @ values) - 1 + ridge * alphas[i]
            )
            if gradient < 0 or alphas[i] > 0:
                delta = max(-gradient / hessian_diag[i], -alphas[i])
                alphas[i] += delta
                weights[features] += np.float32(delta * targets[i]) * values
                max_violation = max(max_violation, abs(gradient))
        return max_violation

    while run_epoch(np.arange(len(examples))) > tolerance:
        # Most examples are far from the margin, so converge on the support vectors between full passes.
        while run_epoch(np.flatnonzero(alphas)) > tolerance:
            pass
    return weights
