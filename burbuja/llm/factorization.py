"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

import math
from typing import NamedTuple

import numpy as np

from burbuja.llm.batches import lengths_to_offsets, parent_indices, ranges

_BATCH_ROWS = 64
_MIN_STEPS = 300
_BIAS_LEARNING_RATE = 1.0
_WEIGHT_LEARNING_RATE = 2.0
_FACTOR_LEARNING_RATE = 12.0
_MAX_FACTOR_UPDATE_NORM = 0.25
_FACTOR_PENALTY = 2e-3
_INIT_STDDEV = 0.05
# G-test critical value: about one feature in a thousand exceeds it by chance.
_CHI_SQUARED_THRESHOLD = 10.8


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: each entry's column index and value, plus row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.columns[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Remap column indices, dropping entries whose column maps to -1."""
        columns = column_map[self.columns]
        mask = columns >= 0
        return SparseRows(
            columns[mask], self.values[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def sum_by_row(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((len(is_nonempty), *terms.shape[1:]), terms.dtype)
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums


class FactorizationMachine(NamedTuple):
    """Models log odds with a bias, linear weights and factorized pairwise feature interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability of each row."""
        return self.forward(rows)[0]

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, each entry's scaled factor vector, and their per-row sums.

        Pairwise interactions are computed in linear time, as half the difference between the
        square of the sum and the sum of squares.
        """
        vectors = self.factors.take(rows.columns, axis=0) * rows.values[:, None]
        sums = rows.sum_by_row(vectors)
        entry_terms = (
            self.weights[rows.columns] * rows.values - _squared_norms(vectors) / 2
        )
        log_odds = self.bias + rows.sum_by_row(entry_terms) + _squared_norms(sums) / 2
        return (
            1 / (1 + np.exp(-np.clip(log_odds.astype(float), -500, 500))),
            vectors,
            sums,
        )


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    n_factors: int,
    n_passes: int = 3,
) -> FactorizationMachine:
    """Minimize logistic loss by stochastic gradient descent on class-balanced mini-batches.

    If either class has no examples, training is skipped and every row is predicted negative.

    Features far outnumber rows, so both weights and factors are regularized. Each weight's learning
    rate scales with its feature's association with the label, and is zero if that association is
    not statistically significant. Every feature gets factors, since two features may be predictive
    only in combination, but L2 decay shrinks factors that the data does not support.
    """
    rng = np.random.default_rng(0)
    factors = rng.normal(0, _INIT_STDDEV, (n_features, n_factors)).astype(np.float32)
    model = FactorizationMachine(np.zeros(1), np.zeros(n_features, np.float32), factors)
    class_indices = np.flatnonzero(~labels), np.flatnonzero(labels)
    if not all(map(len, class_indices)):
        return model._replace(
            bias=np.array([-math.log(len(labels) + 2)]), factors=factors * 0
        )

    weight_lr = _WEIGHT_LEARNING_RATE * _association_scores(rows, labels, n_features)
    squared_gradients = np.full(n_features, 1e-8)
    n_steps = max(_MIN_STEPS, n_passes * len(labels) // _BATCH_ROWS)
    for lr_scale in np.linspace(1, 0, n_steps, endpoint=False).tolist():
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_ROWS // 2) for indices in class_indices]
        )
        bias_grad, weight_grads, factors = _compute_gradients(
            model, rows.take(batch), labels[batch]
        )
        squared_gradients += weight_grads**2
        model.bias[:] -= lr_scale * _BIAS_LEARNING_RATE * bias_grad
        model.weights[:] -= weight_lr * weight_grads / np.sqrt(squared_gradients)
        update = (
            lr_scale
            * _FACTOR_LEARNING_RATE
            * (factors + _FACTOR_PENALTY * model.factors)
        )
        model.factors[:] -= update.clip(
            -_MAX_FACTOR_UPDATE_NORM, _MAX_FACTOR_UPDATE_NORM
        )
    return model


def _compute_gradients(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> FactorizationMachine:
    probabilities, vectors, sums = model.forward(rows)
    errors = (probabilities - labels) / len(labels)
    row_indices = parent_indices(rows.offsets)
    weight_grads = (errors[row_indices] * rows.values).astype(np.float32)
    factor_grads = (sums.take(row_indices, axis=0) - vectors) * weight_grads[:, None]
    gradients = np.array(
        [
            np.bincount(rows.columns, x, len(model.weights))
            for x in (weight_grads, *factor_grads.T)
        ],
        np.float32,
    )
    return FactorizationMachine(errors.sum(), gradients[0], gradients[1:].T)


def _association_scores(
    rows: SparseRows, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's absolute log odds ratio, shrunk to zero as its significance drops."""
    cells = rows.columns + n_features * labels[parent_indices(rows.offsets)]
    present_counts = np.bincount(cells, minlength=2 * n_features).reshape(2, n_features)
    observed = np.stack(
        [present_counts, np.bincount(labels)[:, None] - present_counts]
    ).astype(float)
    expected = (
        observed.sum(0, keepdims=True) * observed.sum(1, keepdims=True) / len(labels)
    )
    log_ratio = np.log(
        np.divide(observed, expected, np.ones_like(observed), where=observed > 0)
    )
    g_statistic = np.maximum(
        2 * (observed * log_ratio).sum((0, 1)), _CHI_SQUARED_THRESHOLD
    )
    log_odds = np.log((observed[0] + 0.5) / (observed[1] + 0.5))
    return np.abs(log_odds[1] - log_odds[0]) * (
        1 - _CHI_SQUARED_THRESHOLD / g_statistic
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
