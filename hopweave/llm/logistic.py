"""Sparse logistic regression for models fitted on a bounded sample."""

import math
from dataclasses import dataclass

import numpy as np

from hopweave.llm.arrays import lengths_to_offsets

# Elastic-net penalty on the summed loss. The L1 term zeroes the weights of spuriously correlated
# features, whose contributions would otherwise accumulate in long texts.
L1_PENALTY = 0.02
L2_PENALTY = 0.3

# Coordinate descent stops once the largest weight change in a sweep is below this tolerance.
TOLERANCE = 0.005
MAX_SWEEPS = 60

# Bias magnitude used when the training data contains fewer than two classes.
SATURATION_LOGIT = 12.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def with_column(self, values: np.ndarray) -> "SparseRows":
        n_rows, n_cols = self.shape
        return SparseRows(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_cols)]),
            np.concatenate([self.values, values]),
            (n_rows, n_cols + 1),
        )

    def without_columns(self, columns: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with the given columns zeroed out."""
        mask = ~np.isin(self.columns, columns)
        return SparseRows(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: SparseRows, targets: np.ndarray) -> "Logistic":
        """Fit to 0/1 ``targets`` by Newton coordinate descent, ignoring rows with a NaN target."""
        n_positive = np.sum(targets == 1)
        n_negative = np.sum(targets == 0)
        if not (n_positive and n_negative):
            return cls(
                np.zeros(features.shape[1]),
                SATURATION_LOGIT if n_positive else -SATURATION_LOGIT,
            )

        column_stats = _precompute_column_stats(
            features.with_column(np.ones(len(targets))), targets
        )
        weights = np.append(
            np.zeros(features.shape[1]), np.log(n_positive / n_negative)
        )
        logits = np.full(len(targets), weights[-1])
        # Randomise the order: stems of a word are nearly collinear, so a fixed order would zigzag.
        rng = np.random.default_rng(0)
        for _ in range(MAX_SWEEPS):
            prev_weights = weights.copy()
            for index in rng.permutation(len(column_stats)).tolist():
                rows, values, squares, base_gradient = column_stats[index]
                # The probability is (1 + tanh) / 2; its derivative in the logit is (1 - tanh**2) / 4.
                tanh = np.tanh(logits[rows] / 2)
                gradient = base_gradient + values @ tanh / 2
                hessian = squares @ (1 - tanh * tanh) / 4
                penalised = index < features.shape[1]
                step = _newton_step(
                    *map(float, (weights[index], gradient, hessian)), penalised
                )
                if step:
                    weights[index] += step
                    logits[rows] += step * values
            if np.abs(weights - prev_weights).max() < TOLERANCE:
                break
        return cls(weights[:-1], float(weights[-1]))

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        products = features.values * self.weights[features.columns]
        return _sigmoid(
            np.bincount(features.rows, products, features.shape[0]) + self.bias
        )


def _precompute_column_stats(features: SparseRows, targets: np.ndarray) -> list[tuple]:
    """Return each column's labelled rows, values, squared values and gradient at zero logits."""
    indices = np.flatnonzero(~np.isnan(targets)[features.rows])
    indices = indices[np.argsort(features.columns[indices], kind="stable")]
    offsets = lengths_to_offsets(
        np.bincount(features.columns[indices], minlength=features.shape[1])
    )
    rows = features.rows[indices]
    values = features.values[indices].astype(np.float64)
    columns = zip(np.split(rows, offsets[1:-1]), np.split(values, offsets[1:-1]))
    return [
        (rows, values, values**2, values @ (0.5 - targets[rows]))
        for rows, values in columns
    ]


def _newton_step(
    weight: float, gradient: float, hessian: float, penalised: bool
) -> float:
    """Return the step minimising the local quadratic model, clipped to a trust radius of 1."""
    numerator = hessian * weight - gradient
    soft_thresholded = math.copysign(
        max(abs(numerator) - L1_PENALTY * penalised, 0.0), numerator
    )
    return min(
        max(
            soft_thresholded / (hessian + L2_PENALTY * penalised + 1e-12) - weight, -1.0
        ),
        1.0,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
