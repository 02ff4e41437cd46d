"""Forward pass, loss and gradient for a block of vertices. A cell is one (vertex, label) pair.

Spark has no matrix multiplication, so this is the only arithmetic that runs in NumPy. Scoring,
evaluation and training all share this code, which keeps their results consistent.
"""

from functools import cached_property

import numpy as np

# Added inside the logarithm of the guarded loss to keep it finite at probabilities 0 and 1.
LOSS_EPSILON = 1e-8

# A label is predicted positive if its probability is strictly above this threshold.
THRESHOLD = 0.5


class Cells:
    """Lazily computed matrices of shape (vertices, labels)."""

    def __init__(
        self, inputs: np.ndarray, weights: np.ndarray, labels: np.ndarray | None = None
    ):
        self.inputs = inputs
        self.scores = inputs @ weights
        self.labels = None if labels is None else labels.astype(bool, copy=False)

    def moved_by(self, delta: np.ndarray) -> "Cells":
        """Return a copy with ``delta`` added to the logits."""
        shifted = Cells.__new__(Cells)
        shifted.inputs, shifted.scores, shifted.labels = (
            self.inputs,
            self.scores + delta,
            self.labels,
        )
        return shifted

    @cached_property
    def probabilities(self) -> np.ndarray:
        """Sigmoid of the logits. Saturates to exactly 0 or 1 at the limits of double precision."""
        values = np.negative(self.scores, dtype=float)
        with np.errstate(over="ignore"):
            np.exp(values, out=values)
        values += 1.0
        return np.divide(1.0, values, out=values)

    @cached_property
    def predicted(self) -> np.ndarray:
        return self.probabilities > THRESHOLD

    @cached_property
    def correct(self) -> np.ndarray:
        return self.predicted == self.labels

    @cached_property
    def saturated(self) -> np.ndarray:
        return (self.probabilities == 0.0) | (self.probabilities == 1.0)

    def loss(self, guarded: bool = True) -> np.ndarray:
        """Return binary cross-entropy: bounded via ``LOSS_EPSILON``, or exact from the logits."""
        if guarded:
            true_label_probability = np.abs(~self.labels - self.probabilities)
            return -np.log(true_label_probability + LOSS_EPSILON)
        softplus = np.maximum(self.scores, 0.0) + np.log1p(np.exp(-np.abs(self.scores)))
        return softplus - self.labels * self.scores

    def error(self, guarded: bool = True) -> np.ndarray:
        """Return the loss gradient w.r.t. the logits. If guarded, it is 0 for saturated cells."""
        error = self.probabilities - self.labels
        if guarded:
            error[self.saturated] = 0.0
        return error

    def gradient(self, guarded: bool = True) -> np.ndarray:
        """Return the loss gradient w.r.t. the weights, summed over the block's vertices."""
        return self.inputs.T @ self.error(guarded)
