"""The classifier model, its dimensions and its input layout.

A vertex's input ``h`` is its own features followed by the mean features of its in-neighbors,
plus bias terms. The model is a single weight matrix ``W``, and label ``k`` has probability
``sigmoid(h @ W)[k]``. The size of ``W`` depends only on the vector widths, not on the graph,
so it can be held on the driver and shipped with each task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Any

import numpy as np

from hopweave.errors import ModelError


@dataclass(frozen=True)
class Widths:
    """The number of features and labels per vertex."""

    features: int = 50
    labels: int = 121


class Layout(StrEnum):
    """The position of the bias terms in a vertex's input vector.

    ``TWO_BIAS`` is ``[features, 1, neighbor mean, has a neighbor]``;
    ``ONE_BIAS`` is ``[features, neighbor mean, 1]``.
    """

    TWO_BIAS = "two_bias"
    ONE_BIAS = "one_bias"

    def shape(self, widths: Widths) -> tuple[int, int]:
        """Return the shape of a weight matrix in this layout."""
        num_bias_terms = 2 if self is Layout.TWO_BIAS else 1
        return 2 * widths.features + num_bias_terms, widths.labels

    def bias_index(self, widths: Widths) -> int:
        """Return the index of the bias input, which is 1 for every vertex."""
        return widths.features if self is Layout.TWO_BIAS else 2 * widths.features

    def mean_index(self, widths: Widths) -> int:
        """Return the index at which the neighbor mean starts."""
        return widths.features + 1 if self is Layout.TWO_BIAS else widths.features


@dataclass(frozen=True, eq=False)
class Model:
    """A weight matrix with its input configuration and training settings."""

    weights: np.ndarray
    layout: Layout = Layout.TWO_BIAS
    undirected: bool = False
    settings: Mapping[str, Any] = field(default_factory=dict)

    def require_fit(self, widths: Widths) -> None:
        """Raise ``ModelError`` if the weight matrix shape does not match ``widths``."""
        expected = self.layout.shape(widths)
        if self.weights.shape != expected:
            raise ModelError(
                f"the model has shape {self.weights.shape}, but {widths.features} features and "
                f"{widths.labels} labels in the {self.layout} layout need {expected}"
            )
