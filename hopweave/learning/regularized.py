"""Ridge-regularized training that nearly converges in a few passes, with no learning rate to tune.

The Hessian of the loss is bounded by a quarter of the inputs' Gram matrix (Böhning and Lindsay,
1988). Preconditioning the gradient with that bound gives a step that is always safe and corrects
for the scale and correlation of the inputs; Nesterov momentum speeds up convergence. The bound's
size depends only on the model, so each pass costs the cluster the same as plain gradient descent.
"""

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopweave.errors import EmptyGraphError
from hopweave.learning.blocks import (
    Block,
    Blocks,
    evaluate,
    pack_blocks,
    temporary_blocks,
)
from hopweave.learning.experiments import TRAIN, VALIDATION, gradients_or_quality
from hopweave.model import Layout, Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import layer_inputs
from hopweave.operators.totals import Totals


@dataclass(frozen=True)
class RegularizedFit:
    """Fits one ridge model per value in ``penalties``, sharing the ``passes`` over the data.

    A penalty applies to the weights of standardized inputs and does not scale with the number of
    vertices, so its effect diminishes on large graphs.
    """

    penalties: tuple[float, ...] = (1.0, 10.0, 100.0)
    passes: int = 8

    def fit(self, graph: Graph, layout: Layout, is_validation: Column) -> Model:
        """Return the model with the lowest loss on ``is_validation`` vertices, trained on the rest.

        Falls back to the middle penalty if there are no validation vertices.
        """
        split = F.when(is_validation, VALIDATION).otherwise(TRAIN)
        with temporary_blocks(
            pack_blocks(layer_inputs(graph, layout), split)
        ) as blocks:
            training, validation = (
                Blocks(blocks.packed.filter(F.col("part") == part))
                for part in (TRAIN, VALIDATION)
            )
            candidates = self._minimize(training, layout.bias_index(graph.widths))
            losses = [loss for loss, _ in evaluate(validation, candidates)]
        best_index = int(np.argmin(losses)) if losses else len(self.penalties) // 2
        selection = {"validation_losses": losses, "penalty": self.penalties[best_index]}
        settings = {"trainer": "regularized", **asdict(self), **selection}
        return Model(candidates[best_index], layout, settings=settings)

    def _minimize(self, blocks: Blocks, bias_index: int) -> np.ndarray:
        moments = blocks.total(_compute_moments)
        if not moments:
            raise EmptyGraphError(
                "there is no training vertex with valid features and labels"
            )
        gram = moments["gram"]
        positives = moments["positives"]
        count = gram[bias_index, bias_index]
        variances = np.maximum(
            gram.diagonal() / count - (gram[bias_index] / count) ** 2, 0.0
        )
        ridges = np.multiply.outer(self.penalties, np.diag(variances))
        preconditioners = np.stack(
            [_pseudo_inverse(gram / 4 + ridge) for ridge in ridges]
        )

        weights = np.zeros((len(self.penalties), len(gram), len(positives)))
        weights[:, bias_index] = np.log((positives + 0.5) / (count - positives + 0.5))
        prev_weights = weights
        for step in range(self.passes):
            lookahead = weights + step / (step + 3) * (weights - prev_weights)
            totals = blocks.total(
                partial(gradients_or_quality, candidates=lookahead, guarded=False)
            )
            prev_weights = weights
            weights = lookahead - preconditioners @ (
                totals["gradients"] + ridges @ lookahead
            )
        return weights


def _compute_moments(block: Block) -> Totals:
    return {
        "gram": block.inputs.T @ block.inputs,
        "positives": block.labels.sum(axis=0),
    }


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse that is robust to zero, duplicate or badly scaled inputs."""
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1.0))
    scales = np.outer(scale, scale)
    return np.linalg.pinv(matrix / scales, rcond=1e-13, hermitian=True) / scales
