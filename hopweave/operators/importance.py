"""Feature importance by ablation: the loss with each feature set to its mean, without retraining.

Ablating a feature changes one model input of a vertex, which shifts its scores by a multiple of one
weight row. All losses can therefore be computed in one pass over the inputs, joining the graph once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopweave.functions.arrow import slice_batches, to_matrix
from hopweave.functions.cells import Cells
from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import build_model_inputs
from hopweave.operators.totals import Totals, tree_sum
from hopweave.session import create_small_df
from hopweave.storage import materialize

SCHEMA = (
    "j int, feature_mean double, base_loss double, "
    "loss_without_own double, loss_without_neighbors double, loss_without_both double"
)


def compute_feature_ablation_losses(graph: Graph, model: Model) -> DataFrame:
    """Compute the mean loss with each feature ``j`` replaced by its mean over all vertices.

    The feature is ablated in three ways: in each vertex's own features, in the neighbor mean of
    each vertex that has neighbors, and in both. A graph without vertices gives an empty DataFrame.
    """
    inputs = materialize(
        build_model_inputs(model, graph).select("h", "labels", "in_degree")
    )
    num_features = graph.widths.features
    num_partitions = inputs.rdd.getNumPartitions()
    totals = tree_sum(inputs, _input_sums, num_partitions)
    if not totals:
        return create_small_df(inputs.sparkSession, [], SCHEMA)

    means = totals["inputs"][:num_features] / totals["vertices"]
    sum_losses = partial(
        _loss_sums,
        weights=model.weights,
        means=means,
        shift=model.layout.mean_index(graph.widths),
    )
    losses = tree_sum(inputs, sum_losses, num_partitions)["losses"] / totals["vertices"]
    rows = [
        (j, *row) for j, row in enumerate(np.column_stack([means, losses]).tolist())
    ]
    return create_small_df(inputs.sparkSession, rows, SCHEMA)


def _input_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Totals]:
    return (
        {"inputs": to_matrix(batch["h"]).sum(axis=0), "vertices": len(batch)}
        for batch in batches
    )


def _loss_sums(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    means: np.ndarray,
    shift: int,
) -> Iterator[Totals]:
    """Yield per-feature sums of the vertex losses for the baseline and the three ablations."""
    for batch in slice_batches(batches):
        inputs = to_matrix(batch["h"])
        has_neighbors = batch["in_degree"].to_numpy() > 0
        cells = Cells(inputs, weights, to_matrix(batch["labels"]))
        loss_sums = np.full((len(means), 4), cells.loss().sum())
        for j, mean in enumerate(means):
            own_delta = np.outer(mean - inputs[:, j], weights[j])
            neighbor_delta = np.outer(
                (mean - inputs[:, shift + j]) * has_neighbors, weights[shift + j]
            )
            score_deltas = own_delta, neighbor_delta, own_delta + neighbor_delta
            loss_sums[j, 1:] = [
                cells.moved_by(delta).loss().sum() for delta in score_deltas
            ]
        yield {"losses": loss_sums / weights.shape[1]}
