"""Per-vertex scoring operators that apply weights to layer inputs without a shuffle.

Each operator replaces the ``h`` and ``labels`` columns with its results and passes the rest through.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopweave.functions.arrow import slice_batches, to_column, to_matrix
from hopweave.functions.cells import THRESHOLD, Cells
from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import build_model_inputs


def apply_weights(
    inputs: DataFrame,
    weights: np.ndarray,
    schema: str,
    compute: Callable[[Cells], Sequence[np.ndarray]],
    *,
    labeled: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each batch's ``Cells``."""
    inputs = inputs if labeled else inputs.drop("labels")
    passthrough_schema = inputs.drop("h", "labels").schema
    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(schema).fields
    )
    passthrough_names = passthrough_schema.names
    output_names = output_schema.names

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            labels = to_matrix(batch["labels"]) if labeled else None
            results = compute(Cells(to_matrix(batch["h"]), weights, labels))
            columns = [
                *batch.select(passthrough_names).columns,
                *map(to_column, results),
            ]
            yield pa.record_batch(columns, output_names)

    return inputs.mapInArrow(score_partition, output_schema)


def linear_scores(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``z``, the raw score (logit) of each label."""
    return apply_weights(
        inputs, weights, "z array<double>", lambda cells: [cells.scores]
    )


def probabilities(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``prob``, the probability of each label, independent of the other labels."""
    return apply_weights(
        inputs, weights, "prob array<double>", lambda cells: [cells.probabilities]
    )


def with_label_indexes(scored: DataFrame) -> DataFrame:
    """Add ``label_indexes``, the ascending indexes at which ``prob`` exceeds ``THRESHOLD``."""
    indexes = F.transform(
        "prob", lambda probability, k: F.when(probability > THRESHOLD, k)
    )
    return scored.withColumn("label_indexes", F.array_compact(indexes))


def predictions(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``predicted`` (0 or 1 per label) and ``positive_count``, the number of 1s."""

    def compute(cells: Cells) -> list[np.ndarray]:
        return [
            cells.predicted.astype(np.int32),
            cells.predicted.sum(axis=1, dtype=np.int32),
        ]

    return apply_weights(
        inputs, weights, "predicted array<int>, positive_count int", compute
    )


def cell_losses(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``loss``, the numerically guarded cross-entropy of each label."""
    schema = "loss array<double>"
    return apply_weights(
        inputs, weights, schema, lambda cells: [cells.loss()], labeled=True
    )


def cell_errors(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the per-label error signal ``delta`` (0 for saturated labels) and ``saturated_count``."""

    def compute(cells: Cells) -> list[np.ndarray]:
        return [cells.error(), cells.saturated.sum(axis=1, dtype=np.int32)]

    schema = "delta array<double>, saturated_count int"
    return apply_weights(inputs, weights, schema, compute, labeled=True)


def vertex_metrics(
    inputs: DataFrame, weights: np.ndarray, guarded: bool = True
) -> DataFrame:
    """Add each vertex's ``loss`` and ``accuracy``, averaged over its labels, and ``wrong_count``."""

    def compute(cells: Cells) -> list[np.ndarray]:
        wrong_count = (~cells.correct).sum(axis=1, dtype=np.int32)
        return [
            cells.loss(guarded).mean(axis=1),
            cells.correct.mean(axis=1),
            wrong_count,
        ]

    schema = "loss double, accuracy double, wrong_count int"
    return apply_weights(inputs, weights, schema, compute, labeled=True)


def score_graph(
    graph: Graph,
    model: Model,
    operator: Callable[[DataFrame, np.ndarray], DataFrame] = probabilities,
) -> DataFrame:
    """Apply a scoring operator to the graph's model inputs, returning vertex keys and results."""
    inputs = build_model_inputs(model, graph)
    vector_columns = (name for name in ("h", "labels") if name in inputs.columns)
    return operator(inputs.select(*graph.vertex_key, *vector_columns), model.weights)
