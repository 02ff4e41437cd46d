"""Weights and gradients as DataFrames, for inspection or for running single training steps.

``i`` is the input index and ``k`` the label index. Saturated outputs contribute zero gradient.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.arrow import slice_batches, to_column, to_matrix
from hopweave.functions.cells import Cells
from hopweave.functions.hashing import DEFAULT_SEED, portable_uniform
from hopweave.model import Layout, Model, Widths
from hopweave.operators.skew import spread


def infer_widths(features: DataFrame, labels: DataFrame) -> Widths | None:
    """Return the most common vector lengths (larger on ties), or None if a table has no vectors."""
    lengths = features.select(F.array_size("features").alias("features")).unionByName(
        labels.select(F.array_size("labels").alias("labels")), allowMissingColumns=True
    )
    mode_exprs = (-F.mode(-F.col(name), deterministic=True) for name in lengths.columns)
    modes = tuple(lengths.agg(*mode_exprs).first())
    return None if None in modes else Widths(*modes)


def initial_weights(
    spark: SparkSession, widths: Widths, layout: Layout, seed: int
) -> DataFrame:
    """Return ``i``, ``k`` and ``w``, uniform in ``+/-0.5 / sqrt(num_inputs)``; the last row is 0."""
    num_inputs, num_labels = layout.shape(widths)
    indices = spark.range(num_inputs * num_labels).selectExpr(
        f"int(id div {num_labels}) AS i", f"int(id % {num_labels}) AS k"
    )
    random_weight = (portable_uniform(seed, "i", "k") - 0.5) / math.sqrt(num_inputs)
    return indices.withColumn(
        "w", F.when(F.col("i") == num_inputs - 1, 0.0).otherwise(random_weight)
    )


def initial_model(
    spark: SparkSession,
    widths: Widths,
    layout: Layout = Layout.TWO_BIAS,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Create an untrained model from ``initial_weights``."""
    weights_df = initial_weights(spark, widths, layout, seed)
    return Model(df_to_weights(weights_df, layout.shape(widths)), layout)


def matrix_to_arrow(matrix: np.ndarray, column_name: str) -> pa.Table:
    """Convert a weight-shaped matrix to one row per input, with ``i`` and a list of its values."""
    return pa.table(
        {"i": np.arange(len(matrix), dtype=np.int32), column_name: to_column(matrix)}
    )


def weights_to_df(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert a weight matrix to a DataFrame of ``i``, ``k`` and ``w``."""
    rows = spark.createDataFrame(matrix_to_arrow(weights, "w"))
    return rows.select("i", F.posexplode("w").alias("k", "w"))


def df_to_weights(weights_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect a DataFrame of ``i``, ``k`` and ``w`` into a dense matrix of the given shape."""
    table = weights_df.toArrow()
    weights = np.zeros(shape)
    weights[table["i"].to_numpy(), table["k"].to_numpy()] = table["w"].to_numpy()
    return weights


def batch_gradients(
    batched: DataFrame, weights: np.ndarray, num_tasks: int | None = None
) -> DataFrame:
    """Return each label's ``gradient`` per ``batch_id`` and ``i``, summed over the batch.

    If ``num_tasks`` is set, the batches are distributed over that many partitions.
    """

    def compute_batch_gradient(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        cells = Cells(to_matrix(batch["h"]), weights, to_matrix(batch["labels"]))
        gradient_table = matrix_to_arrow(cells.gradient(), "gradient")
        return gradient_table.add_column(
            0, "batch_id", pa.repeat(key[0], len(gradient_table))
        )

    inputs = batched.select("batch_id", "h", "labels")
    by_batch = spread(inputs, ["batch_id"], num_tasks).groupBy("batch_id")
    return by_batch.applyInArrow(
        compute_batch_gradient, "batch_id bigint, i int, gradient array<double>"
    )


def mean_gradient(
    inputs: DataFrame, weights: np.ndarray, batch_count: int
) -> DataFrame:
    """Return ``i``, ``k`` and the mean ``gradient`` over all batches.

    The mean equals the sum over all vertices divided by the number of batches, so each task sums
    its own partition and no shuffle by batch is needed.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            Cells(to_matrix(block["h"]), weights, to_matrix(block["labels"])).gradient()
            for block in slice_batches(batches)
        )
        if isinstance(total, np.ndarray):
            yield from matrix_to_arrow(total, "sums").to_batches()

    partial_sums = inputs.select("h", "labels").mapInArrow(
        sum_partition, "i int, sums array<double>"
    )
    exploded = partial_sums.select("i", F.posexplode("sums").alias("k", "gradient"))
    return exploded.groupBy("i", "k").agg(
        (F.sum("gradient") / batch_count).alias("gradient")
    )


def update_weights(
    weights: DataFrame, gradient: DataFrame, learning_rate: float
) -> DataFrame:
    """Apply one plain gradient descent step to a DataFrame of ``i``, ``k`` and ``w``."""
    step = learning_rate * F.coalesce("gradient", F.lit(0.0))
    joined = weights.join(gradient, ["i", "k"], "left")
    return joined.select("i", "k", (F.col("w") - step).alias("w"))
