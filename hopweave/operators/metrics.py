"""Model evaluation metrics. Accuracy is measured per label, not as an exact match per vertex."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.arrow import slice_batches, to_matrix
from hopweave.functions.cells import Cells
from hopweave.operators.skew import top_n_per_group
from hopweave.storage import materialize

# Round losses to this many decimals before ranking, so summation order cannot reorder ties.
RANKING_DECIMALS = 9


def compute_group_metrics(
    vertex_metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``vertex_count``, ``loss`` and ``accuracy`` per group, such as a batch or a graph."""
    return vertex_metrics.groupBy(*by).agg(
        F.count("*").alias("vertex_count"),
        F.avg("loss").alias("loss"),
        F.avg("accuracy").alias("accuracy"),
    )


def average_group_metrics(
    group_metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute macro and vertex-weighted (``pooled_*``) averages of the per-group metrics."""
    vertex_count = F.sum("vertex_count")
    return group_metrics.groupBy(*by).agg(
        vertex_count.alias("vertex_count"),
        F.count("*").alias("group_count"),
        F.avg("loss").alias("loss"),
        F.avg("accuracy").alias("accuracy"),
        (F.expr("sum(loss * vertex_count)") / vertex_count).alias("pooled_loss"),
        (F.expr("sum(accuracy * vertex_count)") / vertex_count).alias(
            "pooled_accuracy"
        ),
    )


def with_overall_means(group_metrics: DataFrame) -> DataFrame:
    """Add the macro averages ``mean_loss`` and ``mean_accuracy`` to every group's row."""
    group_metrics = materialize(group_metrics)
    overall = average_group_metrics(group_metrics).first()
    return group_metrics.withColumns(
        {
            f"mean_{name}": F.lit(overall[name]).cast("double")
            for name in ("loss", "accuracy")
        }
    )


def top_loss_vertices(
    vertex_metrics: DataFrame, by: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` highest-loss vertices in each group, with their rank in ``place``."""
    order_by = F.round("loss", RANKING_DECIMALS).desc(), "id"
    return top_n_per_group(vertex_metrics, by, order_by, n)


def label_confusion_matrix(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``f1`` and the mean ``loss`` per label ``k``."""
    count_columns = ["tp", "fp", "fn", "tn"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_labels = weights.shape[1]
        counts = np.zeros((len(count_columns), num_labels), np.int64)
        loss = np.zeros(num_labels)
        for batch in slice_batches(batches):
            cells = Cells(to_matrix(batch["h"]), weights, to_matrix(batch["labels"]))
            y_pred, y_true = cells.predicted, cells.labels
            counts += np.sum(
                [
                    y_pred & y_true,
                    y_pred & ~y_true,
                    ~y_pred & y_true,
                    ~y_pred & ~y_true,
                ],
                axis=1,
            )
            loss += cells.loss().sum(axis=0)
        if counts.any():
            k = np.arange(num_labels, dtype=np.int32)
            yield pa.record_batch([k, *counts, loss], ["k", *count_columns, "loss"])

    schema = "k int, tp bigint, fp bigint, fn bigint, tn bigint, loss double"
    partial_sums = inputs.select("h", "labels").mapInArrow(aggregate_partition, schema)
    totals = partial_sums.groupBy("k").agg(
        *(F.sum(name).alias(name) for name in [*count_columns, "loss"])
    )
    return totals.select(
        "k",
        *count_columns,
        F.expr("try_divide(2 * tp, 2 * tp + fp + fn)").alias("f1"),
        F.expr("loss / (tp + fp + fn + tn)").alias("loss"),
    )
