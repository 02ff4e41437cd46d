"""Per-label decision threshold tuning, based on histograms of predicted probabilities.

A single pass counts the predictions between adjacent candidate thresholds. F1 at every threshold is
computed from cumulative sums of those counts, so the probabilities are never shuffled or sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.functions.arrow import slice_batches, to_matrix
from hopweave.functions.cells import THRESHOLD, Cells

# Thresholds are integer percentages from 1 to 99.
THRESHOLD_STEPS = 100
DEFAULT_THRESHOLD_PCT = round(THRESHOLD * THRESHOLD_STEPS)

COUNT_COLUMNS = ["val_false", "val_true", "test_false", "test_true"]


def tune_thresholds(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Find the ``threshold_pct`` that maximizes F1 on the ``val`` split for each label ``k``.

    Ties go to the threshold nearest to 50, then to the smaller one. Also returns ``val_f1`` and
    ``test_f1`` at that threshold, and ``default_test_f1`` at 50. F1 is 0 if there are no positives.
    """
    label_window = Window.partitionBy("k")

    def f1_score(split: str) -> Column:
        true_positives, false_positives = (
            F.sum(f"{split}_{actual}").over(label_window.orderBy(F.desc("percent")))
            for actual in ("true", "false")
        )
        denominator = (
            true_positives + false_positives + F.sum(f"{split}_true").over(label_window)
        )
        return F.zeroifnull(F.try_divide(2 * true_positives, denominator)).alias(
            f"{split}_f1"
        )

    f1_curves = _build_histograms(inputs, weights).select(
        "k", "percent", f1_score("val"), f1_score("test")
    )
    percent = F.col("percent")
    sort_key = F.struct("val_f1", -F.abs(percent - DEFAULT_THRESHOLD_PCT), -percent)
    return (
        f1_curves.filter(percent > 0)
        .groupBy("k")
        .agg(
            F.max_by(percent, sort_key).alias("threshold_pct"),
            F.max("val_f1").alias("val_f1"),
            F.max_by("test_f1", sort_key).alias("test_f1"),
            F.max(F.when(percent == DEFAULT_THRESHOLD_PCT, F.col("test_f1"))).alias(
                "default_test_f1"
            ),
        )
    )


def _build_histograms(inputs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each label and probability bin ``(percent, percent + 1]``."""
    num_bins = weights.shape[1] * THRESHOLD_STEPS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(COUNT_COLUMNS), num_bins), np.int64)
        for block in slice_batches(batches):
            cells = Cells(to_matrix(block["h"]), weights, to_matrix(block["labels"]))
            bins = np.searchsorted(
                np.arange(1, THRESHOLD_STEPS) / THRESHOLD_STEPS, cells.probabilities
            )
            is_test = pc.equal(block["split"], "test").to_numpy(zero_copy_only=False)
            categories = 2 * is_test[:, None] + cells.labels
            np.add.at(
                counts.ravel(),
                (
                    categories * num_bins
                    + np.arange(0, num_bins, THRESHOLD_STEPS)
                    + bins
                ).ravel(),
                1,
            )
        nonempty_bins = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonempty_bins, *(row[nonempty_bins] for row in counts)],
            ["id", *COUNT_COLUMNS],
        )

    schema = ", ".join(f"{name} bigint" for name in ["id", *COUNT_COLUMNS])
    partial_counts = inputs.select("split", "h", "labels").mapInArrow(
        count_partition, schema
    )
    all_bins = partial_counts.unionByName(
        inputs.sparkSession.range(num_bins), allowMissingColumns=True
    )
    keys = F.expr(f"int(id div {THRESHOLD_STEPS}) AS k"), F.expr(
        f"int(id % {THRESHOLD_STEPS}) AS percent"
    )
    return (
        all_bins.fillna(0)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
