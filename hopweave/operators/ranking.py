"""Ranking metrics: exact ROC AUC and average precision.

Both need, for every vertex, the number of positives and negatives that score at least as high. A
single label has too many vertices for one task, so its scores are partitioned into quantile bins.
Each task computes cumulative counts within a bin and offsets them by the totals of the higher bins.

Shuffling one row per vertex and label would move far more data than the graph itself, so scores are
delta-encoded in ascending runs. They are rounded to a fixed precision, which makes the encoding
lossless: a run stores its lowest score and integer deltas in units of the last decimal place.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.functions.arrow import to_matrix
from hopweave.functions.cells import Cells
from hopweave.operators.metrics import RANKING_DECIMALS
from hopweave.operators.scoring import linear_scores
from hopweave.operators.skew import spread, estimate_vector_shuffle_tasks, weighted_join
from hopweave.storage import materialize

BIN_KEYS = ["split", "k", "bin"]
CLASS_COUNT_COLUMNS = ["positives", "negatives"]

# A run of scores within one bin. The ``positives`` and ``negatives`` counts apply to each score.
RUNS_SCHEMA = (
    "split string, k int, bin bigint, positives bigint, negatives bigint, "
    "lowest double, steps array<int>"
)
BIN_SUMS_SCHEMA = "split string, k int, positives bigint, negatives bigint, margin double, precisions double"
SCORE_SCALE = 10.0**RANKING_DECIMALS
MAX_DELTA = np.iinfo(np.int32).max

# Target bin size (until MAX_BINS is reached), and the sample size per bin for estimating bin edges.
VERTICES_PER_BIN = 500_000
MAX_BINS = 4096
SAMPLES_PER_BIN = 100


def compute_ranking_metrics(
    inputs: DataFrame, weights: np.ndarray, bin_vertices: int = VERTICES_PER_BIN
) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``average_precision`` per ``split`` and label ``k``.

    Ties count as half in ROC AUC, and the precision at a positive includes all tied scores. ROC AUC
    is null unless both classes are present, and average precision is null without positives.
    """
    inputs = materialize(inputs.select("split", "h", "labels"))
    count_classes = partial(
        _count_classes_by_score,
        weights=weights,
        edges=_estimate_bin_edges(inputs, weights, bin_vertices),
    )
    runs = inputs.mapInArrow(count_classes, RUNS_SCHEMA)

    run_length = F.array_size("steps")
    class_totals = (F.sum(F.col(c) * run_length).alias(c) for c in CLASS_COUNT_COLUMNS)
    bins = runs.groupBy(BIN_KEYS).agg(F.sum(run_length).alias("scores"), *class_totals)
    descending_window = Window.partitionBy("split", "k").orderBy(F.desc("bin"))
    counts_above = (
        (F.sum(c).over(descending_window) - F.col(c)).alias(f"{c}_above")
        for c in CLASS_COUNT_COLUMNS
    )
    bins = materialize(bins.select(*BIN_KEYS, "scores", *counts_above))

    partitioned_runs = spread(runs, BIN_KEYS, estimate_vector_shuffle_tasks(inputs))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        weighted_join(partitioned_runs, bins, BIN_KEYS, "scores")
        .drop("scores")
        .groupBy(BIN_KEYS)
        .applyInArrow(_aggregate_bin, BIN_SUMS_SCHEMA)
        .groupBy("split", "k")
        .agg(
            F.sum("positives").alias("positive_count"),
            F.sum("negatives").alias("negative_count"),
            F.try_divide(pair_count + F.sum("margin"), 2 * pair_count).alias("roc_auc"),
            F.try_divide(F.sum("precisions"), F.sum("positives")).alias(
                "average_precision"
            ),
        )
    )


def _estimate_bin_edges(
    inputs: DataFrame, weights: np.ndarray, bin_vertices: int
) -> np.ndarray:
    """Estimate each label's ascending bin edges from a sample. They only affect partitioning."""
    row_count = inputs.count()
    num_bins = min(max(math.ceil(row_count / bin_vertices), 1), MAX_BINS)
    edges = np.zeros((weights.shape[1], num_bins - 1))
    if num_bins > 1:
        sample = inputs.select("h").sample(
            min(1.0, SAMPLES_PER_BIN * num_bins / row_count), seed=1
        )
        scores = linear_scores(sample, weights).select(
            F.posexplode("z").alias("k", "score")
        )
        quantiles = F.percentile_approx(
            "score", F.lit(np.arange(1, num_bins) / num_bins), 10 * num_bins
        )
        for k, label_quantiles in scores.groupBy("k").agg(quantiles).collect():
            edges[k] = label_quantiles
    return edges


def _count_classes_by_score(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate class counts per distinct score in each batch, so ties cannot skew a bin."""
    for batch in batches:
        for split in batch["split"].unique():
            split_batch = batch.filter(pc.equal(batch["split"], split))
            cells = Cells(
                to_matrix(split_batch["h"]), weights, to_matrix(split_batch["labels"])
            )
            for k, scores in enumerate(cells.scores.T):
                yield _encode_runs(split, k, scores, cells.labels[:, k], edges[k])


def _encode_runs(
    split: pa.Scalar, k: int, scores: np.ndarray, labels: np.ndarray, edges: np.ndarray
) -> pa.RecordBatch:
    """Delta-encode one label's scores as ``RUNS_SCHEMA`` rows.

    The first delta of each run is 0. A delta above ``MAX_DELTA`` starts a new run.
    """
    scaled_scores = np.rint(scores * SCORE_SCALE)
    positive_scores, positive_counts = np.unique(
        scaled_scores.compress(labels), return_counts=True
    )
    negative_scores, negative_counts = np.unique(
        scaled_scores.compress(~labels), return_counts=True
    )
    # The sign encodes the class. A stable sort groups equal counts and keeps their scores ascending.
    counts = np.append(-negative_counts, positive_counts)
    sort_order = np.argsort(counts, kind="stable")
    scaled_scores = np.append(negative_scores, positive_scores)[sort_order]
    counts = counts[sort_order]
    bins = np.searchsorted(edges, scaled_scores / SCORE_SCALE)

    gaps = np.diff(scaled_scores)
    continues_run = (np.diff(bins) == 0) & (np.diff(counts) == 0) & (gaps <= MAX_DELTA)
    run_starts = np.append(0, np.flatnonzero(~continues_run) + 1)
    deltas = np.append(0, np.where(continues_run, gaps, 0)).astype(np.int32)
    return pa.record_batch(
        {
            "split": pa.repeat(split, len(run_starts)),
            "k": np.full(len(run_starts), k, np.int32),
            "bin": bins[run_starts],
            "positives": np.maximum(counts[run_starts], 0),
            "negatives": np.maximum(-counts[run_starts], 0),
            "lowest": scaled_scores[run_starts],
            "steps": pa.ListArray.from_arrays(
                np.append(run_starts, len(deltas)), deltas
            ),
        }
    )


def _decode_runs(runs: pa.Table) -> list[np.ndarray]:
    """Decode runs into flat arrays of rounded scores, positive counts and negative counts."""
    run_lengths = pc.list_value_length(runs["steps"]).to_numpy()
    base_scores, *class_counts = (
        np.repeat(runs[c].to_numpy(), run_lengths)
        for c in ["lowest", *CLASS_COUNT_COLUMNS]
    )
    offsets = np.cumsum(pc.list_flatten(runs["steps"]).to_numpy())
    offsets -= np.repeat(offsets[np.cumsum(run_lengths) - run_lengths], run_lengths)
    return [(base_scores + offsets) / SCORE_SCALE, *class_counts]


def _aggregate_bin(runs: pa.Table) -> pa.Table:
    """Aggregate the runs of one bin into a single ``BIN_SUMS_SCHEMA`` row."""
    scores, *class_counts = _decode_runs(runs)
    _, ranks = np.unique(scores, return_inverse=True)
    positives, negatives = (np.bincount(ranks, counts)[::-1] for counts in class_counts)
    true_positives = runs["positives_above"][0].as_py() + np.cumsum(positives)
    false_positives = runs["negatives_above"][0].as_py() + np.cumsum(negatives)
    return pa.table(
        {
            "split": runs["split"][:1],
            "k": runs["k"][:1],
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            # Concordant minus discordant positive-negative pairs. Ties count in both and cancel out.
            "margin": [
                np.sum(negatives * true_positives - positives * false_positives)
            ],
            "precisions": [
                np.sum(positives * true_positives / (true_positives + false_positives))
            ],
        }
    )
