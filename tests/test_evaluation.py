"""Tests that ranking metrics are independent of binning and feature ablation handles both layouts."""

import numpy as np
import pytest

from hopweave.model import Layout, Model, Widths
from hopweave.operators import skew
from hopweave.operators.graph import Graph
from hopweave.operators.importance import compute_feature_ablation_losses
from hopweave.operators.ranking import compute_ranking_metrics
from hopweave.session import create_small_df
from tests.support.compare import assert_rows_equal, collect_sorted_rows

INPUT_SCHEMA = "split string, h array<double>, labels array<double>"


@pytest.mark.parametrize("bin_vertices", [7, 1000])
def test_ranking_metrics_match_pairwise_reference_with_many_ties(spark, bin_vertices):
    rng = np.random.default_rng(1)
    inputs = rng.integers(-3, 4, (300, 2)) * (rng.random((300, 1)) < 0.6) / 1.0
    weights = rng.normal(size=(2, 3))
    splits = rng.choice(["a", "b"], 300)
    labels = np.column_stack([rng.random(300) < 0.3, np.zeros(300), np.ones(300)])

    expected = []
    for split in "ab":
        for k in range(3):
            scores, y_true = (inputs @ weights)[splits == split, k], labels[
                splits == split, k
            ]
            pairwise_auc = (
                np.sign(np.subtract.outer(scores[y_true == 1], scores[y_true == 0])) + 1
            ) / 2
            precisions = np.array(
                [
                    y_true[scores >= threshold].mean()
                    for threshold in scores[y_true == 1]
                ]
            )
            means = (
                float(values.mean()) if values.size else None
                for values in (pairwise_auc, precisions)
            )
            expected.append((split, k, *pairwise_auc.shape, *means))

    rows = zip(splits.tolist(), inputs.tolist(), labels.tolist())
    inputs_df = create_small_df(
        spark, rows, "split string, h array<double>, labels array<double>"
    )
    assert_rows_equal(
        compute_ranking_metrics(inputs_df.repartition(3), weights, bin_vertices),
        expected,
    )


def test_scores_are_packed_into_runs_and_ties_aggregated_before_join(
    spark, monkeypatch
):
    captured_rows = []

    def spy_weighted_join(df, *args):
        captured_rows.extend(
            collect_sorted_rows(df.selectExpr("positives", "negatives", "size(steps)"))
        )
        return skew.weighted_join(df, *args)

    # Half of the vertices tie at a score of 0.
    inputs_df = spark.range(2000, numPartitions=1).selectExpr(
        "'a' AS split",
        "array(greatest(id - 999, 0) / 100D) AS h",
        "array(id % 2) AS labels",
    )
    monkeypatch.setattr("hopweave.operators.ranking.weighted_join", spy_weighted_join)
    compute_ranking_metrics(inputs_df, np.ones((1, 1)))
    assert captured_rows == [(0, 1, 500), (0, 500, 1), (1, 0, 500), (500, 0, 1)]


@pytest.mark.parametrize("bin_vertices", [7, 1000])
def test_preserves_order_of_close_extreme_and_non_finite_scores(spark, bin_vertices):
    # Ascending groups of scores that tie after rounding. The maximum delta in a run is 2.147483647.
    groups = [
        [-np.inf],
        [-1e200],
        [-2.147483647],
        [-4e-10, -0.0, 0.0, 4e-10],
        [6e-10, 1e-9],
    ]
    groups += [
        [2.147483649],
        [2.14748365],
        [1e10],
        [1e10 + 1e-5],
        [1e200],
        [np.inf],
        [np.nan],
    ]
    ranks, scores = zip(
        *[(rank, x) for rank, group in enumerate(groups) for x in group] * 5
    )
    ranks, y_true = np.array(ranks), np.random.default_rng(2).random(len(ranks)) < 0.5
    pairwise_auc = (np.sign(np.subtract.outer(ranks[y_true], ranks[~y_true])) + 1) / 2
    average_precision = np.mean(
        [y_true[ranks >= threshold].mean() for threshold in ranks[y_true]]
    )

    rows = [("a", [score], [float(label)]) for score, label in zip(scores, y_true)]
    inputs_df = create_small_df(spark, rows, INPUT_SCHEMA).repartition(2)
    expected = [("a", 0, *pairwise_auc.shape, pairwise_auc.mean(), average_precision)]
    assert_rows_equal(
        compute_ranking_metrics(inputs_df, np.ones((1, 1)), bin_vertices), expected
    )
    assert compute_ranking_metrics(
        inputs_df.limit(0), np.ones((1, 1)), bin_vertices
    ).isEmpty()


def test_ranking_metrics_unchanged_with_more_tasks_and_bins_over_broadcast_limit(
    spark, setting, monkeypatch
):
    inputs_df = spark.range(600, numPartitions=5).selectExpr(
        "'a' AS split", "array(sin(id % 400)) AS h", "array(int(id % 3 = 0)) AS labels"
    )
    expected = collect_sorted_rows(compute_ranking_metrics(inputs_df, np.ones((1, 1))))
    monkeypatch.setattr(skew, "VECTOR_TASK_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    assert_rows_equal(
        compute_ranking_metrics(inputs_df, np.ones((1, 1)), bin_vertices=100), expected
    )


@pytest.mark.parametrize("layout", Layout)
def test_ablation_changes_loss_only_for_inputs_with_nonzero_weight(spark, layout):
    rows = [(1, [4.0, 0.0], [1.0]), (2, [0.0, 6.0], [1.0])]
    vertices_df = create_small_df(
        spark, rows, "id bigint, features array<double>, labels array<double>"
    )
    graph = Graph(
        vertices_df,
        create_small_df(spark, [(1, 2)], "src bigint, dst bigint"),
        Widths(2, 1),
    )
    # The only nonzero weight is on feature 0 of the neighbor mean.
    weights = np.array(
        [[0, 0, 0, 1, 0, 0] if layout is Layout.TWO_BIAS else [0, 0, 1, 0, 0]]
    ).T
    base_loss, ablated_loss = (np.log1p(np.exp([0, -score])).mean() for score in (4, 2))
    expected = [
        (0, 2.0, base_loss, base_loss, ablated_loss, ablated_loss),
        (1, 3.0, base_loss, base_loss, base_loss, base_loss),
    ]
    assert_rows_equal(
        compute_feature_ablation_losses(graph, Model(weights, layout)),
        expected,
        tolerance=1e-7,
    )
