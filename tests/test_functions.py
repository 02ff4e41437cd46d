"""Boundary-value tests for the model formulas and column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopweave.functions.cells import Cells
from hopweave.functions.vectors import all_binary, all_finite
from hopweave.model import Widths
from hopweave.operators.batching import assign_buckets
from hopweave.operators.gradients import infer_widths
from hopweave.session import create_small_df
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("guarded", [True, False])
def test_gradient_matches_finite_differences(guarded):
    rng, epsilon = np.random.default_rng(9), 1e-6
    inputs = rng.normal(size=(7, 4))
    weights = rng.normal(size=(4, 3))
    labels = rng.integers(0, 2, (7, 3))
    numerical_gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        for direction in 1, -1:
            perturbed_weights = weights.copy()
            perturbed_weights[index] += direction * epsilon
            loss = Cells(inputs, perturbed_weights, labels).loss(guarded).sum()
            numerical_gradient[index] += direction * loss / (2 * epsilon)
    np.testing.assert_allclose(
        Cells(inputs, weights, labels).gradient(guarded), numerical_gradient, atol=1e-4
    )


def test_saturated_cells_have_finite_loss_and_zero_guarded_error():
    cells = Cells(
        np.ones((1, 1)), np.array([[40.0, -800.0, 40.0, 0.0]]), np.array([[0, 1, 1, 1]])
    )
    assert cells.predicted.tolist() == [[True, False, True, False]]
    assert cells.error().tolist() == [[0, 0, 0, -0.5]]
    assert cells.error(guarded=False).tolist() == [[1, -1, 0, -0.5]]
    np.testing.assert_allclose(
        cells.loss(), [[18.420680744, 18.420680744, -1e-8, 0.69314716]]
    )
    np.testing.assert_allclose(
        cells.loss(guarded=False), [[40, 800, 0, np.log(2)]], atol=1e-12
    )


def test_vector_checks_never_return_null_for_non_null_vectors(spark):
    cases = [([], True, True), ([1.0, -0.0], True, True), ([1e308, 1.0], True, False)]
    for invalid_value in None, math.nan, math.inf, -math.inf:
        cases += [
            ([invalid_value], False, False),
            ([1.0, invalid_value, 0.0], False, False),
        ]
    vectors_df = create_small_df(
        spark, cases, "vector array<double>, finite boolean, binary boolean"
    )
    actual = vectors_df.select(
        all_finite(F.col("vector")), all_binary(F.col("vector"))
    ).collect()
    assert actual == [case[1:] for case in cases]


def test_bucket_assignment_does_not_overflow(spark):
    assert collect_sorted_rows(assign_buckets(spark.range(8192, 8196), 4)) == [
        (8192 + n, n) for n in range(4)
    ]
    assert collect_sorted_rows(assign_buckets(spark.range(4), 7)) == [
        (0, 0),
        (1, 5),
        (2, 3),
        (3, 1),
    ]


def test_infer_widths_uses_most_frequent_length_and_prefers_larger_on_tie(spark):
    features_df = create_small_df(
        spark, zip([[0.0], [0.0] * 3, None, None]), "features array<double>"
    )
    labels_df = create_small_df(
        spark, zip([[0.0] * 2, [None] * 2, [0.0] * 9]), "labels array<double>"
    )
    assert infer_widths(features_df, labels_df) == Widths(features=3, labels=2)
