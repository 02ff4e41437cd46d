"""Test the spectral divide-and-conquer eigensolver against LAPACK, and whitening against a dense reference."""

import math

import numpy as np
import pytest

from hopweave.errors import ConfigurationError
from hopweave.llm import jobs, whitening
from hopweave.llm.spectral import eigenpairs, polar_factor
from hopweave.llm.whitening import MAX_WIDTH, fit_whitening
from hopweave.session import create_small_df
from tests.llm.support import write_corpus_folder, read_rows, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_sorted_rows

SPECTRA = {
    "spread": np.linspace(-3, 5, 64),
    "graded": 10.0 ** -np.arange(20),
    "clustered": np.repeat([1.0, 1 + 1e-13, 2.0], 9),
    "low rank": np.array([7.0, 3.0] + [0.0] * 30),
    "all equal": np.full(12, 4.0),
    "single": np.array([2.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    values, vectors = map(np.array, zip(*eigenpairs(matrix)))
    tolerance = 1e-13 * max(np.linalg.norm(matrix, 2), 1e-300)
    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors @ matrix, values[:, None] * vectors, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors @ vectors.T, np.eye(len(matrix)), rtol=0, atol=1e-13
    )


def reference_report(rows, components):
    valid_rows = [
        (id, v)
        for id, v in rows
        if v is not None and np.isfinite(np.array(v, float)).all()
    ]
    width = max(len(vector) for _, vector in valid_rows)
    quantised_rows = [
        (id, tuple(math.floor(64 * c) + 10**6 for c in [*vector, *[0] * width][:width]))
        for id, vector in valid_rows
    ]
    distinct_vectors = np.array(list({vector for _, vector in quantised_rows}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (n * distinct_vectors - sums) / n
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, components + 1):
        variance = eigenvalues[-component]
        axis = axes[:, -component]
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        for id, vector in quantised_rows:
            scaled_diffs = n * np.array(vector) - sums
            whitened = scaled_diffs / n @ axis / math.sqrt(variance)
            deviation = int(scaled_diffs @ scaled_diffs)
            yield id, component, n, deviation, whitened, variance / eigenvalues.sum(), 0.0, deviation


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "id bigint, vector array<float>")
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_across_spectra(name):
    for seed in range(5):
        assert_valid_eigendecomposition(make_matrix_with_spectrum(SPECTRA[name], seed))


def test_eigenpairs_of_integer_matrices_where_initial_shift_may_equal_eigenvalue():
    assert_valid_eigendecomposition(np.array([[0.0, 1, 0], [1, 0, 1], [0, 1, 0]]))
    rng = np.random.default_rng(1)
    for size in [*range(1, 7)] * 50:
        matrix = rng.integers(-1, 2, (size, size)).astype(float)
        assert_valid_eigendecomposition(matrix + matrix.T)


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([1e3, 1.0, 1e-6, -1e-3, -5.0])
    expected = make_matrix_with_spectrum(np.sign(eigenvalues))
    np.testing.assert_allclose(
        polar_factor(make_matrix_with_spectrum(eigenvalues)), expected, atol=1e-8
    )


def test_report_matches_dense_reference(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    report = jobs.whiten_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in report.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows_equal(report, reference_report(rows, components=16))


def test_deduplicates_for_fit_pads_short_vectors_and_drops_invalid_ones(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(20, 3)).tolist()
    # The last dimension duplicates the first, so there are only three components.
    vectors = [[*vector, vector[0]] for vector in vectors]
    vectors += [vectors[0]] * 30 + [[], [0.001, 0, 0, 0], [0, 1.0]]
    vectors += [None, [None, 1.0], [math.nan] * 9, [-math.inf, 0.0]]
    rows = [*enumerate(vectors), (3, vectors[3]), (3, vectors[4])]
    report = jobs.whiten_embeddings(
        spark, write_corpus_folder(spark, tmp_path, embeddings=rows)
    )
    assert_rows_equal(report, reference_report(rows, components=3))


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    data_dir = write_corpus_folder(spark, tmp_path, embeddings=[(1, [0.0]), (2, [1e9])])
    report = jobs.whiten_embeddings(spark, data_dir)
    assert collect_sorted_rows(report, "vec_id", "deviation", "whitened") == [
        (1, None, -1.0),
        (2, None, 1.0),
    ]


@pytest.mark.parametrize("far", [1, 10**9 + 1, 2**56 + 2**10])
def test_wide_deviation_is_exact_beyond_bigint_range(spark, tmp_path, far):
    data_dir = write_corpus_folder(
        spark, tmp_path, embeddings=[(1, [0.0]), (2, [far / 64])]
    )
    report = jobs.whiten_embeddings(spark, data_dir)
    assert collect_sorted_rows(report, "vec_id", "wide_deviation") == [
        (1, far**2),
        (2, far**2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_report_is_empty_with_fewer_than_two_distinct_vectors(spark, tmp_path, rows):
    assert jobs.whiten_embeddings(
        spark, write_corpus_folder(spark, tmp_path, embeddings=rows)
    ).isEmpty()


def test_tree_aggregated_fit_with_equal_variances_applies_to_new_vectors(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(whitening, "SUMMED_BYTES", 1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hypercube_vertices = [
        (n, [float(n >> bit & 1) for bit in range(4)]) for n in range(16)
    ]
    model = fit_whitening(make_vectors_df(spark, [*hypercube_vertices, (None, [9.0])]))
    assert model.count == 16 and model.identity_error < 1e-14
    np.testing.assert_allclose(model.explained, [0.25] * 4)

    new_df = make_vectors_df(
        spark, [(1, [0.5] * 4), (2, [0.5, 0.5, 0.5, 2.0, 7.0]), (3, [0.5] * 3)]
    )
    norms = {
        row.id: np.linalg.norm(row.whitened) for row in model.apply(new_df).collect()
    }
    assert norms == pytest.approx({1: 0, 2: 3, 3: 1})


def test_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ConfigurationError, match=str(MAX_WIDTH)):
        fit_whitening(make_vectors_df(spark, [(1, [0.0] * (MAX_WIDTH + 1))]))
