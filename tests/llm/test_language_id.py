"""Test language identification for held-out accuracy and equivalence to kernel ridge regression."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from hopweave.llm import jobs
from hopweave.llm.language_id import (
    BUCKET_BITS,
    LanguageModel,
    fit_language_model,
    build_presence_matrix,
)
from tests.llm.support import documents, random_text, read_rows
from tests.support.compare import collect_sorted_rows

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "el": "αβγδεζ"}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    report = jobs.identify_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.97
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    examples = [
        (n, random_text(n, 20, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(40)
    ]
    examples += [
        examples[0],
        (1, None, "none"),
        (2, "123", "digits"),
        (3, "xyz xyz", None),
    ]
    model = fit_language_model(
        documents(spark, examples), landmarks=30, examples_per_language=20
    )
    assert model.languages == tuple(ALPHABETS)

    texts = [
        None,
        "",
        "12 ?!",
        "ΑΒΓ ΔΕ",
        "cab bad",
        "? " * 200_000 + random_text(99, 30, "defghi"),
    ]
    predictions = collect_sorted_rows(
        model.predict(documents(spark, [*enumerate(texts), (4, "cab bad")]))
    )
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "el",
        "aa",
        "aa",
        "bb",
    ]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0]


def test_fit_ignores_duplicates_and_rows_without_letters(spark):
    rows = [
        (n, random_text(n, 20, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(30)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "lang")
    duplicate_docs = spark.range(200_000).select("id", F.lit(rows[0][1]), F.lit("aa"))
    numeric_docs = spark.range(50_000).selectExpr(
        "id", "string(id)", "if(id % 2 = 0, 'bb', 'digits')"
    )
    baseline_model, noisy_model = (
        fit_language_model(train_df, landmarks=12, examples_per_language=20)
        for train_df in (docs, docs.union(duplicate_docs).union(numeric_docs))
    )
    assert noisy_model.languages == baseline_model.languages == tuple(ALPHABETS)
    np.testing.assert_allclose(noisy_model.weights, baseline_model.weights, atol=1e-6)
    assert collect_sorted_rows(
        noisy_model.predict(docs), "doc_id", "language"
    ) == collect_sorted_rows(docs, "doc_id", "lang")


def test_breaks_ties_by_language_sort_order(spark):
    model = LanguageModel(("aa", "bb"), 4, np.ones((2**BUCKET_BITS, 2), np.float32))
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "text")]))) == [
        (1, "aa", 0.5)
    ]


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    examples = [
        (n, random_text(n, 6, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(5)
    ]
    mixed_texts = [random_text(n, 8, "abcdefghiαβ") for n in range(6)]
    model = fit_language_model(documents(spark, examples), landmarks=15, ridge=0.5)

    vectors = build_presence_matrix([text for _, text, _ in examples] + mixed_texts, 4)[
        1
    ].astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kernel = vectors @ vectors[:15].T
    targets = np.repeat(np.eye(3), 5, axis=0)
    outputs = np.maximum(
        kernel[15:] @ np.linalg.solve(kernel[:15] + 0.5 * np.eye(15), targets), 0
    )
    predictions = collect_sorted_rows(
        model.predict(documents(spark, list(enumerate(mixed_texts))))
    )
    assert [row[1] for row in predictions] == [
        list(ALPHABETS)[n] for n in outputs.argmax(axis=1)
    ]
    expected_scores = outputs.max(axis=1) / outputs.sum(axis=1)
    np.testing.assert_allclose(
        [row[2] for row in predictions], expected_scores, rtol=1e-4
    )


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["", "Ab, ab!", "", "", "c", "ab ab"]
    ngrams, presence = build_presence_matrix(texts, 4)
    for text, row in zip(texts, presence):
        assert ngrams[row].tolist() == build_presence_matrix([text], 4)[0].tolist()
    expected_ngrams = {
        " ab ab "[n : n + size] for size in (1, 2, 3, 4) for n in range(8 - size)
    }
    assert presence[1].sum() == len(expected_ngrams)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "text")]))) == [
        (1, "und", 0)
    ]
    assert model.predict(documents(spark, [])).isEmpty()
