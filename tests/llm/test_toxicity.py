"""Test the classifier chain's held-out accuracy and how its models use earlier predictions."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm import jobs
from hopweave.llm.corpus import read_corpus
from hopweave.llm.logistic import L1_PENALTY, L2_PENALTY, Logistic, SparseRows
from hopweave.llm.toxicity import STEM_LENGTHS, THRESHOLD, fit_chain, fit_chain_models
from hopweave.session import create_small_df
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(rows, columns, matrix[rows, columns], matrix.shape)


def reference_term_counts(text):
    words = re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text.lower())
    return Counter(words) + Counter(
        (w[:n],) for w in words for n in STEM_LENGTHS if n <= len(w)
    )


def reference_feature_selection(bags, targets):
    """Select terms whose capped counts are significantly higher in any category's positives (G-test)."""
    selected_terms = set()
    for target in targets.T:
        neg_counts, pos_counts = Counter(), Counter()
        for bag, label in zip(bags, target):
            (pos_counts if label else neg_counts).update(
                {term: min(count, 3) for term, count in bag.items()}
            )
        totals = np.array([pos_counts.total(), neg_counts.total()])
        for term in pos_counts:
            observed = np.array(
                [
                    [pos_counts[term], neg_counts[term]],
                    totals - [pos_counts[term], neg_counts[term]],
                ]
            )
            ratios = observed / np.outer(observed.sum(axis=1), totals) * totals.sum()
            if (
                ratios[0, 0] > 1
                and 2 * observed[observed > 0] @ np.log(ratios[observed > 0]) >= 10.8
            ):
                selected_terms.add(term)
    return list(selected_terms)


def fit_reference_logistic(features, targets):
    """Fit by accelerated proximal gradient descent and return a function that predicts probabilities."""
    features = np.column_stack([features, np.ones(len(features))])
    penalty_mask = np.arange(features.shape[1]) < features.shape[1] - 1
    step_size = 1 / (np.linalg.norm(features, 2) ** 2 / 4 + L2_PENALTY)
    weights = prev_weights = np.zeros(features.shape[1])
    for step in range(3000):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = features.T @ (1 / (1 + np.exp(-features @ lookahead)) - targets)
        lookahead -= step_size * (gradient + L2_PENALTY * penalty_mask * lookahead)
        thresholded = np.maximum(
            np.abs(lookahead) - step_size * L1_PENALTY * penalty_mask, 0
        )
        prev_weights, weights = weights, np.sign(lookahead) * thresholded
    return lambda rows: 1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1]))


def reference_chain_probabilities(texts, targets):
    """Return probabilities for the trailing unlabelled texts, computed with dense matrices."""
    bags = np.array([reference_term_counts(text) for text in texts])
    length_weights = np.sqrt(2000 / np.clip([[len(text)] for text in texts], 300, 2000))
    folds = np.array([xxhash.xxh64_intdigest(text, 42) for text in texts], np.uint64)
    folds = np.where(np.arange(len(texts)) < len(targets), folds.view(np.int64) % 3, 3)

    probabilities = np.zeros((len(texts), targets.shape[1]))
    for category in range(targets.shape[1]):
        for fold in range(4):
            train_idx = np.flatnonzero((folds != fold) & (folds != 3))
            terms = reference_feature_selection(bags[train_idx], targets[train_idx])
            counts = np.array([[bag[term] for term in terms] for bag in bags])
            features = np.hstack(
                [np.log1p(counts * length_weights), probabilities[:, :category]]
            )
            predict = fit_reference_logistic(
                features[train_idx], targets[train_idx, category]
            )
            probabilities[folds == fold, category] = predict(features[folds == fold])
    return probabilities[folds == 3]


@pytest.mark.parametrize(
    "scale, folds, recall", [("sf0.01", 4, 0.9), ("sf0.1", 1, 0.95)]
)
def test_held_out_recall_and_false_positive_rate(
    spark, sample_dir, scale, folds, recall
):
    data_dir, flagged = str(Path(sample_dir).with_name(scale)), set()
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    for fold in range(folds):
        train_labels = labels.filter(f"doc_id % 4 != {fold}").withColumn(
            "junk", 1 - F.col("quality")
        )
        chain = fit_chain(docs, train_labels, ["junk", "toxic"])
        scores = chain.predict(docs.filter(f"doc_id % 4 = {fold}"))
        flagged |= {
            row.doc_id for row in scores.collect() if row.toxic_score > THRESHOLD
        }
    held_out = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] % 4 < folds
    ]
    toxic_flags, clean_flags = (
        [r["doc_id"] in flagged for r in held_out if r["toxic"] == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_flags) > recall and np.mean(clean_flags) < 0.005


def test_chain_matches_dense_reference(spark):
    rng, texts, targets = random.Random(5), [], []
    for doc_id in range(260):
        insult = rng.random() < 0.25
        threat = rng.random() < 0.2
        # Made-up words. Some are rare enough that feature selection differs between folds.
        insult_words = [f"zurvy{rng.randrange(9)}"] * rng.randrange(3) + [
            f"q{rng.randrange(25)}"
        ] * 3
        words = [
            random_text(doc_id, rng.randint(5, 120)),
            *insult_words * insult,
            *["wyxtu!!"] * threat,
        ]
        texts.append(" ".join(words))
        targets.append([insult, threat != (rng.random() < 0.05), insult or threat])
    labels = [(id, *map(int, row)) for id, row in enumerate(targets[:200])]

    docs = documents(spark, list(enumerate(texts)))
    chain = fit_chain(docs, create_small_df(spark, labels, LABELS_SCHEMA), CATEGORIES)
    actual = np.array(collect_sorted_rows(chain.predict(docs)))[200:, 1:]
    np.testing.assert_allclose(
        actual, reference_chain_probabilities(texts, np.array(targets[:200])), atol=0.01
    )


def test_score_at_threshold_is_kept_and_duplicates_inherit_positive_label(spark):
    rows = [
        (id, f"{random_text(id % 40, 9)} {'zurvy ' * 2 * (id % 40 < 10)}")
        for id in range(120)
    ]
    labels = create_small_df(
        spark, [(id, 0, 0, int(id < 10)) for id in range(120)], LABELS_SCHEMA
    )
    docs = documents(spark, rows)
    chain = fit_chain(docs, labels, ["toxic"])
    ((_, score),) = chain.predict(docs.filter("doc_id = 41")).collect()
    assert score > 0.9
    assert chain.drop(docs.filter("doc_id = 41"), "toxic", score).count() == 1
    assert chain.drop(
        docs.filter("doc_id = 41"), "toxic", math.nextafter(score, 0)
    ).isEmpty()


def test_handles_multiple_categories_unseen_word_forms_and_edge_case_rows(spark):
    # Made-up stems serve as placeholders for insults (zurvy) and threats (wyxtu).
    rows = []
    labels = [(None, 1, 1, 1), (5000, 1, 1, 1), (1, None, None, None)]
    for id in range(300):
        insult, threat = id % 5 == 0, id % 7 == 0
        words = [
            random_text(id, 30),
            *[f"zurvy{id}"] * 2 * insult,
            *[f"wyxtu{id}"] * 2 * threat,
        ]
        rows.append((id, " ".join(words)))
        labels.append(
            (id, int(insult), None if id % 11 else int(threat), int(insult or threat))
        )
        labels.append((id, None, int(threat) if id % 2 else None, None))
    labels = with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))
    chain = fit_chain(documents(spark, [*rows, rows[0]]), labels, CATEGORIES)

    long_text = random_text(1000, 50_000)
    texts = [None, "", long_text, "ZURVYish, zurvyest!", f"{long_text} wyxtus wyxtued"]
    docs = documents(spark, [*enumerate(texts), (1, ""), (None, "zurvy")])
    scores = chain.predict(docs)
    predictions = [
        (id, *(score > THRESHOLD for score in row))
        for id, *row in collect_sorted_rows(scores)
    ]
    clean = (False, False, False)
    assert predictions[:4] == [(0, *clean), (1, *clean), (1, *clean), (2, *clean)]
    assert predictions[4:] == [(3, True, False, True), (4, False, True, True)]

    for category, ids in {"insult": [0, 1, 1, 2, 4], "toxic": [0, 1, 1, 2]}.items():
        filtered_df = chain.drop(docs, category)
        assert filtered_df.dtypes == docs.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
            (id, texts[id]) for id in ids
        ]
    duplicate_id_docs = documents(spark, [(7, texts[3]), (7, "mild"), (None, "mild")])
    assert collect_sorted_rows(
        chain.drop(duplicate_id_docs, "toxic"), "doc_id", "text"
    ) == [(7, "mild")]
    with pytest.raises(ConfigurationError):
        chain.drop(docs, "spam")


def test_drop_matches_scores_with_single_scan_and_no_shuffle(spark, sample_dir):
    chain = jobs.fit_toxicity_chain(spark, sample_dir)
    docs = read_corpus(spark, sample_dir)
    filtered_df = chain.drop(docs, "toxic")
    assert get_executed_plan(filtered_df).count("FileScan") == 1
    assert not re.search("Exchange|Join", get_executed_plan(filtered_df))
    expected = collect_sorted_rows(
        chain.predict(docs).filter(F.col("toxic_score") <= THRESHOLD), "doc_id"
    )
    assert (
        collect_sorted_rows(filtered_df, "doc_id") == expected
        and len(expected) < docs.count()
    )


def test_chain_fitted_without_labels_flags_nothing(spark):
    chain = fit_chain(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert max(chain.predict(documents(spark, [(1, "any text")])).first()[1:]) < 0.001
    assert chain.predict(documents(spark, [])).isEmpty()


def test_model_uses_earlier_prediction_only_if_it_generalises():
    rng = np.random.default_rng(3)
    first_labels = (rng.random(400) < 0.5).astype(float)
    second_labels = np.where(np.arange(400) < 60, first_labels, np.nan)
    targets = np.column_stack([first_labels, second_labels])
    folds = (np.arange(400) % 3, [[]] * 4)

    # Twenty synonyms predict the first category; the second has too few labels to learn them all.
    synonyms = np.eye(20)[rng.integers(20, size=400)] * first_labels[:, None]
    assert (
        fit_chain_models(to_sparse_rows(synonyms), targets, *folds)[1].weights[-1] > 3
    )
    # With a unique term per document, the first model overfits and has no out-of-fold signal.
    assert (
        fit_chain_models(to_sparse_rows(3 * np.eye(400)), targets, *folds)[1].weights[
            -1
        ]
        <= 0
    )


def test_logistic_fit_converges_to_elastic_net_optimum():
    rng = np.random.default_rng(4)
    matrix = rng.random((500, 8)) * (rng.random((500, 8)) < 0.3)
    targets = (matrix[:, 0] - matrix[:, 1] + rng.normal(0, 0.3, 500) > 0).astype(float)
    model = Logistic.fit(to_sparse_rows(matrix), targets)
    gradient = (
        matrix.T @ (model.predict(to_sparse_rows(matrix)) - targets)
        + L2_PENALTY * model.weights
    )
    is_nonzero = model.weights != 0
    np.testing.assert_allclose(
        gradient[is_nonzero], -L1_PENALTY * np.sign(model.weights[is_nonzero]), atol=0.1
    )
    assert (np.abs(gradient[~is_nonzero]) <= L1_PENALTY + 0.1).all()
