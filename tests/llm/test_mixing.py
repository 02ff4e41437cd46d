"""Test that sampling rates meet each source's target and rounded copy counts stay close to it."""

import math
from collections import Counter, defaultdict

import pytest

from hopweave.errors import ConvergenceError
from hopweave.llm import jobs, mixing
from hopweave.llm.mixing import plan_mix
from hopweave.operators import skew
from hopweave.session import create_small_df
from hopweave.storage import materialize
from tests.llm.support import documents, read_rows
from tests.support.compare import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def capped_targets(source_sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in source_sizes if source not in targets]
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if weights[s] * size_per_weight > 3 * source_sizes[s]
        }
        if not capped:
            return targets | {
                source: weights[source] * size_per_weight for source in uncapped
            }
        targets |= capped


def assert_balanced(plan, docs_by_id, weights):
    """Assert that the plan meets each source's target and return its rows grouped by source.

    ``docs_by_id`` maps each document ID to its ``(text, source)``.
    """
    rows_by_source = defaultdict(list)
    source_sizes = Counter()
    for text, source in docs_by_id.values():
        source_sizes[source] += len((text or "").encode().split())
    for row in plan:
        assert row.size == len((docs_by_id[row.doc_id][0] or "").encode().split())
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        assert row.taken == row.copies * row.size
        rows_by_source[docs_by_id[row.doc_id][1]].append(row)
    assert sorted(row.doc_id for row in plan) == sorted(docs_by_id)

    for source, target in capped_targets(source_sizes, weights).items():
        rows = rows_by_source[source]
        assert all(row.source_size == source_sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-6
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0.001 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-3, abs=1e-8)
    return rows_by_source


def test_sample_mix_meets_source_targets(spark, sample_dir):
    docs_by_id = {
        d["doc_id"]: (d["text"], d["source"])
        for d in read_rows(sample_dir, "documents")
    }
    sources = sorted({source for _, source in docs_by_id.values()})
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    plan = jobs.mix_sources(spark, sample_dir).collect()
    for rows in assert_balanced(plan, docs_by_id, weights).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)


def test_handles_rate_caps_duplicates_and_edge_case_rows(spark, setting, monkeypatch):
    docs_by_id = {doc_id: ("one and the same", "hot") for doc_id in range(600)}
    docs_by_id |= {1000 + n: ("w\u00a0w\x0b" * n, None) for n in range(40)}
    docs_by_id |= {
        2000: ("w " * 3000, "long"),
        2001: ("w", "long"),
        2002: ("a b", "tiny"),
    }
    docs_by_id |= {
        3000: (None, "empty"),
        3001: (" \n", "hot"),
        3002: ("left out", "unlisted"),
    }
    weights = {"hot": 1.0, None: 2.0, "long": 1.5, "tiny": 3.0, "empty": 1.0}
    rows = [
        (doc_id, text, "xx", source) for doc_id, (text, source) in docs_by_id.items()
    ]
    docs = documents(spark, [*rows, rows[0], rows[-4], (None, "no id", "xx", "hot")])
    ignored_weights = [
        ("absent", 9.0),
        ("unlisted", None),
        ("unlisted", math.nan),
        ("hot", -1.0),
    ]
    weights_df = create_small_df(
        spark, [*weights.items(), *ignored_weights], WEIGHTS_SCHEMA
    )

    mix = plan_mix(docs, weights_df)
    plan = materialize(mix.report())
    assert_balanced(plan.collect(), docs_by_id, weights | {"unlisted": 0.0})
    mixed_df = mix.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(collect_sorted_rows(plan, "doc_id", "copies"))
    )

    setting("spark.sql.shuffle.partitions", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    repartitioned_mix = plan_mix(docs.repartition(5), weights_df)
    assert collect_sorted_rows(
        repartitioned_mix.report(), "doc_id", "copies"
    ) == collect_sorted_rows(plan, "doc_id", "copies")
    assert collect_sorted_rows(repartitioned_mix.apply(docs)) == collect_sorted_rows(
        mixed_df
    )


def test_raises_when_rates_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ITERATIONS", 1)
    docs = documents(spark, [(n, "w " * n, None, "ab"[n % 2]) for n in range(20)])
    with pytest.raises(ConvergenceError, match="2 sources miss"):
        plan_mix(docs, jobs.assign_cyclic_weights(docs))


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffee", "😀", None]
    docs = documents(spark, [(1, "", "", source) for source in reversed(sources)])
    assert dict(jobs.assign_cyclic_weights(docs).collect()) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3])
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, jobs.assign_cyclic_weights(docs)).apply(docs).isEmpty()
