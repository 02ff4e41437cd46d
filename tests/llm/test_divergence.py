"""Test packed term counting and the source divergence audit against reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm import divergence, jobs, jobs_sql, term_counts
from hopweave.llm.divergence import profile_sources
from hopweave.operators import skew
from hopweave.session import create_small_df
from tests.llm.support import documents, get_executed_plan, random_text
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def rank_items(group_key, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group_key, item, scores[item], rank) for rank, item in enumerate(ranked, 1)
    ]


def reference_audit(rows, min_documents, top_terms):
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_freqs[lang or "", source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_shares(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    distance_rows, term_rows = [], []
    for (lang, source), counts in term_freqs.items():
        counts_by_source = {
            other: freqs
            for (other_lang, other), freqs in term_freqs.items()
            if other_lang == lang
        }
        source_shares, lang_shares = compute_shares(lang, counts), compute_shares(
            lang, sum(counts_by_source.values(), Counter())
        )
        distances = {
            other: sum(
                abs(source_shares[term] - share)
                for term, share in compute_shares(lang, freqs).items()
            )
            for other, freqs in counts_by_source.items()
            if other != source
        }
        excess = {
            t: source_shares[t] - lang_shares[t]
            for t in source_shares
            if counts[t] and source_shares[t] > lang_shares[t]
        }
        distance_rows += rank_items((lang, source), distances)
        term_rows += rank_items((lang, source), excess)[:top_terms]
    return distance_rows, term_rows


def assert_counts_match_reference(rows):
    batch = pa.record_batch([*map(list, zip(*rows))], ["lang", "source", "text"])
    term_freqs, doc_freqs = Counter(), Counter()
    for partial_counts in term_counts._count_partition_terms([batch]):
        for *key, term_freq, doc_freq in zip(*partial_counts.to_pydict().values()):
            term_freqs[*key] += term_freq
            doc_freqs[*key] += doc_freq
    assert term_freqs == Counter(
        (*group, term) for *group, text in rows for term in extract_terms(text)
    )
    assert doc_freqs == Counter(
        (*group, term) for *group, text in rows for term in {*extract_terms(text)}
    )


TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "é",
    "😀",
    " ",
    "\0",
    "7",
    "_",
    "\xa0",
    "abcdefgh",
    "q" * 15,
    "z" * 31,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), st.sampled_from(["", "s"]), TEXTS), min_size=1
    )
)
def test_packed_counts_match_string_counts(rows):
    assert_counts_match_reference(rows)


@pytest.mark.parametrize("tally_bytes", [1, 3000, 10**9])
def test_distinguishes_terms_at_length_bucket_boundaries_across_blocks(
    monkeypatch, tally_bytes
):
    monkeypatch.setattr(term_counts, "SORTED_TEXT_BYTES", 700)
    monkeypatch.setattr(term_counts, "TALLY_BYTES", tally_bytes)
    rng = random.Random(1)
    words = [
        "a" * (size - 1) + suffix
        for size in (1, 7, 8, 9, 16, 17, 32, 33, 65)
        for suffix in "ab"
    ]
    rows = [
        ("x", rng.choice("rst"), " ".join(rng.choices(words, k=12))) for _ in range(60)
    ]
    assert_counts_match_reference([*rows, ("x", "r", "long" * 300_000)])


def test_handles_more_groups_than_one_accumulator_can_index():
    assert_counts_match_reference(
        [("x", str(source_id), "a") for source_id in range(70_000)]
    )


def test_report_matches_sql_without_cross_or_sort_merge_join(spark, sample_dir):
    report = jobs.audit_source_divergence(spark, sample_dir)
    assert_tables_equal(
        report.toArrow(), run_sql(jobs_sql.SOURCE_DIVERGENCES, sample_dir)
    )
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin", get_executed_plan(report)
    )


@pytest.mark.parametrize(
    "slice_terms, block_sources, broadcast", [(1024, 256, 100), (3, 2, 2)]
)
def test_matches_reference_across_tile_sizes_with_ties_and_edge_cases(
    spark, monkeypatch, slice_terms, block_sources, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast)
    rows = [(n, random_text(n, 12, "abÉ"), "en", "pqrst"[n % 5]) for n in range(40)]
    # In UTF-16 the emoji would sort before the other two sources.
    rows += [(7, "Tie tied 😀 ～", "en", source) for source in ("😀", "～", "é")]
    rows += [rows[0], (None, "ab " * 100_000, "en", None), (1, "AB", "en", "")]
    rows += [(2, None, "en", "silent"), (3, "rare", None, "p"), (4, "", "", "q")]
    rows += [(5, "one one", "solo", "p")] * 2

    profiles = profile_sources(documents(spark, rows), min_documents=2)
    expected_distances, expected_terms = reference_audit(
        rows, min_documents=2, top_terms=3
    )
    assert ("", "p", "q", 0, 1) in expected_distances
    assert_rows_equal(
        profiles.distances(slice_terms, block_sources), expected_distances
    )
    assert_rows_equal(profiles.distinctive_terms(3), expected_terms)


def test_shares_are_exact_for_very_large_counts(spark, monkeypatch):
    count_rows = [("", "", "a", 2 * 10**13 - 6, 30), ("", "", "b", 3 * 10**13 - 4, 30)]
    counts_df = create_small_df(spark, count_rows, term_counts.SCHEMA)
    monkeypatch.setattr(divergence, "count_terms", lambda texts: counts_df)
    shares = profile_sources(documents(spark, [])).cells.select("term", "share")
    assert_rows_equal(shares, [("a", 400_000_000), ("b", 600_000_001)])


def test_empty_input(spark):
    profiles = profile_sources(documents(spark, []))
    assert profiles.distances().isEmpty() and profiles.distinctive_terms(5).isEmpty()
