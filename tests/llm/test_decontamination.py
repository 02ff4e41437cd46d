"""Test that n-gram filtering with banded alignment matches a full alignment of every window."""

import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopweave.llm import gram_filter, jobs, passages
from hopweave.llm.alignment import align_banded
from hopweave.llm.corpus import read_corpus
from hopweave.llm.decontamination import BenchmarkIndex
from hopweave.llm.passages import MatchRule, distinct_passages
from hopweave.session import create_small_df
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

TEMPLATE = random_text(-1, 30, "qrstuvwx")


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def find_leaks(spark, texts, items, *index_args):
    index = BenchmarkIndex.build(
        make_benchmark(spark, list(enumerate(items))), *index_args
    )
    return collect_sorted_rows(index.find(documents(spark, list(enumerate(texts)))))


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def sliding_windows(item, rule):
    item = f" {item} " if len(item) < rule.exact_below else item
    size = min(len(item), rule.window)
    return [item[start : start + size] for start in range(len(item) - size + 1)]


def min_edit_distance(windows, text):
    """Return the minimum edit distance from any of the equal-length windows to a substring of ``text``."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    dp_rows = np.zeros((len(windows), len(text) + 1), int)
    for window_chars in np.array([list(window) for window in windows]).T:
        next_rows = dp_rows + 1
        next_rows[:, 1:] = np.minimum(
            next_rows[:, 1:], dp_rows[:, :-1] + (text_chars != window_chars[:, None])
        )
        dp_rows = np.minimum.accumulate(next_rows - offsets, axis=1) + offsets
    return dp_rows.min()


def reference_matches(text, items, rule):
    """Map the ID of each item that matches the normalized text to its minimum edit distance."""
    distances = [
        min_edit_distance(sliding_windows(item, rule), f" {text} ") for item in items
    ]
    return {
        item_id: cost
        for item_id, cost in enumerate(distances)
        if cost <= rule.edit_budget(len(items[item_id]))
    }


def apply_random_edits(text, num_edits, rng):
    """Apply up to ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "d"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@given(st.text("ab", min_size=1, max_size=12), st.text("ab", max_size=12))
def test_full_width_band_returns_exact_edit_distance(pattern, text):
    text = "#" * len(pattern) + text + "#" * len(pattern)
    columns = (np.array([[ord(char)] for char in string]) for string in (pattern, text))
    (edits,), (start,), (end,) = align_banded(
        next(columns), np.array([len(pattern)]), *columns
    )
    assert (
        edits
        == min_edit_distance([pattern], text)
        == min_edit_distance([pattern], text[start:end])
    )


@pytest.mark.parametrize(
    "gram, sorted_hits, part_characters", [(3, 60, 10**6), (5, 10**6, 150)]
)
def test_leaks_match_full_alignment(
    spark, monkeypatch, gram, sorted_hits, part_characters
):
    monkeypatch.setattr(gram_filter, "SORTED_HITS", sorted_hits)
    monkeypatch.setattr(gram_filter, "ALIGNED_WINDOWS", 500)
    monkeypatch.setattr(passages, "PASSAGE_WINDOWS", 25)
    rng = random.Random(gram)
    rule = MatchRule(30, 0.15, gram, exact_below=8)
    items = [random_text(100 * gram + n, rng.randint(1, 16), "abcd") for n in range(12)]
    items += [f"{items[0]} {items[1]}", "ab " * 20 + "c", "ab"]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        excerpt = apply_random_edits(
            item[rng.randrange(max(1, len(item) - 29)) :], rng.randint(0, 9), rng
        )
        text = (
            random_text(seed, seed % 5, "abcd")
            + excerpt
            + random_text(-seed, seed % 3, "abcd")
        )
        split_at = rng.choice([0, rng.randrange(len(text) + 1)])
        texts += [normalize_text(text[:split_at]), normalize_text(text[split_at:])]

    def match_score(item_id, edits):
        return len(sliding_windows(items[item_id], rule)[0]) - edits

    leaks_by_doc = defaultdict(list)
    for doc_id, *leak in find_leaks(spark, texts, items, rule, part_characters):
        leaks_by_doc[doc_id].append(leak)
    assert 50 < len(leaks_by_doc) < 250
    for doc_id, text in enumerate(texts):
        matches = reference_matches(text, items, rule).items()
        best_score = max((match_score(*match) for match in matches), default=0)
        assert best_score == max(
            (match_score(leak[0], leak[2]) for leak in leaks_by_doc[doc_id]), default=0
        )
        masked_text = text
        for item_id, _, edits, start, end in leaks_by_doc[doc_id]:
            assert reference_matches(text[start:end], items, rule)[item_id] <= edits
            masked_text = masked_text[:start] + "#" * (end - start) + masked_text[end:]
        for segment in (
            re.findall(r"[^#]{30,}", masked_text) if leaks_by_doc[doc_id] else ()
        ):
            assert all(
                len(items[match_id]) < 30
                for match_id in reference_matches(segment[2:-2], items, rule)
            )


def test_excerpts_match_only_within_edit_budget(spark):
    item = random_text(1, 70)
    rng = random.Random(2)
    texts = []
    for num_edits in (0, 2, 4, 8, 9):
        for start in range(300):
            excerpt = list(item[start : start + 80])
            for position in rng.sample(range(80), num_edits):
                excerpt[position] = "z"
            texts.append(f"{'z' * 20}{''.join(excerpt)}{'z' * 20}")
    assert {leak[0] for leak in find_leaks(spark, texts, [item])} == set(range(1200))


def test_short_items_require_exact_whole_word_match(spark):
    items = ["Who wrote Middlemarch?", "长江流经哪些省份？", "Cat", "猫", "?!"]
    texts = [
        "So, who wrote 'Middlemarch'",
        "请问长江流经哪些省份呢",
        "cat",
        "一只猫和 a CAT.",
    ]
    texts += [
        "Who wrote Middlemerch?",
        "who wrote middlemarches",
        "concatenate cats",
        "?!",
    ]
    assert find_leaks(spark, texts, items) == [
        (0, 0, 1, 0, 4, 26),
        (1, 1, 1, 0, 2, 10),
        (2, 2, 1, 0, 0, 3),
        (3, 2, 1, 0, 7, 10),
        (3, 3, 1, 0, 2, 3),
    ]


def test_distinct_passages_deduplicates_windows(spark, monkeypatch):
    monkeypatch.setattr(passages, "PASSAGE_WINDOWS", 50)
    items = [f"{TEMPLATE} {random_text(n, 4)}" for n in range(5)] + [
        "0 " * 199 + "0",
        "no",
        "no",
    ]
    item_ids_by_window = defaultdict(set)
    rule = MatchRule()
    for item_id, item in enumerate(items):
        for window in sliding_windows(item, rule):
            item_ids_by_window[window].add(item_id)
    actual = [
        (window, row.item_id, row.n_items)
        for row in distinct_passages(
            make_benchmark(spark, list(enumerate(items))), rule
        ).collect()
        for window in sliding_windows(row.text if len(row.text) > 4 else "no", rule)
    ]
    assert sorted(actual) == sorted(
        (window, min(ids), len(ids)) for window, ids in item_ids_by_window.items()
    )


def test_template_shared_by_many_items_is_reported_as_one_leak(spark):
    items = [
        f"{TEMPLATE} {item_id} {random_text(item_id, 5)}" for item_id in range(5000)
    ]
    texts = [
        *(f"{TEMPLATE} {random_text(-n, 9, 'yz')}" for n in range(1000)),
        items[4321],
    ]
    start_time = time.monotonic()
    leaks = find_leaks(spark, texts, items)
    assert time.monotonic() - start_time < 90
    assert leaks[:1000] == [
        (doc_id, 0, 5000, 0, 0, len(TEMPLATE)) for doc_id in range(1000)
    ]
    assert leaks[1000] == (1000, 0, 5000, 0, 0, len(TEMPLATE))
    assert leaks[-1][:4] == (1000, 4321, 1, 0) and leaks[-1][5] == len(items[4321])


def test_large_repetitive_document_is_reported_as_one_leak(spark):
    start_time = time.monotonic()
    ((*_, edits, start, end),) = find_leaks(spark, ["0 " * 500_000], ["0 " * 200])
    assert time.monotonic() - start_time < 90
    assert edits == start == 0 and end > 999_990


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = {
        item["item_id"]: normalize_text(item["text"])
        for item in read_rows(sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in read_rows(sample_dir, "documents")
    }
    report = jobs.report_benchmark_leaks(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    assert any(row.contaminated for row in report)
    for row in report:
        expected_ids = {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert {
            leak.item_id for leak in row.leaks
        } == expected_ids and row.contaminated == bool(expected_ids)


def test_sharded_index_uses_single_scan_without_shuffle(spark, sample_dir):
    benchmark = read_corpus(spark, sample_dir, "benchmark")
    docs = read_corpus(spark, sample_dir)
    single_index, sharded_index = (
        BenchmarkIndex.build(benchmark, MatchRule(), size) for size in (10**6, 2000)
    )
    assert len(single_index.parts) == 1 and len(sharded_index.parts) > 3
    assert collect_sorted_rows(sharded_index.find(docs)) == collect_sorted_rows(
        single_index.find(docs)
    )
    plan = get_executed_plan(sharded_index.drop(docs))
    assert (
        plan.count("FileScan") == plan.count("search(") == 1 and "Exchange" not in plan
    )


def test_finds_reformatted_edited_and_partial_passages_with_edge_case_rows(spark):
    item = random_text(1, 40)
    null_id_item = random_text(2, 8)
    filler = random_text(3, 100_000, "qrstuvw")
    items = [(1, item), (1, item), (None, null_id_item), (3, None), (4, "")]
    with_typos = "".join("x" if n % 20 == 10 else char for n, char in enumerate(item))
    reformatted = item.upper().replace(" ", " |\n")
    texts = [
        None,
        "",
        "short",
        item[:60],
        f"😀 {reformatted}!",
        with_typos,
        item[51:131],
        null_id_item,
    ]
    docs = documents(
        spark, [*enumerate(texts), (7, ""), (8, f"{filler} {item}"), (None, item)]
    )

    index = BenchmarkIndex.build(make_benchmark(spark, items))
    leaks = collect_sorted_rows(index.find(docs))
    assert [leak[:2] for leak in leaks] == [(4, 1), (5, 1), (6, 1), (7, None), (8, 1)]
    assert {leak[2] for leak in leaks} == {1}
    assert leaks[0][3:] == (0, 2, 2 + len(reformatted)) and leaks[1][3] == 4
    assert leaks[4][3:] == (0, len(filler) + 1, len(filler) + 1 + len(item))
    assert index.drop(docs).dtypes == docs.dtypes
    assert collect_sorted_rows(index.drop(docs), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (7,),
    ]


def test_breaks_ties_by_highest_item_count_then_lowest_id(spark):
    template_a, template_b = (
        f"{random_text(n, 5)} {{}} {random_text(n + 1, 5)}" for n in (1, 3)
    )
    items = [*map(template_a.format, "xy"), *map(template_b.format, "xyy")]
    leaks = find_leaks(spark, [template_a.format("z"), template_b.format("z")], items)
    assert [leak[:4] for leak in leaks] == [(0, 0, 1, 1), (1, 3, 2, 1)]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(spark, [], [TEMPLATE]) == find_leaks(spark, [TEMPLATE], []) == []
