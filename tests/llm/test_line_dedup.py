"""Test that line deduplication keeps only the first occurrence of each passage."""

import random
import re

import pytest

from hopweave.llm import jobs, jobs_sql
from hopweave.llm.line_dedup import remove_repeated_windows
from tests.llm.support import documents, get_executed_plan
from tests.support.compare import assert_tables_equal, collect_sorted_rows, run_sql


def test_report_matches_sql(spark, sample_dir):
    result = jobs.remove_repeated_lines(spark, sample_dir).drop("removed")
    expected = run_sql(jobs_sql.TEXTS_WITHOUT_REPEATS, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_tables_equal(result.toArrow(), expected)


@pytest.mark.parametrize("size", [2, 3])
def test_matches_reference_on_random_lines(spark, size):
    rng = random.Random(size)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(150):
        lines, duplicate_indices = (
            rng.choices(["", " ", *"abcdefé"], k=rng.randint(1, 15)),
            set(),
        )
        for start in range(len(lines) - size + 1):
            window = "\n".join(lines[start : start + size])
            if window in seen and window.strip():
                duplicate_indices.update(range(start, start + size))
            seen.add(window)
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in duplicate_indices
                ),
            )
        )
    result = remove_repeated_windows(
        documents(spark, rng.sample(rows, len(rows))), size
    )
    assert collect_sorted_rows(result, "doc_id", "text") == expected


def test_merges_duplicate_windows_and_handles_edge_case_rows(spark):
    # Each character represents one line.
    cases = [
        ("abcde", "abcde", []),
        ("xabcdey", "xy", [(1, 6)]),
        ("abccde", "", [(0, 6)]),
        ("cdezabc", "z", [(0, 3), (4, 7)]),
        ("ab", "ab", []),
        ("pqrspqr", "pqrs", [(4, 7)]),
        ("kkkkk", "k", [(1, 5)]),
        ("     ", "     ", []),
        ("", "", []),
    ]
    rows = [(doc_id, "\n".join(lines)) for doc_id, (lines, _, _) in enumerate(cases)]
    docs = documents(spark, [*reversed(rows), rows[0], (None, rows[0][1]), (20, None)])
    expected = [
        (
            doc_id,
            "\n".join(kept_lines),
            max(len(lines), 1),
            len(lines) - len(kept_lines),
            removed_ranges,
        )
        for doc_id, (lines, kept_lines, removed_ranges) in enumerate(cases)
    ]
    assert collect_sorted_rows(remove_repeated_windows(docs)) == [
        *expected,
        (20, "", 1, 0, []),
    ]


def test_handles_long_document_and_high_frequency_passage(spark):
    lines = [f"line {line_number}" for line_number in range(30_000)]
    rows = [
        (0, "\n".join(lines * 2)),
        *((doc_id, f"own {doc_id}\na\nb\nc") for doc_id in range(1, 3000)),
    ]
    expected = [
        (0, "\n".join(lines)),
        rows[1],
        *((doc_id, f"own {doc_id}") for doc_id in range(2, 3000)),
    ]
    assert (
        collect_sorted_rows(
            remove_repeated_windows(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).isEmpty()
