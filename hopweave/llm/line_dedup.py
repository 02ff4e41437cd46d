"""Passage deduplication using sliding windows of consecutive lines (Raffel et al., 2020).

Only hashes and positions are compared. They are reduced by partial aggregation, so even a passage
shared by a third of all documents does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.corpus import evaluate_once, deduplicate_by_id, select_texts
from hopweave.operators.skew import salted_lookup_join, disable_broadcast
from hopweave.storage import materialize

# Key each window by two independent hashes; a single hash would collide on a large corpus.
WINDOW_KEY = ["hash_a", "hash_b"]


def remove_repeated_windows(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove lines from each ``text`` that are covered by a window seen earlier in the corpus.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by ``doc_id``, then
    line number. Overlapping windows are merged, so a duplicate passage of any length is removed in
    full, and a long run of identical lines keeps only the first. Blank windows are ignored, and
    texts with fewer than ``window_lines`` lines are unchanged.

    Returns one row per document with ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_removed``, and the ``removed`` line ranges (zero-based, end-exclusive). Input rows are
    deduplicated by ``doc_id``; see ``deduplicate_by_id``.
    """
    if window_lines < 1:
        raise ConfigurationError("a window needs at least one line")
    texts = select_texts(deduplicate_by_id(docs.select("doc_id", "text")))
    duplicates = _find_duplicate_windows(
        materialize(_hash_windows(texts, window_lines))
    )
    window_starts = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line")).alias("starts")
    )
    removed_ranges = window_starts.select(
        "doc_id",
        evaluate_once(
            F.col("starts"), lambda starts: _merge_ranges(starts, window_lines)
        ).alias("removed"),
    )

    joined = texts.join(disable_broadcast(removed_ranges), "doc_id", "left").select(
        "doc_id",
        _split_lines().alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    remaining = evaluate_once(
        F.col("lines"), lambda lines: _lines_outside_ranges(lines, F.col("removed"))
    )
    return joined.select(
        "doc_id",
        F.array_join(remaining, "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        n_removed.alias("n_removed"),
        "removed",
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the hash key, ``doc_id`` and starting ``line`` of every non-blank window."""

    def hash_window(window: Column) -> Column:
        hashes = (F.xxhash64(F.lit(name), window).alias(name) for name in WINDOW_KEY)
        return F.when(F.btrim(window, F.lit(" \t\r\n")) != "", F.struct(*hashes))

    def build_window_keys(lines: Column) -> Column:
        def hash_window_at(_line: Column, index: Column) -> Column:
            window = F.array_join(F.slice(lines, index + 1, window_lines), "\n")
            return F.when(
                index + window_lines <= F.size(lines),
                evaluate_once(window, hash_window),
            )

        return F.transform(lines, hash_window_at)

    keyed = texts.select(
        "doc_id",
        F.posexplode(evaluate_once(_split_lines(), build_window_keys)).alias(
            "line", "key"
        ),
    )
    return keyed.filter(F.isnotnull("key")).select("key.*", "doc_id", "line")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of every occurrence of a window after the first."""
    position = F.struct("doc_id", "line")
    window_counts = windows.groupBy(WINDOW_KEY).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    duplicate_keys = window_counts.filter("n > 1").drop("n")
    duplicates = salted_lookup_join(windows, duplicate_keys, WINDOW_KEY).filter(
        position != F.col("first")
    )
    return duplicates.select("doc_id", "line")


def _merge_ranges(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be ascending."""

    def has_gap(start: Column, neighbor_index: Column) -> Column:
        return F.coalesce(
            F.abs(start - F.get(starts, neighbor_index)) > window_lines, F.lit(True)
        )

    return F.zip_with(
        F.filter(starts, lambda start, index: has_gap(start, index - 1)),
        F.filter(starts, lambda start, index: has_gap(start, index + 1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    """Return the lines not covered by any of the ranges."""
    segments = F.zip_with(
        F.array_prepend(ranges["end"], 0),
        F.array_append(ranges["start"], F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return F.flatten(segments)
