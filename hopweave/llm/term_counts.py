"""Exact term counting using length-bucketed packing to avoid a string object per occurrence.

Terms of up to 8 or 16 bytes are packed into one or two 64-bit words and radix-sorted, then runs of
equal terms are counted. Longer terms go into buckets of 32, 64, 128 ... bytes and are sorted as
byte strings. Terms are never hashed or truncated, and padding at most doubles a long term's size.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.arrays import lengths_to_offsets, find_run_starts
from hopweave.llm.characters import iter_text_blocks

# Translation table for UTF-8 bytes: lowercases A-Z and maps ASCII non-letters to zero.
TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()

# Bit masks that select the first 0 to 8 bytes of a little-endian word.
PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], "<u8")

# Terms of up to this many 64-bit words are radix-sorted.
RADIX_WORDS = 2

# Limits on the text sorted per block, and on the partial counts a task buffers before flushing.
SORTED_TEXT_BYTES = 2**19
MAX_TEXTS_PER_SORT = 4096
TALLY_BYTES = 2**25

# An accumulator's group ids must fit in a single 16-bit radix digit.
MAX_ACCUMULATOR_GROUPS = 2**16

SCHEMA = "lang string, source string, term string, count bigint, documents bigint"


def count_terms(texts: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` per ``lang``, ``source`` and ``term``.

    ``lang``, ``source`` and ``text`` must be non-null. A term is a run of ASCII letters and
    non-ASCII characters, with A-Z lowercased. Counts are pre-aggregated map-side before the only
    shuffle, so frequent terms and large sources do not cause skew. The result is partitioned by
    language and term.
    """
    partial_counts = texts.select("lang", "source", "text").mapInArrow(
        _count_partition_terms, SCHEMA
    )
    grouped = partial_counts.repartition("lang", "term").groupBy(
        "lang", "source", "term"
    )
    return grouped.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


class _TermRuns(NamedTuple):
    """Per-group counts for one length bucket. Each term is a row of zero-padded ``words``."""

    words: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    documents: np.ndarray


class _TermAccumulator:
    """Buffer of partial term counts across text blocks, keyed by length bucket."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.buckets: dict[int, list[_TermRuns]] = defaultdict(list)
        self.size = 0

    @property
    def is_full(self) -> bool:
        return (
            self.size > TALLY_BYTES
            or len(self.groups) + MAX_TEXTS_PER_SORT > MAX_ACCUMULATOR_GROUPS
        )

    def add(self, block: pa.RecordBatch) -> None:
        group_keys = zip(block["lang"].to_pylist(), block["source"].to_pylist())
        group_ids = np.array(
            [self.groups.setdefault(key, len(self.groups)) for key in group_keys], "u2"
        )
        # Sort texts by group first, so that a stable sort by term orders by (term, group, text).
        group_order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[group_order]
        texts = block["text"].take(group_order)
        for words, row_ids in _pack_terms(texts.cast(pa.large_binary()).to_pylist()):
            order = _order_by_term(words, np.arange(len(row_ids)))
            words, row_ids = words[order], row_ids[order]
            starts = _find_term_run_starts(words, group_ids[row_ids])
            is_first_in_doc = np.diff(row_ids, prepend=-1) != 0
            is_first_in_doc[starts] = True
            counts = np.diff(starts, append=len(row_ids))
            doc_counts = np.add.reduceat(is_first_in_doc, starts)
            runs = _TermRuns(
                words[starts], group_ids[row_ids[starts]], counts, doc_counts
            )
            self.buckets[words.shape[1]].append(runs)
            self.size += sum(array.nbytes for array in runs)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Drain the buckets, yielding record batches with one row per group and term."""
        langs, sources = (
            pa.array([key[index] for key in self.groups]) for index in (0, 1)
        )
        while self.buckets:
            words, group_ids, counts, doc_counts = _merge_runs(
                self.buckets.popitem()[1]
            )
            columns = [
                langs.take(group_ids),
                sources.take(group_ids),
                _unpack(words),
                counts,
                doc_counts,
            ]
            table = pa.table(columns, ["lang", "source", "term", "count", "documents"])
            yield from table.to_batches(max_chunksize=2**16)


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulator = _TermAccumulator()
    for block in iter_text_blocks(batches, SORTED_TEXT_BYTES, MAX_TEXTS_PER_SORT):
        accumulator.add(block)
        if accumulator.is_full:
            yield from accumulator.rows()
            accumulator = _TermAccumulator()
    yield from accumulator.rows()


def _pack_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per length bucket, the packed words and text index of every term occurrence."""
    data = b"\0".join([b"", *texts, bytes(8)]).translate(TERM_BYTE_TABLE)
    in_term = np.frombuffer(data, np.uint8) != 0
    starts, ends = (np.flatnonzero(in_term[1:] != in_term[:-1]) + 1).reshape(-1, 2).T
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )

    word_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    width = 1
    while len(starts):
        in_bucket = ends - starts <= 8 * width
        if in_bucket.any():
            term_ends = ends[in_bucket, None]
            offsets = np.minimum(
                starts[in_bucket, None] + np.arange(0, 8 * width, 8), term_ends
            )
            yield word_view[offsets] & PREFIX_MASKS[
                np.minimum(term_ends - offsets, 8)
            ], row_ids[in_bucket]
        starts = starts[~in_bucket]
        ends = ends[~in_bucket]
        row_ids = row_ids[~in_bucket]
        width = 2 * width


def _order_by_term(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Stable-sort the row indices in ``order`` so that equal terms are adjacent."""
    if words.shape[1] > RADIX_WORDS:
        return order[np.argsort(_as_strings(words)[order], kind="stable")]
    # NumPy's stable sort of 16-bit digits is a counting sort, so each pass takes linear time.
    for digits in np.ascontiguousarray(words.view(np.uint16).T):
        order = order[np.argsort(digits[order], kind="stable")]
    return order


def _find_term_run_starts(words: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return find_run_starts(
        group_ids, *(words.T if words.shape[1] <= RADIX_WORDS else [_as_strings(words)])
    )


def _merge_runs(partial_runs: list[_TermRuns]) -> _TermRuns:
    words, group_ids, counts, doc_counts = map(np.concatenate, zip(*partial_runs))
    order = _order_by_term(words, np.argsort(group_ids, kind="stable"))
    starts = _find_term_run_starts(words[order], group_ids[order])
    totals = (np.add.reduceat(values[order], starts) for values in (counts, doc_counts))
    return _TermRuns(words[order[starts]], group_ids[order[starts]], *totals)


def _as_strings(words: np.ndarray) -> np.ndarray:
    return words.view(f"S{8 * words.shape[1]}").ravel()


def _unpack(words: np.ndarray) -> pa.Array:
    term_bytes = words.view(np.uint8)
    offsets = lengths_to_offsets(np.count_nonzero(term_bytes, axis=1)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(term_bytes[term_bytes != 0])]
    return pa.Array.from_buffers(pa.string(), len(words), buffers)
