"""Benchmark decontamination: find benchmark passages in training documents within an edit budget.

``passages`` reduces the benchmark to its distinct windows, which tasks write to shared storage in
bounded-size partitions. Documents are scanned once and never shuffled. Each task matches its texts
against one partition at a time, using the q-gram filter and alignment from ``gram_filter``.

Only the strongest match at each document position is reported. The most frequent passages are
searched first, and text that matches one verbatim is skipped afterwards. A document that quotes a
template is therefore not compared with, or reported against, every item that uses the template.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.arrays import expand_ranges, find_run_starts
from hopweave.llm.characters import SPACE, Characters, iter_text_blocks
from hopweave.llm.corpus import sanitized_text
from hopweave.llm.gram_filter import POSITION_MASK, GramIndex
from hopweave.llm.passages import MatchRule, distinct_passages
from hopweave.sources.direct import DirectFolder
from hopweave.storage import materialize, prepare_output_folder

# Approximate limit on the benchmark text that a task has indexed at any time.
PARTITION_CHARACTERS = 2**21

# Bytes of text per block, and the number of blocks a task buffers to search multiple partitions.
BLOCK_BYTES = 2**19
MAX_BUFFERED_BLOCKS = 8

# Passages are searched in frequency tiers, each this many times less frequent than the previous.
TIER_RATIO = 16

# Sentinel for a null item id in executor-side arrays.
NO_ID = 2**63 - 1

LEAK_FIELDS = ("item_id", "n_items", "edits", "start", "end")
MATCH_DTYPE = np.dtype([(name, np.int64) for name in (*LEAK_FIELDS, "strength")])


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark index stored as partition files, which ``parts`` lists in search order."""

    files: DirectFolder
    parts: tuple[str, ...]
    rule: MatchRule

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        rule: MatchRule = MatchRule(),
        partition_chars: int = PARTITION_CHARACTERS,
    ) -> "BenchmarkIndex":
        """Index every row's ``text``, regardless of length, under its nullable ``item_id``.

        Only items with no letters or digits never match. A short item such as "yes" flags every
        document containing that word, so filter it out beforehand if that is not intended.
        """
        if not 1 <= partition_chars <= POSITION_MASK // 4:
            raise ConfigurationError(
                f"a part must have 1 to {POSITION_MASK // 4} characters"
            )
        passages = distinct_passages(benchmark, rule).withColumns(
            {
                "tier": -F.floor(F.log(float(TIER_RATIO), "occurrences")),
                "gram": F.least(F.length("text"), F.lit(rule.gram)),
                "length": F.least(F.length("text"), F.lit(rule.window)),
                "space": F.length("text") + rule.edit_budget(rule.window),
            }
        )
        files = DirectFolder.of(
            prepare_output_folder(benchmark.sparkSession, None).make_folder()
        )
        parts = _partition_passages(materialize(passages), partition_chars).groupBy(
            "part"
        )
        names = parts.applyInArrow(
            lambda part: _write_partition(part, files), "name string"
        ).collect()
        return cls(files, tuple(sorted(row.name for row in names)), rule)

    def leaks(self) -> Column:
        """Return an array of the leaks in each row's ``text``, sorted by start. Null text has none.

        Each leak has a span (``start`` and exclusive ``end``, as zero-based code point offsets) and
        the number of ``edits`` each of its windows required. Those windows occur in ``n_items``
        benchmark items, and ``item_id`` is the smallest of their ids.

        A match's strength is its window length minus its edits. Matches are selected greedily by
        descending strength, skipping any that overlap a stronger selected match. Ties on the same
        span are broken by highest item count, then smallest id. A match that extends a quoted
        template by only a few characters may also be omitted. Every match still overlaps a leak,
        so a text has a leak if and only if it has a match.
        """

        @F.arrow_udf(
            f"array<struct<{', '.join(f'{name}: bigint' for name in LEAK_FIELDS)}>>"
        )
        def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            blocks = iter_text_blocks(
                (pa.record_batch({"text": texts}) for texts in batches), BLOCK_BYTES
            )
            load_indexes = lru_cache(maxsize=1)(self._load)
            for matchers in batched(
                map(_BlockMatcher, blocks),
                MAX_BUFFERED_BLOCKS if len(self.parts) > 1 else 1,
            ):
                for index in (
                    index for part in self.parts for index in load_indexes(part)
                ):
                    for matcher in matchers:
                        matcher.look_for(index, self.rule.window)
                yield from (matcher.leaks() for matcher in matchers)

        return find_leaks(sanitized_text())

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per leak, with its ``doc_id``. Rows sharing an id are each searched."""
        return docs.filter(F.isnotnull("doc_id")).select(
            "doc_id", F.inline(self.leaks())
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop rows with a null ``doc_id`` or a leak in their own text. Columns are unchanged."""
        return docs.filter(F.isnotnull("doc_id")).filter(F.size(self.leaks()) == 0)

    def _load(self, part: str) -> list[GramIndex]:
        with self.files.open(part) as file:
            passages = pq.ParquetFile(file).read(use_threads=False)
        tiers = passages["tier"].to_numpy()
        gram_sizes = passages["gram"].to_numpy()
        starts = find_run_starts(tiers, gram_sizes)
        return [
            GramIndex(passages[start:end], int(gram_sizes[start]), self.rule)
            for start, end in zip(starts, [*starts[1:], len(gram_sizes)])
        ]


def _partition_passages(passages: DataFrame, partition_chars: int) -> DataFrame:
    """Assign each passage a ``part``: hash it to an offset within its tier, then split by range."""
    tier_sizes = dict(sorted(passages.groupBy("tier").sum("space").collect()))
    offset = F.lit(0)
    for (tier, size), end in zip(tier_sizes.items(), accumulate(tier_sizes.values())):
        offset_in_tier = F.pmod(F.xxhash64("text"), F.lit(size))
        offset = F.when(F.col("tier") == tier, end - size + offset_in_tier).otherwise(
            offset
        )
    total = sum(tier_sizes.values()) or 1
    return passages.withColumn(
        "part", F.floor(offset / total * math.ceil(total / partition_chars))
    )


def _write_partition(passages: pa.Table, files: DirectFolder) -> pa.Table:
    name = f"part-{passages['part'][0].as_py():07d}.parquet"
    with files.create(name) as file:
        pq.write_table(
            passages.sort_by([("tier", "ascending"), ("gram", "ascending")]), file
        )
    return pa.table({"name": [name]})


class _BlockMatcher:
    """Accumulates benchmark matches for a block of normalized texts."""

    def __init__(self, block: pa.RecordBatch):
        original = Characters.of(block["text"].to_pylist())
        self.texts, self.origins = original.words_only()
        self.original_starts = original.offsets + 1
        self.matches = np.zeros(0, MATCH_DTYPE)

    def look_for(self, index: GramIndex, window: int) -> None:
        """Add the matches from ``index``, skipping q-grams inside exact full-window matches."""
        exact_spans = _merge_overlapping_matches(
            self.matches[self.matches["strength"] == window]
        )
        gram_counts = np.maximum(
            exact_spans["end"] - exact_spans["start"] - index.gram + 1, 0
        )
        hit_batches = index.search(
            self.texts, skipped=expand_ranges(exact_spans["start"], gram_counts)
        )
        new_matches = (self._describe(index.passages, hits) for hits in hit_batches)
        self.matches = np.concatenate(
            [self.matches, *map(_deduplicate_spans, new_matches)]
        )

    def leaks(self) -> pa.Array:
        """Return each text's leaks, with offsets mapped back to the original text."""
        spans = np.sort(
            _merge_overlapping_matches(
                _select_strongest_matches(_deduplicate_spans(self.matches))
            ),
            order=["start", "end"],
        )
        offsets = np.searchsorted(spans["start"], self.texts.offsets).astype(np.int32)
        text_starts = np.repeat(self.original_starts[:-1], np.diff(offsets))
        spans["start"] = self.origins[spans["start"]] - text_starts
        spans["end"] = self.origins[spans["end"] - 1] + 1 - text_starts
        columns = [
            pa.array(spans[name].copy(), mask=spans[name] == NO_ID)
            for name in LEAK_FIELDS
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, LEAK_FIELDS)
        )

    def _describe(self, passages: pa.Table, hits: np.ndarray) -> np.ndarray:
        """Build match records with item metadata, trimming a space from either end of each span."""
        passage_ids, edits, start, end = hits
        passages = passages.take(passage_ids)
        matches = np.zeros(len(passage_ids), MATCH_DTYPE)
        matches["item_id"] = passages["item_id"].fill_null(NO_ID).to_numpy()
        matches["n_items"], matches["edits"] = passages["n_items"].to_numpy(), edits
        matches["start"] = start + (self.texts.kinds[start] == SPACE)
        matches["end"] = end - (self.texts.kinds[end - 1] == SPACE)
        matches["strength"] = passages["length"].to_numpy() - edits
        return matches


def _deduplicate_spans(matches: np.ndarray) -> np.ndarray:
    sort_keys = (
        matches["item_id"],
        -matches["n_items"],
        -matches["strength"],
        matches["end"],
    )
    matches = matches[np.lexsort([matches["edits"], *sort_keys, matches["start"]])]
    return matches[find_run_starts(matches["start"], matches["end"])]


def _select_strongest_matches(matches: np.ndarray) -> np.ndarray:
    """Select the matches that overlap no stronger selected match. Input must be sorted by start."""
    is_selected = np.zeros(len(matches), bool)
    for strength in np.unique(matches["strength"])[::-1]:
        candidates = np.flatnonzero(matches["strength"] == strength)
        selected = matches[is_selected]
        max_end = np.maximum.accumulate(np.append(0, selected["end"]))
        num_preceding = np.searchsorted(selected["start"], matches["end"][candidates])
        is_selected[candidates] = max_end[num_preceding] <= matches["start"][candidates]
    return matches[is_selected]


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches with equal ``item_id``, ``n_items`` and ``edits`` into one span."""
    group_keys = ["item_id", "n_items", "edits"]
    matches = matches[np.lexsort([matches[name] for name in ("start", *group_keys)])]
    # Shift each group past the previous ones so a single running maximum works for all groups.
    shifts = np.zeros(len(matches), np.int64)
    shifts[find_run_starts(*(matches[name] for name in group_keys))] = matches[
        "end"
    ].max(initial=0)
    shifts = np.cumsum(shifts)
    max_end = np.maximum.accumulate(np.append(0, matches["end"] + shifts))
    is_span_start = matches["start"] + shifts >= max_end[:-1]
    spans = matches[is_span_start]
    spans["end"] = (max_end[1:] - shifts)[np.roll(is_span_start, -1)]
    return spans
