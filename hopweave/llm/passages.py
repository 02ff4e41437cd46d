"""Deduplicate a benchmark into passages that contain each distinct sliding window exactly once.

Benchmark items share templates and contain repeated text. Without deduplication, that text would be
counted and aligned once per copy. Spark therefore groups all windows by text, keeps the first
occurrence of each, and merges consecutive windows back into passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.characters import Characters, iter_text_blocks
from hopweave.llm.corpus import sanitized_text

# Maximum number of windows per passage. Longer items are split into overlapping passages.
PASSAGE_WINDOWS = 4096

WINDOW_SCHEMA = "item_id bigint, piece binary, position int, window string, budget int"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document against a passage of a benchmark item.

    Before comparison, texts are lowercased and word separators are collapsed to a single space. By
    default, any 80 characters of an item (about thirteen words) match with up to 8 edits.

    Attributes:
        window: Number of consecutive characters of an item required for a match, starting at any
            offset. A shorter item is treated as a single window.
        error_rate: Insertions, deletions and substitutions allowed per character of a window. The
            edit budget is capped so that at least one of the window's q-grams stays intact.
        gram: The q-gram length ``q``. A shorter item is treated as a single q-gram.
        exact_below: Items shorter than this must match exactly, and on word boundaries if their
            script is space-delimited.
    """

    window: int = 80
    error_rate: float = 0.1
    gram: int = 8
    exact_below: int = 24

    def __post_init__(self) -> None:
        if not 2 <= self.gram <= self.exact_below < self.window:
            raise ConfigurationError("need 2 <= gram <= exact_below < window")
        if not 0 <= self.error_rate < 1:
            raise ConfigurationError("the error rate must be at least 0 and below 1")

    def edit_budget(self, length: int) -> int:
        """Return the maximum number of edits per window for an item of the given length."""
        if length < self.exact_below:
            return 0
        length = min(length, self.window)
        return min(int(length * self.error_rate), length // self.gram - 1)


def distinct_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return deduplicated passages with their normalised ``text`` and per-window edit ``budget``.

    All windows in a passage share the same ``occurrences`` (count in the benchmark), ``n_items``
    (number of items containing the window) and ``item_id`` (minimum id among those items).
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    windows = items.mapInArrow(partial(_extract_windows, rule=rule), WINDOW_SCHEMA)
    distinct_windows = windows.groupBy("window", "budget").agg(
        F.min(F.struct("piece", "position")).alias("first"),
        F.min("item_id").alias("item_id"),
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.count("*").alias("occurrences"),
    )

    group_cols = ["budget", "item_id", "n_items", "occurrences"]
    row_number = F.row_number().over(
        Window.partitionBy("piece", *group_cols).orderBy("position")
    )
    runs = distinct_windows.select("first.*", "window", *group_cols).withColumn(
        "run", F.col("position") - row_number
    )
    last_chars = F.sort_array(
        F.collect_list(F.struct("position", F.right("window", F.lit(1))))
    )
    prefix = F.min_by(F.expr("left(window, length(window) - 1)"), "position")
    text = F.concat(prefix, F.array_join(last_chars["col2"], "")).alias("text")
    return (
        runs.groupBy("piece", *group_cols, "run").agg(text).select(*group_cols, "text")
    )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    dtypes = pa.int64(), pa.binary(), pa.int32(), pa.string(), pa.int32()
    for block in iter_text_blocks(batches):
        items, _ = Characters.of(block["text"].to_pylist()).words_only()
        block_text = items.codes.tobytes().decode("utf-32-le")
        windows = (
            (item_id, *window)
            for item_id, (start, end) in zip(
                block["item_id"].to_pylist(), pairwise(items.offsets)
            )
            for window in _iter_item_windows(block_text[start:end].strip(" "), rule)
        )
        for rows in batched(windows, 2**16):
            columns = [
                pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)
            ]
            yield pa.record_batch(
                columns, ["item_id", "piece", "position", "window", "budget"]
            )


def _iter_item_windows(
    item: str, rule: MatchRule
) -> Iterator[tuple[bytes, int, str, int]]:
    """Yield ``(chunk digest, position in chunk, window, edit budget)`` for each window."""
    if not item:
        return
    budget = rule.edit_budget(len(item))
    if len(item) < rule.exact_below:
        item = (
            " " * _is_space_delimited(item[0])
            + item
            + " " * _is_space_delimited(item[-1])
        )
    length = min(len(item), rule.window)
    for start in range(0, len(item) - length + 1, PASSAGE_WINDOWS):
        chunk = item[start : start + PASSAGE_WINDOWS + length - 1]
        digest = xxhash.xxh128_digest(chunk.encode())
        for position in range(len(chunk) - length + 1):
            yield digest, position, chunk[position : position + length], budget


def _is_space_delimited(character: str) -> bool:
    """Return whether the character's script separates words with spaces.

    This holds for all scripts before the Thai Unicode block and for all cased scripts.
    """
    return ord(character) < 0x0E00 or character != character.upper()
