"""Exact top-k inner product search using a vector-approximation file (VA-file).

Implements the method of Weber, Schek and Blott (VLDB 1998). Every component is quantised to a
one-byte cell index. Scanning the cells gives a lower and an upper bound on each score, which leaves
a few candidates per query. Their exact vectors are read in descending order of that upper bound
(the lower bound of the distance ``-score``) until no remaining candidate can enter the top k.

The scan partitions the index into shards and the queries into blocks, so neither has to fit in
memory. Scan tasks receive only the quantised index. Exact vectors are joined only to the queries
that still need them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.arrow import to_matrix
from hopweave.llm.arrays import find_run_starts
from hopweave.llm.embeddings import pad_or_truncate, get_max_width
from hopweave.operators.skew import (
    broadcast_if_small,
    top_n_per_group,
    salted_lookup_join,
    prefilter_by_keys,
    disable_broadcast,
)
from hopweave.storage import materialize

# Vectors in a page share their cell boundaries, which are quantiles of that page.
VECTORS_PER_PAGE = 4096
CELLS = 256

# Approximate maximum number of vector components per shard and per query block.
COMPONENTS_PER_TASK = 2**21

# Maximum number of (query, vector) pairs whose bounds are computed at once.
MAX_PAIRS_PER_SCAN = 2**20

# Factor by which the number of exact vectors read per query grows each iteration.
READ_GROWTH = 8

LONG_RANGE = -(2**63), 2**63 - 1

PAIR_KEY = ["query_id", "entry"]
PAGE_SCHEMA = "entries binary, marks binary, cells binary"
SCORE_SCHEMA = "query_id bigint, entry bigint, score decimal(20)"


@dataclass(frozen=True)
class ApproximationFile:
    """An index of materialized integer ``vectors`` and ``pages`` of the distinct ones, quantised.

    Duplicate vectors cannot be separated by their bounds, so they share one ``entry``, identified
    by their minimum id.
    """

    vectors: DataFrame
    pages: DataFrame
    width: int

    @classmethod
    def build(
        cls, vectors: DataFrame, page_vectors: int = VECTORS_PER_PAGE
    ) -> "ApproximationFile":
        """Index the ``id`` and ``vector`` rows produced by ``embeddings.to_fixed_point``.

        Short vectors are zero-padded. For duplicate ids, the greatest vector is kept.
        """
        width = get_max_width(vectors)
        vectors = materialize(_deduplicate_and_pad(vectors, width))
        entries = vectors.groupBy("vector").agg(F.min("id").alias("entry"))
        pages = entries.mapInArrow(
            partial(_paginate, page_vectors=page_vectors), PAGE_SCHEMA
        )
        return cls(vectors, materialize(pages), width)

    def search(
        self, queries: DataFrame, k: int, components_per_task: int = COMPONENTS_PER_TASK
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``id`` and ``score``.

        ``queries`` has the same schema as the indexed rows. The vector with the query's own id is
        excluded. Ties are broken by ascending id, and a query returns fewer than ``k`` rows only if
        there are too few vectors. The job fails if a returned score overflows a long.
        """
        if k < 1:
            raise ConfigurationError("k must be at least 1")
        # Fetch k + 1 results, since one of them may be the query itself.
        queries = materialize(_deduplicate_and_pad(queries, self.width))
        top_n = k + 1
        top_entries = self._read_in_order(
            self.scan(queries, top_n, components_per_task), queries, top_n
        )

        matches = salted_lookup_join(
            top_entries, self._first_copies(top_n), ["entry"]
        ).filter("id != query_id")
        ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "id"], k)
        error_message = F.format_string(
            "the score of %d and %d does not fit a long", "query_id", "id"
        )
        score = F.coalesce(
            F.col("score").try_cast("bigint"), F.raise_error(error_message)
        )
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "id", score.alias("score")
        )

    def scan(
        self, queries: DataFrame, top_n: int, components_per_task: int
    ) -> DataFrame:
        """Return the candidate entries that may rank in the ``top_n`` for each ``query_id``.

        Each ``entry`` has a lower (``least``) and an upper (``most``) bound on its score.
        """
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        (num_components,) = self.pages.agg(F.sum(F.length("cells"))).first()
        num_shards = math.ceil((num_components or 1) / components_per_task)
        num_blocks = math.ceil(
            max(
                parallelism / num_shards,
                queries.count() * self.width / components_per_task,
            )
        )

        keyed_pages = self.pages.withColumns(
            {
                "shard": _hash_partition_id(num_shards, "entries"),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        keyed_queries = queries.withColumns(
            {
                "shard": _explode_partition_ids(num_shards),
                "block": _hash_partition_id(num_blocks, "id"),
            }
        )
        keyed_queries, keyed_pages = (
            df.repartition(2 * num_shards * num_blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (keyed_queries, keyed_pages)
        )
        return keyed_queries.cogroup(keyed_pages).applyInArrow(
            lambda block, shard: _scan_shard(block, shard, top_n),
            "query_id bigint, entry bigint, least double, most double",
        )

    def _read_in_order(
        self, candidates: DataFrame, queries: DataFrame, top_n: int
    ) -> DataFrame:
        """Rerank the candidates by exact ``score`` and return each query's ``top_n`` entries."""
        candidates = materialize(candidates)
        pending = _prune_candidates(
            candidates, _top_k_per_query(candidates, "least", top_n), "least", top_n
        )
        candidate_entries = materialize(pending.select("entry").distinct())
        exact_vectors = self.vectors.toDF("entry", "vector")
        exact_vectors = materialize(
            exact_vectors.join(
                broadcast_if_small(candidate_entries), "entry", "left_semi"
            )
        )
        queries = disable_broadcast(queries.toDF("query_id", "query"))

        top_entries, batch_size = None, top_n
        while top_entries is None or not pending.isEmpty():
            batch = materialize(
                _top_k_per_query(pending, "most", batch_size).select(PAIR_KEY)
            )
            batch_vectors = disable_broadcast(
                prefilter_by_keys(exact_vectors, batch.select("entry"))
            )
            pairs = salted_lookup_join(batch, batch_vectors, ["entry"]).join(
                queries, "query_id"
            )
            scored = pairs.mapInArrow(_score_pairs, SCORE_SCHEMA)
            scored = (
                scored
                if top_entries is None
                else scored.union(top_entries.drop("place"))
            )
            top_entries = materialize(_top_k_per_query(scored, "score", top_n))
            pending = _prune_candidates(
                pending.join(batch, PAIR_KEY, "left_anti"), top_entries, "score", top_n
            )
            batch_size *= READ_GROWTH
        return top_entries.drop("place")

    def _first_copies(self, top_n: int) -> DataFrame:
        """Return the ``top_n`` smallest ids per ``entry``. Other duplicates lose the tie-break."""
        digests = self.vectors.select(
            "id", F.unhex(F.sha2(F.to_json("vector"), 256)).alias("key")
        )
        smallest_ids = top_n_per_group(digests, ["key"], ["id"], top_n)
        return smallest_ids.select(
            F.min("id").over(Window.partitionBy("key")).alias("entry"), "id"
        )


@dataclass(frozen=True)
class Page:
    """Quantised vectors. Cell ``c`` of dimension ``j`` spans ``marks[c, j]`` to the next mark."""

    entries: np.ndarray
    marks: np.ndarray
    cells: np.ndarray

    @classmethod
    def quantise(cls, entries: np.ndarray, vectors: np.ndarray) -> "Page":
        marks = np.quantile(
            vectors, np.linspace(0, 1, CELLS + 1), axis=0, method="nearest"
        )
        cells = [
            np.searchsorted(boundaries, x, "right")
            for boundaries, x in zip(marks[1:-1].T, vectors.T)
        ]
        signed_type = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
        return cls(
            entries, marks.astype(signed_type), np.column_stack(cells).astype(np.uint8)
        )

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "Page":
        entries = np.frombuffer(row["entries"], np.int64)
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(entries), -1)
        mark_bytes = len(row["marks"]) // (CELLS + 1) // cells.shape[1]
        marks = np.frombuffer(row["marks"], f"i{mark_bytes}").reshape(CELLS + 1, -1)
        return cls(entries, marks, cells)

    def to_row(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of each component's cell."""
        low, high = (
            np.take_along_axis(marks, self.cells.astype(np.intp), axis=0).astype(
                np.float64
            )
            for marks in (self.marks[:-1], self.marks[1:])
        )
        # The upper boundary is exclusive for all but the last cell.
        high -= self.cells < CELLS - 1
        # Widen the cells to cover the floating-point rounding error of the inner product.
        rounding_margin = (np.abs(low) + np.abs(high)) * low.shape[1] * 2.0**-50
        return (low + high) / 2, (high - low) / 2 + rounding_margin


def find_candidates(
    pages: Sequence[Page], queries: np.ndarray, top_n: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query index, entry and score bounds of pairs that may rank in the ``top_n``."""
    entries = np.concatenate([page.entries for page in pages])
    centres, radii = (np.vstack(parts).T for parts in zip(*map(Page.boxes, pages)))
    top_n = min(top_n, len(entries))
    chunk_size = max(1, MAX_PAIRS_PER_SCAN // len(entries))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size].astype(np.float64)
        approx_scores = chunk @ centres
        max_error = np.abs(chunk) @ radii
        lower = np.ceil(approx_scores - max_error)
        upper = np.floor(approx_scores + max_error)
        thresholds = np.partition(lower, -top_n, axis=1)[:, -top_n]
        query_idx, entry_idx = np.nonzero(upper >= thresholds[:, None])

        # Keep entries that can at best tie the threshold only up to the id of the one that set it.
        entry_ids = entries[entry_idx]
        lower = lower[query_idx, entry_idx]
        upper = upper[query_idx, entry_idx]
        cutoff_ids = entry_ids[
            np.lexsort([entry_ids, -lower, query_idx])[
                find_run_starts(query_idx) + top_n - 1
            ]
        ]
        mask = (upper > thresholds[query_idx]) | (entry_ids <= cutoff_ids[query_idx])
        yield start + query_idx[mask], entry_ids[mask], lower[mask], upper[mask]


def _top_k_per_query(pairs: DataFrame, score_col: str, top_n: int) -> DataFrame:
    return top_n_per_group(pairs, ["query_id"], [F.desc(score_col), "entry"], top_n)


def _prune_candidates(
    candidates: DataFrame, top_entries: DataFrame, score_col: str, top_n: int
) -> DataFrame:
    """Keep the candidates that may match or outrank the last of a query's ``top_n`` entries."""
    cutoff_rows = top_entries.filter(F.col("place") == top_n)
    thresholds = cutoff_rows.selectExpr(
        "query_id", f"double({score_col}) AS bar", "entry AS holder"
    )
    joined = salted_lookup_join(candidates, thresholds, ["query_id"], "left")
    remaining = joined.filter(
        "bar IS NULL OR most > bar OR most = bar AND entry <= holder"
    )
    return materialize(remaining.select(*PAIR_KEY, "most"))


def _deduplicate_and_pad(vectors: DataFrame, width: int) -> DataFrame:
    """Deduplicate by id and resize to ``width``. Truncated components would only multiply zeros."""
    if not vectors.groupBy("id").count().filter("count > 1").isEmpty():
        vectors = vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    return vectors.select("id", pad_or_truncate(width))


def _hash_partition_id(num_partitions: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _paginate(
    batches: Iterator[pa.RecordBatch], page_vectors: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, page_vectors):
            rows = batch.slice(start, page_vectors)
            page = Page.quantise(rows["entry"].to_numpy(), to_matrix(rows["vector"]))
            yield pa.RecordBatch.from_pylist([page.to_row()])


def _scan_shard(queries: pa.Table, pages: pa.Table, top_n: int) -> pa.Table:
    candidates = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    ]
    if queries.num_rows and pages.num_rows:
        shard = [Page.from_row(row) for row in pages.to_pylist()]
        candidates = find_candidates(shard, to_matrix(queries["vector"]), top_n)
    query_idx, *columns = map(np.concatenate, zip(*candidates))
    return pa.table(
        [queries["id"].take(query_idx), *columns], [*PAIR_KEY, "least", "most"]
    )


def _score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute exact inner products, clipping overflows to one past the range of a long."""
    for batch in batches:
        queries = to_matrix(batch["query"])
        vectors = to_matrix(batch["vector"])
        if np.abs(queries * vectors.astype(np.float64)).sum(axis=1).max() < 2**62:
            scores = pa.array((queries * vectors).sum(axis=1)).cast(pa.decimal128(20))
        else:
            exact_scores = (queries.astype(object) * vectors.astype(object)).sum(axis=1)
            clipped_scores = np.clip(exact_scores, LONG_RANGE[0] - 1, LONG_RANGE[1] + 1)
            scores = pa.array(clipped_scores.tolist(), pa.decimal128(20))
        yield batch.select(["query_id", "entry"]).append_column("score", scores)
