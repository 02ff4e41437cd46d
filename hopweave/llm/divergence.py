"""Audit how term distributions diverge between the sources of a corpus, per language.

Each source, and each language as a whole, has a smoothed distribution over the language's
vocabulary. Shares are stored as integer parts per billion, so results are exact and reproducible.

The distributions are sparse: only terms that a source uses are stored as rows. All other terms have
the source's ``base_share`` and are added to the distances by multiplication. Distances are summed
in tiles of a few hundred sources by a thousand terms, which avoids a self-join on term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm.corpus import sanitized_text
from hopweave.llm.term_counts import count_terms
from hopweave.operators.skew import top_n_per_group, weighted_join
from hopweave.storage import materialize

GROUP_KEY = ["lang", "source"]
TILE_KEY = ["lang", "slice", "low_block", "high_block"]

SCALE = 1_000_000_000

# Approximate slice and block sizes. A tile covers one term slice for a pair of source blocks.
TERMS_PER_SLICE = 1024
SOURCES_PER_BLOCK = 256


@dataclass(frozen=True)
class SourceProfiles:
    """The term distributions of all sources.

    Attributes:
        groups: One row per ``lang`` and ``source``, with the language's ``vocabulary`` size and
            the ``base_share`` of a term that the source never uses.
        cells: One row per group and vocabulary ``term`` it uses, with the term's ``share`` in the
            group and its ``lang_share`` in the language.
    """

    groups: DataFrame
    cells: DataFrame

    def distances(
        self,
        terms_per_slice: int = TERMS_PER_SLICE,
        sources_per_block: int = SOURCES_PER_BLOCK,
    ) -> DataFrame:
        """Compute the ``distance`` from each group to every ``other`` source in its language.

        This is the L1 distance between their shares over the whole vocabulary. ``rank`` orders
        sources by descending distance, with ties broken by name.
        """
        grid = self.groups.groupBy("lang").agg(
            F.greatest(F.ceil(F.max("vocabulary") / terms_per_slice), F.lit(1)).alias(
                "slices"
            ),
            F.ceil(F.count("*") / sources_per_block).alias("blocks"),
        )
        grid = materialize(grid)
        term_slice = F.pmod(F.xxhash64("term"), "slices")
        all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        cells, members = (
            weighted_join(df, grid, ["lang"], "slices").withColumn("slice", slice_col)
            for df, slice_col in ((self.cells, term_slice), (self.groups, all_slices))
        )

        partial_sums = (
            _group_by_tile(cells, "term", "share")
            .cogroup(_group_by_tile(members, "vocabulary", "base_share"))
            .applyInArrow(
                _compute_tile_distances,
                "lang string, source string, other string, sum bigint",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy(GROUP_KEY).orderBy(F.desc("distance"), "other")
        )
        pairs = partial_sums.groupBy(*GROUP_KEY, "other").agg(
            F.sum("sum").alias("distance")
        )
        return pairs.withColumn("rank", rank)

    def distinctive_terms(self, count: int) -> DataFrame:
        """Return each group's top ``count`` terms by ``excess`` of their share over the language's.

        Only terms that the group uses are considered. Ties in ``rank`` are broken by term.
        """
        excess = (F.col("share") - F.col("lang_share")).alias("excess")
        overrepresented = self.cells.select(*GROUP_KEY, "term", excess).filter(
            "excess > 0"
        )
        top_terms = top_n_per_group(
            overrepresented, GROUP_KEY, [F.desc("excess"), "term"], count
        )
        return top_terms.withColumnRenamed("place", "rank")


def profile_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> SourceProfiles:
    """Compute the term distribution of ``text`` per ``lang`` and ``source``; see ``count_terms``.

    A language's vocabulary is the ``V`` terms that appear in at least ``min_documents`` of its
    documents. If they occur ``N`` times in total, a term that occurs ``count`` times has the share
    ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``.

    Every row counts as a document regardless of its id, and nulls in all three columns are treated
    as empty strings. A source with no terms still forms a group. If the vocabulary is empty, all
    distances are 0.
    """
    if min_documents < 1 or smoothing < 1:
        raise ConfigurationError("min_documents and smoothing must be at least 1")
    key_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name) for name in GROUP_KEY
    )
    texts = docs.select(*key_cols, sanitized_text().alias("text"))

    by_term = Window.partitionBy("lang", "term")
    counts = count_terms(texts).withColumns(
        {
            "spread": F.sum("documents").over(by_term),
            "lang_count": F.sum("count").over(by_term),
        }
    )
    vocab_counts = counts.filter(F.col("spread") >= min_documents)
    vocab_counts = materialize(
        vocab_counts.select(*GROUP_KEY, "term", "count", "lang_count")
    )

    lang_stats = vocab_counts.groupBy("lang").agg(
        F.count_distinct("term").alias("vocabulary"), F.sum("count").alias("lang_total")
    )
    all_groups = vocab_counts.select(*GROUP_KEY, "count").union(
        texts.select(*GROUP_KEY, F.lit(0))
    )
    totals = all_groups.groupBy(GROUP_KEY).agg(F.sum("count").alias("total"))
    totals = materialize(totals.join(lang_stats, "lang", "left").fillna(0))

    def smoothed_share(count: str, total: str) -> Column:
        # Cast to decimal because the product overflows a long on a large corpus.
        scaled = f"CAST({count} + {smoothing} AS DECIMAL(20)) * {SCALE}"
        return F.expr(
            f"1 + {scaled} div greatest({total} + {smoothing} * vocabulary, 1)"
        )

    return SourceProfiles(
        totals.select(
            *GROUP_KEY, "vocabulary", smoothed_share("0", "total").alias("base_share")
        ),
        weighted_join(vocab_counts, totals, GROUP_KEY, "total").select(
            *GROUP_KEY,
            "term",
            smoothed_share("count", "total").alias("share"),
            smoothed_share("lang_count", "lang_total").alias("lang_share"),
        ),
    )


def _group_by_tile(rows: DataFrame, *columns: str) -> GroupedData:
    """Replicate each row to every block pair containing its source's block, and group by tile."""
    replicated = rows.withColumns(
        {
            "block": F.pmod(F.xxhash64("source"), "blocks"),
            "partner": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    return replicated.select(
        # Re-alias to avoid ambiguous columns, since both sides of the cogroup share lineage.
        *(F.col(name).alias(name) for name in (*GROUP_KEY, "slice", "block", *columns)),
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    ).groupBy(TILE_KEY)


def _compute_tile_distances(cells: pa.Table, members: pa.Table) -> pa.Table:
    """Compute one slice's partial distances between the sources of two blocks, in both directions.

    Slice 0 adds the difference between two base shares once per vocabulary term. Every slice then
    replaces it with the actual difference for the terms in that slice.
    """
    sources = members["source"].combine_chunks()
    base_shares = members["base_share"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(base_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(cells["source"], sources).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = cells["share"].to_numpy()

    (tile,) = members.slice(0, 1).to_pylist()
    base_multiplier = tile["vocabulary"] * (tile["slice"] == 0) - shares.shape[1]
    sums = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    sums += base_multiplier * np.abs(base_shares[:, None] - base_shares)

    is_diagonal_tile = tile["low_block"] == tile["high_block"]
    sides = np.arange(len(sources)) if is_diagonal_tile else members["block"].to_numpy()
    left, right = np.nonzero(sides[:, None] != sides)
    return pa.table(
        {
            "lang": members["lang"].take(left),
            "source": sources.take(left),
            "other": sources.take(right),
            "sum": sums[left, right],
        }
    )
