"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Finds the per-document sampling rates that meet each source's target word count while minimising
relative entropy to taking every document once. The rates have the form
``min(max_copies, exp(tilt * size))``, with one Lagrange multiplier ``tilt`` per source. Long
documents are therefore dropped first when downsampling and repeated first when upsampling.

Documents with the same source and size share a rate, so solving and rounding run on a size
histogram, which stays small even when one source dominates the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError, ConvergenceError
from hopweave.llm.corpus import deduplicate_by_id
from hopweave.operators.skew import (
    broadcast_if_small,
    compact_partitions,
    weighted_join,
    with_position,
)
from hopweave.storage import ScratchFolder, materialize

WORD = r"[^\x20\x09-\x0D]+"

# Newton's method stops once every source is within this relative tolerance of its target.
TOLERANCE = 1e-7
MAX_ITERATIONS = 100

CELL_KEY = ["source_key", "size"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines the number of copies of each document.

    Attributes:
        sized: The ``doc_id``, ``source``, ``size`` and sampling hash ``lot`` of each document.
        cells: The sampling ``rate`` per source and size, and ``last_lot``, the highest hash for
            which the rate is rounded up.
        seed: Seed for the sampling hash.
    """

    sized: DataFrame
    cells: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return one row per document with its ``doc_id``, ``source`` and ``size`` in words.

        Also includes the source's ``source_size`` and ``target``, and the document's ``rate``,
        ``copies`` (the rate rounded up or down) and ``taken`` (the number of words sampled).
        """
        return self._with_copies(self.sized).select(
            *("doc_id", "source", "size", "source_size", "target", "rate", "copies"),
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each document, with its columns unchanged.

        The copy count depends only on a row's source, size and id. Joining on the histogram cells
        therefore avoids a join against a list of ids, which would grow with the corpus.
        """
        rows = deduplicate_by_id(docs).select(
            F.struct("*").alias("row"), *_sampling_columns(self.seed)
        )
        repeats = F.explode(F.array_repeat(F.lit(0), "copies"))
        return self._with_copies(rows).select("row", repeats).select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = F.floor("rate") + F.when(
            F.col("lot") <= F.col("last_lot"), 1
        ).otherwise(0)
        with_rates = weighted_join(rows, self.cells, CELL_KEY, "words")
        return with_rates.withColumn("copies", copies.cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Build a sampling plan in which sources contribute words in proportion to ``weights``.

    ``weights`` has one ``weight`` per ``source``. Null is treated as a regular source, and sources
    without a finite, positive weight contribute nothing. The total output is ``total_share`` of the
    corpus word count. Each source is capped at ``max_copies`` times its own word count, and the
    excess is redistributed by weight.

    Documents without words get zero copies. Among documents with the same source and size, a hash
    of ``seed`` and id determines which are rounded up. Input rows are deduplicated by ``doc_id``;
    see ``deduplicate_by_id``. Raises ``ConvergenceError`` rather than use rates that miss a target.
    """
    if total_share < 0 or max_copies < 1:
        raise ConfigurationError(
            "the share must not be negative, and max_copies at least 1"
        )
    doc_sizes = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        doc_sizes.select("doc_id", "source", *_sampling_columns(seed))
    )
    doc_count = doc_sizes.count()
    histogram = materialize(
        compact_partitions(
            doc_sizes.groupBy(CELL_KEY).agg(F.count("*").alias("docs")), doc_count
        )
    )

    sources = _allocate_targets(histogram, weights, total_share, max_copies)
    sources = _solve_multipliers(histogram, sources, max_copies)
    with_multipliers = histogram.join(broadcast_if_small(sources), "source_key")
    cells = _round_rates(
        with_multipliers.withColumn("rate", F.round(_sampling_rate(max_copies), 9))
    )

    ranked = with_position(
        doc_sizes.select(*CELL_KEY, "lot"), CELL_KEY, "lot", crowded=True
    )
    ranked = ranked.selectExpr(
        *CELL_KEY, "position + 1 AS rounded_up", "lot AS last_lot"
    )
    cells = cells.join(ranked, [*CELL_KEY, "rounded_up"], "left").drop("rounded_up")
    return MixPlan(doc_sizes, materialize(compact_partitions(cells, doc_count)), seed)


def source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts by code point with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _sampling_columns(seed: int) -> list[Column]:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "bigint"
    )
    return [
        source_key(),
        word_count.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    ]


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate each source's ``target`` by water-filling until no more sources reach their cap."""
    totals = histogram.groupBy("source_key").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size"),
        F.sum(F.col("docs") * F.pow("size", 2)).alias("square_sum"),
        F.min(F.nullifzero("size")).alias("smallest"),
        F.max(F.nullifzero("size")).alias("largest"),
    )
    weight = F.col("weight").cast("double")
    weights = weights.filter((weight > 0) & (weight < math.inf))
    weights = weights.groupBy(source_key()).agg(F.max(weight).alias("weight"))
    sources = totals.join(weights, "source_key", "left").fillna(0.0, "weight")
    sources = materialize(compact_partitions(sources, histogram.count()))

    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        remaining_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_words, remaining_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_multipliers(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual for all sources in parallel; each constraint has only one multiplier."""
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bracket = log_ratio / F.col("smallest"), log_ratio / F.col("largest")
    weighted_mean_size = F.try_divide("square_sum", "source_size")
    is_capped = F.col("target") >= F.col("source_size") * max_copies
    state = sources.select(
        *("source_key", "source_size", "target"),
        F.when(is_capped, bracket[0])
        .otherwise(log_ratio / weighted_mean_size)
        .alias("tilt"),
        F.least(*bracket).alias("low"),
        F.greatest(*bracket).alias("high"),
    )
    cell_count = histogram.count()
    with ScratchFolder(histogram.sparkSession) as scratch:
        for iteration in range(MAX_ITERATIONS):
            observation = Observation()
            next_state = _newton_step(histogram, broadcast_if_small(state), max_copies)
            next_state = compact_partitions(next_state, cell_count)
            next_state = next_state.observe(
                observation, F.count_if(~F.col("solved")).alias("unsolved")
            )
            state = (
                (scratch / f"tilts-{iteration}").write_table(next_state).drop("solved")
            )
            if not (unsolved := observation.get.get("unsolved")):
                return materialize(state)
    raise ConvergenceError(
        f"{unsolved} sources miss their targets after {MAX_ITERATIONS} steps"
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Take one Newton step towards ``supply = target``, where the gradient of the dual is zero.

    The step uses ``log(supply)``, which is nearly linear in the multiplier. Falls back to bisection
    if the step would leave the bracket around the root.
    """
    rate = _sampling_rate(max_copies)
    expected_words = F.col("docs") * F.col("size") * rate
    totals = (
        histogram.join(state, "source_key")
        .groupBy(state.columns)
        .agg(
            F.sum(expected_words).alias("supply"),
            F.sum(F.when(rate < max_copies, expected_words * F.col("size"))).alias(
                "curvature"
            ),
        )
    )
    tilt = F.col("tilt")
    supply = F.col("supply")
    target = F.col("target")
    low = F.when(supply < target, tilt).otherwise(F.col("low"))
    high = F.when(supply > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.log(F.try_divide(target, supply)) * F.try_divide(
        supply, "curvature"
    )
    converged = F.abs(supply - target) <= TOLERANCE * target
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    return totals.withColumns(
        {
            "tilt": F.when(converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
            "solved": converged,
        }
    ).drop("supply", "curvature")


def _round_rates(cells: DataFrame) -> DataFrame:
    """Compute ``rounded_up``, the number of documents to round up for each source and size.

    Systematic rounding in size order preserves the rate of every size range and misses the target
    by less than the source's largest document. Three passes close that gap by flipping the rounding
    direction of some documents. The first uses the size that best fits the gap. The second uses the
    shortest documents and overshoots, since they may all be rounded the wrong way for the gap. The
    third corrects the overshoot, again shortest first.
    """
    source_window = Window.partitionBy("source_key")
    size_window = source_window.orderBy("size")
    doc_count, size, rate, rounded_up, gap = map(
        F.col, ("docs", "size", "rate", "rounded_up", "gap")
    )

    cells = cells.withColumn(
        "due", F.floor(F.sum(doc_count * (rate % 1)).over(size_window) + 0.5)
    )
    cells = cells.withColumn(
        "rounded_up", F.col("due") - F.lag("due", 1, 0).over(size_window)
    )

    sampled_words = F.sum((doc_count * F.floor(rate) + rounded_up) * size).over(
        source_window
    )
    max_flips = (
        F.when(rate % 1 == 0, 0)
        .when(gap > 0, doc_count - rounded_up)
        .otherwise(rounded_up)
    )

    def count_flips(
        words: Column, round_fn: Callable[[Column], Column] = F.round
    ) -> Column:
        return F.least(
            max_flips, F.greatest(round_fn(F.try_divide(words, size)), F.lit(0))
        )

    fit_key = F.struct(
        F.abs(F.abs(gap) - count_flips(F.abs(gap)) * size).alias("left"), size
    )
    best_fit_flips = F.when(
        fit_key == F.min(fit_key).over(source_window), count_flips(F.abs(gap))
    ).otherwise(0)
    remaining_gap = (
        F.abs(gap) - F.sum(max_flips * size).over(size_window) + max_flips * size
    )
    for flips in (
        best_fit_flips,
        count_flips(remaining_gap, F.ceil),
        count_flips(remaining_gap),
    ):
        cells = cells.withColumn("gap", F.round("target") - sampled_words)
        cells = cells.withColumn("rounded_up", rounded_up + F.signum(gap) * flips)
    words = (doc_count * size).alias("words")
    return cells.select(
        *CELL_KEY, words, "source_size", "target", "rate", rounded_up.cast("bigint")
    )
