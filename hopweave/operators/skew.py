"""Skew-tolerant joins and rankings, for data in which one key holds a large share of the rows.

Aggregations need no skew handling, because they partially aggregate before the shuffle. A join or a
window would send all rows of a hub vertex to a single task; these operators split only such keys.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.session import get_shuffle_partitions
from hopweave.storage import materialize

# Fraction of rows sampled to detect hot keys. Key counts below the minimum may be sampling noise.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Minimum sample size when the table's row count is known.
SAMPLE_ROWS = 100_000

# Approximate number of salts a hot key gets for each partition that its rows would fill.
SALTS_PER_PARTITION = 16

# Maximum rows of one group that a single task ranks, and maximum keys in a broadcast.
MAX_WINDOW_ROWS = 100_000
MAX_BROADCAST_KEYS = 250_000

# Target rows per task for narrow rows, such as id pairs.
ROWS_PER_TASK = 250_000

# Maximum narrow rows per task when each one gains a vector or becomes a hash table entry.
WIDENED_TASK_ROWS = 400_000

# Maximum rows per task when sorting rows with vectors for a join or an aggregation.
VECTOR_TASK_ROWS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of the key columns, grouped by their number of salts."""

    columns: tuple[str, ...]
    hashes_by_slices: Mapping[int, Sequence[int]]

    def slices(self) -> Column:
        """Return the number of salts for each row's key, which is 1 unless the key is hot."""
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.columns)})"
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self.hashes_by_slices.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END") if cases else F.lit(1)


def find_hot_keys(
    rows: DataFrame,
    *keys: Sequence[str],
    size: int | None = None,
    tasks: int | None = None,
) -> list[HotKeys]:
    """Find the hot values of each of the given keys, in one pass over a sample of the rows.

    A value is hot if it would fill half a shuffle partition, so there are at most twice as many as
    there are partitions. The sample affects only partitioning, never the result of a join.
    Given an approximate row count in ``size``, small tables are sampled at a higher rate or in full.
    If ``tasks`` exceeds the session's shuffle partitions, it is used as the partition count.
    """
    fraction = (
        min(1.0, max(SAMPLE_FRACTION, SAMPLE_ROWS / size)) if size else SAMPLE_FRACTION
    )
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), tasks or 1)
    hashes = rows.select(F.array(*(F.xxhash64(*key) for key in keys)).alias("hashes"))
    top_counts = (
        hashes.sample(fraction=fraction, seed=1)
        .select(F.posexplode("hashes").alias("key", "hash"))
        .rollup("key", "hash")
        .count()
        .filter(F.isnotnull("key") & (F.col("count") >= MIN_SAMPLED_ROWS))
        .orderBy(F.desc("count"))
        .take(len(keys) * (2 * num_partitions + 1))
    )

    hot_hashes = [defaultdict(list) for _ in keys]
    # The rollup's subtotal rows (null hash) count the whole sample, so they sort first.
    sample_size = top_counts[0]["count"] if top_counts else 0
    for key_index, key_hash, count in top_counts:
        filled_partitions = num_partitions * count / sample_size
        if key_hash is not None and filled_partitions > 0.5:
            num_salts = SALTS_PER_PARTITION * 2 ** math.ceil(
                math.log2(filled_partitions)
            )
            hot_hashes[key_index][num_salts].append(key_hash)
    return [
        HotKeys(tuple(key), dict(hot))
        for key, hot in zip(keys, hot_hashes, strict=True)
    ]


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    distinct: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` table that has only a few rows per key.

    Rows with a hot key are salted, and the matching lookup rows are replicated for each salt.
    ``how`` must be an inner join or any kind of left join. Pass ``hot`` when the hot keys are known,
    or are cheaper to find in a table upstream of ``rows``. With ``distinct``, rows are deduplicated
    after the join's own shuffle, so no single row may be heavily duplicated. With ``tasks``, the
    join runs in at least that many tasks, regardless of Spark's estimate of the input size.
    """

    def join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
        if tasks:
            rows = rows.repartition(tasks, *keys)
            lookup = lookup.repartition(tasks, *keys)
        elif distinct:
            rows = rows.repartition(*keys)
        return (rows.distinct() if distinct else rows).join(lookup, keys, how)

    if hot is None:
        (hot,) = find_hot_keys(rows, on)
    if not hot.hashes_by_slices:
        return join(rows, lookup, list(on))

    num_salts = hot.slices()
    # Hashing the partition id spreads identical rows, and keeps the salt stable across task retries.
    extra_hash_cols = [] if distinct else [F.spark_partition_id()]
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns, *extra_hash_cols), num_salts)
    )
    key_casts = {
        name: F.col(name).try_cast(rows.schema[name].dataType) for name in hot.columns
    }
    replicated_lookup = lookup.withColumns(key_casts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated_lookup, [*on, "_salt"]).drop("_salt")


def estimate_expansion_tasks(rows: DataFrame, size: int | None = None) -> int | None:
    """Estimate the number of tasks needed to widen narrow rows, or return None if one is enough.

    Spark sizes tasks by compressed input bytes, not by output size, so it would give one task
    millions of id pairs that expand to gigabytes. Passing the row count as ``size`` avoids a count.
    """
    tasks = math.ceil((rows.count() if size is None else size) / WIDENED_TASK_ROWS)
    return (
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def estimate_vector_shuffle_tasks(rows: DataFrame) -> int | None:
    """Estimate the tasks needed to sort one vector per row; None if a default shuffle is enough.

    Spark adds no shuffle partitions when all of them are too large. It also coalesces those that are
    small when compressed, down to one per core, so a default shuffle guarantees no more than that.
    """
    tasks = math.ceil(rows.count() / VECTOR_TASK_ROWS)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(tasks, num_partitions) if tasks > min(num_partitions, cores) else None


def spread(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, if given, replacing the next shuffle."""
    return rows.repartition(tasks, *keys) if tasks else rows


def vector_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tasks: int | None,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join tables with vector columns and no hot keys, in ``tasks`` tasks if given."""
    return spread(left, on, tasks).join(
        disable_broadcast(spread(right, on, tasks)), list(on), how
    )


def weighted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], weight: str
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` with one narrow row and a ``weight`` per key.

    The keys with the highest ``weight`` are broadcast, up to the broadcast limit, so their rows
    avoid a shuffle. Only rows with the remaining keys are shuffled, and none of those can be hot.
    """
    on = list(on)
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on)
    hot_lookup = F.broadcast(
        materialize(lookup.orderBy(F.desc(weight), *on).limit(MAX_BROADCAST_KEYS))
    )
    cold_joined = rows.join(hot_lookup, on, "left_anti").join(
        disable_broadcast(lookup), on
    )
    return rows.join(hot_lookup, on).unionByName(cold_joined)


def ensure_min_parallelism(files: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the scan has fewer partitions than there are cores."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores) if files.rdd.getNumPartitions() < cores else files


def compact_partitions(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce narrow rows to the partitions that ``max_rows`` needs, or to one per core if more.

    Without adaptive partition coalescing, an iterative algorithm would otherwise run a task for
    every shuffle partition in every iteration, however few rows remain.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, math.ceil(max_rows / ROWS_PER_TASK)))


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that has vector columns or one row per vertex.

    Vectors and ids compress so well that Spark, estimating from file size, would broadcast a table
    that is fifty times larger in memory. The hint applies to both sides of the join.
    """
    return rows.hint("merge")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if its row count is within the limit."""
    return F.broadcast(keys) if _is_broadcastable(keys) else keys


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of a large table that cannot match in a later join with ``keys``.

    The filter applies only if the keys are small enough to broadcast, so that a small batch costs a
    table scan but no shuffle. Otherwise the table is returned unchanged for the join to filter.
    """
    if not _is_broadcastable(keys):
        return table
    return table.join(F.broadcast(keys), keys.columns, "left_semi").select(
        table.columns
    )


def _is_broadcastable(keys: DataFrame) -> bool:
    return keys.count() <= MAX_BROADCAST_KEYS


def with_position(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    crowded: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, ordered by a unique column.

    Set ``crowded`` if a group may be too large for one task. Groups are then range-partitioned, and
    each range is ranked separately and offset by the row count of the preceding ranges. If given,
    ``tasks`` sets the number of partitions for the sort.
    """
    if not crowded:
        window = Window.partitionBy(*groups).orderBy(order)
        position = F.row_number().over(window).cast("bigint") - 1
        return spread(rows, groups, tasks).withColumn("position", position)

    subgroups = [*groups, "_range"]
    keys = [*groups, order]
    partitioned = (
        rows.repartitionByRange(tasks, *keys)
        if tasks
        else rows.repartitionByRange(*keys)
    )
    with_range = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    running_count = F.sum("count").over(Window.partitionBy(*groups).orderBy("_range"))
    offsets = (
        with_range.groupBy(subgroups)
        .count()
        .withColumn("_before", running_count - F.col("count"))
    )
    ranked = with_position(
        with_range, subgroups, order, crowded=False, tasks=tasks
    ).join(offsets, subgroups)
    return ranked.select(
        *rows.columns, (F.col("_before") + F.col("position")).alias("position")
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their rank in ``place``.

    The last ``order`` column must be unique within a group. Spark applies a small limit in every
    task before the shuffle. For a larger limit, groups are salted in rounds with progressively fewer
    salts, and each round keeps only the top rows per salt.
    """

    def rank_and_limit(rows: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*groups, *extra_keys).orderBy(*order)
        )
        return rows.withColumn("place", rank).filter(F.col("place") <= count)

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_salts = get_shuffle_partitions(rows.sparkSession)
        while num_salts > 1:
            rows = rank_and_limit(rows, F.pmod(F.xxhash64(order[-1]), F.lit(num_salts)))
            num_salts //= SALTS_PER_PARTITION
    return rank_and_limit(rows)


def has_oversized_group(rows: DataFrame, groups: Sequence[str]) -> bool:
    """Return whether any group has too many rows to rank in a single task."""
    return (
        not rows.groupBy(*groups)
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
        .isEmpty()
    )
