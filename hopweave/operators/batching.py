"""Deterministic batching: batches depend on the set of ids, not on row order or cluster size.

Vertices are hashed into buckets by id. Each bucket is sorted by id and split into chunks of the
batch size, and chunk ``c`` gets the batch id ``c * bucket_count + bucket``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.hashing import hash_bucket
from hopweave.operators import skew
from hopweave.storage import materialize

VERTICES_PER_BUCKET = 1000
MAX_SPLITS = 256


@dataclass(frozen=True)
class Batching:
    """Batching configuration. If unset, the bucket count scales with the number of vertices."""

    batch_size: int = 512
    bucket_count: int | None = None

    def __post_init__(self):
        if self.batch_size < 1 or (
            self.bucket_count is not None and self.bucket_count < 1
        ):
            raise ConfigurationError(
                f"batch size and bucket count must be positive: {self}"
            )

    def buckets_for(self, vertex_count: int) -> int:
        return self.bucket_count or max(
            1, math.ceil(vertex_count / VERTICES_PER_BUCKET)
        )


def assign_buckets(df: DataFrame, bucket_count: int) -> DataFrame:
    """Add a ``bucket`` column by hashing each row's id."""
    return df.withColumn("bucket", hash_bucket(F.col("id"), bucket_count))


def assign_batches(vertices: DataFrame, batching: Batching = Batching()) -> DataFrame:
    """Add ``bucket`` and ``batch_id``, separately for each ``split`` if that column exists.

    The rows are materialized and sorted, so drop the vector columns before calling this.
    """
    group_cols = ["split", "bucket"] if "split" in vertices.columns else ["bucket"]
    bucketed, vertex_count = _with_buckets(materialize(vertices), batching)
    is_skewed = vertex_count > skew.MAX_WINDOW_ROWS and skew.has_oversized_group(
        bucketed, group_cols
    )
    num_tasks = skew.estimate_expansion_tasks(bucketed, vertex_count)
    ranked = skew.with_position(bucketed, group_cols, "id", is_skewed, num_tasks)
    batch_id = F.expr(f"position div {batching.batch_size} * _bucket_count + bucket")
    return ranked.select(*vertices.columns, "bucket", batch_id.alias("batch_id"))


def count_batches(vertices: DataFrame, batching: Batching = Batching()) -> int:
    """Count the batches from the bucket sizes, without ranking the vertices."""
    bucketed, _ = _with_buckets(materialize(vertices.select("id")), batching)
    bucket_sizes = bucketed.groupBy("bucket").count()
    return (
        bucket_sizes.agg(F.sum(F.ceil(F.col("count") / batching.batch_size))).first()[0]
        or 0
    )


def _with_buckets(vertices: DataFrame, batching: Batching) -> tuple[DataFrame, int]:
    """Return the vertices with ``bucket`` and ``_bucket_count`` added, and the vertex count."""
    if "split" in vertices.columns:
        split_sizes = dict(vertices.groupBy("split").count().take(MAX_SPLITS + 1))
        if len(split_sizes) > MAX_SPLITS:
            raise ConfigurationError(
                f"at most {MAX_SPLITS} splits can be batched together"
            )
        vertex_count = sum(split_sizes.values())
        bucket_count = F.lit(1)
        for split, size in split_sizes.items():
            bucket_count = F.when(
                F.col("split") == split, batching.buckets_for(size)
            ).otherwise(bucket_count)
    else:
        vertex_count = vertices.count()
        bucket_count = F.lit(batching.buckets_for(vertex_count))
    columns = {
        "bucket": hash_bucket(F.col("id"), bucket_count),
        "_bucket_count": bucket_count,
    }
    return vertices.withColumns(columns), vertex_count


def with_batch_size(assignment: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Add the ``batch_size`` of each vertex's batch.

    If ``num_tasks`` is set, repartition by batch into that many partitions, since ranking may have
    split a batch across partitions.
    """
    batch_key = ["bucket", "batch_id"]
    batch_size = F.count("*").over(Window.partitionBy(*batch_key))
    return skew.spread(assignment, batch_key, num_tasks).withColumn(
        "batch_size", batch_size
    )


def attach_batches(inputs: DataFrame, assignment: DataFrame) -> DataFrame:
    """Join the batch assignment to the input rows, moving the narrow side instead of the vectors."""
    return skew.disable_broadcast(inputs).join(assignment, "id")


def stack_batches(batched: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Return one row per batch, with ``ids``, ``inputs`` and ``labels`` arrays sorted by id.

    The collected lists are bounded by the batch size. If ``num_tasks`` is set, the batches are
    distributed over that many partitions.
    """
    members = F.sort_array(F.collect_list(F.struct("id", "h", "labels")))
    repartitioned = (
        batched.repartition(num_tasks, "batch_id")
        if num_tasks
        else batched.repartition("batch_id")
    )
    stacked = repartitioned.groupBy("batch_id").agg(members.alias("members"))
    return stacked.select(
        "batch_id",
        F.col("members.id").alias("ids"),
        F.col("members.h").alias("inputs"),
        F.col("members.labels").cast("array<array<double>>").alias("labels"),
    )
