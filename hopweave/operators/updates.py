"""Incremental updates of a feature table and its scores from a feed of new feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.graph import Graph
from hopweave.operators.skew import (
    broadcast_if_small,
    prefilter_by_keys,
    disable_broadcast,
)
from hopweave.storage import materialize

# Versions of an id are compared by these columns, in this order. The greatest is the latest.
VERSION_COLUMNS = ("updated_at", "update_id")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest vector for each id. A row without a version is older than any update.

    Partial aggregation reduces an id's updates to one row per task before the shuffle.
    """
    latest = rows.groupBy("id").agg(
        F.max(F.struct(*VERSION_COLUMNS, "features")).alias("newest")
    )
    return latest.select("id", "newest.*")


def filter_newer_updates(updates: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Keep the updates that are newer than every stored version of their id. Expects one per id."""
    stored = stored_versions.select(
        F.col("id").alias("_id"), F.struct(*VERSION_COLUMNS).alias("_version")
    )
    is_stale = (F.col("id") == F.col("_id")) & (
        F.struct(*VERSION_COLUMNS) <= F.col("_version")
    )
    return updates.join(stored, is_stale, "left_anti")


def find_changed_vectors(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``id`` and ``features`` of each latest update that adds or changes a stored vector."""
    latest_updates = materialize(latest_versions(updates).select("id", "features"))
    stored = prefilter_by_keys(features, latest_updates.select("id")).withColumnRenamed(
        "features", "stored"
    )
    joined = latest_updates.join(disable_broadcast(stored), "id", "left")
    return materialize(joined.filter("features IS DISTINCT FROM stored").drop("stored"))


def apply_changes(graph: Graph, changes: DataFrame) -> tuple[Graph, DataFrame]:
    """Upsert the output of ``find_changed_vectors``; return the new graph and affected vertices.

    A vertex's model input is affected if it or one of its in-neighbors is marked as ``changed``.
    """
    changed_ids = broadcast_if_small(changes.select("id"))
    unchanged = graph.vertices.join(changed_ids, "id", "left_anti").withColumn(
        "changed", F.lit(False)
    )
    vertices = unchanged.unionByName(changes.withColumn("changed", F.lit(True)))

    out_neighbor_ids = graph.attach(
        graph.links, "src", changed_ids, "left_semi"
    ).selectExpr("dst AS id")
    affected_ids = materialize(
        changes.select("id").unionByName(out_neighbor_ids).distinct()
    )
    affected = vertices.join(broadcast_if_small(affected_ids), "id", "left_semi")
    return graph.with_vertices(vertices), materialize(affected)
