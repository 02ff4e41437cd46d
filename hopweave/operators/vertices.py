"""Build vertices from nodes: select splits, validate vectors, and join them to the nodes.

A node is an id with ``test`` and ``val`` flags. A vertex is a node that has valid vectors.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import feature_validation_error, label_validation_error
from hopweave.model import Widths
from hopweave.operators.graph import Graph
from hopweave.operators.skew import estimate_vector_shuffle_tasks, vector_join

SPLIT_FLAGS = ("test", "val")

# SQL predicates on a node for the standard splits. A null flag is neither true nor false.
SPLIT_CONDITIONS = {"train": "NOT test AND NOT val", "val": "val", "test": "test"}


def select_splits(
    nodes: DataFrame, splits: Mapping[str, str | Column] = SPLIT_CONDITIONS
) -> DataFrame:
    """Return one row per node and matching split, replacing the flags with a ``split`` column.

    A condition is a SQL string or Column over the node's columns. All are evaluated in one scan.
    """
    conditions = [
        F.expr(cond) if isinstance(cond, str) else cond for cond in splits.values()
    ]
    split_names = F.array(*map(F.when, conditions, splits))
    exploded = nodes.filter(reduce(or_, conditions)).select(
        F.explode(split_names).alias("split"), "*"
    )
    return exploded.filter("split IS NOT NULL").drop(*SPLIT_FLAGS)


def split_graph(graph: Graph, split: str) -> Graph:
    """Return the subgraph for one split of a graph whose vertices have split flags.

    ``split`` is ``train``, ``val``, ``test``, or a SQL condition on the nodes.
    """
    return replace(
        graph,
        vertices=graph.vertices.filter(SPLIT_CONDITIONS.get(split, split)).drop(
            *SPLIT_FLAGS
        ),
    )


def split_graphs(graph: Graph, *splits: str) -> Graph:
    """Return subgraphs keyed by ``split`` for the given splits, or for the three standard ones."""
    conditions = {
        split: SPLIT_CONDITIONS.get(split, split)
        for split in splits or SPLIT_CONDITIONS
    }
    return replace(
        graph, vertices=select_splits(graph.vertices, conditions), keys=("split",)
    )


def filter_valid_features(df: DataFrame, widths: Widths) -> DataFrame:
    """Keep rows whose ``features`` have the expected length and are all finite."""
    return df.filter(
        feature_validation_error(F.col("features"), widths.features).isNull()
    )


def filter_valid_labels(df: DataFrame, widths: Widths) -> DataFrame:
    """Keep rows whose ``labels`` have the expected length and are all 0 or 1, cast to bytes."""
    return labels_as_bytes(
        df.filter(label_validation_error(F.col("labels"), widths.labels).isNull())
    )


def labels_as_bytes(df: DataFrame) -> DataFrame:
    """Cast valid ``labels`` to bytes, an eighth of their size, to reduce shuffle volume."""
    return df.withColumn("labels", F.col("labels").try_cast("array<tinyint>"))


def labels_as_doubles(df: DataFrame) -> DataFrame:
    """Cast ``labels`` back to doubles, the type used in stored tables."""
    return df.withColumn("labels", F.col("labels").cast("array<double>"))


def join_vector_tables(nodes: DataFrame, *vector_tables: DataFrame) -> DataFrame:
    """Inner join the nodes to each of the vector tables on ``id``."""
    tasks = estimate_vector_shuffle_tasks(nodes)
    for table in vector_tables:
        nodes = vector_join(nodes, table, ["id"], tasks)
    return nodes


def find_input_problems(
    nodes: DataFrame, features: DataFrame, labels: DataFrame, widths: Widths
) -> DataFrame:
    """Return an ``id`` and ``problem`` row for each reason training would drop or misuse an id.

    Vectors are validated during the scan, so only ids and validation results are shuffled.
    """
    is_held_out = F.col("test") | F.col("val")
    split_problem = F.when(is_held_out.isNull(), "no_split").when(
        F.expr("test AND val"), "two_splits"
    )
    checks = {
        "node": (nodes, split_problem),
        "features": (
            features,
            feature_validation_error(F.col("features"), widths.features),
        ),
        "labels": (labels, label_validation_error(F.col("labels"), widths.labels)),
    }
    node_status, feature_status, label_status = (
        table.select("id", F.coalesce(error, F.lit("none")).alias(name))
        for name, (table, error) in checks.items()
    )
    status_by_id = (
        node_status.unionByName(feature_status, allowMissingColumns=True)
        .unionByName(label_status, allowMissingColumns=True)
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in checks))
        .fillna({"features": "features_missing", "labels": "labels_missing"})
    )
    problems = F.when(F.isnull("node"), F.lit(["not_a_node"])).otherwise(
        F.array(*checks)
    )
    return status_by_id.select("id", F.explode(problems).alias("problem")).filter(
        "problem != 'none'"
    )
