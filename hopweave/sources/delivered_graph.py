"""Convert a delivery of raw files into validated feature text and a single merged graph."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.model import Widths
from hopweave.operators.graph import Graph
from hopweave.operators.vertices import SPLIT_FLAGS, labels_as_bytes
from hopweave.sources.checked import Checked, materialize_inputs, write_quarantine
from hopweave.sources.delivery import Delivery, read_raw_feature_lines
from hopweave.sources.feature_lookup import look_up_features
from hopweave.sources.feature_text import parse_feature_lines, write_feature_lines
from hopweave.sources.json_maps import parse_class_maps, parse_id_maps
from hopweave.sources.node_link import parse_documents
from hopweave.storage import Location


def load_delivery(
    delivery: Delivery,
    widths: Widths,
    quarantine: Location,
    converted_dir: Location | None = None,
) -> Graph:
    """Run ``merge_delivery_shards`` and keep only vertices that have both features and labels."""
    graph = merge_delivery_shards(delivery, widths, quarantine, converted_dir)
    return replace(graph, vertices=graph.vertices.dropna(subset=["features", "labels"]))


def merge_delivery_shards(
    delivery: Delivery,
    widths: Widths,
    quarantine: Location,
    converted_dir: Location | None = None,
) -> Graph:
    """Parse the shards into one graph of all nodes, with their split flags and available vectors.

    Invalid or conflicting records are written to ``quarantine``. ``converted_dir`` is an optional
    folder of additional feature text, as written by ``convert_matrices``.
    """
    documents = delivery.documents()
    lines = delivery.feature_lines()
    if converted_dir is not None:
        lines = lines.unionByName(read_raw_feature_lines(converted_dir))
    elements, features, labels = materialize_inputs(
        parse_documents(documents),
        parse_feature_lines(lines, widths.features),
        parse_class_maps(delivery.class_maps(), widths.labels),
    )
    nodes, links = (
        elements.accepted.filter(F.isnotnull(column)) for column in ("id", "src")
    )
    merged = merge_node_entries(nodes, features.accepted, labels.accepted).stored()
    write_quarantine(quarantine, elements, features, labels, merged)
    vertices = merged.accepted.filter("listed").drop("listed")
    return Graph(vertices, links.select("src", "dst"), widths, stored_vertices=True)


def merge_node_entries(
    nodes: DataFrame, features: DataFrame, labels: DataFrame
) -> Checked:
    """Merge split flags and vectors by ``id`` in one shuffle; ``listed`` marks ids in ``nodes``.

    Identical entries are deduplicated, and an id with conflicting values for a field is rejected.
    Conflicts are detected by comparing min and max, which allows partial aggregation however often
    an id is duplicated. Vectors are compared by hash (which treats -0.0 as 0.0), so that only one
    copy of each is shuffled.
    """
    fields = ["flags", "features", "labels"]
    entries = (
        nodes.select("id", F.struct(*SPLIT_FLAGS).alias("flags"))
        .unionByName(features.select("id", "features"), allowMissingColumns=True)
        .unionByName(
            labels_as_bytes(labels.select("id", "labels")), allowMissingColumns=True
        )
    )
    digests = [
        F.col("flags"),
        *(F.when(F.isnotnull(field), F.xxhash64(field)) for field in fields[1:]),
    ]
    conflicts = (
        F.when(F.min(digest) != F.max(digest), f"{field}_conflict")
        for field, digest in zip(fields, digests, strict=True)
    )
    aggregated_df = entries.groupBy("id").agg(
        *(F.min(field).alias(field) for field in fields),
        F.coalesce(*conflicts).alias("conflict"),
    )
    merged_df = aggregated_df.select(
        "*", "flags.*", F.isnotnull("flags").alias("listed")
    )
    columns = ["id", "listed", *SPLIT_FLAGS, "features", "labels"]
    return Checked.of(
        "pooled_ids", merged_df, columns, F.col("conflict"), F.col("id").cast("string")
    )


def convert_matrices(
    delivery: Delivery, widths: Widths, text_dir: Location, quarantine: Location
) -> None:
    """Write a feature line to ``text_dir`` for each id-map entry that matches a valid matrix row."""
    id_maps, matrices = materialize_inputs(
        parse_id_maps(delivery.id_maps()), delivery.matrices()
    )
    features = look_up_features(id_maps, matrices, widths.features).stored()
    write_quarantine(quarantine, id_maps, matrices, features)
    write_feature_lines(features.accepted, text_dir)


def read_feature_folder(text_dir: Location, widths: Widths) -> DataFrame:
    """Read ``id`` and ``features`` from the valid lines in a folder of feature text."""
    lines = parse_feature_lines(read_raw_feature_lines(text_dir), widths.features)
    return lines.accepted.drop("shard_id")
