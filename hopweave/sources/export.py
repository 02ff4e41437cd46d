"""Export a graph as a delivery of individual files, and read such an export back as is.

Spark serializes every node, link and label list to JSON. Each task only concatenates those strings
and streams the links to the file, so it never holds more than one shard's nodes in memory.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import feature_validation_error, label_validation_error
from hopweave.model import Widths
from hopweave.operators.edges import ENDPOINT_COLUMNS
from hopweave.operators.graph import Graph, join_endpoint_attributes, with_degrees
from hopweave.operators.skew import disable_broadcast
from hopweave.operators.vertices import SPLIT_FLAGS
from hopweave.sources.checked import Checked, materialize_inputs, write_quarantine
from hopweave.sources.delivery import Delivery
from hopweave.sources.direct import DirectFolder
from hopweave.sources.feature_lookup import look_up_features
from hopweave.sources.json_maps import parse_class_maps, parse_id_maps
from hopweave.sources.node_link import parse_documents
from hopweave.sources.tables import write_widths
from hopweave.storage import Location


def filter_for_export(
    graph: Graph, features: DataFrame, labels: DataFrame, quarantine: Location
) -> Graph:
    """Return a graph of all nodes, their valid vectors, and the deduplicated links between them.

    Rejected vectors and links are written to ``quarantine`` with a rejection reason.
    """
    node_ids = graph.vertices.select("id", F.lit(True).alias("listed"))
    validations = {
        "features": (
            features,
            feature_validation_error(F.col("features"), graph.widths.features),
        ),
        "labels": (
            labels,
            label_validation_error(F.col("labels"), graph.widths.labels),
        ),
    }
    checked_vectors = []
    for column, (vector_df, error) in validations.items():
        reason = F.when(F.isnull("listed"), "not_a_node").otherwise(error)
        joined_df = vector_df.join(node_ids, "id", "left")
        entry = F.col("id").cast("string")
        checked_vectors.append(
            Checked.of(f"node_{column}", joined_df, ["id", column], reason, entry)
        )

    endpoints_df = join_endpoint_attributes(
        graph.with_vertices(node_ids), graph.links.distinct(), ["listed"], "left"
    )
    reason = F.when(F.isnull("src_listed") | F.isnull("dst_listed"), "end_not_a_node")
    links = Checked.of(
        "graph_links",
        endpoints_df,
        list(ENDPOINT_COLUMNS),
        reason,
        F.to_json(F.array(*ENDPOINT_COLUMNS)),
    )

    *vectors, links = materialize_inputs(*checked_vectors, links)
    write_quarantine(quarantine, *vectors, links)
    return Graph(_join_vectors(graph.vertices, *vectors), links.accepted, graph.widths)


def write_delivery(
    graph: Graph, folder: Location, nodes_per_shard: int, links_per_shard: int
) -> None:
    """Write the four files of each shard and a shard manifest table, overwriting earlier output.

    Nodes are hash-partitioned by id, and links by source id. The shard count is chosen so that each
    shard has at most roughly ``nodes_per_shard`` nodes and ``links_per_shard`` links.
    """
    spark, width = folder.spark, graph.widths.features
    min_shards = max(
        graph.vertices.count() / nodes_per_shard, graph.links.count() / links_per_shard
    )
    shard_count = max(math.ceil(min_shards), spark.sparkContext.defaultParallelism)
    nodes = graph.vertices.select(
        F.pmod(F.xxhash64("id"), F.lit(shard_count)).alias("shard_id"),
        "id",
        F.to_json(F.struct("id", *SPLIT_FLAGS), {"ignoreNullFields": "false"}).alias(
            "node"
        ),
        F.to_json(F.col("labels").cast("array<int>")).alias("labels"),
        "features",
    )
    links = graph.links.select(
        F.pmod(F.xxhash64("src"), F.lit(shard_count)).alias("shard_id"),
        F.to_json(F.expr("struct(src AS source, dst AS target)")).alias("link"),
    )
    export_df = spark.range(shard_count).toDF("shard_id")
    for df in nodes, links:
        export_df = export_df.unionByName(df, allowMissingColumns=True)

    files = DirectFolder.of(folder.make_folder())

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _write_shard(files, key[0].as_py(), batches, width)

    manifest_df = export_df.groupBy("shard_id").applyInArrow(
        write_group, "shard_id bigint, node_count bigint"
    )
    folder.write_table(manifest_df)
    write_widths(folder, graph.widths)


def read_exported_nodes(delivery: Delivery, widths: Widths) -> DataFrame:
    """Read each exported node with its split flags, available vectors and degrees."""
    elements, labels, id_maps, matrices = materialize_inputs(
        parse_documents(delivery.documents()),
        parse_class_maps(delivery.class_maps(), widths.labels),
        parse_id_maps(delivery.id_maps()),
        delivery.matrices(),
    )
    nodes = elements.accepted.filter("id IS NOT NULL").select("id", *SPLIT_FLAGS)
    nodes = _join_vectors(
        nodes, look_up_features(id_maps, matrices, widths.features), labels
    )
    return with_degrees(nodes, elements.accepted.filter("src IS NOT NULL"))


def _join_vectors(nodes: DataFrame, *vectors: Checked) -> DataFrame:
    for checked in vectors:
        nodes = nodes.join(
            disable_broadcast(checked.accepted.drop("shard_id")), "id", "left"
        )
    return nodes


def _write_shard(
    files: DirectFolder, shard_id: int, batches: Iterator[pa.RecordBatch], width: int
) -> pa.RecordBatch:
    nodes, separator = [], ""
    with files.create(f"{shard_id}-G.json") as document:
        document.write(b'{"directed":true,"links":[')
        for batch in batches:
            nodes.append(batch.filter(batch["id"].is_valid()))
            if links := batch["link"].drop_null().to_pylist():
                document.write((separator + ",".join(links)).encode())
                separator = ","
        nodes = pa.Table.from_batches(nodes).sort_by("id")
        document.write(f'],"nodes":[{",".join(nodes["node"].to_pylist())}]}}'.encode())

    label_table, feature_table = (
        nodes.select(["id", column]).drop_null() for column in ("labels", "features")
    )
    entries = (
        f'"{node_id}":{labels}'
        for node_id, labels in zip(*label_table.to_pydict().values())
    )
    with files.create(f"{shard_id}-class_map.json") as file:
        file.write(f"{{{','.join(entries)}}}".encode())
    with files.create(f"{shard_id}-id_map.json") as file:
        id_map = {
            node_id: row_idx
            for row_idx, node_id in enumerate(feature_table["id"].to_pylist())
        }
        file.write(json.dumps(id_map).encode())
    with files.create(f"{shard_id}-feats.npy") as file:
        np.save(
            file,
            feature_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, width),
        )
    return pa.record_batch({"shard_id": [shard_id], "node_count": [nodes.num_rows]})
