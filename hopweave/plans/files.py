"""Jobs that read, validate and convert delivery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.functions.vectors import feature_validation_error
from hopweave.operators.graph import Graph, with_degrees
from hopweave.operators.vertices import labels_as_doubles, split_graphs
from hopweave.sources.checked import Checked, write_quarantine
from hopweave.sources.delivered_graph import (
    convert_matrices,
    load_delivery,
    merge_delivery_shards,
    read_feature_folder,
)
from hopweave.sources.delivery import Delivery
from hopweave.sources.export import (
    read_exported_nodes,
    filter_for_export,
    write_delivery,
)
from hopweave.sources.feature_lookup import audit_lookup
from hopweave.sources.feature_text import parse_feature_lines, write_feature_lines
from hopweave.sources.graph_store import GraphStore
from hopweave.sources.hubs import write_hubs
from hopweave.sources.json_maps import parse_class_maps, parse_id_maps
from hopweave.sources.node_link import describe_documents, parse_links, parse_nodes
from hopweave.sources.tables import table_location, write_widths
from hopweave.storage import Location, prepare_output_folder


def read_graph_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, node count and link count of each node-link document."""
    return describe_documents(Dataset(spark, data_dir).delivery.documents())


def read_graph_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the nodes and their split flags from the node-link documents. Writes ``quarantine``."""
    documents = Dataset(spark, data_dir).delivery.documents()
    return _quarantine_rejected(parse_nodes(documents), output_dir)


def read_graph_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the directed links from the node-link documents. Writes ``quarantine``."""
    documents = Dataset(spark, data_dir).delivery.documents()
    return _quarantine_rejected(parse_links(documents), output_dir)


def read_class_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the valid label vectors from the class maps. Writes ``quarantine``."""
    data = Dataset(spark, data_dir)
    return _quarantine_rejected(
        parse_class_maps(data.delivery.class_maps(), data.widths.labels), output_dir
    )


def read_feature_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the valid vectors from the feature text at full precision. Writes ``quarantine``."""
    data = Dataset(spark, data_dir)
    parsed_lines = parse_feature_lines(
        data.delivery.feature_lines(), data.widths.features
    )
    return _quarantine_rejected(parsed_lines, output_dir)


def read_id_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each node's matrix row index from the id maps. Writes ``quarantine``."""
    return _quarantine_rejected(
        parse_id_maps(Dataset(spark, data_dir).delivery.id_maps()), output_dir
    )


def read_feature_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the binary feature matrix rows whose values are all finite. Writes ``quarantine``."""
    return _quarantine_rejected(
        Dataset(spark, data_dir).delivery.matrices(), output_dir
    )


def audit_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of each id map that match a valid matrix row, as a pre-conversion check."""
    data = Dataset(spark, data_dir)
    id_maps = data.delivery.id_maps()
    return audit_lookup(
        id_maps, parse_id_maps(id_maps), data.delivery.matrices(), data.widths.features
    )


def convert_feature_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the binary matrices and their id maps to the feature text used for training.

    Writes ``feature_text`` and ``quarantine``, and returns the features read back from the text.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    convert_matrices(
        data.delivery, data.widths, output / "feature_text", output / "quarantine"
    )
    return read_feature_folder(output / "feature_text", data.widths)


def write_feature_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table losslessly as text keyed by node id.

    Writes ``feature_text``, records rejected ids in ``quarantine``, and returns the features read
    back from the text.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    features = data.table("node_features")
    validation_error = feature_validation_error(F.col("features"), data.widths.features)
    checked = Checked.of(
        "node_features",
        features,
        features.columns,
        validation_error,
        F.col("id").cast("string"),
    )
    write_feature_lines(checked.accepted, output / "feature_text")
    write_quarantine(output / "quarantine", checked)
    return read_feature_folder(output / "feature_text", data.widths)


def prepare_split_graphs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the train, validation and test graphs from delivery files.

    Writes ``vertices`` and ``edges``, partitioned by split, and ``quarantine``. Returns the saved
    vertices with their degrees.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    full_graph = load_delivery(data.delivery, data.widths, output / "quarantine")
    graphs = split_graphs(full_graph).stored()
    store = GraphStore.of_splits(output)
    store.write(labels_as_doubles(graphs.vertices), graphs.edges(), data.widths)
    vertices = with_degrees(*store.read(), graphs.keys)
    return vertices.select(
        "split", "id", "features", "labels", "in_degree", "out_degree"
    )


def import_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import delivery files, including matrices, into a data folder for all large-graph jobs.

    Writes the node, link, feature and label tables, the hub list, the converted feature text and
    the quarantine tables. Returns each node with its split flags and whether it has features and
    labels.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    graph = _convert_and_merge(data, output)
    tables = {
        "graph_nodes": graph.vertices.select("id", "test", "val"),
        "graph_links": graph.links.withColumn("seen_at", F.lit(None).cast("timestamp")),
        "node_features": graph.vertices.select("id", "features").dropna(),
        "node_labels": labels_as_doubles(
            graph.vertices.select("id", "labels").dropna()
        ),
    }
    nodes, links, features, labels = (
        table_location(output, name).write_table(df) for name, df in tables.items()
    )
    write_widths(output, data.widths)
    write_hubs(output, Graph(nodes, links))
    for flag_col, vectors in ("has_features", features), ("has_labels", labels):
        flagged_ids = vectors.select("id", F.lit(True).alias(flag_col))
        nodes = nodes.join(flagged_ids, "id", "left").fillna(False, flag_col)
    return nodes


def export_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shard_nodes: int = 20_000,
    shard_links: int = 500_000,
) -> DataFrame:
    """Export the large graph losslessly as node-link, class-map, id-map and matrix files.

    Writes the ``delivery`` folder, and records invalid or orphaned vectors and links in
    ``left_out``. Returns each node with its vectors and degrees, read back from the exported
    files.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    nodes, features, labels = map(
        data.table, ["graph_nodes", "node_features", "node_labels"]
    )
    graph = filter_for_export(
        data.graph_of(nodes), features, labels, output / "left_out"
    )
    write_delivery(graph, output / "delivery", shard_nodes, shard_links)
    return read_exported_nodes(Delivery(output / "delivery"), data.widths)


def summarize_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records rejected while converting and loading a delivery, by source and reason.

    This is a dry run for deciding whether a delivery is suitable for training. The rejected
    records are written to ``conversion_quarantine`` and ``quarantine``. Conflicts are detected per
    id rather than per shard, so their ``shard_count`` is null.
    """
    data = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    _convert_and_merge(data, output)
    quarantines = (output / name for name in ("conversion_quarantine", "quarantine"))
    rejected = spark.read.parquet(*(quarantine.pattern for quarantine in quarantines))
    return rejected.groupBy("source", "reason").agg(
        F.count("*").alias("rejected_count"),
        F.nullifzero(F.count_distinct("shard_id")).alias("shard_count"),
    )


def _convert_and_merge(data: Dataset, output: Location) -> Graph:
    feature_text_dir = output / "feature_text"
    convert_matrices(
        data.delivery, data.widths, feature_text_dir, output / "conversion_quarantine"
    )
    return merge_delivery_shards(
        data.delivery, data.widths, output / "quarantine", feature_text_dir
    )


def _quarantine_rejected(checked: Checked, output_dir: str | None) -> DataFrame:
    checked = checked.stored()
    write_quarantine(
        prepare_output_folder(checked.rows.sparkSession, output_dir) / "quarantine",
        checked,
    )
    return checked.accepted
