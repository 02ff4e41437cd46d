"""Jobs that build graph splits, vertices and edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.operators import edges, vertices
from hopweave.operators.components import connected_components
from hopweave.operators.graph import filter_links_by_endpoint, symmetric_edges, triplets
from hopweave.operators.profiles import describe_collection
from hopweave.sources.graph_store import GraphStore
from hopweave.storage import materialize, prepare_output_folder


def select_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "unflagged",
    condition: str = "test IS NULL OR val IS NULL",
) -> DataFrame:
    """Return the nodes of the standard splits and of a custom split defined by a SQL condition."""
    nodes = Dataset(spark, data_dir).table("graph_nodes")
    return vertices.select_splits(nodes, {**vertices.SPLIT_CONDITIONS, name: condition})


def assemble_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each split's nodes to their valid features and labels."""
    split_vertices = Dataset(spark, data_dir).split_graphs().vertices
    return vertices.labels_as_doubles(split_vertices).select(
        "split", "id", "features", "labels"
    )


def validate_vertex_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every id that training would silently drop or misuse, and why. Writes ``findings``."""
    data = Dataset(spark, data_dir)
    tables = map(data.table, ["graph_nodes", "node_features", "node_labels"])
    findings = vertices.find_input_problems(*tables, data.widths)
    return (prepare_output_folder(spark, output_dir) / "findings").write_table(findings)


def links_touching_split(
    spark: SparkSession, data_dir: str, *, split: str = "train"
) -> DataFrame:
    """Return the outgoing and incoming links of a split's vertices."""
    graph = Dataset(spark, data_dir).graph(split).outline()
    outgoing, incoming = (
        filter_links_by_endpoint(graph, endpoint).select(
            F.lit(endpoint).alias("side"), *edges.ENDPOINT_COLUMNS
        )
        for endpoint in edges.ENDPOINT_COLUMNS
    )
    return outgoing.unionByName(incoming)


def induced_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train, validation and test edges, each with both endpoints in its split."""
    return Dataset(spark, data_dir).split_graphs().outline().edges()


def shared_held_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edges shared by the validation and test graphs, which indicate data leakage."""
    held_out = materialize(
        Dataset(spark, data_dir).split_graphs("val", "test").outline().edges()
    )
    return edges.intersect_edges(
        held_out.filter("split = 'val'"), held_out.filter("split = 'test'")
    )


def merge_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links into one edge per ``(src, dst)`` pair, with its link count."""
    return edges.merge_parallel(Dataset(spark, data_dir).links())


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse every link so that features can propagate in the opposite direction."""
    return edges.reverse_links(Dataset(spark, data_dir).table("graph_links"))


def symmetrize_edges(
    spark: SparkSession, data_dir: str, *, split: str = "train"
) -> DataFrame:
    """Make a split's graph undirected, with exactly one edge each way between adjacent vertices."""
    return symmetric_edges(Dataset(spark, data_dir).graph(split).outline())


def reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edges that exist in both directions."""
    return edges.find_reciprocal_edges(Dataset(spark, data_dir).links())


def edge_triplets(
    spark: SparkSession, data_dir: str, *, split: str = "train"
) -> DataFrame:
    """Join each edge of a split's graph to its source and destination features."""
    return triplets(Dataset(spark, data_dir).graph(split).outline("features"))


def store_graph_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the collection so that each graph can be loaded separately, and return per-graph counts.

    The output folder contains both tables, partitioned by graph, and can be used as ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    store = GraphStore.of_collection(prepare_output_folder(spark, output_dir))
    store.write(
        data.table("collection_nodes"), data.table("collection_edges"), data.widths
    )
    return describe_collection(*store.read())


def split_into_graphs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each split's graph into connected components and save them as a collection.

    The output folder contains the collection's tables, partitioned by split, and can be passed as
    ``data_dir`` to the jobs that train on or score a collection.
    """
    graphs = Dataset(spark, data_dir).split_graphs().stored().settled()
    vertex_key = graphs.vertex_key
    components = materialize(connected_components(graphs))
    graph_ids = components.select(*vertex_key, "graph_id")
    GraphStore.of_pieces(prepare_output_folder(spark, output_dir)).write(
        vertices.labels_as_doubles(graphs.vertices.join(graph_ids, vertex_key)),
        graphs.attach(graphs.links, "src", graph_ids),
        graphs.widths,
    )
    return components.select(*vertex_key, "graph_id", "graph_size")
