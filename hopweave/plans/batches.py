"""Jobs that split the training vertices into batches."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.dataset import Dataset
from hopweave.operators import batching
from hopweave.operators.batching import Batching
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import layer_inputs
from hopweave.operators.vertices import labels_as_doubles
from hopweave.storage import prepare_output_folder


def assign_buckets(
    spark: SparkSession, data_dir: str, *, bucket_count: int = 200
) -> DataFrame:
    """Assign each node id to one of ``bucket_count`` buckets, using the same hash as batching."""
    ids = Dataset(spark, data_dir).table("graph_nodes").select("id")
    return batching.assign_buckets(ids, bucket_count)


def assign_batches(
    spark: SparkSession, data_dir: str, *, batches: Batching = Batching()
) -> DataFrame:
    """Deterministically assign each training vertex to a bucket and a batch."""
    ids = Dataset(spark, data_dir).graph("train").vertices.select("id")
    return batching.assign_batches(ids, batches)


def attach_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: Batching = Batching(),
) -> DataFrame:
    """Join each training vertex's input and labels to its batch id. Writes ``training_set``."""
    training_set = labels_as_doubles(
        _batched_inputs(Dataset(spark, data_dir).graph("train"), batches)
    )
    return (prepare_output_folder(spark, output_dir) / "training_set").write_table(
        training_set
    )


def stack_batches(
    spark: SparkSession, data_dir: str, *, batches: Batching = Batching()
) -> DataFrame:
    """Stack each training batch's inputs and labels into matrices with aligned rows."""
    graph = Dataset(spark, data_dir).graph("train")
    return batching.stack_batches(_batched_inputs(graph, batches), graph.vertex_tasks())


def _batched_inputs(graph: Graph, batches: Batching) -> DataFrame:
    graph = graph.stored()
    assignment = batching.assign_batches(graph.vertices.select("id"), batches)
    batched = batching.attach_batches(layer_inputs(graph), assignment)
    return batched.select("id", "batch_id", "h", "labels")
