"""Jobs that score vertices with a saved model. A model with an incompatible shape is rejected."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.dataset import Dataset
from hopweave.model import Layout
from hopweave.operators import scoring
from hopweave.operators.neighbors import build_model_inputs
from hopweave.operators.vertices import join_vector_tables
from hopweave.storage import materialize, prepare_output_folder


def linear_scores(
    spark: SparkSession, data_dir: str, *, model: str = "current", split: str = "train"
) -> DataFrame:
    """Compute per-label logits for each vertex."""
    data = Dataset(spark, data_dir)
    return scoring.score_graph(
        data.graph(split), data.model(model), scoring.linear_scores
    )


def score_nodes(
    spark: SparkSession, data_dir: str, *, model: str = "current"
) -> DataFrame:
    """Compute per-label probabilities for each vertex of every split's graph."""
    data = Dataset(spark, data_dir)
    return scoring.score_graph(data.split_graphs(), data.model(model))


def score_collection_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "collection_current",
    split: str = "test",
) -> DataFrame:
    """Compute per-label probabilities for each vertex of every graph in the collection.

    ``split`` applies only if the folder contains a separate collection for each split.
    """
    data = Dataset(spark, data_dir)
    return scoring.score_graph(
        data.collection(split), data.model(model, Layout.ONE_BIAS)
    )


def predict_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "current",
    split: str = "test",
) -> DataFrame:
    """Predict the label set of each vertex of a split. Writes ``predictions``."""
    data = Dataset(spark, data_dir)
    predictions = scoring.score_graph(
        data.graph(split), data.model(model), scoring.predictions
    )
    return (prepare_output_folder(spark, output_dir) / "predictions").write_table(
        predictions
    )


def score_unlabeled_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "current",
) -> DataFrame:
    """Predict labels for unlabeled nodes using the full graph. Writes ``predictions``."""
    data = Dataset(spark, data_dir)
    classifier = data.model(model)
    graph = data.graph_of(
        join_vector_tables(data.table("graph_nodes").select("id"), data.features())
    )
    unlabeled = materialize(
        graph.vertices.join(data.labels().select("id"), "id", "left_anti")
    )
    inputs = build_model_inputs(classifier, graph, unlabeled).select("id", "h")
    predictions = scoring.with_label_indexes(
        scoring.probabilities(inputs, classifier.weights)
    )
    return (prepare_output_folder(spark, output_dir) / "predictions").write_table(
        predictions
    )


def cell_loss(
    spark: SparkSession, data_dir: str, *, model: str = "diverged", split: str = "train"
) -> DataFrame:
    """Compute the cross-entropy per vertex and label. It stays finite if the sigmoid saturates."""
    data = Dataset(spark, data_dir)
    return scoring.score_graph(
        data.graph(split), data.model(model), scoring.cell_losses
    )


def cell_error(
    spark: SparkSession, data_dir: str, *, model: str = "diverged", split: str = "train"
) -> DataFrame:
    """Compute the error term per vertex and label. It is zero where the sigmoid saturates."""
    data = Dataset(spark, data_dir)
    return scoring.score_graph(
        data.graph(split), data.model(model), scoring.cell_errors
    )
