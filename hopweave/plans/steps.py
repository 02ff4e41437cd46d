"""Jobs that run individual training steps and return their results for inspection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.errors import ModelError
from hopweave.functions.hashing import DEFAULT_SEED
from hopweave.model import Layout, Model
from hopweave.operators import gradients
from hopweave.operators.batching import (
    Batching,
    assign_batches,
    attach_batches,
    count_batches,
)
from hopweave.operators.neighbors import build_model_inputs
from hopweave.session import create_small_df
from hopweave.sources.models import has_model, save_model
from hopweave.storage import prepare_output_folder


def init_weights(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialize weights deterministically for both model layouts, inferring shapes from data."""
    data = Dataset(spark, data_dir)
    widths = gradients.infer_widths(
        data.table("node_features"), data.table("node_labels")
    )
    if widths is None:
        return create_small_df(spark, [], "layout string, i int, k int, w double")
    two_bias, one_bias = (
        gradients.initial_weights(spark, widths, layout, seed).select(
            F.lit(layout.value).alias("layout"), "*"
        )
        for layout in Layout
    )
    return two_bias.unionByName(one_bias)


def batch_gradients(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "current",
    batches: Batching = Batching(),
) -> DataFrame:
    """Compute a saved model's weight gradient for each training batch."""
    data = Dataset(spark, data_dir)
    classifier = data.model(model)
    graph = data.graph("train").stored()
    batch_assignments = assign_batches(graph.vertices.select("id"), batches)
    batched_inputs = attach_batches(
        build_model_inputs(classifier, graph), batch_assignments
    )
    return gradients.batch_gradients(
        batched_inputs, classifier.weights, graph.vertex_tasks()
    )


def mean_gradient(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "start",
    batches: Batching = Batching(),
) -> DataFrame:
    """Compute the mean of the batch gradients, which is used for an epoch's weight update."""
    data = Dataset(spark, data_dir)
    return _compute_mean_gradient(data, data.model(model), batches)


def update_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "current",
    new_name: str = "next",
    learning_rate: float = 0.001,
    batches: Batching = Batching(),
) -> DataFrame:
    """Apply one gradient descent step to a saved model.

    Writes the new version to ``models`` as ``new_name``, which must not already exist there.
    """
    data = Dataset(spark, data_dir)
    model_dir = prepare_output_folder(spark, output_dir) / "models" / new_name
    if has_model(model_dir):
        raise ModelError(f"there already is a model in {model_dir.path}")
    base_model = data.model(model)
    gradient = _compute_mean_gradient(data, base_model, batches)
    weights_df = gradients.weights_to_df(spark, base_model.weights)
    weights = gradients.df_to_weights(
        gradients.update_weights(weights_df, gradient, learning_rate),
        base_model.weights.shape,
    )
    settings = {"continues": model, "learning_rate": learning_rate}
    updated_model = replace(base_model, weights=weights, settings=settings)
    save_model(updated_model, model_dir, new_name)
    return gradients.weights_to_df(spark, weights)


def _compute_mean_gradient(data: Dataset, model: Model, batches: Batching) -> DataFrame:
    graph = data.graph("train").stored()
    batch_count = count_batches(graph.vertices, batches)
    return gradients.mean_gradient(
        build_model_inputs(model, graph), model.weights, batch_count
    )
