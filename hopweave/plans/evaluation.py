"""Jobs that evaluate stored models."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.learning.blocks import Blocks, evaluate, pack_blocks
from hopweave.model import Layout, Model
from hopweave.operators import metrics
from hopweave.operators.batching import Batching, assign_batches
from hopweave.operators.graph import Graph
from hopweave.operators.importance import compute_feature_ablation_losses
from hopweave.operators.neighbors import build_model_inputs, layer_inputs
from hopweave.operators.ranking import compute_ranking_metrics
from hopweave.operators.scoring import vertex_metrics
from hopweave.operators.thresholds import tune_thresholds
from hopweave.session import create_small_df
from hopweave.sources.models import iter_model_weights
from hopweave.storage import materialize, prepare_output_folder

MODELS_PER_PASS = 32


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "current",
    batches: Batching = Batching()
) -> DataFrame:
    """Report a model's loss and accuracy on each training batch."""
    dataset = Dataset(spark, data_dir)
    scored = _compute_vertex_metrics(dataset.graph("train"), dataset.model(model))
    return metrics.compute_group_metrics(assign_batches(scored, batches), ["batch_id"])


def evaluate_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "current",
    batches: Batching = Batching()
) -> DataFrame:
    """Evaluate a model on each split, both as a mean of batch means and pooled over vertices."""
    dataset = Dataset(spark, data_dir)
    scored = _compute_vertex_metrics(dataset.split_graphs(), dataset.model(model))
    per_batch = metrics.compute_group_metrics(
        assign_batches(scored, batches), ["split", "batch_id"]
    )
    per_split = metrics.average_group_metrics(per_batch, ["split"])
    return per_split.withColumnRenamed("group_count", "batch_count")


def graph_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "collection_current",
    split: str = "test"
) -> DataFrame:
    """Evaluate a model on each graph of the collection, and average the metrics across graphs.

    ``split`` applies only if the data directory has a separate collection for each split.
    """
    dataset = Dataset(spark, data_dir)
    classifier = dataset.model(model, Layout.ONE_BIAS)
    scored = _compute_vertex_metrics(
        dataset.collection(split), classifier, guarded=False
    )
    return metrics.with_overall_means(
        metrics.compute_group_metrics(scored, ["graph_id"])
    )


def compare_stored_models(
    spark: SparkSession, data_dir: str, *, split: str = "val"
) -> DataFrame:
    """Rank all stored models with the two-bias layout by their loss on one split's graph."""
    dataset = Dataset(spark, data_dir)
    blocks = Blocks(materialize(pack_blocks(layer_inputs(dataset.graph(split)))))
    models = iter_model_weights(
        dataset.table("model_weights"), Layout.TWO_BIAS.shape(dataset.widths)
    )
    results = []
    for model_batch in batched(models, MODELS_PER_PASS):
        names, weights = zip(*model_batch, strict=True)
        for name, (loss, accuracy) in zip(names, evaluate(blocks, weights)):
            results.append((name, loss, accuracy))
    ranked = sorted(results, key=lambda result: (result[1], result[0]))
    rows = [(*result, rank) for rank, result in enumerate(ranked, 1)]
    return create_small_df(
        spark, rows, "model_name string, loss double, accuracy double, place int"
    )


def label_confusion(
    spark: SparkSession, data_dir: str, *, model: str = "current", split: str = "test"
) -> DataFrame:
    """Compute a confusion matrix per label, since overall accuracy hides errors on rare labels."""
    dataset = Dataset(spark, data_dir)
    classifier = dataset.model(model)
    return metrics.label_confusion_matrix(
        build_model_inputs(classifier, dataset.graph(split)), classifier.weights
    )


def label_ranking_quality(
    spark: SparkSession, data_dir: str, *, model: str = "current"
) -> DataFrame:
    """Compute threshold-independent ranking metrics for each split and label.

    Returns the exact ROC AUC and average precision.
    """
    dataset = Dataset(spark, data_dir)
    classifier = dataset.model(model)
    return compute_ranking_metrics(
        build_model_inputs(classifier, dataset.split_graphs()), classifier.weights
    )


def feature_importance(
    spark: SparkSession, data_dir: str, *, model: str = "current", split: str = "val"
) -> DataFrame:
    """Measure feature importance by ablation, for a vertex's own and its neighbors' features.

    The more the loss rises above ``base_loss`` when a feature is ablated, the more important it is.
    """
    dataset = Dataset(spark, data_dir)
    return compute_feature_ablation_losses(dataset.graph(split), dataset.model(model))


def tune_label_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "current"
) -> DataFrame:
    """Tune each label's threshold on the validation graph, and measure the gain on the test graph.

    Writes ``thresholds``, which also includes the model name.
    """
    dataset = Dataset(spark, data_dir)
    classifier = dataset.model(model)
    output_path = prepare_output_folder(spark, output_dir) / "thresholds"
    inputs = build_model_inputs(classifier, dataset.split_graphs("val", "test"))
    thresholds = tune_thresholds(inputs, classifier.weights).withColumn(
        "model_name", F.lit(model)
    )
    return output_path.write_table(thresholds).drop("model_name")


def worst_scored_vertices(
    spark: SparkSession, data_dir: str, *, model: str = "current", count: int = 100
) -> DataFrame:
    """Return the ``count`` vertices with the highest loss in each split, for error analysis."""
    dataset = Dataset(spark, data_dir)
    scored = _compute_vertex_metrics(dataset.split_graphs(), dataset.model(model))
    top_losses = metrics.top_loss_vertices(scored, ["split"], count)
    return top_losses.select("split", "place", "id", "loss", "in_degree", "wrong_count")


def _compute_vertex_metrics(
    graph: Graph, model: Model, guarded: bool = True
) -> DataFrame:
    return vertex_metrics(build_model_inputs(model, graph), model.weights, guarded)
