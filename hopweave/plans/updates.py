"""Jobs that apply feature updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.operators.neighbors import adapt_graph_to_model, layer_inputs
from hopweave.operators.scoring import probabilities
from hopweave.operators.updates import apply_changes, find_changed_vectors
from hopweave.operators.vertices import filter_valid_features
from hopweave.sources.checked import write_quarantine
from hopweave.sources.feature_store import FeatureStore, validate_updates
from hopweave.storage import prepare_output_folder


def upsert_node_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feature updates into a persisted copy of the feature table.

    ``features`` persists across runs, and this run's rejected updates go to ``quarantine``. The
    latest valid vector is kept for each id, even if updates are duplicated or arrive out of order.
    """
    dataset = Dataset(spark, data_dir)
    output = prepare_output_folder(spark, output_dir)
    updates = validate_updates(
        dataset.table("feature_updates"), dataset.widths.features
    )
    write_quarantine(output / "quarantine", updates)
    store = FeatureStore(output / "features")
    store.initialize(dataset.table("node_features"))
    store.upsert(updates.accepted)
    return store.read().select("id", "features", "update_id")


def rescore_changed_nodes(
    spark: SparkSession, data_dir: str, *, model: str = "current"
) -> DataFrame:
    """Recompute scores only for vertices whose own or neighbors' features changed."""
    dataset = Dataset(spark, data_dir)
    classifier = dataset.model(model)
    updates = filter_valid_features(dataset.table("feature_updates"), dataset.widths)
    graph = adapt_graph_to_model(classifier, dataset.graph_of(dataset.features()))
    graph, affected = apply_changes(
        graph, find_changed_vectors(graph.vertices, updates)
    )
    inputs = layer_inputs(graph, classifier.layout, affected)
    scoring_df = inputs.select("id", F.col("changed").alias("self_changed"), "h")
    return probabilities(scoring_df, classifier.weights)
