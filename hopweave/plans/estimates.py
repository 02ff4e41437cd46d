"""Jobs that approximate statistics of the large graph and of models, at a fraction of the cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.dataset import Dataset
from hopweave.functions.hashing import DEFAULT_SEED
from hopweave.operators import estimates
from hopweave.operators.vertices import select_splits


def approx_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each split's distinct edges and linked nodes, to size a run before building it."""
    dataset = Dataset(spark, data_dir)
    graphs = dataset.graph_of(select_splits(dataset.table("graph_nodes")), ("split",))
    return estimates.estimate_edge_counts(graphs)


def approx_degree_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_milles: Sequence[int] = (250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate in-degree quantiles over all nodes, such as the median and the upper tail."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_degree_quantiles(
        dataset.graph_of(dataset.table("graph_nodes")), per_milles
    )


def approx_hub_nodes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the nodes that receive a large share of all links and dominate neighbor aggregation."""
    return estimates.find_hub_nodes(Dataset(spark, data_dir).links(), min_share)


def approx_neighbor_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate each neighbor mean by sampling, so that hubs cost no more than other vertices."""
    dataset = Dataset(spark, data_dir)
    return estimates.sampled_neighbor_mean(
        dataset.graph_of(dataset.features()), sample_size, seed
    )


def approx_split_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "current",
    loss_tolerance: float = 0.03,
    accuracy_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate a model's loss and accuracy on each split without scoring every vertex."""
    dataset = Dataset(spark, data_dir)
    tolerances = loss_tolerance, accuracy_tolerance
    graphs = dataset.split_graphs()
    vector_tables = [dataset.features(), dataset.labels()]
    return estimates.sampled_split_metrics(
        graphs, vector_tables, dataset.model(model), *tolerances
    )
