"""Jobs that profile the large graph with exact statistics."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.dataset import Dataset
from hopweave.operators import profiles


def link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the links form an undirected graph or a multigraph, and count invalid ones."""
    data = Dataset(spark, data_dir)
    return profiles.link_profile(data.table("graph_nodes"), data.links())


def cross_split_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links within and between splits, to show how many are dropped by splitting."""
    data = Dataset(spark, data_dir)
    return profiles.count_cross_split_links(data.table("graph_nodes"), data.links())


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's vertices by in-degree and by out-degree, including isolated vertices."""
    return profiles.degree_distribution(Dataset(spark, data_dir).split_graphs())


def label_edge_agreement(
    spark: SparkSession, data_dir: str, *, split: str = "train"
) -> DataFrame:
    """Measure per-label homophily against chance, to indicate whether links are informative."""
    return profiles.label_edge_agreement(Dataset(spark, data_dir).graph(split))
