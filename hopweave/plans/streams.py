"""Structured Streaming jobs.

Each job processes the files not yet recorded in the ``checkpoint`` of its output folder, and then
stops. With a trigger ``interval``, such as ``"5 minutes"``, it keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from hopweave.dataset import Dataset
from hopweave.learning.per_graph import PerGraphTrainer
from hopweave.model import Layout
from hopweave.sources.tables import has_table
from hopweave.storage import prepare_output_folder
from hopweave.streaming import links, scores
from hopweave.streaming.runner import StreamRunner
from hopweave.streaming.training import CompletionPolicy, OnlineTraining


def stream_graph_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``edges`` from incoming node-link documents. Writes ``quarantine``."""
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    return links.ingest_documents(
        Dataset(spark, data_dir).delivery.document_stream(), runner
    )


def stream_induced_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming links and route them to the train, validation and test ``edges``."""
    data = Dataset(spark, data_dir)
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    vertices = data.split_graphs().vertices
    return links.ingest_split_edges(data.stream("graph_links"), vertices, runner)


def stream_neighbor_mean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the in-degrees and means in ``neighbor_means`` from incoming links."""
    data = Dataset(spark, data_dir)
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    link_stream = data.stream("graph_links")
    return links.maintain_neighbor_means(
        link_stream, data.features(), data.widths, runner
    )


def stream_daily_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``daily_links`` counts of incoming links and of those that splitting would drop."""
    data = Dataset(spark, data_dir)
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    return links.maintain_daily_link_counts(
        data.stream("graph_links"), data.table("graph_nodes"), runner
    )


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "current",
    interval: str | None = None,
) -> DataFrame:
    """Score each new feature vector as it arrives. Writes ``scores`` and ``quarantine``."""
    data = Dataset(spark, data_dir)
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    graph = data.graph_of(data.features())
    return scores.score_update_stream(
        data.stream("feature_updates"), graph, data.model(model), runner
    )


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str | None = None,
    learning_rate: float = 20.0,
    completion: CompletionPolicy | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Train online as graphs are added to the collection, with one step per completed graph.

    By default a graph is complete once it is listed in the ``completed_graphs`` table
    (``announced``). Without that table, a long-running job waits until the graph receives no rows
    for one micro-batch (``quiet``), and a one-off run treats all available graphs as complete
    (``present``). A late completion notice is applied at its correct position in the step order.
    Writes the step ``history``, a version in ``models`` for each micro-batch that trains, and a
    ``quarantine`` of invalid nodes and of late rows that arrived after their graph's step.
    """
    data = Dataset(spark, data_dir)
    runner = StreamRunner(prepare_output_folder(spark, output_dir), interval)
    model = data.starting_model(start, Layout.ONE_BIAS)
    trainer = PerGraphTrainer(1, learning_rate)
    if completion is None and has_table(data.folder, "completed_graphs"):
        completion = CompletionPolicy.ANNOUNCED
    completion = completion or (
        CompletionPolicy.QUIET if interval else CompletionPolicy.PRESENT
    )
    return OnlineTraining(
        data, model, trainer, CompletionPolicy(completion), runner
    ).run()
