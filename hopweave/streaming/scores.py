"""Streaming inference on feature vector updates."""

from functools import cache

from pyspark.sql import DataFrame

from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import (
    adapt_graph_to_model,
    aggregate_neighbors,
    sum_to_mean,
    with_model_input,
)
from hopweave.operators.scoring import probabilities
from hopweave.operators.skew import (
    salted_lookup_join,
    prefilter_by_keys,
    disable_broadcast,
    estimate_vector_shuffle_tasks,
)
from hopweave.sources.checked import QUARANTINE_SCHEMA
from hopweave.sources.feature_store import validate_updates
from hopweave.storage import Location
from hopweave.streaming.runner import BatchLog, StreamRunner


def score_table(folder: Location) -> BatchLog:
    """Return the table of predicted label probabilities for each update."""
    return BatchLog(
        folder / "scores", "update_id bigint, id bigint, prob array<double>"
    )


def score_update_stream(
    updates: DataFrame, graph: Graph, model: Model, runner: StreamRunner
) -> DataFrame:
    """Score each valid update once, using its own features and its neighbors' stored features.

    Updates never modify the stored features, so the neighbor sums are computed once, when the first
    update arrives, and written to ``neighbor_sums``. Micro-batches then never need to read links.
    """
    graph = adapt_graph_to_model(model, graph)
    scores = score_table(runner.folder)
    quarantine = BatchLog(runner.folder / "quarantine", QUARANTINE_SCHEMA)

    @cache
    def get_neighbor_sums() -> DataFrame:
        return (runner.folder / "neighbor_sums").write_table(aggregate_neighbors(graph))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_updates(batch_df, graph.widths.features)
        quarantine.append(batch_id, validated.rejected)
        sums_df = prefilter_by_keys(get_neighbor_sums(), batch_df.select("id"))
        num_tasks = estimate_vector_shuffle_tasks(
            batch_df.select("id").union(sums_df.select("id"))
        )
        joined_df = salted_lookup_join(
            validated.accepted,
            disable_broadcast(sums_df),
            ["id"],
            "left",
            tasks=num_tasks,
        )
        inputs_df = with_model_input(
            sum_to_mean(joined_df, graph.widths.features), model.layout
        )
        scores.append(
            batch_id,
            probabilities(inputs_df.select("update_id", "id", "h"), model.weights),
        )

    runner.run_once_per(["update_id"], updates, process_batch)
    return scores.read()
