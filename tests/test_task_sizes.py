"""Test that neighbor aggregation task counts scale with link count, regardless of session config."""

import pytest
from pyspark.sql import functions as F

from hopweave.cli import JOBS
from hopweave.model import Widths
from hopweave.operators import batching, neighbors, skew
from hopweave.operators.graph import Graph
from hopweave.streaming import scores
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import write_tables

# Exceeds both the session's core count and its shuffle partition count.
NUM_TASKS = 6


@pytest.fixture
def few_vectors_per_task(odd, monkeypatch):
    """Return a function that lowers the row limit so the edge-case tables fill ``NUM_TASKS`` tasks."""
    rows_per_task = min(len(odd["graph_nodes"]), len(odd["node_features"])) // NUM_TASKS
    return lambda: monkeypatch.setattr(skew, "VECTOR_TASK_ROWS", rows_per_task)


def record_averaging_tasks(monkeypatch, module) -> list[int]:
    """Spy on ``module.sum_to_mean`` and return a list recording each call's input partition count."""
    sum_to_mean, task_counts = module.sum_to_mean, []

    def sum_to_mean_spy(rows, width):
        task_counts.append(rows.rdd.getNumPartitions())
        return sum_to_mean(rows, width)

    monkeypatch.setattr(module, "sum_to_mean", sum_to_mean_spy)
    return task_counts


def test_streaming_updates_fetch_neighbor_sums_with_bounded_task_size(
    spark, odd_dir, few_vectors_per_task, monkeypatch
):
    expected = collect_sorted_rows(JOBS["stream_score_updates"](spark, odd_dir))
    few_vectors_per_task()
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    task_counts = record_averaging_tasks(monkeypatch, scores)
    assert_rows_equal(JOBS["stream_score_updates"](spark, odd_dir), expected)
    assert task_counts and min(task_counts) >= NUM_TASKS


def test_vector_sort_partitions_are_not_coalesced(
    spark, odd_dir, few_vectors_per_task, setting
):
    expected = collect_sorted_rows(JOBS["assemble_vertices"](spark, odd_dir))
    few_vectors_per_task()
    setting("spark.sql.shuffle.partitions", 3 * NUM_TASKS)
    result = JOBS["assemble_vertices"](spark, odd_dir)
    assert result.rdd.getNumPartitions() >= NUM_TASKS
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("multigraph", [False, True])
def test_hub_vertex_does_not_skew_neighbor_sum_partitions(
    spark, monkeypatch, multigraph
):
    size = 6000
    spread = skew.spread
    partition_sizes = []

    def spread_spy(*args):
        repartitioned = spread(*args)
        partition_sizes.extend(
            count
            for _, count in repartitioned.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned

    # Each vertex links to the next one, and twice to vertex 0.
    vertices = spark.range(size).selectExpr("id", "array(double(id), 1D) AS features")
    links = spark.range(size).selectExpr(
        "id AS src", "explode(array(id + 1, 0, 0)) AS dst"
    )
    monkeypatch.setattr(skew, "WIDENED_TASK_ROWS", 3 * size // NUM_TASKS)
    monkeypatch.setattr(neighbors, "spread", spread_spy)
    sums = neighbors.neighbor_sum(
        Graph(vertices, links, Widths(2, 1), multigraph=multigraph)
    )

    degree = 2 * size if multigraph else size
    hub_row = (0, degree, [degree * (size - 1) / 2, degree])
    assert_rows_equal(sums, [hub_row, *((id, 1, [id - 1, 1]) for id in range(1, size))])
    assert (
        len(partition_sizes) == NUM_TASKS
        and max(partition_sizes) < 1.5 * size / NUM_TASKS
    )


SKEWED_SOURCE_JOBS = [
    "worst_scored_vertices",
    "learn_node_classifier",
    "train_until_validation_stalls",
    "cell_error",
    "cell_loss",
    "linear_scores",
    "mean_gradient",
]


@pytest.mark.parametrize("name", SKEWED_SOURCE_JOBS)
def test_hot_source_vertex_is_split_across_tasks(
    spark, odd, tmp_path, monkeypatch, name
):
    # Vertex 3 is the source of 10% of the links: under half a shuffle partition, but over the task limit.
    links = [*odd["graph_links"], *((3, id, None) for id, *_ in odd["graph_nodes"])]
    data_dir = write_tables(tmp_path, {**odd, "graph_links": links})
    expected = collect_sorted_rows(JOBS[name](spark, data_dir))
    from_sources, task_counts = Graph.from_sources, []

    def from_sources_spy(*args):
        messages = from_sources(*args)
        source_partitions = collect_sorted_rows(
            messages.select("src", F.spark_partition_id())
        )
        task_counts.append(
            len(
                {
                    partition_id
                    for source, partition_id in source_partitions
                    if source == 3
                }
            )
        )
        return messages

    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "WIDENED_TASK_ROWS", len(links) // (2 * NUM_TASKS))
    monkeypatch.setattr(Graph, "from_sources", from_sources_spy)
    assert_rows_equal(JOBS[name](spark, data_dir), expected)
    assert max(task_counts) >= NUM_TASKS


@pytest.mark.parametrize("crowded", [False, True])
def test_bucket_ranking_has_bounded_task_size(spark, monkeypatch, crowded):
    size, num_buckets = 6000, 3
    monkeypatch.setattr(skew, "WIDENED_TASK_ROWS", size // NUM_TASKS)
    monkeypatch.setattr(skew, "MAX_WINDOW_ROWS", 100 if crowded else size)
    assigned = batching.assign_batches(
        spark.range(size), batching.Batching(50, num_buckets)
    )
    assert assigned.rdd.getNumPartitions() >= NUM_TASKS
    batch_indexes = assigned.selectExpr("id", f"batch_id div {num_buckets} AS run")
    assert collect_sorted_rows(batch_indexes) == [
        (id, id // num_buckets // 50) for id in range(size)
    ]


RANKING_JOBS = [
    "attach_batches",
    "batch_metrics",
]


@pytest.mark.parametrize("name", RANKING_JOBS)
def test_batch_assignment_has_bounded_task_size(spark, odd_dir, monkeypatch, name):
    expected = collect_sorted_rows(JOBS[name](spark, odd_dir))
    with_position = skew.with_position
    task_counts = []

    def with_position_spy(*args):
        ranked = with_position(*args)
        task_counts.append(ranked.rdd.getNumPartitions())
        return ranked

    # Apply this small row limit only to the vertices; the links would need hundreds of tasks.
    monkeypatch.setattr(skew, "WIDENED_TASK_ROWS", 8)
    monkeypatch.setattr(neighbors, "_summing_tasks", lambda graph: None)
    monkeypatch.setattr(skew, "with_position", with_position_spy)
    assert_rows_equal(JOBS[name](spark, odd_dir), expected)
    assert task_counts and min(task_counts) >= NUM_TASKS
