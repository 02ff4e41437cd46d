"""Tests that the approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hopweave.dataset import Dataset
from hopweave.operators.estimates import (
    sampled_split_metrics,
    build_neighborhood_subgraph,
)
from hopweave.operators.graph import Graph
from hopweave.plans import estimates
from tests.support import brute_force
from tests.support.compare import collect_sorted_rows
from tests.support.tables import FEATURES, write_tables


def in_neighbors(tables, ids) -> dict[int, set[int]]:
    sources_by_dst = defaultdict(set)
    for src, dst, _ in tables["graph_links"]:
        if src in ids:
            sources_by_dst[dst].add(src)
    return {node: sources_by_dst[node] for node in ids}


def assert_close_to_exact_metrics(result, tables) -> None:
    weights = brute_force.get_model_weights(tables, "current")
    assert [row[0] for row in result] == ["test", "train", "val"]
    for split, vertex_count, scored_count, loss, accuracy in result:
        graph = brute_force.build_split_graph(tables, split)
        probabilities = brute_force.sigmoid(graph.two_bias_inputs() @ weights)
        exact_loss, exact_accuracy = brute_force.compute_loss_and_accuracy(
            probabilities, graph.labels
        )
        assert 1 <= scored_count <= vertex_count == len(graph.ids)
        assert loss == pytest.approx(exact_loss, rel=0.03)
        assert accuracy == pytest.approx(exact_accuracy, abs=0.01)


def test_edge_counts(spark, data):
    data_dir, tables = data
    result = collect_sorted_rows(estimates.approx_edge_counts(spark, data_dir))
    assert [row[0] for row in result] == ["test", "train", "val"]
    for split, link_count, *approx_counts in result:
        in_split = brute_force.SPLIT_PREDICATES[split]
        ids = {node for node, *flags in tables["graph_nodes"] if in_split(*flags)}
        links = [
            (src, dst) for src, dst, _ in tables["graph_links"] if {src, dst} <= ids
        ]
        assert link_count == len(links)
        exact_counts = [len(set(values)) for values in (links, *zip(*links))]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_degree_quantiles(spark, data):
    data_dir, tables = data
    ids = {node for node, _, _ in tables["graph_nodes"]}
    degrees = sorted(map(len, in_neighbors(tables, ids).values()))
    result = collect_sorted_rows(estimates.approx_degree_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (q, len(ids)) for q in (250, 500, 750, 900, 990, 999)
    ]
    for per_mille, count, in_degree in result:
        ranks = [rank for rank, degree in enumerate(degrees, 1) if degree == in_degree]
        assert (
            min(abs(rank - count * per_mille / 1000) for rank in ranks)
            <= 0.0005 * count + 1
        )


def test_detects_hubs_when_targets_exceed_sketch_capacity(spark, tmp_path):
    link_counts = {1: 100_000, 2: 300, 3: 149, None: 50_000}
    targets = [node for node, count in link_counts.items() for _ in range(count)]
    targets += range(10, 10 + 350_000 - len(targets))
    np.random.default_rng(6).shuffle(targets)
    data_dir = write_tables(
        tmp_path, {"graph_links": [(None, dst, None) for dst in targets]}
    )
    result = collect_sorted_rows(estimates.approx_hub_nodes(spark, data_dir))
    assert [(node, total) for node, _, total in result] == [(1, 300_000), (2, 300_000)]
    assert all(abs(estimate - link_counts[node]) <= 150 for node, estimate, _ in result)


def test_reports_all_frequent_targets_as_hubs_on_small_input(spark, data):
    data_dir, tables = data
    counts = Counter(dst for _, dst, _ in tables["graph_links"] if dst is not None)
    total = counts.total()
    hub_estimates = dict(
        collect_sorted_rows(
            estimates.approx_hub_nodes(spark, data_dir), "id", "link_estimate"
        )
    )
    assert {node for node, n in counts.items() if n >= 0.001 * total} <= set(
        hub_estimates
    )
    assert all(n == counts[node] >= 0.0005 * total for node, n in hub_estimates.items())


def test_sampled_neighbor_means(spark, data):
    data_dir, tables = data
    features = {
        node: x
        for node, x in tables["node_features"]
        if brute_force.is_valid_feature_vector(x)
    }
    neighbors = in_neighbors(tables, features)
    result = collect_sorted_rows(estimates.approx_neighbor_mean(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (n, len(sources)) for n, sources in neighbors.items()
    )
    for node, in_degree, sample, mean in result:
        assert sample == sorted(set(sample) & neighbors[node]) and len(sample) == min(
            25, in_degree
        )
        vectors = [features[source] for source in sample] or [[0] * FEATURES]
        np.testing.assert_allclose(mean, np.mean(vectors, axis=0), atol=1e-12)


def test_neighbor_samples_are_uniform_and_independent_of_row_order(spark, tmp_path):
    links = [(src, dst, None) for dst in range(400) for src in [*range(50), 0, 0, 0]]
    features = [(node, [0.0]) for node in range(400)]
    samples = []
    for name, rows in {"forward": links, "backward": links[::-1]}.items():
        tables = {"graph_links": rows, "node_features": features}
        data_dir = write_tables(tmp_path / name, tables, widths=(1, 1))
        samples.append(
            collect_sorted_rows(
                estimates.approx_neighbor_mean(spark, data_dir), "id", "sample_ids"
            )
        )
    assert samples[0] == samples[1]
    sample_counts = Counter(source for _, sample in samples[0] for source in sample)
    assert len(sample_counts) == 50 and all(
        160 < count < 240 for count in sample_counts.values()
    )


def test_split_metrics(spark, odd_dir, odd):
    assert_close_to_exact_metrics(
        collect_sorted_rows(estimates.approx_split_metrics(spark, odd_dir)), odd
    )


def test_sample_size_increases_to_meet_error_bounds(spark, sample_dir, sample):
    dataset = Dataset(spark, sample_dir)
    graphs = dataset.split_graphs()
    vector_dfs = [dataset.features(), dataset.labels()]
    metrics_df = sampled_split_metrics(
        graphs, vector_dfs, dataset.model("current"), 0.03, 0.01, 100
    )
    assert_close_to_exact_metrics(collect_sorted_rows(metrics_df), sample)
    train_row = metrics_df.filter("split = 'train'").first()
    assert 200 < train_row.scored_count < train_row.vertex_count


def test_subgraph_only_includes_sampled_vertices_and_their_neighbors(spark):
    path_graph = Graph(
        spark.range(1, 100), spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    )
    vector_dfs = [spark.range(100).selectExpr("id", "array(double(id)) AS features")]
    subgraph = build_neighborhood_subgraph(
        path_graph, path_graph.vertices.filter("id IN (1, 50)"), vector_dfs
    )
    assert collect_sorted_rows(subgraph.vertices) == [
        (1, [1.0]),
        (49, [49.0]),
        (50, [50.0]),
    ]
    assert collect_sorted_rows(subgraph.edges()) == [(49, 50)]


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_edge_counts,
        estimates.approx_degree_quantiles,
        estimates.approx_hub_nodes,
        estimates.approx_neighbor_mean,
        estimates.approx_split_metrics,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
