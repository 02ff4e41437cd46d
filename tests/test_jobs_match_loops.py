"""Compare jobs with loop-based reference results on the edge-case tables, independently of SQL."""

import hashlib
import math
from collections import Counter

import numpy as np

from hopweave.operators.batching import Batching
from hopweave.plans import batches, evaluation, graphs, profiles, scores, steps, updates
from tests.support import brute_force
from tests.support.brute_force import (
    SPLIT_PREDICATES,
    compute_loss_and_accuracy,
    sigmoid,
    build_split_graph,
    get_model_weights,
)
from tests.support.compare import assert_rows_equal

SMALL_BATCHES = Batching(batch_size=4, bucket_count=5)


def get_batch_positions(ids: list[int]) -> dict[int, list[int]]:
    """Map each batch ID to the positions of its vertices in ``ids``."""
    positions_by_batch, bucket_sizes = {}, Counter()
    for position, node in enumerate(ids):
        bucket = node * 1125899906842597 % 5
        positions_by_batch.setdefault(
            bucket_sizes[bucket] // 4 * 5 + bucket, []
        ).append(position)
        bucket_sizes[bucket] += 1
    return positions_by_batch


def probabilities(tables, graph, model="current") -> np.ndarray:
    return sigmoid(graph.two_bias_inputs() @ get_model_weights(tables, model))


def count_non_null_links(tables) -> Counter:
    return Counter(link[:2] for link in tables["graph_links"] if None not in link[:2])


def test_links_touching_split(spark, odd_dir, odd):
    ids = build_split_graph(odd, "train").ids
    expected = [("src", src, dst) for src, dst, _ in odd["graph_links"] if src in ids]
    expected += [("dst", src, dst) for src, dst, _ in odd["graph_links"] if dst in ids]
    assert_rows_equal(graphs.links_touching_split(spark, odd_dir), expected)


def test_edge_triplets(spark, odd_dir, odd):
    ids, features, _, edges = build_split_graph(odd, "train")
    expected = [
        (ids[a], ids[b], features[a].tolist(), features[b].tolist()) for a, b in edges
    ]
    assert_rows_equal(graphs.edge_triplets(spark, odd_dir), expected, tolerance=0)


def test_stack_batches(spark, odd_dir, odd):
    graph = build_split_graph(odd, "train")
    columns = np.array(graph.ids), graph.two_bias_inputs(), graph.labels
    expected = [
        (batch, *(column[rows].tolist() for column in columns))
        for batch, rows in get_batch_positions(graph.ids).items()
    ]
    assert_rows_equal(
        batches.stack_batches(spark, odd_dir, batches=SMALL_BATCHES), expected
    )


def test_batch_gradients_skip_saturated_probabilities(spark, odd_dir, odd):
    graph = build_split_graph(odd, "train")
    h = graph.two_bias_inputs()
    p = probabilities(odd, graph, "diverged")
    error = np.where((p == 0) | (p == 1), 0, p - graph.labels)
    expected = [
        (batch, i, gradient.tolist())
        for batch, rows in get_batch_positions(graph.ids).items()
        for i, gradient in enumerate(h[rows].T @ error[rows])
    ]
    actual = steps.batch_gradients(
        spark, odd_dir, model="diverged", batches=SMALL_BATCHES
    )
    assert_rows_equal(actual, expected)


def test_graph_metrics(spark, odd_dir, odd):
    weights = get_model_weights(odd, "collection_current")
    rows = []
    for graph_id, graph in brute_force.collection(odd).items():
        ((_, loss, accuracy),) = brute_force.run_graph_steps([graph], weights)
        rows.append((graph_id, len(graph.ids), loss, accuracy))
    means = np.mean([row[2:] for row in rows], axis=0)
    assert_rows_equal(
        evaluation.graph_metrics(spark, odd_dir), [(*row, *means) for row in rows]
    )


def test_init_weights(spark, odd_dir):
    def initial_weight(i: int, k: int, num_inputs: int) -> float:
        uniform = int(hashlib.md5(f"42:{i}:{k}".encode()).hexdigest()[:8], 16) / 2**32
        return (uniform - 0.5) / math.sqrt(num_inputs) if i < num_inputs - 1 else 0.0

    expected = [
        (layout, i, k, initial_weight(i, k, num_inputs))
        for layout, num_inputs in {"two_bias": 102, "one_bias": 101}.items()
        for i, k in np.ndindex(num_inputs, 121)
    ]
    assert_rows_equal(steps.init_weights(spark, odd_dir), expected)


def test_predict_labels_uses_exclusive_threshold(spark, odd_dir, odd):
    graph = build_split_graph(odd, "test")
    p = probabilities(odd, graph)
    assert (p == 0.5).any()
    predicted = (p > 0.5).astype(int)
    expected = zip(graph.ids, predicted.tolist(), predicted.sum(axis=1))
    assert_rows_equal(scores.predict_labels(spark, odd_dir), expected)


def test_link_profile(spark, odd_dir, odd):
    counts = count_non_null_links(odd)
    nodes = {node[0] for node in odd["graph_nodes"]}
    expected = (
        len(odd["graph_links"]),
        len(odd["graph_links"]) - counts.total(),
        len(counts),
        sum(src == dst for src, dst in counts),
        sum(count > 1 for count in counts.values()),
        sum(not nodes.issuperset(edge) for edge in counts),
        sum((dst, src) not in counts for src, dst in counts),
        False,
    )
    assert_rows_equal(profiles.link_profile(spark, odd_dir), [expected])


def test_cross_split_links(spark, odd_dir, odd):
    split_by_node = {}
    for node, *flags in odd["graph_nodes"]:
        splits = [
            split for split, predicate in SPLIT_PREDICATES.items() if predicate(*flags)
        ] or ["unflagged"]
        split_by_node[node] = splits[0] if len(splits) == 1 else "both"
    link_counts, edge_counts = Counter(), Counter()
    for edge, count in count_non_null_links(odd).items():
        pair = tuple(split_by_node.get(endpoint, "unknown") for endpoint in edge)
        link_counts[pair] += count
        edge_counts[pair] += 1
    expected = [(*pair, link_counts[pair], edge_counts[pair]) for pair in link_counts]
    assert_rows_equal(profiles.cross_split_links(spark, odd_dir), expected)


def test_degree_distribution(spark, odd_dir, odd):
    counts = Counter()
    for split in SPLIT_PREDICATES:
        graph = build_split_graph(odd, split)
        for direction, endpoints in zip(("out", "in"), zip(*graph.edges)):
            counts.update(
                (split, direction, endpoints.count(n)) for n in range(len(graph.ids))
            )
    expected = [(*key, count) for key, count in counts.items()]
    assert_rows_equal(profiles.degree_distribution(spark, odd_dir), expected)


def test_label_edge_agreement(spark, odd_dir, odd):
    _, _, labels, edges = build_split_graph(odd, "train")
    rate = labels.mean(axis=0)
    agreement = np.mean([labels[a] == labels[b] for a, b in edges if a != b], axis=0)
    expected = zip(range(121), rate, rate**2 + (1 - rate) ** 2, agreement)
    assert_rows_equal(profiles.label_edge_agreement(spark, odd_dir), expected)


def test_worst_scored_vertices(spark, odd_dir, odd):
    expected = []
    for split in SPLIT_PREDICATES:
        graph, rows = build_split_graph(odd, split), []
        for n, (p, y) in enumerate(zip(probabilities(odd, graph), graph.labels)):
            in_degree = sum(target == n for _, target in graph.edges)
            rows.append(
                (
                    graph.ids[n],
                    compute_loss_and_accuracy(p, y)[0],
                    in_degree,
                    np.sum((p > 0.5) != y),
                )
            )
        rows.sort(key=lambda row: -round(row[1], 9))
        expected += [(split, rank, *row) for rank, row in enumerate(rows[:7], 1)]
    assert_rows_equal(
        evaluation.worst_scored_vertices(spark, odd_dir, count=7), expected
    )


def test_compare_stored_models(spark, odd_dir, odd):
    graph = build_split_graph(odd, "val")
    names = ["start", "previous", "current", "diverged"]
    ranked = sorted(
        (compute_loss_and_accuracy(probabilities(odd, graph, n), graph.labels), n)
        for n in names
    )
    expected = [
        (name, *metrics, rank) for rank, (metrics, name) in enumerate(ranked, 1)
    ]
    assert_rows_equal(evaluation.compare_stored_models(spark, odd_dir), expected)


def test_rescore_changed_nodes(spark, odd_dir, odd):
    before = {
        node: x
        for node, x in odd["node_features"]
        if brute_force.is_valid_feature_vector(x)
    }
    oldest_first = sorted(odd["feature_updates"], key=lambda row: (row[3], row[0]))
    after = before | {
        node: x
        for _, node, x, _ in oldest_first
        if brute_force.is_valid_feature_vector(x)
    }
    graph = brute_force.graph_of(
        {node: (x, []) for node, x in after.items()}, count_non_null_links(odd)
    )
    changed = [before.get(node) != after[node] for node in graph.ids]
    affected_neighbors = {target for source, target in graph.edges if changed[source]}
    expected = [
        (node, changed[n], p.tolist())
        for n, (node, p) in enumerate(zip(graph.ids, probabilities(odd, graph)))
        if changed[n] or n in affected_neighbors
    ]
    assert_rows_equal(updates.rescore_changed_nodes(spark, odd_dir), expected)


def test_tune_label_thresholds(spark, odd_dir, odd, output):
    val, test = build_split_graph(odd, "val"), build_split_graph(odd, "test")
    val, test = ((probabilities(odd, graph), graph.labels) for graph in (val, test))

    def f1(split, k: int, percent: int) -> float:
        y_pred = split[0][:, k] > percent / 100
        y_true = split[1][:, k] == 1
        return 2 * np.sum(y_pred & y_true) / max(y_pred.sum() + y_true.sum(), 1)

    expected = []
    for k in range(121):
        best = min(
            range(1, 100), key=lambda percent: (-f1(val, k, percent), abs(percent - 50))
        )
        expected.append((k, best, f1(val, k, best), f1(test, k, best), f1(test, k, 50)))
    assert_rows_equal(
        evaluation.tune_label_thresholds(spark, odd_dir, output.path), expected
    )
    assert (
        spark.read.parquet((output / "thresholds").path).first().model_name == "current"
    )


def test_thresholds_default_to_50_percent_on_empty_tables(spark, empty_dir):
    expected = [(k, 50, 0.0, 0.0, 0.0) for k in range(121)]
    assert_rows_equal(evaluation.tune_label_thresholds(spark, empty_dir), expected)
