"""Brute-force reference implementations of the jobs that share no code with the library."""

import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tests.support.tables import FEATURES, LABELS, LARGEST_ID, Tables

SPLIT_PREDICATES = {
    "train": lambda test, val: test is False and val is False,
    "val": lambda test, val: val is True,
    "test": lambda test, val: test is True,
}


class Graph(NamedTuple):
    """In-memory graph with sorted ids, row-aligned vectors, and edges as pairs of row indices."""

    ids: list[int]
    features: np.ndarray
    labels: np.ndarray
    edges: list[tuple[int, int]]

    def undirected(self) -> "Graph":
        return self._replace(
            edges=sorted({*self.edges, *((b, a) for a, b in self.edges)})
        )

    def mean_of(self, vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros_like(vectors)
        counts = np.zeros((len(vectors), 1))
        for source, target in self.edges:
            sums[target] += vectors[source]
            counts[target] += 1
        return sums / np.maximum(counts, 1)

    def two_bias_inputs(self) -> np.ndarray:
        self_inputs = np.column_stack([self.features, np.ones(len(self.ids))])
        return np.hstack([self_inputs, self.mean_of(self_inputs)])

    def one_bias_inputs(self) -> np.ndarray:
        return np.column_stack(
            [self.features, self.mean_of(self.features), np.ones(len(self.ids))]
        )


def is_valid_feature_vector(vector) -> bool:
    values = vector or []
    return len(values) == FEATURES and all(
        x is not None and math.isfinite(x) for x in values
    )


def is_valid_label_vector(vector) -> bool:
    return len(vector or []) == LABELS and all(y in (0, 1) for y in vector)


def graph_of(vertices: dict[int, tuple], links: Iterable[tuple]) -> Graph:
    ids = sorted(vertices)
    index = {node: position for position, node in enumerate(ids)}
    edges = [
        (index[src], index[dst]) for src, dst in links if src in index and dst in index
    ]
    features, labels = (
        np.array([vertices[node][n] for node in ids], float) for n in (0, 1)
    )
    return Graph(ids, features, labels, edges)


def build_split_graph(tables: Tables, split: str) -> Graph:
    features = {
        node: vector
        for node, vector in tables["node_features"]
        if is_valid_feature_vector(vector)
    }
    labels = {
        node: vector
        for node, vector in tables["node_labels"]
        if is_valid_label_vector(vector)
    }
    vertices = {
        node: (features[node], labels[node])
        for node, *flags in tables["graph_nodes"]
        if SPLIT_PREDICATES[split](*flags) and node in features and node in labels
    }
    return graph_of(vertices, {link[:2] for link in tables["graph_links"]})


def collection(tables: Tables) -> dict[int, Graph]:
    vertices = defaultdict(dict)
    links = defaultdict(list)
    for graph_id, node, features, labels in tables["collection_nodes"]:
        if is_valid_feature_vector(features) and is_valid_label_vector(labels):
            vertices[graph_id][node] = features, labels
    for graph_id, *link in tables["collection_edges"]:
        links[graph_id].append(link)
    return {
        graph_id: graph_of(vertices[graph_id], links[graph_id])
        for graph_id in sorted(vertices)
    }


def get_model_weights(tables: Tables, name: str) -> np.ndarray:
    return np.array(
        [row[2] for row in sorted(tables["model_weights"]) if row[0] == name]
    )


def weight_cells(weights: np.ndarray) -> list[tuple]:
    return [(i, k, weight) for (i, k), weight in np.ndenumerate(weights)]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-scores))


def compute_loss_and_accuracy(p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    loss = -y * np.log(p + 1e-8) - (1 - y) * np.log(1 - p + 1e-8)
    return loss.mean(), ((p > 0.5) == (y == 1)).mean()


def batches_of(
    ids: list[int], size: int = 512, buckets: int | None = None
) -> list[list[int]]:
    groups = defaultdict(list)
    for position, node in enumerate(ids):
        groups[node % (buckets or math.ceil(len(ids) / 1000))].append(position)
    return [
        group[n : n + size]
        for group in groups.values()
        for n in range(0, len(group), size)
    ]


def run_synchronous_epochs(
    graph: Graph,
    weights: np.ndarray,
    epochs: int = 10,
    learning_rate: float = 0.001,
    **batch_options: int,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield each epoch's updated weights, with the loss and accuracy before the update."""
    h = graph.two_bias_inputs()
    y = graph.labels
    batches = batches_of(graph.ids, **batch_options)
    for _ in range(epochs):
        p = sigmoid(h @ weights)
        delta = np.where((p == 0) | (p == 1), 0, p - y)
        weights = weights - learning_rate * np.mean(
            [h[rows].T @ delta[rows] for rows in batches], axis=0
        )
        yield weights, *np.mean(
            [compute_loss_and_accuracy(p[rows], y[rows]) for rows in batches], axis=0
        )


def run_graph_steps(
    graphs: Iterable[Graph], weights: np.ndarray
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield the weights after each graph's gradient step, with the loss and accuracy before it."""
    for graph in graphs:
        h, y = graph.one_bias_inputs(), graph.labels
        z = h @ weights
        weights = weights - 20 / LABELS * h.T @ (sigmoid(z) - y) / len(h)
        yield weights, (np.logaddexp(0, z) - y * z).mean(), compute_loss_and_accuracy(
            sigmoid(z), y
        )[1]


def run_per_graph_epochs(
    graphs: dict[int, Graph], weights: np.ndarray, epochs: int = 10
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield each epoch's updated weights, with the mean loss and accuracy over its steps."""
    for _ in range(epochs):
        steps = list(run_graph_steps(graphs.values(), weights))
        weights = steps[-1][0]
        yield weights, *np.mean([step[1:] for step in steps], axis=0)


def pieces(graph: Graph) -> Iterator[tuple[int, int, int]]:
    """Yield each vertex id with the minimum id and the size of its connected component."""
    neighbors = defaultdict(list)
    for source, target in graph.undirected().edges:
        neighbors[source].append(target)
    visited = set()
    for start, min_id in enumerate(graph.ids):
        component = [] if start in visited else [start]
        visited.add(start)
        for member in component:
            unvisited = set(neighbors[member]) - visited
            visited |= unvisited
            component.extend(unvisited)
        yield from ((graph.ids[member], min_id, len(component)) for member in component)


def parse_json_object(text: str | None) -> dict | None:
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def is_valid_id(key: str) -> bool:
    return bool(re.fullmatch("[0-9]+", key)) and int(key) <= LARGEST_ID


def parse_matrix_rows(content: bytes | None) -> list[list[float]] | None:
    try:
        matrix = np.load(io.BytesIO(content or b""))
    except (ValueError, EOFError):
        return None
    is_float_matrix = matrix.ndim == 2 and matrix.dtype.str[1:] in ("f4", "f8")
    return (
        matrix.tolist()
        if is_float_matrix and b"'fortran_order': False" in content
        else None
    )


def get_entry_status(key: str, index: int | None, rows: list) -> str:
    if not is_valid_id(key):
        return "bad_key"
    if index is None or not 0 <= index < len(rows):
        return "bad_index"
    return "matched" if is_valid_feature_vector(rows[index]) else "bad_vector"


def converted_features(tables: Tables) -> Iterator[tuple[int, list[float]]]:
    for _, id_map, content in tables["matrix_files"]:
        rows = parse_matrix_rows(content) or []
        for key, index in (parse_json_object(id_map) or {}).items():
            if get_entry_status(key, index, rows) == "matched":
                yield int(key), rows[index]


def parse_raw_tables(tables: Tables, extra_features: Iterable[tuple] = ()) -> Tables:
    """Parse the raw input files into the node, link, feature and label tables of a large graph."""
    nodes = []
    links = []
    labels = []
    features = list(extra_features)
    for _, body in tables["graph_files"]:
        document = parse_json_object(body) or {}
        for node in document.get("nodes") or []:
            nodes.append((node.get("id"), (node.get("test"), node.get("val"))))
        links += [
            (link.get("source"), link.get("target"))
            for link in document.get("links") or []
        ]
    for _, body in tables["class_map_files"]:
        entries = (parse_json_object(body) or {}).items()
        labels += [
            (int(key), value)
            for key, value in entries
            if is_valid_id(key) and is_valid_label_vector(value)
        ]
    for _, line in tables["feature_lines"]:
        key, _, vector_json = line.partition(";")
        if is_valid_id(key.strip(' "')) and is_valid_feature_vector(
            parse_json_object(vector_json)
        ):
            features.append((int(key.strip(' "')), parse_json_object(vector_json)))
    return {
        "graph_nodes": [
            (node, *flags) for node, flags in _drop_conflicting_entries(nodes)
        ],
        "graph_links": links,
        "node_features": _drop_conflicting_entries(features),
        "node_labels": _drop_conflicting_entries(labels),
    }


def _drop_conflicting_entries(entries: list[tuple]) -> list[tuple]:
    values_by_node = defaultdict(set)
    for node, value in entries:
        values_by_node[node].add(tuple(value))
    return [
        (node, *values) for node, values in values_by_node.items() if len(values) == 1
    ]
