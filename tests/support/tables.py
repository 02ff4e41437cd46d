"""Helpers for writing data directories, and a small dataset of edge cases the jobs must handle.

All values here are synthetic test data, including the deliberately corrupted ones.
"""

import io
import json
import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hopweave.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
LARGEST_ID = 2**63 - 1
FEATURES, LABELS = 50, 121

Tables = dict[str, list[tuple]]


def write_rows(data_dir: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Append the rows to a table as a new Parquet file in its directory."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in columns)
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{file_index}.parquet"
    )


def write_tables(
    data_dir: Path, tables: Tables, widths: tuple[int, int] | None = None
) -> str:
    """Write the tables to a data directory and return its path."""
    for table, rows in tables.items():
        write_rows(data_dir, table, rows)
    if widths:
        (data_dir / "widths.json").write_text(
            json.dumps(dict(zip(("features", "labels"), widths)))
        )
    return str(data_dir)


def read_tables(data_dir: str) -> Tables:
    """Read every known table in a data directory as a list of tuples."""
    table_paths = (
        path for path in Path(data_dir).glob("*.parquet") if path.stem in SCHEMAS
    )
    return {
        path.stem: list(zip(*pq.read_table(path).to_pydict().values()))
        for path in table_paths
    }


def to_npy_bytes(matrix: np.ndarray, version: tuple[int, int] = (1, 0)) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, matrix, version)
    return buffer.getvalue()


def weight_rows(name: str, weights: np.ndarray) -> list[tuple]:
    return [(name, i, row) for i, row in enumerate(np.asarray(weights, float).tolist())]


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_edge_case_tables() -> Tables:
    rng = np.random.default_rng(7)
    graph_tables = _make_large_graph_tables(rng)
    return {
        **graph_tables,
        **_make_raw_file_tables(rng),
        **_make_collection_tables(rng),
        "model_weights": _make_model_weight_rows(rng),
    }


def _random_features(rng: np.random.Generator) -> list[float]:
    return rng.normal(size=FEATURES).tolist()


def _random_labels(rng: np.random.Generator) -> list[float]:
    return rng.integers(0, 2, LABELS).astype(float).tolist()


def _make_invalid_vectors(vector: list[float]) -> list[list | None]:
    invalid_values = (None, math.nan, math.inf, -math.inf)
    return [
        None,
        [],
        vector[1:],
        [*vector, 0.0],
        *([*vector[1:], value] for value in invalid_values),
    ]


def _make_large_graph_tables(rng: np.random.Generator) -> Tables:
    ids = [*range(0, 237, 3), 2**53 + 1, LARGEST_ID]
    flags = [(False, False)] * 5 + [(False, True), (True, False), (True, True)]
    null_flags = [
        (None, None),
        (None, False),
        (False, None),
        (True, None),
        (None, True),
    ]
    nodes = [(node, *flags[n % len(flags)]) for n, node in enumerate(ids)]
    nodes += [(1000 + n, *pair) for n, pair in enumerate(null_flags)]
    features = [(node[0], _random_features(rng)) for node in nodes]
    labels = [(node[0], _random_labels(rng)) for node in nodes]
    features[1], labels[1] = (ids[1], [0.0] * FEATURES), (ids[1], [-0.0] * LABELS)

    for node, vector in enumerate(_make_invalid_vectors(_random_features(rng)), 2000):
        nodes.append((node, False, False))
        features.append((node, vector))
        labels.append((node, _random_labels(rng)))
    for node, vector in enumerate(
        [*_make_invalid_vectors(_random_labels(rng)), [0.5] * LABELS], 2100
    ):
        nodes.append((node, False, False))
        features.append((node, _random_features(rng)))
        labels.append((node, vector))
    nodes += [(3000, False, False), (3001, False, False), (3002, False, False)]
    features += [
        (3001, _random_features(rng)),
        (4000, _random_features(rng)),
        (4001, None),
    ]
    labels += [
        (3002, _random_labels(rng)),
        (4000, _random_labels(rng)),
        (4002, _random_labels(rng)),
    ]

    endpoints = [node[0] for node in nodes if node[0] != 6] + [4000, 5000, None]
    pairs = [
        (endpoints[a], endpoints[b])
        for a, b in rng.integers(0, len(endpoints), (900, 2))
    ]
    pairs += [(node, 0) for node in endpoints] + [
        (3, 3),
        (21, 45),
        (45, 21),
        (None, None),
    ] * 2
    links = [
        (*pair, make_timestamp(rng.uniform(0, 96)) if n % 9 else None)
        for n, pair in enumerate(pairs)
    ]
    links += [
        *links[:40],
        (0, 3, make_timestamp(24)),
        (0, 3, make_timestamp(24 - 1e-9)),
        (0, 3, make_timestamp(-500_000)),
    ]

    updates = [
        (n, ids[n % 7 + 10], _random_features(rng), make_timestamp(n * 5 % 11))
        for n in range(30)
    ]
    updates += [
        (30, 5000, _random_features(rng), make_timestamp(1)),
        (31, 2002, _random_features(rng), make_timestamp(1)),
        (32, ids[2], features[2][1], make_timestamp(1)),
        (33, ids[3], _random_features(rng), make_timestamp(2)),
        (34, ids[3], _random_features(rng), make_timestamp(2)),
        (35, 6000, _random_features(rng), make_timestamp(2)),
    ]
    for n, vector in enumerate(_make_invalid_vectors(_random_features(rng)), 40):
        updates.append((n, ids[3], vector, make_timestamp(50)))
    return {
        "graph_nodes": nodes,
        "graph_links": links,
        "node_features": features,
        "node_labels": labels,
        "feature_updates": updates + updates[::4],
    }


def _make_raw_file_tables(rng: np.random.Generator) -> Tables:
    documents = []
    class_maps = []
    matrices = []
    lines = []
    all_ids = [*range(59), LARGEST_ID]
    for shard in range(4):
        ids = all_ids[shard * 15 : shard * 15 + 15]
        nodes = [
            {"val": n % 5 == 3, "note": '"]}界', "id": n, "test": n % 5 == 4}
            for n in ids
        ]
        pairs = rng.integers(0, len(all_ids), (90, 2))
        links = [{"target": all_ids[a], "source": all_ids[b]} for a, b in pairs]
        links += [
            {"source": ids[0]},
            {"source": None, "target": 1},
            {"source": 1, "target": 777},
        ]
        indent = shard % 2 or None
        document = {
            "directed": False,
            "links": links,
            "nodes": [*nodes, {"test": False}],
        }
        documents.append(
            (shard, json.dumps(document, indent=indent, ensure_ascii=False))
        )
        class_map = {str(n): [int(y) for y in _random_labels(rng)] for n in ids}
        class_map |= {
            "name": [0] * LABELS,
            "900": None,
            "901": [1],
            "902": [2] * LABELS,
        }
        class_maps.append((shard, json.dumps(class_map, indent=indent)))
        values = rng.normal(size=(len(ids) + 1, FEATURES))
        if shard < 2:
            values[3, 7] = math.nan
            id_map = {str(n): len(ids) - 1 - row for row, n in enumerate(ids)}
            id_map |= {"name": 0, "903": None, "904": -1, "905": len(values), "906": 0}
            matrices.append(
                (
                    shard,
                    json.dumps(id_map),
                    to_npy_bytes(values.astype((">f8", "<f4")[shard])),
                )
            )
        else:
            lines += [(shard, f'"{n}" ; {row}') for n, row in zip(ids, values.tolist())]

    extra_nodes = [
        {"id": 30, "test": False, "val": False},
        {"id": 31, "val": False},
        {"id": 800},
    ]
    documents += [
        (4, json.dumps({"nodes": extra_nodes, "links": None})),
        (5, documents[0][1][:-1]),
    ]
    documents += [(6, None), (7, ""), (8, "{}")]
    duplicate_labels = json.loads(class_maps[2][1])["30"]
    class_maps += [
        (
            4,
            json.dumps(
                {"30": duplicate_labels, "32": [1] * LABELS, "35": [3] * LABELS}
            ),
        )
    ]
    class_maps += [(5, class_maps[0][1][:-1]), (6, None), (8, "{}")]
    valid_npy = to_npy_bytes(np.ones((2, FEATURES)), (2, 0))
    matrices += [
        (4, '{"36": 0, "1": 5}', valid_npy),
        (5, '{"1": 0', valid_npy),
        (6, None, None),
    ]
    matrices += [
        (7, '{"1": 0}', valid_npy[:-1]),
        (8, '{"1": 0}', to_npy_bytes(np.ones((2, 3)))),
    ]
    matrices += [(9, "{}", to_npy_bytes(np.ones((0, FEATURES))))]
    lines += [
        lines[0],
        (4, f"37;{[1.0] * FEATURES}"),
        (4, f"40;{[math.nan] * FEATURES}"),
    ]
    lines += [
        (4, ""),
        (4, lines[1][1][:-1]),
        (4, "41;[1.0]"),
        (4, f"name;{[1] * FEATURES}"),
    ]
    return {
        "graph_files": documents,
        "class_map_files": class_maps,
        "matrix_files": matrices,
        "feature_lines": lines,
    }


def _make_collection_tables(rng: np.random.Generator) -> Tables:
    nodes, edges = [], []
    for graph_id, size in {
        0: 12,
        3: 40,
        4: 1,
        9: 7,
        10: 25,
        11: 3,
        LARGEST_ID: 9,
    }.items():
        nodes += [
            (graph_id, n, _random_features(rng), _random_labels(rng))
            for n in range(size)
        ]
        edges += [
            (graph_id, *pair)
            for pair in rng.integers(0, size + 1, (3 * size, 2)).tolist()
        ]
    nodes += [(3, 40, [math.nan] * FEATURES, _random_labels(rng))]
    nodes += [(9, 7, _random_features(rng), [2.0] * LABELS)]
    nodes += [(12, 0, [math.inf] * FEATURES, _random_labels(rng))]
    return {
        "collection_nodes": nodes,
        "collection_edges": [*edges, *edges[::5], (77, 0, 0)],
    }


def _make_model_weight_rows(rng: np.random.Generator) -> list[tuple]:
    stddevs = {"start": 0.03, "previous": 0.2, "current": 0.1, "diverged": 60.0}
    models = {
        name: rng.normal(0, stddev, (102, LABELS)) for name, stddev in stddevs.items()
    }
    models["current"][:, 5] = 0.0
    models["collection_start"] = rng.normal(0, 0.03, (101, LABELS))
    models["collection_current"] = rng.normal(0, 0.1, (101, LABELS))
    models["collection_current"][:, 5] *= 5000
    return [
        row for name, weights in models.items() for row in weight_rows(name, weights)
    ]
