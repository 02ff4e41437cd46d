"""Test that the parsers accept all valid entries and reject every invalid one with a reason.

The corrupt text and files used here are synthetic.
"""

import io
import json

import numpy as np
import pytest

from hopweave.model import Widths
from hopweave.session import create_small_df
from hopweave.sources.delivered_graph import merge_node_entries, read_feature_folder
from hopweave.sources.feature_text import parse_feature_lines, write_feature_lines
from hopweave.sources.json_maps import parse_class_maps, parse_id_maps
from hopweave.sources.matrices import validate_matrices, decode_matrices
from hopweave.sources.node_link import (
    describe_documents,
    parse_documents,
    parse_links,
    parse_nodes,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import LARGEST_ID, to_npy_bytes


@pytest.fixture
def shards(spark):
    """Return a factory that builds a DataFrame of the given contents with sequential shard IDs."""
    return lambda column_ddl, *contents: create_small_df(
        spark, enumerate(contents), f"shard_id bigint, {column_ddl}"
    )


def test_document_must_be_single_complete_json_object(shards):
    valid = '{"nodes": [{"id": 1}, null], "links": null}'
    invalid = [valid[:length] for length in range(len(valid))]
    invalid += [
        f"{valid} x",
        f"{valid}}}",
        valid * 2,
        f"[{valid}]",
        "null",
        "{'nodes': []}",
    ]
    invalid += [
        valid + suffix
        for suffix in (',"x":2', ",{}", ',{"seal":"1"}]}', '],"x":[2', "]}")
    ]
    summaries = collect_sorted_rows(
        describe_documents(shards("body string", f"\n{valid} ", None, *invalid))
    )
    assert summaries[:2] == [(0, "ok", 2, 0), (1, "missing", None, None)]
    assert {row[1:] for row in summaries[2:]} == {("invalid", None, None)}


def test_node_field_names_are_case_sensitive(shards):
    nodes = [{"alias": "a", "val": True, "id": LARGEST_ID}, {"id": 2, "Test": True}]
    nodes += [{"ID": 3}, None]
    parsed = parse_nodes(
        shards("body string", json.dumps({"nodes": nodes}), None, "{", "{}")
    )
    assert collect_sorted_rows(parsed.accepted) == [
        (0, 2, None, None),
        (0, LARGEST_ID, None, True),
    ]
    assert collect_sorted_rows(parsed.rejected, "shard_id", "entry", "reason") == [
        (0, "null", "id_missing"),
        (0, '{"ID":3}', "id_missing"),
        (1, None, "file_missing"),
        (2, None, "file_invalid"),
    ]


def test_links_are_not_symmetrized_or_deduplicated(shards):
    links = [{"target": 2, "source": 1}, {"source": 1, "target": 2}, {"source": 3}]
    parsed = parse_links(
        shards("body string", json.dumps({"directed": False, "links": links}))
    )
    assert collect_sorted_rows(parsed.accepted) == [(0, 1, 2), (0, 1, 2)]
    assert collect_sorted_rows(parsed.rejected) == [
        ("graph_links", 0, '{"source":3}', "end_missing")
    ]


def test_invalid_array_elements_are_rejected_individually(shards):
    nodes = [{"id": 1}, 7, {"id": 3, "val": 1}, '{"id":4}', {"id": "5"}, {"id": 6.5}]
    links = [{"source": 1, "target": 3}, [1, 3], {"source": 3, "target": 1}]
    files = shards("body string", json.dumps({"nodes": nodes, "links": links}))
    assert collect_sorted_rows(describe_documents(files)) == [(0, "ok", 6, 3)]
    assert collect_sorted_rows(parse_nodes(files).accepted) == [
        (0, 1, None, None),
        (0, 3, None, None),
    ]
    assert collect_sorted_rows(parse_links(files).accepted) == [(0, 1, 3), (0, 3, 1)]
    rejected = collect_sorted_rows(parse_documents(files).rejected, "entry", "reason")
    assert [(json.loads(entry), reason) for entry, reason in rejected] == [
        ('{"id":4}', "id_missing"),
        (7, "id_missing"),
        ([1, 3], "end_missing"),
        ({"id": "5"}, "id_missing"),
        ({"id": 6.5}, "id_missing"),
    ]


def test_non_array_nodes_field_is_rejected(shards):
    document = {"nodes": {"1": {"id": 1}}, "links": [{"source": 1, "target": 3}]}
    parsed = parse_documents(shards("body string", json.dumps(document)))
    assert collect_sorted_rows(parsed.accepted, "id", "src", "dst") == [(None, 1, 3)]
    assert collect_sorted_rows(parsed.rejected) == [("graph", 0, None, "array_invalid")]


def test_map_file_with_trailing_text_is_invalid(shards):
    for parsed in (
        parse_id_maps(shards("body string", '{"1":1},"x":2')),
        parse_class_maps(shards("body string", '{"1":[1]},"x":2'), width=1),
    ):
        assert collect_sorted_rows(parsed.rows, "id", "reason") == [
            (None, "file_invalid")
        ]


def test_invalid_class_map_entries_are_rejected_individually(shards):
    invalid_cases = {
        "0": ("[1,0]", "labels_missing"),
        "1": ({"a": [1]}, "labels_missing"),
        "2": ([True, False], "labels_missing"),
        "3": (["1", "0"], "labels_missing"),
        "4": ([1], "labels_length"),
        "5": ([1, None], "labels_value"),
        "6": ([1, 0.5], "labels_value"),
        "-7": ([1, 0], "id_invalid"),
        "8\n": ([1, 0], "id_invalid"),
        "٩": ([1, 0], "id_invalid"),
        str(LARGEST_ID + 1): ([1, 0], "id_invalid"),
    }
    entries = {key: value for key, (value, _) in invalid_cases.items()} | {
        "010": [1.0, 0]
    }
    parsed = parse_class_maps(
        shards("body string", json.dumps(entries, indent=2)), width=2
    )
    assert collect_sorted_rows(parsed.accepted) == [(0, 10, [1.0, 0.0])]
    actual = {row.entry.split(":")[0]: row.reason for row in parsed.rejected.collect()}
    assert actual == {key: reason for key, (_, reason) in invalid_cases.items()}


def test_id_map_index_must_be_non_negative_integer(shards):
    indexes = [0, LARGEST_ID, -1, None, 1.5, "3", True, [4], LARGEST_ID + 1]
    parsed = parse_id_maps(shards("body string", json.dumps(dict(enumerate(indexes)))))
    assert collect_sorted_rows(parsed.accepted) == [(0, 0, 0), (0, 1, LARGEST_ID)]
    assert collect_sorted_rows(parsed.rejected, "reason") == [("index_invalid",)] * 7


def test_feature_lines_preserve_sign_and_precision(shards):
    lines = (
        '"7";[-12.345,1e-05,3]',
        " \t8 ;\f[ 1E+2 ,\v-0.0, 12345678901234567890123 ] \r",
    )
    assert collect_sorted_rows(
        parse_feature_lines(shards("line string", *lines), 3).accepted
    ) == [
        (0, 7, [-12.345, 1e-05, 3.0]),
        (1, 8, [100.0, 0.0, 12345678901234567890123.0]),
    ]


def test_invalid_feature_lines_are_rejected_entirely(shards):
    invalid_numbers = (
        "nan",
        "-inf",
        "+1",
        "01",
        "1.",
        ".5",
        "1 2",
        "",
        "0x1",
        "1d",
        "[1]",
        '"1"',
    )
    malformed = ["", "7", "7;[1,2", "7;[1,2] x", "7;[1,2];", "7;;[1,2]", "7;[1,2][3]"]
    lines_by_reason = {
        "line_malformed": malformed + [f"7;[1,{number}]" for number in invalid_numbers],
        "id_invalid": [
            f"{key};[1,2]" for key in ("", "x7", '"7', '7"', "-7", "7 7", 2**63)
        ],
        "features_length": ["7;[]", "7;[1]", f"7;{[1.5] * 100_000}"],
        "features_value": ["7;[1,1e999]", "7;[1,NaN]", "7;[1,null]"],
    }
    expected = sorted(
        (line, reason) for reason, lines in lines_by_reason.items() for line in lines
    )
    parsed = parse_feature_lines(shards("line string", *dict(expected)), 2)
    assert collect_sorted_rows(parsed.rejected, "entry", "reason") == expected


def test_feature_text_round_trip_is_bit_exact(spark, output):
    values = np.frombuffer(np.random.default_rng(1).bytes(8 * 5000), np.float64)
    extremes = [
        5e-324,
        2.2250738585072014e-308,
        1.7976931348623157e308,
        -0.0,
        2e23,
        0.1 + 0.2,
    ]
    vectors = np.concatenate([extremes, values[np.isfinite(values)]])[:4000].reshape(
        -1, 4
    )
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )
    write_feature_lines(df, output)
    write_feature_lines(df, output)
    actual = [
        features
        for _, features in collect_sorted_rows(
            read_feature_folder(output, Widths(features=4))
        )
    ]
    assert np.array(actual).tobytes() == vectors.tobytes()


def test_supported_matrix_formats_upcast_losslessly(shards):
    values = np.array([[0.1, -2.5], [np.nan, 1.0], [1e-30, 3.0]])
    formats = [
        (dtype, (major, 0))
        for dtype in ("<f4", ">f4", "<f8", ">f8")
        for major in (1, 2)
    ]
    files = shards(
        "matrix binary",
        *(to_npy_bytes(values.astype(dtype), version) for dtype, version in formats),
    )
    decoded = validate_matrices(decode_matrices(files))
    expected = [
        (shard, row, values.astype(dtype)[row].tolist())
        for shard, (dtype, _) in enumerate(formats)
        for row in (0, 2)
    ]
    assert_rows_equal(decoded.accepted, expected, tolerance=0)
    assert set(collect_sorted_rows(decoded.rejected, "entry", "reason")) == {
        ("row 1", "features_value")
    }


def test_invalid_matrices_yield_only_a_rejection_reason(shards):
    valid = to_npy_bytes(np.ones((3, 2)))
    pickled = io.BytesIO()
    np.save(pickled, np.array([[{}]]), allow_pickle=True)
    reason_by_content = {
        None: "file_missing",
        b"": "header_invalid",
        valid[:20]: "header_invalid",
        valid.replace(b"}", b"("): "header_invalid",
        valid.replace(b"(3, 2)", b"(3,-2)"): "header_invalid",
        to_npy_bytes(np.ones((3, 2)), (3, 0)): "header_invalid",
        valid[:-1]: "cut_off",
        to_npy_bytes(np.ones(3)): "not_two_dimensional",
        to_npy_bytes(np.asfortranarray(np.ones((3, 2)))): "column_major",
        to_npy_bytes(np.ones((3, 2), np.int64)): "not_float",
        to_npy_bytes(np.ones((3, 2), np.float16)): "not_float",
        pickled.getvalue(): "not_float",
    }
    decoded = validate_matrices(
        decode_matrices(shards("matrix binary", *reason_by_content))
    )
    assert collect_sorted_rows(decoded.rows, "shard_id", "reason") == list(
        enumerate(reason_by_content.values())
    )


def test_merge_node_entries_deduplicates_and_rejects_conflicts(spark):
    nodes = [(1, False, None), (1, False, None), (2, False, None), (2, False, False)]
    merged = merge_node_entries(
        create_small_df(spark, nodes, "id bigint, test boolean, val boolean"),
        create_small_df(
            spark,
            [(1, [0.0]), (1, [-0.0]), (3, [1.0]), (3, [2.0]), (3, [1.0])],
            "id bigint, features array<double>",
        ),
        create_small_df(
            spark,
            [(4, [0.0]), (4, [1.0]), (5, [1.0])],
            "id bigint, labels array<double>",
        ),
    )
    assert collect_sorted_rows(merged.accepted) == [
        (1, True, False, None, [0.0], None),
        (5, False, None, None, None, [1]),
    ]
    assert collect_sorted_rows(merged.rejected, "entry", "reason") == [
        ("2", "flags_conflict"),
        ("3", "features_conflict"),
        ("4", "labels_conflict"),
    ]
