"""Test edge operators against set operations, and connected components against breadth-first search."""

from collections import Counter

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hopweave.operators import edges
from hopweave.operators.components import connected_components
from hopweave.operators.graph import Graph
from hopweave.plans import graphs
from hopweave.session import create_small_df
from hopweave.sources.graph_store import GraphStore
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_sorted_rows

EDGES_SCHEMA = "src bigint, dst bigint"
ENDPOINT_STRATEGY = st.none() | st.integers(0, 5)
LINKS_STRATEGY = st.lists(
    st.tuples(ENDPOINT_STRATEGY, ENDPOINT_STRATEGY), min_size=10, max_size=40
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(LINKS_STRATEGY, LINKS_STRATEGY)
@example([], [(1, 1)])
def test_edge_operators_match_set_operations(spark, links, other_links):
    links_df = create_small_df(spark, links, EDGES_SCHEMA)
    counts = Counter(link for link in links if None not in link)
    forward = set(counts)
    backward = {(dst, src) for src, dst in counts}
    assert collect_sorted_rows(edges.merge_parallel(links_df)) == sorted(
        (*edge, n) for edge, n in counts.items()
    )
    symmetric_df = edges.symmetrize_links(
        edges.canonicalize_links(edges.symmetrize_links(links_df)).distinct()
    )
    assert collect_sorted_rows(symmetric_df) == sorted(forward | backward)
    assert collect_sorted_rows(edges.find_reciprocal_edges(links_df)) == sorted(
        forward & backward
    )
    intersection_df = edges.intersect_edges(
        edges.reverse_links(links_df),
        create_small_df(spark, other_links, EDGES_SCHEMA)["dst", "src"],
    )
    assert collect_sorted_rows(intersection_df) == sorted(backward & set(other_links))


def test_split_into_graphs(spark, data, output):
    data_dir, tables = data
    expected_vertices, expected_edges = [], []
    for split in brute_force.SPLIT_PREDICATES:
        graph = brute_force.build_split_graph(tables, split)
        component_rows = sorted(brute_force.pieces(graph))
        expected_vertices += [(split, *vertex) for vertex in component_rows]
        for source, target in graph.edges:
            expected_edges.append(
                (split, component_rows[source][1], graph.ids[source], graph.ids[target])
            )
    assert_rows_equal(
        graphs.split_into_graphs(spark, data_dir, output.path), expected_vertices
    )

    stored_vertices_df, stored_edges_df = GraphStore.of_pieces(output).read()
    actual_vertices = collect_sorted_rows(
        stored_vertices_df.dropna(), "split", "id", "graph_id"
    )
    assert actual_vertices == sorted(vertex[:3] for vertex in expected_vertices)
    assert collect_sorted_rows(
        stored_edges_df, "split", "graph_id", "src", "dst"
    ) == sorted(expected_edges)


def test_connected_components_handles_long_paths_stars_and_self_loops(spark):
    ids = np.random.default_rng(5).permutation(1200).tolist()
    links = [(ids[n], ids[n + 1]) for n in range(1000) if n != 600]
    links += [(ids[n], ids[1001]) for n in range(1002, 1150)] + [(ids[1150], ids[1150])]
    reference_graph = brute_force.graph_of(dict.fromkeys(ids, ([], [])), links)
    spark_graph = Graph(spark.range(1200), create_small_df(spark, links, EDGES_SCHEMA))
    components_df = connected_components(spark_graph)
    assert_rows_equal(components_df, brute_force.pieces(reference_graph))
