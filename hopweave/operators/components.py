"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every vertex merges into the member of its neighborhood with the lowest random
priority. This removes a constant fraction of the vertices for any graph shape, so even a long chain
needs only logarithmically many iterations. Hubs always get the lowest priority, so they absorb all
their neighbors at once. Neighborhoods are reduced by partial aggregation and never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.hashing import fast_uniform
from hopweave.operators.edges import ENDPOINT_COLUMNS, canonicalize_links
from hopweave.operators.graph import Graph, join_endpoint_attributes
from hopweave.operators.skew import (
    compact_partitions,
    find_hot_keys,
    salted_lookup_join,
    disable_broadcast,
)
from hopweave.storage import Location, ScratchFolder, materialize


def connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with its component's minimum id (``graph_id``) and size (``graph_size``).

    The graph must be ``settled``. Edge direction is ignored.
    """
    vertex_key = graph.vertex_key
    component_key = [*graph.keys, "parent"]
    with ScratchFolder(graph.links.sparkSession) as scratch:
        roots = _find_roots(graph, scratch)
    components = roots.groupBy(component_key).agg(
        F.min("id").alias("least"), F.count("*").alias("size")
    )
    (hot_keys,) = find_hot_keys(roots, component_key, size=roots.count())
    # Broadcasting the roots would defeat the salting and put a large component in a single task.
    labeled = salted_lookup_join(
        roots, disable_broadcast(components), component_key, hot=hot_keys
    )
    return graph.vertices.join(labeled, vertex_key, "left").select(
        *vertex_key,
        F.coalesce(labeled["least"], "id").alias("graph_id"),
        F.coalesce(labeled["size"], F.lit(1)).alias("graph_size"),
    )


def _find_roots(graph: Graph, scratch: Location) -> DataFrame:
    """Map each non-isolated ``id`` to the root vertex of its component, as ``parent``.

    Each iteration writes its edges to a table. A checkpoint would retain Spark's size estimate,
    which every join multiplies, and after about fifteen iterations it would stall the planner.
    """
    keys, iterations = graph.keys, []
    while (edge_count := graph.links.count()) or not iterations:
        graph.find_hubs(edge_count)
        parents = materialize(
            compact_partitions(_choose_parents(graph, seed=len(iterations)), edge_count)
        )
        iterations.append((parents, edge_count))
        remaining_edges = compact_partitions(
            _contract_edges(graph.with_vertices(parents)), edge_count
        )
        graph = graph.with_links(
            (scratch / f"edges-{len(iterations)}").write_table(remaining_edges)
        )

    roots, _ = iterations.pop()
    for parents, edge_count in reversed(iterations):
        root_lookup = roots.select(
            *keys, F.col("parent").alias("root"), F.col("id").alias("parent")
        )
        (hot_keys,) = find_hot_keys(parents, [*keys, "parent"], size=edge_count)
        joined = salted_lookup_join(
            parents, root_lookup, hot_keys.columns, "left", hot_keys
        )
        roots = joined.select(*keys, "id", F.coalesce("root", "parent").alias("parent"))
        roots = materialize(compact_partitions(roots, edge_count))
    return roots


def _choose_parents(graph: Graph, seed: int) -> DataFrame:
    """Pick each non-isolated vertex's ``parent``: itself or the neighbor with lowest priority."""
    src_priority, dst_priority = (
        F.when(graph.hubs(endpoint).slices() > 1, -1).otherwise(
            fast_uniform(seed, endpoint)
        )
        for endpoint in ENDPOINT_COLUMNS
    )
    parent = F.when(src_priority < dst_priority, F.col("src")).otherwise(F.col("dst"))
    candidates = graph.links.withColumns(
        {"parent": parent, "lot": F.least(src_priority, dst_priority)}
    )
    by_vertex = candidates.withColumn(
        "id", F.explode(F.array(*ENDPOINT_COLUMNS))
    ).groupBy(graph.vertex_key)
    return by_vertex.agg(F.min_by("parent", "lot").alias("parent"))


def _contract_edges(graph: Graph) -> DataFrame:
    """Replace each endpoint with its ``parent``, then drop self-loops and duplicate edges."""
    with_parents = join_endpoint_attributes(graph, graph.links, ["parent"])
    contracted = with_parents.select(
        *graph.keys,
        *(F.col(f"{endpoint}_parent").alias(endpoint) for endpoint in ENDPOINT_COLUMNS),
    )
    return canonicalize_links(contracted.filter("src != dst")).distinct()
