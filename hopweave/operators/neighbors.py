"""Neighborhood aggregation, the model's only pass over the edges.

Each edge is joined to its source's vector, and the vectors are summed per target. A task buffers one
sum per distinct target, so on a large graph the vectors are repartitioned by target, with a
partition count that scales with the links and vertices. Vectors sent to a hot target are
pre-aggregated map-side, so it receives one row per task rather than one per neighbor.
Targets are not validated per edge: the join back to the vertices drops the unmatched ones.
That join reuses the partitioning of the aggregation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.functions.vectors import divide_vector, vector_sum, append_bias, zeros
from hopweave.model import Layout, Model
from hopweave.operators.graph import Graph
from hopweave.operators.skew import spread, vector_join
from hopweave.storage import materialize


def aggregate_neighbors(graph: Graph) -> DataFrame:
    """Compute ``in_degree`` and ``nbr_sum`` per target ``id``, including ids that are not vertices."""
    return _sum_neighbor_features(graph, _summing_tasks(graph))


def _summing_tasks(graph: Graph) -> int | None:
    """Return the larger of the link and vertex task counts, or None to use the default shuffle."""
    return max(filter(None, (graph.link_tasks, graph.vertex_tasks())), default=None)


def _sum_neighbor_features(graph: Graph, tasks: int | None) -> DataFrame:
    target_key = [*graph.keys, "dst"]

    def sum_by_target(rows: DataFrame) -> DataFrame:
        return rows.groupBy(target_key).agg(
            F.sum("in_degree").alias("in_degree"),
            vector_sum("nbr_sum", graph.widths.features).alias("nbr_sum"),
        )

    source_features = graph.vertices.select(*graph.vertex_key, "features")
    messages = graph.from_sources(source_features, tasks).select(
        *target_key, F.lit(1).alias("in_degree"), F.col("features").alias("nbr_sum")
    )
    if tasks and graph.hubs("dst").hashes_by_slices:
        is_hot_target = graph.hubs("dst").slices() > 1
        messages = messages.filter(~is_hot_target).unionByName(
            sum_by_target(messages.filter(is_hot_target))
        )
    return sum_by_target(spread(messages, target_key, tasks)).withColumnRenamed(
        "dst", "id"
    )


def _join_neighbor_sums(
    targets: DataFrame, graph: Graph, how: str = "inner"
) -> DataFrame:
    tasks = _summing_tasks(graph)
    return vector_join(
        targets, _sum_neighbor_features(graph, tasks), graph.vertex_key, tasks, how
    )


def neighbor_sum(graph: Graph) -> DataFrame:
    """Compute ``in_degree`` and ``nbr_sum`` for every vertex with an incoming edge."""
    return _join_neighbor_sums(graph.vertices.select(graph.vertex_key), graph)


def neighbor_mean(graph: Graph, targets: DataFrame | None = None) -> DataFrame:
    """Return the vertices with ``in_degree`` and ``nbr_mean`` (zeros if there are no neighbors).

    If given, ``targets`` replaces the vertices in the result and must be materialized, with one row
    per id. Only the vectors of the targets' neighbors are then shuffled.
    """
    if targets is None:
        return _neighbor_means_for_targets(graph.vertices, graph)
    return _neighbor_means_for_targets(targets, graph.leading_to(targets))


def _neighbor_means_for_targets(targets: DataFrame, graph: Graph) -> DataFrame:
    return sum_to_mean(
        _join_neighbor_sums(targets, graph, "left"), graph.widths.features
    )


def sum_to_mean(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``nbr_sum`` with ``nbr_mean``. Rows without neighbors get degree 0 and a zero vector."""
    mean = F.coalesce(divide_vector("nbr_sum", F.col("in_degree")), zeros(width))
    columns = {"in_degree": F.coalesce("in_degree", F.lit(0)), "nbr_mean": mean}
    return rows.withColumns(columns).drop("nbr_sum")


def neighbor_mean_with_bias() -> Column:
    """Return the neighbor mean of ``[features, 1]``, whose last element is 0 without neighbors."""
    return F.concat("nbr_mean", F.array((F.col("in_degree") > 0).cast("double")))


def with_model_input(rows: DataFrame, layout: Layout) -> DataFrame:
    """Assemble ``features`` and ``nbr_mean`` into the model input ``h`` and drop both columns."""
    if layout is Layout.TWO_BIAS:
        model_input = F.concat(append_bias("features"), neighbor_mean_with_bias())
    else:
        model_input = F.concat("features", append_bias("nbr_mean"))
    return rows.withColumn("h", model_input).drop("features", "nbr_mean")


def layer_inputs(
    graph: Graph, layout: Layout = Layout.TWO_BIAS, targets: DataFrame | None = None
) -> DataFrame:
    """Return the vertices, or only ``targets``, with ``in_degree`` and the model input ``h``."""
    return with_model_input(neighbor_mean(graph, targets), layout)


def adapt_graph_to_model(model: Model, graph: Graph) -> Graph:
    """Validate the graph's vector widths, and symmetrize its links if the model is undirected."""
    model.require_fit(graph.widths)
    return graph.undirected() if model.undirected else graph


def build_model_inputs(
    model: Model, graph: Graph, targets: DataFrame | None = None
) -> DataFrame:
    """Build layer inputs in the model's layout, raising if it is incompatible with the graph."""
    return layer_inputs(adapt_graph_to_model(model, graph), model.layout, targets)


def multi_hop_mean(graph: Graph, hops: int) -> DataFrame:
    """Compute each vertex's ``state`` per ``hop`` as the neighbor mean of the previous states."""
    if hops < 1:
        raise ConfigurationError(f"the number of hops must be positive, not {hops}")
    graph = graph.outline("features").settled()
    vertex_ids = graph.vertices.select(graph.vertex_key)
    states = []
    for hop in range(1, hops + 1):
        means = (
            _neighbor_means_for_targets(vertex_ids, graph)
            .drop("in_degree")
            .withColumnRenamed("nbr_mean", "features")
        )
        graph = graph.with_vertices(means if hop == hops else materialize(means))
        columns = F.lit(hop).alias("hop"), F.col("features").alias("state")
        states.append(graph.vertices.select(*graph.vertex_key, *columns))
    return reduce(DataFrame.unionByName, states)
