"""Sketch- and sample-based estimates of statistics that need a large shuffle to compute exactly."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hopweave.functions.hashing import fast_uniform
from hopweave.model import Model
from hopweave.operators.edges import ENDPOINT_COLUMNS
from hopweave.operators.graph import Graph, join_endpoint_attributes
from hopweave.operators.neighbors import (
    adapt_graph_to_model,
    aggregate_neighbors,
    layer_inputs,
    sum_to_mean,
)
from hopweave.operators.scoring import vertex_metrics
from hopweave.operators.skew import (
    top_n_per_group,
    prefilter_by_keys,
    disable_broadcast,
)
from hopweave.operators.vertices import join_vector_tables
from hopweave.session import create_small_df
from hopweave.storage import materialize

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
SKETCH_REGISTER_BITS = 15

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# The frequent-items sketch tracks this many times 1 / min_share items. Its count error is at most
# 3.5 times the row count divided by the number of tracked items.
TRACKED_ITEMS_PER_HUB = 16

# A sample is large enough once this many standard errors fit within the tolerance.
STANDARD_ERRORS = 5


def estimate_edge_counts(graph: Graph) -> DataFrame:
    """Return each graph's exact ``link_count`` and estimated distinct edge and endpoint counts."""
    links = join_endpoint_attributes(graph, graph.links, [])
    sketch_inputs = {
        "edge": F.xxhash64(*ENDPOINT_COLUMNS),
        "source": F.col("src"),
        "target": F.col("dst"),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_REGISTER_BITS)).alias(
            f"{name}_estimate"
        )
        for name, column in sketch_inputs.items()
    )
    return links.groupBy(*graph.keys).agg(F.count("*").alias("link_count"), *estimates)


def estimate_degree_quantiles(graph: Graph, per_milles: Sequence[int]) -> DataFrame:
    """Return the approximate ``in_degree`` at each ``per_mille`` quantile, with ``node_count``."""
    ids = graph.vertices.select(graph.vertex_key)
    incoming_links = graph.from_sources(ids)
    incoming_counts = incoming_links.groupBy(
        *graph.keys, F.col("dst").alias("id")
    ).count()
    degrees = ids.join(incoming_counts, graph.vertex_key, "left").fillna(0, "count")
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    summary = degrees.agg(
        F.count("*").alias("node_count"),
        F.lit(list(per_milles)).alias("per_mille"),
        F.percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
            "in_degree"
        ),
    )
    quantiles = summary.select(
        "node_count", F.inline(F.arrays_zip("per_mille", "in_degree"))
    )
    return quantiles.select("per_mille", "node_count", "in_degree")


def find_hub_nodes(links: DataFrame, min_share: float) -> DataFrame:
    """Return every target of at least ``min_share`` of the links, and none below half that share.

    Uses a fixed-size frequent-items sketch built in one pass, so the targets are never shuffled.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(TRACKED_ITEMS_PER_HUB / min_share)
    summary = links.filter("dst IS NOT NULL").agg(
        F.expr(f"approx_top_k(dst, {top_k}, {max_tracked})").alias("heaviest"),
        F.count("*").alias("total_links"),
    )
    hubs = summary.select(
        F.inline("heaviest").alias("id", "link_estimate"), "total_links"
    )
    return hubs.filter(
        F.col("link_estimate") >= 0.75 * min_share * F.col("total_links")
    )


def sampled_neighbor_mean(graph: Graph, sample_size: int, seed: int) -> DataFrame:
    """Return each vertex's exact ``in_degree``, uniform ``sample_ids`` and their ``nbr_mean``.

    Neighbors are sampled on ids only, with the limit applied before the shuffle. Only the sampled
    neighbors' vectors are shuffled.
    """
    vertex_key = graph.vertex_key
    ids = graph.outline().vertices
    incoming_links = materialize(graph.from_sources(ids).withColumnRenamed("dst", "id"))
    degrees = incoming_links.groupBy(vertex_key).agg(F.count("*").alias("degree"))
    random_order = F.xxhash64(F.lit(seed), "src", "id"), "src"
    sampled_links = top_n_per_group(
        incoming_links, vertex_key, random_order, sample_size
    )
    neighbor_lists = sampled_links.groupBy(vertex_key).agg(
        F.sort_array(F.collect_list("src")).alias("sample_ids")
    )
    samples = materialize(
        ids.join(degrees, vertex_key, "left").join(neighbor_lists, vertex_key, "left")
    )

    edges = samples.select(
        *graph.keys, F.explode("sample_ids").alias("src"), F.expr("id AS dst")
    )
    sums = aggregate_neighbors(replace(graph, links=edges, distinct_links=True))
    means = sum_to_mean(
        samples.join(disable_broadcast(sums), vertex_key, "left"), graph.widths.features
    )
    return means.select(
        *vertex_key,
        F.coalesce("degree", F.lit(0)).alias("in_degree"),
        F.coalesce("sample_ids", F.array()).alias("sample_ids"),
        "nbr_mean",
    )


def sampled_split_metrics(
    graph: Graph,
    vector_tables: Sequence[DataFrame],
    model: Model,
    loss_tolerance: float,
    accuracy_tolerance: float,
    initial_sample_size: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the loss and accuracy of each ``split`` from a uniform sample of its vertices.

    Sampled vertices keep all their neighbors. A split's sample grows until the relative error of
    the loss is within ``loss_tolerance`` and the absolute error of the accuracy is within
    ``accuracy_tolerance``.

    Sampling uses ids only. ``vector_tables`` hold the ``features`` and ``labels`` by ``id``, and
    are filtered to the sampled vertices and their neighbors.
    """
    graph = adapt_graph_to_model(model, graph).outline()
    split_sizes = dict(graph.vertices.groupBy("split").count().collect())
    rates = {split: initial_sample_size / size for split, size in split_sizes.items()}
    estimates = []
    while rates:
        scored = _score_sample(graph, vector_tables, model, rates, seed)
        stats_by_split = {row.split: row for row in scored.collect()}
        for split, rate in list(rates.items()):
            stats = stats_by_split.get(split)
            required_ratio = _required_sample_ratio(
                stats, loss_tolerance, accuracy_tolerance
            )
            if rate < 1 and required_ratio > 1:
                rates[split] = 2 * required_ratio * rate
            else:
                del rates[split]
                estimates.append(
                    (split, split_sizes[split], stats.size, stats.loss, stats.accuracy)
                )
    schema = (
        "split string, vertex_count bigint, scored_count bigint, "
        "loss_estimate double, accuracy_estimate double"
    )
    return create_small_df(graph.vertices.sparkSession, estimates, schema)


def _score_sample(
    graph: Graph,
    vector_tables: Sequence[DataFrame],
    model: Model,
    rates: Mapping[str, float],
    seed: int,
) -> DataFrame:
    """Sample each split at its rate and return the sample size and each metric's mean and stddev."""
    rate = F.create_map(*(F.lit(value) for pair in rates.items() for value in pair))[
        F.col("split")
    ]
    is_sampled = fast_uniform(seed, "id") < rate
    subgraph = build_neighborhood_subgraph(
        graph, graph.vertices.filter(is_sampled), vector_tables
    ).stored()
    scored = vertex_metrics(
        layer_inputs(subgraph, model.layout).filter(is_sampled), model.weights
    )
    return scored.groupBy("split").agg(
        F.count("*").alias("size"),
        *(F.avg(name).alias(name) for name in ("loss", "accuracy")),
        *(F.stddev(name).alias(f"{name}_spread") for name in ("loss", "accuracy")),
    )


def build_neighborhood_subgraph(
    graph: Graph, targets: DataFrame, vector_tables: Sequence[DataFrame]
) -> Graph:
    """Build the subgraph of materialized ``targets`` and their in-neighbors, with their vectors."""
    subgraph = graph.leading_to(targets)
    sources = subgraph.links.select(F.col("src").alias("id"))
    ids = materialize(sources.union(targets.select("id")).distinct())
    vertices = graph.vertices.join(ids, "id", "left_semi")
    return subgraph.with_vertices(
        join_vector_tables(
            vertices, *(prefilter_by_keys(table, ids) for table in vector_tables)
        )
    )


def _required_sample_ratio(
    stats: Row | None, loss_tolerance: float, accuracy_tolerance: float
) -> float:
    """Return the ratio of required to actual sample size; at most 1 if the tolerances are met."""
    if stats is None or stats.size < 2 or stats.loss == 0:
        return 2.0
    scaled_stddev = max(
        stats.loss_spread / (loss_tolerance * abs(stats.loss)),
        stats.accuracy_spread / accuracy_tolerance,
    )
    return (STANDARD_ERRORS * scaled_stddev) ** 2 / stats.size
