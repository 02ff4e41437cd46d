"""Tables maintained incrementally from a link stream. Each job runs and then returns its table.

Each micro-batch is aggregated to one row per key and upserted into the table. Every merge is a sum,
minimum, maximum or weighted mean, so late data and micro-batch boundaries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import vector_sum
from hopweave.model import Widths
from hopweave.operators.edges import ENDPOINT_COLUMNS, drop_incomplete_links
from hopweave.operators.graph import (
    Graph,
    join_endpoint_attributes,
    prefilter_to_endpoints,
)
from hopweave.operators.neighbors import neighbor_sum, sum_to_mean
from hopweave.operators.profiles import count_daily_links_by_kind
from hopweave.operators.skew import ensure_min_parallelism
from hopweave.sources.checked import QUARANTINE_SCHEMA
from hopweave.sources.merged_table import MergedTable
from hopweave.sources.node_link import parse_links
from hopweave.storage import Location, materialize
from hopweave.streaming.runner import BatchLog, StreamRunner


def document_edge_table(folder: Location) -> MergedTable:
    """Return the table of distinct edges, each with its link count and lowest shard ID."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*ENDPOINT_COLUMNS).agg(
            F.sum("link_count").alias("link_count"),
            F.min("first_shard_id").alias("first_shard_id"),
        )

    schema = "src bigint, dst bigint, link_count bigint, first_shard_id bigint"
    return MergedTable(folder / "edges", schema, merge)


def ingest_documents(documents: DataFrame, runner: StreamRunner) -> DataFrame:
    """Count links per edge in a stream of node-link documents, quarantining malformed input."""
    table = document_edge_table(runner.folder)
    quarantine = BatchLog(runner.folder / "quarantine", QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links = parse_links(ensure_min_parallelism(batch_df)).stored()
        quarantine.append(batch_id, links.rejected)
        counts_df = links.accepted.selectExpr(
            *ENDPOINT_COLUMNS, "1 AS link_count", "shard_id AS first_shard_id"
        )
        table.commit(batch_id, table.merge(counts_df))

    runner.run(documents, process_batch)
    return table.read()


def split_edge_table(folder: Location) -> MergedTable:
    """Return the table of edges per split, with their first-seen and last-seen timestamps."""

    def merge(df: DataFrame) -> DataFrame:
        return _aggregate_seen_range(df, "split", *ENDPOINT_COLUMNS)

    schema = "split string, src bigint, dst bigint, first_seen timestamp, last_seen timestamp"
    return MergedTable(folder / "edges", schema, merge)


def ingest_split_edges(
    links: DataFrame, vertices: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Route incoming links to every ``split`` that contains both of their endpoints."""
    table = split_edge_table(runner.folder)
    split_vertices_df = materialize(vertices.select("split", "id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamp_columns = {
            "first_seen": F.col("seen_at"),
            "last_seen": F.col("seen_at"),
        }
        edges_df = _aggregate_seen_range(
            drop_incomplete_links(batch_df).withColumns(timestamp_columns),
            *ENDPOINT_COLUMNS
        )
        split_graphs = Graph(
            prefilter_to_endpoints(split_vertices_df, batch_df),
            batch_df,
            keys=("split",),
        )
        table.commit(batch_id, join_endpoint_attributes(split_graphs, edges_df, []))

    runner.run(links, process_batch)
    return table.read()


def neighbor_mean_table(folder: Location, widths: Widths) -> MergedTable:
    """Return the table of in-degree and neighbor mean for each vertex with an incoming edge."""

    def merge(df: DataFrame) -> DataFrame:
        weighted_sum = vector_sum(
            "nbr_mean", widths.features, weight="in_degree"
        ).alias("nbr_sum")
        sums_df = df.groupBy("id").agg(
            F.sum("in_degree").alias("in_degree"), weighted_sum
        )
        return sum_to_mean(sums_df, widths.features)

    schema = "id bigint, in_degree bigint, nbr_mean array<double>"
    return MergedTable(folder / "neighbor_means", schema, merge)


def maintain_neighbor_means(
    links: DataFrame, vertices: DataFrame, widths: Widths, runner: StreamRunner
) -> DataFrame:
    """Deduplicate incoming links and update the neighbor mean of each new edge's destination."""
    table = neighbor_mean_table(runner.folder, widths)

    def process_batch(new_edges_df: DataFrame, batch_id: int) -> None:
        graph = Graph(
            prefilter_to_endpoints(vertices, new_edges_df),
            new_edges_df,
            widths,
            distinct_links=True,
        )
        table.commit(batch_id, sum_to_mean(neighbor_sum(graph), widths.features))

    runner.run_once_per(
        ENDPOINT_COLUMNS,
        drop_incomplete_links(links).select(*ENDPOINT_COLUMNS),
        process_batch,
    )
    return table.read()


def daily_link_table(folder: Location) -> MergedTable:
    """Return the table of link counts per day and kind."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "kind").agg(F.sum("link_count").alias("link_count"))

    return MergedTable(
        folder / "daily_links", "day date, kind string, link_count bigint", merge
    )


def maintain_daily_link_counts(
    links: DataFrame, nodes: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Count incoming links by event date and by ``kind``, their category under the node split."""
    table = daily_link_table(runner.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id,
            count_daily_links_by_kind(
                prefilter_to_endpoints(nodes, batch_df), batch_df
            ),
        )

    runner.run(links, process_batch)
    return table.read()


def _aggregate_seen_range(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
