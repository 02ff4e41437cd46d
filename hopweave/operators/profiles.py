"""Exact statistics and data quality metrics for profiling a graph before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import BITS_PER_WORD, all_finite, bit_counts, pack_bits
from hopweave.operators.edges import (
    count_links_by_direction,
    canonicalize_links,
    merge_parallel,
)
from hopweave.operators.graph import (
    Graph,
    join_endpoint_attributes,
    triplets,
    with_degrees,
)
from hopweave.storage import materialize

MICROSECONDS_PER_DAY = 86_400_000_000


def link_profile(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Count null-endpoint links, self-loops, and parallel, dangling and one-way edges in one row."""
    graph = Graph(
        nodes.select("id", F.lit(True).alias("known")), canonicalize_links(links)
    )
    pairs = join_endpoint_attributes(
        graph, count_links_by_direction(links), ["known"], "left"
    )

    def count_directions_above(threshold: int) -> Column:
        return F.expr(f"int(forward > {threshold}) + int(backward > {threshold})")

    def sum_where(value: Column, condition: str = "true") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), value)), F.lit(0))

    edges = count_directions_above(0)
    null_end_rows = F.lit(links.filter("src IS NULL OR dst IS NULL").count()).cast(
        "bigint"
    )
    profile = pairs.agg(
        (sum_where(F.expr("forward + backward")) + null_end_rows).alias("link_rows"),
        null_end_rows.alias("null_end_rows"),
        sum_where(edges).alias("edge_count"),
        sum_where(edges, "src = dst").alias("self_loops"),
        sum_where(count_directions_above(1)).alias("parallel_edges"),
        sum_where(edges, "src_known IS NULL OR dst_known IS NULL").alias(
            "dangling_edges"
        ),
        sum_where(edges, "src != dst AND least(forward, backward) = 0").alias(
            "one_way_edges"
        ),
    )
    return profile.withColumn("is_undirected", F.col("one_way_edges") == 0)


def classify_endpoints(nodes: DataFrame, links: DataFrame, df: DataFrame) -> DataFrame:
    """Add each endpoint's split membership to link-derived rows as ``src_class`` and ``dst_class``."""
    node_class = (
        F.when(F.expr("test AND val"), "both")
        .when(F.col("test"), "test")
        .when(F.col("val"), "val")
        .when(F.expr("NOT test AND NOT val"), "train")
        .otherwise("unflagged")
    )
    graph = Graph(nodes.select("id", node_class.alias("class")), links)
    classified = join_endpoint_attributes(graph, df, ["class"], "left")
    return classified.fillna("unknown", ["src_class", "dst_class"])


def count_cross_split_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``link_count`` and ``edge_count`` for each pair of source and target class."""
    edges = classify_endpoints(nodes, links, merge_parallel(links))
    return edges.groupBy("src_class", "dst_class").agg(
        F.sum("link_count").alias("link_count"), F.count("*").alias("edge_count")
    )


def count_daily_links_by_kind(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Count links per UTC ``day`` and ``kind``, which indicates whether splitting retains them."""
    micros = F.unix_micros("seen_at")
    day_start_micros = micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))
    day = F.date_from_unix_date((day_start_micros / MICROSECONDS_PER_DAY).cast("int"))
    dated_links = links.filter("seen_at IS NOT NULL").select(
        day.alias("day"), "src", "dst"
    )

    def endpoints_in(*classes: str) -> Column:
        return F.col("src_class").isin(*classes) & F.col("dst_class").isin(*classes)

    kind = (
        F.when(F.expr("src IS NULL OR dst IS NULL"), "null_end")
        .when(F.expr("'unknown' IN (src_class, dst_class)"), "dangling")
        .when(
            endpoints_in("train")
            | endpoints_in("val", "both")
            | endpoints_in("test", "both"),
            "within_split",
        )
        .otherwise("outside_split")
    )
    by_kind = classify_endpoints(nodes, links, dated_links).groupBy(
        "day", kind.alias("kind")
    )
    return by_kind.agg(F.count("*").alias("link_count"))


def describe_collection(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count nodes, edges, self-loops, finite-feature nodes and positive labels per ``graph_id``."""
    positive_label_count = F.array_size("labels") - F.array_size(
        F.array_remove("labels", 1.0)
    )
    node_counts = nodes.groupBy("graph_id").agg(
        F.count("*").alias("node_count"),
        F.count_if(all_finite(F.col("features"))).alias("finite_node_count"),
        F.sum(positive_label_count).alias("positive_label_count"),
    )
    edge_counts = edges.groupBy("graph_id").agg(
        F.count("*").alias("edge_count"),
        F.count_if(F.expr("src = dst")).alias("self_loop_count"),
    )
    count_prefixes = ["node", "edge", "self_loop", "finite_node", "positive_label"]
    joined = node_counts.join(edge_counts, "graph_id", "full").fillna(0)
    return joined.select("graph_id", *(f"{prefix}_count" for prefix in count_prefixes))


def degree_distribution(graph: Graph) -> DataFrame:
    """Count vertices per ``direction`` (in or out) and ``degree``, including degree 0."""
    graph = graph.outline()
    degrees = with_degrees(graph.vertices, graph.edges(), graph.keys)
    degree_columns = [F.col("in_degree").alias("in"), F.col("out_degree").alias("out")]
    unpivoted = degrees.unpivot(list(graph.keys), degree_columns, "direction", "degree")
    return unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("vertex_count"))


def label_edge_agreement(graph: Graph) -> DataFrame:
    """Compute the ``positive_rate`` and edge homophily of each label ``k``.

    ``agreement`` is the fraction of edges, excluding self-loops, whose endpoints agree on the label;
    ``chance`` is the fraction expected for independent vertices. Labels are bit-packed before the
    joins, so only a few words are shuffled per edge.
    """
    num_labels = graph.widths.labels
    bits = pack_bits("labels", num_labels).alias("bits")
    packed_labels = materialize(graph.vertices.select(*graph.vertex_key, bits))
    edges = triplets(graph.with_vertices(packed_labels), ["bits"]).filter("src != dst")

    label_words = packed_labels.select(F.posexplode("bits").alias("word", "bits"))
    mismatch_words = edges.select(
        F.posexplode("src_bits").alias("word", "bits"), "dst_bits"
    ).select("word", F.expr("bits ^ dst_bits[word]").alias("bits"))
    rates = _bit_frequencies(label_words, "rate").join(
        _bit_frequencies(mismatch_words, "differing"), "k", "left"
    )
    return rates.filter(F.col("k") < num_labels).select(
        "k",
        F.col("rate").alias("positive_rate"),
        F.expr("rate * rate + (1 - rate) * (1 - rate)").alias("chance"),
        F.expr("1 - differing").alias("agreement"),
    )


def _bit_frequencies(words: DataFrame, output_column: str) -> DataFrame:
    """Compute the fraction of packed vectors that have each bit ``k`` set."""
    per_word = words.groupBy("word").agg(
        bit_counts("bits").alias("ones"), F.count("*").alias("n")
    )
    per_bit = per_word.select("word", "n", F.posexplode("ones").alias("bit", "ones"))
    return per_bit.selectExpr(
        f"word * {BITS_PER_WORD} + bit AS k", f"ones / n AS {output_column}"
    )
