"""Operators on tables of directed links (``src`` to ``dst``) that need no vertex table.

``keys`` lists additional columns that are part of the edge key, such as ``graph_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENDPOINT_COLUMNS = ("src", "dst")


def drop_incomplete_links(links: DataFrame) -> DataFrame:
    """Drop links with a null endpoint."""
    return links.filter("src IS NOT NULL AND dst IS NOT NULL")


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, leaving the other columns unchanged."""
    return links.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit every link in both directions in a single scan. Self-loops are emitted once."""
    reverse_flags = F.when(F.col("src") == F.col("dst"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    endpoints = {
        "src": F.expr("if(_turned, dst, src)"),
        "dst": F.expr("if(_turned, src, dst)"),
    }
    return (
        links.withColumn("_turned", F.explode(reverse_flags))
        .withColumns(endpoints)
        .drop("_turned")
    )


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Drop links with a null endpoint and orient the rest so that ``src <= dst``."""
    endpoints = {
        "src": F.least(*ENDPOINT_COLUMNS),
        "dst": F.greatest(*ENDPOINT_COLUMNS),
    }
    return drop_incomplete_links(links).withColumns(endpoints)


def merge_parallel(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate links to one edge per ordered pair, with the row count as ``link_count``."""
    return (
        drop_incomplete_links(links)
        .groupBy(*keys, *ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("link_count"))
    )


def count_links_by_direction(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ``forward`` and ``backward`` links of each linked pair, with ``src <= dst``."""
    pairs = canonicalize_links(links.withColumn("_turned", F.col("src") > F.col("dst")))
    return pairs.groupBy(*keys, *ENDPOINT_COLUMNS).agg(
        F.count_if(~F.col("_turned")).alias("forward"),
        F.count_if("_turned").alias("backward"),
    )


def find_reciprocal_edges(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return edges that exist in both directions, with half the shuffle of ``intersect_edges``."""
    reciprocal = count_links_by_direction(links, keys).filter(
        "src = dst OR (forward > 0 AND backward > 0)"
    )
    return symmetrize_links(reciprocal.select(*keys, *ENDPOINT_COLUMNS))


def intersect_edges(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct edges in both tables. Duplicates are merged before the shuffle."""
    edge_key = [*keys, *ENDPOINT_COLUMNS]
    combined = left.select(*edge_key, F.lit(True).alias("_first")).unionByName(
        right.select(*edge_key, F.lit(False).alias("_first"))
    )
    in_both = (F.min("_first") != F.max("_first")).alias("_shared")
    return (
        drop_incomplete_links(combined)
        .groupBy(edge_key)
        .agg(in_both)
        .filter("_shared")
        .select(edge_key)
    )
