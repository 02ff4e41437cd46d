"""Corpus table schemas, and shared handling of null, malformed and duplicate rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.errors import MissingInputError
from hopweave.operators.skew import broadcast_if_small
from hopweave.sources.tables import table_location
from hopweave.storage import Location, materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from a data directory."""
    table = table_location(Location(spark, data_dir), name)
    if not table.exists():
        raise MissingInputError(f"there is no table {table.path}")
    return table.read_table(SCHEMAS[name])


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and ``extra_cols`` from rows with a non-null id."""
    text = sanitized_text().alias("text")
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), text, *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose ``text`` sorts last.

    Only the id column and the rows with duplicate ids are aggregated.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*")))).alias(
        "row"
    )
    deduplicated = (
        filter_by_ids(docs, duplicate_ids, "left_semi").groupBy("doc_id").agg(max_row)
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti").union(
        deduplicated.select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join against a materialized table of ids, preserving column order."""
    lookup = broadcast_if_small(ids).alias("listed")
    return docs.alias("docs").join(
        lookup, F.col("docs.doc_id") == F.col("listed.doc_id"), how
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
