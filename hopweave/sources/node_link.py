"""Parse node-link JSON: ``{"nodes": [{"id", "test", "val"}], "links": [{"source", "target"}]}``.

Every function takes one row per document, with its ``shard_id`` and its JSON text in ``body``.
Fields are matched by exact name and others are ignored, so reverse links are never added. Elements
are cast only after their array is exploded, so a malformed one does not invalidate the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.parsing import (
    optimization_barrier,
    strict_cast,
    parse_json_object,
)
from hopweave.sources.checked import Checked, file_error_reason

# Output columns for each JSON array, as (column name, JSON field, data type).
COLUMNS = {
    "nodes": [
        ("id", "id", "bigint"),
        ("test", "test", "boolean"),
        ("val", "val", "boolean"),
    ],
    "links": [("src", "source", "bigint"), ("dst", "target", "bigint")],
}

# Null checks for each JSON array, as (rejection reason, required columns).
REQUIRED_FIELDS = {
    "nodes": ("id_missing", ["id"]),
    "links": ("end_missing", ["src", "dst"]),
}


def describe_documents(files: DataFrame) -> DataFrame:
    """Return each document's parse ``status`` and, if ok, its ``node_count`` and ``link_count``."""

    def count_elements(array_name: str) -> Column:
        size = F.coalesce(F.array_size(array_name), F.lit(0))
        return F.when(F.isnull("problem"), size.cast("bigint"))

    status = F.coalesce(F.substring_index("problem", "_", -1), F.lit("ok"))
    return _parse_json(files, *COLUMNS).select(
        "shard_id",
        status.alias("status"),
        count_elements("nodes").alias("node_count"),
        count_elements("links").alias("link_count"),
    )


def parse_nodes(files: DataFrame) -> Checked:
    """Parse nodes into ``shard_id``, ``id``, ``test`` and ``val``.

    Nodes without an ID are rejected. Duplicates are kept.
    """
    return _explode_arrays("graph_nodes", files, "nodes")


def parse_links(files: DataFrame) -> Checked:
    """Parse links into ``shard_id``, ``src`` and ``dst``.

    Links with a missing endpoint are rejected. Duplicates are kept.
    """
    return _explode_arrays("graph_links", files, "links")


def parse_documents(files: DataFrame) -> Checked:
    """Parse nodes and links in one pass. Each accepted row has either an ``id`` or a ``src``."""
    return _explode_arrays("graph", files, *COLUMNS)


def _parse_json(files: DataFrame, *array_names: str) -> DataFrame:
    fields_ddl = ", ".join(
        f"{array_name}: array<variant>" for array_name in array_names
    )
    parsed = parse_json_object(F.col("body"), f"struct<{fields_ddl}, seal: variant>")
    file_error = file_error_reason(F.col("body"), F.col("parsed.content"))
    return files.withColumn("parsed", optimization_barrier(parsed)).select(
        "shard_id", "parsed.content.*", "parsed.partial", file_error.alias("problem")
    )


def _explode_arrays(source: str, files: DataFrame, *array_names: str) -> Checked:
    """Return one row per array element, plus a rejected row per file that did not fully parse."""
    file_error = F.coalesce("problem", F.when(F.col("partial"), "array_invalid"))
    error_placeholder = F.when(
        file_error.isNotNull(), F.array(F.lit(None).cast("variant"))
    )
    arrays_by_name = F.map_from_arrays(
        F.lit([*array_names, "file"]), F.array(*array_names, error_placeholder)
    )
    elements_df = (
        _parse_json(files, *array_names)
        .select(
            "shard_id",
            file_error.alias("problem"),
            F.explode(arrays_by_name).alias("part", "all"),
        )
        .select("shard_id", "problem", "part", F.explode("all").alias("element"))
    )

    part, columns = F.col("part"), {}
    reason = F.when(part == "file", F.col("problem"))
    for array_name in array_names:
        for column_name, field, data_type in COLUMNS[array_name]:
            value = F.try_variant_get("element", f"$.{field}", "variant")
            columns[column_name] = F.when(
                part == array_name, strict_cast(value, data_type)
            )
        missing_reason, required_columns = REQUIRED_FIELDS[array_name]
        for column_name in required_columns:
            reason = reason.when(
                (part == array_name) & F.isnull(column_name), missing_reason
            )
    elements_df = elements_df.withColumns(columns)
    return Checked.of(
        source, elements_df, ["shard_id", *columns], reason, F.to_json("element")
    )
