"""Parse JSON objects keyed by node id: class maps (id to labels) and id maps (id to matrix row).

Both parsers take one row per file, with its ``shard_id`` and its text as ``body``. Values are cast
only after the object is exploded, so that one invalid entry does not invalidate the whole file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.parsing import (
    optimization_barrier,
    strict_cast,
    parse_id,
    parse_json_object,
    parse_vector,
)
from hopweave.functions.vectors import label_validation_error
from hopweave.sources.checked import Checked, file_error_reason


def parse_class_maps(files: DataFrame, width: int) -> Checked:
    """Parse entries into ``shard_id``, ``id`` and ``labels``, requiring ``width`` binary labels."""
    labels = optimization_barrier(parse_vector(F.to_json("value")))
    entries = _explode_entries(files).withColumn("labels", labels)
    return _validate_entries(
        "class_map", entries, "labels", label_validation_error(F.col("labels"), width)
    )


def parse_id_maps(files: DataFrame) -> Checked:
    """Parse entries into ``shard_id``, ``id`` and ``row_idx``, a non-negative integer."""
    entries = _explode_entries(files).withColumn(
        "row_idx", strict_cast(F.col("value"), "bigint")
    )
    index_error = F.when(F.isnull("row_idx") | (F.col("row_idx") < 0), "index_invalid")
    return _validate_entries("id_map", entries, "row_idx", index_error)


def _explode_entries(files: DataFrame) -> DataFrame:
    """Return one row per entry, plus one row with ``problem`` set for each unreadable file."""
    entries = optimization_barrier(
        parse_json_object(F.col("body"), "map<string, variant>")["content"]
    )
    return (
        files.withColumn("entries", entries)
        .withColumn("problem", file_error_reason(F.col("body"), F.col("entries")))
        .filter(F.isnotnull("problem") | (F.size("entries") > 0))
        .select("shard_id", "problem", F.explode_outer("entries"))
        .withColumn("id", parse_id(F.col("key")))
    )


def _validate_entries(
    source: str, entries: DataFrame, column: str, value_error: Column
) -> Checked:
    reason = F.coalesce("problem", F.when(F.isnull("id"), "id_invalid"), value_error)
    entry = F.concat(
        "key", F.lit(": "), F.coalesce(F.col("value").cast("string"), F.lit("null"))
    )
    return Checked.of(source, entries, ["shard_id", "id", column], reason, entry)
