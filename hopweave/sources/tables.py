"""Schemas and readers for the Parquet tables in a data folder, each named ``<table>.parquet``."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hopweave.errors import ConfigurationError, MissingInputError
from hopweave.model import Widths
from hopweave.storage import Location

SCHEMAS = {
    "graph_files": "shard_id bigint, body string",
    "class_map_files": "shard_id bigint, body string",
    "matrix_files": "shard_id bigint, id_map string, matrix binary",
    "feature_lines": "shard_id bigint, line string",
    "graph_nodes": "id bigint, test boolean, val boolean",
    "graph_links": "src bigint, dst bigint, seen_at timestamp",
    "node_features": "id bigint, features array<double>",
    "node_labels": "id bigint, labels array<double>",
    "feature_updates": "update_id bigint, id bigint, features array<double>, updated_at timestamp",
    "collection_nodes": "graph_id bigint, id bigint, features array<double>, labels array<double>",
    "collection_edges": "graph_id bigint, src bigint, dst bigint",
    "completed_graphs": "graph_id bigint, completed_at timestamp",
    "model_weights": "model_name string, i int, w array<double>",
}

# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_MICRO_BATCH = 256 * 2**30


def table_location(folder: Location, name: str) -> Location:
    """Return the table's location, which may be a single file or a folder of files."""
    return folder / f"{name}.parquet"


def has_table(folder: Location, name: str) -> bool:
    """Return whether the table exists in the folder."""
    return table_location(folder, name).exists()


def read_table(folder: Location, name: str) -> DataFrame:
    """Read the table's current contents with its declared schema."""
    if not has_table(folder, name):
        raise MissingInputError(
            f"there is no table {table_location(folder, name).path}"
        )
    return table_location(folder, name).read_table(SCHEMAS[name])


def stream_table(folder: Location, name: str) -> DataFrame:
    """Read the table as a stream of its existing files and any that are added later."""
    reader = file_stream_reader(folder.spark).schema(SCHEMAS[name])
    # Spark rejects a single file path as a streaming source, but accepts a glob that matches it.
    return reader.parquet(f"{folder.pattern}/{name}.parque[t]")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_MICRO_BATCH, maxFileAge="36500d"
    )


def read_widths(folder: Location) -> Widths:
    """Read the vector widths from ``widths.json``, or return the defaults if it is missing."""
    widths_file = folder / "widths.json"
    try:
        return Widths(**widths_file.read_json()) if widths_file.exists() else Widths()
    except TypeError as error:
        raise ConfigurationError(
            f"{widths_file.path} must state features and labels as JSON"
        ) from error


def write_widths(folder: Location, widths: Widths) -> None:
    """Write the vector widths of the folder's tables to ``widths.json``."""
    (folder / "widths.json").write_json(asdict(widths))
