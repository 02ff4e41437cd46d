"""Readers for a graph delivery: raw input shards, stored as individual files or packed in tables.

A shard called ``NAME`` consists of ``NAME-G.json`` (nodes and links), ``NAME-class_map.json``
(labels), and features either as ``NAME-feats.npy`` with ``NAME-id_map.json`` or as a ``.txt`` file.
A numeric name is used as the shard id; any other name is hashed to produce the id.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import MissingInputError
from hopweave.functions.parsing import parse_id
from hopweave.operators.skew import ensure_min_parallelism
from hopweave.sources.checked import Checked
from hopweave.sources.direct import DirectFolder
from hopweave.sources.matrices import (
    validate_matrices,
    decode_matrices,
    decode_matrix_files,
)
from hopweave.sources.tables import (
    file_stream_reader,
    has_table,
    read_table,
    stream_table,
)
from hopweave.storage import Location

DOCUMENT_GLOB = "*-G.json"
CLASS_MAP_GLOB = "*-class_map.json"
ID_MAP_GLOB = "*-id_map.json"
MATRIX_GLOB = "*.npy"
FEATURE_TEXT_GLOB = "*.txt"
ANY_FILE_GLOB = f"{{{DOCUMENT_GLOB},{CLASS_MAP_GLOB},{ID_MAP_GLOB},{MATRIX_GLOB},{FEATURE_TEXT_GLOB}}}"

DELIVERY_TABLES = ("graph_files", "class_map_files", "matrix_files", "feature_lines")


@dataclass(frozen=True)
class Delivery:
    """Reads each input type from its table if one exists, falling back to individual files.

    Each input type is optional, but reading a folder with no input raises ``MissingInputError``.

    Attributes:
        folder: The folder that contains the tables or files.
        matrix_range_bytes: The maximum size of each byte range when reading a matrix file.
    """

    folder: Location
    matrix_range_bytes: int = 64 * 2**20

    def documents(self) -> DataFrame:
        """Read the node-link documents as ``shard_id`` and ``body``."""
        return self._texts("graph_files", DOCUMENT_GLOB)

    def document_stream(self) -> DataFrame:
        """Read the node-link documents as a streaming DataFrame."""
        if has_table(self.folder, "graph_files"):
            return stream_table(self.folder, "graph_files")
        reader = file_stream_reader(self.folder.spark)
        files = reader.text(
            self.folder.pattern, wholetext=True, pathGlobFilter=DOCUMENT_GLOB
        )
        return files.select(_shard_id_from_metadata(), F.col("value").alias("body"))

    def class_maps(self) -> DataFrame:
        """Read the class maps as ``shard_id`` and ``body``."""
        return self._texts("class_map_files", CLASS_MAP_GLOB)

    def id_maps(self) -> DataFrame:
        """Read the id maps as ``shard_id`` and ``body``, which is null if a matrix has no map."""
        if self._is_packed("matrix_files"):
            files = read_table(self.folder, "matrix_files")
            return ensure_min_parallelism(
                files.select("shard_id", F.col("id_map").alias("body"))
            )
        return _add_missing_shards(
            self._loose_texts(ID_MAP_GLOB), self._listing(MATRIX_GLOB)
        )

    def matrices(self) -> Checked:
        """Decode and validate the rows of the feature matrices."""
        if self._is_packed("matrix_files"):
            files = read_table(self.folder, "matrix_files").select("shard_id", "matrix")
            return validate_matrices(decode_matrices(ensure_min_parallelism(files)))
        file_name = _decode_file_name(F.col("_metadata.file_name"))
        file_sizes = self._loose(MATRIX_GLOB).select(file_name.alias("name"), "length")
        files = (
            self._listing(MATRIX_GLOB)
            .join(file_sizes, "name", "left")
            .fillna(0, "length")
        )
        files = _add_missing_shards(files, self._listing(ID_MAP_GLOB))
        folder = DirectFolder.of(self.folder)
        return validate_matrices(
            decode_matrix_files(files, folder, self.matrix_range_bytes)
        )

    def feature_lines(self) -> DataFrame:
        """Read the feature text as ``shard_id`` and ``line``."""
        if self._is_packed("feature_lines"):
            return ensure_min_parallelism(read_table(self.folder, "feature_lines"))
        return read_raw_feature_lines(self.folder)

    def _is_packed(self, table: str) -> bool:
        if not self._holds_anything:
            raise MissingInputError(
                f"there are no delivered files in {self.folder.path}"
            )
        return has_table(self.folder, table)

    @cached_property
    def _holds_anything(self) -> bool:
        has_tables = any(has_table(self.folder, table) for table in DELIVERY_TABLES)
        return has_tables or not self._listing(ANY_FILE_GLOB).isEmpty()

    def _texts(self, table: str, pattern: str) -> DataFrame:
        if self._is_packed(table):
            return ensure_min_parallelism(read_table(self.folder, table))
        return self._loose_texts(pattern)

    def _loose_texts(self, pattern: str) -> DataFrame:
        body = F.col("content").cast("string").alias("body")
        text_df = self._loose(pattern).select(_shard_id_from_metadata(), body)
        # The file scan skips zero-byte files, so add them back to have them reported.
        return _add_missing_shards(text_df, self._listing(pattern)).fillna("", "body")

    def _loose(self, pattern: str) -> DataFrame:
        reader = self.folder.spark.read.format("binaryFile").option(
            "pathGlobFilter", pattern
        )
        return reader.load(self.folder.pattern)

    def _listing(self, pattern: str) -> DataFrame:
        """List the ``shard_id`` and ``name`` of all matching files, including empty ones.

        Paths are parallelized directly from Spark's file index, without leaving the JVM.
        """
        spark = self.folder.spark
        input_files = self._loose(pattern)._jdf.inputFiles()
        input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            input_files
        )
        encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        sc = spark._jsc.sc()
        uri_rdd = sc.parallelize(input_files, sc.defaultParallelism(), encoder.clsTag())
        uris = spark._jsparkSession.createDataset(uri_rdd, encoder)
        file_name = _decode_file_name(F.substring_index("value", "/", -1))
        return DataFrame(uris.toDF(), spark).select(
            shard_id_from_file_name(file_name), file_name.alias("name")
        )


def read_raw_feature_lines(folder: Location) -> DataFrame:
    """Read the text files in a folder as ``shard_id`` and ``line``."""
    lines = folder.spark.read.text(folder.pattern, pathGlobFilter=FEATURE_TEXT_GLOB)
    return lines.select(_shard_id_from_metadata(), F.col("value").alias("line"))


def shard_id_from_file_name(file_name: Column) -> Column:
    """Derive the ``shard_id`` from a file name."""
    shard_name = F.regexp_replace(file_name, r"(-[^-]*)?\.\w+\z", "")
    return F.coalesce(
        parse_id(shard_name), F.shiftrightunsigned(F.xxhash64(shard_name), 1)
    ).alias("shard_id")


def _shard_id_from_metadata() -> Column:
    return shard_id_from_file_name(_decode_file_name(F.col("_metadata.file_name")))


def _decode_file_name(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _add_missing_shards(files: DataFrame, shards: DataFrame) -> DataFrame:
    """Append a row with null content for each shard that is missing from ``files``."""
    missing_shards = shards.select("shard_id").subtract(files.select("shard_id"))
    return files.unionByName(missing_shards, allowMissingColumns=True)
