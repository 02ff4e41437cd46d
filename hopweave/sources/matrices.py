"""Read ``.npy`` feature matrices as ``shard_id``, ``row_idx`` and ``features``.

A valid matrix is complete, two-dimensional, row-major and of 32- or 64-bit floats. Tables store
each matrix as a single binary value. Individual files, of any size, are split into byte ranges and
read in parallel.
"""

import io
from collections.abc import Iterator
from tokenize import TokenError
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.arrow import to_column
from hopweave.functions.vectors import all_finite
from hopweave.session import get_shuffle_partitions
from hopweave.sources.checked import Checked
from hopweave.sources.direct import DirectFolder

DECODED_SCHEMA = (
    "shard_id bigint, row_idx bigint, features array<double>, problem string"
)
HEADER_READERS = {(1, 0): npy.read_array_header_1_0, (2, 0): npy.read_array_header_2_0}
ROWS_PER_READ = 10_000


class NpyHeader(NamedTuple):
    """The metadata in an ``.npy`` header, and the byte ``offset`` at which the data begins."""

    shape: tuple[int, ...]
    column_major: bool
    dtype: np.dtype
    offset: int


def decode_matrices(files: DataFrame) -> DataFrame:
    """Decode the ``matrix`` bytes of each ``shard_id`` into rows for ``validate_matrices``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, matrix in zip(batch["shard_id"].to_pylist(), batch["matrix"]):
                content = matrix.as_py()
                if content is None:
                    yield _build_error_batch(shard_id, "file_missing")
                else:
                    yield from _decode_file_part(
                        shard_id, io.BytesIO(content), len(content)
                    )

    return files.select("shard_id", "matrix").mapInArrow(decode_batches, DECODED_SCHEMA)


def decode_matrix_files(
    files: DataFrame, folder: DirectFolder, range_bytes: int
) -> DataFrame:
    """Like ``decode_matrices``, but read files given by ``name`` and ``length`` in byte ranges."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, file_name, file_size, num_parts, part_idx in zip(
                *batch.to_pydict().values()
            ):
                if file_name is None:
                    yield _build_error_batch(shard_id, "file_missing")
                    continue
                with folder.open(file_name) as file:
                    yield from _decode_file_part(
                        shard_id, file, file_size, part_idx, num_parts
                    )

    num_parts = F.greatest(F.ceil(F.col("length") / range_bytes), F.lit(1))
    ranges = files.select(
        "shard_id",
        "name",
        "length",
        num_parts,
        F.explode(F.sequence(F.lit(0), num_parts - 1)),
    )
    return ranges.repartition(get_shuffle_partitions(files.sparkSession)).mapInArrow(
        decode_batches, DECODED_SCHEMA
    )


def validate_matrices(decoded_df: DataFrame) -> Checked:
    """Reject invalid files and rows with non-finite values. Other rows keep their index."""
    non_finite_error = F.when(~all_finite(F.col("features")), "features_value")
    entry = F.concat(F.lit("row "), F.col("row_idx").cast("string"))
    columns = ["shard_id", "row_idx", "features"]
    return Checked.of(
        "matrix", decoded_df, columns, F.coalesce("problem", non_finite_error), entry
    )


def _decode_file_part(
    shard_id: int, file: BinaryIO, file_size: int, part_idx: int = 0, num_parts: int = 1
) -> Iterator[pa.RecordBatch]:
    """Decode one of ``num_parts`` equal row ranges. Only the first part reports file errors."""
    header = _read_header(file)
    if error := _validate_header(header, file_size):
        if part_idx == 0:
            yield _build_error_batch(shard_id, error)
        return
    row_count, width = header.shape
    row_bytes = width * header.dtype.itemsize
    start_row = row_count * part_idx // num_parts
    end_row = row_count * (part_idx + 1) // num_parts
    file.seek(header.offset + start_row * row_bytes)
    for batch_start in range(start_row, end_row, ROWS_PER_READ):
        batch_size = min(ROWS_PER_READ, end_row - batch_start)
        values = np.frombuffer(file.read(batch_size * row_bytes), header.dtype).astype(
            np.float64
        )
        features = to_column(values.reshape(batch_size, width))
        yield _build_record_batch(
            shard_id,
            pa.array(np.arange(batch_start, batch_start + batch_size)),
            features,
            None,
        )


def _read_header(file: BinaryIO) -> NpyHeader | None:
    try:
        return NpyHeader(*HEADER_READERS[npy.read_magic(file)](file), file.tell())
    except (KeyError, ValueError, TypeError, SyntaxError, TokenError):
        return None


def _validate_header(header: NpyHeader | None, file_size: int) -> str | None:
    if header is None or any(dim < 0 for dim in header.shape):
        return "header_invalid"
    if len(header.shape) != 2:
        return "not_two_dimensional"
    if header.column_major:
        return "column_major"
    if header.dtype.kind != "f" or header.dtype.itemsize not in (4, 8):
        return "not_float"
    if (
        file_size
        < header.offset + header.shape[0] * header.shape[1] * header.dtype.itemsize
    ):
        return "cut_off"
    return None


def _build_error_batch(shard_id: int, error: str) -> pa.RecordBatch:
    return _build_record_batch(
        shard_id, pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.float64())), error
    )


def _build_record_batch(
    shard_id: int, row_idx: pa.Array, features: pa.Array, error: str | None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard_id": pa.repeat(shard_id, len(features)),
            "row_idx": row_idx,
            "features": features,
            "problem": pa.repeat(pa.scalar(error, pa.string()), len(features)),
        }
    )
