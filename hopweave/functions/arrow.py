"""Vectorized conversion between Arrow list columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Rows per matrix multiplication, small enough for intermediate matrices to fit in the CPU cache.
BLOCK_ROWS = 256


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``BLOCK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric column, or a matrix to a list column with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width = values.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values.ravel()
    )
