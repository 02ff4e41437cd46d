"""NumPy indexing helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def iter_bounded_slices(
    weights: np.ndarray, max_weight: int, max_items: int
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An item over ``max_weight`` is yielded alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop
