"""Banded edit distance, vectorized over many string pairs."""

import numpy as np


def align_banded(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each pattern's best substring match in its text.

    Each column holds one pair. ``texts`` is longer than ``patterns`` by the band width minus one:
    pattern character ``i`` can align with text characters ``i`` to ``i + width - 1``. Ties are
    broken by earliest start, then earliest end.
    """
    width = len(texts) - len(patterns) + 1
    dtype = np.min_scalar_type(-width * (len(texts) + 2)).type
    diagonals = np.arange(width)[:, None]
    # Each cell stores ``width * (edits - diagonal)`` plus the diagonal its path started on, so
    # moving to the next diagonal (skipping a text character) leaves the value unchanged.
    row = np.repeat(diagonals - width * diagonals, len(lengths), axis=1).astype(dtype)
    last_row = np.empty_like(row)
    last_steps = set(np.unique(lengths) - 1)
    for step, pattern_chars in enumerate(patterns):
        prev_row = row
        row = row + (texts[step : step + width] != pattern_chars) * dtype(width)
        np.minimum(row[:-1], prev_row[1:] + dtype(2 * width), out=row[:-1])
        for power in range((width - 1).bit_length()):
            row[1 << power :] = np.minimum(row[1 << power :], row[: -(1 << power)])
        if step in last_steps:
            np.copyto(last_row, row, where=lengths == step + 1)

    costs = last_row + width * diagonals
    edits, start = np.divmod(costs.min(axis=0), width)
    return edits, start, lengths + costs.argmin(axis=0)
