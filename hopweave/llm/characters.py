"""Blocks of texts as code point arrays, for vectorized character processing on executors."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopweave.llm.arrays import lengths_to_offsets, iter_bounded_slices

# Character classes. Letters, digits and combining marks are word characters.
SPACE, WORD, SYMBOL = 0, 1, 2

# Bytes of text per block, small enough for the derived arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18

# An odd hash multiplier with well-distributed bits: 2**32 divided by the golden ratio.
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks bounded by ``text`` size and row count. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in iter_bounded_slices(sizes, max_bytes, max_rows):
            yield batch[row_slice]


@dataclass(frozen=True)
class Characters:
    """Lowercased, concatenated texts, each padded with a leading and a trailing space.

    Attributes:
        codes: The code points.
        kinds: The class of each code point: ``SPACE``, ``WORD`` or ``SYMBOL``.
        offsets: The position of each text's leading space, followed by the total length.
    """

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        joined = "".join(f" {text} " for text in texts)
        raw_codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        counts = np.bincount(raw_codes)
        lower = np.zeros(len(counts), np.uint32)
        kinds = np.zeros(len(counts), np.uint8)
        for code in np.flatnonzero(counts).tolist():
            lower[code], kinds[code] = ord(chr(code).lower()[0]), _classify_character(
                chr(code)
            )
        offsets = lengths_to_offsets(
            np.array([len(text) + 2 for text in texts], np.int64)
        )
        return cls(lower[raw_codes], kinds[raw_codes], offsets)

    def words_only(self) -> tuple["Characters", np.ndarray]:
        """Collapse each run of non-word characters into a single space.

        Returns the normalized texts and the original position of each retained character.
        """
        in_word = self.kinds == WORD
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        keep_mask[self.offsets[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        in_word = in_word[positions]
        codes = np.where(in_word, self.codes[positions], np.uint32(ord(" ")))
        offsets = np.searchsorted(positions, self.offsets)
        return Characters(codes, in_word.view(np.uint8), offsets), positions

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def hash_ngrams(
    codes: np.ndarray, lengths: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position for each of ``lengths``, which must be sorted."""
    hashes = np.ones(len(codes) + 1, np.uint32)
    for length in range(1, lengths[-1] + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * GRAM_MULTIPLIER
        if length in lengths:
            yield (hashes >> np.uint32(32 - bits)).astype(np.intp)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return WORD if unicodedata.category(character)[0] in "LNM" else SYMBOL
