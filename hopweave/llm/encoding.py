"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of repeated words.

A byte-level tokenizer never produces a token that spans from a non-whitespace character into
whitespace. Texts can be split at those boundaries, and the ids of a whole text are the concatenated
ids of its pieces. Most pieces in a corpus are duplicates, so caching them saves most of the work.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hopweave.llm.arrays import expand_ranges, lengths_to_offsets

# The cache is cleared when its pieces and ids exceed this size.
MEMORY_BYTES = 48 * 2**20

# Uncached pieces are concatenated in batches of this size to amortize tokenizer call overhead.
JOINED_PIECES = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self.can_cut = _supports_splitting(self.tokenizer, vocabulary)
        self.token_bytes = np.zeros(self.id_count, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and the token count per text."""
        if not self.can_cut:
            ids = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), np.uint32), np.array(
                list(map(len, ids)), np.int64
            )

        data, offsets = _strings_to_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = _bytes_to_strings(data, splits).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self.offsets[cache_indices]
        counts = self.offsets[cache_indices + 1] - starts
        tokens_per_text = np.diff(
            lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]
        )
        return self.ids[expand_ranges(starts, counts)], tokens_per_text

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.string())
        self.ids = np.zeros(0, np.min_scalar_type(self.id_count))
        self.offsets = np.zeros(1, np.int32)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self.pieces.nbytes + self.ids.nbytes + self.offsets.nbytes > MEMORY_BYTES:
            self._forget()
        # Build the hash table on the smaller side.
        batch_indices = pc.index_in(self.pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids, offsets = self._encode_pieces(new_pieces)
        self.pieces = pa.concat_arrays([self.pieces, new_pieces])
        self.offsets = np.concatenate(
            [self.offsets, offsets[1:] + len(self.ids)], dtype=np.int32
        )
        self.ids = np.concatenate([self.ids, ids])
        # Arrow would otherwise retain the memory of each earlier, smaller array of pieces.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' token ids and offsets, concatenating pieces at safe split points."""
        data, offsets = _strings_to_bytes(pieces)
        is_boundary = ~_find_safe_split_points(data)[offsets]
        is_boundary[::JOINED_PIECES] = True
        batches = (
            data[a:b].tobytes().decode() for a, b in pairwise(offsets[is_boundary])
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, batches)), self.ids.dtype
        )
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _supports_splitting(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether this is a plain byte-level tokenizer, with one token character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not getattr(tokenizer.model, "dropout", None)
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a visible character."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    is_split[after_multibyte] = ~np.isin(data[after_multibyte - 2], WIDE_SPACE_BYTES)
    return is_split


def _strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings, and their offsets in that buffer."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
