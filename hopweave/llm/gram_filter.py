"""The q-gram filter of Rasmussen, Stoye and Myers (2006), with verification of its candidates.

If ``m`` characters match with at most ``k`` edits, then at least ``m + 1 - q * (k + 1)`` of their
q-grams are preserved, and those lie on ``k + 1`` adjacent diagonals of the comparison matrix.
Shared q-grams are therefore counted in overlapping bands of diagonals, and only regions that reach
this threshold are aligned. Every q-gram is indexed and every hit is counted, so the filter has no
false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hopweave.llm.alignment import align_banded
from hopweave.llm.arrays import expand_ranges, lengths_to_offsets, find_run_starts
from hopweave.llm.characters import Characters, hash_ngrams
from hopweave.llm.passages import MatchRule

# Batch size limits per task: hits sorted at once (approximate), and windows aligned at once.
SORTED_HITS = 2**17
ALIGNED_WINDOWS = 4096

# A key packs a bucket or band into its high bits, and a passage position into these low bits.
POSITION_BITS = 26
POSITION_MASK = 2**POSITION_BITS - 1


class GramIndex:
    """An inverted index from q-grams to their positions in the concatenated passages."""

    def __init__(self, passages: pa.Table, gram: int, rule: MatchRule):
        self.passages = passages.drop_columns("text")
        self.gram = gram
        # Bands start this many diagonals apart and are twice as wide, so any match fits in one.
        # Texts and passages start on band boundaries, so results do not depend on their neighbors.
        self.step = max(1, rule.edit_budget(rule.window))
        self.reach = rule.window + self.step

        texts = passages["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        padded_sizes = sizes + -sizes % self.step
        joined = "".join(text.ljust(width) for text, width in zip(texts, padded_sizes))
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.starts = lengths_to_offsets(padded_sizes)[:-1]
        self.lengths = np.minimum(sizes, rule.window)
        self.budgets = passages["budget"].to_numpy()
        self.last_windows = self.starts + sizes - self.lengths
        min_shared_grams = self.lengths + 1 - gram * (self.budgets + 1)
        self.needed = np.repeat(min_shared_grams.astype(np.int32), padded_sizes)

        # Hash collisions between q-grams only add false positives.
        positions = expand_ranges(self.starts, sizes - gram + 1)
        self.bits = min(max(len(positions).bit_length() + 4, 16), 22)
        (buckets,) = hash_ngrams(self.codes, [gram], self.bits)
        self.postings = np.sort(buckets[positions] << POSITION_BITS | positions)
        counts = np.bincount(buckets[positions], minlength=2**self.bits)
        self.is_used = counts > 0
        self.bucket_offsets = lengths_to_offsets(counts).astype(np.int32)

    def search(self, texts: Characters, skipped: np.ndarray) -> Iterator[np.ndarray]:
        """Yield single-window matches, as rows of passage, edits, and start and end in ``texts``.

        Q-grams that start at the ``skipped`` text positions do not count toward any match.
        """
        (buckets,) = hash_ngrams(texts.codes, [self.gram], self.bits)
        is_hit = self.is_used[buckets]
        is_hit[skipped] = False
        text_pos = np.flatnonzero(is_hit)
        buckets = buckets[text_pos]
        hits = np.stack(
            [text_pos, self.bucket_offsets[buckets], self.bucket_offsets[buckets + 1]]
        )

        regions = np.zeros((4, 0), np.int64)
        for batch in self._pieces(hits, 0, len(self.starts)):
            regions = np.hstack([regions, self._dense_regions(texts, *batch)])
            while regions.shape[1] >= ALIGNED_WINDOWS:
                matches, regions = self._verify(texts, regions)
                yield matches
        while regions.size:
            matches, regions = self._verify(texts, regions)
            yield matches

    def _pieces(
        self, hits: np.ndarray, passage_lo: int, passage_hi: int
    ) -> Iterator[np.ndarray]:
        """Split the hits into bounded batches, so that some batch has all the hits of each match.

        ``hits`` has rows of text positions, and of the start and end of their postings within the
        passage range ``[passage_lo, passage_hi)``. The text range is bisected with an overlap until
        it is short, and then the passage range is bisected.
        """
        text_pos, starts, ends = hits
        if not len(text_pos):
            return
        is_wide = text_pos[-1] - text_pos[0] > 4 * self.reach
        if (ends - starts).sum() <= SORTED_HITS or not (
            is_wide or passage_hi - passage_lo > 1
        ):
            yield hits
        elif is_wide:
            mid = (text_pos[0] + text_pos[-1]) // 2
            right_start, left_end = np.searchsorted(text_pos, [mid, mid + self.reach])
            yield from self._pieces(hits[:, :left_end], passage_lo, passage_hi)
            yield from self._pieces(hits[:, right_start:], passage_lo, passage_hi)
        else:
            mid = (passage_lo + passage_hi) // 2
            split_keys = self.postings[starts] & ~POSITION_MASK | self.starts[mid]
            splits = np.searchsorted(self.postings, split_keys)
            lower = np.stack([text_pos, starts, splits])
            upper = np.stack([text_pos, splits, ends])
            yield from self._pieces(lower[:, starts < splits], passage_lo, mid)
            yield from self._pieces(upper[:, splits < ends], mid, passage_hi)

    def _dense_regions(
        self,
        texts: Characters,
        text_pos: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Find the runs of candidate windows that reach the q-gram threshold in some band.

        Returns rows of text index, the band's first diagonal, first window and last window.
        """
        # Each text gets its own range of bands, with ``margin`` of them for negative diagonals.
        margin = len(self.codes) // self.step + 1
        first_bands = lengths_to_offsets(
            np.diff(texts.offsets) // self.step + 1 + margin
        )[:-1]
        shifts = (first_bands + margin) * self.step - texts.offsets[:-1]
        shifted = text_pos + np.repeat(
            shifts, np.diff(np.searchsorted(text_pos, texts.offsets))
        )

        # Each hit falls in two bands. Sorting makes hits of the same band and window adjacent.
        hit_pos = self.postings[expand_ranges(starts, ends - starts)] & POSITION_MASK
        keys = (
            np.repeat(shifted, ends - starts) - hit_pos
        ) // self.step << POSITION_BITS | hit_pos
        keys = np.sort(np.concatenate([keys, keys - (1 << POSITION_BITS)]))
        # Deduplicate: the threshold is on a window's q-grams, so each counts only once per band.
        keys = keys[find_run_starts(keys)]
        lookahead = np.arange(-1, len(keys) - 1) + self.needed[keys & POSITION_MASK]
        spans = keys.take(lookahead, mode="clip") - keys
        candidates = np.flatnonzero((spans < self.reach) & (lookahead < len(keys)))

        band = keys[candidates] >> POSITION_BITS
        position = keys[candidates] & POSITION_MASK
        passage = self._passage_at(position)
        first = position + spans[candidates] + self.gram - self.lengths[passage]
        first = np.maximum(first, self.starts[passage])
        last = np.minimum(position, self.last_windows[passage])
        band, passage, first, last = np.stack([band, passage, first, last])[
            :, first <= last
        ]

        is_start = np.ones(len(band), bool)
        is_start[1:] = (
            (np.diff(band) != 0) | (np.diff(passage) != 0) | (first[1:] > last[:-1] + 1)
        )
        text = np.searchsorted(first_bands, band[is_start], "right") - 1
        diagonal = band[is_start] * self.step - shifts[text]
        return np.stack([text, diagonal, first[is_start], last[np.roll(is_start, -1)]])

    def _verify(
        self, texts: Characters, regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align the middle windows of a batch of regions. Return the matches and remaining regions.

        Shifting a window by one character saves at most one edit, so a window ``n`` edits over
        budget rules out every window less than ``n`` positions away. After a match, all other
        windows in its region are queued for alignment.
        """
        text, diagonal, first, last = regions[:, -ALIGNED_WINDOWS:]
        window = (first + last) // 2
        passage = self._passage_at(window)
        edits, start, end = self._align(
            texts, text, diagonal, window, self.lengths[passage]
        )
        excess = edits - self.budgets[passage]

        skip = np.maximum(excess, 1)
        first = np.append(first, window + skip)
        last = np.append(window - skip, last)
        sizes = np.maximum(last - first + 1, 0)
        counts = np.where(np.tile(excess <= 0, 2), sizes, sizes > 0)
        remaining = np.stack(
            [
                *np.repeat(np.tile([text, diagonal], 2), counts, axis=1),
                expand_ranges(first, counts),
                expand_ranges(last - counts + 1, counts),
            ]
        )
        matches = np.stack([passage, edits, start, end])[:, excess <= 0]
        return matches, np.hstack([regions[:, :-ALIGNED_WINDOWS], remaining])

    def _align(
        self,
        texts: Characters,
        text: np.ndarray,
        diagonal: np.ndarray,
        window: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low = texts.offsets[text]
        high = texts.offsets[text + 1]
        origin = window + diagonal
        indices = origin + np.arange(lengths.max() + 2 * self.step - 1)[:, None]
        text_codes = texts.codes.take(indices, mode="clip") * (
            (low <= indices) & (indices < high)
        )
        pattern_codes = self.codes.take(
            window + np.arange(lengths.max())[:, None], mode="clip"
        )
        edits, start, end = align_banded(pattern_codes, lengths, text_codes)
        return edits, np.maximum(origin + start, low), np.minimum(origin + end, high)

    def _passage_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1
