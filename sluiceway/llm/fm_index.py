"""An FM-index over one shard's texts (Ferragina and Manzini, 2000), with batched pattern search.

Instead of the texts or their suffix array, the index stores two bit-packed wavelet trees: one over the
Burrows-Wheeler transform, for backward search, and one over the index of the text containing each suffix.
"""

import numpy as np

from sluiceway.llm.batches import lengths_to_offsets
from sluiceway.llm.suffix_sort import SEPARATOR, ConcatenatedTexts, build_suffix_array

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        bits_before = self._words.take(word_indices) & _LOW_BITS.take(positions & 63)
        return self._ones_before.take(word_indices) + np.bitwise_count(bits_before)


class WaveletTree:
    """An integer sequence stored as a wavelet matrix (Claude and Navarro, 2012), with one bit vector per level.

    ``ranges`` arguments have shape (2, n), with start positions in the first row and end positions in the second.
    """

    def __init__(self, values: np.ndarray):
        self._levels, values = [], values.astype(np.int32)
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = values & (1 << shift) != 0
            self._levels.append((1 << shift, BitVector(bits)))
            values = values[np.argsort(bits, kind="stable")]

    def descend(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Map each range to its value's leaf. The resulting length is that value's count in the original range."""
        for bit, level in self._levels:
            ones = level.rank(ranges)
            ranges = np.where(values & bit, level.zeros + ones, ranges - ones)
        return ranges

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. All ranges must be non-empty."""
        values = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.rank(ranges)
            zeros = ranges - ones
            has_no_zero = zeros[0] == zeros[1]
            ranges = np.where(has_no_zero, level.zeros + ones, zeros)
            values += bit * has_no_zero
        return values


class FmIndex:
    """A substring index that finds the first text containing a pattern."""

    def __init__(self, texts: ConcatenatedTexts):
        suffix_array = build_suffix_array(texts.symbols)
        self._size = len(suffix_array)
        self._preceding = WaveletTree(texts.symbols[suffix_array - 1])
        self._owners = WaveletTree(texts.owners[suffix_array])
        bucket_starts = lengths_to_offsets(np.bincount(texts.symbols))[:-1]
        leaf_starts = self._preceding.descend(
            np.arange(len(bucket_starts)), np.zeros_like(bucket_starts)
        )
        self._leaf_to_row = bucket_starts - leaf_starts

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, text_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source text index of the longest match in ``query`` ending at each of ``ends``.

        Only texts with an index below the corresponding ``text_limits`` entry are eligible, and ties go to the
        lowest index. Matches never cross a separator, and ``query`` must end with one.
        """
        lengths = np.zeros(len(ends), np.int64)
        sources = np.full(len(ends), -1)
        active = np.arange(len(ends))
        ranges = np.tile([[0], [self._size]], len(ends))
        while len(active):
            symbols = query[ends[active] - lengths[active] - 1]
            symbols = np.where(symbols < len(self._leaf_to_row), symbols, SEPARATOR)
            ranges = (
                self._preceding.descend(symbols, ranges) + self._leaf_to_row[symbols]
            )
            has_match = (symbols != SEPARATOR) & (ranges[0] < ranges[1])
            active = active[has_match]
            ranges = ranges.compress(has_match, axis=1)

            first_texts = self._owners.smallest(ranges)
            is_eligible = first_texts < text_limits[active]
            active = active[is_eligible]
            ranges = ranges.compress(is_eligible, axis=1)
            lengths[active] += 1
            sources[active] = first_texts[is_eligible]
        return lengths, sources
