"""Find maximal repeats in a shard's texts with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix form an interval of the suffix array. These intervals nest like suffix tree
nodes, and a single stack-based scan of the longest common prefix (LCP) array visits them all. An interval's
prefix is right-maximal. It is a maximal repeat if it is also left-diverse, meaning that its occurrences are
not all preceded by the same symbol. Each start of a text counts as a unique preceding symbol.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sluiceway.llm.suffix_sort import SEPARATOR, ConcatenatedTexts, build_suffix_array

_COMPARISON_BLOCK_SIZE = 16


class EnhancedSuffixArray:
    """Suffix and LCP arrays, restricted to suffixes with at least ``min_length`` symbols left in their text.

    If a text's ``copy_counts`` entry exceeds 1, its first suffix is listed twice so the whole text is a repeat.
    """

    def __init__(
        self, texts: ConcatenatedTexts, copy_counts: np.ndarray, min_length: int
    ):
        last_starts = texts.starts + texts.lengths - min_length
        suffix_counts = (
            np.arange(len(texts.symbols)) <= last_starts[texts.owners]
        ).astype(np.int8)
        suffix_counts[texts.starts[copy_counts > 1]] *= 2
        suffix_array = build_suffix_array(texts.symbols)
        self.suffixes = np.repeat(suffix_array, suffix_counts[suffix_array])

        # In both arrays, entry i compares suffix array rows i - 1 and i.
        lcp = _compute_lcp_lengths(
            texts.symbols, self.suffixes[:-1], self.suffixes[1:], min_length
        )
        self._shared = np.pad(lcp, 1)
        preceding = texts.symbols[self.suffixes - 1]
        self._left_differs = np.pad(
            (lcp > 0)
            & ((preceding[1:] != preceding[:-1]) | (preceding[1:] == SEPARATOR)),
            1,
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield (start row, end row, length) for each maximal repeat of at least ``min_length``, innermost first."""
        rows = self._rows_worth_scanning()
        entries = zip(
            rows.tolist(),
            self._shared[rows].tolist(),
            self._left_differs[rows].tolist(),
            strict=True,
        )
        # Each open interval is stored as [LCP length, start row, whether it is left-diverse so far].
        stack = [[0, 0, False]]
        for row, lcp, left_differs in entries:
            start_row, is_left_diverse = row - 1, False
            while lcp < stack[-1][0]:
                length, start_row, was_left_diverse = stack.pop()
                is_left_diverse |= was_left_diverse
                if is_left_diverse:
                    yield start_row, row, length
            if lcp > stack[-1][0]:
                stack.append([lcp, start_row, False])
            stack[-1][2] |= is_left_diverse or left_differs

    def _rows_worth_scanning(self) -> np.ndarray:
        """Return the rows of left-diverse outermost intervals, skipping the many that are suffixes of longer repeats."""
        interval_ids = np.cumsum(self._shared == 0)
        has_repeats = np.zeros(interval_ids[-1] + 1, bool)
        has_repeats[interval_ids[self._left_differs]] = True
        return np.flatnonzero(has_repeats[interval_ids[:-1]]) + 1


def _compute_lcp_lengths(
    symbols: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, stopping at a separator. Lengths below ``min_length`` become 0."""
    blocks = sliding_window_view(
        np.pad(symbols, (0, _COMPARISON_BLOCK_SIZE)), _COMPARISON_BLOCK_SIZE
    )
    lcp = np.zeros(len(starts_a), np.int64)
    active = np.flatnonzero(
        symbols[starts_a + min_length - 1] == symbols[starts_b + min_length - 1]
    )
    while len(active):
        blocks_a = blocks[starts_a[active] + lcp[active]]
        blocks_b = blocks[starts_b[active] + lcp[active]]
        stop_mask = (blocks_a != blocks_b) | (blocks_a == SEPARATOR)
        has_stop = stop_mask.any(axis=1)
        lcp[active] += np.where(
            has_stop, stop_mask.argmax(axis=1), _COMPARISON_BLOCK_SIZE
        )
        active = active[~has_stop]
    return lcp * (lcp >= min_length)
