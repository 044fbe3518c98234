"""Suffix array construction for the texts in a shard."""

import numpy as np

from sluiceway.llm.batches import lengths_to_parent_indices

SEPARATOR = 0


class ConcatenatedTexts:
    """Texts of positive integer symbols, concatenated with a ``SEPARATOR`` after each.

    ``starts`` holds each text's start offset, and ``owners`` maps each position to its text index.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.symbols = np.insert(symbols, offsets[1:], SEPARATOR)
        self.lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self.lengths))
        self.owners = lengths_to_parent_indices(self.lengths + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and its offset within that text."""
        text_indices = self.owners[positions]
        return text_indices, positions - self.starts[text_indices]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied.
    """
    length = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols.astype(np.int64) + 1, (0, prefix_length))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + length]

    suffix_array = np.empty(length, np.int64)
    ranks = np.zeros(length + 1, np.int64)
    slots = tied = np.arange(length)
    while len(slots):
        sort_order = np.argsort(keys)
        tied, keys = tied[sort_order], keys[sort_order]
        suffix_array[slots] = tied
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots, tied = slots[still_tied], tied[still_tied]
        keys = (
            ranks[tied] * (length + 1) + ranks[np.minimum(tied + prefix_length, length)]
        )
        prefix_length *= 2
    return suffix_array
