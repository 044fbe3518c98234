"""Apply ranked BPE merges using a segment tree over each word's adjacent token pairs.

The root holds the leftmost pair with the lowest rank. Each merge updates three leaves, so an n-byte word
takes O(n log n) time in the worst case. Words of similar length are merged in vectorized batches.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_bytes,
    concat_ranges,
)

NO_RANK = 2**20

# Sentinel that pads both ends of each word and replaces tokens merged into their left neighbour.
_GAP = -1
_SLOTS_PER_BATCH = 2**16
# Below this many trees, processing them individually is faster than vectorizing.
_MIN_FOREST_SIZE = 24


class RankTree:
    """A segment tree that tracks the minimum rank in a list and its leftmost position."""

    __slots__ = ("_nodes", "_size")

    def __init__(self, ranks: list[int]):
        self._size = size = len(ranks)
        self._nodes = nodes = ranks + [
            rank * size + position for position, rank in enumerate(ranks)
        ]
        for node in range(size - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def lowest(self) -> tuple[int, int] | None:
        """Return the minimum rank and its position, or None if every entry is ``NO_RANK``."""
        rank, position = divmod(self._nodes[1], self._size)
        return None if rank == NO_RANK else (rank, position)

    def update(self, position: int, rank: int) -> None:
        """Set the rank at ``position`` and update the affected ancestors."""
        nodes = self._nodes
        node = self._size + position
        min_key = rank * self._size + position
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            if (sibling_key := nodes[node ^ 1]) < min_key:
                min_key = sibling_key
            node >>= 1


class RankForest:
    """A vectorized ``RankTree`` per matrix row. The width must be a power of two, and positions are flat indices."""

    def __init__(self, ranks: np.ndarray):
        self._size = ranks.size
        self._open_trees = np.arange(len(ranks))
        self._levels = [ranks.ravel() * ranks.size + np.arange(ranks.size)]
        while len(children := self._levels[-1]) > len(ranks):
            self._levels.append(np.minimum(children[::2], children[1::2]))

    def lowest(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Permanently drop exhausted trees and return the minimum rank and position of the rest, or None if none remain."""
        roots = self._levels[-1][self._open_trees]
        is_active = roots < NO_RANK * self._size
        self._open_trees = self._open_trees[is_active]
        return (
            np.divmod(roots[is_active], self._size) if len(self._open_trees) else None
        )

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set the ranks at ``positions``, at most one per tree, and update their ancestors."""
        nodes = positions
        min_keys = ranks * self._size + positions
        for level in self._levels[:-1]:
            level[nodes] = min_keys
            nodes, min_keys = nodes >> 1, np.minimum(min_keys, level.take(nodes ^ 1))
        self._levels[-1][nodes] = min_keys


class MergeTable:
    """Maps bytes to token ids and token pairs to merged ids. Merges must be given in ascending rank order."""

    def __init__(
        self, byte_ids: Sequence[int], merged_ids: Mapping[tuple[int, int], int]
    ):
        if len(merged_ids) >= NO_RANK:
            raise ValueError(f"a vocabulary may have at most {NO_RANK - 1} merges")
        self._byte_ids = np.array(byte_ids, np.int64)
        self._merged_ids = np.array(list(merged_ids.values()), np.int64)
        self._ranks = {_pair_key(*pair): rank for rank, pair in enumerate(merged_ids)}
        sentinel = (np.iinfo(np.int64).max, NO_RANK)
        self._sorted_keys, self._sorted_ranks = np.array(
            [*sorted(self._ranks.items()), sentinel]
        ).T.copy()

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges and return the token ids of each word."""
        lengths = pc.binary_length(words).to_numpy()
        widths = 2 ** np.frexp(lengths + 1)[1].astype(np.int64)
        width_order = np.argsort(widths, kind="stable")
        starts = np.empty(len(words), np.int64)
        starts[width_order] = lengths_to_offsets(widths[width_order])[:-1]
        slots = np.full(widths.sum(), _GAP)
        positions = concat_ranges(starts + 1, lengths)
        slots[positions] = self._byte_ids[np.frombuffer(concat_bytes(words), np.uint8)]
        for rows in _iter_slot_matrices(slots, widths):
            self._merge_rows(rows)
        ids = slots[positions]
        return to_list_array(
            ids[ids != _GAP].astype(np.int32),
            np.diff(lengths_to_offsets(ids != _GAP)[lengths_to_offsets(lengths)]),
        )

    def _merge_rows(self, rows: np.ndarray) -> None:
        if len(rows) >= _MIN_FOREST_SIZE:
            forest = RankForest(self._ranks_of(rows, np.roll(rows, -1)))
            self._merge(rows.ravel(), forest, self._ranks_of, np.asarray)
        else:
            for row in rows:
                tree = RankTree(list(starmap(self._rank_of, pairwise(row.tolist()))))
                self._merge(row, tree, self._rank_of, memoryview)

    def _merge(
        self,
        slots: np.ndarray,
        tree: RankTree | RankForest,
        get_rank: Callable,
        as_view: Callable,
    ) -> None:
        """Merge in place until no merge applies. With a forest, each position is an array with one entry per word."""
        indices = np.arange(len(slots))
        ids, merged_ids, prev_links, next_links = map(
            as_view, (slots, self._merged_ids, indices - 1, indices + 1)
        )
        while best_merge := tree.lowest():
            rank, left = best_merge
            predecessor = prev_links[left]
            right = next_links[left]
            successor = next_links[left] = next_links[right]
            prev_links[successor] = left
            ids[left], ids[right] = merged_ids[rank], _GAP
            tree.update(right, NO_RANK)
            tree.update(predecessor, get_rank(ids[predecessor], ids[left]))
            tree.update(left, get_rank(ids[left], ids[successor]))

    def _rank_of(self, left: int, right: int) -> int:
        return self._ranks.get(_pair_key(left, right), NO_RANK)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_key(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys.take(indices) == keys,
            self._sorted_ranks.take(indices),
            NO_RANK,
        )


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left * 2**32 + right


def _iter_slot_matrices(slots: np.ndarray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield views of ``slots`` that fit the CPU cache, one word per row. Words must be laid out by ascending width."""
    start = 0
    for width, count in zip(*np.unique(widths, return_counts=True), strict=True):
        rows, batch_size = slots[start : start + width * count].reshape(
            count, width
        ), max(1, _SLOTS_PER_BATCH // width)
        yield from (rows[i : i + batch_size] for i in range(0, count, batch_size))
        start += rows.size
