"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorized across trees and queries.

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance from the
node. A query at distance d from the node therefore only needs to follow the edges in [d - radius, d + radius].
"""

import numpy as np

from sluiceway.llm.batches import lengths_to_offsets, concat_ranges

# Edges are encoded as parent * _EDGE_KEYS + distance. The stride exceeds any distance plus any radius.
_EDGE_KEYS = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest:
    """BK-trees stored in flat arrays, each root first. ``parents`` holds root-relative indices (0 for the root)."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, tree_sizes: np.ndarray
    ):
        self.fingerprints = fingerprints
        self.parents = parents
        self._roots = lengths_to_offsets(tree_sizes)[:-1]
        children = np.delete(np.arange(len(fingerprints)), self._roots)
        parent_indices = (parents + np.repeat(self._roots, tree_sizes))[children]
        edges = parent_indices * _EDGE_KEYS + hamming_distance(
            fingerprints[children], fingerprints[parent_indices]
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    @classmethod
    def grow(cls, fingerprints: np.ndarray, tree_sizes: np.ndarray) -> "Forest":
        """Build each tree by inserting its fingerprints in order. All pending nodes descend one level per iteration."""
        roots = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes)
        parents = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        while len(pending):
            edges = parents[pending] * _EDGE_KEYS + hamming_distance(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            _, first_indices, edge_indices = np.unique(
                edges, return_index=True, return_inverse=True
            )
            edge_children = pending[first_indices][edge_indices]
            is_pending = edge_children != pending
            pending = pending[is_pending]
            parents[pending] = edge_children[is_pending]
        return cls(fingerprints, (parents - roots).astype(np.int32), tree_sizes)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> np.ndarray:
        """Find the fingerprints within ``radius`` of each query in its corresponding tree.

        Returns a 2 x N array with the queries in the first row and their matches in the second.
        """
        nodes = self._roots[tree_indices]
        pairs = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distances = hamming_distance(queries, self.fingerprints[nodes])
            is_match = distances <= radius
            pairs.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            search_keys = nodes * _EDGE_KEYS + distances
            edge_starts = np.searchsorted(self._edges, search_keys - radius)
            edge_counts = (
                np.searchsorted(self._edges, search_keys + radius, side="right")
                - edge_starts
            )
            queries = np.repeat(queries, edge_counts)
            nodes = self._children[concat_ranges(edge_starts, edge_counts)]
        return np.hstack(pairs)
