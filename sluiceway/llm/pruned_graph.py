"""A proximity graph with robust pruning over one shard of vectors (Subramanya et al., 2019).

To insert a node, search the graph for its vector and choose neighbours from the expanded nodes, nearest
first, skipping candidates that a selected neighbour already covers. This diversifies edge directions, so
a greedy beam search approaches any query in a few hops. Inserts and queries are both batched.

Similarity is the inner product. Since that is not a metric, pruning uses distances between unit vectors.

Rows of node IDs are padded with ``NO_NODE``, which indexes a sentinel row stored after the last node.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
NUM_ENTRY_POINTS = 16
BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: select ``degree`` edges per node from a search with beam width ``build_beam``.

    A candidate is pruned only if a selected neighbour is ``alpha`` times closer to it than the node is.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


class Graph:
    """Vectors and their adjacency lists, for maximum inner product search."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        # Single precision is enough for beam search, and scaling prevents inner products from overflowing.
        self._points = np.pad(
            (vectors / np.abs(vectors).max()).astype(np.float32), ((0, 1), (0, 0))
        )
        self._directions = np.pad(_directions(vectors), ((0, 1), (0, 0)))
        self.edges = edges

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "Graph":
        """Build a graph from distinct vectors, which should be in random order.

        Each node gets an extra edge to the next node so that every node is reachable.
        """
        num_nodes, degree = len(vectors), settings.degree
        graph = cls(
            vectors, np.full((num_nodes, degree + degree // 2 + 1), NO_NODE, np.int32)
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            nodes = np.arange(
                num_inserted,
                min(num_nodes, 2 * num_inserted, num_inserted + BATCH_SIZE),
            )
            _, expanded = graph._walk(
                graph._directions[nodes],
                min(num_inserted, NUM_ENTRY_POINTS),
                settings.build_beam,
            )
            graph._prune(nodes, expanded, settings)
            graph._link_back(nodes, settings)
            num_inserted += len(nodes)
        for start in range(0, num_nodes, BATCH_SIZE):
            nodes = start + np.flatnonzero(
                graph.edges[start : start + BATCH_SIZE, degree] != NO_NODE
            )
            graph._prune(nodes, graph.edges[nodes], settings)
        neighbours = graph.edges[:, :degree]
        successors = np.roll(np.arange(num_nodes, dtype=np.int32), -1)[:, None]
        graph.edges = np.hstack(
            [
                neighbours,
                np.where(
                    (neighbours == successors).any(axis=1, keepdims=True),
                    NO_NODE,
                    successors,
                ),
            ]
        )
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query."""
        return self._walk(
            _directions(queries), min(len(self.edges), NUM_ENTRY_POINTS), beam_width
        )[0]

    def _walk(
        self, queries: np.ndarray, num_entry_points: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search from the first nodes and return each query's final beam and expanded nodes."""
        num_queries = len(queries)
        seen = np.zeros((num_queries, len(self._points)), bool)
        seen[:, NO_NODE] = True
        beams = np.full((num_queries, beam_width), NO_NODE)
        expanded = []
        active = np.arange(num_queries)
        candidates = np.tile(np.arange(num_entry_points), (num_queries, 1))
        nodes = beams.copy()
        costs = np.full((num_queries, beam_width), np.inf, np.float32)
        is_open = np.zeros((num_queries, beam_width), bool)
        while len(active):
            is_new = ~seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            costs = np.hstack(
                [
                    costs,
                    np.where(
                        is_new, -self._products(candidates, queries[active]), np.inf
                    ),
                ]
            )
            top_indices = (
                np.argsort(costs, axis=1)[:, :beam_width]
                + np.arange(0, costs.size, costs.shape[1])[:, None]
            )
            nodes = np.hstack([nodes, np.where(is_new, candidates, NO_NODE)]).take(
                top_indices
            )
            costs = costs.take(top_indices)
            is_open = np.hstack([is_open, is_new]).take(top_indices)

            is_active = is_open.any(axis=1)
            beams[active[~is_active]] = nodes[~is_active]
            active = active[is_active]
            nodes = nodes[is_active]
            costs = costs[is_active]
            is_open = is_open[is_active]
            best_open = np.arange(len(active)), is_open.argmax(axis=1)
            is_open[best_open] = False
            candidates = self.edges[nodes[best_open]]
            expanded.append(np.full(num_queries, NO_NODE))
            expanded[-1][active] = nodes[best_open]
        return beams, np.column_stack(expanded)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Reselect the nodes' edges, preferring candidates that survive pruning without the ``alpha`` relaxation."""
        rows = np.arange(len(nodes))
        node_vectors = self._directions[nodes]
        candidate_vectors = self._directions[candidates]
        ranks = (
            (-self._products(candidates, node_vectors)).argsort(axis=1).argsort(axis=1)
        )
        # For unit vectors, one minus the inner product is half the squared Euclidean distance.
        distances = 1 - (candidate_vectors @ node_vectors[:, :, None])[:, :, 0]
        pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        )
        is_eligible = candidates != NO_NODE
        distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
        self.edges[nodes] = NO_NODE
        for slot in range(settings.degree):
            needs_alpha = distance_to_selected < distances
            selected = np.where(
                is_eligible, ranks + ranks.shape[1] * needs_alpha, np.inf
            ).argmin(axis=1)
            self.edges[nodes, slot] = np.where(
                is_eligible[rows, selected], candidates[rows, selected], NO_NODE
            )
            is_eligible[rows, selected] = False
            np.minimum(
                distance_to_selected,
                pairwise_distances[rows, selected],
                out=distance_to_selected,
            )
            is_eligible &= settings.alpha**2 * distance_to_selected >= distances

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for the nodes, pruning any adjacency list that reaches capacity."""
        rows, slots = np.nonzero(self.edges[nodes] != NO_NODE)
        sources = self.edges[nodes[rows], slots]
        order = np.argsort(sources, kind="stable")
        sources = sources[order]
        targets = nodes[rows][order]
        while len(sources):
            slots = (
                (self.edges[sources] != NO_NODE).sum(axis=1)
                + np.arange(len(sources))
                - np.searchsorted(sources, sources)
            )
            has_capacity = slots < self.edges.shape[1]
            self.edges[sources[has_capacity], slots[has_capacity]] = targets[
                has_capacity
            ]
            full_nodes = sources[slots == self.edges.shape[1] - 1]
            self._prune(full_nodes, self.edges[full_nodes], settings)
            sources = sources[~has_capacity]
            targets = targets[~has_capacity]

    def _products(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
