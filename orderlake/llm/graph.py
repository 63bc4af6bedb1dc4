"""Nearest-neighbour graph with robust pruning for one vector shard (Subramanya et al., 2019).

Points are inserted in batches. A greedy search of the current graph finds candidate neighbours,
pruning selects a directionally diverse subset, and reverse edges are added from the selected nodes.
All steps are vectorized across points. Node arrays are padded with ``NO_NODE``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1
# Start each search from the best of several entry points to avoid getting stuck in a dense cluster.
_NUM_ENTRY_POINTS = 32
# Points per insert, prune or search batch, and nodes expanded per search step.
_BATCH_SIZE = 256
_NODES_PER_STEP = 4
# Maximum factor by which a vector's scale may differ from the median, so its square fits float32.
_MAX_SCALE_RATIO = 1e12


@dataclass(frozen=True)
class Graph:
    """Graph of ``points`` and their outgoing ``edges``. All nodes are reachable from ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, alpha: float) -> Self:
        """Build a graph with at most ``degree`` outgoing edges per node.

        ``points`` must be distinct and scaled with :func:`rescale_vectors`.
        """
        order = np.random.default_rng(0).permutation(len(points))
        # Allocate twice the degree per node so that reverse edges rarely trigger pruning.
        graph = cls(
            points, np.full((len(points), 2 * degree), NO_NODE, np.int32), order[:1]
        )
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = order[
                num_inserted : num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 4)
            ]
            graph = cls(
                points, graph.edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)]
            )
            candidates = graph.search(points[new_nodes], beam)
            graph.edges[new_nodes, :degree] = robust_prune(
                points, new_nodes, candidates, degree, alpha
            )
            graph._link_back(new_nodes, degree, alpha)
            num_inserted += len(new_nodes)

        edges = robust_prune(points, np.arange(len(points)), graph.edges, degree, alpha)
        entries = order[:_NUM_ENTRY_POINTS]
        return cls(
            points,
            edges,
            np.concatenate([entries, _find_unreachable_nodes(edges, entries)]),
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the approximate top ``beam`` nodes for each query, by descending inner product."""
        batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
        return np.concatenate([self._search(batch, beam) for batch in batches])

    def _search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        # NO_NODE (-1) maps to the extra last column, even when the array is indexed as flat.
        is_visited = np.zeros((len(queries), len(self.points) + 1), bool)
        is_visited[:, NO_NODE] = is_visited[:, self.entries] = True

        active = np.arange(len(queries))
        candidates = np.broadcast_to(
            self.entries.astype(np.int32), (len(queries), len(self.entries))
        )
        candidate_scores = queries @ self.points[self.entries].T
        while len(active):
            rows = np.arange(len(active))[:, None]
            merged_scores = np.hstack([scores[active], candidate_scores])
            top_idx = np.argsort(-merged_scores, axis=1)[:, :beam]
            nodes[active] = np.hstack([nodes[active], candidates])[rows, top_idx]
            is_open[active] = np.hstack([is_open[active], candidates != NO_NODE])[
                rows, top_idx
            ]
            scores[active] = merged_scores[rows, top_idx]

            active = active[is_open[active].any(axis=1)]
            expansions = []
            for _ in range(_NODES_PER_STEP):
                beam_idx = is_open[active].argmax(axis=1)
                is_open[active, beam_idx] = False
                neighbours = self.edges[nodes[active, beam_idx]]
                flat_idx = active[:, None] * is_visited.shape[1] + neighbours
                expansions.append(
                    np.where(is_visited.take(flat_idx), NO_NODE, neighbours)
                )
                is_visited.put(flat_idx, True)
            candidates = np.hstack(expansions)
            query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            candidate_scores[query_idx, candidate_idx] = np.einsum(
                "ij,ij->i",
                queries.take(active[query_idx], axis=0),
                self.points.take(candidates[query_idx, candidate_idx], axis=0),
            )
        return nodes

    def _link_back(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges to ``new_nodes``, pruning any adjacency list that would overflow."""
        targets = self.edges[new_nodes, :degree].ravel()
        sources = np.repeat(new_nodes, degree)
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        targets, sources = targets[order], sources[order]
        while len(targets):
            rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
            slots = (
                np.count_nonzero(self.edges[targets] != NO_NODE, axis=1)
                + rank_in_target
            )
            has_capacity = slots < self.edges.shape[1]
            self.edges[targets[has_capacity], slots[has_capacity]] = sources[
                has_capacity
            ]
            targets = targets[~has_capacity]
            sources = sources[~has_capacity]
            full_nodes = np.unique(targets)
            pruned_edges = robust_prune(
                self.points, full_nodes, self.edges[full_nodes], degree, alpha
            )
            self.edges[full_nodes] = np.hstack(
                [pruned_edges, np.full_like(pruned_edges, NO_NODE)]
            )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors by a common factor and cast them to float32.

    Extreme outliers are scaled individually so that their products do not overflow or underflow.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scales = np.clip(
        np.median(max_abs), max_abs / _MAX_SCALE_RATIO, max_abs * _MAX_SCALE_RATIO
    )
    return (vectors / scales).astype(np.float32)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours from each node's candidates.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than
    to the node. Remaining slots use a relaxed rule that only skips those ``alpha`` times closer.
    """
    edges = np.full((len(nodes), degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = candidates[start : start + _BATCH_SIZE]
        rows = np.arange(len(batch))
        offsets = points[batch] - points[nodes[start : start + _BATCH_SIZE], None]
        node_sq_dist = np.einsum("ijk,ijk->ij", offsets, offsets)
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        selected_sq_dist = np.where(
            batch == NO_NODE, np.float32(-1), np.float32(np.inf)
        )
        for slot in range(degree):
            passes_strict = selected_sq_dist > node_sq_dist
            passes_relaxed = alpha**2 * selected_sq_dist > node_sq_dist
            is_eligible = np.where(
                passes_strict.any(axis=1, keepdims=True), passes_strict, passes_relaxed
            )
            nearest = np.where(is_eligible, node_sq_dist, np.inf).argmin(axis=1)
            edges[start + rows, slot] = np.where(
                is_eligible[rows, nearest], batch[rows, nearest], NO_NODE
            )
            nearest_sq_dist = (
                node_sq_dist
                + node_sq_dist[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            selected_sq_dist = np.minimum(selected_sq_dist, nearest_sq_dist)
            selected_sq_dist[rows, nearest] = -1
    return edges


def _find_unreachable_nodes(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the nodes that are unreachable from ``entries`` after pruning."""
    is_visited = np.zeros(len(edges) + 1, bool)
    is_visited[NO_NODE], frontier = True, entries
    while len(frontier):
        is_visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~is_visited[frontier]]
    return np.flatnonzero(~is_visited)
