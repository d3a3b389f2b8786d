"""A KD-tree for exact, batched maximum inner product search.

See Friedman, Bentley and Finkel, "An algorithm for finding best matches in logarithmic expected
time" (1977), and Arya and Mount, "Algorithms for fast vector quantization" (1993).
"""

import math
from typing import NamedTuple

import numpy as np


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, point ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class KDTree:
    """A KD-tree with median splits on the widest dimension and a tight bounding box per node.

    Nodes use 1-based heap indexing: node `n` has children `2n` and `2n + 1`. Splits are made by
    position, so the tree is balanced even if all points are equal. Points and queries are
    doubles, or Python integers when a score could exceed 53 bits.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._first_leaf = 1 << max(
            0, math.ceil(math.log2(len(ids) / max(leaf_size, 2)))
        )
        self._ranges = np.tile([0, len(ids)], (2 * self._first_leaf, 1))
        self._low = np.zeros((2 * self._first_leaf, points.shape[1]), points.dtype)
        self._high = self._low.copy()
        order = np.arange(len(ids))
        for node in range(1, 2 * self._first_leaf):
            start, end = self._ranges[node]
            node_points = points[order[start:end]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                split_dim = np.argmax(self._high[node] - self._low[node])
                mid = len(node_points) // 2
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, split_dim], mid)
                ]
                self._ranges[2 * node : 2 * node + 2] = (start, start + mid), (
                    start + mid,
                    end,
                )
        self._ids = ids[order]
        self._points = points[order]
        self.leaves_read = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | float = -math.inf,
        skip_ids: np.ndarray | None = None,
    ) -> Hits:
        """Return the top `k` points per query, ordered by descending score, then ascending id.

        `floors` sets each query's minimum score (inclusive). Each query runs a best-first search,
        expanding the node in its frontier with the highest upper bound. Its threshold rises to the
        `k`th best score so far, and it stops when no remaining bound meets that threshold. Queries
        advance in lockstep, so those at the same leaf share one matrix multiplication.
        """
        top_k = _TopK(len(queries), k, floors, np.result_type(self._points, float))
        frontier = np.full(
            (len(queries), len(self._ranges)), -math.inf, top_k.floors.dtype
        )
        active = np.arange(len(queries))
        frontier[:, 1] = self._bounds(queries, np.ones_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            should_visit = (bounds >= top_k.floors[active]) & (bounds > -math.inf)
            active = active[should_visit]
            nodes = nodes[should_visit]
            frontier[active, nodes] = -math.inf

            is_leaf = nodes >= self._first_leaf
            query_indices = active[~is_leaf]
            parents = nodes[~is_leaf]
            for children in (2 * parents, 2 * parents + 1):
                frontier[query_indices, children] = self._bounds(
                    queries[query_indices], children
                )
            if is_leaf.any():
                hits = self._read_leaves(
                    queries, active[is_leaf], nodes[is_leaf], top_k.floors
                )
                if skip_ids is not None:
                    keep_mask = hits.ids != skip_ids[hits.queries]
                    hits = Hits(*(column[keep_mask] for column in hits))
                top_k.admit(hits)
        return top_k.hits(np.arange(len(queries)))

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the upper bound on each query's score within its node's bounding box."""
        return np.maximum(self._high[nodes] * queries, self._low[nodes] * queries).sum(
            axis=1
        )

    def _read_leaves(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        leaves: np.ndarray,
        floors: np.ndarray,
    ) -> Hits:
        """Scan each query's leaf and return the points that meet its score threshold."""
        self.leaves_read += len(leaves)
        order = np.argsort(leaves)
        query_indices = query_indices[order]
        leaves = leaves[order]
        starts, ends = self._ranges[leaves].T
        query_vectors = queries[query_indices]
        scores = np.full(
            (len(query_indices), (ends - starts).max()), -math.inf, floors.dtype
        )
        offsets = np.flatnonzero(np.diff(leaves, prepend=0, append=0)).tolist()
        for lo, hi in zip(offsets, offsets[1:], strict=False):
            points = self._points[starts[lo] : ends[lo]]
            scores[lo:hi, : len(points)] = query_vectors[lo:hi] @ points.T
        is_hit = (scores >= floors[query_indices, None]) & (scores > -math.inf)
        rows, cols = np.divmod(np.flatnonzero(is_hit), is_hit.shape[1])
        return Hits(
            query_indices[rows], self._ids[starts[rows] + cols], scores[rows, cols]
        )


class _TopK:
    """Tracks each query's top `k` points and its minimum score for new candidates (`floors`)."""

    def __init__(
        self, num_queries: int, k: int, floors: np.ndarray | float, kind: np.dtype
    ) -> None:
        self.floors = np.full(num_queries, floors, kind)
        self._scores = np.full((num_queries, k), -math.inf, kind)
        self._ids = np.zeros((num_queries, k), np.int64)

    def hits(self, query_indices: np.ndarray) -> Hits:
        """Return the current hits for the given queries, ordered by query and rank."""
        rows, ranks = np.nonzero(self._scores[query_indices] > -math.inf)
        hit_queries = query_indices[rows]
        return Hits(
            hit_queries, self._ids[hit_queries, ranks], self._scores[hit_queries, ranks]
        )

    def admit(self, new_hits: Hits) -> None:
        """Merge new hits into the top `k` and update the score thresholds."""
        affected = np.unique(new_hits.queries)
        hit_queries, ids, scores = map(
            np.concatenate, zip(self.hits(affected), new_hits, strict=True)
        )
        order = np.lexsort((ids, -scores, hit_queries))
        hit_queries = hit_queries[order]
        ranks = np.arange(len(order)) - np.searchsorted(hit_queries, hit_queries)
        in_top_k = ranks < self._scores.shape[1]
        slots = hit_queries[in_top_k], ranks[in_top_k]
        self._ids[slots], self._scores[slots] = (
            ids[order[in_top_k]],
            scores[order[in_top_k]],
        )
        self.floors[affected] = np.maximum(
            self.floors[affected], self._scores[affected, -1]
        )
