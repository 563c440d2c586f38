"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search on integer vectors.

The inner product is not a metric, so the problem is reduced to nearest-neighbour search. Each
stored vector gets an extra coordinate that raises its norm to the maximum, and queries get 0 there.
The squared Euclidean distance is then a per-query constant minus twice the inner product.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = -(2**63) + 1
# Bounds are widened by this fraction of the vector norm, which far exceeds the rounding error.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each entry is a vector index, with its distance to the page's routing vector.

    In an internal page, each entry points to a child and has a covering radius for that subtree.
    A leaf has no children, and its radii are zero.
    """

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[Page]


class Neighbours(NamedTuple):
    """One row of ``ids`` and ``scores`` per query, best first, padded with ``NO_SCORE``."""

    ids: np.ndarray
    scores: np.ndarray
    products_computed: int


class MTree:
    """A bulk-loaded tree of equal-dimension vectors whose squared norms fit in 63 bits."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 64
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self._page_size = page_size
        squared_norms = (vectors**2).sum(axis=1)
        self.longest_square = int(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(self.longest_square - squared_norms)]
        )
        self._random = np.random.default_rng(0)
        self.root = self._load(np.arange(len(ids)), np.zeros(len(ids)))

    def _load(self, members: np.ndarray, parent_distances: np.ndarray) -> Page:
        """Build a subtree by recursively clustering the members around sampled pivots."""
        if len(members) <= self._page_size:
            return Page(members, parent_distances, np.zeros(len(members)), [])
        fanout = min(self._page_size, 2 * len(members) // self._page_size)
        pivots = self._random.choice(len(members), fanout, replace=False)
        products = self._points[members] @ self._points[members[pivots]].T
        distances = np.sqrt(np.maximum(2.0 * self.longest_square - 2 * products, 0))
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.95 * len(members):
            # Duplicate vectors are equidistant from all pivots, so assign them round-robin.
            assignments = np.arange(len(members)) % fanout
        cluster_ids = np.unique(assignments)
        clusters = [
            (members[assignments == i], distances[assignments == i, i])
            for i in cluster_ids
        ]
        return Page(
            entries=members[pivots[cluster_ids]],
            parent_distances=parent_distances[pivots[cluster_ids]],
            radii=np.array([pivot_distances.max() for _, pivot_distances in clusters]),
            children=[self._load(*cluster) for cluster in clusters],
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Neighbours:
        """Return the top ``k`` inner products for each query, breaking ties by the smaller id.

        ``excluded_ids`` holds one id per query to omit from that query's results.
        """
        return _BestFirstSearch(self, queries, k, excluded_ids).run()


class _BestFirstSearch:
    """A batched best-first search that reads each page once for all queries that need it.

    Pages are prioritized by the lower bound on their distance to any of those queries.
    """

    def __init__(
        self, tree: MTree, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> None:
        self._tree = tree
        self._excluded = excluded_ids
        self._k = k
        squared_norms = (queries**2).sum(axis=1)
        exact_dtype = (
            np.float64
            if max(tree.longest_square, squared_norms.max()) < 2**53
            else np.int64
        )
        self._queries = queries.astype(exact_dtype)
        self._vectors = tree.vectors.astype(exact_dtype)
        self._constants = squared_norms + float(tree.longest_square)
        self._tolerance = _TOLERANCE * np.sqrt(self._constants)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._bounds = np.full(len(queries), np.inf)
        self._computed = 0

    def run(self) -> Neighbours:
        all_query_idx = np.arange(len(self._queries))
        tiebreaker = count()
        zeros = np.zeros(len(all_query_idx))
        queue = [(0.0, next(tiebreaker), self._tree.root, all_query_idx, zeros, 0.0)]
        while queue:
            _, _, page, query_idx, dist_to_parent, radius = heappop(queue)
            in_range = dist_to_parent - radius <= self._bounds[query_idx]
            query_idx, entries = self._unpruned(
                page, query_idx[in_range], dist_to_parent[in_range]
            )
            if not len(query_idx):
                continue
            scores = self._queries[query_idx] @ self._vectors[page.entries[entries]].T
            self._computed += scores.size
            if not page.children:
                self._offer(
                    query_idx,
                    self._tree.ids[page.entries[entries]],
                    scores.astype(np.int64),
                )
                continue
            for entry, distances in zip(entries, self._distances(query_idx, scores.T)):
                child = page.children[entry]
                radius = page.radii[entry]
                if (in_range := distances - radius <= self._bounds[query_idx]).any():
                    lower_bound = distances[in_range].min() - radius
                    heappush(
                        queue,
                        (
                            lower_bound,
                            next(tiebreaker),
                            child,
                            query_idx[in_range],
                            distances[in_range],
                            radius,
                        ),
                    )
        return Neighbours(self._ids, self._scores, self._computed)

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._constants[query_idx] - 2.0 * scores, 0))

    def _unpruned(
        self, page: Page, query_idx: np.ndarray, dist_to_parent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries left by triangle inequality pruning on stored distances."""
        lower_bounds = (
            np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self._bounds[query_idx, None]
        return query_idx[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a leaf's scores into the current top k and tighten the pruning bounds."""
        if self._excluded is not None:
            scores[self._excluded[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self._ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_idx], scores])
        top_k = np.lexsort([ids, -scores])[:, : self._k]
        self._ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        kth_distances = self._distances(query_idx, self._scores[query_idx, -1])
        self._bounds[query_idx] = kth_distances + self._tolerance[query_idx]
