"""Random projection forest for maximum inner product search over the vectors of one shard.

Each node splits its vectors at the median of their projections onto a random direction. All trees
are searched through one priority queue, ordered by the query's total distance on the wrong side of
a node's ancestor hyperplanes. Candidates from the visited leaves are then reranked by exact score.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

_TINY = np.finfo(float).tiny


class ProjectionForest:
    """Index of ``n_trees`` complete binary trees over ``vectors``, with bounded leaf size.

    Node *i* has children *2i* and *2i + 1*. Some rows appear twice in a tree as padding, so that
    all leaves have the same size and a whole level can be split at once.
    """

    def __init__(
        self, vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int = 0
    ) -> None:
        self._vectors = vectors
        self._n_leaves = 1 << max(math.ceil(math.log2(len(vectors) / leaf_size)), 0)
        self._largest = np.abs(vectors).max(axis=0)
        points = _project_to_sphere(vectors / self._largest.max())
        self._planes = np.zeros((n_trees, self._n_leaves, points.shape[1]), np.float32)
        self._cuts = np.zeros((n_trees, self._n_leaves), np.float32)
        rng = np.random.default_rng(seed)
        self._leaves = np.vstack(
            [self._grow(tree, points, rng) for tree in range(n_trees)]
        )

    def _grow(
        self, tree: int, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Build one tree's hyperplanes and return the row indices in each leaf."""
        padded_size = math.ceil(len(points) / self._n_leaves) * self._n_leaves
        members = np.resize(rng.permutation(len(points)), (1, padded_size))
        while (width := len(members)) < self._n_leaves:
            nodes = np.arange(width)
            half = members.shape[1] // 2
            endpoints = points[members[nodes, rng.integers(2 * half, size=(2, width))]]
            # Two sampled members give a data-dependent direction; noise handles identical points.
            planes = (
                endpoints[0]
                - endpoints[1]
                + 1e-6 * rng.standard_normal(endpoints[0].shape, np.float32)
            )
            planes /= np.linalg.norm(planes, axis=1, keepdims=True)
            projections = (points[members] @ planes[:, :, None])[:, :, 0]
            order = np.argpartition(projections, half, axis=1)
            self._planes[tree, width : 2 * width] = planes
            self._cuts[tree, width : 2 * width] = projections[nodes, order[:, half]]
            members = np.take_along_axis(members, order, axis=1).reshape(
                2 * width, half
            )
        return members

    def _nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf indices from all trees in best-first order."""
        direction = np.append(query / np.abs(query).max(), 0).astype(np.float32)
        margins = (
            self._planes @ (direction / np.linalg.norm(direction)) - self._cuts
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self._n_leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin >= 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield (tree - 1) * self._n_leaves + node

    def search(
        self, query: np.ndarray, k: int, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows within ``n_leaves`` leaves, and their exact inner products."""
        is_candidate = np.zeros(len(self._vectors), bool)
        is_candidate[
            self._leaves[list(islice(self._nearest_leaves(query), n_leaves))]
        ] = True
        rows = np.flatnonzero(is_candidate)
        return self._rerank(
            query, rows if len(rows) >= k else np.arange(len(is_candidate)), k
        )

    def _rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ascending ``rows`` with scores; ties go to the earlier row.

        A matrix product may round identical rows differently, so it is only used to prune
        candidates. Final scores are summed in component order to keep them deterministic.
        """
        if len(rows) > k:
            approx_scores = self._vectors.take(rows, axis=0) @ query
            tolerance = 1e-12 * (self._largest @ np.abs(query)) + _TINY
            rows = rows[
                ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
            ]
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def leaves_for_recall(self, queries: np.ndarray, k: int, recall: float) -> int:
        """Return how many leaves these queries must visit to reach ``recall`` at ``k``."""
        all_rows = np.arange(len(self._vectors))
        visit_counts = []
        for query in queries:
            missing = set(self._rerank(query, all_rows, k)[0].tolist())
            for n_visited, leaf in enumerate(self._nearest_leaves(query), start=1):
                found = missing.intersection(self._leaves[leaf].tolist())
                visit_counts += [n_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            int(np.quantile(visit_counts, recall, method="higher")), len(self._planes)
        )


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)
