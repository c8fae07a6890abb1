"""M-tree index over one shard of integer vectors, with best-first maximum inner product search.

Each page (node) holds entries. A routing entry has a vector, a child page and a covering radius for
that subtree. Every entry stores its distance to its parent routing entry. See Ciaccia, Patella and
Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces" (1997).

The inner product is not a metric, so the problem is reduced to nearest neighbor search. Each vector
is augmented with one component that raises its norm to the maximum norm M, and each query with a
zero. The squared distance is then |q|^2 + M^2 - 2 * dot(q, x), so the nearest vectors are those
with the highest scores.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min + 1
# Scores are clamped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = np.iinfo(np.int64).max - 1

_DOUBLE_EXACT_LIMIT = 2.0**52
_LONG_EXACT_LIMIT = 2.0**62


@dataclass(frozen=True)
class MTree:
    """M-tree entries in columnar form, sorted by `page`. Page 0 is the root."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load the tree top-down, partitioning sets that overflow a page by nearest pivot."""
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        pages = []
        pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
        while pending:
            rows, parent_distances = pending.popleft()
            entries = np.arange(len(rows))
            child = np.full(len(rows), NO_CHILD)
            radius = np.zeros(len(rows))
            if len(rows) > page_size:
                entries, groups = _partition(points[rows], page_size)
                child = len(pages) + len(pending) + 1 + np.arange(len(entries))
                radius = np.zeros(len(entries))
                for i, (pivot, group) in enumerate(zip(entries, groups)):
                    distances = np.linalg.norm(
                        points[rows[group]] - points[rows[pivot]], axis=1
                    )
                    radius[i] = distances.max()
                    pending.append((rows[group], distances))
            page = np.full(len(entries), len(pages))
            pages.append(
                (page, child, radius, parent_distances[entries], rows[entries])
            )
        *columns, rows = map(np.concatenate, zip(*pages))
        return cls(*columns, ids[rows], vectors[rows])


class TopKSearch:
    """Search one tree for the top `k` `scores` and their `ids` for a batch of queries.

    Each query has its own priority queue of pages, ordered by a lower bound on the distance to
    their vectors. Queries advance in lockstep so that those visiting the same page share a matrix
    multiplication, and each visits more pages per iteration as its bound converges. `computed`
    counts the inner products evaluated.

    Only scores above a query's `score_threshold` are returned, which allows pruning from the root.
    """

    def __init__(
        self,
        tree: MTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        score_threshold: np.ndarray | int = NO_SCORE,
    ):
        self._tree, self._query_ids = tree, query_ids
        self._edges = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        sq_norms = _squared_norms(tree.vector)
        self._base = _squared_norms(queries) + sq_norms.max()
        self._lengths = np.sqrt(sq_norms)
        # Pad the bounds by more than the rounding error so that ties are never pruned.
        self._margin = 1e-6 * np.sqrt(self._base)
        dtype = np.float64 if self._base.max() < _DOUBLE_EXACT_LIMIT else np.int64
        self._queries = queries.astype(dtype)
        self._vectors = tree.vector.astype(dtype)
        self._query_lengths = np.sqrt(_squared_norms(queries))

        self._to_beat = np.full(len(queries), score_threshold)[:, None]
        self.scores = self._to_beat.repeat(k, axis=1)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._reach = np.full(len(queries), np.finfo(np.float64).max)
        self._queue = np.full((len(queries), len(self._edges) - 1), np.inf)
        self._to_router = np.zeros_like(self._queue)
        self._queue[:, 0] = 0
        self._tighten(np.arange(len(queries)))

    def run(self) -> dict[str, np.ndarray]:
        """Search until no queued page is within the search radius; return results as columns."""
        iteration = 0
        while self._take_turn(pages=1 << max(0, 2 * iteration - 6)):
            iteration += 1
        query_idx, rank = np.nonzero(self.scores > self._to_beat)
        return {
            "query_id": self._query_ids[query_idx],
            "vec_id": self.ids[query_idx, rank],
            "score": self.scores[query_idx, rank],
        }

    def _take_turn(self, pages: int) -> bool:
        self._queue[self._queue > self._reach[:, None]] = np.inf
        nearest_pages = np.argsort(self._queue, axis=1)[
            :, : min(pages, self._queue.shape[1])
        ]
        selected = np.zeros(self._queue.shape, bool)
        np.put_along_axis(selected, nearest_pages, True, axis=1)
        selected &= np.isfinite(self._queue)
        for page in np.flatnonzero(selected.any(axis=0)):
            query_idx = np.flatnonzero(
                selected[:, page] & (self._queue[:, page] <= self._reach)
            )
            self._queue[selected[:, page], page] = np.inf
            self._visit(page, query_idx)
        return selected.any()

    def _visit(self, page: int, query_idx: np.ndarray) -> None:
        tree = self._tree
        entries = np.arange(self._edges[page], self._edges[page + 1])
        # Prune with the triangle inequality on stored distances before computing inner products.
        min_dist = np.abs(
            self._to_router[query_idx, page, None] - tree.parent_distance[entries]
        )
        in_range = min_dist - tree.radius[entries] <= self._reach[query_idx, None]
        query_idx = query_idx[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if not len(query_idx):
            return
        scores = self._products(query_idx, entries)
        self.computed += scores.size
        if tree.child[entries[0]] == NO_CHILD:
            clamped = scores.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(
                np.int64, copy=False
            )
            self._offer(query_idx, tree.vec_id[entries], clamped)
        else:
            children = np.ix_(query_idx, tree.child[entries])
            self._to_router[children] = _distance(self._base[query_idx, None], scores)
            self._queue[children] = self._to_router[children] - tree.radius[entries]

    def _products(self, query_idx: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Compute exact inner products, falling back to Python ints if int64 could overflow."""
        left = self._queries[query_idx]
        right = self._vectors[entries].T
        if (
            self._query_lengths[query_idx].max() * self._lengths[entries].max()
            < _LONG_EXACT_LIMIT
        ):
            return (left @ right).astype(np.int64)
        return left.astype(object) @ right.astype(object)

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self._query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._tighten(query_idx)

    def _tighten(self, query_idx: np.ndarray) -> None:
        full = query_idx[self.scores[query_idx, -1] > NO_SCORE]
        self._reach[full] = (
            _distance(self._base[full], self.scores[full, -1]) + self._margin[full]
        )


def _partition(
    points: np.ndarray, page_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Select pivots by farthest-first traversal and group the points by nearest pivot."""
    num_pivots = min(page_size, -(-2 * len(points) // page_size))
    sq_norms, pivots = _squared_norms(points), [0]
    nearest = np.zeros(len(points), np.intp)
    min_sq_dists = np.full(len(points), np.inf)
    for i in range(num_pivots):
        sq_dists = sq_norms + sq_norms[pivots[-1]] - 2 * (points @ points[pivots[-1]])
        nearest[sq_dists < min_sq_dists], min_sq_dists = i, np.minimum(
            sq_dists, min_sq_dists
        )
        pivots.append(min_sq_dists.argmax())
    if np.bincount(nearest).max() > 0.9 * len(points):
        # Distance cannot separate duplicates, so split evenly to keep the tree shallow.
        groups = np.array_split(np.lexsort((min_sq_dists, nearest)), num_pivots)
        return np.array([group[0] for group in groups]), groups
    used = np.unique(nearest)
    return np.array(pivots)[used], [np.flatnonzero(nearest == i) for i in used]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distance(sq_norm_sum: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt((sq_norm_sum - 2 * scores.astype(np.float64)).clip(0))
