"""Build and search one subtree of an M-tree (Ciaccia, Patella and Zezula, 1997) within a single task.

The inner product is not a metric, so vectors are lifted onto a sphere (Bachrach et al., 2014): each
entry gets an extra component that raises its norm to the maximum entry norm, and each query gets a
zero. The Euclidean distance between the two then decreases as their inner product increases.
"""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Scores are exact, but distances have rounding error. Every bound is relaxed by this fraction of the vector norms.
_TOLERANCE = 1e-6
_DOUBLE_PRECISION_LIMIT = 2.0**52


@dataclass(frozen=True)
class Sphere:
    """The lifted space for entries whose squared norm is at most `squared_radius`."""

    squared_radius: float

    def lift(self, entries: np.ndarray) -> np.ndarray:
        """Map entries onto the sphere by appending one component."""
        return np.column_stack(
            [
                entries,
                np.sqrt(np.maximum(self.squared_radius - squared_lengths(entries), 0)),
            ]
        )

    def distance(self, query_sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner product scores to distances in the lifted space, given the squared query norms."""
        return np.sqrt(
            np.maximum(query_sq_norms + self.squared_radius - 2.0 * scores, 0)
        )

    def reach(self, query_sq_norms: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which all entries score below its minimum score."""
        slack = _TOLERANCE * np.sqrt(query_sq_norms + self.squared_radius)
        return np.where(
            min_scores == NO_SCORE,
            np.inf,
            self.distance(query_sq_norms, min_scores) + slack,
        )


class PageSlots(NamedTuple):
    """The slots of all pages in a subtree, in columnar form. Page 0 is the subtree's root.

    A leaf slot holds an entry, with its id in `target`. An internal slot holds a routing object,
    its child page number in `target`, and a `radius` that covers all entries below it. `to_parent`
    is the distance to the routing object of the page that contains the slot.
    """

    page: np.ndarray
    leaf: np.ndarray
    target: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    vector: np.ndarray


class Hits(NamedTuple):
    """The top-scoring entries for each query, and the number of distances computed to find them."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray
    computed: int


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Points and centers must lie on the same sphere."""
    return (points @ centers.T).argmax(axis=1)


def bulk_load(
    ids: np.ndarray,
    vectors: np.ndarray,
    root_vector: np.ndarray,
    sphere: Sphere,
    page_size: int,
) -> PageSlots:
    """Build the subtree under the routing object `root_vector`, clustering top-down around sampled entries."""
    points = sphere.lift(vectors)
    rng = np.random.default_rng(0)
    pending = [(np.argsort(ids), sphere.lift(root_vector[None])[0])]
    pages = []
    for page, (members, parent) in enumerate(pending):
        if is_leaf := len(members) <= page_size:
            object_idx, targets, radii = members, ids[members], np.zeros(len(members))
        else:
            clusters = [
                members[cluster]
                for cluster in _cluster(points[members], page_size, rng)
            ]
            object_idx = np.array(
                [
                    cluster[(points[cluster] @ points[cluster].mean(axis=0)).argmax()]
                    for cluster in clusters
                ]
            )
            radii = [
                np.linalg.norm(points[cluster] - points[i], axis=1).max()
                for cluster, i in zip(clusters, object_idx)
            ]
            targets = len(pending) + np.arange(len(clusters))
            pending.extend(zip(clusters, points[object_idx]))
        parent_dists = np.linalg.norm(points[object_idx] - parent, axis=1)
        num_slots = len(object_idx)
        pages.append(
            (
                np.full(num_slots, page),
                np.full(num_slots, is_leaf),
                targets,
                radii,
                parent_dists,
                vectors[object_idx],
            )
        )
    return PageSlots(*map(np.concatenate, zip(*pages)))


def _cluster(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Group points into at most `page_size` clusters. Split evenly on heavy skew, such as from duplicates."""
    num_clusters = min(page_size, -(-2 * len(points) // page_size))
    assignments = nearest(
        points, points[rng.choice(len(points), num_clusters, replace=False)]
    )
    order = np.argsort(assignments, kind="stable")
    sizes = np.bincount(assignments)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(order, num_clusters)
    return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


def best_first_search(
    slots: PageSlots,
    root_vector: np.ndarray,
    sphere: Sphere,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top `k` entries that meet its minimum score, breaking ties by smallest id.

    Queries share one priority queue, so a page is scored for all its active queries in a single
    matrix product. The page with the smallest lower bound is visited next. A query skips a page
    whose covering ball is farther away than its current k-th best entry. A slot is pruned without
    computing any distance to it if its stored parent distance puts it outside the search radius
    of every active query.
    """
    slots = PageSlots(
        *(column[np.lexsort((slots.target, slots.page))] for column in slots)
    )
    page_offsets = np.searchsorted(slots.page, np.arange(slots.page[-1] + 2))
    sq_norms = squared_lengths(queries)
    exact_dtype = (
        float
        if max(sq_norms.max(), sphere.squared_radius) < _DOUBLE_PRECISION_LIMIT
        else np.int64
    )
    vectors = slots.vector.astype(exact_dtype)
    queries = queries.astype(exact_dtype)
    top_k = _TopKBuffer(min_scores, k)
    search_radii = sphere.reach(sq_norms, min_scores)
    num_computed = len(queries)

    queue = [
        (
            0.0,
            0,
            np.inf,
            np.arange(len(queries)),
            sphere.distance(sq_norms, queries @ root_vector),
        )
    ]
    while queue:
        _, page, radius, query_idx, routing_dists = heapq.heappop(queue)
        in_range = routing_dists - radius <= search_radii[query_idx]
        query_idx = query_idx[in_range]
        routing_dists = routing_dists[in_range]
        slot_idx = np.arange(page_offsets[page], page_offsets[page + 1])
        # Prune by the triangle inequality: |d(query, parent) - d(slot, parent)| <= d(query, slot).
        is_candidate = (routing_dists - search_radii[query_idx])[
            :, None
        ] <= slots.to_parent[slot_idx] + slots.radius[slot_idx]
        is_candidate &= (routing_dists + search_radii[query_idx])[
            :, None
        ] >= slots.to_parent[slot_idx] - slots.radius[slot_idx]
        query_idx = query_idx[is_candidate.any(axis=1)]
        slot_idx = slot_idx[is_candidate.any(axis=0)]
        if not len(query_idx):
            continue

        scores = queries[query_idx] @ vectors[slot_idx].T
        num_computed += scores.size
        if slots.leaf[slot_idx[0]]:
            updated_idx = top_k.offer(query_idx, slots.target[slot_idx], scores)
            search_radii[updated_idx] = sphere.reach(
                sq_norms[updated_idx], top_k.scores[updated_idx, -1]
            )
            continue
        for slot, distances in zip(
            slot_idx, sphere.distance(sq_norms[query_idx], scores.T)
        ):
            lower_bounds = distances - slots.radius[slot]
            if (in_range := lower_bounds <= search_radii[query_idx]).any():
                child = (
                    lower_bounds[in_range].min(),
                    slots.target[slot],
                    slots.radius[slot],
                    query_idx[in_range],
                    distances[in_range],
                )
                heapq.heappush(queue, child)
    return Hits(
        np.nonzero(~top_k.vacant)[0],
        top_k.ids[~top_k.vacant],
        top_k.scores[~top_k.vacant],
        num_computed,
    )


class _TopKBuffer:
    """The current top `k` entries per query, in rank order. Unfilled positions hold the query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)
        self.vacant = np.ones(self.scores.shape, bool)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge a score matrix into the buffer and return the indices of the queries whose top-k changed."""
        meets_cutoff = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[meets_cutoff]
        scores = scores[meets_cutoff].astype(np.int64)
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        is_improved = (
            (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        ).any(axis=1)
        query_idx = query_idx[is_improved]
        scores = scores[is_improved]

        is_empty = np.hstack([self.vacant[query_idx], np.zeros(scores.shape, bool)])
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        order = np.lexsort((is_empty, ids, ~scores))[:, : self.scores.shape[1]]
        for buffer, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.vacant, is_empty),
        ):
            buffer[query_idx] = np.take_along_axis(merged, order, axis=1)
        return query_idx
