"""Finding the nearest of many centres, inside a task."""

import math
from collections.abc import Iterator

import numpy as np

_REGION_PASSES = 4
_DISTANCES_PER_STEP = 1 << 18


class CentreFinder:
    """Assigns vectors to centres; equal vectors always get the same one.

    By default a vector is compared with all K centres. With `regions_visited`, the centres are
    grouped into √K regions and a vector looks only into that many. This is approximate, above all on
    unclustered vectors, but 12 regions need a twentieth of the comparisons at 300,000 centres.
    """

    def __init__(self, centres: np.ndarray, regions_visited: int | None = None):
        self.centres = centres
        self.regions_visited = regions_visited
        self.hubs = None
        self.regions = []
        if regions_visited:
            hubs = centres[: math.isqrt(len(centres))]
            for _ in range(_REGION_PASSES):
                groups = _group_rows_by_centroid(
                    nearest_centroids(centres, hubs, 1)
                ).values()
                hubs = np.array([centres[members].mean(axis=0) for members in groups])
            # Each centre joins its two nearest regions, so one near a border is found from either side.
            regions = _group_rows_by_centroid(
                nearest_centroids(centres, hubs, min(2, len(hubs)))
            )
            self.hubs = hubs[list(regions)]
            self.regions = list(regions.values())

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's centre."""
        if self.hubs is None:
            return nearest_centroids(vectors, self.centres, 1).ravel()
        visited = nearest_centroids(
            vectors, self.hubs, min(self.regions_visited, len(self.hubs))
        )
        chosen = np.zeros(len(vectors), np.int32)
        best = np.full(len(vectors), -np.inf)
        for region, rows in _group_rows_by_centroid(visited).items():
            members = self.regions[region]
            near = centroid_scores(vectors[rows], self.centres[members])
            better = near.max(axis=1) > best[rows]
            chosen[rows[better]], best[rows[better]] = members[
                near[better].argmax(axis=1)
            ], near[better].max(axis=1)
        return chosen


def centroid_scores(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, a value per centre that rises as their Euclidean distance falls."""
    values = vectors @ centres.T
    values -= np.einsum("ij,ij->i", centres, centres) / 2
    return values


def nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """The numbers of each vector's `count` nearest centres, the nearest first."""
    chosen = np.empty((len(vectors), count), np.int32)
    for rows in steps(vectors, centres):
        near = centroid_scores(vectors[rows], centres)
        best = (
            near.argmax(axis=1)[:, None]
            if count == 1
            else near.argpartition(-count, axis=1)[:, -count:]
        )
        chosen[rows] = np.take_along_axis(
            best, np.argsort(-np.take_along_axis(near, best, axis=1)), axis=1
        )
    return chosen


def steps(vectors: np.ndarray, centres: np.ndarray) -> Iterator[slice]:
    """Ranges of vectors whose distances to all centres take little memory."""
    step = max(64, _DISTANCES_PER_STEP // len(centres))
    return (slice(start, start + step) for start in range(0, len(vectors), step))


def _group_rows_by_centroid(choices: np.ndarray) -> dict[int, np.ndarray]:
    """For each number in a result of `closest`, the rows that hold it."""
    order = np.argsort(choices, axis=None, kind="stable")
    distinct, starts = np.unique(choices.ravel()[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order // choices.shape[1], starts[1:])))
