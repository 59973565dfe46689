"""Measures of nearness between vectors, for use inside tasks. Each gives a gain: higher is nearer."""

import numpy as np

from passagework.functions.vectors import normalize_rows


class Metric:
    """The dot product, and the interface of all metrics."""

    def prepare(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors in the form that `estimate` takes."""
        return vectors.astype(np.float64)

    def estimate(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The gain of every query with every entry, to within `error`."""
        return queries @ entries.T

    def error(self, dimension: int) -> float:
        """How far an estimate can be off, beyond the limits of double precision."""
        return 0.0

    def exact(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The gain of each query with the entry beside it, in double precision."""
        return _rowwise_dot(queries.astype(np.float64), entries.astype(np.float64))

    def is_indifferent(self, query: np.ndarray) -> bool:
        """Whether every entry has the same gain for this query."""
        return not query.any()


class Cosine(Metric):
    """The cosine; 0 if either vector is all zeros. Unit vectors can be screened in single precision."""

    def prepare(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_rows(vectors).astype(np.float32)

    def error(self, dimension: int) -> float:
        return (dimension + 4) * 2.0**-24

    def exact(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        queries = queries.astype(np.float64)
        entries = entries.astype(np.float64)
        lengths = np.sqrt(
            _rowwise_dot(queries, queries) * _rowwise_dot(entries, entries)
        )
        return _rowwise_dot(queries, entries) / np.where(lengths == 0, 1, lengths)


class NegativeDistance(Metric):
    """Minus the Euclidean distance."""

    def estimate(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        scale = _rowwise_dot(queries, queries)[:, None] + _rowwise_dot(entries, entries)
        squared = scale - 2 * queries @ entries.T
        # For nearly equal vectors that difference cancels, so their distance is taken directly.
        close = squared < 1e-4 * scale
        for row in np.flatnonzero(close.any(axis=1)):
            squared[row, close[row]] = np.square(
                entries[close[row]] - queries[row]
            ).sum(axis=1)
        return -np.sqrt(squared)

    def exact(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        gaps = queries.astype(np.float64) - entries
        return -np.sqrt(_rowwise_dot(gaps, gaps))

    def is_indifferent(self, query: np.ndarray) -> bool:
        return False


METRICS = {"cosine": Cosine(), "dot": Metric(), "l2": NegativeDistance()}


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
