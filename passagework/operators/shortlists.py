"""Per-task step of the similarity join: maintain a running top k for a block of queries.

Pairs are prefiltered with one matrix multiplication per tile. Only candidates that may reach a query's
top k are then scored exactly, pair by pair, so scores never depend on how the rows were batched.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.functions.metrics import Metric
from passagework.functions.vectors import to_matrix

_ENTRY_GROUPS = 64
# Each step processes a tile sized to fit in the CPU cache.
_ENTRIES_PER_STEP = 2048
_QUERIES_PER_STEP = 256
_VALUES_PER_STEP = 1 << 17
# Batches are prepared in chunks small enough for the allocator to reuse their memory.
_VALUES_PER_PART = 1 << 21


class TopKAccumulator:
    """Track the running top k entries for each query. See `nearest` for the input schemas."""

    def __init__(
        self,
        queries: pa.Table,
        dimension: int,
        k: int,
        metric: Metric,
        ties: Sequence[str],
    ):
        self.queries = queries
        self.dimension = dimension
        self.k = k
        self.metric = metric
        self.ties = list(ties)
        self.vectors = to_matrix(queries["vector"], dimension)
        self.prepared = metric.prepare(self.vectors)
        # Estimated scores of k high-scoring entries per query, minimum first. An entry that falls below that
        # minimum by more than the estimation error plus the 6-decimal rounding margin cannot even tie with it.
        self.leaders = np.full((len(queries), k), np.finfo(self.prepared.dtype).min)
        self.slack = 2 * metric.error(dimension) + 2e-6
        self.askers = (
            _group_rows_by_scope(queries["scopes"])
            if "scopes" in queries.column_names
            else None
        )
        self.most_excluded = 0
        if "excluded" in queries.column_names:
            self.most_excluded = (
                pc.max(pc.list_value_length(queries["excluded"])).as_py() or 0
            )
        self.found: list[pa.Table] = []

    def offer(self, entries: pa.RecordBatch) -> None:
        """Score a batch of entries against the queries, respecting scopes and exclusions."""
        sort_keys = self.ties if self.askers is None else ["scope", *self.ties]
        order = pc.sort_indices(
            entries,
            [(name, "ascending") for name in sort_keys],
            null_placement="at_start",
        ).to_numpy()
        chunk_size = max(_ENTRIES_PER_STEP, _VALUES_PER_PART // self.dimension)
        chunks = (
            order[start : start + chunk_size]
            for start in range(0, len(entries), chunk_size)
        )
        if candidates := [
            tile_result
            for chunk in chunks
            for tile_result in self._screen(entries, chunk)
        ]:
            query_idx, entry_idx, estimates = map(np.concatenate, zip(*candidates))
            keep_mask = estimates >= self.leaders[query_idx, 0] - self.slack
            self._keep(query_idx[keep_mask], entry_idx[keep_mask], entries)

    def result(self) -> list[pa.RecordBatch]:
        """Return at most k rows per query, with `query`, the tiebreak columns and `gain`."""
        if not self.found:
            return []
        top_matches = self._best()
        return top_matches.set_column(
            0, "query", self.queries["query"].take(top_matches["row"])
        ).to_batches()

    def _screen(
        self, batch: pa.RecordBatch, entry_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate query indices, entry indices and estimates. `entry_idx` must be in scope and tiebreak order."""
        entries = batch.take(entry_idx)
        if len(retained_idx := self._without_surplus_copies(entries)) < len(entries):
            entries = entries.take(retained_idx)
            entry_idx = entry_idx[retained_idx]
        vectors = to_matrix(entries["vector"], self.dimension)
        prepared = self.metric.prepare(vectors)
        excluded_query_idx, excluded_entry_idx = self._barred(entries)

        for query_idx, start, stop in self._steps(entries):
            estimates = self.metric.estimate(
                self.prepared[query_idx], prepared[start:stop]
            )
            if excluded_query_idx.size:
                in_tile = (
                    np.isin(excluded_query_idx, query_idx)
                    & (excluded_entry_idx >= start)
                    & (excluded_entry_idx < stop)
                )
                estimates[
                    np.searchsorted(query_idx, excluded_query_idx[in_tile]),
                    excluded_entry_idx[in_tile] - start,
                ] = -np.inf
            row_idx, col_idx = self._contenders(
                query_idx, estimates, vectors[start:stop]
            )
            yield query_idx[row_idx], entry_idx[start + col_idx], estimates[
                row_idx, col_idx
            ]

    def _without_surplus_copies(self, entries: pa.RecordBatch) -> np.ndarray:
        """Return the entry indices to score. Duplicate vectors in a scope always tie, so only the first few can be hits."""
        matrix = to_matrix(entries["vector"], self.dimension)
        vector_bytes = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
        )
        group_ids = vector_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        if self.askers is not None:
            group_ids = (
                group_ids * len(entries)
                + entries["scope"].dictionary_encode().indices.to_numpy()
            )
        order = np.argsort(group_ids, kind="stable")
        return np.sort(
            order[
                _positions_within_groups(group_ids[order]) < self.k + self.most_excluded
            ]
        )

    def _barred(self, entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of the excluded pairs."""
        if not self.most_excluded:
            return np.empty(0, int), np.empty(0, int)
        excluded = self.queries["excluded"]
        entry_idx = pc.index_in(pc.list_flatten(excluded), entries["entry"])
        query_idx = pc.list_parent_indices(excluded).filter(entry_idx.is_valid())
        return query_idx.to_numpy(), entry_idx.drop_null().to_numpy()

    def _steps(self, entries: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield tiles of bounded size: ascending query indices and the range of sorted entries in their scope."""
        if self.askers is None:
            runs = [(np.arange(len(self.queries)), len(entries))]
        else:
            scopes = pc.run_end_encode(entries["scope"])
            runs = zip(
                (self.askers.get(s, ()) for s in scopes.values.to_pylist()),
                scopes.run_ends.to_pylist(),
            )
        start = 0
        for query_idx, stop in runs:
            for entry_start in range(start, stop, _ENTRIES_PER_STEP):
                for query_start in range(0, len(query_idx), _QUERIES_PER_STEP):
                    yield query_idx[
                        query_start : query_start + _QUERIES_PER_STEP
                    ], entry_start, min(entry_start + _ENTRIES_PER_STEP, stop)
            start = stop

    def _contenders(
        self, query_idx: np.ndarray, estimates: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of at most 4k candidates per query in a tile, including all that can still reach its top k."""
        k, width = self.k, estimates.shape[1]
        # Per-group maxima approximate the overall top scores and are much cheaper to compute.
        num_groups = min(max(_ENTRY_GROUPS, 4 * k), width)
        group_maxima = (
            estimates[:, : width - width % num_groups]
            .reshape(len(query_idx), -1, num_groups)
            .max(axis=1)
        )
        self.leaders[query_idx] = np.partition(
            np.hstack([self.leaders[query_idx], group_maxima]), -k, axis=1
        )[:, -k:]
        row_idx, col_idx = np.divmod(
            np.flatnonzero(estimates >= self.leaders[query_idx, :1] - self.slack), width
        )

        # More than 4k candidates for a query indicates many tied scores. Entries are already in tiebreak order.
        keep_mask = np.ones(len(row_idx), bool)
        for overflow_row in np.flatnonzero(np.bincount(row_idx) > 4 * k):
            tied_idx = np.arange(
                *row_idx.searchsorted([overflow_row, overflow_row + 1])
            )
            if not self.metric.is_indifferent(self.vectors[query_idx[overflow_row]]):
                tied_idx = tied_idx[
                    np.argsort(
                        -self._gains(
                            query_idx[row_idx[tied_idx]], col_idx[tied_idx], vectors
                        ),
                        kind="stable",
                    )
                ]
            keep_mask[tied_idx[k:]] = False
        return row_idx[keep_mask], col_idx[keep_mask]

    def _keep(
        self, query_idx: np.ndarray, entry_idx: np.ndarray, entries: pa.RecordBatch
    ) -> None:
        gains = self._gains(
            query_idx, entry_idx, to_matrix(entries["vector"], self.dimension)
        )
        tiebreak_values = {name: entries[name].take(entry_idx) for name in self.ties}
        self.found.append(
            pa.table({"row": query_idx, **tiebreak_values, "gain": gains})
        )
        if sum(map(len, self.found)) > 2 * self.k * len(self.queries):
            self.found = [self._best()]

    def _gains(
        self, query_idx: np.ndarray, entry_idx: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Compute exact gains (scores where higher is better) for the given pairs, rounded to 6 decimals."""
        gains = np.empty(len(query_idx))
        step = max(1, _VALUES_PER_STEP // self.dimension)
        for chunk in (
            slice(start, start + step) for start in range(0, len(query_idx), step)
        ):
            gains[chunk] = self.metric.exact(
                self.vectors[query_idx[chunk]], vectors[entry_idx[chunk]]
            )
        # Round half away from zero, even when floating-point error leaves a value just short of the midpoint.
        return (
            np.copysign(np.floor(np.abs(gains) * 1e6 + (0.5 + 1e-9)), gains) / 1e6 + 0.0
        )

    def _best(self) -> pa.Table:
        """Merge the accumulated matches and return the top k rows per query."""
        sort_keys = [
            ("row", "ascending"),
            ("gain", "descending"),
            *((name, "ascending") for name in self.ties),
        ]
        matches = (
            pa.concat_tables(self.found)
            .combine_chunks()
            .sort_by(sort_keys, null_placement="at_start")
        )
        return matches.filter(
            _positions_within_groups(matches["row"].to_numpy()) < self.k
        )


def _group_rows_by_scope(scopes: pa.ChunkedArray) -> dict:
    pairs = pa.table(
        {"scope": pc.list_flatten(scopes), "row": pc.list_parent_indices(scopes)}
    )
    groups = pairs.group_by("scope", use_threads=False).aggregate([("row", "list")])
    return {
        scope.as_py(): query_idx.values.to_numpy()
        for scope, query_idx in zip(groups["scope"], groups["row_list"])
    }


def _positions_within_groups(sorted_values: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each value within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
