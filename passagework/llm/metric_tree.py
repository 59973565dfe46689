"""Exact top-k inner product search, using an M-tree whose pages are stored as table rows.

The root page has a bounded number of routing objects and is serialized with each task. The entries
nearest to a routing object form a cell, which is sharded into subtrees of bounded size regardless
of how many duplicates it holds. A search probes each query's nearest cell first, and then only the
cells whose covering radius allows them to beat the k-th score found there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from passagework.llm.batches import as_lists
from passagework.llm.columns import named
from passagework.llm.metric_pages import (
    NO_SCORE,
    PageSlots,
    Sphere,
    best_first_search,
    bulk_load,
    nearest,
    squared_lengths,
)
from passagework.operators.partitioning import materialize_compactly
from passagework.operators.ranking import top_k
from passagework.sources.scratch import materialize
from passagework.sources.tables import from_rows

_SLOTS_SCHEMA = (
    "cell bigint, shard bigint, page bigint, leaf boolean, target bigint, radius double, to_parent double, "
    "vector array<bigint>"
)
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"
_TILE_KEYS = ("cell", "shard", "block")
# Up to this squared norm, every inner product fits in a bigint.
_MAX_SQUARED_LENGTH = 9.2e18
_ROUTING_ROWS = 2048
_MAX_TASKS = 200_000


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class _RootPage:
    """The routing object and covering radius of each cell. Empty cells have a radius of negative infinity."""

    sphere: Sphere
    objects: np.ndarray
    radii: np.ndarray

    def cells(
        self, queries: np.ndarray, min_scores: np.ndarray, home: bool
    ) -> pa.ListArray:
        """Return each query's nearest cell if `home` is set, otherwise all other cells that may meet its minimum score."""
        sq_norms = squared_lengths(queries)[:, None]
        distances = self.sphere.distance(
            sq_norms, queries.astype(float) @ self.objects.T
        )
        is_nearest = (
            np.arange(len(self.radii))
            == np.where(self.radii < 0, np.inf, distances).argmin(axis=1)[:, None]
        )
        in_range = (
            distances - self.radii <= self.sphere.reach(sq_norms, min_scores[:, None])
        ) & (self.radii >= 0)
        probe_mask = is_nearest if home else in_range & ~is_nearest
        return as_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))


@dataclass(frozen=True)
class MetricTree:
    """An index of integer vectors: the root page, the subtree count per cell, and all other pages.

    The same rules apply to entries and queries. A row is skipped if its id, its vector or any
    component is null, or if the vector's norm is large enough to overflow a score. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Vectors with fewer
    dimensions are zero-padded.
    """

    root: _RootPage
    shards: dict[int, int]
    slots: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        page_size: int = 128,
        root_size: int = 1024,
        subtree_values: int = 1 << 21,
    ) -> "MetricTree":
        """Build the index, with up to roughly `subtree_values` components per subtree and `page_size` slots per page."""
        if page_size < 2:
            raise ValueError("A page needs room for at least two slots")
        spark = df.sparkSession
        entries_df = _select_valid_vectors(df, id_column, vector_column)
        num_entries, dim, max_sq_norm = entries_df.agg(
            count("*"), F.max(F.size("vector")), F.max("square")
        ).first()
        sphere, dim = Sphere(max_sq_norm or 0.0), dim or 1
        if not num_entries:
            return cls(
                _RootPage(sphere, np.empty((0, dim)), np.empty(0)),
                {},
                from_rows(spark, [], _SLOTS_SCHEMA),
            )

        capacity = max(subtree_values // dim, page_size)
        num_cells = min(
            root_size,
            max(
                math.ceil(2 * num_entries / capacity),
                min(8, math.ceil(num_entries / page_size)),
            ),
        )
        sample = entries_df.orderBy(xxhash64("id"), "id").limit(num_cells).toArrow()
        routing_objects = np.unique(_to_padded_matrix(sample["vector"], dim), axis=0)

        @arrow_udf("bigint")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            chunks = (
                _to_padded_matrix(vectors[i : i + _ROUTING_ROWS], dim)
                for i in range(0, len(vectors), _ROUTING_ROWS)
            )
            return pa.array(
                np.concatenate(
                    [
                        nearest(sphere.lift(chunk), sphere.lift(routing_objects))
                        for chunk in chunks
                    ]
                )
            )

        def build_subtree(entries: pa.Table) -> pa.Table:
            cell = entries["cell"][0].as_py()
            shard = entries["shard"][0].as_py()
            vectors = _to_padded_matrix(entries["vector"], dim)
            slots = bulk_load(
                entries["id"].to_numpy(),
                vectors,
                routing_objects[cell],
                sphere,
                page_size,
            )
            key_columns = {
                "cell": np.full_like(slots.page, cell),
                "shard": np.full_like(slots.page, shard),
            }
            slot_vectors = as_lists(slots.vector.ravel(), np.full_like(slots.page, dim))
            return pa.table(key_columns | slots._asdict() | {"vector": slot_vectors})

        assigned_df = materialize(
            entries_df.select("id", "vector", assign_cell("vector").alias("cell")),
            "cells",
        )
        shard_counts = {
            cell: math.ceil(size / capacity)
            for cell, size in assigned_df.groupBy("cell").count().collect()
        }
        layout_df = broadcast(
            from_rows(spark, list(shard_counts.items()), "cell bigint, shards bigint")
        )
        sharded_df = assigned_df.join(layout_df, "cell").withColumn(
            "shard", pmod(xxhash64("id"), "shards")
        )
        subtrees = _repartition_and_group(
            sharded_df, sum(shard_counts.values()), "cell", "shard"
        )
        slots_df = materialize(
            subtrees.applyInArrow(build_subtree, _SLOTS_SCHEMA), "pages"
        )

        radii = np.full(len(routing_objects), -np.inf)
        for cell, radius in (
            slots_df.where("leaf").groupBy("cell").agg(F.max("to_parent")).collect()
        ):
            radii[cell] = radius
        return cls(_RootPage(sphere, routing_objects, radii), shard_counts, slots_df)

    def search(
        self,
        queries: DataFrame,
        id_column: str,
        vector_column: str,
        k: int,
        exclude_self: bool = False,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return up to `k` entries with the highest inner product per query, as `(query_id, rank, id, score)`.

        Ties are broken by smallest id. With `exclude_self`, the entry with the same id as the query
        is excluded. The result is empty if there are no entries or no queries. Each task holds one
        subtree and about `block_size` queries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        hits_df = from_rows(queries.sparkSession, [], _HITS_SCHEMA)
        order = [desc("score"), "id"]
        if self.shards:
            valid_queries_df = _select_valid_vectors(queries, id_column, vector_column)
            search_k = k + exclude_self
            nearest_hits_df = self._visit(
                valid_queries_df.withColumn("floor", lit(None).cast("bigint")),
                search_k,
                block_size,
                home=True,
            )
            nearest_hits_df = materialize_compactly(
                top_k(nearest_hits_df, ["query_id"], order, search_k), "nearest-cell"
            )
            min_scores_df = nearest_hits_df.where(col("rank") == search_k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            other_hits_df = self._visit(
                valid_queries_df.join(min_scores_df, "id", "left"),
                search_k,
                block_size,
                home=False,
            )
            hits_df = nearest_hits_df.drop("rank").unionByName(other_hits_df)
        if exclude_self:
            hits_df = hits_df.where(col("id") != col("query_id"))
        return top_k(hits_df, ["query_id"], order, k).select(
            "query_id", "rank", "id", "score"
        )

    def _visit(
        self, queries: DataFrame, k: int, block_size: int, home: bool
    ) -> DataFrame:
        """Route query blocks to the subtrees that the root page cannot prune, and run a best-first search on each."""
        root, dim = self.root, self.root.objects.shape[1]

        @arrow_udf("array<bigint>")
        def route_queries(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            slices = [
                slice(i, i + _ROUTING_ROWS)
                for i in range(0, len(vectors), _ROUTING_ROWS)
            ]
            return pa.concat_arrays(
                [
                    root.cells(
                        _to_padded_matrix(vectors[s], dim),
                        _to_min_scores(min_scores[s]),
                        home,
                    )
                    for s in slices
                ]
            )

        def search_tile(query_block: pa.Table, pages: pa.Table) -> pa.Table:
            if not query_block.num_rows:
                return pa.table(
                    dict.fromkeys(("query_id", "id", "score"), np.empty(0, np.int64))
                )
            slots = PageSlots(
                *(pages[name].to_numpy() for name in PageSlots._fields[:-1]),
                _to_padded_matrix(pages["vector"], dim),
            )
            root_vector = root.objects[pages["cell"][0].as_py()]
            vectors = _to_padded_matrix(query_block["vector"], dim)
            hits = best_first_search(
                slots,
                root_vector,
                root.sphere,
                vectors,
                _to_min_scores(query_block["floor"]),
                k,
            )
            return pa.table(
                {
                    "query_id": query_block["id"].to_numpy()[hits.query],
                    "id": hits.entry,
                    "score": hits.score,
                }
            )

        routes_df = queries.select(
            "id", "vector", "floor", route_queries("vector", "floor").alias("cells")
        )
        probes_df = (
            materialize(routes_df, "routes")
            .withColumn("cell", explode("cells"))
            .drop("cells")
        )
        layout_rows = [
            (cell, self.shards[cell], math.ceil(num_queries / block_size))
            for cell, num_queries in probes_df.groupBy("cell").count().collect()
        ]
        layout_df = broadcast(
            from_rows(
                queries.sparkSession,
                layout_rows,
                "cell bigint, shards bigint, blocks bigint",
            )
        )
        probes_df = probes_df.join(layout_df, "cell").withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        num_tiles = sum(
            num_shards * num_blocks for _, num_shards, num_blocks in layout_rows
        )
        grouped_queries = _repartition_and_group(
            _replicate_rows(probes_df, "shard"), num_tiles, *_TILE_KEYS
        )
        grouped_pages = _repartition_and_group(
            _replicate_rows(self.slots.join(layout_df, "cell"), "block"),
            num_tiles,
            *_TILE_KEYS,
        )
        return grouped_queries.cogroup(grouped_pages).applyInArrow(
            search_tile, _HITS_SCHEMA
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `(id, vector, square)` for valid rows, deduplicated by id. `square` is the squared norm."""
    typed_df = df.select(
        named(id_column).cast("bigint"), named(vector_column).cast("array<bigint>")
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    valid_df = typed_df.toDF("id", "vector").where(
        col("id").isNotNull() & (sq_norm <= _MAX_SQUARED_LENGTH)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return materialize_compactly(
        deduplicated_df.withColumn("square", sq_norm), "vectors"
    )


def _replicate_rows(df: DataFrame, key_column: str) -> DataFrame:
    return df.withColumn(
        key_column, explode(sequence(lit(0), col(f"{key_column}s") - 1))
    ).drop("shards", "blocks")


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str):
    return df.repartition(min(max(2 * num_groups, 1), _MAX_TASKS), *keys).groupBy(*keys)


def _to_min_scores(scores: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return scores.fill_null(NO_SCORE).to_numpy()


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with `dim` columns, zero-padding or truncating as needed.

    Truncation does not affect scores, because every indexed entry is zero beyond `dim`.
    """
    lengths = np.minimum(pc.list_value_length(vectors).to_numpy(), dim)
    values = pc.list_flatten(vectors)
    if len(values) > lengths.sum():
        values = pc.list_flatten(pc.list_slice(vectors, 0, dim))
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values.to_numpy()
    return matrix
