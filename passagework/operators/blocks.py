"""Block nested-loop join of queries and entries in bounded memory, without materializing the cross product.

Nearest-neighbour and substring search have no join key: any query may match any entry in its scope.
Each task therefore buffers a block of one side, streams the other side and emits only the matches.

- If the measured query size is within the broadcast threshold, the queries are broadcast as a single
  block and the entries are matched map-side.
- Otherwise both sides are shuffled into tiles. Small scopes share a tile; a skewed scope is split into
  blocks on both sides, so each task gets at most about one block of each. The task buffers the entries
  and streams the queries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from passagework.functions.sql_text import sql_in
from passagework.operators.partitioning import MIB, get_parallelism, spread
from passagework.session import limit_arrow_batches
from passagework.sources.scratch import materialize

# Spark config keys for the query broadcast threshold and the block size (one side of a tile), in bytes.
BROADCAST_BYTES_KEY = "spark.passagework.broadcastBytes"
BLOCK_BYTES_KEY = "spark.passagework.blockBytes"
# Split a tile further if its queries would scan more than this many entry blocks in total.
_BLOCK_READS_PER_TILE = 16_000
# Above this query count, matching a few row groups of entries takes longer than repartitioning them.
_QUERY_COUNT_THRESHOLD = 4000
# Matcher state is many times the size of its queries, so a tile's queries are processed in batches.
_QUERY_BATCH_BYTES = 2 * MIB
_MAX_LISTED_SCOPES = 2000
_MAX_TASKS = 200_000
_TILE_KEYS = ("bucket", "query_block", "entry_block")

Matcher = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Matches(NamedTuple):
    """The combined matcher output from all tasks, and the number of queries."""

    rows: DataFrame
    query_count: int


class _TileLayout(NamedTuple):
    """Queries and entries with `bucket`, `query_blocks` and `entry_blocks` columns, plus the total tile count."""

    queries: DataFrame
    entries: DataFrame
    tiles: int


class _TileSlice(NamedTuple):
    """Consecutive rows from one side of a tile."""

    tile: list[int]
    is_query: bool
    rows: pa.RecordBatch


def match_in_blocks(
    queries: DataFrame, entries: DataFrame, matcher: Matcher, schema: StructType
) -> Matches:
    """Run `matcher` so that each query is compared with each entry in its scopes exactly once.

    `queries` requires a unique `query` column and `bytes`, the row's in-memory size excluding scopes.
    `entries` requires a unique `entry` column and `bytes`. To restrict the candidate pairs, give each
    query an array of distinct `scopes` and each entry a `scope`, all non-null. A block may contain
    multiple scopes, so the matcher must compare them.
    """
    limit_arrow_batches(entries.sparkSession)
    totals = queries.agg(*_query_size_aggs(queries)).first()
    if totals.queries == 0:
        return Matches(
            queries.sparkSession.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            ),
            0,
        )
    if totals.query_bytes + totals.scope_bytes <= int(
        queries.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(16 * MIB))
    ):
        return Matches(
            _match_by_broadcast(queries, entries, matcher, schema.toNullable()),
            totals.queries,
        )
    return Matches(
        _match_by_tiles(queries, entries, matcher, schema.toNullable(), totals),
        totals.queries,
    )


def estimate_array_bytes(df: DataFrame, column: str) -> Column:
    """Estimate the in-memory size of a string or integer array. Return 0 if the column is null or missing."""
    if column not in df.columns:
        return lit(0)
    element_type = df.schema[column].dataType.elementType
    size_bytes = array_size(column) * (
        4 if element_type in (IntegerType(), StringType()) else 8
    )
    if element_type == StringType():
        size_bytes += octet_length(array_join(column, ""))
    return coalesce(size_bytes, lit(0))


def _query_size_aggs(queries: DataFrame) -> tuple[Column, ...]:
    scope_bytes = F.sum(estimate_array_bytes(queries, "scopes")).alias("scope_bytes")
    return count("*").alias("queries"), F.sum("bytes").alias("query_bytes"), scope_bytes


def _match_by_broadcast(
    queries: DataFrame, entries: DataFrame, matcher: Matcher, schema: StructType
) -> DataFrame:
    query_block = queries.drop("bytes").toArrow().combine_chunks()
    if query_block.num_rows > _QUERY_COUNT_THRESHOLD:
        entries = spread(entries, "entry")
    if "scope" in entries.columns:
        query_scopes = pc.unique(pc.list_flatten(query_block["scopes"]))
        if len(query_scopes) <= _MAX_LISTED_SCOPES:
            entries = entries.where(sql_in("scope", query_scopes.to_pylist()))
        entries = entries.sortWithinPartitions("scope")
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_block)
    return entries.drop("bytes").mapInArrow(
        lambda batches: matcher(broadcast_queries.value, batches), schema
    )


def _match_by_tiles(
    queries: DataFrame,
    entries: DataFrame,
    matcher: Matcher,
    schema: StructType,
    totals: Row,
) -> DataFrame:
    block_bytes = int(queries.sparkSession.conf.get(BLOCK_BYTES_KEY, str(32 * MIB)))
    build_layout = (
        _layout_by_scope if "scope" in entries.columns else _single_bucket_layout
    )
    queries, entries, num_tiles = build_layout(queries, entries, totals, block_bytes)
    # Use twice as many partitions as tiles so that few partitions receive multiple tiles.
    num_partitions = min(max(2 * num_tiles, 1), _MAX_TASKS)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to a block on its own side and replicate it for every block on the other side."""
        payload_cols = df.drop(
            "bytes", "bucket", "query_blocks", "entry_blocks"
        ).columns
        return (
            df.withColumn(f"{side}_block", pmod(xxhash64(side), col(f"{side}_blocks")))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(
                *_TILE_KEYS,
                lit(side == "query").alias("is_query"),
                struct(*payload_cols).alias(side),
            )
        )

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_slices in groupby(
            _stretches(batches), lambda tile_slice: tile_slice.tile
        ):
            entry_batches = []
            for is_query, side_slices in groupby(
                tile_slices, lambda tile_slice: tile_slice.is_query
            ):
                if not is_query:
                    entry_batches = [tile_slice.rows for tile_slice in side_slices]
                elif entry_batches:
                    for query_batch in _coalesce_query_batches(
                        tile_slice.rows for tile_slice in side_slices
                    ):
                        yield from matcher(query_batch, entry_batches)

    tiled = assign_tiles(queries, "query", "entry").unionByName(
        assign_tiles(entries, "entry", "query"), allowMissingColumns=True
    )
    sort_cols = [
        *_TILE_KEYS,
        "is_query",
        *(["entry.scope"] if "scope" in entries.columns else []),
    ]
    return (
        tiled.repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(match_tiles, schema)
    )


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileSlice]:
    for batch in batches:
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_TILE_KEYS, "is_query")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            *tile_key, is_query = keys[start].tolist()
            rows = batch["query" if is_query else "entry"][start:stop]
            yield _TileSlice(
                tile_key, bool(is_query), pa.RecordBatch.from_struct_array(rows)
            )


def _coalesce_query_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce small query batches, since each batch requires a full scan of the tile's entries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _QUERY_BATCH_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _single_bucket_layout(
    queries: DataFrame, entries: DataFrame, totals: Row, block_bytes: int
) -> _TileLayout:
    """Build the layout for unscoped inputs, pairing every query block with every entry block."""
    entry_bytes = F.sum("bytes").cast("double")
    count_exprs = _block_counts(
        lit(totals.query_bytes), entry_bytes, entry_bytes * totals.queries, block_bytes
    )
    counts = entries.agg(lit(0).alias("bucket"), *count_exprs).first()
    layout = {
        name: lit(value).cast("bigint") for name, value in counts.asDict().items()
    }
    return _TileLayout(
        queries.withColumns(layout),
        entries.withColumns(layout),
        counts.query_blocks * counts.entry_blocks,
    )


def _layout_by_scope(
    queries: DataFrame, entries: DataFrame, totals: Row, block_bytes: int
) -> _TileLayout:
    """Hash scopes into buckets of about one entry block, and replicate each query to the buckets of its scopes."""
    query_sizes = queries.select(
        explode_outer("scopes").alias("scope"), "bytes"
    ).withColumn("scopes", array("scope"))
    query_sizes = query_sizes.groupBy("scope").agg(*_query_size_aggs(query_sizes))
    entry_sizes = entries.groupBy("scope").agg(
        F.sum("bytes").cast("double").alias("entry_bytes")
    )
    sizes = materialize(entry_sizes.join(query_sizes, "scope", "left"), "scope-sizes")
    num_buckets = max(
        math.ceil((sizes.agg(F.sum("entry_bytes")).first()[0] or 0) / block_bytes),
        get_parallelism(queries),
    )

    def get_bucket(scope: Column) -> Column:
        return pmod(xxhash64(scope), lit(num_buckets))

    query_bytes = least(F.sum("query_bytes"), lit(totals.query_bytes)) + F.sum(
        "scope_bytes"
    )
    read_bytes = F.sum(sizes.entry_bytes * sizes.queries)
    count_exprs = _block_counts(
        query_bytes, F.sum("entry_bytes"), read_bytes, block_bytes
    )
    layout = sizes.groupBy(get_bucket(sizes.scope).alias("bucket")).agg(
        *count_exprs, (read_bytes > 0).alias("asked")
    )
    layout = materialize(layout.where("asked").drop("asked"), "tiles")
    num_tiles = (
        layout.agg(F.sum(layout.query_blocks * layout.entry_blocks)).first()[0] or 0
    )

    replicated_queries = (
        queries.withColumn("homes", transform("scopes", get_bucket))
        .withColumn("bucket", explode(array_distinct("homes")))
        .withColumn(
            "scopes", F.filter("scopes", lambda _, i: get("homes", i) == col("bucket"))
        )
        .drop("homes")
    )
    entries = entries.withColumn("bucket", get_bucket(entries.scope))
    return _TileLayout(
        replicated_queries.join(layout, "bucket"),
        entries.join(layout, "bucket"),
        num_tiles,
    )


def _block_counts(
    query_bytes: Column, entry_bytes: Column, read_bytes: Column, block_bytes: int
) -> tuple[Column, ...]:
    """Compute a bucket's query and entry block counts so that memory and compute per tile stay bounded."""
    query_blocks = ceil(query_bytes / block_bytes)
    blocks_for_read_limit = ceil(
        read_bytes / query_blocks / (block_bytes * _BLOCK_READS_PER_TILE)
    )
    # Bucket sizes vary around one block. Splitting a slightly oversized bucket is not worth replicating its queries.
    entry_blocks = greatest(
        ceil(entry_bytes / block_bytes - 0.5), blocks_for_read_limit, lit(1)
    )
    return query_blocks.alias("query_blocks"), entry_blocks.alias("entry_blocks")
