"""Group near-duplicate documents using MinHash LSH, without enumerating the pairs in a group.

Candidates are compared within tiles (groups of bounded size), and each tile emits only updated labels:

1. Deduplicate identical texts into one node, and skip nodes that share no LSH bucket with another.
2. Assign each remaining node to one primary tile (`home`), keyed by the minimum node in any of its
   buckets. Near-duplicates almost always share a primary tile, so this resolves nearly all links
   with one copy of each text. An oversized primary tile is split into several.
3. A bucket is unresolved if its nodes are neither all connected nor all from one tile. Split it
   into blocks and create a tile for each pair of blocks, except pairs within its largest component.
   This covers every candidate while keeping the cost of a large near-duplicate cluster linear.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from passagework.llm.batches import (
    as_bytes,
    slice_by_key,
    slice_by_bytes,
    rebatch_by_group,
)
from passagework.llm.columns import named, packed, text_or_empty, unpack_row
from passagework.llm.components import connected_components
from passagework.llm.minhash import HASH_BYTES, MinHash, Tile, CandidateVerifier
from passagework.operators.partitioning import MIB, materialize_compactly, spread
from passagework.operators.ranking import top_k
from passagework.sources.scratch import materialize, materialize_job_result

# A bucket with more blocks than this outside its largest component is first reduced by a linear-time merge pass.
_HOT_BUCKET_BLOCKS = 3


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 * MIB,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` per row.

    A null, empty or blank text has no shingles and no links. Rows with the same integer id are treated
    as one document with the links of all its texts. A row with a null id has no links and is kept.
    Each task holds about twice `block_bytes` of text; this setting does not affect the results.
    """
    texts = docs.select(
        named(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return materialize_job_result(
        docs.sparkSession,
        "near-duplicates",
        lambda: _assign_components(texts, minhash, block_bytes),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row of `docs` per near-duplicate group: the lowest id, with ties broken by text in descending order."""
    groups = group_near_duplicates(docs, minhash, id_column, text_column).where(
        col("doc_id").isNotNull()
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    duplicate_ids = materialize_compactly(
        duplicate_ids.select("doc_id", "kept"), "surplus"
    )
    rows = docs.select(packed(docs), named(id_column).cast("bigint").alias("doc_id"))
    deduped = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not (tied_ids := duplicate_ids.where("kept")).isEmpty():
        order = [col("row")[text_column].desc(), col("row").cast("string")]
        deduped = deduped.unionByName(
            top_k(
                rows.join(tied_ids, "doc_id", "left_semi"), ["doc_id"], order, 1
            ).drop("rank")
        )
    return unpack_row(deduped, {})


def _assign_components(
    texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    sketches = materialize(
        _compute_signatures(_with_digest(spread(texts)), minhash), "sketches"
    )
    eligible = sketches.where(col("doc_id").isNotNull() & (col("size") > 0))
    nodes = eligible.groupBy("digest", "size", "signature", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes = materialize_compactly(
        nodes.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )
    members = _find_candidate_buckets(nodes, minhash)
    labelled_nodes = _link_in_primary_tiles(
        _with_digest(texts), nodes, members, minhash, block_bytes
    )
    exact_matches = eligible.join(
        nodes.selectExpr("digest", "doc_id AS label"), "digest"
    )
    edges = exact_matches.select("doc_id", "label").union(
        labelled_nodes.select("doc_id", "label")
    )

    buckets = _find_unresolved_buckets(members, labelled_nodes, block_bytes)
    if not (
        hot_buckets := buckets.where(col("minor_blocks") > _HOT_BUCKET_BLOCKS)
    ).isEmpty():
        tiles = members.join(hot_buckets, "bucket").withColumn(
            "tile", xxhash64("bucket", _assign_block(col("blocks")))
        )
        merged_labels = connected_components(
            _link_in_buckets(tiles, labelled_nodes, minhash)
        )
        edges = edges.union(merged_labels)
        labelled_nodes = labelled_nodes.join(
            merged_labels.toDF("label", "merged"), "label", "left"
        )
        labelled_nodes = labelled_nodes.withColumn(
            "label", coalesce("merged", "label")
        ).drop("merged")
        labelled_nodes = materialize_compactly(labelled_nodes, "thinned")
        buckets = _find_unresolved_buckets(members, labelled_nodes, block_bytes)
    tiles = _expand_block_pairs(
        members.join(buckets, "bucket").join(
            labelled_nodes.select("node", "label"), "node"
        )
    )
    edges = edges.union(_link_in_buckets(tiles, labelled_nodes, minhash))

    component = coalesce("component", "doc_id")
    return sketches.join(
        connected_components(edges).toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digest", unhex(sha2("text", 256)))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace each text with its shingle set `size`, its MinHash `signature` and the `bytes` it occupies in a tile."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], 2 * MIB)
        ):
            sizes, signatures = minhash.sketch(chunk["text"])
            with_size = chunk.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield with_size.append_column(
                "signature", pa.array([signature.tobytes() for signature in signatures])
            )

    with_bytes = texts.withColumn(
        "bytes", octet_length("text") + minhash.hashes * HASH_BYTES
    )
    return with_bytes.mapInArrow(
        sketch_batches,
        "doc_id bigint, digest binary, bytes int, size bigint, signature binary",
    )


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `(bucket, node, band, least)` for LSH buckets with multiple nodes; `least` is the bucket's minimum node."""
    width = minhash.band_rows * HASH_BYTES
    keys = (
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    )
    members = nodes.select("node", posexplode(array(*keys)).alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("nodes")
    )
    return materialize_compactly(
        members.join(buckets.where(col("nodes") > 1).drop("nodes"), "bucket"), "buckets"
    )


def _link_in_primary_tiles(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    minhash: MinHash,
    block_bytes: int,
) -> DataFrame:
    """Return the nodes that have candidates, with their `text`, primary tile (`home`) and `label` within that tile."""
    candidates = nodes.join(
        members.groupBy("node").agg(F.min("least").alias("bucket")), "node"
    )
    block_counts = candidates.groupBy("bucket").agg(
        ceil(F.sum("bytes") / (2 * block_bytes)).alias("blocks")
    )
    assigned = candidates.join(block_counts, "bucket").withColumn(
        "tile", xxhash64("bucket", _assign_block(col("blocks")))
    )
    assigned = materialize_compactly(assigned.drop("bucket", "blocks"), "candidates")
    tiles = (
        texts.join(assigned, ["doc_id", "digest"])
        .drop("digest")
        .distinct()
        .withColumnRenamed("doc_id", "label")
    )
    relabelled = _relabel_components(tiles, minhash, *tiles.columns)
    return materialize(
        relabelled.withColumnsRenamed(
            {"label": "doc_id", "linked": "label", "tile": "home"}
        ),
        "homes",
    )


def _find_unresolved_buckets(
    members: DataFrame, labelled_nodes: DataFrame, block_bytes: int
) -> DataFrame:
    """Return buckets that may have undiscovered links, with their largest component (`major`) and block counts.

    `blocks` is the total number of blocks, and `minor_blocks` is the number outside the largest component.
    """
    component_stats = (
        members.join(labelled_nodes, "node")
        .groupBy("bucket", "label")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("home").alias("first"),
            F.max("home").alias("last"),
        )
    )
    minor_blocks = ceil((F.sum("bytes") - F.max("bytes")) / block_bytes)
    buckets = component_stats.groupBy("bucket").agg(
        max_by("label", "bytes").alias("major"),
        minor_blocks.alias("minor_blocks"),
        (minor_blocks + ceil(F.max("bytes") / block_bytes)).alias("blocks"),
        (F.min("first") != F.max("last")).alias("scattered"),
    )
    return materialize_compactly(
        buckets.where("scattered AND minor_blocks > 0").drop("scattered"), "open"
    )


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member of an unresolved bucket to the tiles pairing its block with another; minor blocks come first."""
    is_major = col("label") == col("major")
    minor_blocks = col("minor_blocks")
    block = when(
        is_major, minor_blocks + _assign_block(col("blocks") - minor_blocks)
    ).otherwise(_assign_block(minor_blocks))
    other_blocks = array_remove(
        sequence(lit(0), when(is_major, minor_blocks).otherwise(col("blocks")) - 1),
        block,
    )
    tile_ids = transform(
        other_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    return members.withColumn("tile", explode(tile_ids))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), num_blocks)


def _link_in_buckets(
    tiles: DataFrame, labelled_nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return pairs of labels that are connected within a tile."""
    tile_rows = (
        tiles.select("tile", "band", "node")
        .join(labelled_nodes.drop("doc_id", "bytes"), "node")
        .drop("node")
    )
    return _relabel_components(tile_rows, minhash, "label")


def _relabel_components(
    tiles: DataFrame, minhash: MinHash, *keep_columns: str
) -> DataFrame:
    """Return each row's `keep_columns` plus `linked`, the minimum label it is connected to within its `tile`."""
    has_band = "band" in tiles.columns

    def relabel_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verifier = CandidateVerifier(minhash)
        for batch in rebatch_by_group(batches, "tile"):
            signatures = np.frombuffer(
                b"".join(as_bytes(batch["signature"])), np.uint16
            ).reshape(len(batch), -1)
            columns = [
                batch["label"].to_numpy(),
                batch["size"].to_numpy(),
                signatures,
                batch["text"],
            ]
            columns += (
                [batch["band"].to_numpy(), batch["home"].to_numpy()] if has_band else []
            )
            tile_slices = slice_by_key(batch["tile"].to_numpy())
            labels = [
                verifier.relabel(Tile(*(column[tile_slice] for column in columns)))
                for tile_slice in tile_slices
            ]
            yield batch.select(keep_columns).append_column(
                "linked", pa.array(np.concatenate(labels))
            )

    schema = tiles.select(
        *keep_columns, col("label").alias("linked")
    ).schema.toNullable()
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "label")
        .mapInArrow(relabel_batches, schema)
    )
