"""Queries for embedding passages and for building, validating and updating vector indexes."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, zip_with

from passagework.functions import vectors
from passagework.index.corpus import with_embedding
from passagework.index.spec import CellTrainingConfig, IndexSpec
from passagework.index.vector_index import VectorIndex, describe_indexes, list_indexes
from passagework.operators.audit import audit, index_source_rules
from passagework.operators.changes import diff_snapshots, is_delete
from passagework.operators.partitioning import spread
from passagework.queries.inputs import (
    APPROXIMATE_INDEX_SPEC,
    TEXT_INDEX_SPEC,
    VECTOR_INDEX_SPEC,
    EMBEDDER,
    PASSAGE_COLUMNS,
    load_updated_passages,
    passage_index,
)
from passagework.sources import tables
from passagework.sources.datasets import STORED_DIMENSION, load
from passagework.sources.scratch import create_scratch_schema


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a new embedding for each passage using batched requests."""
    passages = spread(load(spark, data_dir, "passages"), "id")
    return with_embedding(passages, "content", EMBEDDER).select("id", "embedding")


def index_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from precomputed passage embeddings and return its entries."""
    return (
        passage_index(spark, data_dir, VECTOR_INDEX_SPEC)
        .entries()
        .select("id", *PASSAGE_COLUMNS, "norm")
    )


def index_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index that computes embeddings from passage text and return its entries."""
    return (
        passage_index(spark, data_dir, TEXT_INDEX_SPEC)
        .entries()
        .select("id", *PASSAGE_COLUMNS)
    )


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the question log with the text index's embedding model, for reuse across searches."""
    embedder = passage_index(spark, data_dir, TEXT_INDEX_SPEC).corpus().embedder
    log = spread(load(spark, data_dir, "question_log"), "question_id")
    return with_embedding(log, "question", embedder).select("question_id", "embedding")


def index_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors an index rejected from its source or from direct upserts, with the reason for each."""
    index = passage_index(spark, data_dir, VECTOR_INDEX_SPEC)
    index.upsert(load(spark, data_dir, "passage_changes"))
    return index.quarantined()


def index_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each index validation rule in the source table and its change feed."""
    rules = index_source_rules("id", "content", "embedding", STORED_DIMENSION)
    upserts = (
        load(spark, data_dir, "passage_changes")
        .where(~is_delete())
        .dropDuplicates(["id", "commit_version"])
    )
    table_audit, feed_audit = (
        audit(df, "id", rules).select(lit(name).alias("source"), "*")
        for name, df in (
            ("passages", load(spark, data_dir, "passages")),
            ("passage_changes", upserts),
        )
    )
    return table_audit.unionByName(feed_audit)


def index_direct_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed directly into an index as one batch and return the resulting entries."""
    index = passage_index(spark, data_dir, VECTOR_INDEX_SPEC)
    index.upsert(load(spark, data_dir, "passage_changes"))
    return index.entries().select("id", "commit_version", *PASSAGE_COLUMNS)


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the passage snapshots before and after the change feed."""
    old = load(spark, data_dir, "passages")
    new = load_updated_passages(spark, data_dir)
    return diff_snapshots(old, new, "id", watched=["content", "embedding"])


def index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a text index with its updated source and return its entries, flagging those that were re-embedded."""
    index = passage_index(spark, data_dir, TEXT_INDEX_SPEC)
    changes = index.sync(load_updated_passages(spark, data_dir))
    reembedded = coalesce("new_vector", lit(False)).alias("reembedded")
    return (
        index.entries()
        .join(changes, "id", "left")
        .select("id", *PASSAGE_COLUMNS, reembedded)
    )


def index_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of four `ensure` calls on one index: create, keep, sync and rebuild."""
    index = VectorIndex(spark, f"{create_scratch_schema(spark)}.passage_index")
    old = load(spark, data_dir, "passages")
    new = load_updated_passages(spark, data_dir)
    steps = []
    for step, (source, if_exists) in enumerate(
        [(old, "keep"), (new, "keep"), (new, "sync"), (new, "rebuild")], 1
    ):
        action = index.ensure(VECTOR_INDEX_SPEC, source, if_exists)
        row_count, char_count = (
            index.entries().agg(count("*"), F.sum(length("content"))).first()
        )
        steps.append((step, action, row_count, char_count or 0))
    return tables.from_rows(
        spark,
        steps,
        "step int, action string, indexed_rows bigint, content_chars bigint",
    )


def index_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create three indexes, drop one, and report the state of all three."""
    schema = create_scratch_schema(spark)
    specs = {
        "passage_vectors": VECTOR_INDEX_SPEC,
        "passage_texts": TEXT_INDEX_SPEC,
        "document_texts": IndexSpec.of_texts("documents", "doc_id", "text", EMBEDDER),
    }
    for name, spec in specs.items():
        VectorIndex(spark, f"{schema}.{name}").create(
            spec, load(spark, data_dir, spec.source_table)
        )
    dropped_index = VectorIndex(spark, f"{schema}.passage_texts")
    dropped_index.drop()
    return describe_indexes(spark, [*list_indexes(spark, schema), dropped_index.name])


def index_train_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-zero passage vector's assigned cell and its distance from the cell centroid."""
    index = passage_index(
        spark,
        data_dir,
        dataclasses.replace(
            APPROXIMATE_INDEX_SPEC, training=CellTrainingConfig(settled_share=0.96)
        ),
    )
    residual = zip_with(
        "embedding", "centre", lambda value, centroid: value / col("norm") - centroid
    )
    assignments = index.entries().where("norm > 0").join(index.cells(), "cell")
    return assignments.select("id", "cell", vectors.norm(residual).alias("distance"))
