"""Queries for document parsing, cleaning, chunking and ID assignment."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from passagework.models.subwords import SentencePieceCounter
from passagework.operators import documents
from passagework.operators.audit import token_budget
from passagework.operators.chunking import SentenceChunker, chunk
from passagework.operators.keys import add_stable_id, append_with_identity
from passagework.operators.partitioning import spread
from passagework.plans.preprocessing import chunk_pages, quarantine_files
from passagework.queries.inputs import MODEL
from passagework.sources import tables
from passagework.sources.datasets import load
from passagework.sources.scratch import create_scratch_schema


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, author and numbered pages of each readable file, regardless of its name or directory."""
    return documents.to_document_records(
        documents.read_documents(load(spark, data_dir, "raw_files"))
    )


def document_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each file, or null if it is unreadable."""
    parsed = documents.read_documents(load(spark, data_dir, "raw_files"))
    return parsed.select(
        "path",
        documents.page_count().alias("num_pages"),
        documents.full_text().alias("text"),
    )


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split files into usable and quarantine tables, and return every file with its `verdict`."""
    schema = create_scratch_schema(spark)
    usable, rejected = quarantine_files(
        load(spark, data_dir, "raw_files"), f"{schema}.usable", f"{schema}.quarantine"
    )
    return usable.unionByName(rejected).select("path", "length", "verdict")


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parsed documents into one row per page."""
    return documents.explode_pages(
        load(spark, data_dir, "parsed_docs"), "doc_path", "filename", "num_pages"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove table-of-contents lines and page numbers from each page."""
    return documents.remove_page_boilerplate(_load_pages(spark, data_dir))


def clean_text_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the core text of each page with a model."""
    return documents.extract_core_text(_load_pages(spark, data_dir), MODEL)


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pages of the parsed documents and the readable raw files into one corpus table."""
    parsed = documents.explode_pages(
        load(spark, data_dir, "parsed_docs"), col("doc_path").alias("path")
    )
    raw = documents.explode_pages(
        documents.read_documents(load(spark, data_dir, "raw_files")),
        "path",
        texts="pages",
    )
    return tables.replace(
        documents.union_corpora({"parsed": parsed, "files": raw}),
        f"{create_scratch_schema(spark)}.corpus",
    )


def chunk_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into chunks of at most 500 characters, with an overlap of up to 50."""
    return chunk_pages(load(spark, data_dir, "parsed_docs"), "doc_path")


def chunk_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sentence-aligned chunks of at most 500 tokens, with an overlap of up to 50."""
    texts = load(spark, data_dir, "documents").select(
        "doc_id", col("text").alias("content")
    )
    return chunk(
        spread(texts, "doc_id"), SentenceChunker(), "content", size_column="tokens"
    )


def chunk_model_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk as in `chunk_sentences`, counting subword tokens with the SentencePiece model in `TOKENIZER_DIR`."""
    counter = SentencePieceCounter(
        f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/piece_bpe_32k.model"
    )
    texts = load(spark, data_dir, "documents").select(
        "doc_id", col("text").alias("content")
    )
    chunker = SentenceChunker(counter=counter)
    return chunk(
        spread(texts, "doc_id"),
        chunker,
        "content",
        size_column="tokens",
        start_column="start",
    )


def chunk_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document's passages fit a 500-token budget."""
    return token_budget(
        spread(load(spark, data_dir, "passages"), "id"),
        "pdf_name",
        "content",
        budget=500,
    )


def assign_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a chunk table and add a stable primary key to it in place."""
    table = f"{create_scratch_schema(spark)}.chunks"
    keys = ["doc_path", "page_idx", "chunk_idx"]
    tables.create(chunk_recursive(spark, data_dir), table)
    return add_stable_id(spark, table, keys, "chunk_id").select(
        *keys, "text", "chunk_id"
    )


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append change feed inserts to a passages table and return them with their generated IDs."""
    table = f"{create_scratch_schema(spark)}.passages"
    null_feed_columns = dict.fromkeys(
        ("feed_id", "commit_version"), lit(None).cast("bigint")
    )
    append_with_identity(
        load(spark, data_dir, "passages").withColumns(null_feed_columns), table
    )

    inserts = load(spark, data_dir, "passage_changes").where("change_type = 'insert'")
    inserts = inserts.dropDuplicates(["id", "commit_version"]).drop(
        "change_type", "commit_time"
    )
    stored = append_with_identity(inserts.withColumnRenamed("id", "feed_id"), table)
    return stored.where("feed_id IS NOT NULL").select(
        "feed_id", "commit_version", "id", "pdf_name", "content"
    )


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        documents.explode_pages(load(spark, data_dir, "parsed_docs"), "doc_path"),
        "doc_path",
        "page_idx",
    )
