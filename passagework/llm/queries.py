"""Predefined queries that apply each operator in this package to a full table in a data directory.

Each takes `(spark, data_dir)`. Long outputs are reported as digests. A file of the same name in
`sql/` provides an independent DuckDB reference for the query's result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    zeroifnull,
)

from passagework.llm import language_id, main_text, piece_encoding, quality
from passagework.llm.columns import text_or_empty, word_count
from passagework.llm.inputs import load, load_piece_model
from passagework.llm.line_runs import drop_repeated_lines
from passagework.llm.metric_tree import MetricTree, quantize
from passagework.llm.minhash import MinHash
from passagework.llm.mixing import Curriculum, round_robin_schedule
from passagework.llm.near_duplicates import group_near_duplicates
from passagework.llm.page_layouts import generate_labelled_pages
from passagework.operators.partitioning import spread
from passagework.sources.scratch import materialize

# Weight schedules over training, averaging 3, 1 and 2: decreasing, increasing, and peaking midway.
WEIGHT_PATTERNS = [[4, 2], [0.5, 1.5], [1, 3, 1]]


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    tree = MetricTree.build(vectors, "vec_id", "vector")
    hits = tree.search(
        vectors.where(col("vec_id") % 20 == 0),
        "vec_id",
        "vector",
        20,
        exclude_self=True,
    )
    return hits.withColumnRenamed("id", "vec_id")


def extract_page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    pages = load(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.train(generate_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids, and decode them again."""
    model = load_piece_model()
    encoded = piece_encoding.encode(
        load(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(piece_encoding.decode("ids", model), 256).alias("decoded_sha256"),
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    model = language_id.train(
        docs.where(~_is_held_out()).select("text", "lang"), load_piece_model().pieces()
    )
    predictions = language_id.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of a quarter of the documents from training."""
    views = quality.build_document_views(
        load(spark, data_dir, "documents"), ["source", "lang"]
    )
    model = quality.co_train(
        views, load(spark, data_dir, "labels").where(~_is_held_out())
    )
    return quality.score_quality(views, model).withColumn("held_out", _is_held_out())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, returning line counts and a digest of each remaining text."""
    cleaned = drop_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_documents=10
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, linking those with word-bigram similarity of at least 80%."""
    return group_near_duplicates(
        load(spark, data_dir, "documents"), MinHash(shingle_words=2, threshold=0.8)
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `standard_mix` samples from each document, and its first position in training."""
    docs = spread(load(spark, data_dir, "documents").select("doc_id", "source", "text"))
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    doc_sizes = materialize(
        doc_sizes.withColumn("key", monotonically_increasing_id()), "sizes"
    )
    mix = standard_mix(doc_sizes, col("size"))
    sampled_totals = (
        mix.arranged()
        .groupBy("key")
        .agg(F.sum("size").alias("taken"), F.min("position").alias("first_position"))
    )
    targets = mix.targets().withColumnRenamed("source", "of")
    return (
        doc_sizes.join(targets, col("source").eqNullSafe(col("of")))
        .join(sampled_totals, "key", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "first_position",
        )
    )


def standard_mix(docs: DataFrame, size: Column) -> Curriculum:
    """Build a mix of 1.5x the corpus size, with at most 2 epochs per source and round-robin `WEIGHT_PATTERNS`."""
    return Curriculum(
        docs,
        round_robin_schedule(docs, WEIGHT_PATTERNS),
        size,
        budget=1.5,
        max_epochs=2,
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
