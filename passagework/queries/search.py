"""Queries for exact search, approximate search and reranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, lit

from passagework.index.approximate import Effort
from passagework.index.corpus import as_documents
from passagework.index.spec import IndexSpec
from passagework.index.tuning import recall_by_probes
from passagework.index.vector_index import VectorIndex
from passagework.models.lexical import TokenOverlapScorer
from passagework.operators.judgments import get_rated_pairs
from passagework.operators.ranking import top_k
from passagework.operators.rerank import bm25_scores, rerank
from passagework.plans.answering import index_chunk_table
from passagework.plans.chains import Retriever
from passagework.queries.documents import chunk_recursive
from passagework.queries.inputs import (
    APPROXIMATE_INDEX_SPEC,
    TEXT_INDEX_SPEC,
    VECTOR_INDEX_SPEC,
    EMBEDDER,
    load_updated_passages,
    load_judged_pairs,
    passage_index,
    passage_vectors,
)
from passagework.sources import tables
from passagework.sources.datasets import load
from passagework.sources.scratch import materialize, create_scratch_schema

SHARED_TEAM = "shared-services"


def search_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passages nearest to each question's embedding."""
    questions = load(spark, data_dir, "questions")
    columns = ["pdf_name", "content"]
    return passage_vectors(spark, data_dir).search(
        questions, "query_id", 5, vector="embedding", columns=columns
    )


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each question with the index's model and return the four nearest passages."""
    corpus = passage_index(spark, data_dir, TEXT_INDEX_SPEC).corpus()
    questions = load(spark, data_dir, "questions")
    return corpus.search(
        questions, "query_id", 4, text="question", columns=["pdf_name", "content"]
    )


def search_other_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per question by dot product and by Euclidean distance."""
    corpus = passage_vectors(spark, data_dir)
    questions = load(spark, data_dir, "questions")
    dot_hits, l2_hits = (
        corpus.search(
            questions, "query_id", 5, vector="embedding", metric=metric
        ).withColumn("metric", lit(metric))
        for metric in ("dot", "l2")
    )
    return dot_hits.unionByName(l2_hits).select(
        "query_id", "metric", "rank", "id", "score"
    )


def search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two passages per question, excluding the shared team's and those in `exclude_ids`."""
    corpus = passage_vectors(spark, data_dir).where({"dept NOT": SHARED_TEAM})
    excluded_ids = F.filter("exclude_ids", lambda entry: entry.rlike(r"\A[0-9]+\z"))
    questions = load(spark, data_dir, "questions")
    return corpus.search(
        questions,
        "query_id",
        2,
        vector="embedding",
        columns=["dept"],
        exclude=excluded_ids,
    )


def search_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages per logged question, restricted to the user's team."""
    question_log = load(spark, data_dir, "question_log")
    team_scope = ("dept", array("dept"))
    corpus = passage_vectors(spark, data_dir)
    return corpus.search(
        question_log,
        "question_id",
        5,
        vector="embedding",
        columns=["dept"],
        scope=team_scope,
    )


def search_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each logged question from a cell-partitioned index."""
    return _search_approximate_top_ten(
        passage_index(spark, data_dir, APPROXIMATE_INDEX_SPEC),
        load(spark, data_dir, "question_log"),
    )


def search_approximate_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours, restricted to the user's team and the shared team."""
    corpus = passage_index(spark, data_dir, APPROXIMATE_INDEX_SPEC).corpus()
    question_log = load(spark, data_dir, "question_log")
    team_scope = ("dept", array("dept", lit(SHARED_TEAM)))
    return corpus.search(
        question_log,
        "question_id",
        5,
        vector="embedding",
        scope=team_scope,
        effort=Effort(),
    )


def search_approximate_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `search_approximate` query after syncing passage changes to the index without retraining."""
    index = passage_index(spark, data_dir, APPROXIMATE_INDEX_SPEC)
    index.sync(load_updated_passages(spark, data_dir))
    return _search_approximate_top_ten(index, load(spark, data_dir, "question_log"))


def search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost by number of cells probed, using the `questions` table."""
    corpus = passage_index(spark, data_dir, APPROXIMATE_INDEX_SPEC).corpus()
    questions = load(spark, data_dir, "questions")
    return recall_by_probes(
        corpus, questions, "query_id", "embedding", k=10, probe_counts=(1, 4, 16, 64)
    )


def retrieve_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top passage for each question's text as a document with source and team metadata."""
    corpus = passage_index(spark, data_dir, TEXT_INDEX_SPEC).corpus()
    columns = ["id", "pdf_name", "dept", "content"]
    hits = corpus.search(
        load(spark, data_dir, "questions"),
        "query_id",
        1,
        text="question",
        columns=columns,
    )
    return as_documents(hits, columns, text_column="content")


def hits_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two passages per question as documents with content and metadata."""
    questions = load(spark, data_dir, "questions")
    columns = ["content", "id", "pdf_name", "dept"]
    hits = passage_vectors(spark, data_dir).search(
        questions, "query_id", 2, vector="embedding", columns=columns
    )
    return as_documents(hits, columns)


def rerank_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's rated candidates with a pair scorer and return the top three."""
    candidates = load_judged_pairs(spark, data_dir).dropna(subset="question")
    return rerank(
        candidates, "question_id", TokenOverlapScorer(), keep=3, ties=["passage_id"]
    ).selectExpr(
        "question_id",
        "rank",
        "passage_id",
        "pdf_name AS file",
        "content AS text",
        "rerank_score AS score",
    )


def rerank_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's rated candidates with BM25 and return the top three."""
    passages = load(spark, data_dir, "passages").selectExpr(
        "id AS passage_id", "content"
    )
    pairs = get_rated_pairs(load(spark, data_dir, "judgments"))
    scored_pairs = bm25_scores(pairs, load(spark, data_dir, "question_log"), passages)
    top_pairs = top_k(scored_pairs, ["question_id"], [desc("score"), "passage_id"], 3)
    return top_pairs.select("question_id", "rank", "passage_id", "score")


def vector_index_search_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve five passages per question using precomputed embeddings, then rerank and keep the top three."""
    corpus = passage_index(spark, data_dir, VECTOR_INDEX_SPEC).corpus()
    questions = load(spark, data_dir, "questions")
    return Retriever(fetch=5, keep=3, vector="embedding").retrieve(
        corpus, questions, "query_id"
    )


def text_index_search_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve four passages per question using the index's embedding model, then rerank and keep the top three."""
    corpus = passage_index(spark, data_dir, TEXT_INDEX_SPEC).corpus()
    questions = load(spark, data_dir, "questions")
    return Retriever(fetch=4, keep=3).retrieve(corpus, questions, "query_id")


def chunk_table_to_retriever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add keys to a stored chunk table, index it and return the top chunk for each question."""
    table = f"{create_scratch_schema(spark)}.chunks"
    tables.create(chunk_recursive(spark, data_dir), table)
    index = index_chunk_table(
        VectorIndex(spark, f"{table}_index"), table, "doc_path", EMBEDDER
    )
    questions = load(spark, data_dir, "questions")
    position_columns = ["doc_path", "page_idx", "chunk_idx"]
    hits = index.corpus().search(
        questions,
        "query_id",
        1,
        text="question",
        columns=[*position_columns, "text"],
        ties=position_columns,
    )
    return hits.drop("rank").withColumnRenamed("text", "page_content")


def article_index_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and index articles, search, search again excluding the first hits, then drop the index."""
    table = f"{create_scratch_schema(spark)}.articles"
    tables.create(load(spark, data_dir, "documents"), table)
    VectorIndex(spark, f"{table}_index").create(
        IndexSpec.of_texts(table, "doc_id", "text", EMBEDDER)
    )
    index = VectorIndex(spark, f"{table}_index")
    if not index.is_ready():
        raise RuntimeError(f"The index {index.name} is not ready")

    def search(label: str, queries: DataFrame, **options) -> DataFrame:
        hits = index.corpus().search(
            queries,
            "item_id",
            2,
            text="text",
            columns=["text", "lang", "source"],
            **options,
        )
        hits = hits.withColumnRenamed("text", "page_content")
        return materialize(
            hits.select("item_id", lit(label).alias("search"), *hits.columns[1:]), label
        )

    benchmark_items = load(spark, data_dir, "benchmark")
    unfiltered_hits = search("plain", benchmark_items)
    seen_ids = unfiltered_hits.groupBy("item_id").agg(
        collect_list(col("doc_id").cast("string")).alias("seen")
    )
    filtered_hits = search(
        "filtered", benchmark_items.join(seen_ids, "item_id"), exclude=col("seen")
    )
    index.drop()
    return unfiltered_hits.unionByName(filtered_hits)


def _search_approximate_top_ten(
    index: VectorIndex, question_log: DataFrame
) -> DataFrame:
    return index.corpus().search(
        question_log, "question_id", 10, vector="embedding", effort=Effort()
    )
