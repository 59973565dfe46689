"""Queries for retrieval-augmented generation (RAG), saved chains and quality evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from passagework.functions import prompts
from passagework.index.approximate import Effort
from passagework.operators.chunking import CharacterChunker, SentenceChunker
from passagework.operators.judgments import (
    get_relevant_pairs,
    compute_retrieval_metrics,
)
from passagework.operators.resumable import run_resumably
from passagework.plans.answering import evaluate_chunkers, register_if_passing
from passagework.plans.chains import AnswerChain, PromptChain, Retriever
from passagework.plans.registry import ChainRegistry, get_latest_runs
from passagework.queries.inputs import (
    APPROXIMATE_INDEX_SPEC,
    TEXT_INDEX_SPEC,
    VECTOR_INDEX_SPEC,
    EMBEDDER,
    MODEL,
    passage_index,
    passage_vectors,
)
from passagework.sources import tables
from passagework.sources.datasets import load
from passagework.sources.scratch import create_scratch_schema

_ANSWER_COLUMNS = ("query_id", "question", "passage_ids", "context", "prompt", "answer")


def rag_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question using the top two of its ten nearest passages."""
    return (
        _build_vector_chain(spark, data_dir)
        .run(load(spark, data_dir, "questions"))
        .select(*_ANSWER_COLUMNS)
    )


def rag_answer_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer questions as in `rag_answer`, using a text index so they need no precomputed embeddings."""
    chain = AnswerChain(
        passage_index(spark, data_dir, TEXT_INDEX_SPEC).name,
        MODEL,
        template=prompts.ANSWER_FROM_CONTEXT,
    )
    return chain.run(load(spark, data_dir, "questions")).select(*_ANSWER_COLUMNS)


def rag_answer_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the full question log using an approximate index, stopping halfway and then resuming."""
    index = passage_index(spark, data_dir, APPROXIMATE_INDEX_SPEC)
    chain = AnswerChain(
        index.name,
        MODEL,
        Retriever(vector="embedding", effort=Effort()),
        question_id="question_id",
    )

    def answer_batch(batch: DataFrame) -> DataFrame:
        return chain.run(batch).select("question_id", "passage_ids", "prompt", "answer")

    log = load(spark, data_dir, "question_log").select(*chain.inputs)
    table = f"{create_scratch_schema(spark)}.answers"
    run_resumably(log, "question_id", answer_batch, table, instalments=2, stop_after=1)
    return run_resumably(log, "question_id", answer_batch, table, instalments=2)


def rag_chain_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two versions of a chain, load each by name and version, and return their answers."""
    index = passage_index(spark, data_dir, VECTOR_INDEX_SPEC)
    questions = load(spark, data_dir, "questions")
    registry = ChainRegistry(spark, create_scratch_schema(spark))
    for fetch_k, top_k in ((5, 3), (10, 2)):
        chain = AnswerChain(
            index.name, MODEL, Retriever(fetch_k, top_k, vector="embedding")
        )
        registry.register(
            "assistant", registry.log_run("retrieval depth", chain, questions)
        )

    v1_df, v2_df = (
        registry.load("assistant", v).run(questions).withColumn("version", lit(v))
        for v in (1, 2)
    )
    return v1_df.unionByName(v2_df).select(
        "version", "query_id", "passage_ids", "prompt", "answer"
    )


def prompt_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two chains to an experiment and answer each logged question with the latest one."""
    registry = ChainRegistry(spark, create_scratch_schema(spark))
    log = load(spark, data_dir, "question_log")
    for template in (prompts.QUESTION_STYLES["plain"], prompts.SUPPORT_ANSWER):
        chain = PromptChain(
            template, MODEL, "support_response", temperature=0.1, max_tokens=250
        )
        registry.log_run("support prompts", chain, log)
    registry.register("support", registry.newest_run("support prompts"))
    return (
        registry.load("support")
        .run(log)
        .select("question_id", "prompt", "support_response")
    )


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per experiment, treating events as runs and users as experiments."""
    events = load(spark, data_dir, "events")
    return get_latest_runs(
        events.selectExpr(
            "user_id AS experiment_id", "event_id AS run_id", "ts AS start_time"
        )
    )


def rag_grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade a chain's answers and return the grades, with its registered version if it passed."""
    schema = create_scratch_schema(spark)
    chain = _build_vector_chain(spark, data_dir)
    questions = load(spark, data_dir, "questions")
    grades_table = f"{schema}.grades"
    version = register_if_passing(
        ChainRegistry(spark, schema), "assistant", chain, questions, MODEL, grades_table
    )
    columns = (
        "query_id",
        "question",
        "passage_ids",
        "answer",
        "relevance",
        "faithfulness",
    )
    return tables.read(spark, grades_table).select(
        *columns, lit(version).cast("int").alias("registered_version")
    )


def rag_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, recall and MRR of `dept`-scoped search against human ratings, before and after reranking."""
    passage_ids = load(spark, data_dir, "passages").select(
        col("id").alias("passage_id")
    )
    relevant = get_relevant_pairs(load(spark, data_dir, "judgments")).join(
        passage_ids, "passage_id", "left_semi"
    )
    log = (
        load(spark, data_dir, "question_log")
        .join(relevant, "question_id", "left_semi")
        .fillna({"question": ""})
    )
    retriever = Retriever(fetch=10, keep=10, vector="embedding", scope="dept")
    hits = retriever.retrieve(passage_vectors(spark, data_dir), log, "question_id")
    stages = {"search": "search_rank", "reranked": "rank"}
    return compute_retrieval_metrics(
        hits.withColumnRenamed("id", "passage_id"), relevant, stages
    )


def compare_chunkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare character and sentence chunking by how often a known passage retrieves a document containing it."""
    chunkers = {"characters": CharacterChunker(), "sentences": SentenceChunker()}
    return evaluate_chunkers(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        chunkers,
        EMBEDDER,
    )


def _build_vector_chain(spark: SparkSession, data_dir: str) -> AnswerChain:
    return AnswerChain(
        passage_index(spark, data_dir, VECTOR_INDEX_SPEC).name,
        MODEL,
        Retriever(vector="embedding"),
    )
