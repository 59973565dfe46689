"""End-to-end RAG pipeline and pre-deployment evaluation of chains."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    contains,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from passagework.functions import prompts
from passagework.functions.ai import ai_query_typed
from passagework.index.corpus import Corpus
from passagework.index.spec import IndexSpec
from passagework.index.vector_index import VectorIndex
from passagework.models.base import ChatModel, Embedder
from passagework.models.readers import DocumentReader, PagedTextReader
from passagework.operators.chunking import Chunker, chunk
from passagework.operators.judgments import reciprocal_rank
from passagework.operators.keys import add_stable_id
from passagework.operators.partitioning import repartition_for_reuse
from passagework.operators.substrings import find_matching_patterns
from passagework.plans.chains import AnswerChain, Retriever
from passagework.plans.preprocessing import index_folder
from passagework.plans.registry import ChainRegistry
from passagework.sources import tables
from passagework.sources.scratch import materialize


def index_chunk_table(
    index: VectorIndex,
    table: str,
    document_col: str,
    embedder: Embedder,
    rebuild: bool = False,
) -> VectorIndex:
    """Add `chunk_id` to a stored chunk table and index its `text`. Keep an existing index unless `rebuild` is set."""
    add_stable_id(
        index.spark, table, [document_col, "page_idx", "chunk_idx"], "chunk_id"
    )
    index.ensure(
        IndexSpec.of_texts(table, "chunk_id", "text", embedder),
        if_exists="rebuild" if rebuild else "keep",
    )
    return index


def answer_from_folder(
    folder: str,
    questions_df: DataFrame,
    table: str,
    embedder: Embedder,
    model: ChatModel,
    reader: DocumentReader = PagedTextReader(),
) -> DataFrame:
    """Embed a folder's documents into `table`, create or sync `<table>_index`, and answer each `query_id, question` row."""
    index = index_folder(questions_df.sparkSession, folder, table, embedder, reader)
    # Generated IDs depend on partitioning, so break ties by document name and chunk index instead.
    return AnswerChain(
        index.name, model, Retriever(ties=("pdf_name", "chunk_idx"))
    ).run(questions_df)


def grade_answers(answers_df: DataFrame, grader: ChatModel) -> DataFrame:
    """Add model grades from 1 to 5 for each answer's `relevance` to its question and `faithfulness` to its context.

    A grade is null if the answer is null or the grader's reply is invalid.
    """
    grader_input = to_json(
        struct(
            "question",
            array_join("context.page_content", "\n\n").alias("context"),
            "answer",
        )
    )
    prompt = prompts.GRADE_ANSWER.fill(
        case=when(col("answer").isNotNull(), grader_input)
    )
    graded_df = ai_query_typed(
        answers_df, "_grades", prompt, grader, "relevance int, faithfulness int"
    )
    grades = {name: col("_grades")[name] for name in ("relevance", "faithfulness")}
    return graded_df.withColumns(
        {name: when(g.between(1, 5), g) for name, g in grades.items()}
    ).drop("_grades")


def register_if_passing(
    registry: ChainRegistry,
    name: str,
    chain: AnswerChain,
    questions_df: DataFrame,
    grader: ChatModel,
    grades_table: str,
    threshold: float = 3.0,
) -> int | None:
    """Save a chain's graded answers and register it if both mean grades meet `threshold`. Return the new version, if any."""
    graded_df = tables.replace(
        grade_answers(chain.run(questions_df), grader), grades_table
    )
    mean_grades = graded_df.agg(avg("relevance"), avg("faithfulness")).first()
    if any(mean is None or mean < threshold for mean in mean_grades):
        return None
    return registry.register(name, registry.log_run(name, chain, questions_df))


def evaluate_chunkers(
    documents_df: DataFrame,
    passages_df: DataFrame,
    chunkers: Mapping[str, Chunker],
    embedder: Embedder,
    k: int = 5,
) -> DataFrame:
    """Measure, per chunker, how often searching for a known passage retrieves a document that contains it.

    `documents_df` has `doc_id, text` and `passages_df` has `item_id, text`. Only passages that occur in
    a document are evaluated. Returns `chunker, chunks, items, hit_rate, mrr` over the top `k` hits.
    """
    texts_df = repartition_for_reuse(documents_df.select("doc_id", "text"), "doc_id")
    eval_items_df = materialize(
        passages_df.join(
            find_matching_patterns(passages_df, "item_id", texts_df, "doc_id"),
            "item_id",
        ),
        "known-passages",
    )

    def evaluate_chunker(name: str, chunker: Chunker) -> DataFrame:
        chunks_df = materialize(
            chunk(texts_df, chunker).withColumn("place", monotonically_increasing_id()),
            "chunks",
        )
        corpus = Corpus.of_texts(chunks_df, "place", "text", embedder)
        hits_df = corpus.search(
            eval_items_df,
            "item_id",
            k,
            text="text",
            columns=["doc_id"],
            ties=["doc_id", "chunk_idx"],
        )
        hits_df = materialize(
            hits_df.join(eval_items_df.withColumnRenamed("text", "passage"), "item_id"),
            "hits",
        )
        relevant_hits_df = hits_df.join(texts_df, "doc_id").where(
            contains("text", "passage")
        )
        first_relevant_df = relevant_hits_df.groupBy("item_id").agg(
            F.min("rank").alias("rank")
        )
        return eval_items_df.join(first_relevant_df, "item_id", "left").agg(
            lit(name).alias("chunker"),
            lit(chunks_df.count()).cast("bigint").alias("chunks"),
            count("*").alias("items"),
            avg(col("rank").isNotNull().cast("int")).alias("hit_rate"),
            avg(reciprocal_rank(col("rank"))).alias("mrr"),
        )

    return functools.reduce(
        lambda acc, df: acc.unionByName(df),
        map(evaluate_chunker, chunkers, chunkers.values()),
    )
