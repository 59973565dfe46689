"""Rerank the candidate passages for each question."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from passagework.functions.text import tokens
from passagework.models.base import PairScorer
from passagework.operators.partitioning import spread
from passagework.operators.ranking import top_k
from passagework.sources.scratch import materialize


def rerank(
    candidates_df: DataFrame,
    question_id_col: str,
    scorer: PairScorer,
    keep: int,
    ties: Sequence[str],
    question: str = "question",
    passage: str = "content",
) -> DataFrame:
    """Score each candidate once as `rerank_score` and return the top `keep` per question with `rank`. Null text counts as empty."""
    texts = (coalesce(column, lit("")) for column in (question, passage))
    scored_df = candidates_df.withColumn("rerank_score", scorer.score(*texts))
    return top_k(scored_df, [question_id_col], [desc("rerank_score"), *ties], keep)


def bm25_scores(
    pairs_df: DataFrame,
    questions_df: DataFrame,
    passages_df: DataFrame,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute each pair's BM25 `score` (Robertson and Zaragoza, 2009) using corpus-wide statistics.

    `pairs_df` has `question_id, passage_id`; `questions_df` has `question_id, question`; `passages_df`
    has `passage_id, content`. Pairs with null or missing text are dropped. Only per-term aggregates are
    shuffled for the corpus statistics, and term frequencies are computed within each candidate row.
    """
    corpus_df = spread(passages_df, "passage_id").where(col("content").isNotNull())

    # The empty string is never a token, so add it to every passage as a sentinel for the corpus totals.
    terms_df = corpus_df.select(tokens(col("content")).alias("tokens")).select(
        size("tokens").alias("length"),
        array_append(array_distinct("tokens"), "").alias("terms"),
    )
    term_stats = terms_df.select(
        "length", explode_outer("terms").alias("term")
    ).groupBy("term")
    term_stats = materialize(
        term_stats.agg(count("*").alias("holders"), avg("length").alias("length")),
        "term-totals",
    )
    num_passages, mean_length = term_stats.where("term = ''").select(
        "holders", "length"
    ).first() or (0, 0)

    idf = log(1 + (num_passages - col("holders") + 0.5) / (col("holders") + 0.5))
    valid_questions_df = spread(questions_df, "question_id").where(
        col("question").isNotNull()
    )
    term_weights_df = (
        valid_questions_df.select(
            "question_id",
            explode_outer(array_distinct(tokens(col("question")))).alias("term"),
        )
        .join(term_stats, "term", "left")
        .groupBy("question_id")
        .agg(
            collect_list(
                when(col("holders") > 0, struct("term", idf.alias("idf")))
            ).alias("weights")
        )
    )

    def add_term_score(score: Column, weight: Column) -> Column:
        length = size("tokens")
        term_freq = length - size(array_remove("tokens", weight.term))
        saturation = term_freq + k1 * (1 - b + b * length / (mean_length or 1))
        return when(term_freq == 0, score).otherwise(
            score + weight.idf * (k1 + 1) * term_freq / saturation
        )

    # Join the passages last to avoid skew: a hot question's pairs stay distributed across many tasks.
    candidates_df = pairs_df.join(term_weights_df, "question_id").join(
        corpus_df, "passage_id"
    )
    score = aggregate(sort_array("weights"), lit(0.0), add_term_score)
    return candidates_df.withColumn("tokens", tokens(col("content"))).select(
        "question_id", "passage_id", F.round(score, 6).alias("score")
    )
