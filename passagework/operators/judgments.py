"""Human relevance judgments for question-passage pairs, and retrieval metrics computed against them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sign,
    size,
    struct,
    when,
)


def get_rated_pairs(judgments: DataFrame) -> DataFrame:
    """Return one row per `question_id, passage_id` with its highest rating in `relevant` (null if unrated)."""
    return judgments.groupBy("question_id", "passage_id").agg(
        F.max("relevant").alias("relevant")
    )


def get_relevant_pairs(judgments: DataFrame) -> DataFrame:
    """Return the distinct `question_id, passage_id` pairs rated relevant at least once."""
    return (
        judgments.where("relevant = 1").select("question_id", "passage_id").distinct()
    )


def compute_retrieval_metrics(
    hits: DataFrame,
    relevant_pairs: DataFrame,
    stages: Mapping[str, str],
    cutoffs: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute mean `hit_rate`, `recall` and `mrr` over the top `k` hits for each `stage` and cutoff.

    `hits` contains `question_id, passage_id` and the rank columns; `stages` maps each stage to its rank
    column. Every question in `relevant_pairs` is included, even if it has no hits.
    """
    ranks = [
        collect_list(when(col(rank) <= max(cutoffs), col(rank))).alias(rank)
        for rank in stages.values()
    ]
    ranked_pairs = relevant_pairs.join(hits, ["question_id", "passage_id"], "left")
    per_question = ranked_pairs.groupBy("question_id").agg(
        count("*").alias("relevant"), *ranks
    )

    def build_metrics(stage: str, k: int) -> Column:
        top_k_ranks = F.filter(stages[stage], lambda rank: rank <= k)
        return struct(
            lit(stage).alias("stage"),
            lit(k).alias("k"),
            count("*").alias("questions"),
            avg(sign(size(top_k_ranks))).alias("hit_rate"),
            avg(size(top_k_ranks) / col("relevant")).alias("recall"),
            avg(reciprocal_rank(array_min(top_k_ranks))).alias("mrr"),
        )

    report = per_question.agg(
        array(*(build_metrics(stage, k) for stage in stages for k in cutoffs)).alias(
            "report"
        )
    )
    return report.select(inline("report"))


def reciprocal_rank(first_relevant_rank: Column) -> Column:
    """Return the reciprocal rank of the first relevant hit, or 0 if there is none."""
    return coalesce(1 / first_relevant_rank, lit(0.0))
