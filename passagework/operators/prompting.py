"""Batch prompt experiments: prompt styles, few-shot examples, endpoint comparisons and abstention rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from passagework.functions import prompts
from passagework.functions.ai import ai_query
from passagework.functions.calls import as_messages, complete
from passagework.functions.prompts import PromptTemplate
from passagework.functions.replies import abstained
from passagework.functions.text import is_blank
from passagework.models.base import ChatModel
from passagework.operators.ranking import latest_per_key, top_k


def run_prompt_styles(
    df: DataFrame,
    model: ChatModel,
    styles: Mapping[str, PromptTemplate] = prompts.QUESTION_STYLES,
) -> DataFrame:
    """Return one row per input row and template, with its `style`, `prompt` and the model's `response`."""
    variants = (
        struct(lit(name).alias("style"), styles[name].fill().alias("prompt"))
        for name in styles
    )
    return df.select("*", inline(array(*variants))).withColumn(
        "response", ai_query(col("prompt"), model)
    )


def with_sentiment_prompts(
    df: DataFrame, key_col: str, text_col: str, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a `zero_shot_prompt`, and a `few_shot_prompt` with one example per label.

    Each example is the labelled row with the lowest key, excluding the current row, so only the two
    lowest-keyed rows per label need to be collected. `key_col` must be unique.
    """
    labelled_df = df.where(col(text_col).isNotNull() & col(label_col).isin(*labels))
    formatted_example = prompts.SENTIMENT_EXAMPLE.fill(
        text=col(text_col), label=col(label_col)
    )
    candidates = (
        top_k(labelled_df, [label_col], [key_col], 2)
        .select(label_col, "rank", key_col, formatted_example)
        .collect()
    )

    examples = []
    for target_label in labels:
        eligible_examples = (
            when(col(key_col) != key, example)
            for label, _, key, example in sorted(candidates)
            if label == target_label
        )
        examples.append(coalesce(*eligible_examples, lit("")))
    return df.withColumns(
        {
            "zero_shot_prompt": prompts.ZERO_SHOT_SENTIMENT.fill(text=col(text_col)),
            "few_shot_prompt": prompts.FEW_SHOT_SENTIMENT.fill(
                text=col(text_col), examples=concat(*examples)
            ),
        }
    )


def compare_endpoints(
    df: DataFrame, prompt_col: str, model: ChatModel, endpoints: Mapping[str, str]
) -> DataFrame:
    """Send each distinct prompt once to every endpoint. Return `prompt`, its count as `asked`, and the replies.

    `endpoints` maps each reply column name to its endpoint.
    """
    by_prompt = df.where(col(prompt_col).isNotNull()).groupBy(
        col(prompt_col).alias("prompt")
    )
    replies = {
        column: ai_query(col("prompt"), model, endpoint)
        for column, endpoint in endpoints.items()
    }
    return by_prompt.agg(count("*").alias("asked")).withColumns(replies)


def query_model_with_status(
    df: DataFrame, prompt_col: str, model: ChatModel
) -> DataFrame:
    """Query the model, replacing `prompt_col` with `outcome` (`ok`, `failed`, or `skipped` if null), `reply` and `error`."""
    results_df = df.withColumn(
        "_call", complete(as_messages(col(prompt_col)), model, record_errors=True)
    )
    outcome = (
        when(isnull("_call"), "skipped")
        .when(isnull("_call.error"), "ok")
        .otherwise("failed")
    )
    return results_df.select(
        *df.drop(prompt_col).columns,
        outcome.alias("outcome"),
        "_call.reply",
        "_call.error"
    )


def get_latest_successful_replies(call_log_df: DataFrame, *tasks: str) -> DataFrame:
    """Return each request's latest successful attempt for the given tasks, from a log with one row per attempt."""
    return latest_per_key(
        call_log_df.where((col("status") == 200) & col("task").isin(*tasks)),
        "request_id",
        "attempt",
    )


def compute_abstention_rates(
    answers_df: DataFrame, refusal: str = prompts.REFUSAL
) -> DataFrame:
    """Count total, abstained (containing `refusal`) and blank replies per `endpoint`, and add `abstain_rate`."""
    counts_df = answers_df.groupBy("endpoint").agg(
        count("*").alias("replies"),
        count_if(abstained(col("reply"), refusal)).alias("abstained"),
        count_if(is_blank(col("reply"))).alias("blank"),
    )
    return counts_df.withColumn("abstain_rate", col("abstained") / col("replies"))
