"""Queries that apply each built-in model function to a full table through SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace

from passagework.functions import ai
from passagework.functions.prompts import MASK_TOKEN, PromptTemplate
from passagework.functions.sql_text import SESSION_NAMES_LOCK
from passagework.functions.text import word_count
from passagework.models.base import ChatModel
from passagework.operators.partitioning import spread
from passagework.queries.inputs import (
    EMBEDDER,
    MODEL,
    load_judged_pairs,
    build_catalogue_model,
)
from passagework.sources.datasets import load

SALE_TITLE_PROMPT = PromptTemplate(
    "Generate a concise, cheerful email title for a summer sale with 20% discount, addressed to {firstname}"
)


def ai_gen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sale email title for each customer."""
    prompts = load(spark, data_dir, "review_customers").select(
        "customer_id", SALE_TITLE_PROMPT.fill().alias("prompt")
    )
    return _with_call(prompts, "ai_gen(prompt) AS title")


def ai_fix_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with a grammar-corrected version."""
    return _with_call(
        _load_reviews(spark, data_dir), "ai_fix_grammar(review) AS corrected"
    )


def ai_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its French translation."""
    return _with_call(
        _load_reviews(spark, data_dir), "ai_translate(review, 'fr') AS translation"
    )


def ai_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as urgent or not urgent."""
    labelled = _with_call(
        _load_reviews(spark, data_dir),
        "ai_classify(review, array('urgent', 'not urgent')) AS label",
    )
    return labelled.drop("review")


def ai_analyze_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as positive, negative or neutral."""
    return _with_call(
        _load_reviews(spark, data_dir), "ai_analyze_sentiment(review) AS sentiment"
    ).drop("review")


def ai_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review discusses beverages."""
    model = build_catalogue_model(
        load(spark, data_dir, "products").where("category = 'beverages'")
    )
    call = (
        "ai_predicate(review, 'Is this review about beverages?') AS is_beverage_review"
    )
    return _with_call(_load_reviews(spark, data_dir), call, model).select(
        "review_id", "is_beverage_review", "review"
    )


def ai_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first email address, phone number and order number from each review."""
    call = "ai_extract(review, array('email', 'phone', 'order_number')) AS found"
    extracted = _with_call(_load_reviews(spark, data_dir), call)
    return extracted.select(
        "review_id", "found.email", "found.phone", "found.order_number"
    )


def ai_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses, phone numbers and card numbers in each review, and count the replacements."""

    def count_masks(column: str) -> Column:
        return (
            octet_length(column) - octet_length(replace(column, lit(MASK_TOKEN)))
        ) / len(MASK_TOKEN)

    masked = _with_call(
        _load_reviews(spark, data_dir),
        "ai_mask(review, array('email', 'phone', 'card')) AS masked",
    )
    return masked.select(
        "review_id",
        "masked",
        (count_masks("masked") - count_masks("review")).cast("int").alias("replaced"),
    )


def ai_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document in at most 50 words."""
    summaries = _with_call(
        load(spark, data_dir, "documents"), "ai_summarize(text, 50) AS summary"
    )
    return summaries.select(
        "doc_id", "summary", word_count(col("summary")).alias("words")
    )


def ai_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each human-rated question-passage pair."""
    ai.register_similarity(spark, EMBEDDER)
    pairs = load_judged_pairs(spark, data_dir)
    return pairs.selectExpr(
        "question_id", "passage_id", "ai_similarity(question, content) AS similarity"
    )


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "reviews").select("review_id", "review")


def _with_call(rows: DataFrame, call: str, model: ChatModel = MODEL) -> DataFrame:
    """Bind the leading SQL function in `call` to the model and add the call's result as a column."""
    with SESSION_NAMES_LOCK:
        ai.register(rows.sparkSession, model, only=[call.partition("(")[0]])
        return spread(rows).selectExpr("*", call)
