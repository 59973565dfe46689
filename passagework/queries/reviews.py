"""Queries for generating, annotating, answering and summarising customer reviews."""

from pyspark.sql import DataFrame, SparkSession

from passagework.models.rule_based import RuleBasedModel
from passagework.operators.prompting import get_latest_successful_replies
from passagework.plans import dashboards, reviews, sample_data
from passagework.queries.inputs import (
    MODEL,
    load_distinct_reviews,
    build_catalogue_model,
)
from passagework.sources.datasets import load
from passagework.sources.scratch import create_scratch_schema


def generate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table of sample reviews from logged model replies."""
    latest_replies = get_latest_successful_replies(
        load(spark, data_dir, "model_replies"), "reviews"
    )
    return sample_data.store_samples(
        latest_replies, sample_data.REVIEWS, create_scratch_schema(spark)
    )


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table of sample customers from logged model replies."""
    latest_replies = get_latest_successful_replies(
        load(spark, data_dir, "model_replies"), "customers"
    )
    return sample_data.store_samples(
        latest_replies, sample_data.CUSTOMERS, create_scratch_schema(spark)
    )


def generate_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sample customer via SQL for each unknown customer id in the reviews."""
    raw_reviews = load(spark, data_dir, "reviews")
    customers = load(spark, data_dir, "review_customers")
    return sample_data.generate_missing_customers(raw_reviews, customers, MODEL)


def generate_from_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five sample reviews for each product and satisfaction level."""
    table = f"{create_scratch_schema(spark)}.seeded_reviews"
    return sample_data.generate_seeded_reviews(
        load(spark, data_dir, "products"), MODEL, table
    )


def parse_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged model annotations into columns, with a validation result for each."""
    latest_replies = get_latest_successful_replies(
        load(spark, data_dir, "model_replies"), "annotation"
    )
    return reviews.validate_annotations(latest_replies.select("request_id", "reply"))


def annotate_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate only the first ten reviews."""
    review_texts = load(spark, data_dir, "reviews").select("review_id", "review")
    return reviews.annotate_first_n(
        review_texts, _build_model(spark, data_dir), count=10
    )


def annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate known customers' reviews with product, sentiment and follow-up flag, and return the stored table."""
    raw_reviews = load(spark, data_dir, "reviews")
    customers = load(spark, data_dir, "review_customers")
    return reviews.store_annotations(
        raw_reviews,
        customers,
        _build_model(spark, data_dir),
        create_scratch_schema(spark),
    )


def answer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a personalised reply to each review that needs a follow-up."""
    raw_reviews = load(spark, data_dir, "reviews")
    customers = load(spark, data_dir, "review_customers")
    drafts = reviews.annotate_and_answer(
        raw_reviews,
        customers,
        _build_model(spark, data_dir),
        create_scratch_schema(spark),
    )
    detail_columns = (
        "firstname",
        "lastname",
        "order_count",
        "product_name",
        "followup_reason",
    )
    return drafts.select(
        "review_id",
        "customer_id",
        "review_date",
        *detail_columns,
        "prompt",
        "response_draft",
    )


def generate_and_answer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, store and annotate ten sample reviews per customer, and answer those that need a follow-up."""
    customers = load(spark, data_dir, "review_customers")
    return sample_data.run_sample_review_job(
        customers, _build_model(spark, data_dir), create_scratch_schema(spark), count=10
    )


def annotate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the products mentioned in each review, with a sentiment per product."""
    product_mentions = reviews.annotate_each_product(
        load_distinct_reviews(spark, data_dir), _build_model(spark, data_dir)
    )
    return reviews.with_product(
        product_mentions, load(spark, data_dir, "products")
    ).select(
        "review_id",
        "product_id",
        "product_name",
        "category",
        "mentions",
        "sentiment",
        "followup",
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, follow-ups and customers by product and sentiment, with subtotals."""
    return dashboards.build_product_summary(_annotate_distinct_reviews(spark, data_dir))


def customer_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's review volume and the frequency and subjects of their negative reviews."""
    return dashboards.build_customer_profiles(
        _annotate_distinct_reviews(spark, data_dir),
        load(spark, data_dir, "review_customers"),
    )


def review_trend_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reviewers and dissatisfied reviewers per month and category."""
    annotated_reviews = reviews.annotate(
        load_distinct_reviews(spark, data_dir), _build_model(spark, data_dir)
    )
    return dashboards.estimate_monthly_reach(
        reviews.with_product(annotated_reviews, load(spark, data_dir, "products"))
    )


def _build_model(spark: SparkSession, data_dir: str) -> RuleBasedModel:
    return build_catalogue_model(load(spark, data_dir, "products"))


def _annotate_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and annotate known customers' reviews.

    Deduplicating after the join partitions the model calls by review rather than by customer.
    """
    known_customer_reviews = load(spark, data_dir, "reviews").join(
        load(spark, data_dir, "review_customers"), "customer_id", "left_semi"
    )
    return reviews.annotate(
        known_customer_reviews.dropDuplicates(["review_id"]),
        _build_model(spark, data_dir),
    )
