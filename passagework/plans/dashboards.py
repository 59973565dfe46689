"""Dashboard metrics over annotated reviews. Input reviews must already be deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    trunc,
    when,
)

# 2^14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_SKETCH_BITS = 14


def build_product_summary(reviews_df: DataFrame) -> DataFrame:
    """Roll up `reviews, followups, customers` by product and sentiment. `level` identifies the aggregation level."""
    level = (
        when(grouping_id() == 0, "sentiment")
        .when(grouping_id() == 1, "product")
        .otherwise("total")
    )
    summary_df = reviews_df.rollup("product_name", "entity_sentiment").agg(
        level.alias("level"),
        *_count_aggregates(),
        count_distinct("customer_id").alias("customers")
    )
    return summary_df.select(
        "level", "product_name", "entity_sentiment", "reviews", "followups", "customers"
    )


def build_customer_profiles(
    reviews_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return `reviews, followups, last_review_date` and `worst_product` (most follow-ups) for every customer."""
    per_product_df = reviews_df.groupBy("customer_id", "product_name").agg(
        *_count_aggregates(), F.max("review_date").alias("last")
    )
    product_has_followups = (col("followups") > 0) & col("product_name").isNotNull()
    worst_product = F.min(
        when(product_has_followups, struct(-col("followups"), "product_name"))
    )["product_name"]
    profiles_df = per_product_df.groupBy("customer_id").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("followups").alias("followups"),
        F.max("last").alias("last_review_date"),
        worst_product.alias("worst_product"),
    )
    all_customers_df = customers_df.select("customer_id", "order_count").join(
        profiles_df, "customer_id", "left"
    )
    return all_customers_df.fillna(0, ["reviews", "followups"])


def estimate_monthly_reach(reviews_df: DataFrame) -> DataFrame:
    """Count `reviews` and estimate distinct `customers` and `unhappy_customers` per `month` and `category`.

    Each task shuffles one HyperLogLog sketch per group instead of the customer IDs.
    """

    def estimate_distinct(ids: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(ids, _SKETCH_BITS))

    customer_id = col("customer_id")
    return reviews_df.groupBy(
        trunc("review_date", "month").alias("month"), "category"
    ).agg(
        count("*").alias("reviews"),
        estimate_distinct(customer_id).alias("customers"),
        estimate_distinct(when(_needs_followup(), customer_id)).alias(
            "unhappy_customers"
        ),
    )


def compute_daily_counts(reviews_df: DataFrame) -> DataFrame:
    """Count `reviews, positive, followups` per `review_date` and `category` for a batch or streaming DataFrame."""
    review_count, followup_count = _count_aggregates()
    positive_count = count_if(col("entity_sentiment") == "POSITIVE").alias("positive")
    return reviews_df.groupBy("review_date", "category").agg(
        review_count, positive_count, followup_count
    )


def _needs_followup() -> Column:
    return col("followup") == "Y"


def _count_aggregates() -> tuple[Column, Column]:
    return count("*").alias("reviews"), count_if(_needs_followup()).alias("followups")
