"""Annotate customer reviews with a model and draft responses to those that need a follow-up.

Prompts are defined in SQL functions. Each job binds them to its model and leaves them registered for analysts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, inline_outer, lit, nvl, when

from passagework.functions import ai, prompts, replies
from passagework.functions.sql_text import SESSION_NAMES_LOCK, define_function
from passagework.models.base import ChatModel
from passagework.operators.partitioning import repartition_evenly
from passagework.operators.ranking import top_k
from passagework.sources import tables

SENTIMENTS = ("POSITIVE", "NEUTRAL", "NEGATIVE")
ANNOTATION_SCHEMA = "STRUCT<product_name: STRING, entity_sentiment: STRING, followup: STRING, followup_reason: STRING>"
ENTITIES_SCHEMA = "ARRAY<STRUCT<product_name: STRING, mentions: INT, sentiment: STRING, followup: STRING>>"

# Function name -> (parameters, return type, body).
_SQL_FUNCTIONS = {
    "annotate_review": (
        "review STRING",
        ANNOTATION_SCHEMA,
        f"ask_model({prompts.ANNOTATE_REVIEW.sql()})",
    ),
    "annotate_entities": (
        "review STRING",
        ENTITIES_SCHEMA,
        f"ask_model({prompts.ANNOTATE_ENTITIES.sql()})",
    ),
    # Replace nulls with empty strings so the customer still gets a response when a field is missing.
    "generate_response": (
        "firstname STRING, lastname STRING, order_count INT, product_name STRING, followup_reason STRING",
        "STRING",
        "ask_model({})".format(
            prompts.DRAFT_RESPONSE.sql(
                **{
                    slot: f"nvl(string({slot}), '')"
                    for slot in prompts.DRAFT_RESPONSE.slots
                }
            )
        ),
    ),
}


def register_review_functions(
    spark: SparkSession, model: ChatModel, *names: str
) -> None:
    """Register `ask_model` and the named review SQL functions, defaulting to all three."""
    ai.register(spark, model, only=())
    for name in names or _SQL_FUNCTIONS:
        parameters, return_type, reply_sql = _SQL_FUNCTIONS[name]
        body = (
            reply_sql
            if return_type == "STRING"
            else replies.json_sql(reply_sql, return_type)
        )
        define_function(spark, f"{name}({parameters})", return_type, body)


def annotate(reviews: DataFrame, model: ChatModel) -> DataFrame:
    """Add `product_name, entity_sentiment, followup, followup_reason` with one model call per non-null `review`."""
    return _call(reviews, "_annotation", model, "annotate_review", "review").select(
        *reviews.columns, "_annotation.*"
    )


def annotate_with_customers(
    reviews: DataFrame, customers: DataFrame, model: ChatModel
) -> DataFrame:
    """Join reviews to customers and annotate the matched rows.

    Joining first avoids paying for model calls on rows that the join would drop. The joined rows are
    repartitioned to avoid skew, since the join puts all reviews of a high-volume customer in one task.
    """
    selected = reviews.select("customer_id", "review_date", "review_id", "review")
    return annotate(repartition_evenly(selected.join(customers, "customer_id")), model)


def annotate_first_n(
    reviews: DataFrame, model: ChatModel, count: int = 10
) -> DataFrame:
    """Annotate the `count` reviews with the lowest IDs, to test a model before paying for a full run."""
    sample_ids = (
        reviews.select("review_id").distinct().orderBy("review_id").limit(count)
    )
    return annotate(
        reviews.join(sample_ids, "review_id", "left_semi").dropDuplicates(
            ["review_id"]
        ),
        model,
    )


def annotate_each_product(reviews: DataFrame, model: ChatModel) -> DataFrame:
    """Return one row per review and mentioned product: `review_id, product_name, mentions, sentiment, followup`."""
    annotated = _call(reviews, "entities", model, "annotate_entities", "review")
    return annotated.select("review_id", inline_outer("entities")).where(
        col("product_name").isNotNull()
    )


def with_product(annotated: DataFrame, products: DataFrame) -> DataFrame:
    """Look up `product_id` and `category` by `product_name`, using the lowest matching ID or null if unmatched."""
    return annotated.join(
        top_k(products, ["product_name"], ["product_id"], 1).drop("rank"),
        "product_name",
        "left",
    )


def validate_annotations(raw: DataFrame) -> DataFrame:
    """Replace a recorded `reply` with its parsed fields and a `verdict`: `ok`, `off_schema` or `unparsed`."""
    parsed = raw.withColumn("reply", replies.as_type("reply", ANNOTATION_SCHEMA))
    is_valid = col("reply.entity_sentiment").isin(*SENTIMENTS) & col(
        "reply.followup"
    ).isin("Y", "N")
    verdict = (
        when(col("reply").isNull(), "unparsed")
        .when(is_valid, "ok")
        .otherwise("off_schema")
    )
    return parsed.select("*", "reply.*", verdict.alias("verdict")).drop("reply")


def store_annotations(
    reviews: DataFrame, customers: DataFrame, model: ChatModel, schema: str
) -> DataFrame:
    """Create or replace `<schema>.reviews_annotated`."""
    return tables.replace(
        annotate_with_customers(reviews, customers, model),
        f"{schema}.reviews_annotated",
    )


def store_drafts(spark: SparkSession, model: ChatModel, schema: str) -> DataFrame:
    """Create or replace `<schema>.reviews_answer` from stored follow-ups, adding `prompt` and `response_draft`."""
    slots = prompts.DRAFT_RESPONSE.slots
    prompt = prompts.DRAFT_RESPONSE.fill(
        **{name: nvl(col(name).cast("string"), lit("")) for name in slots}
    )
    followups = tables.read(spark, f"{schema}.reviews_annotated").where(
        "followup = 'Y'"
    )
    drafts = _call(
        followups.withColumn("prompt", prompt),
        "response_draft",
        model,
        "generate_response",
        *slots,
    )
    return tables.replace(drafts, f"{schema}.reviews_answer")


def annotate_and_answer(
    reviews: DataFrame, customers: DataFrame, model: ChatModel, schema: str
) -> DataFrame:
    """Run the full review job: `store_annotations`, then `store_drafts`."""
    store_annotations(reviews, customers, model, schema)
    return store_drafts(reviews.sparkSession, model, schema)


def _call(
    df: DataFrame,
    output_column: str,
    model: ChatModel,
    function_name: str,
    *input_columns: str,
) -> DataFrame:
    with SESSION_NAMES_LOCK:
        register_review_functions(df.sparkSession, model, function_name)
        return df.withColumn(
            output_column, call_function(function_name, *input_columns)
        )
