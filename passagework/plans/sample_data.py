"""Generate sample reviews and customers as JSON with a model and store them as typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    nvl,
    posexplode,
    posexplode_outer,
)

from passagework.functions import ai, prompts, replies
from passagework.functions.sql_text import SESSION_NAMES_LOCK, define_function
from passagework.models.base import ChatModel
from passagework.operators.keys import with_stable_id
from passagework.operators.partitioning import repartition_evenly, spread
from passagework.plans.reviews import SENTIMENTS, annotate_and_answer
from passagework.sources import tables
from passagework.sources.scratch import materialize


@dataclass(frozen=True)
class SampleSpec:
    """A sample dataset's target table, record schema and SQL predicate for the value ranges in its prompt."""

    table: str
    comment: str
    parser: str
    records: str
    in_range: str

    def define_parser(self, spark: SparkSession) -> None:
        """Define the SQL function that parses a reply into a typed array of records."""
        define_function(
            spark,
            f"{self.parser}(reply STRING)",
            self.records,
            replies.json_sql("reply", self.records),
        )


REVIEWS = SampleSpec(
    table="fake_reviews",
    comment="Raw Review Data",
    parser="parse_reviews",
    records="ARRAY<STRUCT<review_date: DATE, review_id: BIGINT, customer_id: BIGINT, review: STRING>>",
    in_range="year(review_date) = 2022 AND customer_id BETWEEN 1 AND 100",
)
CUSTOMERS = SampleSpec(
    table="fake_customers",
    comment="Raw customers",
    parser="parse_customers",
    records="ARRAY<STRUCT<customer_id: BIGINT, firstname: STRING, lastname: STRING, order_count: INT>>",
    in_range="customer_id BETWEEN 1 AND 10 AND order_count BETWEEN 1 AND 199",
)
# Function name -> (sample spec, parameters, prompt template).
_GENERATORS = {
    "generate_fake_reviews": (REVIEWS, "count INT DEFAULT 5", prompts.SAMPLE_REVIEWS),
    "generate_reviews_by": (
        REVIEWS,
        "customer_id BIGINT, count INT DEFAULT 5",
        prompts.CUSTOMER_REVIEWS,
    ),
    "generate_fake_customers": (
        CUSTOMERS,
        "count INT DEFAULT 10, first_id BIGINT DEFAULT 1",
        prompts.SAMPLE_CUSTOMERS,
    ),
}


def register_generators(spark: SparkSession, model: ChatModel, *names: str) -> None:
    """Register the named SQL functions that generate typed arrays of sample records with a model.

    Defaults to all three: `generate_fake_reviews(count)`, `generate_reviews_by(customer_id, count)` and
    `generate_fake_customers(count, first_id)`.
    """
    ai.register(spark, model, only=())
    for name in names or _GENERATORS:
        spec, parameters, template = _GENERATORS[name]
        spec.define_parser(spark)
        define_function(
            spark,
            f"{name}({parameters})",
            spec.records,
            f"{spec.parser}(ask_model({template.sql()}))",
        )


def store_samples(responses: DataFrame, spec: SampleSpec, schema: str) -> DataFrame:
    """Create or replace `spec.table` from model responses with columns `request_id, reply`.

    Writes one row per record, with its `pos` in the reply and an `as_asked` validity flag. Missing or
    mistyped fields become null, and a reply without a complete JSON array produces no rows.
    """
    spark = responses.sparkSession
    spec.define_parser(spark)
    records = _parse_records(responses.select("request_id", "reply"), spec)
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in records.columns)
    validated = records.withColumn(
        "as_asked", expr(f"{not_null_sql} AND {spec.in_range}")
    )
    with SESSION_NAMES_LOCK, tables.using_schema(spark, schema):
        return tables.replace(validated, spec.table, comment=spec.comment)


def generate_missing_customers(
    reviews: DataFrame, customers: DataFrame, model: ChatModel
) -> DataFrame:
    """Generate a customer for each `customer_id` in `reviews` but not in `customers`, so a join keeps its reviews."""
    missing_ids = (
        reviews.select("customer_id")
        .dropna()
        .distinct()
        .join(customers, "customer_id", "left_anti")
    )
    with SESSION_NAMES_LOCK:
        register_generators(reviews.sparkSession, model, "generate_fake_customers")
        generated = missing_ids.selectExpr(
            "customer_id", "get(generate_fake_customers(1, customer_id), 0) AS sample"
        )
    return generated.select(
        "customer_id", "sample.firstname", "sample.lastname", "sample.order_count"
    )


def generate_seeded_reviews(
    products: DataFrame, model: ChatModel, table: str, count: int = 5
) -> DataFrame:
    """Request `count` reviews per product and satisfaction level, and create or replace `table`.

    Model-generated IDs are not unique across requests, so `review_id` is derived from `product_id, satisfaction, pos`.
    """
    REVIEWS.define_parser(products.sparkSession)
    seeds = spread(products).withColumn("satisfaction", explode(lit(list(SENTIMENTS))))
    prompt = prompts.SEEDED_REVIEWS.fill(
        count=lit(count), category=nvl("category", lit("unknown"))
    )
    responses = seeds.select(
        "product_id",
        "satisfaction",
        "category",
        ai.ai_gen(prompt, model).alias("reply"),
    )
    keys = ["product_id", "satisfaction", "pos"]
    reviews = with_stable_id(
        materialize(_parse_records(responses, REVIEWS), "seeded-reviews"),
        keys,
        "review_id",
    )
    columns = [*keys, "category", "review_id", "review_date", "customer_id", "review"]
    return tables.replace(reviews.select(*columns), table)


def generate_customer_reviews(
    customers: DataFrame, model: ChatModel, schema: str, count: int = 5
) -> DataFrame:
    """Request `count` reviews in one model call per customer, and create or replace `<schema>.fake_reviews`.

    Model-generated IDs are ignored: each review keeps the `customer_id` of its request, and
    `review_id` is derived from that ID and the review's `pos` in the reply.
    """
    customer_ids = repartition_evenly(
        customers.select("customer_id").dropna().distinct()
    )
    with SESSION_NAMES_LOCK:
        register_generators(customers.sparkSession, model, "generate_reviews_by")
        generated = customer_ids.selectExpr(
            "customer_id", f"generate_reviews_by(customer_id, {count:d}) AS records"
        )
    exploded = materialize(generated, "customer-reviews").select(
        "customer_id", posexplode("records")
    )
    flattened = exploded.select(
        "customer_id", "pos", "col.review_id", "col.review_date", "col.review"
    )
    reviews = with_stable_id(flattened, ["customer_id", "pos"], "review_id")
    return tables.replace(reviews, f"{schema}.{REVIEWS.table}", comment=REVIEWS.comment)


def run_sample_review_job(
    customers: DataFrame, model: ChatModel, schema: str, count: int = 5
) -> DataFrame:
    """Run `generate_customer_reviews` followed by the full review job, writing three tables to `schema`.

    Returns every review with its annotation and, if it needs a follow-up, its `prompt` and `response_draft`.
    """
    reviews = generate_customer_reviews(customers, model, schema, count)
    drafts = annotate_and_answer(reviews, customers, model, schema).select(
        "review_id", "prompt", "response_draft"
    )
    fields = ("product_name", "entity_sentiment", "followup", "followup_reason")
    annotations = tables.read(
        customers.sparkSession, f"{schema}.reviews_annotated"
    ).select("review_id", *fields)
    joined = reviews.join(annotations, "review_id").join(drafts, "review_id", "left")
    return joined.select(*reviews.columns, *fields, "prompt", "response_draft")


def _parse_records(responses: DataFrame, spec: SampleSpec) -> DataFrame:
    passthrough_columns = [column for column in responses.columns if column != "reply"]
    parsed = responses.select(
        *passthrough_columns, call_function(spec.parser, "reply").alias("records")
    )
    # Use posexplode_outer to avoid an inferred filter on the array, which would parse every reply again.
    exploded = parsed.select(
        *passthrough_columns, posexplode_outer("records").alias("pos", "record")
    )
    return exploded.where(col("pos").isNotNull()).select(
        *passthrough_columns, "pos", "record.*"
    )
