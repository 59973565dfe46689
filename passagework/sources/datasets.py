"""Schemas and loader for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

# The dimension of the embeddings stored in `passages`, `passage_changes`, `questions` and `question_log`.
STORED_DIMENSION = 64

_PASSAGE_SCHEMA = "pdf_name string, dept string, content string, embedding array<float>"
SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
    "judgments": "question_id bigint, passage_id bigint, relevant int",
    "model_replies": (
        "request_id bigint, attempt int, called_at timestamp_ntz, endpoint string, task string, status int, "
        "reply string"
    ),
    "parsed_docs": (
        "doc_path string, filename string, title string, author string, num_pages bigint, "
        "pages array<struct<page_number: bigint, text: string>>"
    ),
    "passage_changes": f"id bigint, commit_version bigint, commit_time timestamp_ntz, change_type string, {_PASSAGE_SCHEMA}",
    "passages": f"id bigint, {_PASSAGE_SCHEMA}",
    "products": "product_id bigint, product_name string, category string",
    "question_log": (
        "question_id bigint, asked_at timestamp_ntz, user_email string, dept string, question string, "
        "embedding array<float>"
    ),
    "questions": "query_id bigint, question string, embedding array<float>, exclude_ids array<string>",
    "raw_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "review_customers": "customer_id bigint, firstname string, lastname string, order_count int",
    "reviews": "review_id bigint, review_date date, customer_id bigint, review string, hand_label string",
    "web_responses": (
        "url string, fetched_at timestamp_ntz, is_start boolean, status int, content_type string, body binary"
    ),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
