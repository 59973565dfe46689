"""Queries for prompting, chat and direct model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from passagework.functions import ai, replies
from passagework.functions.calls import complete
from passagework.functions.routing import stable_bucket, user_namespace
from passagework.functions.sql_text import SESSION_NAMES_LOCK
from passagework.models.rule_based import DigestModel, EchoModel, UnreliableModel
from passagework.operators import chat, prompting
from passagework.operators.judgments import get_relevant_pairs
from passagework.operators.partitioning import spread
from passagework.operators.resumable import run_resumably
from passagework.queries.inputs import load_distinct_reviews
from passagework.sources.datasets import load
from passagework.sources.scratch import create_scratch_schema

# The refusal message specified by the prompts that produced `model_replies`.
LOGGED_REFUSAL = "I lack the facts to answer this."


def prompt_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged question with a plain prompt, a chain-of-thought prompt and one that allows abstention."""
    questions = spread(
        load(spark, data_dir, "question_log").select("question_id", "question")
    )
    return prompting.run_prompt_styles(questions, DigestModel()).drop("question")


def prompt_few_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-shot and few-shot sentiment prompts for each review, using labelled reviews as examples."""
    reviews = load_distinct_reviews(spark, data_dir)
    labels = ("NEGATIVE", "POSITIVE", "NEUTRAL")
    prompts = prompting.with_sentiment_prompts(
        reviews, "review_id", "review", "hand_label", labels
    )
    return prompts.select("review_id", "zero_shot_prompt", "few_shot_prompt")


def abstention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's abstention rate, based on the expected refusal message."""
    latest_replies = prompting.get_latest_successful_replies(
        load(spark, data_dir, "model_replies"), "answer"
    )
    return prompting.compute_abstention_rates(latest_replies, LOGGED_REFUSAL)


def prompt_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat request for each logged question, using the passages judged relevant as context."""
    passages = load(spark, data_dir, "passages").selectExpr(
        "id AS passage_id", "content"
    )
    context = get_relevant_pairs(load(spark, data_dir, "judgments")).join(
        passages, "passage_id"
    )
    return chat.build_requests_with_context(
        load(spark, data_dir, "question_log"), context
    )


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat request for each user turn, including all earlier turns."""
    return chat.build_requests_per_turn(load(spark, data_dir, "conversations"))


def chat_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a chat completion for each conversation."""
    requests = chat.build_latest_requests(load(spark, data_dir, "conversations"))
    completion = complete(
        col("messages"), EchoModel(), "chat-large", temperature=0.1, max_tokens=250
    )
    responses = requests.select(
        "conv_id", size("messages").alias("sent"), completion.alias("completion")
    )
    return responses.select(
        "conv_id", "sent", "completion.reply", "completion.finish_reason"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replies of three endpoints to each distinct logged question."""
    endpoints = {
        "reply_small": "chat-small",
        "reply_large": "chat-large",
        "reply_tuned": "chat-tuned",
    }
    return prompting.compare_endpoints(
        load(spark, data_dir, "question_log"), "question", DigestModel(), endpoints
    )


def ai_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged question through SQL `ai_query` and through `ask_model`, a wrapper bound to another endpoint."""
    with SESSION_NAMES_LOCK:
        ai.register(spark, DigestModel(), endpoint="chat-small", only=["ai_query"])
        return spread(load(spark, data_dir, "question_log"), "question_id").selectExpr(
            "question_id",
            "ai_query('chat-large', question) AS reply",
            "ask_model(question) AS wrapped_reply",
        )


def ai_query_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each review to an unreliable model, stopping the run halfway and then resuming it."""

    def query_model(reviews: DataFrame) -> DataFrame:
        return prompting.query_model_with_status(reviews, "review", UnreliableModel())

    reviews = load_distinct_reviews(spark, data_dir).select("review_id", "review")
    table = f"{create_scratch_schema(spark)}.results"
    run_resumably(reviews, "review_id", query_model, table, instalments=2, stop_after=1)
    return run_resumably(reviews, "review_id", query_model, table, instalments=2).drop(
        "error"
    )


def ai_query_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged short replies as booleans, integers or allowed labels; invalid values become null."""
    latest_replies = prompting.get_latest_successful_replies(
        load(spark, data_dir, "model_replies"), "yes_no", "number", "label"
    )
    task, reply = col("task"), col("reply")
    return latest_replies.select(
        "request_id",
        "task",
        when(task == "yes_no", replies.as_boolean(reply)).alias("as_boolean"),
        when(task == "number", replies.as_integer(reply)).alias("as_number"),
        when(
            task == "label", replies.as_label(reply, lit(["urgent", "not urgent"]))
        ).alias("as_label"),
    )


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's search endpoint bucket, namespace and question count."""
    user_counts = (
        load(spark, data_dir, "question_log")
        .dropna(subset="user_email")
        .groupBy("user_email")
        .count()
    )
    return user_counts.select(
        "user_email",
        stable_bucket(user_counts.user_email).alias("bucket"),
        user_namespace(user_counts.user_email).alias("namespace"),
        col("count").alias("questions"),
    )
