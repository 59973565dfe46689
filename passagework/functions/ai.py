"""Model functions for DataFrames and SQL.

Each function builds a prompt in the JVM, calls the model once and parses the reply to a typed value in the JVM.
Null text returns null without calling the model. `register` exposes the functions in SQL under the same names.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, regexp_extract, to_json

from passagework.functions import prompts, replies
from passagework.functions.calls import reply_udf
from passagework.functions.embeddings import similarity_udf
from passagework.functions.sql_text import define_function, sql_literal
from passagework.models.base import ChatModel, Embedder

SENTIMENTS = ("positive", "negative", "neutral")
_JSON_OBJECT_START_PATTERN = r"(?s)\{.*"
_ENTITIES_SCHEMA = "MAP<STRING, STRING>"


def ai_query(
    prompt: Column,
    model: ChatModel,
    endpoint: Column | str | None = None,
    *,
    temperature: float | None = None,
    max_tokens: int | None = None,
) -> Column:
    """Send a prompt to an endpoint and return the reply. The job fails if retries are exhausted."""
    return reply_udf(model, temperature, max_tokens)(
        prompt, lit(endpoint).cast("string")
    )


def ai_query_typed(
    df: DataFrame, output_col: str, prompt: Column, model: ChatModel, dtype: str
) -> DataFrame:
    """Add `output_col` with the reply parsed as `dtype`, or null if parsing fails."""
    return df.withColumn(output_col, ai_query(prompt, model)).withColumn(
        output_col, replies.as_type(output_col, dtype)
    )


def ai_gen(prompt: Column, model: ChatModel) -> Column:
    """Generate text using the model's default endpoint."""
    return ai_query(prompt, model)


def ai_fix_grammar(text: Column, model: ChatModel) -> Column:
    """Correct the grammar of the text."""
    return ai_gen(prompts.FIX_GRAMMAR.fill(text=text), model)


def ai_translate(text: Column, language: Column | str, model: ChatModel) -> Column:
    """Translate the text into `language`, given as a language code."""
    return ai_gen(prompts.TRANSLATE.fill(text=text, language=lit(language)), model)


def ai_summarize(text: Column, max_words: Column | int, model: ChatModel) -> Column:
    """Summarize the text in at most `max_words` words."""
    return ai_gen(prompts.SUMMARIZE.fill(text=text, max_words=lit(max_words)), model)


def ai_classify(
    text: Column, labels: Column | Sequence[str], model: ChatModel
) -> Column:
    """Classify the text as one of `labels`, returning null for any other reply."""
    labels = _to_array_column(labels)
    return replies.as_label(
        ai_gen(prompts.CLASSIFY.fill(text=text, labels=to_json(labels)), model), labels
    )


def ai_analyze_sentiment(text: Column, model: ChatModel) -> Column:
    """Classify sentiment as `positive`, `negative` or `neutral`, returning null for any other reply."""
    return replies.as_label(
        ai_gen(prompts.SENTIMENT.fill(text=text), model), _to_array_column(SENTIMENTS)
    )


def ai_extract(
    text: Column, entity_types: Column | Sequence[str], model: ChatModel
) -> Column:
    """Return a map from each entity type to its first occurrence in the text."""
    reply = ai_gen(
        prompts.EXTRACT.fill(text=text, kinds=to_json(_to_array_column(entity_types))),
        model,
    )
    return from_json(
        regexp_extract(reply, _JSON_OBJECT_START_PATTERN, 0), _ENTITIES_SCHEMA
    )


def ai_mask(
    text: Column, entity_types: Column | Sequence[str], model: ChatModel
) -> Column:
    """Replace every entity of the given types with `[MASKED]`."""
    return ai_gen(
        prompts.MASK.fill(text=text, kinds=to_json(_to_array_column(entity_types))),
        model,
    )


def ai_predicate(text: Column, question: Column | str, model: ChatModel) -> Column:
    """Answer a yes/no question about the text as a boolean, or null if the reply is neither."""
    return replies.as_boolean(
        ai_gen(prompts.PREDICATE.fill(text=text, question=lit(question)), model)
    )


def ai_similarity(left: Column, right: Column, embedder: Embedder) -> Column:
    """Compute the cosine similarity between the embeddings of two texts."""
    return similarity_udf(embedder)(left, right)


def _to_array_column(values: Column | Sequence[str]) -> Column:
    return (
        values
        if isinstance(values, Column)
        else lit(list(values)).cast("array<string>")
    )


def _ask_model_sql(template: prompts.PromptTemplate, **expressions: str) -> str:
    return f"ask_model({template.sql(**expressions)})"


# Function name -> (parameters, return type, body).
_SQL_FUNCTIONS = {
    "ai_query": (
        "endpoint STRING, prompt STRING",
        "STRING",
        "call_model(prompt, endpoint)",
    ),
    "ai_gen": ("prompt STRING", "STRING", "ask_model(prompt)"),
    "ai_fix_grammar": ("text STRING", "STRING", _ask_model_sql(prompts.FIX_GRAMMAR)),
    "ai_translate": (
        "text STRING, language STRING",
        "STRING",
        _ask_model_sql(prompts.TRANSLATE),
    ),
    "ai_summarize": (
        "text STRING, max_words INT DEFAULT 50",
        "STRING",
        _ask_model_sql(prompts.SUMMARIZE),
    ),
    "ai_classify": (
        "text STRING, labels ARRAY<STRING>",
        "STRING",
        replies.label_sql(
            _ask_model_sql(prompts.CLASSIFY, labels="to_json(labels)"), "labels"
        ),
    ),
    "ai_analyze_sentiment": (
        "text STRING",
        "STRING",
        replies.label_sql(
            _ask_model_sql(prompts.SENTIMENT),
            f"array({', '.join(map(sql_literal, SENTIMENTS))})",
        ),
    ),
    "ai_extract": (
        "text STRING, kinds ARRAY<STRING>",
        _ENTITIES_SCHEMA,
        f"from_json(regexp_extract({_ask_model_sql(prompts.EXTRACT, kinds='to_json(kinds)')}, "
        f"{sql_literal(_JSON_OBJECT_START_PATTERN)}, 0), '{_ENTITIES_SCHEMA}')",
    ),
    "ai_mask": (
        "text STRING, kinds ARRAY<STRING>",
        "STRING",
        _ask_model_sql(prompts.MASK, kinds="to_json(kinds)"),
    ),
    "ai_predicate": (
        "text STRING, question STRING",
        "BOOLEAN",
        replies.boolean_sql(_ask_model_sql(prompts.PREDICATE)),
    ),
}


def register(
    spark: SparkSession,
    model: ChatModel,
    endpoint: str | None = None,
    only: Iterable[str] | None = None,
) -> None:
    """Register session-scoped SQL functions backed by `model`, optionally limited to those in `only`.

    `ask_model(prompt)` is always registered. It pins the endpoint (the model's default unless specified),
    both for direct use by analysts and for every other function except `ai_query(endpoint, prompt)`.
    """
    spark.udf.register("call_model", reply_udf(model))
    endpoint_sql = sql_literal(endpoint or model.default_endpoint)
    define_function(
        spark,
        "ask_model(prompt STRING)",
        "STRING",
        f"call_model(prompt, {endpoint_sql})",
    )
    for name in _SQL_FUNCTIONS if only is None else only:
        parameters, return_type, body = _SQL_FUNCTIONS[name]
        define_function(spark, f"{name}({parameters})", return_type, body)


def register_similarity(spark: SparkSession, embedder: Embedder) -> None:
    """Register the session-scoped SQL function `ai_similarity(left, right)`, backed by `embedder`."""
    spark.udf.register("ai_similarity", similarity_udf(embedder))
