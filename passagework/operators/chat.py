"""Build chat requests from tables of conversation turns or curated context.

The model needs each request as a single value, so its parts must be aggregated into one row. They are
deduplicated map-side first to prevent duplicate rows from skewing a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
)

from passagework.functions import prompts
from passagework.functions.calls import message
from passagework.operators.ranking import collect_ordered

_TURNS_PER_TASK = 64


def build_transcripts(turns: DataFrame) -> DataFrame:
    """Return one row per `conv_id` with its ordered `history`, dropping duplicate turns and turns with nulls."""
    valid_turns = turns.select("conv_id", "turn", "role", "text").dropna()
    history = sort_array(collect_set(struct("turn", "role", "text")))
    return valid_turns.groupBy("conv_id").agg(history.alias("history"))


def build_requests_per_turn(turns: DataFrame) -> DataFrame:
    """Build one request per user message: `conv_id`, 0-based `pos`, `turn` and the `messages` up to and including it.

    Output size is quadratic in conversation length, so long conversations are split into ranges of
    turns and repartitioned to expand the ranges in parallel.
    """
    chats = build_transcripts(turns)
    num_turns = size("history")
    short_chats = chats.where(num_turns <= _TURNS_PER_TASK).withColumn("start", lit(0))
    starts = explode(sequence(lit(0), num_turns - 1, lit(_TURNS_PER_TASK)))
    long_chats = (
        chats.where(num_turns > _TURNS_PER_TASK)
        .withColumn("start", starts)
        .repartition("conv_id", "start")
    )

    positions = sequence("start", least(col("start") + _TURNS_PER_TASK, num_turns) - 1)
    current_turn = col("history")[col("pos")]
    return (
        short_chats.unionByName(long_chats)
        .withColumn("pos", explode(positions))
        .where(current_turn.role == "user")
        .select(
            "conv_id",
            "pos",
            current_turn.turn.alias("turn"),
            _first_messages(col("pos") + 1).alias("messages"),
        )
    )


def build_latest_requests(turns: DataFrame) -> DataFrame:
    """Return `conv_id` and the `messages` through the last user message, skipping conversations without one."""
    pos_from_end = array_position(reverse("history.role"), "user")
    messages = _first_messages((size("history") - pos_from_end + 1).cast("int"))
    return (
        build_transcripts(turns)
        .where(pos_from_end > 0)
        .select("conv_id", messages.alias("messages"))
    )


def build_requests_with_context(
    questions: DataFrame, context: DataFrame, system_prompt: str = prompts.CONTEXT_ONLY
) -> DataFrame:
    """Build one request per non-null question: `question_id`, `context_passages` and system and user `messages`.

    `context` contains `question_id, passage_id, content`, with one row per question-passage pair.
    Passages are appended to the question in `passage_id` order.
    """
    passages = collect_ordered(col("content"), "passage_id")
    grouped_context = (
        context.where(col("content").isNotNull())
        .groupBy("question_id")
        .agg(passages.alias("texts"))
    )
    user_prompt = concat_ws("\n\nContext: ", "question", array_join("texts", "\n\n"))
    valid_questions = questions.where(col("question").isNotNull())
    return valid_questions.join(grouped_context, "question_id", "left").select(
        "question_id",
        coalesce(array_size("texts"), lit(0)).alias("context_passages"),
        array(
            message("system", lit(system_prompt)), message("user", user_prompt)
        ).alias("messages"),
    )


def _first_messages(count: Column) -> Column:
    turns = F.slice("history", 1, count)
    return arrays_zip(turns.role.alias("role"), turns.text.alias("content"))
