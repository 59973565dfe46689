"""Convert reply trees into training conversations using only native Spark expressions.

Messages are rows of `(conv_id, message_id, parent_id, role, text, score)`; other columns are ignored.
Each root-to-leaf path is a branch. Ancestors are resolved by pointer jumping, where each self-join doubles
the distance covered, so a thread of n messages takes log n rounds and no row ever holds a partial path.
Branches are selected using only ids and scores; message text is read only for formatting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    length,
    lit,
    nanvl,
    nullif,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from passagework.llm.chat_template import CLOSE, escape_text, header
from passagework.llm.columns import text_or_empty
from passagework.operators.partitioning import materialize_compactly
from passagework.operators.ranking import top_k
from passagework.sources.scratch import materialize

_BRANCH_COLUMNS = ("rank", "leaf_id", "score", "n_turns")


def as_thread(turns: DataFrame) -> DataFrame:
    """Convert `(conv_id, turn, role, text)` rows into messages, each replying to the previous one.

    Every row becomes a message. Null turns sort last, and ties are broken by role and text.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.withColumn("message_id", row_number().over(turn_window))
    parent_id = nullif(col("message_id") - 1, lit(0)).alias("parent_id")
    return numbered.select(
        "conv_id", "message_id", parent_id, "role", "text", lit(0.0).alias("score")
    )


def format_branches(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Select the top `branches` branches of each conversation and format each as a single text.

    Returns `(conv_id, rank, leaf_id, score, n_turns, formatted, loss_mask)`. Branches are ranked by mean
    message score; ties go to the longer branch, then to the smaller leaf id. The loss mask lists the
    zero-based spans of `trained_roles` texts in `formatted`, in both code points and UTF-8 bytes.

    A null role or text defaults to empty, and a null or NaN score to 0. Null conversation ids form one
    conversation. A message whose parent is null or missing is a root. Rows are deduplicated by message id,
    keeping the highest score. Messages in a cycle and their descendants are excluded. `messages` is read
    twice, so it must be deterministic.
    """
    messages = _normalize_messages(messages)
    nodes = _distinct_nodes(messages)
    ancestor_tables, rooted_nodes = _build_ancestor_tables(nodes)
    leaves = rooted_nodes.join(
        nodes.select(col("parent").alias("node")).distinct(), "node", "left_anti"
    ).select(
        col("node.conv_id"),
        "node",
        (col("total") / col("n_turns")).alias("score"),
        "n_turns",
    )
    top_leaves = top_k(
        leaves, ["conv_id"], [desc("score"), desc("n_turns"), "node"], branches
    )
    paths = materialize(
        _expand_branch_paths(
            materialize_compactly(top_leaves, "branches"), ancestor_tables
        ),
        "paths",
    )
    return _format_turns(_with_texts(paths, messages), trained_roles)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Return `(conv_id, id, parent_id, role, text, score)` with a common id type and defaults for missing values."""
    id_type = messages.select(coalesce("message_id", "parent_id")).schema[0].dataType
    return messages.select(
        "conv_id",
        col("message_id").cast(id_type).alias("id"),
        col("parent_id").cast(id_type).alias("parent_id"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
    )


def _deduplicate_message_agg(*columns: str) -> Column:
    """Build an aggregate that selects the `score`, `parent_id` and `columns` of a message's highest-scoring row."""
    row = struct((-col("score")).alias("cost"), "score", "parent_id", *columns)
    return F.min(when(col("score").isNotNull(), row)).alias("best")


def _distinct_nodes(messages: DataFrame) -> DataFrame:
    """Return deduplicated `(node, parent, score)` rows, where a node is a `(conv_id, id)` composite key."""
    parent_id = col("best.parent_id")
    nodes = (
        messages.groupBy("conv_id", "id")
        .agg(_deduplicate_message_agg())
        .select(
            struct("conv_id", "id").alias("node"),
            when(parent_id.isNotNull(), struct("conv_id", parent_id.alias("id"))).alias(
                "parent"
            ),
            "best.score",
        )
    )
    return materialize(nodes, "nodes")


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build tables mapping each node to its ancestor (`above`) at distance 1, 2, 4, and so on.

    Also returns the nodes that reach a root, with the `total` score and `n_turns` of that path.
    """
    state = nodes.selectExpr(
        "node", "parent AS above", "score AS total", "1L AS n_turns"
    )
    ancestor_tables, previous_count = [], None
    # In a forest, at least one node reaches its root per round. If none does, the rest are in or below cycles.
    while (
        pending_count := (pending := state.where(col("above").isNotNull())).count()
    ) not in (0, previous_count):
        ancestor_tables.append(pending.select("node", "above"))
        ancestors = state.toDF("above", "next", "more_total", "more_turns")
        updated = pending.join(ancestors, "above", "left").selectExpr(
            "node",
            "next AS above",
            "total + coalesce(more_total, 0) AS total",
            "n_turns + coalesce(more_turns, 0) AS n_turns",
        )
        state = materialize_compactly(
            state.where(col("above").isNull()).unionByName(updated), "ancestors"
        )
        previous_count = pending_count
    return ancestor_tables, state.where(col("above").isNull())


def _expand_branch_paths(
    leaves: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each branch into one row per message `(conv_id, id)`, with its `height` above the leaf.

    Each join doubles the number of resolved messages, up to the branch length.
    """
    paths = leaves.withColumn("leaf_id", col("node.id")).selectExpr(
        *_BRANCH_COLUMNS, "node", "0L AS height"
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        current = struct("node", "height")
        ancestor = struct(
            col("above").alias("node"), (col("height") + 2**level).alias("height")
        )
        paths = paths.join(ancestor_table, "node", "left").select(
            *_BRANCH_COLUMNS, inline(array(current, ancestor))
        )
        paths = paths.where(col("height") < col("n_turns"))
    return paths.select("node.*", *_BRANCH_COLUMNS, "height")


def _with_texts(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the message's `role` and `text` to each path step.

    Unlike a join, a union followed by a group-by preserves a partitioning shared by both sides, so messages already
    partitioned by conversation, as from `as_thread`, are not shuffled again. Other inputs are partitioned by message,
    which distributes a large tree across all tasks. A message has at most one step per selected branch.
    """
    steps = paths.select(
        "conv_id", "id", struct(*_BRANCH_COLUMNS, "height").alias("step")
    ).repartition("conv_id")
    grouped = messages.unionByName(steps, allowMissingColumns=True).groupBy(
        "conv_id", "id"
    )
    message_steps = grouped.agg(
        _deduplicate_message_agg("role", "text"), collect_list("step").alias("steps")
    )
    return message_steps.select("conv_id", "best.role", "best.text", inline("steps"))


def _format_turns(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    """Concatenate the turns of each branch into one text and compute the loss mask spans for `trained_roles`."""
    turns = turns.select(
        "conv_id",
        *_BRANCH_COLUMNS,
        (-col("height")).alias("place"),
        col("role").isin(*trained_roles).alias("trained"),
        header(col("role")).alias("head"),
        escape_text(col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "rank")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        end = F.sum(length_fn("head") + length_fn("body") + len(CLOSE)).over(
            cumulative_window
        ) - len(CLOSE)
        span_fields += [
            (end - length_fn("body")).cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    formatted_turn = struct("place", concat("head", "body", lit(CLOSE)).alias("text"))
    turns = turns.withColumns(
        {"written": formatted_turn, "span": when(col("trained"), struct(*span_fields))}
    )
    return turns.groupBy("conv_id", *_BRANCH_COLUMNS).agg(
        array_join(sort_array(collect_list("written"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )
