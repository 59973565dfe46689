import random
import re
from statistics import mean

from pyspark.sql.functions import col, lit

from passagework.llm.chat_template import extract_masked_texts, parse_turns
from passagework.llm.reply_trees import as_thread, format_branches
from passagework.sources.tables import from_rows
from tests.llm.support import assert_no_python_udfs
from tests.support import assert_same_rows

# All conversations in this module are synthetic.
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chats(chats_df):
    masked = extract_masked_texts(col("formatted").cast("binary"), col("loss_mask"))
    return chats_df.withColumns(
        {"turns": parse_turns(col("formatted")), "masked": masked}
    )


def test_top_branches_of_random_trees_match_brute_force(spark):
    rng, messages, expected = random.Random(0), [], []
    for conv_id in range(12):
        paths = {}
        for id_ in range(rng.randint(1, 40)):
            parent_id = rng.randrange(max(0, id_ - 3), id_) if id_ else None
            message = (
                conv_id,
                id_,
                parent_id,
                rng.choice(["user", "assistant"]),
                f"m{id_}",
                float(rng.randint(0, 2)),
            )
            paths[id_] = [*paths.get(parent_id, []), message]
            messages.append(message)
        leaves = paths.keys() - {path[-1][2] for path in paths.values()}
        ranked = sorted(
            (-mean(message[5] for message in paths[leaf]), -len(paths[leaf]), leaf)
            for leaf in leaves
        )
        for rank, (neg_score, neg_length, leaf) in enumerate(ranked[:3], 1):
            expected.append(
                (
                    conv_id,
                    rank,
                    leaf,
                    -neg_score,
                    -neg_length,
                    [message[3:5] for message in paths[leaf]],
                )
            )
    chats_df = format_branches(from_rows(spark, messages, MESSAGES_SCHEMA), branches=3)
    assert_same_rows(
        parse_formatted_chats(chats_df).drop("formatted", "loss_mask", "masked"),
        expected,
    )
    assert_no_python_udfs(chats_df)


def test_text_containing_template_markup_round_trips(spark):
    rng = random.Random(1)
    parts = [
        "<turn>",
        "</turn>",
        "\n",
        "&",
        "lt;",
        "amp;",
        "#10;",
        "<",
        "turn>",
        "\\",
        "é🙂",
        "assistant",
        "$1",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(1200)]
    turns = [
        (i // 4, i % 4, fuzz_texts[-i] if i % 2 else "assistant", text)
        for i, text in enumerate(fuzz_texts)
    ]
    for chat in parse_formatted_chats(
        format_branches(as_thread(from_rows(spark, turns, TURNS_SCHEMA)))
    ).collect():
        expected_turns = [turn[2:] for turn in turns[4 * chat.conv_id :][:4]]
        assert chat.turns == expected_turns
        assert chat.masked == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert chat.formatted.count("<turn>") == chat.formatted.count("</turn>") == 4
        for start, length, byte_start, byte_length in chat.loss_mask:
            assert (
                chat.formatted[start:][:length].encode()
                == chat.formatted.encode()[byte_start:][:byte_length]
            )


def test_malformed_trees_and_column_name_collisions(spark):
    messages = [
        (None, 1, None, None, None, None),
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 2, 1, "assistant", "worse twin", 1.0),
        (1, 2, 1, "assistant", "x" * 500_000, 4.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below it", 1.0),
        (3, 1, 1, "user", "own parent", 1.0),
        (3, None, None, "user", "no id", 1.0),
    ]
    df = from_rows(spark, messages, MESSAGES_SCHEMA).withColumns(
        dict.fromkeys(["node", "rank", "formatted"], lit(0))
    )
    expected = [
        (None, 0.0, "<turn>\n</turn>\n"),
        (
            1,
            2.0,
            f"<turn>user\norphan</turn>\n<turn>assistant\n{'x' * 500_000}</turn>\n",
        ),
        (3, 1.0, "<turn>user\nno id</turn>\n"),
    ]
    assert_same_rows(
        format_branches(df, branches=5).select("conv_id", "score", "formatted"),
        expected,
    )


def test_thread_keeps_duplicate_and_null_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, 5, "user", None),
        (1, -1, None, "a"),
    ]
    chat = parse_formatted_chats(
        format_branches(as_thread(from_rows(spark, turns, TURNS_SCHEMA)))
    ).first()
    assert chat.turns == [
        ("", "a"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat.loss_mask == []


def shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_thread_formatting_shuffles_texts_once(spark):
    turns_df = from_rows(
        spark, [(i % 5, i, "user", "hello") for i in range(10)], TURNS_SCHEMA
    )
    # One shuffle for the texts, and one for the paths.
    assert shuffle_keys(format_branches(as_thread(turns_df))) == [
        ["conv_id"],
        ["conv_id"],
    ]


def test_wide_tree_texts_are_partitioned_by_message(spark):
    messages = [(1, i, 0 if i else None, "user", f"m{i}", float(i)) for i in range(500)]
    chats_df = format_branches(from_rows(spark, messages, MESSAGES_SCHEMA))
    assert ["conv_id", "id"] in shuffle_keys(chats_df)
    assert parse_formatted_chats(chats_df).first().turns == [
        ("user", "m0"),
        ("user", "m499"),
    ]


def test_empty_table(spark):
    assert (
        format_branches(as_thread(from_rows(spark, [], TURNS_SCHEMA))).collect() == []
    )
