import random

import numpy as np
import pytest
from pyspark.sql.functions import col, current_user, desc

from passagework.functions.routing import user_namespace
from passagework.operators.audit import audit, index_source_rules, assert_rows
from passagework.operators.changes import diff_snapshots
from passagework.operators.documents import union_corpora
from passagework.operators.matrix_sums import sum_partition_matrices
from passagework.operators.partitioning import spread
from passagework.operators.ranking import rank_all
from passagework.operators.substrings import find_matching_patterns
from passagework.sources.tables import from_rows
from tests.support import assert_same_rows, get_physical_plan


def test_rank_all_ranks_skewed_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, -1) AS question", "id", "hash(id) % 9 AS score"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = rank_all(df, "question", [desc("score"), "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY question ORDER BY score DESC, id)"
    )
    assert len(ranked_df.inputFiles()) == 8
    assert_same_rows(ranked_df, expected_df.collect())


def test_diff_snapshots_detects_null_position_changes(spark):
    nan = float("nan")
    ddl = "id int, a string, b string, v array<float>, nested array<array<int>>, tags map<string, int>"
    baseline = ("x", None, [nan, None, 0.0], [[1], []], [("k", 1), ("l", None)])
    updates = {
        1: (None, "x", *baseline[2:]),
        2: ("x", "", *baseline[2:]),
        3: (*baseline[:2], [None, nan, 0.0], *baseline[3:]),
        4: (*baseline[:3], [[], [1]], baseline[4]),
        5: (*baseline[:4], [("k", None), ("l", 1)]),
        6: (*baseline[:2], [nan, None, -0.0], baseline[3], baseline[4][::-1]),
    }
    old_df = from_rows(spark, [(key, *baseline) for key in (*updates, 7)], ddl)
    new_df = from_rows(
        spark,
        [(key, *values) for key, values in (updates | {8: baseline}).items()],
        ddl,
    )
    expected = [
        *((key, "update", key == 3) for key in range(1, 6)),
        (7, "delete", None),
        (8, "insert", None),
    ]
    assert_same_rows(diff_snapshots(old_df, new_df, "id", ["v"]), expected)
    with pytest.raises(ValueError, match="different columns"):
        diff_snapshots(old_df, new_df.drop("a"), "id")


def test_strict_audit_reports_failed_rule(spark):
    df = from_rows(
        spark,
        [(1, "a", [1.0]), (2, "b", [1.0, 2.0])],
        "id int, text string, vector array<float>",
    )
    rules = index_source_rules("id", "text", "vector", 1)
    with pytest.raises(ValueError, match=r"vector_dimension \(1 rows, first id 2\)"):
        audit(df, "id", rules, strict=True)
    assert all(
        row.passed
        for row in audit(df.where("id = 1"), "id", rules, strict=True).collect()
    )


def test_assert_rows_fails_job_with_given_message(spark):
    assert assert_rows(spark.range(3), col("id") < 3, "too large").count() == 3
    with pytest.raises(Exception, match="too large"):
        assert_rows(spark.range(4), col("id") < 3, "too large").count()


def test_union_corpora_resolves_by_name_and_requires_same_columns(spark):
    left_df = from_rows(spark, [("a", "b")], "x string, y string")
    right_df = from_rows(spark, [("d", "c")], "y string, x string")
    assert_same_rows(
        union_corpora({"l": left_df, "r": right_df}), [("l", "a", "b"), ("r", "c", "d")]
    )
    with pytest.raises(ValueError, match="same columns"):
        union_corpora({"l": left_df, "r": right_df.drop("y")})


def test_substring_search_matches_brute_force(spark, strategy):
    rng = random.Random(3)
    texts = [None, *("".join(rng.choices("abé ", k=60)) for _ in range(60))]
    patterns = [
        None,
        "",
        *("".join(rng.choices("abé ", k=rng.randint(4, 8))) for _ in range(30)),
    ]
    patterns_df, corpus_df = (
        from_rows(spark, list(enumerate(values)), "id int, text string")
        for values in (patterns, texts)
    )
    matches_df = find_matching_patterns(patterns_df, "id", corpus_df, "id")
    expected = [
        (i,)
        for i, pattern in enumerate(patterns)
        if pattern is not None and any(pattern in text for text in texts[1:])
    ]
    assert 1 < len(expected) < 30
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize("width", [3, 2_500_000])
def test_sums_partition_matrices_with_direct_collect_or_reduce(spark, width):
    def sum_partition(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            2.0 * width
        ).reshape(2, width)

    total = sum_partition_matrices(
        spark.range(100, numPartitions=3), (2, width), sum_partition
    )
    np.testing.assert_array_equal(total.ravel(), 4950 * np.arange(2.0 * width))


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(10**6)))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**13)))


def test_namespace_defaults_to_current_user(spark):
    user, namespace = spark.range(1).select(current_user(), user_namespace()).first()
    assert namespace and user.startswith(namespace)
