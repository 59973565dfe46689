from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from passagework.llm import queries
from passagework.llm.mixing import Curriculum, round_robin_schedule
from passagework.sources.tables import from_rows
from tests.llm.support import assert_no_python_udfs
from tests.support import assert_same_rows

DOCS = "doc_id bigint, source string, tokens bigint"
SCHEDULE = "source string, weights array<double>"


def water_filling_targets(sizes, weights, budget, epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if shares[source] > epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
    return targets


def test_sources_follow_their_schedules_in_training_order(spark):
    docs_df = from_rows(
        spark, [(i, "abc"[i % 3], 1 + i % 11) for i in range(3000)], DOCS
    )
    weights = {"a": [4.0, 0.0], "b": [0.0, 0.0, 4.0], "c": [1.0]}
    schedule_df = from_rows(spark, list(weights.items()), SCHEDULE)
    ordered_df = Curriculum(
        docs_df, schedule_df, col("tokens"), max_epochs=2
    ).arranged()
    rows = ordered_df.collect()
    total_tokens = sum(1 + i % 11 for i in range(3000))
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for source, knots in weights.items():
        for progress in (0.25, 0.5, 0.8, 1.0):
            area = (
                np.interp(
                    np.linspace(0, progress, 100_000),
                    np.linspace(0, 1, len(knots)),
                    knots,
                ).mean()
                * progress
            )
            sampled_tokens = sum(
                row.tokens
                for row in rows
                if row.source == source and row.position <= progress
            )
            assert sampled_tokens == pytest.approx(total_tokens * area / 4, abs=6)
    epochs = [row.epoch for row in rows if row.source == "a"]
    assert epochs == sorted(epochs) and epochs[-1] == 1
    assert (
        Curriculum(docs_df.repartition(5), schedule_df, col("tokens"), max_epochs=2)
        .arranged()
        .collect()
        == rows
    )
    assert_no_python_udfs(ordered_df)


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = [
        (1, None, 10),
        (1, None, 10),
        (None, "a", 10**12),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 0),
        (5, "c", 7),
    ]
    df = from_rows(spark, [*docs, (6, "d", 7)], DOCS).withColumns(
        dict.fromkeys(["size", "row", "epoch"], lit("x"))
    )
    schedule = [
        (None, [1.0]),
        ("a", [1.0]),
        ("a", [0.0]),
        ("b", [5.0]),
        ("d", [0.0]),
        ("e", [1.0]),
        ("c", None),
    ]
    mix = Curriculum(
        df, from_rows(spark, schedule, SCHEDULE), col("tokens"), budget=5, max_epochs=2
    )
    targets = [
        (None, 20, 40.0),
        ("a", 10**12, 2e12),
        ("b", 0, 0.0),
        ("c", 7, 0.0),
        ("d", 7, 0.0),
    ]
    assert_same_rows(mix.targets(), targets)
    assert_same_rows(
        mix.arranged().drop("position"),
        [(*doc, "x", "x", epoch) for doc in docs[:3] for epoch in (0, 1)],
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="finite and not negative"):
        Curriculum(
            from_rows(spark, [(1, "a", 1)], DOCS),
            from_rows(spark, [("a", [-1.0])], SCHEDULE),
            col("tokens"),
        )


def test_round_robin_assigns_patterns_in_code_point_order_with_nulls_last(spark):
    df = from_rows(spark, [(None,), ("é",), ("a",), ("Z",), ("a",)], "source string")
    assert_same_rows(
        round_robin_schedule(df, [[3], [1], [2]]),
        [("Z", [3]), ("a", [1]), ("é", [2]), (None, [3])],
    )


def test_empty_table(spark):
    assert (
        queries.standard_mix(from_rows(spark, [], DOCS), col("tokens"))
        .arranged()
        .collect()
        == []
    )


def test_query_meets_water_filling_targets(spark, sample, table):
    docs = {doc["doc_id"]: doc for doc in table("documents")}
    sizes = Counter()
    sampled_tokens = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = water_filling_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    rows = queries.compute_source_mix(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_tokens[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_tokens[source] - target)
            <= max(row.size for row in rows if docs[row.doc_id]["source"] == source) / 2
        )
