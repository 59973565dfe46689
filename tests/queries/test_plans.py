"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from passagework.queries.catalog import all_queries
from tests.support import get_physical_plan

QUERIES = all_queries()


def get_query_plan(spark, sample, name):
    return get_physical_plan(QUERIES[name](spark, sample.folder))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that queries are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "document_full_text",
        "clean_text",
        "table_changes",
        "rerank_bm25",
        "parse_annotations",
        "chat_history",
    ],
)
def test_native_queries_use_no_python_udfs(spark, sample, name):
    assert not re.search("Python|Arrow", get_query_plan(spark, sample, name))


@pytest.mark.parametrize(
    "name",
    ["chunk_recursive", "ai_classify", "ai_extract", "review_summary", "chat_complete"],
)
def test_python_queries_use_single_arrow_udf(spark, sample, name):
    plan = get_query_plan(spark, sample, name)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "pythonUDF1" not in plan
        and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize(
    "name", ["latest_record", "search_scoped", "rerank_passages", "rerank_bm25"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample, without_broadcasts, name
):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(spark, sample, name),
    )


def test_search_uses_predicate_pushdown_and_column_pruning(spark, sample):
    scans = re.findall("FileScan.*", get_query_plan(spark, sample, "search_filtered"))
    assert scans and all(
        "Not(EqualTo(dept,shared-services))" in scan and "content" not in scan
        for scan in scans
    )


def test_search_joins_hit_texts_without_shuffling_passages(
    spark, sample, without_broadcasts
):
    plan = get_query_plan(spark, sample, "search_by_vector")
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
