import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from passagework.llm import queries
from passagework.llm.line_runs import LineIndex, drop_repeated_lines
from passagework.sources import tables
from tests.llm.support import assert_agrees_with_sql, assert_no_python_udfs
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force(docs, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 4])
def test_handles_edge_cases_and_column_name_conflicts(spark, batches):
    rng = random.Random(0)
    lines = [
        "Menu",
        " menu\r",
        "\vMENU\f",
        "\xa0menu",
        "",
        " ",
        "École A",
        "École a",
        "école a",
        *map(str, range(60)),
    ]
    docs = [(doc_id, "\n".join(rng.choices(lines, k=4))) for doc_id in range(40)]
    docs += [
        (50, None),
        (51, ""),
        (None, "menu\nnull"),
        (None, "null"),
        (52, "null"),
        (53, "É\nÉ\nÉ"),
        (54, "é\nÉ"),
    ]
    docs += [(55, "twin")] * 3 + [
        (55, "twin\nmenu"),
        (56, "\n".join(f"menu\nline {i}" for i in range(20_000))),
    ]
    conflicting_columns = {
        name: lit(None).cast("int")
        for name in ("n_lines", "row", "document", "positions", "lines")
    }
    deduplicated_df = drop_repeated_lines(
        tables.from_rows(spark, docs, DOCS_SCHEMA).withColumns(conflicting_columns),
        3,
        batches=batches,
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *conflicting_columns,
        "n_dropped",
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force(docs, 3),
    )
    assert_no_python_udfs(deduplicated_df)


def test_runs_are_sorted_compacted_and_skip_known_duplicates(spark, schema):
    def make_batch(batch_id):
        return tables.from_rows(
            spark,
            [(batch_id, f"everywhere\nonly {batch_id}\npair {batch_id // 2}")],
            DOCS_SCHEMA,
        )

    index = LineIndex(spark, schema, min_documents=2, fanout=2, buckets=2)
    for batch_id in (0, 1, 2, 2, 3, 4):
        index.add(make_batch(batch_id), batch_id)
    compacted_run, latest_run = index.runs()
    assert (compacted_run[:3], latest_run[:3]) == ((0, 3, 2), (4, 4, 0))
    assert tables.list_tables(spark, schema) == [compacted_run.table, latest_run.table]
    assert spark.table(latest_run.table).count() == 2
    for file in spark.table(compacted_run.table).inputFiles():
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(hashes)

    reopened_index = LineIndex(spark, schema, min_documents=2, fanout=2, buckets=2)
    reopened_index.add(make_batch(5), 5)
    assert [run[:3] for run in reopened_index.runs()] == [(0, 3, 2), (4, 5, 1)]
    assert reopened_index.strip(make_batch(4)).first().text == "only 4"


def test_streaming_dedup_keeps_each_line_in_its_first_batch(spark, schema):
    index = LineIndex(spark, schema, min_documents=1, buckets=2)
    deduplicated_dfs = []
    for batch_id, text in enumerate(["a\nb", "B\nc"]):
        batch_df = tables.from_rows(spark, [(batch_id, text)], DOCS_SCHEMA)
        deduplicated_dfs.append(index.strip(batch_df))
        index.add(batch_df, batch_id)
    assert [df.first().text for df in deduplicated_dfs] == ["a\nb", "c"]


def test_empty_table(spark):
    assert (
        drop_repeated_lines(
            tables.from_rows(spark, [], DOCS_SCHEMA), batches=1
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    assert_agrees_with_sql(spark, queries.repeated_lines, sample.folder)
