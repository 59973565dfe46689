from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from passagework.operators.keys import (
    append_with_identity,
    require_primary_key,
    with_stable_id,
)
from passagework.sources import scratch, tables
from passagework.sources.keyed_table import KeyedTable
from passagework.sources.tables import from_rows
from tests.support import assert_same_rows


def test_create_fails_if_table_exists(spark, schema):
    tables.create(spark.range(2), f"{schema}.t")
    with pytest.raises(ValueError, match="already exists"):
        tables.create(spark.range(3), f"{schema}.t")


def test_replace_supports_self_referencing_query(spark, schema):
    table_name = f"spark_catalog.{schema}.t"
    updated_df = tables.create(spark.range(2), table_name).withColumn(
        "twice", col("id") * 2
    )
    assert_same_rows(
        tables.replace(updated_df, table_name, {"note": "it's ${x}\\"}, comment="Raw"),
        [(0, 0), (1, 2)],
    )
    assert spark.catalog.getTable(table_name).description == "Raw"
    assert tables.get_properties(spark, table_name)["note"] == "it's ${x}\\"
    assert [
        table.name
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ] == ["t"]


def test_failed_replace_preserves_existing_rows(spark, schema):
    tables.create(spark.range(2), f"{schema}.t")
    with pytest.raises(Exception, match="on purpose"):
        tables.replace(
            spark.range(9).where(assert_true(col("id") < 5, "on purpose").isNull()),
            f"{schema}.t",
        )
    assert tables.read(spark, f"{schema}.t").count() == 2


def test_replace_interrupted_between_renames_preserves_existing_rows(
    spark, schema, monkeypatch
):
    tables.create(spark.range(2), f"{schema}.t")
    original_rename = tables.rename

    def fail_on_staged_rename(session, old, new):
        if "staged" in old:
            raise InterruptedError
        original_rename(session, old, new)

    monkeypatch.setattr(tables, "rename", fail_on_staged_rename)
    with pytest.raises(InterruptedError):
        tables.replace(spark.range(5), f"{schema}.t")
    assert tables.read(spark, f"{schema}.t").count() == 2


def test_batch_append_is_idempotent(spark, schema):
    for batch_id, row_count in (("a", 2), ("b", 3), ("b", 3)):
        tables.append_batch_idempotent(spark.range(row_count), f"{schema}.t", batch_id)
    assert_same_rows(
        tables.read(spark, f"{schema}.t").groupBy("batch").count(), [("a", 2), ("b", 3)]
    )


def test_using_schema_sets_and_restores_current_schema(spark, schema):
    original_schema = spark.catalog.currentDatabase()
    with tables.using_schema(spark, schema):
        tables.create(spark.range(1), "t")
    assert spark.catalog.currentDatabase() == original_schema
    assert tables.list_tables(spark, schema) == [f"{schema}.t"]


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a valid name"):
        tables.drop(spark, "t; SELECT 1")


def test_temporary_scratch_space_removes_only_its_own_data(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary(spark):
        [file_uri] = scratch.materialize(
            spark.range(1, numPartitions=1), "gone"
        ).inputFiles()
        schema = scratch.create_scratch_schema(spark)
    assert file_uri.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")
    assert not Path(
        file_uri.removeprefix("file://")
    ).exists() and not spark.catalog.databaseExists(schema)
    assert retained_df.count() == 3


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    conf = {"spark.sql.warehouse.dir": "hdfs:/warehouse/"}
    spark_stub = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    assert scratch.get_scratch_root(spark_stub) == "hdfs:/warehouse/passagework-scratch"


@pytest.mark.parametrize("max_key_bytes", [0, 1 << 30])
def test_keyed_table_keeps_latest_rows_per_key(spark, schema, max_key_bytes):
    def make_df(*rows):
        return from_rows(
            spark, rows, "key int, version int, value string, _deleted boolean"
        )

    table = KeyedTable(
        spark, f"{schema}.t", "key", "version", max_key_bytes=max_key_bytes
    )
    table.create(
        make_df(
            (1, None, "a", False),
            (1, None, "b", False),
            (2, 1, "c", False),
            (3, 1, "d", False),
        ),
        {"p": "q"},
    )
    table.merge(make_df((1, 5, "e", False), (2, 5, None, True)))
    late_df = make_df(
        (1, 4, "stale", False),
        (2, 4, "revived", False),
        (4, 1, "f", False),
        (4, 1, "g", False),
    )
    for _ in range(2):
        table.merge(table.without_stale(late_df))
    assert_same_rows(table.read(), [(1, 5, "e"), (3, 1, "d"), (4, 1, "f"), (4, 1, "g")])
    assert tables.exists(spark, f"{schema}.t__changes") == bool(max_key_bytes)
    assert tables.get_properties(spark, table.name)["p"] == "q"


def test_stable_ids_are_deterministic_and_unique_despite_hash_collisions(spark):
    def colliding_hash(*columns):
        return xxhash64(*columns) % 2000

    source_df = spark.range(200).toDF("n")
    assert source_df.select(colliding_hash("n")).distinct().count() < 200
    ids, shuffled_ids = (
        dict(with_stable_id(df, ["n"], "id", colliding_hash).collect())
        for df in (source_df, source_df.repartition(7))
    )
    assert ids == shuffled_ids and len(set(ids.values())) == 200


def test_stable_ids_require_distinct_rows(spark):
    with pytest.raises(ValueError, match="tell all rows apart"):
        with_stable_id(spark.range(2).select(lit(1).alias("n")), ["n"], "id")


def test_identity_preserves_explicit_ids_and_stays_unique_across_appends(spark, schema):
    table_name = f"{schema}.t"
    append_with_identity(
        from_rows(
            spark, [(7, "a", 1), (None, "b", 1)], "id bigint, name string, n int"
        ),
        table_name,
    )
    append_with_identity(
        from_rows(spark, [(2, "c"), (2, "d")], "n int, name string"), table_name
    )
    ids = {
        row.name: row.id
        for row in append_with_identity(
            from_rows(spark, [("e", 3)], "name string, n int"), table_name
        ).collect()
    }
    assert 7 == ids["a"] < ids["b"] < ids["c"] < ids["d"] < ids["e"]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_require_primary_key_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(ValueError, match="no primary key"):
        require_primary_key(from_rows(spark, [(key,) for key in keys], "id int"), "id")
