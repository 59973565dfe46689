"""Create, replace, append to and drop Parquet tables in the session catalog.

Each table supports one writer at a time and persists across sessions only with a persistent catalog.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagework.functions.sql_text import sql_literal, quote_identifier, sql_properties


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist."""
    location_clause = f" LOCATION {sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}{location_clause}"
    )


@contextmanager
def using_schema(spark: SparkSession, schema: str) -> Iterator[None]:
    """Create a schema if needed and make it the current schema within a `with` block."""
    create_schema(spark, schema)
    previous_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_schema)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Convert a few in-memory rows, such as ad-hoc questions, to a DataFrame whose size is known to the planner."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists, restoring its backup if `replace` was interrupted between renames."""
    if spark.catalog.tableExists(quote_identifier(table)):
        return True
    if spark.catalog.tableExists(quote_identifier(_backup_table_name(table))):
        rename(spark, _backup_table_name(table), table)
        return True
    return False


def read(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from other sessions are visible."""
    if exists(spark, table):
        spark.catalog.refreshTable(quote_identifier(table))
    return spark.table(quote_identifier(table))


def create(
    rows: DataFrame, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a new table, failing if it already exists."""
    if exists(rows.sparkSession, table):
        raise ValueError(f"Table {table} already exists")
    return replace(rows, table, properties)


def replace(
    rows: DataFrame,
    table: str,
    properties: Mapping[str, str] | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Create or replace a table and return its contents.

    The rows are fully written to a staging table, which is then swapped in. As a result, `rows` may
    be derived from the target table itself, with any schema, and an interruption never loses data.
    """
    spark = rows.sparkSession
    staging_table = f"{table}__staged_{uuid.uuid4().hex[:8]}"
    writer = rows.writeTo(quote_identifier(staging_table)).using("parquet")
    for name, value in (properties or {}).items():
        writer = writer.tableProperty(name, value)
    writer.create()
    if comment:
        set_properties(spark, staging_table, {"comment": comment})

    if target_exists := exists(spark, table):
        _drop_table_if_exists(spark, _backup_table_name(table))
        rename(spark, table, _backup_table_name(table))
    rename(spark, staging_table, table)
    if target_exists:
        _drop_table_if_exists(spark, _backup_table_name(table))
    return spark.table(quote_identifier(table))


def append(rows: DataFrame, table: str) -> DataFrame:
    """Append by column name, creating the table if needed, and return the full table."""
    spark = rows.sparkSession
    if not exists(spark, table):
        return replace(rows, table)
    rows.write.format("parquet").mode("append").saveAsTable(quote_identifier(table))
    return spark.table(quote_identifier(table))


def append_batch_idempotent(rows: DataFrame, table: str, batch: str) -> None:
    """Overwrite the partition `batch` with `rows`, so that replaying a batch creates no duplicates."""
    create_batch_table(rows.sparkSession, table, rows.schema)
    target = f"{quote_identifier(table)} PARTITION (batch = {sql_literal(batch)})"
    rows.sparkSession.sql(
        f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def create_batch_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty table for `append_batch_idempotent` if it does not exist."""
    if not exists(spark, table):
        columns_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {quote_identifier(table)} ({columns_ddl}) USING parquet PARTITIONED BY (batch STRING)"
        )


def drop(spark: SparkSession, table: str) -> None:
    """Drop a table and its backup if they exist."""
    _drop_table_if_exists(spark, _backup_table_name(table))
    _drop_table_if_exists(spark, table)


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """List the qualified names of a schema's tables, excluding internal tables (names containing `__`)."""
    table_rows = spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}").collect()
    return sorted(
        f"{schema}.{t.tableName}"
        for t in table_rows
        if not t.isTemporary and "__" not in t.tableName
    )


def get_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(table)}").collect())


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Add or update table properties."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} SET TBLPROPERTIES {sql_properties(properties)}"
    )


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table. The new name must not already be in use."""
    # Tables are renamed within their catalog, and the new name must omit the catalog prefix.
    target = ".".join(new.split(".")[-2:])
    spark.sql(
        f"ALTER TABLE {quote_identifier(old)} RENAME TO {quote_identifier(target)}"
    )


def _backup_table_name(table: str) -> str:
    return f"{table}__previous"


def _drop_table_if_exists(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(quote_identifier(table)):
        spark.sql(f"DROP TABLE {quote_identifier(table)}")
