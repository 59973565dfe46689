"""Derive, generate and validate primary keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    try_add,
    when,
    xxhash64,
)

from passagework.sources import tables
from passagework.sources.scratch import materialize

_MAX_REHASHES = 8


def require_primary_key(df: DataFrame, key_col: str) -> None:
    """Raise `ValueError` if `key_col` contains nulls or duplicates."""
    invalid_keys_df = (
        df.groupBy(key_col).count().where(col(key_col).isNull() | (col("count") > 1))
    )
    if violations := invalid_keys_df.take(1):
        value, count = violations[0]
        raise ValueError(
            f"{key_col} is no primary key: {count} row(s) have the value {value!r}"
        )


def with_stable_id(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    hash_fn: Callable[..., Column] = xxhash64,
) -> DataFrame:
    """Add a unique 64-bit surrogate key by hashing the natural key columns.

    IDs are stable when the table is reordered, repartitioned or appended to, so an index sync detects
    only real changes. At 10^11 rows, a few hundred hash collisions are expected. The uniqueness check
    detects them, and only the colliding rows are rehashed with a salt.
    """
    keyed_df = df.withColumn(id_col, hash_fn(*key_cols))
    for salt in range(1, _MAX_REHASHES + 1):
        collisions_df = materialize(
            keyed_df.groupBy(id_col)
            .agg(F.count("*").alias("_holders"))
            .where("_holders > 1"),
            "ids",
        )
        if collisions_df.isEmpty():
            return keyed_df
        rehashed_id = when(
            col("_holders") > 1, hash_fn(lit(salt), *key_cols)
        ).otherwise(col(id_col))
        keyed_df = (
            keyed_df.join(collisions_df, id_col, "left")
            .withColumn(id_col, rehashed_id)
            .select(*keyed_df.columns)
        )
    raise ValueError(f"The columns {list(key_cols)} do not tell all rows apart")


def add_stable_id(
    spark: SparkSession, table: str, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Overwrite a stored table, adding an ID column computed by `with_stable_id`."""
    return tables.replace(
        with_stable_id(tables.read(spark, table), key_cols, id_col), table
    )


def append_with_identity(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """Append rows by column name, generating `id_col` where it is missing, and return the table.

    Supplied IDs are preserved. Generated IDs are greater than every stored or supplied ID. Each task
    assigns IDs from its own range, so they have gaps but require no shuffle.
    """
    spark = df.sparkSession
    id_sources = [tables.read(spark, table)] if tables.exists(spark, table) else []
    supplied_id = lit(None)
    if id_col in df.columns:
        id_sources.append(df)
        supplied_id = col(id_col)
    max_id = max(
        [0, *(source_df.agg(F.max(id_col)).first()[0] or 0 for source_df in id_sources)]
    )
    generated_id = try_add(
        lit(max_id).cast("bigint"), monotonically_increasing_id() + 1
    )
    overflow_error = raise_error(f"Table {table} has run out of 64-bit ids")
    other_cols = [name for name in df.columns if name != id_col]
    return tables.append(
        df.select(
            coalesce(supplied_id, generated_id, overflow_error).alias(id_col),
            *other_cols,
        ),
        table,
    )
