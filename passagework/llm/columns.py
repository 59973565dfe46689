"""Helpers for passing input columns through an operator without colliding with its internal column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

# Whitespace that separates words and pads lines: space, plus tab through carriage return.
ASCII_SPACE = " \t\n\v\f\r"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def packed(df: DataFrame) -> Column:
    """Pack all columns of `df` into a single struct named `row`."""
    return struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Unpack the `row` struct and add `new_columns`, replacing same-named columns in place (case-insensitive)."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in new_columns.items()}
    )
    return df.select(*columns.values())
