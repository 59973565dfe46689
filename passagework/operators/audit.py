"""Data quality checks that chunk and embedding tables must pass before indexing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from passagework.functions import vectors
from passagework.functions.text import is_blank
from passagework.models.base import TokenCounter
from passagework.models.lexical import WordCounter


def index_source_rules(
    key_col: str, text_col: str, vector_col: str, dimension: int
) -> dict[str, Column]:
    """Return the validation rules for an index's source table, mapping rule name to violation condition."""
    return {
        "key_present": col(key_col).isNull(),
        "text_present": is_blank(col(text_col)),
        "vector_present": col(vector_col).isNull(),
        "vector_dimension": array_size(vector_col) != dimension,
        "vector_finite": ~vectors.is_finite(col(vector_col)),
    }


def audit(
    df: DataFrame, key_col: str, rules: Mapping[str, Column], strict: bool = False
) -> DataFrame:
    """Evaluate all rules in a single pass and return `rule, checked, violations, first_id, passed`.

    If `strict` is set and any rules fail, raise a `ValueError` that lists them.
    """
    rule_aggs = [
        struct(
            lit(name).alias("rule"),
            count("*").alias("checked"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col(key_col))).alias("first_id"),
        )
        for name, is_violation in rules.items()
    ]
    report = df.agg(array(*rule_aggs).alias("findings")).select(inline("findings"))
    if strict and (failures := report.where("violations > 0").collect()):
        details = (
            f"{row.rule} ({row.violations} rows, first {key_col} {row.first_id})"
            for row in failures
        )
        raise ValueError(f"Broken rules: {', '.join(details)}")
    return report.withColumn("passed", col("violations") == 0)


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a lazy assertion that fails with `message` on the first row that does not satisfy `condition`."""
    return df.where(assert_true(condition, message).isNull())


def token_budget(
    chunks: DataFrame,
    doc_id_col: str,
    text_col: str,
    budget: int = 500,
    counter: TokenCounter = WordCounter(),
) -> DataFrame:
    """Return `chunks, total_tokens, max_tokens, over_budget` per document, and whether every chunk `fits`."""
    counts = chunks.select(
        doc_id_col,
        counter.count(coalesce(text_col, lit(""))).cast("bigint").alias("tokens"),
    )
    report = counts.groupBy(doc_id_col).agg(
        count("*").alias("chunks"),
        F.sum("tokens").alias("total_tokens"),
        F.max("tokens").alias("max_tokens"),
        count_if(col("tokens") > budget).alias("over_budget"),
    )
    return report.withColumn("fits", col("over_budget") == 0)
