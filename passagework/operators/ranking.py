"""Rank and order rows within groups without shuffling an entire large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from passagework.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based rank.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark keeps only `k` rows
    per group in each task before the shuffle, so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def latest_per_key(df: DataFrame, key_col: str, *order_cols: str) -> DataFrame:
    """Deduplicate by `key_col`, keeping the row with the highest `order_cols` values. Nulls sort lowest."""
    return top_k(
        df, [key_col], [desc(column) for column in order_cols], 1, "_newest"
    ).drop("_newest")


def collect_ordered(value: Column, order_col: str) -> Column:
    """Collect `value` into a list sorted by `order_col`. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]


def rank_all(
    df: DataFrame, group_col: str, order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Assign 1-based row numbers within each non-null group, regardless of group size.

    A plain window would sort each group in a single task. Instead, range partitioning splits large groups
    across consecutive partitions, and row numbers are offset by the group's row count in earlier partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "ranking",
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_stretch")
    ) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(group_col, "_stretch")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            group_col, "_stretch", (preceding_count - col("_first") + 1).alias("_shift")
        )
    )
    row_number = (col("_row") + col("_shift")).cast("int")
    return sorted_df.join(offsets_df, [group_col, "_stretch"]).select(
        *df.columns, row_number.alias(rank_col)
    )
