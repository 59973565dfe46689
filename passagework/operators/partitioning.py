"""Control a plan's partitioning and where its expensive expressions are evaluated."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, xxhash64

from passagework.sources.scratch import materialize

MIB = 1 << 20
_MIN_TASK_BYTES = 64 << 10
_ROW_GROUP_BYTES = 128 * MIB


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all inputs to `df` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark sizes tasks by bytes read, so a few row groups of text use only a few cores, however long they
    take to embed. Inputs with enough files or row groups for every core are not shuffled.
    Passing a unique key avoids the sort Spark needs to make round-robin partitioning deterministic.
    """
    if df.isStreaming:
        return df
    input_bytes = estimate_input_bytes(df)
    num_cores = get_parallelism(df)
    num_partitions = min(num_cores, math.ceil(input_bytes / _MIN_TASK_BYTES))
    if (
        num_partitions <= 1
        or input_bytes >= num_cores * _ROW_GROUP_BYTES
        or len(df._jdf.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_partitions, *unique_key)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin to balance per-row calls across tasks, regardless of keys or input size."""
    max_partitions = max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(min(estimate_partition_count(df, 4 * MIB), max_partitions))


def repartition_for_reuse(df: DataFrame, *unique_key: str) -> DataFrame:
    """Apply `spread` and materialize the result if it was repartitioned, so multiple jobs share one shuffle."""
    repartitioned_df = spread(df, *unique_key)
    return df if repartitioned_df is df else materialize(repartitioned_df, "spread")


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the partitions needed to use every core with at most `bytes_per_task` of input per task."""
    return min(
        max(get_parallelism(df), math.ceil(estimate_input_bytes(df) / bytes_per_task)),
        1 << 24,
    )


def materialize_compactly(df: DataFrame, label: str) -> DataFrame:
    """Coalesce based on input size, then materialize. Intended for cheap steps that do not expand their input.

    Otherwise, each step of a multi-step job would write one file per shuffle partition, even for few rows.
    """
    return materialize(df.coalesce(estimate_partition_count(df, 8 * MIB)), label)


def rebalance_small_files(files_df: DataFrame) -> DataFrame:
    """Rebalance a scan of many small files, for which Spark plans far more tasks than the data size requires.

    Coalescing alone causes skew: files are planned by descending size, so the first task would get all the large ones.
    """
    target_partitions = estimate_partition_count(files_df, 64 * MIB)
    scan_partitions = files_df.rdd.getNumPartitions()
    if scan_partitions <= target_partitions:
        return files_df
    coalesced_df = files_df.coalesce(
        max(target_partitions, scan_partitions // 16)
    ).withColumn("_deal", xxhash64("path"))
    return coalesced_df.repartition(target_partitions, "_deal").drop("_deal")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, without re-evaluating an expensive expression in downstream filters.

    Predicate pushdown would inline the expression into each filter, but it cannot inline a generator's output.
    """
    return df.withColumn(name, explode(array(expr)))
