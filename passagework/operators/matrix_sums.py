"""Sum a fixed-size matrix over all rows, the only distributed step in iterative training."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passagework.operators.partitioning import MIB, estimate_partition_count

_SLICE_VALUES = 1 << 16
_MAX_DIRECT_COLLECT_BYTES = 32 * MIB
_SLICE_SCHEMA = "start bigint, sums binary"


def sum_partition_matrices(
    df: DataFrame,
    shape: tuple[int, int],
    partition_sum_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Apply `partition_sum_fn` to each partition's batches and sum the resulting matrices.

    If the partial sums are too large to collect together, they are first reduced slice by slice on the
    executors, so the driver receives only one matrix of `shape`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_sum_fn(batches).ravel()
        yield from _to_record_batches(
            {
                i: values[i : i + _SLICE_VALUES]
                for i in range(0, values.size, _SLICE_VALUES)
            }
        )

    num_partitions = estimate_partition_count(df, 1024 * MIB)
    num_values = math.prod(shape)
    slices_df = df.coalesce(num_partitions).mapInArrow(sum_partition, _SLICE_SCHEMA)
    if num_partitions * num_values * 8 > _MAX_DIRECT_COLLECT_BYTES:
        num_reducers = min(num_partitions, math.ceil(num_values / _SLICE_VALUES))
        slices_df = slices_df.repartition(num_reducers, "start").mapInArrow(
            lambda batches: _to_record_batches(_sum_slices(batches)), _SLICE_SCHEMA
        )

    total = np.zeros(num_values)
    for start, sums in _sum_slices(slices_df.toArrow().to_batches()).items():
        total[start : start + len(sums)] = sums
    return total.reshape(shape)


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(sums.as_buffer())
    return totals


def _to_record_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for start, sums in slices.items():
        yield pa.record_batch({"start": [start], "sums": [sums.tobytes()]})
