"""Wrap Python batch functions as Spark Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchFunction = Callable[..., Sequence]
# Approximate size limit for converting inputs to Python and for buffering results.
_MAX_BATCH_BYTES = 1 << 20
_OUTPUT_BATCH_ROWS = 1024


def batched_udf(
    make_batch_fn: Callable[[], BatchFunction],
    return_ddl: str,
    batch_size: int = 1024,
    share_equal: bool = False,
):
    """Create an Arrow UDF that initializes a function once per task and calls it on request-sized batches.

    The function takes one list per input column and returns one value per row, in order. Rows
    whose first column is null are skipped and return null. The UDF is marked nondeterministic
    to prevent the optimizer from re-evaluating it for a filter on its result.

    Large values are sent in batches smaller than `batch_size`, and results are streamed back to Spark,
    so a task never has to buffer the results of a whole Arrow batch.

    With `share_equal` (single-column functions only), inputs are deduplicated within each Arrow batch,
    so repeated values add almost no cost.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            inputs = batch if isinstance(batch, tuple) else (batch,)
            columns, indices = (
                _deduplicate_rows(*inputs)
                if share_equal
                else _filter_non_null_rows(*inputs)
            )
            results = _iter_results(
                batch_fn, _iter_requests(columns, batch_size), arrow_type
            )
            yield from _restore_row_order(results, indices, arrow_type)
            # Arrow's allocator retains freed pages, so worker memory would otherwise grow over the first batches.
            pa.default_memory_pool().release_unused()

    return arrow_udf(run, return_type).asNondeterministic()


def _iter_requests(columns: list[pa.Array], batch_size: int) -> Iterator[list[list]]:
    """Yield the arguments for each call. Only a single-row batch may exceed `_MAX_BATCH_BYTES`."""
    start = 0
    while num_rows := min(batch_size, len(columns[0]) - start):
        while (
            num_rows > 1
            and sum(column.slice(start, num_rows).nbytes for column in columns)
            > _MAX_BATCH_BYTES
        ):
            num_rows //= 2
        yield [_to_list(column.slice(start, num_rows)) for column in columns]
        start += num_rows


def _iter_results(
    batch_fn: BatchFunction, requests: Iterable[list[list]], dtype: pa.DataType
) -> Iterator[pa.Array]:
    """Call `batch_fn` on each request and yield results in order, combining small ones into larger chunks."""
    buffer, buffered_bytes = [], 0
    for args in requests:
        values = batch_fn(*args)
        if len(values) != len(args[0]):
            raise ValueError(f"Got {len(values)} results for {len(args[0])} rows")
        buffer.append(pa.array(values, dtype))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _restore_row_order(
    results: Iterable[pa.Array], indices: np.ndarray, dtype: pa.DataType
) -> Iterator[pa.Array]:
    """Yield results in input row order as they become available, buffering only those that later rows need."""
    running_max = np.maximum.accumulate(indices)
    valid_rows = np.flatnonzero(indices >= 0)
    last_row = np.zeros(len(indices), int)
    np.maximum.at(last_row, indices[valid_rows], valid_rows)
    buffer = pa.array([], dtype)
    buffer_indices = np.empty(0, int)
    num_results = 0
    num_emitted = 0
    for chunk in results:
        buffer = pa.concat_arrays([buffer, chunk])
        buffer_indices = np.append(buffer_indices, num_results + np.arange(len(chunk)))
        num_results += len(chunk)
        num_ready = running_max.searchsorted(num_results)
        for start in range(num_emitted, num_ready, _OUTPUT_BATCH_ROWS):
            batch_indices = indices[start : min(start + _OUTPUT_BATCH_ROWS, num_ready)]
            yield buffer.take(
                pa.array(
                    buffer_indices.searchsorted(batch_indices), mask=batch_indices < 0
                )
            )
        keep_mask = last_row[buffer_indices] >= num_ready
        buffer = buffer.filter(keep_mask)
        buffer_indices = buffer_indices[keep_mask]
        num_emitted = num_ready
    if not num_results:
        yield buffer.take(pa.nulls(len(indices), pa.int32()))


def _to_list(values: pa.Array) -> list:
    # Convert strings via NumPy so the conversion runs in a single native loop.
    return (
        values.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_string(values.type)
        else values.to_pylist()
    )


def _filter_non_null_rows(*columns: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """Return the rows whose first column is not null, and each input row's index into them (-1 if dropped)."""
    is_valid = columns[0].is_valid().to_numpy(zero_copy_only=False)
    return [column.filter(is_valid) for column in columns], np.where(
        is_valid, is_valid.cumsum() - 1, -1
    )


def _deduplicate_rows(column: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """Return the distinct non-null values, and each input row's index into them (-1 for null)."""
    encoded = column.dictionary_encode()
    return [encoded.dictionary], encoded.indices.fill_null(-1).to_numpy()
