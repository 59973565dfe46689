"""Checks and arithmetic on `array<float>` columns, and their conversion to NumPy inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def is_finite(vector: Column) -> Column:
    """Whether no element is null, NaN or infinite; null for a null vector."""
    # `array_contains` is null when it finds no match but meets a null element. Unlike `exists`, it
    # stays inside generated code.
    nan, high, low = (
        array_contains(vector, lit(x).cast("float")) for x in ("NaN", "Inf", "-Inf")
    )
    return when(vector.isNotNull(), (nan | high | low).eqNullSafe(False))


def is_valid(vector: Column, dimension: int) -> Column:
    """Whether the vector holds exactly `dimension` finite numbers."""
    return vector.isNotNull() & (size(vector) == dimension) & is_finite(vector)


def defect(vector: Column, dimension: int) -> Column:
    """Why a vector is not valid: `missing`, `wrong_dimension` or `not_finite`; null if it is."""
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != dimension, "wrong_dimension")
        .when(~is_finite(vector), "not_finite")
    )


def is_zero(vector: Column) -> Column:
    """Whether a valid vector is all zeros."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def dot(left: Column, right: Column) -> Column:
    """The dot product, in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def norm(vector: Column) -> Column:
    """The Euclidean length, in double precision."""
    return sqrt(
        aggregate(vector, lit(0.0), lambda total, x: total + x.cast("double") * x)
    )


def cosine(left: Column, right: Column) -> Column:
    """The cosine of two valid vectors; 0 if either is all zeros."""
    return coalesce(try_divide(dot(left, right), norm(left) * norm(right)), lit(0.0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Valid vectors as the rows of a matrix. They may be lists, or bytes of packed 32-bit floats."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if len(vectors) == 0:
        return np.empty((0, dimension))
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        _, offsets, data = vectors.buffers()
        ends = np.frombuffer(
            offsets, "<i4" if pa.types.is_binary(vectors.type) else "<i8"
        )[vectors.offset :]
        values = np.frombuffer(data, np.uint8)[ends[0] : ends[len(vectors)]].view("<f4")
    return values.reshape(len(vectors), dimension)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, in double precision; rows of zeros stay as they are."""
    units = matrix.astype(np.float64)
    lengths = np.sqrt(np.einsum("ij,ij->i", units, units))
    units /= np.where(lengths == 0, 1, lengths)[:, None]
    return units
