"""Change data capture (CDC): apply change feeds to snapshots and diff snapshots to detect changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from passagework.functions import vectors
from passagework.operators.ranking import latest_per_key

VERSION_COLUMN = "commit_version"
FINGERPRINTS_COLUMN = "_fingerprints"


def is_delete() -> Column:
    """Return whether a change feed row is a delete. Any other `change_type` is an upsert."""
    return col("change_type") == "delete"


def apply_changes(
    snapshot: DataFrame, change_feed: DataFrame, key_col: str
) -> DataFrame:
    """Apply a change feed to a snapshot, using the change with the highest `commit_version` for each key."""
    upserts = (
        latest_per_key(change_feed, key_col, VERSION_COLUMN)
        .where(~is_delete())
        .select(*snapshot.columns)
    )
    return snapshot.join(
        change_feed.select(key_col).distinct(), key_col, "left_anti"
    ).unionByName(upserts)


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_col: str, watched: Sequence[str] = ()
) -> DataFrame:
    """Return each changed key with its `change` type and, for updates, a `<column>_changed` flag per watched column.

    Each snapshot is reduced to fingerprints before the join, so texts and vectors are read once and
    never shuffled. The comparison is null-safe: null equals null, NaN equals NaN, and null differs from empty.
    """
    if sorted(old.dtypes) != sorted(new.dtypes):
        raise ValueError(
            f"The snapshots have different columns: {old.dtypes} and {new.dtypes}"
        )
    diff = compare_fingerprints(
        with_fingerprints(old, watched),
        with_fingerprints(new, watched),
        key_col,
        watched,
    )
    return diff.where(col("change").isNotNull())


def with_fingerprints(
    df: DataFrame, watched: Sequence[str], ignored: Sequence[str] = ()
) -> DataFrame:
    """Add `FINGERPRINTS_COLUMN`: a 64-bit hash per watched column, plus one over all other non-ignored columns."""

    def hash_columns(names: Sequence[str]) -> Column:
        return xxhash64(
            *(
                _encode_for_hashing(col(name), df.schema[name].dataType)
                for name in names
            )
        )

    column_groups = [
        *([name] for name in watched),
        sorted(set(df.columns) - {*watched, *ignored}),
    ]
    return df.withColumn(FINGERPRINTS_COLUMN, array(*map(hash_columns, column_groups)))


def compare_fingerprints(
    old: DataFrame,
    new: DataFrame,
    key_col: str,
    watched: Sequence[str],
    *keep_cols: str,
) -> DataFrame:
    """Diff fingerprinted snapshots like `diff_snapshots`, also returning unchanged keys and `keep_cols` from `new`."""
    before, after = col("_old"), col("_new")
    change = when(before.isNull() & after.isNotNull(), "insert").when(
        before.isNotNull() & after.isNull(), "delete"
    )
    changed_flags = (
        (before[i] != after[i]).alias(f"{column}_changed")
        for i, column in enumerate(watched)
    )
    return (
        old.select(key_col, col(FINGERPRINTS_COLUMN).alias("_old"))
        .join(
            new.select(key_col, col(FINGERPRINTS_COLUMN).alias("_new"), *keep_cols),
            key_col,
            "full",
        )
        .select(
            key_col,
            change.when(before != after, "update").alias("change"),
            *changed_flags,
            *keep_cols,
        )
    )


def _encode_for_hashing(value: Column, dtype: DataType) -> Column:
    """Encode nulls and collection lengths explicitly, because Spark's hash functions ignore both."""
    if isinstance(dtype, MapType):
        entries = map_entries(
            transform_values(
                value, lambda _, item: _encode_for_hashing(item, dtype.valueType)
            )
        )
        return struct(value.isNull(), size(entries), sort_array(entries))
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, FloatType | DoubleType
    ):
        # The per-element transform is slow, so run it only on the rare vectors that may contain a null.
        null_mask = when(
            ~vectors.is_finite(value), transform(value, lambda item: item.isNull())
        )
        return struct(value.isNull(), size(value), value, null_mask)
    if isinstance(dtype, ArrayType):
        items = transform(
            value, lambda item: _encode_for_hashing(item, dtype.elementType)
        )
        return struct(value.isNull(), size(value), items)
    if isinstance(dtype, StructType):
        return struct(
            value.isNull(),
            *(
                _encode_for_hashing(value[field.name], field.dataType)
                for field in dtype
            ),
        )
    return struct(value.isNull(), value)
