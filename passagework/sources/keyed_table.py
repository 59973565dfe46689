"""Upserts and deletes on a Parquet table, at a cost proportional to the size of the changeset."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from passagework.operators.partitioning import MIB, estimate_input_bytes
from passagework.sources import tables

DELETED_COLUMN = "_deleted"
_BATCH_COLUMN = "_batch"
# Skip measuring keys for changesets up to this size: the planner broadcasts them automatically.
_SMALL_CHANGESET_BYTES = 8 * MIB
# Also compact at this batch count to avoid accumulating small files.
_MAX_BATCHES = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made up of a base table and a change log.

    A change replaces all rows for its key, so a key may have one row (an index entry) or many (the
    chunks of a document). A deleted key keeps a tombstone row flagged in `DELETED_COLUMN`, whose
    version prevents an older, late-arriving change from reinserting the key.

    Reads broadcast the changed keys to avoid shuffling the base table. Once those keys exceed
    `max_key_bytes`, the changes are compacted into the base table, clustered by `cluster_by` if set.
    """

    spark: SparkSession
    name: str
    key: str
    version: str
    cluster_by: str | None = None
    max_key_bytes: int = 128 * MIB

    @property
    def _changes(self) -> str:
        return f"{self.name}__changes"

    def exists(self) -> bool:
        return tables.exists(self.spark, self.name)

    def create(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write and return the initial rows. Like changes, they must include the key, version and `DELETED_COLUMN`."""
        if self.exists():
            raise ValueError(f"Table {self.name} already exists")
        tables.drop(self.spark, self._changes)
        return tables.replace(self._laid_out(df), self.name, properties)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._with_deleted().where(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def stored_versions(self, changes: DataFrame) -> DataFrame:
        """Return the key and non-null version of stored rows whose key is in `changes`, including tombstones."""
        versions = (
            self._with_deleted()
            .select(self.key, self.version)
            .where(col(self.version).isNotNull())
        )
        return versions.join(changes.select(self.key), self.key, "left_semi")

    def without_stale(self, changes: DataFrame) -> DataFrame:
        """Filter out changes that are older than the stored version of their key."""
        stored_versions = self.stored_versions(changes).toDF(
            "_stored_key", "_stored_version"
        )
        same_key = col("_stored_key") == col(self.key)
        return changes.join(
            stored_versions,
            same_key & (col("_stored_version") > col(self.version)),
            "left_anti",
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert `changes`, replacing all rows for each changed key. This operation is idempotent."""
        schema = tables.read(self.spark, self.name).schema
        batch_id = self._last_batch() + 1
        typed_changes = changes.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
        pending_changes = tables.append(
            typed_changes.withColumn(_BATCH_COLUMN, lit(batch_id)), self._changes
        )
        if (
            batch_id >= _MAX_BATCHES
            or self._key_bytes(pending_changes) > self.max_key_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Compact the change log into the base table. If interrupted, the changes are safely reapplied."""
        properties = tables.get_properties(self.spark, self.name)
        tables.replace(self._laid_out(self._with_deleted()), self.name, properties)
        tables.drop(self.spark, self._changes)

    def drop(self) -> None:
        tables.drop(self.spark, self.name)
        tables.drop(self.spark, self._changes)

    def _last_batch(self) -> int:
        if not tables.exists(self.spark, self._changes):
            return 0
        return (
            tables.read(self.spark, self._changes).agg(F.max(_BATCH_COLUMN)).first()[0]
            or 0
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.cluster_by is None:
            return df
        return df.hint("rebalance", self.cluster_by).sortWithinPartitions(
            self.cluster_by
        )

    def _key_bytes(self, changes: DataFrame) -> int:
        """Return the size in bytes of the distinct changed keys, or 0 if the changeset is small enough to skip."""
        if estimate_input_bytes(changes) <= min(
            _SMALL_CHANGESET_BYTES, self.max_key_bytes
        ):
            return 0
        key_size = octet_length(col(self.key).cast("string")) + 16
        return changes.select(self.key).distinct().agg(F.sum(key_size)).first()[0] or 0

    def _with_deleted(self) -> DataFrame:
        base = tables.read(self.spark, self.name)
        if not tables.exists(self.spark, self._changes):
            return base
        changes = tables.read(self.spark, self._changes)
        latest_batch_per_key = changes.groupBy(self.key).agg(
            F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN)
        )
        if 0 < self._key_bytes(changes) <= self.max_key_bytes:
            latest_batch_per_key = broadcast(latest_batch_per_key)
        latest_changes = changes.join(
            latest_batch_per_key, [self.key, _BATCH_COLUMN], "left_semi"
        ).drop(_BATCH_COLUMN)
        return (
            base.join(latest_batch_per_key, self.key, "left_anti")
            .unionByName(latest_changes)
            .select(*base.columns)
        )
