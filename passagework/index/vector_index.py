"""A vector index stored as a catalog table, derived from a source table and kept in sync with it.

The index spec is stored as a table property. Stored alongside are `<name>__quarantine` for rejected
rows, `<name>__cells` for an approximate index, and any uncompacted changes (see `KeyedTable`).
"""

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, every, lit, struct, when

from passagework.functions import vectors
from passagework.functions.embeddings import unpack_embedding
from passagework.index.approximate import calibrate_cells
from passagework.index.cells import Cells, train_cells
from passagework.index.corpus import Corpus, get_column_embedder
from passagework.index.spec import IndexSpec
from passagework.models.settings import from_json, to_json
from passagework.operators.changes import (
    FINGERPRINTS_COLUMN,
    VERSION_COLUMN,
    compare_fingerprints,
    is_delete,
    with_fingerprints,
)
from passagework.operators.keys import require_primary_key
from passagework.operators.partitioning import spread
from passagework.operators.ranking import latest_per_key
from passagework.session import limit_arrow_batches
from passagework.sources import tables
from passagework.sources.keyed_table import DELETED_COLUMN, KeyedTable
from passagework.sources.scratch import materialize

_SETTINGS_PROPERTY = "passagework.index"
_REJECT_REASON = "_defect"
_DERIVED_COLUMNS = (
    "norm",
    "cell",
    VERSION_COLUMN,
    FINGERPRINTS_COLUMN,
    _REJECT_REASON,
    DELETED_COLUMN,
)


class VectorIndex:
    """A handle to the index with the given table name. The index does not have to exist yet.

    For methods that accept `source`, that DataFrame overrides the spec's source table.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._cell_table = f"{name}__cells"
        self._quarantine = f"{name}__quarantine"
        limit_arrow_batches(spark)

    def find_spec(self) -> IndexSpec | None:
        """Return the stored spec, or None if the index does not exist."""
        if not tables.exists(self.spark, self.name):
            return None
        spec_json = tables.get_properties(self.spark, self.name).get(_SETTINGS_PROPERTY)
        return spec_json and from_json(spec_json)

    def is_ready(self) -> bool:
        """Return whether the index is searchable. It only appears in the catalog once fully built."""
        return self.find_spec() is not None

    def create(self, spec: IndexSpec, source: DataFrame | None = None) -> "VectorIndex":
        """Build and store the index. Null or duplicate keys raise an error; invalid vectors are quarantined."""
        if tables.exists(self.spark, self.name):
            raise ValueError(f"{self.name} already exists")
        properties = {_SETTINGS_PROPERTY: to_json(spec)}
        source = self._source(spec, source)
        require_primary_key(source, spec.primary_key)
        entries = _annotate_source_rows(spread(source, spec.primary_key), spec)
        if spec.embeds_text:
            entries = entries.withColumn(spec.vector_column, spec.embedding())
        if spec.approximate:
            entries = self._clustered(entries, spec)
        # Store rejected rows too, marked as deleted, so the source vectors are only read once.
        self._replace_quarantine(self._table(spec).create(entries, properties), spec)
        return self

    def ensure(
        self, spec: IndexSpec, source: DataFrame | None = None, if_exists: str = "keep"
    ) -> str:
        """Create the index if missing; otherwise `keep`, `sync` or `rebuild` it. Return the action taken."""
        if if_exists not in ("keep", "sync", "rebuild"):
            raise ValueError(
                f"if_exists must be keep, sync or rebuild, not {if_exists!r}"
            )
        stored_spec = self.find_spec()
        if stored_spec is None:
            self.create(spec, source)
            return "created"
        if if_exists == "rebuild":
            self._rebuild(spec, source)
            return "rebuilt"
        if stored_spec != spec:
            raise ValueError(
                f"{self.name} was built with other settings, so it needs a rebuild: {stored_spec}"
            )
        if if_exists == "sync":
            self.sync(source)
            return "synced"
        return "kept"

    def sync(self, source: DataFrame | None = None) -> DataFrame:
        """Incrementally update the entries to match a full rebuild, embedding and writing only what changed.

        The source is compared against the stored fingerprints, so only keys and hashes are shuffled.
        Returns the changed keys with `change` and `new_vector` columns. Cells are not retrained. Keys keep
        their versions, so a stale change cannot undo a sync. Nothing is written if there are no changes.
        """
        spec = self._spec()
        key = spec.primary_key
        table = self._table(spec)
        source = self._source(spec, source)
        stored_entries = table.read()
        if sorted(source.dtypes) != sorted(
            stored_entries.select(*_source_columns(stored_entries, spec)).dtypes
        ):
            raise ValueError(
                f"The columns of {spec.source_table} have changed, so {self.name} needs a rebuild"
            )

        diff = self._compare(stored_entries, source, spec)
        diff_stats = diff.agg(
            count("change"),
            count(_REJECT_REASON),
            F.max(when(col("_bad_key"), struct(key))),
        )
        changed_count, rejected_count, invalid_key = diff_stats.first()
        if invalid_key:
            raise ValueError(
                f"{key} is no primary key: the value {invalid_key[0]!r} is null or repeated"
            )
        self._sync_quarantine(
            diff.withColumn(VERSION_COLUMN, lit(None)), rejected_count, spec
        )
        new_vector = coalesce(
            f"{spec.source_column}_changed", col("change") == "insert"
        )
        changes = diff.where("change IS NOT NULL").select(
            key, "change", new_vector.alias("new_vector")
        )
        if not changed_count:
            return changes

        upserts = _annotate_source_rows(
            source.join(changes.where("change != 'delete'"), key, "left_semi"), spec
        )
        if spec.embeds_text:
            reusable_entries = stored_entries.join(
                changes.where("change = 'update' AND NOT new_vector"), key, "left_semi"
            )
            upserts = upserts.repartition(key).join(
                reusable_entries.select(key, spec.vector_column), key, "left"
            )
            stored_vector = col(spec.vector_column)
            upserts = upserts.withColumn(
                spec.vector_column,
                coalesce(stored_vector, spec.embedding(stored_vector.isNull())),
            )
        deletes = changes.where("change = 'delete'").select(key)
        unversioned_writes = _with_deletes(
            self._with_cells(upserts, spec), deletes
        ).drop(VERSION_COLUMN)
        table.merge(
            unversioned_writes.join(table.stored_versions(changes), key, "left")
        )
        return changes

    def calibrate(self, queries: DataFrame, vector_column: str) -> "VectorIndex":
        """Measure the probes needed per recall target on typical queries, replacing the build-time calibration."""
        spec, corpus = self._spec(), self.corpus()
        query_vectors = queries.where(
            vectors.is_valid(col(vector_column), spec.dimension)
        ).select(col(vector_column).alias("vector"))
        cells = calibrate_cells(
            Cells.from_table(self.cells(), spec.dimension),
            _select_search_columns(corpus.entries, spec),
            query_vectors,
        )
        tables.replace(cells.to_table(), self._cell_table)
        return self

    def upsert(self, writes: DataFrame) -> None:
        """Apply direct writes, given as the source columns plus `change_type` and `commit_version`.

        The highest version per key wins, across this and all earlier calls. An upsert that cannot be
        indexed is quarantined and otherwise ignored.
        """
        spec = self._spec()
        self._quarantine_writes(writes, spec)
        self._apply(writes.where(is_delete() | spec.defect().isNull()), spec)

    def follow(self, change_feed: DataFrame) -> None:
        """Apply rows from the source's change feed. Idempotent and independent of row order.

        Unlike in `upsert`, a change that cannot be indexed has already happened in the source, so it removes the old entry.
        """
        spec = self._spec()
        self._quarantine_writes(change_feed, spec)
        self._apply(change_feed, spec)

    def corpus(self) -> Corpus:
        """Return the current entries as a searchable corpus."""
        spec = self._spec()
        entries = self._table(spec).read()
        cells = self.cells() if spec.approximate else None
        return Corpus(
            entries,
            spec.primary_key,
            spec.vector_column,
            spec.dimension,
            spec.embedder,
            cells,
        )

    def entries(self) -> DataFrame:
        """Return the source columns, the vector as `array<float>`, `norm`, `commit_version` and, if present, `cell`."""
        spec = self._spec()
        entries = self._table(spec).read().drop(FINGERPRINTS_COLUMN, _REJECT_REASON)
        vector = col(spec.vector_column)
        if spec.embeds_text:
            entries = entries.withColumn(spec.vector_column, unpack_embedding(vector))
        return entries.withColumn("norm", vectors.norm(vector))

    def cells(self) -> DataFrame:
        """Return the `cell`, `anchor` and `centre` of each cell in an approximate index."""
        return tables.read(self.spark, self._cell_table)

    def quarantined(self) -> DataFrame:
        """Return the key, `commit_version` and `reason` of each vector rejected since the last build or sync."""
        return tables.read(self.spark, self._quarantine).distinct()

    def compact(self) -> None:
        """Compact pending changes into the entries table. This also runs automatically as changes accumulate."""
        self._table(self._spec()).compact()

    def drop(self) -> None:
        """Drop the index tables and spec, but not the source table. No-op if the index does not exist."""
        if spec := self.find_spec():
            self._table(spec).drop()
            tables.drop(self.spark, self._cell_table)
            tables.drop(self.spark, self._quarantine)

    def describe(self) -> DataFrame:
        """Return one row with the name, readiness, settings and row count. The last two are null for a missing index."""
        spec = self.find_spec()
        count_df = (
            self._table(spec).read().groupBy().count()
            if spec
            else self.spark.sql("SELECT bigint(NULL) AS count")
        )
        setting_types = {
            "source_table": "string",
            "primary_key": "string",
            "source_column": "string",
            "dimension": "int",
        }
        return count_df.select(
            lit(self.name.rpartition(".")[2]).alias("index_name"),
            lit(spec is not None).alias("ready"),
            *(
                lit(getattr(spec, name, None)).cast(data_type).alias(name)
                for name, data_type in setting_types.items()
            ),
            col("count").alias("indexed_rows"),
        )

    def _spec(self) -> IndexSpec:
        if spec := self.find_spec():
            return spec
        raise LookupError(f"There is no index {self.name}")

    def _table(self, spec: IndexSpec) -> KeyedTable:
        return KeyedTable(
            self.spark, self.name, spec.primary_key, VERSION_COLUMN, spec.cluster_by
        )

    def _source(self, spec: IndexSpec, source_override: DataFrame | None) -> DataFrame:
        source = (
            tables.read(self.spark, spec.source_table)
            if source_override is None
            else source_override
        )
        if reserved := set(_DERIVED_COLUMNS).intersection(source.columns):
            raise ValueError(
                f"An index keeps the column names {sorted(reserved)} for itself"
            )
        if spec.embeds_text:
            return source.drop(spec.vector_column)
        if spec.embedder and get_column_embedder(source, spec.source_column) not in (
            None,
            spec.embedder,
        ):
            raise ValueError(
                f"The column {spec.source_column} was not embedded by {spec.embedder}"
            )
        return source

    def _rebuild(self, spec: IndexSpec, source: DataFrame | None) -> None:
        """Build a staging index and swap it in, so a validation error or failed build leaves the index intact."""
        staging_index = VectorIndex(
            self.spark, f"{self.name}__rebuilt_{uuid.uuid4().hex[:8]}"
        ).create(spec, source)
        self.drop()
        for table_name in (
            staging_index._cell_table,
            staging_index._quarantine,
            staging_index.name,
        ):
            if tables.exists(self.spark, table_name):
                tables.rename(
                    self.spark,
                    table_name,
                    table_name.replace(staging_index.name, self.name),
                )

    def _compare(
        self, stored_entries: DataFrame, source: DataFrame, spec: IndexSpec
    ) -> DataFrame:
        """Find changed, rejected, null and duplicate keys with a single shuffle of the source."""
        key = spec.primary_key
        is_valid = col(_REJECT_REASON).isNull()
        fingerprints = array(*(F.max(col(FINGERPRINTS_COLUMN)[i]) for i in range(2)))
        key_summary = (
            _annotate_source_rows(source, spec)
            .groupBy(key)
            .agg(
                when(every(is_valid), fingerprints).alias(FINGERPRINTS_COLUMN),
                F.max(_REJECT_REASON).alias(_REJECT_REASON),
                (count(key) != 1).alias("_bad_key"),
            )
        )
        diff = compare_fingerprints(
            stored_entries,
            key_summary,
            key,
            [spec.source_column],
            _REJECT_REASON,
            "_bad_key",
        )
        return materialize(
            diff.where(col("change").isNotNull() | ~is_valid | col("_bad_key")),
            "index-changes",
        )

    def _clustered(self, entries: DataFrame, spec: IndexSpec) -> DataFrame:
        """Train, calibrate and store the cells, and assign each valid entry to a cell."""
        entries = materialize(entries, "index-entries")
        vector = col(spec.vector_column)
        valid_entries = entries.where(~col(DELETED_COLUMN))
        is_zero = (
            vector == lit(bytes(4 * spec.dimension))
            if spec.embeds_text
            else vectors.is_zero(vector)
        )
        cells = train_cells(
            valid_entries.where(~is_zero).select(vector.alias("vector")),
            spec.dimension,
            spec.training,
        )
        assigned_entries = valid_entries.withColumn(
            "cell", cells.assign(vector, spec.training.regions_visited)
        )
        tables.replace(
            calibrate_cells(
                cells, _select_search_columns(assigned_entries.where(~is_zero), spec)
            ).to_table(),
            self._cell_table,
        )
        return assigned_entries.unionByName(
            entries.where(DELETED_COLUMN), allowMissingColumns=True
        )

    def _with_cells(self, entries: DataFrame, spec: IndexSpec) -> DataFrame:
        if not spec.approximate:
            return entries
        cells = Cells.from_table(self.cells(), spec.dimension)
        return entries.withColumn(
            "cell", cells.assign(col(spec.vector_column), spec.training.regions_visited)
        )

    def _sync_quarantine(
        self, diff: DataFrame, rejected_count: int, spec: IndexSpec
    ) -> None:
        if not spec.embeds_text:
            stored_rejects = self.quarantined()
            current_rejects = _get_rejected_rows(diff, spec, col(_REJECT_REASON))
            if (
                stored_rejects.count() != rejected_count
                or not current_rejects.exceptAll(stored_rejects).isEmpty()
            ):
                tables.replace(current_rejects, self._quarantine)

    def _replace_quarantine(
        self, annotated_entries: DataFrame, spec: IndexSpec
    ) -> None:
        if not spec.embeds_text:
            tables.replace(
                _get_rejected_rows(annotated_entries, spec, col(_REJECT_REASON)),
                self._quarantine,
            )

    def _quarantine_writes(self, writes: DataFrame, spec: IndexSpec) -> None:
        if not spec.embeds_text:
            tables.append(
                _get_rejected_rows(writes.where(~is_delete()), spec, spec.defect()),
                self._quarantine,
            )

    def _apply(self, writes: DataFrame, spec: IndexSpec) -> None:
        key, table = spec.primary_key, self._table(spec)
        latest_writes = table.without_stale(
            materialize(latest_per_key(writes, key, VERSION_COLUMN), "index-writes")
        )
        should_delete = is_delete() | spec.defect().isNotNull()
        upserts = _annotate_source_rows(
            latest_writes.where(~should_delete).select(
                *_source_columns(table.read(), spec), VERSION_COLUMN
            ),
            spec,
        )
        if spec.embeds_text:
            upserts = upserts.repartition(key).withColumn(
                spec.vector_column, spec.embedding()
            )
        table.merge(
            _with_deletes(
                self._with_cells(upserts, spec),
                latest_writes.where(should_delete).select(key, VERSION_COLUMN),
            )
        )


def list_indexes(spark: SparkSession, schema: str) -> list[str]:
    """Return the qualified names of the indexes in a schema."""
    return [
        name
        for name in tables.list_tables(spark, schema)
        if VectorIndex(spark, name).is_ready()
    ]


def describe_indexes(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return the union of `VectorIndex.describe` for one or more indexes."""
    return functools.reduce(
        lambda a, b: a.unionByName(b),
        (VectorIndex(spark, name).describe() for name in names),
    )


def _annotate_source_rows(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Add the version (null if absent), fingerprints and reject reason, and mark rejected rows as deleted."""
    version = (
        col(VERSION_COLUMN)
        if VERSION_COLUMN in df.columns
        else lit(None).cast("bigint")
    )
    annotated_df = with_fingerprints(df, [spec.source_column], ignored=[VERSION_COLUMN])
    annotated_df = annotated_df.withColumns(
        {VERSION_COLUMN: version, _REJECT_REASON: spec.defect()}
    )
    return annotated_df.withColumn(DELETED_COLUMN, col(_REJECT_REASON).isNotNull())


def _select_search_columns(entries: DataFrame, spec: IndexSpec) -> DataFrame:
    return entries.select(spec.primary_key, spec.vector_column, "cell").toDF(
        "entry", "vector", "cell"
    )


def _source_columns(entries: DataFrame, spec: IndexSpec) -> list[str]:
    derived_columns = (
        (*_DERIVED_COLUMNS, spec.vector_column)
        if spec.embeds_text
        else _DERIVED_COLUMNS
    )
    return [column for column in entries.columns if column not in derived_columns]


def _get_rejected_rows(
    df: DataFrame, spec: IndexSpec, reject_reason: Column
) -> DataFrame:
    reasons_df = df.select(
        spec.primary_key,
        col(VERSION_COLUMN).cast("bigint"),
        reject_reason.alias("reason"),
    )
    return reasons_df.where(col("reason").isNotNull())


def _with_deletes(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    return upserts.unionByName(
        deletes.withColumn(DELETED_COLUMN, lit(True)), allowMissingColumns=True
    )
