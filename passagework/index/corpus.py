"""Batch similarity search for a DataFrame of queries."""

import dataclasses
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    create_map,
    lit,
    transform,
)
from pyspark.sql.types import ArrayType, IntegralType, NumericType

from passagework.functions import vectors
from passagework.functions.embeddings import embed, embed_packed
from passagework.index.approximate import Effort, nearest_in_cells
from passagework.index.cells import Cells
from passagework.models.base import Embedder
from passagework.models.settings import from_json, to_json
from passagework.operators.nearest import nearest
from passagework.operators.partitioning import spread
from passagework.session import limit_arrow_batches

_EMBEDDER_TAG = "embedder"
_INTEGER_PATTERN = "-?[0-9]+"
# Hits with numeric keys are fixed-width, so up to this many are broadcast when joining the remaining columns.
_MAX_BROADCAST_HITS = 250_000


def with_embedding(
    df: DataFrame,
    text_column: str,
    embedder: Embedder,
    output_column: str = "embedding",
) -> DataFrame:
    """Add embeddings of a text column, recording the embedder in column metadata so searches can validate it."""
    limit_arrow_batches(df.sparkSession)
    embedded_df = df.withColumn(output_column, embed(col(text_column), embedder))
    return embedded_df.withMetadata(output_column, {_EMBEDDER_TAG: to_json(embedder)})


def get_column_embedder(df: DataFrame, vector_column: str) -> Embedder | None:
    """Return the embedder that `with_embedding` recorded in the column metadata, if any."""
    embedder_json = df.schema[vector_column].metadata.get(_EMBEDDER_TAG)
    return from_json(embedder_json) if embedder_json else None


@dataclass(frozen=True)
class Corpus:
    """Searchable entries backed by a persisted index or any DataFrame."""

    entries: DataFrame
    key: str
    vector: str
    dimension: int
    embedder: Embedder | None = None
    cell_table: DataFrame | None = None

    @classmethod
    def of_vectors(
        cls, df: DataFrame, key: str, vector: str, dimension: int
    ) -> "Corpus":
        """Create a corpus from the rows that have a valid vector."""
        return cls(
            df.where(vectors.is_valid(col(vector), dimension)), key, vector, dimension
        )

    @classmethod
    def of_texts(
        cls, df: DataFrame, key: str, text: str, embedder: Embedder
    ) -> "Corpus":
        """Create a corpus from rows with non-null text. Every search re-embeds them, so persist an index for reuse."""
        texts_df = spread(df, key).where(col(text).isNotNull())
        embedded_df = texts_df.withColumn("_vector", embed_packed(col(text), embedder))
        return cls(embedded_df, key, "_vector", embedder.dimension, embedder)

    def where(self, filters: Mapping[str, object] | Column) -> "Corpus":
        """Return a corpus of the entries that match every filter. Filters apply before top-k selection.

        `{"dept": "sales"}` and `{"dept": [...]}` include the given values; `{"id NOT": (...)}` excludes
        them. Values are cast to the column's type, and nulls match neither form.
        """
        entries_df = self.entries
        for condition in (
            [filters]
            if isinstance(filters, Column)
            else map(self._condition, filters, filters.values())
        ):
            entries_df = entries_df.where(condition)
        return dataclasses.replace(self, entries=entries_df)

    def search(
        self,
        queries: DataFrame,
        query_id: str,
        k: int,
        *,
        vector: str | None = None,
        text: str | None = None,
        columns: Sequence[str] = (),
        metric: str = "cosine",
        exclude: Column | None = None,
        scope: tuple[str, Column] | None = None,
        ties: Sequence[str] = (),
        effort: Effort | None = None,
    ) -> DataFrame:
        """Return the top `k` entries per query as `query_id`, `rank`, the key, `columns` and `score`.

        Scores have 6 decimal places. Ties are broken by the entry columns in `ties`, then by key.

        query_id: a unique, non-null column.
        vector, text: the query column to search with. Null texts and invalid vectors get no hits.
        metric: `cosine`, `dot` or `l2`.
        exclude: a per-query array of keys to exclude; they may be given as strings.
        scope: a string or integer entry column, and a per-query array of the values allowed in
            that column. Null matches nothing.
        effort: enables approximate search, which requires an index with IVF cells.
        """
        result_columns = [
            query_id,
            "rank",
            *dict.fromkeys([self.key, *columns]),
            "score",
        ]
        if len(set(result_columns)) < len(result_columns):
            raise ValueError(f"The result would repeat a column name: {result_columns}")
        tiebreakers = [*(f"tie{i}" for i in range(len(ties))), "entry"]
        query_vectors_df = self._with_query_vector(queries, vector, text)
        query_fields = {"query": col(query_id), "vector": col("_vector")}
        entry_fields = dict(
            zip([*tiebreakers, "vector"], map(col, [*ties, self.key, self.vector]))
        )
        entries_df = self.entries
        if exclude is not None:
            query_fields["excluded"] = self._as_keys(exclude)
        if scope is not None:
            scope_column, allowed_scopes = scope
            allowed_scopes = allowed_scopes.cast(
                ArrayType(entries_df.schema[scope_column].dataType)
            )
            query_fields["scopes"] = array_distinct(array_compact(allowed_scopes))
            entry_fields["scope"] = col(scope_column)
            entries_df = entries_df.where(col(scope_column).isNotNull())

        query_vectors_df = _select_aliased(query_vectors_df, query_fields)
        if effort is None:
            matches = nearest(
                query_vectors_df,
                _select_aliased(entries_df, entry_fields),
                self.dimension,
                k,
                metric,
                tiebreakers,
            )
        elif self.cell_table is None or metric != "cosine":
            raise ValueError(
                "Approximate search needs the cosine metric and an index built with approximate=True"
            )
        else:
            cells = Cells.from_table(self.cell_table, self.dimension)
            entries_df = _select_aliased(
                entries_df, entry_fields | {"cell": col("cell")}
            )
            matches = nearest_in_cells(
                query_vectors_df, entries_df, cells, k, tiebreakers, effort
            )

        hits_df = matches.rows.select(
            col("query").alias(query_id), "rank", col("entry").alias(self.key), "score"
        )
        extra_columns = [column for column in columns if column != self.key]
        if extra_columns:
            is_fixed_width = all(
                isinstance(field.dataType, NumericType) for field in hits_df.schema
            )
            can_broadcast = (
                is_fixed_width and matches.query_count * k <= _MAX_BROADCAST_HITS
            )
            hits_df = (broadcast(hits_df) if can_broadcast else hits_df).join(
                self.entries.select(self.key, *extra_columns), self.key
            )
        return hits_df.select(*result_columns)

    def _with_query_vector(
        self, queries: DataFrame, vector: str | None, text: str | None
    ) -> DataFrame:
        if (vector is None) == (text is None):
            raise ValueError(
                "Name either a vector column or a text column to search with"
            )
        if text is not None:
            if self.embedder is None:
                raise ValueError(
                    "No embedder is recorded for these entries, so they can only be searched by vector"
                )
            texts_df = queries.where(col(text).isNotNull())
            return texts_df.withColumn(
                "_vector", embed_packed(col(text), self.embedder)
            )
        if self.embedder and get_column_embedder(queries, vector) != self.embedder:
            raise ValueError(
                f"The column {vector} was not embedded by the model of this index, {self.embedder}"
            )
        return queries.where(vectors.is_valid(col(vector), self.dimension)).withColumn(
            "_vector", col(vector)
        )

    def _as_keys(self, raw_keys: Column) -> Column:
        key_type = self.entries.schema[self.key].dataType
        if isinstance(key_type, IntegralType):
            raw_keys = F.filter(
                raw_keys.cast("array<string>"),
                lambda item: item.rlike(rf"\A{_INTEGER_PATTERN}\z"),
            )
        return array_compact(transform(raw_keys, lambda item: item.try_cast(key_type)))

    def _condition(self, filter_key: str, filter_value: object) -> Column:
        column = filter_key.removesuffix(" NOT")
        data_type = self.entries.schema[column].dataType
        values = [
            value
            for value in (
                filter_value
                if isinstance(filter_value, list | tuple | set)
                else [filter_value]
            )
            if value is not None
        ]
        if isinstance(data_type, IntegralType):
            numbers = (
                int(value)
                for value in values
                if re.fullmatch(_INTEGER_PATTERN, str(value))
            )
            is_match = col(column).isin(
                [number for number in numbers if -(1 << 63) <= number < 1 << 63]
            )
        else:
            is_match = col(column).isin(
                [lit(value).cast(data_type) for value in values]
            )
        return col(column).isNotNull() & (
            is_match if column == filter_key else ~is_match
        )


def as_documents(
    hits_df: DataFrame, columns: Sequence[str], text_column: str | None = None
) -> DataFrame:
    """Replace `columns` with `page_content` (the first column by default) and a `metadata` map of the rest."""
    content_column = text_column or columns[0]
    map_args = [
        arg
        for name in columns
        if name != content_column
        for arg in (lit(name), col(name).cast("string"))
    ]
    return hits_df.select(
        *(name for name in hits_df.columns if name not in (*columns, "score")),
        col(content_column).alias("page_content"),
        create_map(*map_args).cast("map<string, string>").alias("metadata"),
        "score",
    )


def _select_aliased(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    return df.select(*(column.alias(name) for name, column in fields.items()))
