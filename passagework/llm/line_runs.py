"""Remove lines repeated across many documents, using an LSM-style index of sorted runs.

A run is a table of line hashes and their document counts, bucketed and sorted by hash. Each batch
of documents adds one run, and once a level holds `fanout` runs they are compacted into one run at
the next level (O'Neil et al., 1996). A batch is therefore joined against only a logarithmic number
of runs, using sort-merge joins that never shuffle the runs. Runs are immutable. This module uses
only native Spark expressions.
"""

import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from passagework.functions.sql_text import quote_identifier
from passagework.llm.columns import (
    ASCII_SPACE,
    named,
    packed,
    text_or_empty,
    unpack_row,
)
from passagework.operators.partitioning import (
    MIB,
    with_column_computed_once,
    materialize_compactly,
    spread,
    estimate_partition_count,
)
from passagework.sources import tables
from passagework.sources.scratch import (
    materialize,
    materialize_job_result,
    create_scratch_schema,
)


class Run(NamedTuple):
    """A sorted run, stored as a table that covers batches `first` through `last`."""

    first: int
    last: int
    level: int
    table: str


class LineIndex:
    """Tracks each line's document frequency until it reaches `min_documents` and counts as repeated.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z; blank lines are never counted. Rows with the same id (including null) count as
    one document and must arrive in the same batch. With `min_documents=1`, calling `strip` and
    then `add` for each batch keeps a line only in the first batch that contains it.

    Runs are persisted as tables in `schema`, so a later session can resume from the same index.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")
        self.spark = spark
        self.schema = schema
        self.min_documents = min_documents
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._written = set()

    def runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first."""
        pattern = re.compile(
            rf".*\.lines_in_{self.min_documents}_batches_(\d+)_to_(\d+)_level_(\d+)"
        )
        matches = filter(
            None, map(pattern.fullmatch, tables.list_tables(self.spark, self.schema))
        )
        runs = [Run(*map(int, match.groups()), match.string) for match in matches]
        return sorted(
            r
            for r in runs
            if not any(o.level > r.level and o.first <= r.first <= o.last for o in runs)
        )

    def add(
        self,
        docs: DataFrame,
        batch: int,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Add a batch's line counts to the index. Batch numbers must increase; replayed batches are ignored."""
        self._add_lines(_hash_lines(docs, id_column, text_column), batch)

    def strip(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove lines currently indexed as repeated. See `drop_repeated_lines` for the output format."""
        positions_df = materialize(
            self._dropped(_hash_lines(docs, id_column, text_column)), "dropped-lines"
        )
        return _remove_lines(docs, positions_df, id_column, text_column)

    def _add_lines(self, lines_df: DataFrame, batch: int) -> None:
        runs = self.runs()
        if runs and batch <= runs[-1].last:
            return
        doc_count = count_distinct(struct("document.id")).alias("documents")
        counts_df = (
            lines_df.groupBy("hash").agg(doc_count).repartition(self.buckets, "hash")
        )
        for run in runs:
            counts_df = counts_df.join(
                self._repeated(self._read(run)).hint("merge"), "hash", "left_anti"
            )
        runs.append(self._write(counts_df, batch, batch, 0))

        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.fanout
        ):
            compacted = self._write(
                self._merged(level_runs),
                level_runs[0].first,
                level_runs[-1].last,
                level_runs[0].level + 1,
            )
            runs = [*runs[: -len(level_runs)], compacted]
            # Superseded runs from earlier sessions are left for their owner to drop; `runs()` ignores them.
            for table in self._written.intersection(run.table for run in level_runs):
                tables.drop(self.spark, table)

    def _dropped(self, lines_df: DataFrame) -> DataFrame:
        """Return the `positions` of repeated lines for each `document` that has any."""
        repeated_df = materialize_compactly(
            self._repeated(self._merged(self.runs())), "repeated-lines"
        )
        matched_df = lines_df.join(repeated_df, "hash", "left_semi")
        return matched_df.groupBy("document").agg(
            collect_set("position").alias("positions")
        )

    def _repeated(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.where(col("documents") >= self.min_documents).select("hash")

    def _merged(self, runs: list[Run]) -> DataFrame:
        def merge_counts(merged_df: DataFrame, run_df: DataFrame) -> DataFrame:
            joined_df = merged_df.join(
                run_df.toDF("hash", "more").hint("merge"), "hash", "full"
            )
            return joined_df.select(
                "hash",
                (zeroifnull("documents") + zeroifnull("more")).alias("documents"),
            )

        # Merge newest first so that the large, older runs are read in place without a shuffle.
        run_dfs = [self._read(run) for run in reversed(runs)]
        return reduce(
            merge_counts,
            run_dfs
            or [tables.from_rows(self.spark, [], "hash binary, documents bigint")],
        )

    def _read(self, run: Run) -> DataFrame:
        return self.spark.table(quote_identifier(run.table))

    def _write(
        self, counts_df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        table = f"{self.schema}.lines_in_{self.min_documents}_batches_{first_batch}_to_{last_batch}_level_{level}"
        # Each task writes one file per bucket it holds, so cap the task count in case a join repartitioned the rows.
        writer = counts_df.coalesce(self.buckets).write.format("parquet")
        writer.bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(
            quote_identifier(table)
        )
        self._written.add(table)
        return Run(first_batch, last_batch, level, table)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    batches: int = 4,
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents, as counted by `LineIndex`.

    Returns every input row with its remaining lines joined by line feeds, and adds or replaces
    `n_lines` (the original line count) and `n_dropped`. A null or empty text counts as one blank
    line and is left unchanged. Documents are added to a scratch index in `batches` batches, which
    bounds the size of each shuffle without affecting the result.
    """
    spark = docs.sparkSession

    def find_repeated_positions() -> DataFrame:
        lines_df = _hash_lines(docs, id_column, text_column)
        lines_df = materialize(
            lines_df.withColumn("batch", pmod(xxhash64("document.id"), batches)),
            "lines",
            "batch",
        )
        index = LineIndex(
            spark,
            create_scratch_schema(spark),
            min_documents,
            buckets=estimate_partition_count(lines_df, 8 * MIB),
        )
        for batch in range(batches):
            index._add_lines(lines_df.where(col("batch") == batch), batch)
        return index._dropped(lines_df)

    return _remove_lines(
        docs,
        materialize_job_result(spark, "dropped-lines", find_repeated_positions),
        id_column,
        text_column,
    )


def line_key(line: Column) -> Column:
    """Normalize a line by trimming ASCII whitespace and lowercasing A-Z."""
    stripped = btrim(line, lit(ASCII_SPACE))
    # `lower` is many times faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(
        named(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("version"),
    ).alias("document")


def _hash_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return `(document, position, hash)` for every non-blank line, using a 128-bit hash."""
    texts_df = spread(
        docs.select(
            _document_key(id_column, text_column),
            text_or_empty(text_column).alias("text"),
        )
    )
    hashes = transform(split("text", "\n"), lambda line: unhex(md5(line_key(line))))
    lines_df = texts_df.select("document", posexplode(hashes).alias("position", "hash"))
    return lines_df.where(col("hash") != unhex(md5(lit(""))))


def _remove_lines(
    docs: DataFrame, positions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    joined_df = docs.select(packed(docs), _document_key(id_column, text_column)).join(
        positions_df, "document", "left"
    )
    text = col("row")[text_column]
    joined_df = with_column_computed_once(
        joined_df, "lines", split(coalesce(text, lit("")), "\n")
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    return unpack_row(
        joined_df,
        {
            text_column: coalesce(cleaned_text, text),
            "n_lines": size("lines").cast("bigint"),
            "n_dropped": coalesce(array_size("positions"), lit(0)).cast("bigint"),
        },
    )
