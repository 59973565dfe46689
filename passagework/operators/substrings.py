"""Exact multi-pattern substring search over a corpus."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from passagework.operators.blocks import match_in_blocks

# An automaton uses far more memory than the text it is built from.
_BYTES_PER_CHARACTER = 16


def find_matching_patterns(
    needles: DataFrame,
    pattern_id_col: str,
    corpus_df: DataFrame,
    document_id_col: str,
    text_col: str = "text",
) -> DataFrame:
    """Return the IDs of the patterns in `needles` that occur in at least one document.

    Each block of patterns uses one Aho-Corasick automaton, which scans each document once regardless of pattern count.
    """
    row_bytes = octet_length(text_col).cast("bigint") + 16
    queries_df = needles.select(
        col(pattern_id_col).alias("query"),
        col(text_col).alias("text"),
        row_bytes.alias("bytes"),
    )
    queries_df = queries_df.dropna().withColumn(
        "bytes", col("bytes") * _BYTES_PER_CHARACTER
    )
    entries_df = corpus_df.select(
        col(document_id_col).alias("entry"),
        col(text_col).alias("text"),
        row_bytes.alias("bytes"),
    )
    matches = match_in_blocks(
        queries_df,
        entries_df.dropna(),
        _match_patterns,
        queries_df.select("query").schema,
    )
    return matches.rows.distinct().toDF(pattern_id_col)


def _match_patterns(
    needles: pa.Table, documents: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for pattern in needles["text"].to_pylist():
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()

    matched_patterns = set()
    for batch in documents:
        for document in batch["text"]:
            # The empty string matches every document but cannot be stored in the automaton.
            matched_patterns.add("")
            if len(automaton):
                matched_patterns.update(
                    pattern for _, pattern in automaton.iter(document.as_py())
                )
    is_matched = pc.is_in(
        needles["text"], pa.array(list(matched_patterns), needles["text"].type)
    )
    yield from needles.filter(is_matched).select(["query"]).to_batches()
