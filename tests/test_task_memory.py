"""Tests that Python tasks use bounded memory for input rows and results, regardless of input size.

All files and texts in these tests are synthetic.
"""

import tracemalloc
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagework.functions.batched import batched_udf
from passagework.index.corpus import Corpus
from passagework.index.spec import IndexSpec
from passagework.index.vector_index import VectorIndex
from passagework.models.lexical import HashingEmbedder
from passagework.operators.blocks import BROADCAST_BYTES_KEY, match_in_blocks
from passagework.operators.partitioning import MIB
from passagework.operators.substrings import _match_patterns
from passagework.session import limit_arrow_batches

SENTENCES = b"%DOC\n\f" + b" ".join(b"Sentence %d." % number for number in range(1500))


@dataclass(frozen=True)
class MemoryLimitedEmbedder(HashingEmbedder):
    """Embedder that returns 16 KiB vectors and fails once its task allocates over 12 MiB of Arrow memory."""

    dimension: int = 4096

    def open(self):
        embed = super().open()
        baseline_bytes = pa.total_allocated_bytes()

        def embed_within_limit(texts):
            if pa.total_allocated_bytes() - baseline_bytes > 12 * MIB:
                raise MemoryError("The task holds too many rows at once")
            return embed(texts)

        return embed_within_limit


@pytest.fixture
def session(spark):
    """Return a new Spark session that no operator has configured yet."""
    return spark.newSession()


def long_texts(session):
    """Return 30 MB of distinct texts in a single partition."""
    return session.range(1500, numPartitions=1).selectExpr(
        "id", "concat(id, repeat(' word', 4000)) AS text"
    )


@pytest.mark.parametrize("share_equal", [False, True])
def test_batched_udf_aligns_chunked_results_with_input_rows(spark, share_equal):
    def make_pad_fn():
        seen = set()

        def pad(texts):
            if share_equal and not seen.isdisjoint(texts):
                raise ValueError("A copy was sent again")
            seen.update(texts)
            return [text.ljust(5000) for text in texts]

        return pad

    text_expr = "CASE WHEN id % 7 = 0 OR id > 5990 THEN NULL WHEN id > 4000 THEN 'flood' ELSE string(id % 900) END"
    texts_df = spark.range(6000, numPartitions=1).selectExpr(f"{text_expr} AS text")
    padded_df = texts_df.withColumn(
        "padded", batched_udf(make_pad_fn, "string", 50, share_equal)("text")
    )
    assert padded_df.where("rtrim(padded) <=> text").count() == 6000


def test_limit_arrow_batches_preserves_configured_limit(session):
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    limit_arrow_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "32m"


def test_search_reads_large_vectors_in_bounded_batches(session):
    def get_batch_sizes(block, batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    queries_df = session.range(1).selectExpr("id AS query", "8 AS bytes")
    vector_expr = "array_repeat(float(id), 1024) AS vector"
    entries_df = session.range(5000, numPartitions=1).selectExpr(
        "id AS entry", vector_expr, "4112 AS bytes"
    )
    sizes_df = match_in_blocks(
        queries_df,
        entries_df,
        get_batch_sizes,
        StructType.fromDDL("rows bigint, bytes bigint"),
    ).rows
    row_count, max_batch_bytes = sizes_df.agg(F.sum("rows"), F.max("bytes")).first()
    assert row_count == 5000 and max_batch_bytes < 5 * MIB


def test_index_embeds_long_texts_in_bounded_batches(session, schema):
    spec = IndexSpec.of_texts("texts", "id", "text", MemoryLimitedEmbedder(dimension=8))
    index = VectorIndex(session, f"{schema}.index").create(spec, long_texts(session))
    assert index.describe().first().indexed_rows == 1500


def test_substring_search_converts_one_document_at_a_time():
    patterns = pa.table({"query": [1, 2], "text": ["399 word", "absent"]})
    documents = pa.record_batch(
        {"text": [f"{number}{' word' * 4000}" for number in range(400)]}
    )
    tracemalloc.start()
    try:
        matches = pa.Table.from_batches(_match_patterns(patterns, [documents]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches["query"].to_pylist() == [1] and peak_bytes < 2 * MIB


def test_short_text_search_does_not_buffer_all_embeddings(session):
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "id", "concat('a', id, ' b', id) AS text"
    )
    corpus = Corpus.of_texts(texts_df, "id", "text", MemoryLimitedEmbedder())
    queries_df = texts_df.where("id = 1999").toDF("query", "text")
    assert corpus.search(queries_df, "query", 1, text="text").select(
        "id", "score"
    ).collect() == [(1999, 1.0)]


def test_tiled_matching_chunks_queries_and_covers_all_pairs(session):
    def count_compared_entries(block, batches):
        entry_counts, block_bytes = (
            np.full(len(block), value)
            for value in (sum(map(len, batches)), block.nbytes)
        )
        return pa.table(
            {"query": block["query"], "met": entry_counts, "bytes": block_bytes}
        ).to_batches()

    session.conf.set(BROADCAST_BYTES_KEY, "0")
    queries_df = session.range(50_000).selectExpr(
        "id AS query", "array_repeat(float(id), 64) AS vector", "272 AS bytes"
    )
    entries_df = session.range(30).selectExpr("id AS entry", "16 AS bytes")
    output_schema = StructType.fromDDL("query bigint, met bigint, bytes bigint")
    result_df = match_in_blocks(
        queries_df, entries_df, count_compared_entries, output_schema
    ).rows
    assert (
        result_df.groupBy("query")
        .agg(F.sum("met").alias("met"))
        .where("met = 30")
        .count()
        == 50_000
    )
    assert result_df.agg(F.max("bytes")).first()[0] < 5 * MIB
