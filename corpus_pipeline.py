"""Pipeline that transforms raw documents into token ids in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Results are
materialized as Parquet in the cluster's shared directory, so executor loss never recomputes an earlier stage.
"""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length, monotonically_increasing_id, size, when

from passagework.llm import language_id, piece_encoding
from passagework.llm.columns import named, packed, unpack_row, word_count
from passagework.llm.inputs import load, load_piece_model
from passagework.llm.line_runs import drop_repeated_lines
from passagework.llm.minhash import MinHash
from passagework.llm.near_duplicates import drop_near_duplicates
from passagework.llm.queries import standard_mix
from passagework.sources.scratch import materialize, materialize_job_result

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SCORE` for a language in the corpus's `lang` column.

    Documents whose text is null or has no letters are dropped. A document's own `lang` may be null.
    If no document is labeled, there is no training data, so all documents containing letters are kept.
    """
    model = language_id.train(docs.select("text", "lang"), load_piece_model().pieces())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_language(_pack_extra_columns(docs, "text"), model)
    return _restore_columns(
        scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE), docs, "text"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. Other documents, including null and empty ones, are unchanged.
    """
    stripped_df = drop_repeated_lines(
        _pack_extra_columns(docs, "doc_id", "text", "n_chars"), min_documents=10
    )
    is_unchanged = F.col("n_dropped") == 0
    filtered_df = stripped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    filtered_df = filtered_df.withColumn(
        "n_chars", when(is_unchanged, F.col("n_chars")).otherwise(length("text"))
    )
    return _restore_columns(filtered_df, docs, "doc_id", "text", "n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one row with the lowest id per cluster.

    Documents with no words or no id are never matched and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with `standard_mix`, sized by word count, and return them in training order.

    A document sampled twice yields two rows, and documents with no words are excluded.
    A null source is treated as a separate source.
    """
    mix = standard_mix(
        _pack_extra_columns(docs, "doc_id", "text", "source"), word_count(F.col("text"))
    )
    return _restore_columns(mix.arranged(), docs, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `training_order` (zero-based), SentencePiece `ids` and `n_tokens` columns.

    Null or empty text produces no token ids.
    """
    encoded_df = piece_encoding.encode(_with_file_order_ids(docs), load_piece_model())
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_job_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and pack the others into a `rest` struct so operators cannot overwrite them."""
    return docs.select(*required_cols, packed(docs.drop(*required_cols)).alias("rest"))


def _restore_columns(df: DataFrame, docs: DataFrame, *required_cols: str) -> DataFrame:
    """Reverse `_pack_extra_columns` and drop any columns the operator added."""
    return df.select(
        *(
            named(col) if col in required_cols else F.col("rest")[col].alias(col)
            for col in docs.columns
        )
    )


def _with_file_order_ids(docs: DataFrame) -> DataFrame:
    """Assign `training_order` by file path and row index, since a scan does not preserve file order.

    Rows not read directly from Parquet fall back to monotonically increasing, non-consecutive ids.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_df = docs.select(
            packed(docs),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("place"),
        )
    except AnalysisException:
        return docs.withColumn("training_order", monotonically_increasing_id())
    offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offsets_df = materialize(
        indexed_df.groupBy("file").count().select("file", offset.alias("start")),
        "files",
    )
    return unpack_row(
        indexed_df.join(offsets_df, "file"),
        {"training_order": F.col("start") + F.col("place")},
    )
