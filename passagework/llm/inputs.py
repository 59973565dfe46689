"""Loaders for the input tables and tokenizer used by the built-in corpus queries."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from passagework.llm.piece_encoding import PieceModel

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece SentencePiece model from `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
