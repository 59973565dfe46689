"""Offline models, index specs and derived tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from passagework.index.corpus import Corpus
from passagework.index.spec import IndexSpec
from passagework.index.vector_index import VectorIndex
from passagework.models.lexical import HashingEmbedder
from passagework.models.rule_based import RuleBasedModel
from passagework.operators.changes import apply_changes
from passagework.operators.judgments import get_rated_pairs
from passagework.operators.partitioning import spread
from passagework.sources.datasets import STORED_DIMENSION, load
from passagework.sources.scratch import create_scratch_schema

MODEL = RuleBasedModel()
EMBEDDER = HashingEmbedder()

VECTOR_INDEX_SPEC = IndexSpec.of_vectors(
    "passages", "id", "embedding", STORED_DIMENSION
)
APPROXIMATE_INDEX_SPEC = IndexSpec.of_vectors(
    "passages", "id", "embedding", STORED_DIMENSION, approximate=True
)
TEXT_INDEX_SPEC = IndexSpec.of_texts("passages", "id", "content", EMBEDDER)
PASSAGE_COLUMNS = ("pdf_name", "dept", "content", "embedding")

# Cap the size because the offline model ships the product names to every task. A real model would not need the list.
_MAX_CATALOGUE_SIZE = 200_000


def build_catalogue_model(products: DataFrame) -> RuleBasedModel:
    """Build an offline model that recognizes the product names in a catalogue."""
    rows = products.select("product_id", "product_name").take(_MAX_CATALOGUE_SIZE + 1)
    if len(rows) > _MAX_CATALOGUE_SIZE:
        raise ValueError(
            f"The offline model knows at most {_MAX_CATALOGUE_SIZE} products; use a hosted model"
        )
    return RuleBasedModel(tuple(row.product_name for row in sorted(rows)))


def passage_index(spark: SparkSession, data_dir: str, spec: IndexSpec) -> VectorIndex:
    """Return a persisted, up-to-date index of `passages`."""
    index = VectorIndex(spark, f"{create_scratch_schema(spark)}.passage_index")
    index.ensure(spec, load(spark, data_dir, "passages"), if_exists="sync")
    # Questions are farther from the cell centroids than passages are, so they need more probes for the same recall.
    return (
        index.calibrate(load(spark, data_dir, "question_log"), "embedding")
        if spec.approximate
        else index
    )


def passage_vectors(spark: SparkSession, data_dir: str) -> Corpus:
    """Return a corpus of the passages with valid stored embeddings, searchable without building an index."""
    return Corpus.of_vectors(
        load(spark, data_dir, "passages"), "id", "embedding", STORED_DIMENSION
    )


def load_updated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `passages` with its change feed applied."""
    return apply_changes(
        load(spark, data_dir, "passages"),
        load(spark, data_dir, "passage_changes"),
        "id",
    )


def load_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct rated question-passage pairs, inner-joined to the text and embeddings of both.

    Passages are joined last so that pairs with a skewed question key are scored across many tasks before ranking.
    """
    log = load(spark, data_dir, "question_log")
    passages = load(spark, data_dir, "passages")
    pairs = (
        get_rated_pairs(load(spark, data_dir, "judgments"))
        .join(
            log.selectExpr(
                "question_id", "question", "embedding AS question_embedding"
            ),
            "question_id",
        )
        .join(
            passages.selectExpr("id AS passage_id", "pdf_name", "content", "embedding"),
            "passage_id",
        )
    )
    return spread(pairs, "question_id", "passage_id")


def load_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews, deduplicated by `review_id`."""
    return load(spark, data_dir, "reviews").dropDuplicates(["review_id"])
