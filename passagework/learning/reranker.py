"""A reranker learned from people's ratings: logistic regression over how a question and a passage agree."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    exp,
    lit,
    log1p,
    size,
    when,
)

from passagework.functions import vectors
from passagework.functions.text import tokens
from passagework.operators.partitioning import (
    MIB,
    estimate_input_bytes,
    estimate_partition_count,
)
from passagework.sources import tables

# Features and label of a pair that agrees fully and of one that shares nothing. With these two the
# model is defined even where ratings are missing or all alike.
_SEED_EXAMPLES = [
    ([1.0, 1.0, 0.9, 0.9, 2.0, 2.0], 1.0),
    ([0.0, 1.0, 0.0, 0.0, 2.0, 2.0], 0.0),
]


def with_pair_features(pairs: DataFrame, dimension: int) -> DataFrame:
    """Replace `question, question_embedding, content, embedding`, each possibly null or invalid, by `features`."""
    asked = col("question_embedding")
    offered = col("embedding")
    comparable = vectors.is_valid(asked, dimension) & vectors.is_valid(
        offered, dimension
    )
    question = size("question")
    passage = size("content")
    shared = size(array_intersect("question", "content"))
    features = array(
        when(comparable, vectors.cosine(asked, offered)).otherwise(0.0),
        comparable.cast("double"),
        shared / (question + 1),
        shared / (passage + 1),
        log1p(question),
        log1p(passage),
    )
    token_sets = pairs.withColumns(
        {text: array_distinct(tokens(col(text))) for text in ("question", "content")}
    )
    return token_sets.withColumn("features", features).drop(
        "question", "question_embedding", "content", "embedding"
    )


def train_reranker(pairs: DataFrame, path: str) -> None:
    """Learn from the `features` of the pairs whose `relevant` is rated, and save the model to a new folder."""
    rated = pairs.select(
        "features", (col("relevant") > 0).cast("double").alias("label")
    ).dropna()
    examples = rated.union(
        tables.from_rows(
            pairs.sparkSession, _SEED_EXAMPLES, "features array<double>, label double"
        )
    )
    training = examples.withColumn("features", array_to_vector(col("features")))
    # Every iteration is a job, so a small training set is kept to a few tasks.
    training = training.coalesce(
        min(
            1 + estimate_input_bytes(training) // (16 * MIB),
            estimate_partition_count(training, 128 * MIB),
        )
    )
    LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4, family="binomial").fit(
        training
    ).save(path)


def score_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Replace `features` by `score`: the saved model's probability that the passage is relevant."""
    model = LogisticRegressionModel.load(path)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return pairs.withColumn(
        "score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    ).drop("features")
