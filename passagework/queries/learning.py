"""Queries that train and save small models, then reload them for inference.

IDs divisible by five are held out as a test set, so the results show performance on unseen data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from passagework.index.corpus import with_embedding
from passagework.learning.embedder import train_embedder
from passagework.learning.reranker import (
    score_pairs,
    train_reranker,
    with_pair_features,
)
from passagework.learning.sentiment import classify, train_classifier
from passagework.operators.partitioning import spread
from passagework.operators.ranking import rank_all
from passagework.plans.reviews import SENTIMENTS
from passagework.queries.inputs import load_judged_pairs
from passagework.sources.datasets import STORED_DIMENSION, load
from passagework.sources.scratch import materialize, new_scratch_path


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on hand-labelled reviews and predict a label for every review."""
    is_labelled = col("review").isNotNull() & col("hand_label").isin(*SENTIMENTS)
    split = when(is_labelled, _train_test_split("review_id")).otherwise("unlabelled")
    reviews = load(spark, data_dir, "reviews").withColumn("split", split)
    path = new_scratch_path(spark, "sentiment-model")
    train_df = reviews.where("split = 'train'").dropDuplicates(["review_id"])
    train_classifier(train_df, "review", "hand_label", SENTIMENTS, path)
    return classify(reviews.dropDuplicates(["review_id"]), "review", path).select(
        "review_id", "split", "predicted"
    )


def learn_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reranker on human ratings and rank each question's candidate passages."""
    features = with_pair_features(load_judged_pairs(spark, data_dir), STORED_DIMENSION)
    columns = (
        "question_id",
        "passage_id",
        _train_test_split("question_id").alias("split"),
        "relevant",
        "features",
    )
    pairs = materialize(features.select(*columns), "features")
    path = new_scratch_path(spark, "reranker")
    train_reranker(pairs.where("split = 'train'"), path)
    return rank_all(
        score_pairs(pairs, path), "question_id", [desc("score"), "passage_id"]
    )


def learn_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding model on the passage text and use it to embed each passage."""
    passages = load(spark, data_dir, "passages").dropna(subset="content")
    embedder = train_embedder(passages, "content", new_scratch_path(spark, "embedder"))
    return with_embedding(spread(passages, "id"), "content", embedder).select(
        "id", "embedding"
    )


def _train_test_split(key: str) -> Column:
    return when(col(key) % 5 == 0, "test").otherwise("train")
