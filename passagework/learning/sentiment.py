"""A lightweight text classifier that avoids one model call per row.

It uses naive Bayes on binary token features, so training only requires counting, with no iterations.
Tokens are hashed into a fixed number of slots, which bounds the model size without dropping any token.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_position, col, lit, when

from passagework.functions.text import tokens
from passagework.sources.scratch import materialize


def train_classifier(
    examples: DataFrame,
    text_column: str,
    label_column: str,
    labels: Sequence[str],
    path: str,
    slots: int = 1 << 18,
) -> None:
    """Train on rows with non-null text and a label in `labels`, and save the model to a new directory."""
    valid_examples = examples.where(
        col(text_column).isNotNull() & col(label_column).isin(*labels)
    )
    label_index = array_position(lit(list(labels)), col(label_column)) - 1
    # Add one empty-token placeholder per label so the model includes every label, even those with no examples.
    placeholders = examples.sparkSession.range(len(labels), numPartitions=1).select(
        lit([""]), "id"
    )
    training_df = valid_examples.select(
        array_distinct(tokens(col(text_column))).alias("_tokens"),
        label_index.alias("_class"),
    )
    training_df = materialize(training_df.union(placeholders), "examples")
    stages = [
        SQLTransformer(
            statement=f"SELECT *, transform(_tokens, t -> hex(crc32(t) % {slots})) AS _slots FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="_slots", outputCol="_features", vocabSize=slots, binary=True
        ),
        NaiveBayes(
            featuresCol="_features",
            labelCol="_class",
            predictionCol="_predicted",
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="_predicted", outputCol="predicted", labels=list(labels)
        ),
    ]
    Pipeline(stages=stages).fit(training_df).save(path)


def classify(df: DataFrame, text_column: str, path: str) -> DataFrame:
    """Add `predicted`, the saved model's label for each non-null text."""
    predictions = PipelineModel.load(path).transform(
        df.withColumn("_tokens", tokens(col(text_column)))
    )
    return predictions.select(
        *df.columns,
        when(col(text_column).isNotNull(), col("predicted")).alias("predicted"),
    )
