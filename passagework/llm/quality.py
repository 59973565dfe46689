"""A document quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

Two logistic regression models use different views of a document: its text content and its page metadata.
In each round both score the whole corpus, and each model's most confident predictions become pseudo-labels
for the other. Their calibrated log-odds are then combined, with the weaker view weighted by its relative skill.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat,
    desc,
    exp,
    lit,
    log,
    log1p,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from passagework.functions.batched import batched_udf
from passagework.llm.batches import as_bytes
from passagework.llm.columns import named, text_or_empty
from passagework.llm.fitting import minimize, sigmoid, softplus
from passagework.operators.partitioning import materialize_compactly, spread
from passagework.operators.ranking import top_k
from passagework.sources.scratch import materialize

VIEWS = ("content", "metadata")
# A view holds a few dense features (`measures`) and a set of terms, hashed to 14 bits and stored in two bytes each.
_VIEW_SCHEMA = "struct<measures: array<float>, terms: binary>"
_TERMS, _STORED_TERM = 1 << 14, ">u2"
# Maximum increase in a view's mean log loss on the calibration set for pseudo-labels to be accepted.
_LOSS_TOLERANCE = 0.01
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)


def build_document_views(
    docs: DataFrame,
    metadata_columns: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize both feature views and the `doc_id` of every row. Null or blank text gets a null `content` view.

    The content view holds the hashed words of the full text, plus character and repetition statistics.
    The metadata view holds the hashed values of `metadata_columns`, including nulls, plus page size and line count.
    """
    text = text_or_empty(text_column)
    hashes = (
        xxhash64(lit(name), named(name).cast("string")) for name in metadata_columns
    )
    terms = unhex(
        concat(lit(""), *(lpad(F.hex(pmod(value, _TERMS)), 4, "0") for value in hashes))
    )
    size_features = array(log1p(octet_length(text)), log(size(split(text, "\n")))).cast(
        "array<float>"
    )
    content_udf = batched_udf(
        lambda: lambda texts: list(map(_extract_content_features, texts)),
        _VIEW_SCHEMA,
        256,
        share_equal=True,
    )
    views = spread(docs).select(
        named(id_column).alias("doc_id"),
        content_udf(text).alias("content"),
        struct(size_features.alias("measures"), terms.alias("terms")).alias("metadata"),
    )
    return materialize(views.withColumn("key", monotonically_increasing_id()), "views")


def _extract_content_features(text: str) -> tuple[list[float], bytes] | None:
    data = text.encode()
    if not (words := data.lower().split()):
        return None
    counts, num_words = Counter(words), len(words)
    char_ratios = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(data)
    )
    repeat_counts = (
        num_words - len(counts),
        num_words - 1 - len(set(zip(words, words[1:]))),
        max(counts.values()) - 1,
        sum(map(eq, words, words[1:])),
    )
    term_mask = np.zeros(_TERMS, bool)
    term_mask[np.fromiter(map(zlib.crc32, counts), np.uint32, len(counts)) % _TERMS] = (
        True
    )
    features = [
        *char_ratios.tolist(),
        *(count / num_words for count in repeat_counts),
        math.log(len(data) / num_words),
    ]
    return features, np.flatnonzero(term_mask).astype(_STORED_TERM).tobytes()


class _DesignMatrix:
    """Sparse design matrix for one view: standardised dense features, a bias, and L2-normalized term indicators."""

    def __init__(
        self, view: pa.StructArray, scaling: tuple[np.ndarray, np.ndarray] | None = None
    ):
        features = (
            view.field("measures")
            .flatten()
            .to_numpy()
            .reshape(len(view), -1)
            .astype(float)
        )
        self.scaling = mean, std = scaling or (
            features.mean(axis=0),
            features.std(axis=0) + 0.01,
        )
        self.dense = np.column_stack(
            [np.clip((features - mean) / std, -8, 8), np.full(len(view), 3.0)]
        )
        packed_terms = as_bytes(view.field("terms"))
        self.terms = np.frombuffer(b"".join(packed_terms), _STORED_TERM).astype(np.intp)
        self.counts = (
            np.fromiter(map(len, packed_terms), np.intp, len(packed_terms)) // 2
        )
        self.norms = np.sqrt(np.maximum(self.counts, 1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(weights.take(self.terms), 0), self.counts.cumsum() - self.counts
        )
        return sums * (self.counts > 0) / self.norms + self.dense @ weights[_TERMS:]

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        term_gradient = np.bincount(
            self.terms, np.repeat(errors / self.norms, self.counts), _TERMS
        )
        return np.append(term_gradient, errors @ self.dense)


@dataclass(frozen=True)
class ViewModel:
    """A logistic regression model for one view, with its Platt scaling (Platt, 1999) and calibrated mean log loss."""

    scaling: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    loss: float = 0.0

    @classmethod
    def fit(
        cls, view: str, train_set: pa.Table, calibration_set: pa.Table
    ) -> "ViewModel":
        """Fit on `train_set` and calibrate on `calibration_set`. Regularization limits the adjustment on small sets."""
        design = _DesignMatrix(train_set[view].combine_chunks())
        labels = train_set["label"].to_numpy()

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            total, errors = _log_loss(design.times(weights), labels)
            return total, design.transposed_times(errors)

        weights = minimize(loss, _TERMS + design.dense.shape[1], penalty=1.0, steps=40)
        if not calibration_set.num_rows:
            return cls(design.scaling, weights)
        margins = _DesignMatrix(
            calibration_set[view].combine_chunks(), design.scaling
        ).times(weights)

        def calibration_loss(delta: np.ndarray) -> tuple[float, np.ndarray]:
            total, errors = _log_loss(
                (1 + delta[0]) * margins + delta[1], calibration_set["label"].to_numpy()
            )
            return total, np.array([errors @ margins, errors.sum()])

        delta = minimize(calibration_loss, 2, penalty=1.0)
        return cls(
            design.scaling,
            weights,
            1 + delta[0],
            delta[1],
            calibration_loss(delta)[0] / len(margins),
        )

    def log_odds(self, view: pa.StructArray) -> np.ndarray:
        """Return the calibrated log-odds that each document is high quality."""
        return (
            self.slope * _DesignMatrix(view, self.scaling).times(self.weights)
            + self.intercept
        )


@dataclass(frozen=True)
class QualityModel:
    """The per-view models, the prior log-odds of a positive label, and each view's count of accepted pseudo-labels."""

    views: dict[str, ViewModel]
    prior: float
    pseudo_labels: dict[str, int]

    def trust(self) -> dict[str, float]:
        """Return each view's weight: its log loss reduction from a prior-only baseline, relative to the best view."""
        baseline_loss = softplus(self.prior) - sigmoid(self.prior) * self.prior
        gains = {
            view: max(baseline_loss - model.loss, 1e-9)
            for view, model in self.views.items()
        }
        return {view: float(gain / max(gains.values())) for view, gain in gains.items()}


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    max_labelled: int = 4000,
    rounds: int = 3,
    per_round: int = 300,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Train a quality model on the output of `build_document_views` and binary labels (1 is good, 0 is bad).

    Uses a hash sample of at most `max_labelled` labelled documents, with a quarter held out for
    calibration. In round r, each view is retrained with pseudo-labels for the `r * per_round`
    remaining documents that the other view predicts most confidently, stratified by class and subject
    to `min_confidence`. The update is rejected if calibration loss rises beyond a small tolerance, so
    a weak view cannot degrade a strong one. Null and conflicting labels, and labels for unknown or
    blank documents, are ignored. Without any labels, every non-blank text scores 0.5.
    """
    non_blank = views.where(col("content").isNotNull())
    labelled_keys = _sample_labelled_keys(
        non_blank, labels, label_column, id_column, max_labelled
    )
    labelled = _collect_views(non_blank, labelled_keys)
    if not labelled.num_rows:
        return QualityModel({}, 0.0, {})
    is_calibration = np.arange(labelled.num_rows) % 4 == 3
    train_set = labelled.filter(~is_calibration)
    calibration_set = labelled.filter(is_calibration)
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (labelled.num_rows + 2)

    models = {view: ViewModel.fit(view, train_set, calibration_set) for view in VIEWS}
    unlabelled = non_blank.join(broadcast(labelled_keys), "key", "left_anti")
    accepted_counts = dict.fromkeys(VIEWS, 0)
    for round_num in range(1, rounds + 1):
        pseudo_labelled = _collect_views(
            non_blank,
            _select_pseudo_labels(
                unlabelled, models, round_num * per_round, positive_rate, min_confidence
            ),
        )
        for view in VIEWS:
            teacher_examples = pseudo_labelled.filter(pc.field("teacher") != view)
            candidate = ViewModel.fit(
                view,
                pa.concat_tables(
                    [train_set, teacher_examples], promote_options="default"
                ),
                calibration_set,
            )
            if candidate.loss <= models[view].loss + _LOSS_TOLERANCE:
                models[view], accepted_counts[view] = (
                    candidate,
                    teacher_examples.num_rows,
                )
    return QualityModel(
        models, math.log(positive_rate / (1 - positive_rate)), accepted_counts
    )


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, probability of being high quality (`score`), `keep` flag and per-view probabilities.

    Null or blank text scores 0. The threshold is inclusive.
    """
    logits = {
        view: _log_odds(model.views[view], view) if model.views else lit(0.0)
        for view in VIEWS
    }
    scored = views.select(
        "doc_id",
        col("content").isNull().alias("blank"),
        *(logits[v].alias(v) for v in VIEWS),
    )

    def to_probability(log_odds: Column) -> Column:
        return when(col("blank"), 0.0).otherwise(F.round(1 / (1 + exp(-log_odds)), 6))

    contributions = (
        weight * (col(view) - model.prior) for view, weight in model.trust().items()
    )
    score = to_probability(sum(contributions, lit(model.prior)))
    view_scores = (to_probability(col(view)).alias(f"{view}_score") for view in VIEWS)
    return scored.select(
        "doc_id", score.alias("score"), (score >= threshold).alias("keep"), *view_scores
    )


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    return (softplus(log_odds) - labels * log_odds).sum(), sigmoid(log_odds) - labels


def _log_odds(model: ViewModel, view: str) -> Column:
    def score_batch(views: pa.Array) -> pa.Array:
        is_valid = views.is_valid().to_numpy(zero_copy_only=False)
        logits = np.zeros(len(views))
        if is_valid.any():
            logits[is_valid] = model.log_odds(views.filter(is_valid))
        return pa.array(logits)

    return arrow_udf(score_batch, "double").asNondeterministic()(view)


def _sample_labelled_keys(
    views: DataFrame, labels: DataFrame, label_column: str, id_column: str, limit: int
) -> DataFrame:
    """Return `(key, label, rank)` for a hash sample of at most `limit` documents with consistent labels."""
    label = (named(label_column).cast("double") >= 0.5).cast("int")
    by_document = labels.groupBy(named(id_column).alias("doc_id"))
    label_bounds = by_document.agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    doc_keys = views.groupBy("doc_id").agg(F.min("key").alias("key"))
    valid_labels = label_bounds.where(col("label") == col("most")).join(
        doc_keys, "doc_id"
    )
    sample = (
        valid_labels.select("key", "label", xxhash64("doc_id").alias("rank"))
        .orderBy("rank")
        .limit(limit)
    )
    return materialize(sample, "labelled")


def _select_pseudo_labels(
    views: DataFrame,
    models: dict[str, ViewModel],
    quota: int,
    positive_rate: float,
    min_confidence: float,
) -> DataFrame:
    """Return `(key, teacher, label, rank)` for each view's most confident predictions, up to about `quota` per view."""
    scored = views.select(
        "key", "doc_id", *(_log_odds(models[view], view).alias(view) for view in VIEWS)
    )
    min_log_odds = math.log(min_confidence / (1 - min_confidence))
    predictions = scored.unpivot(["key", "doc_id"], list(VIEWS), "teacher", "odds")
    predictions = predictions.where(F.abs("odds") >= min_log_odds).withColumn(
        "label", (col("odds") > 0).cast("int")
    )
    ranked = top_k(
        predictions,
        ["teacher", "label"],
        [desc(F.round(F.abs("odds"), 9)), xxhash64("doc_id"), "key"],
        quota,
    )
    class_fraction = when(col("label") == 1, positive_rate).otherwise(1 - positive_rate)
    ranked = ranked.where(col("rank") <= ceil(class_fraction * quota))
    return materialize_compactly(
        ranked.select("key", "teacher", "label", "rank"), "pseudo-labels"
    )


def _collect_views(views: DataFrame, selected_keys: DataFrame) -> pa.Table:
    """Collect the views for a bounded set of `selected_keys` to the driver, sorted by label and rank."""
    rows = views.join(broadcast(selected_keys), "key").drop("key", "doc_id").toArrow()
    return rows.sort_by([("label", "ascending"), ("rank", "ascending")]).drop_columns(
        "rank"
    )
