"""Check that trained models give valid output on any dataset and meet held-out quality targets given enough data."""

from collections import defaultdict

import numpy as np

from passagework.learning.embedder import train_embedder
from passagework.learning.sentiment import classify, train_classifier
from passagework.queries import learning
from passagework.sources.tables import from_rows
from tests.brute_force import pairwise_win_rate
from tests.support import assert_same_rows

LABELS = ("POSITIVE", "NEUTRAL", "NEGATIVE")


def test_learn_sentiment(spark, data):
    reviews = {r.review_id: r for r in data.reviews}
    rows = learning.learn_sentiment(spark, data.folder).collect()
    assert sorted(row.review_id for row in rows) == sorted(reviews)
    for row in rows:
        review = reviews[row.review_id]
        is_labelled = review.review is not None and review.hand_label in LABELS
        assert row.split == (
            ("train" if row.review_id % 5 else "test") if is_labelled else "unlabelled"
        )
        assert row.predicted in ((None,) if review.review is None else LABELS)
    assert len({(reviews[row.review_id].review, row.predicted) for row in rows}) == len(
        {r.review for r in data.reviews}
    )
    if sum(row.split == "train" for row in rows) >= 500:
        assert (
            np.mean(
                [
                    row.predicted == reviews[row.review_id].hand_label
                    for row in rows
                    if row.split == "test"
                ]
            )
            >= 0.8
        )


def test_learn_reranker(spark, data):
    question_ids = {q.question_id for q in data.question_log}
    passage_ids = {p.id for p in data.passages}
    ratings_by_pair = defaultdict(set)
    for judgment in data.judgments:
        if judgment.question_id in question_ids and judgment.passage_id in passage_ids:
            ratings_by_pair[judgment.question_id, judgment.passage_id].add(
                judgment.relevant
            )
    rows = learning.learn_reranker(spark, data.folder).collect()
    expected = [
        (*pair, "train" if pair[0] % 5 else "test", max(ratings - {None}, default=None))
        for pair, ratings in ratings_by_pair.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    rank_by_question = defaultdict(int)
    for row in sorted(rows, key=lambda row: (-row.score, row.passage_id)):
        rank_by_question[row.question_id] += 1
        assert np.isfinite(row.score) and row.rank == rank_by_question[row.question_id]
    pos_scores, neg_scores = (
        [row.score for row in rows if row.split == "test" and row.relevant == rating]
        for rating in (1, 0)
    )
    if len(pos_scores) + len(neg_scores) >= 100:
        assert pairwise_win_rate(pos_scores, neg_scores) >= 0.75


def test_learn_embedder(spark, data):
    passages = sorted(
        (p for p in data.passages if p.content is not None), key=lambda p: p.id
    )
    rows = sorted(learning.learn_embedder(spark, data.folder).collect())
    vectors = np.array([row.embedding for row in rows])
    assert [row.id for row in rows] == [p.id for p in passages]
    assert vectors.shape[1] == 64 and np.isfinite(vectors).all()
    assert len({(p.content.lower(), *v) for p, v in zip(passages, vectors)}) == len(
        {p.content.lower() for p in passages}
    )

    if len(passages) >= 500:
        named_idx = [
            i for i, passage in enumerate(passages) if passage.pdf_name is not None
        ]
        unit_vectors = vectors[named_idx] / np.maximum(
            np.linalg.norm(vectors[named_idx], axis=1, keepdims=True), 1e-30
        )
        _, doc_ids = np.unique(
            [passages[i].pdf_name for i in named_idx], return_inverse=True
        )
        cosines = unit_vectors @ unit_vectors.T
        same_doc = doc_ids[:, None] == doc_ids
        assert (
            pairwise_win_rate(
                cosines[np.triu(same_doc, 1)], cosines[np.triu(~same_doc, 1)]
            )
            >= 0.8
        )


def test_rare_term_is_learned_when_vocabulary_exceeds_slots(spark, tmp_path):
    examples = [(f"common{i % 300} common{i % 7}", "usual") for i in range(900)] + [
        ("unique", "odd")
    ]
    train_df = from_rows(
        spark, examples + [("", "odd")] * 800, "text string, label string"
    )
    [vector] = train_embedder(
        train_df, "text", str(tmp_path / "embedder"), slots=256
    ).open()(["unique"])
    assert np.linalg.norm(vector) > 0.99
    train_classifier(
        train_df,
        "text",
        "label",
        ["usual", "odd"],
        str(tmp_path / "classifier"),
        slots=256,
    )
    test_df = from_rows(spark, [("unique",), ("",)], "text string")
    assert_same_rows(
        classify(test_df, "text", str(tmp_path / "classifier")),
        [("unique", "odd"), ("", "usual")],
    )
