import numpy as np
from pyspark.sql.functions import lit

from passagework.llm import queries
from passagework.llm.quality import co_train, build_document_views, score_quality
from passagework.sources.tables import from_rows
from tests.llm.support import random_words

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int"


def prose(seed, count=60):
    return " ".join(random_words(count, seed))


# Generators for two kinds of synthetic low-quality text.
def shouting(seed):
    return prose(seed).upper()


def serial_numbers(seed):
    return " ".join(f"{seed % 7}{len(word)}{word[2:]}" for word in prose(seed).split())


def test_content_view_learns_unlabelled_low_quality_pattern_from_metadata(spark):
    docs = [(i, prose(i), "library") for i in range(300)]
    docs += [
        (i, (shouting if i < 400 else serial_numbers)(i), "farm")
        for i in range(300, 600)
    ]
    views = build_document_views(
        from_rows(spark, [*docs, (600, serial_numbers(600), "new")], DOCS), ["source"]
    )
    labels_df = from_rows(spark, [(i, int(i < 300)) for i in range(200, 400)], LABELS)

    def get_content_score(model):
        return score_quality(views, model).where("doc_id = 600").first().content_score

    co_trained_model = co_train(views, labels_df, rounds=2, per_round=100)
    assert get_content_score(co_train(views, labels_df, rounds=0)) > 0.5
    assert get_content_score(co_trained_model) < 0.1
    assert all(100 < count <= 202 for count in co_trained_model.pseudo_labels.values())


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = [
        (i, (shouting if i % 4 == 0 else prose)(i), None if i % 3 else "a")
        for i in range(60)
    ]
    docs += [
        (70, None, "a"),
        (71, "", None),
        (72, " \n", "a"),
        (None, prose(73), "a"),
        (74, shouting(74) * 500, "a"),
    ]
    docs += [docs[1], docs[4]]
    labels = [(i, int(i % 4 > 0)) for i in range(40)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (99, 0),
        (70, 1),
        (3, 1),
    ]
    df = from_rows(spark, docs, DOCS).withColumns(
        dict.fromkeys(["key", "content", "label", "score"], lit(0))
    )
    views = build_document_views(df, ["source"])
    rows = score_quality(
        views, co_train(views, from_rows(spark, labels, LABELS), rounds=1)
    ).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc[0]) for doc in docs
    )
    assert {row.doc_id for row in rows if row.keep} == {
        None,
        *(i for i in range(60) if i % 4),
    }
    assert all(row.score == 0 for row in rows if row.doc_id in (70, 71, 72))


def test_empty_tables_and_single_class(spark):
    views = build_document_views(from_rows(spark, [(1, prose(1), "a")], DOCS), [])
    no_labels_df = from_rows(spark, [], LABELS)
    assert score_quality(views, co_train(views, no_labels_df)).first()[:3] == (
        1,
        0.5,
        True,
    )
    assert (
        not score_quality(
            views, co_train(views, from_rows(spark, [(1, 0)], LABELS), rounds=1)
        )
        .first()
        .keep
    )
    empty_views = build_document_views(from_rows(spark, [], DOCS), ["source"])
    assert (
        score_quality(empty_views, co_train(empty_views, no_labels_df)).collect() == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, sample, table):
    labels = {row["doc_id"]: row["quality"] for row in table("labels")}
    rows = queries.score_document_quality(spark, sample.folder).collect()
    held_out = [
        (row.score, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(table("documents")) and len(held_out) > 50
    assert np.mean([(score >= 0.5) == label for score, label in held_out]) > 0.97
    assert np.mean([(score - label) ** 2 for score, label in held_out]) < 0.02
