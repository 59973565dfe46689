from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from passagework.llm.inputs import SCHEMAS
from passagework.sources.scratch import materialize
from passagework.sources.tables import from_rows
from tests.llm.support import random_words

FOOTER = "all rights reserved"


def make_synthetic_corpus():
    texts = [
        " ".join(random_words(150, seed)) + (f"\n{FOOTER}" if seed < 12 else "")
        for seed in range(30)
    ]
    texts += [
        None,
        "",
        "404 - 500",
        "Это совсем другой язык",
        FOOTER,
        texts[20],
        f"{texts[21]} ka",
    ]
    texts += [" ".join(random_words(20_000, 99))]
    docs = [
        (
            doc_id,
            text,
            "xx" if doc_id < 25 else None,
            (None, "a", "b")[doc_id % 3],
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    return [*docs, docs[22], (None, " ".join(random_words(150, 100)), None, "a", None)]


def test_each_stage_processes_previous_stage_output(spark, pieces):
    conflicting_columns = dict.fromkeys(
        ["score", "rest", "row", "n_dropped", "position", "file"], lit("mine")
    )
    docs_df = from_rows(
        spark, make_synthetic_corpus(), SCHEMAS["documents"]
    ).withColumns(conflicting_columns)
    stage_outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        result_df = stage(spark, docs_df, "")
        stage_outputs[name], docs_df = result_df.collect(), materialize(result_df, name)
        assert all(
            row[column] == "mine"
            for row in stage_outputs[name]
            for column in conflicting_columns
        )

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(30), *range(34, 38), 22, None])
    assert id_counts["language_id"] - id_counts["line_dedup"] == Counter([34])
    assert all(
        FOOTER not in row.text and row.n_chars in (None, len(row.text))
        for row in stage_outputs["line_dedup"]
    )
    assert id_counts["near_dedup"] == Counter([*range(30), 37, None])
    assert (
        id_counts["mix_sources"].keys() <= id_counts["near_dedup"].keys()
        and max(id_counts["mix_sources"].values()) == 2
    )

    sorted_rows = sorted(stage_outputs["tokenize"], key=lambda row: row.training_order)
    assert [row.training_order for row in sorted_rows] == list(range(len(sorted_rows)))
    assert [row.doc_id for row in sorted_rows] == [
        row.doc_id for row in stage_outputs["mix_sources"]
    ]
    assert [row.ids for row in sorted_rows] == pieces.open().encode(
        [row.text for row in sorted_rows]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    from_rows(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
