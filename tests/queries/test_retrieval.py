"""Test the embedding, approximate search and RAG queries against exhaustive search."""

import math
from collections import defaultdict

import numpy as np

from passagework.queries import answers, indexes, search
from tests import brute_force
from tests.brute_force import Ranker, embed, is_valid
from tests.support import assert_same_rows


def build_passage_ranker(passages):
    return Ranker(
        {
            passage.id: passage.embedding
            for passage in passages
            if is_valid(passage.embedding)
        }
    )


def retrieve_and_rerank(ranker, contents, question, fetch_k=10, top_k=2):
    if question.question is None or not is_valid(question.embedding):
        return []
    candidates = [key for key, _ in ranker.best(question.embedding, fetch_k)]
    return sorted(
        candidates,
        key=lambda key: -brute_force.jaccard_similarity(
            question.question, contents[key]
        ),
    )[:top_k]


def assert_high_recall(
    hits_df, questions, passages, k, is_allowed=lambda question, passage: True
):
    """Assert that each question's hits are complete, sorted and correctly scored, and overall recall@k is >= 0.9."""
    by_question = defaultdict(list)
    by_id = {p.id: p for p in passages}
    ranker = build_passage_ranker(passages)
    for hit in sorted(hits_df.collect()):
        by_question[hit.question_id].append(hit)
    correct_hits = total_hits = 0
    for question in (
        question for question in questions if is_valid(question.embedding)
    ):
        true_scores = {
            key: score
            for key, score in ranker.best(question.embedding)
            if is_allowed(question, by_id[key])
        }
        hits = by_question.pop(question.question_id, [])
        assert [hit.rank for hit in hits] == list(
            range(1, min(k, len(true_scores)) + 1)
        )
        assert [(-hit.score, hit.id) for hit in hits] == sorted(
            {(-true_scores[hit.id], hit.id) for hit in hits}
        )
        correct_hits += sum(
            hit.score >= list(true_scores.values())[len(hits) - 1] for hit in hits
        )
        total_hits += len(hits)
    assert not by_question
    assert correct_hits >= 0.9 * total_hits


def test_embed_chunks(spark, data):
    expected = [
        (p.id, None if p.content is None else embed(p.content)) for p in data.passages
    ]
    assert_same_rows(indexes.embed_chunks(spark, data.folder), expected)


def test_index_from_text(spark, data):
    expected = [
        (p.id, p.pdf_name, p.dept, p.content, embed(p.content))
        for p in data.passages
        if p.content is not None
    ]
    assert_same_rows(indexes.index_from_text(spark, data.folder), expected)


def test_embed_queries(spark, data):
    expected = [
        (q.question_id, None if q.question is None else embed(q.question))
        for q in data.question_log
    ]
    assert_same_rows(indexes.embed_queries(spark, data.folder), expected)


def test_search_recall(spark, data):
    probes, query_counts, recalls, scanned = map(
        list, zip(*sorted(search.search_recall(spark, data.folder).collect()))
    )
    assert probes == [1, 4, 16, 64] and set(query_counts) == {
        sum(is_valid(q.embedding) for q in data.questions)
    }
    assert recalls == sorted(recalls) and scanned == sorted(scanned)
    assert all(
        0 < scan_fraction <= recall <= 1
        for scan_fraction, recall in zip(scanned, recalls)
    )


def test_index_sync(spark, data):
    old_contents = {passage.id: passage.content for passage in data.passages}
    expected = [
        (
            p.id,
            p.pdf_name,
            p.dept,
            p.content,
            embed(p.content),
            old_contents.get(p.id) != p.content,
        )
        for p in brute_force.apply_changes(data.passages, data.passage_changes).values()
        if p.content is not None
    ]
    assert_same_rows(indexes.index_sync(spark, data.folder), expected)


def test_index_train_cells(spark, data):
    vectors = {
        p.id: p.embedding
        for p in data.passages
        if is_valid(p.embedding) and any(p.embedding)
    }
    rows = sorted(indexes.index_train_cells(spark, data.folder).collect())
    assert [row.id for row in rows] == sorted(vectors)

    unit_vectors = np.array(
        [vectors[row.id] / np.linalg.norm(vectors[row.id]) for row in rows]
    )
    cells = np.array([row.cell for row in rows])
    num_cells = math.ceil(math.sqrt(len(rows)))
    centroids = {cell: unit_vectors[cells == cell].mean(axis=0) for cell in set(cells)}
    assigned_distances = np.linalg.norm(
        unit_vectors - [centroids[cell] for cell in cells], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(unit_vectors - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert set(cells) <= set(range(num_cells)) and len(centroids) >= 0.8 * num_cells
    assert np.mean(assigned_distances <= min_distances + 1e-12) >= 0.95
    assert len({(tuple(vectors[row.id]), row.cell) for row in rows}) == len(
        set(map(tuple, vectors.values()))
    )


def test_search_approximate(spark, data):
    assert_high_recall(
        search.search_approximate(spark, data.folder),
        data.question_log,
        data.passages,
        10,
    )


def test_search_approximate_filtered(spark, data):
    def is_allowed(question, passage):
        return passage.dept is not None and passage.dept in (
            "shared-services",
            question.dept,
        )

    hits_df = search.search_approximate_filtered(spark, data.folder)
    assert_high_recall(hits_df, data.question_log, data.passages, 5, is_allowed)


def test_search_approximate_after_sync(spark, data):
    passages = brute_force.apply_changes(data.passages, data.passage_changes).values()
    assert_high_recall(
        search.search_approximate_after_sync(spark, data.folder),
        data.question_log,
        passages,
        10,
    )


def test_chunk_table_to_retriever(spark, data):
    chunks = {
        (doc.doc_path, page, position): text
        for doc in data.parsed_docs
        for page, position, text in brute_force.chunk_pages(
            brute_force.page_texts(doc.pages)
        )
    }
    ranker = Ranker({key: embed(text) for key, text in chunks.items()})
    questions = [
        question for question in data.questions if question.question is not None
    ]
    expected = [
        (q.query_id, *key, chunks[key], score)
        for q in questions
        for key, score in ranker.best(embed(q.question), 1)
    ]
    rows = search.chunk_table_to_retriever(spark, data.folder).collect()
    assert_same_rows([(row[0], *row[2:]) for row in rows], expected)
    assert (
        len({row.chunk_id for row in rows} - {None})
        == len({row[1:5] for row in rows})
        == len({row[2:5] for row in rows})
    )


def test_rag_chain_save_load(spark, data):
    ranker = build_passage_ranker(data.passages)
    contents = {p.id: p.content for p in data.passages}
    expected = []
    for version, retrieval_limits in ((1, (5, 3)), (2, (10, 2))):
        for question in data.questions:
            passage_ids = retrieve_and_rerank(
                ranker, contents, question, *retrieval_limits
            )
            prompt = brute_force.build_tagged_prompt(
                question.question, map(contents.get, passage_ids)
            )
            expected.append(
                (version, question.query_id, passage_ids, prompt, prompt is None)
            )
    rows = answers.rag_chain_save_load(spark, data.folder).collect()
    assert_same_rows([(*row[:-1], row.answer is None) for row in rows], expected)


def test_rag_answer_bulk(spark, data):
    ranker = build_passage_ranker(data.passages)
    contents = {p.id: p.content for p in data.passages}
    rows = sorted(answers.rag_answer_bulk(spark, data.folder).collect())
    matched = total = 0
    for row, question in zip(
        rows, sorted(data.question_log, key=lambda q: q.question_id), strict=True
    ):
        expected_ids = retrieve_and_rerank(ranker, contents, question)
        assert row.question_id == question.question_id and len(
            set(row.passage_ids)
        ) == len(expected_ids)
        assert row.prompt == brute_force.build_tagged_prompt(
            question.question, map(contents.get, row.passage_ids)
        )
        assert (row.answer is None) == (row.prompt is None)
        matched = matched + len(set(expected_ids) & set(row.passage_ids))
        total = total + len(expected_ids)
    assert matched >= 0.8 * total


def test_rag_grade_answers(spark, data):
    rows = answers.rag_grade_answers(spark, data.folder).collect()
    assert sorted(row.query_id for row in rows) == sorted(
        question.query_id for question in data.questions
    )
    graded = [row for row in rows if row.question is not None]
    assert all(
        row.relevance is None and row.faithfulness is None
        for row in rows
        if row.question is None
    )
    assert all(1 <= row.relevance <= 5 for row in graded)
    # The offline model answers by quoting its context.
    assert all(
        row.faithfulness == 5 for row in graded if brute_force.tokens(row.answer)
    )
    passed = (
        min(np.mean([[row.relevance, row.faithfulness] for row in graded], axis=0)) >= 3
    )
    assert {row.registered_version for row in rows} == {1 if passed else None}


def test_compare_chunkers(spark, data):
    texts = {doc.doc_id: doc.text for doc in data.documents if doc.text is not None}
    items = [
        item.text
        for item in data.benchmark
        if any(item.text in text for text in texts.values())
    ]
    expected = []
    for name, split in (
        ("characters", brute_force.character_chunks),
        ("sentences", brute_force.sentence_chunks),
    ):
        ranker = Ranker(
            {
                (key, i): embed(chunk)
                for key, text in texts.items()
                for i, chunk in enumerate(split(text))
            }
        )
        reciprocal_ranks = [
            max(
                (
                    1 / rank
                    for rank, ((key, _), _) in enumerate(ranker.best(embed(item), 5), 1)
                    if item in texts[key]
                ),
                default=0,
            )
            for item in items
        ]
        metrics = (
            (
                float(np.mean(np.sign(reciprocal_ranks))),
                float(np.mean(reciprocal_ranks)),
            )
            if items
            else (None, None)
        )
        expected.append((name, len(ranker.keys), len(items), *metrics))
    assert_same_rows(answers.compare_chunkers(spark, data.folder), expected)
