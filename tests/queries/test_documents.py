"""Test the chunking and ID assignment queries against pure-Python reference implementations."""

import os
import re
from bisect import bisect_right
from itertools import groupby, pairwise

import sentencepiece

from passagework.functions.text import WHITE_SPACE
from passagework.queries import documents as queries
from tests import brute_force
from tests.support import assert_same_rows


def expected_page_chunks(data):
    return [
        (doc, chunk)
        for doc in data.parsed_docs
        for chunk in brute_force.chunk_pages(brute_force.page_texts(doc.pages))
    ]


def test_chunk_recursive(spark, data):
    expected = [
        (doc.doc_path, doc.filename, doc.num_pages, *chunk)
        for doc, chunk in expected_page_chunks(data)
    ]
    assert_same_rows(queries.chunk_recursive(spark, data.folder), expected)


def test_chunk_sentences(spark, data):
    expected = [
        (doc.doc_id, position, chunk, brute_force.count_tokens(chunk))
        for doc in data.documents
        for position, chunk in enumerate(brute_force.sentence_chunks(doc.text))
    ]
    assert_same_rows(queries.chunk_sentences(spark, data.folder), expected)


def test_assign_chunk_ids(spark, data):
    rows = queries.assign_chunk_ids(spark, data.folder).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [(doc.doc_path, *chunk) for doc, chunk in expected_page_chunks(data)],
    )
    assert len({row.chunk_id for row in rows} - {None}) == len(rows)


def test_assign_identity(spark, data):
    rows = queries.assign_identity(spark, data.folder).collect()
    inserts = {
        (c.id, c.commit_version, c.pdf_name, c.content)
        for c in data.passage_changes
        if c.change_type == "insert"
    }
    assert_same_rows(
        [(row.feed_id, row.commit_version, row.pdf_name, row.content) for row in rows],
        inserts,
    )
    assert len({row.id for row in rows}) == len(rows)
    max_existing_id = max(passage.id for passage in data.passages)
    assert all(row.id > max_existing_id for row in rows)


def test_chunks_fit_model_context_window(spark, data):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    chunks = queries.chunk_model_tokens(spark, data.folder).collect()
    assert {row.doc_id for row in chunks} == {
        doc.doc_id for doc in data.documents if (doc.text or "").strip()
    }
    assert all(
        row.tokens == len(tokenizer.encode(row.content)) <= 500 for row in chunks
    )

    def count_tokens(segment):
        return len(tokenizer.encode(segment.strip(WHITE_SPACE)))

    texts = {doc.doc_id: doc.text for doc in data.documents}
    assert all(texts[row.doc_id].startswith(row.content, row.start) for row in chunks)
    for doc_id, doc_chunks in groupby(sorted(chunks), lambda row: row.doc_id):
        text, spans = texts[doc_id], [
            (row.start, row.start + len(row.content)) for row in doc_chunks
        ]
        boundaries = [
            0,
            *(match.end() for match in re.finditer(f"[.!?](?=[{WHITE_SPACE}])", text)),
            len(text),
        ]
        assert text[spans[0][0] : spans[-1][1]] == text.strip(WHITE_SPACE)
        for (start, end), (next_start, next_end) in pairwise(spans):
            idx = bisect_right(boundaries, end)
            assert start < next_start and end < next_end
            assert (
                count_tokens(text[end:next_start]) == 0
                and count_tokens(text[next_start:end]) <= 50
            )
            assert count_tokens(text[start : boundaries[idx]]) > 450
            if end != boundaries[idx - 1]:
                assert count_tokens(text[boundaries[idx - 1] : boundaries[idx]]) > 500
            elif (
                count_tokens(text[boundaries[idx - 2] : end]) <= 40
                and count_tokens(text[boundaries[idx - 2] : boundaries[idx]]) <= 450
            ):
                assert next_start < end
