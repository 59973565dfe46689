from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm import queries
from passagework.llm.piece_encoding import PieceModel, decode, encode, split_chunks
from passagework.sources.tables import from_rows
from tests.llm.support import random_words
from tests.support import assert_same_rows, note, read_recorded_calls

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces   and more" + " " * 40 + "x" + " " * 33,
    "▁marked ▁ ▁▁words▁",
    "tabs\tand\r\nlines\n\n;\r \r",
    "<s> </s> <unk> <0x41> \x00 �",
    "日本語のテキスト 🙂🙂 ﬁ é \xa0",
    "ab" * 20_000,
    " ".join(random_words(30_000, 0)),
]


@dataclass(frozen=True)
class SegmenterSpy(PieceModel):
    """A PieceModel that records every chunk it segments."""

    folder: str = ""

    def open(self):
        processor = super().open()
        original_encode = processor.encode

        def record_and_encode(chunks):
            note(self.folder, [chunk.decode() for chunk in chunks])
            return original_encode(chunks)

        processor.encode = record_and_encode
        return processor


@given(st.lists(st.none() | st.text("ab ▁\né")))
def test_chunks_reconstruct_normalized_text_and_respect_word_boundaries(texts):
    for text, chunks in zip(
        texts, split_chunks(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert "".join(chunks) == (f" {text}".replace("▁", " ") if text else "")
        assert all(" " not in chunk.lstrip(" ") for chunk in chunks)
        assert all(chunk.strip(" ") for chunk in chunks[:-1])


@pytest.mark.parametrize("block_bytes", [500, 1 << 25])
def test_encode_and_decode_match_sentencepiece(spark, pieces, block_bytes):
    processor = pieces.open()
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(random_words(20, seed)) for seed in range(200)
    ]
    schema = "text string, part int, ids string, c0 array<int>"
    docs_df = from_rows(spark, [(text, None, "old", [1]) for text in texts], schema)
    encoded_df = encode(docs_df, pieces, block_bytes=block_bytes)
    expected = [
        (text, None, [1], ids := processor.encode(text or ""), processor.decode(ids))
        for text in texts
    ]
    assert_same_rows(encoded_df.withColumn("decoded", decode("ids", pieces)), expected)


def test_each_distinct_chunk_is_segmented_once_per_corpus(spark, pieces, tmp_path):
    texts = [" ".join(["the", *random_words(50, seed)]) for seed in range(300)]
    docs_df = from_rows(spark, [(text,) for text in texts], "text string").repartition(
        5, "text"
    )
    encode(
        docs_df, SegmenterSpy(pieces.proto, str(tmp_path)), block_bytes=8000
    ).collect()
    assert sorted(sum(read_recorded_calls(tmp_path), [])) == sorted(
        {word for text in texts for word in text.split()}
    )


def test_decodes_edge_case_ids(spark, pieces):
    id_lists = [[1, 264, 2], [0], [200, 131], [], None]
    decoded = (
        from_rows(spark, [(ids,) for ids in id_lists], "ids array<int>")
        .select(decode("ids", pieces))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        *map(pieces.open().decode, id_lists[:-1]),
        None,
    ]


def test_empty_table(spark, pieces):
    assert encode(from_rows(spark, [], "text string"), pieces).collect() == []


def test_rejects_model_with_pieces_that_cross_word_boundaries(pieces):
    class MultiWordPieceModel(PieceModel):
        def pieces(self):
            return ["▁of▁the"]

    with pytest.raises(ValueError, match="cross white space"):
        MultiWordPieceModel(pieces.proto).require_independent_chunks()


def test_query_matches_sentencepiece(spark, sample, table, pieces):
    processor, expected = pieces.open(), []
    for doc in table("documents"):
        ids = processor.encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, sample.folder), expected)
