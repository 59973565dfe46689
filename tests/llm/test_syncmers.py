import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from passagework.llm.syncmers import Syncmers, hash_smers
from passagework.sources.tables import from_rows
from tests.llm.support import random_words

SMALL_SYNCMERS = Syncmers(k=9, s=3)
PASSAGE, BEFORE, AFTER = (" ".join(random_words(400, seed)) for seed in range(3))


def interior_anchors(syncmers, text):
    """Return a position-to-hash mapping of the anchors whose k-mer lies entirely within the text."""
    return {
        int(pos): int(hash_)
        for pos, hash_ in zip(*syncmers.anchors(text))
        if 0 <= pos <= len(text) - syncmers.k
    }


def compare(spark, pairs):
    syncmers = Syncmers()
    df = from_rows(
        spark,
        [(*pair, "clash") for pair in pairs],
        "one string, other string, fingerprint string",
    )
    df = df.select(
        syncmers.fingerprint(col("one")).alias("a"),
        syncmers.fingerprint(col("other")).alias("b"),
    )
    comparison_cols = {
        "likeness": syncmers.likeness(df.a, df.b),
        "passages": syncmers.shared_passages(df.a, df.b),
    }
    return df.withColumns(comparison_cols).collect()


@given(st.text("abé🙂", min_size=3, max_size=80))
def test_anchors_are_kmers_with_minimum_smer_at_either_end(text):
    smer_hashes = [hash_smers(text[pos : pos + 9], 3) for pos in range(len(text) - 8)]
    assert list(interior_anchors(SMALL_SYNCMERS, text)) == [
        pos
        for pos, hashes in enumerate(smer_hashes)
        if hashes.min() in (hashes[0], hashes[-1])
    ]
    assert np.diff(SMALL_SYNCMERS.anchors(text).positions).max(initial=0) <= 6


@given(st.text(max_size=20), st.text(min_size=9, max_size=60), st.text(max_size=20))
def test_anchors_are_context_independent(prefix, passage, suffix):
    embedded = {
        pos - len(prefix): hash_
        for pos, hash_ in interior_anchors(
            SMALL_SYNCMERS, prefix + passage + suffix
        ).items()
    }
    assert {
        pos: hash_ for pos, hash_ in embedded.items() if 0 <= pos <= len(passage) - 9
    } == interior_anchors(SMALL_SYNCMERS, passage)


def test_locates_moved_passage_in_both_texts(spark):
    moved, unrelated = compare(
        spark,
        [(BEFORE + PASSAGE + "1" * 9, "2" * 9 + PASSAGE + AFTER), (BEFORE, AFTER)],
    )
    [(start, other_start, length)] = moved.passages
    assert start - other_start == len(BEFORE) - 9
    assert 0 <= start - len(BEFORE) < 40 and len(PASSAGE) - 80 < length <= len(PASSAGE)
    assert moved.likeness == pytest.approx(0.5, abs=0.07)
    assert (unrelated.likeness, unrelated.passages) == (0, [])


def test_edge_case_texts(spark):
    equal_pairs = [
        (None, ""),
        ("a", "a"),
        ("a" * 5000, "a" * 5000),
        (PASSAGE * 300, PASSAGE * 300),
    ]
    *equal_rows, single_char, short = compare(
        spark,
        [
            *equal_pairs,
            *equal_pairs,
            ("a", "b"),
            ("a short text of mine", "a short text of yours"),
        ],
    )
    assert all(row.a == row.b and row.likeness == 1 for row in equal_rows)
    assert single_char.likeness == 0 < short.likeness < 1
    assert compare(spark, []) == []


def test_similarity_is_null_for_null_fingerprint(spark):
    df = spark.range(1).select(
        SMALL_SYNCMERS.fingerprint(lit("text")).alias("a"),
        lit(None).cast("string").alias("b"),
    )
    assert df.select(
        SMALL_SYNCMERS.likeness(df.a, df.b), SMALL_SYNCMERS.likeness(df.b, df.a)
    ).first() == (None, None)
