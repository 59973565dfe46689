import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm import language_id, queries
from passagework.llm.piece_lattice import Lattice, Vocabulary
from passagework.sources.tables import from_rows
from tests.llm.support import random_words

PIECES = ["a", "b", "ab", "ba", "aab", "baab"]
VOCABULARY = Vocabulary.of(PIECES)
PROBABILITIES = np.random.default_rng(0).uniform(
    0.01, 0.3, (len(VOCABULARY.is_piece), 2)
)
PROBABILITIES[~VOCABULARY.is_piece] = 0
# Syllables for two synthetic languages.
SYLLABLES = {"north": "sk ra fjo th gr ull", "south": "la mi ci ño que za"}


def find_trie_node(piece):
    node = 1
    for byte in reversed(piece.encode()):
        node = (
            2
            + np.flatnonzero(
                (VOCABULARY.parents == node) & (VOCABULARY.last_bytes == byte)
            )[0]
        )
    return node


def segmentations(word):
    prefixes = [piece for piece in PIECES if word.startswith(piece)]
    return (
        [
            [find_trie_node(piece), *rest]
            for piece in prefixes
            for rest in segmentations(word[len(piece) :])
        ]
        if word
        else [[]]
    )


def random_sentence(language, num_words, seed):
    return " ".join(random_words(num_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (random_sentence(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [
        (None, "north"),
        ("123", "digits"),
        (random_sentence("south", 50, 0), None),
        rows[0],
    ]
    return language_id.train(
        from_rows(spark, rows, "text string, lang string"), pieces.pieces()
    )


@given(st.lists(st.text("ab", max_size=8), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(VOCABULARY)
    expected_counts = np.zeros(len(PROBABILITIES))
    likelihoods = np.array(
        [
            sum(
                PROBABILITIES[segmentation].prod(axis=0)
                for segmentation in segmentations(word)
            )
            for word in words
        ]
    )
    for word, likelihood in zip(words, likelihoods[:, 0]):
        for segmentation in segmentations(word):
            np.add.at(
                expected_counts,
                segmentation,
                3 * PROBABILITIES[segmentation, 0].prod() / likelihood,
            )
    assert np.allclose(
        lattice.log_likelihoods(pa.array(words), PROBABILITIES), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(
            pa.array(words), np.full(len(words), 3), PROBABILITIES[:, 0]
        ),
        expected_counts,
    )


def test_long_words_do_not_underflow():
    [[log_likelihood, _]] = Lattice(VOCABULARY).log_likelihoods(
        pa.array(["c" * 3000]), PROBABILITIES
    )
    assert log_likelihood == pytest.approx(
        3000 * math.log(PROBABILITIES[find_trie_node("c"), 0])
    )


def test_handles_edge_cases_and_column_name_conflicts(spark, model):
    expected = {
        random_sentence("north", 8, 100).upper(): "north",
        f"{random_sentence('north', 2000, 101)} {random_sentence('south', 30_000, 102)}": "south",
        random_sentence("south", 20_000, 103).replace(" ", ""): "south",
        **dict.fromkeys([None, "", " \n", "12 + 34 🙂 ́"], "und"),
    }
    docs_df = from_rows(
        spark,
        [(text, "x", "y") for text in expected] * 2,
        "text string, score string, guess string",
    )
    rows = language_id.identify_language(docs_df, model).collect()
    assert model.languages == ("north", "south") and len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.lang_pred, row.guess) == (expected[row.text], "y")
        assert row.score == pytest.approx(0 if row.lang_pred == "und" else 1, abs=0.01)


def test_unknown_script_predicts_known_language_with_low_confidence(spark, model):
    row = language_id.identify_language(
        from_rows(spark, [("Это совсем другой язык",)], "text string"), model
    ).first()
    assert row.lang_pred in SYLLABLES and row.score < 0.01


def test_ties_resolve_to_first_language(spark, pieces):
    docs_df = from_rows(
        spark,
        [(random_sentence("north", 500, 0), language) for language in "ba"],
        "text string, lang string",
    )
    row = language_id.identify_language(
        docs_df, language_id.train(docs_df, pieces.pieces(), passes=1)
    ).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.train(docs_df, PIECES, max_languages=1)


def test_empty_table(spark):
    empty_df = from_rows(spark, [], "text string, lang string")
    untrained_model = language_id.train(empty_df, PIECES)
    assert language_id.identify_language(empty_df, untrained_model).collect() == []
    assert language_id.identify_language(
        from_rows(spark, [("ab",)], "text string"), untrained_model
    ).first() == ("ab", "und", 0)


def test_query_is_accurate_on_held_out_documents(spark, sample, table):
    languages = {doc["doc_id"]: doc["lang"] for doc in table("documents")}
    rows = queries.identify_document_languages(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
