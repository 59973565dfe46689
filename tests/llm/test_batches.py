import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm.batches import (
    between,
    split_words,
    slice_by_bytes,
    rebatch_by_group,
)
from passagework.llm.fitting import minimize


@given(st.lists(st.none() | st.text("ab \t\n\v\f\r\x1c\xa0é")))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [
        [words.distinct[code].as_py().encode() for code in words.codes[word_slice]]
        for word_slice in between(words.bounds)
    ]
    assert actual == [(text or "").encode().split() for text in texts]


@given(st.lists(st.none() | st.text(max_size=300)))
def test_slice_by_bytes_covers_every_row_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 200)
        for text in texts[row_slice]
    ] == texts


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_by_group_keeps_each_group_in_one_batch(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_minimize_solves_ridge_regression():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 4))
    targets = rng.normal(size=50)
    weights = minimize(
        lambda w: (
            ((features @ w - targets) ** 2).sum() / 2,
            features.T @ (features @ w - targets),
        ),
        4,
        2.0,
    )
    assert np.allclose(
        weights,
        np.linalg.solve(features.T @ features + 2 * np.eye(4), features.T @ targets),
        atol=1e-4,
    )
