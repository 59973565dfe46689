import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from passagework.llm import queries
from passagework.llm.components import connected_components
from passagework.llm.minhash import MinHash, Tile, CandidateVerifier
from passagework.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from passagework.sources.tables import from_rows
from tests.llm.support import assert_agrees_with_sql, random_words
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"
BIGRAM_MINHASH = MinHash(shingle_words=2)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def min_component_ids(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(docs, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    pairs = combinations(
        [
            (doc_id, ngrams)
            for doc_id, ngrams in shingle_sets
            if ngrams and doc_id is not None
        ],
        2,
    )
    min_ids = min_component_ids(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    )
    return [
        (id_, len(ngrams), min_ids.get(id_, id_), min_ids.get(id_, id_) == id_)
        for id_, ngrams in shingle_sets
    ]


def apply_random_edits(words, num_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


@given(st.lists(st.text("aAbÉé \n\xa0", max_size=30), min_size=1), st.integers(1, 5))
def test_shingle_sets_and_sketch_counts_are_exact(texts, width):
    minhash = MinHash(shingle_words=width)
    assert minhash.sketch(pa.array(texts))[0].tolist() == [
        len(shingles(text, width)) for text in texts
    ]
    assert [minhash.shingles(text.encode()) for text in texts] == [
        shingles(text, width) for text in texts
    ]


def test_hash_matches_are_independent_and_pruning_keeps_near_duplicates():
    def compare_pair(overlap, seed):
        words = [f"w{seed}x{i}" for i in range(200)]
        sizes, signatures = minhash.sketch(
            pa.array([" ".join(words[:90]), " ".join(words[90 - overlap :][:90])])
        )
        candidates = verifier.survivors(
            Tile(np.arange(2), sizes, signatures, []), 0, np.array([1])
        )
        return (signatures[0] == signatures[1]).mean(), len(candidates)

    minhash = MinHash(shingle_words=1)
    verifier = CandidateVerifier(minhash)
    match_rates, candidate_counts = zip(
        *(compare_pair(80, seed) for seed in range(1500))
    )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.005)
    assert np.std(match_rates) == pytest.approx(
        math.sqrt(0.8 * 0.2 / minhash.hashes), rel=0.1
    )
    assert all(candidate_counts)
    assert not any(compare_pair(50, seed)[1] for seed in range(300))


def test_pruning_thresholds_are_where_posterior_crosses_miss_probability():
    def posterior(num_matches, num_compared):
        similarity = np.linspace(0, 1, 200_001)
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for batch, min_matches in MinHash(miss_probability=1e-3).checkpoints():
        assert (
            posterior(min_matches - 1, batch.stop)
            < 1e-3
            <= posterior(min_matches, batch.stop)
        )


@pytest.mark.parametrize("block_bytes", [4000, 1 << 22])
def test_groups_match_brute_force_for_borderline_chained_and_overlapping_docs(
    spark, block_bytes
):
    base = random_words(100, 1)
    chain = random_words(400, 2)
    passage = random_words(60, 3)
    texts = [apply_random_edits(base, 3 + seed % 6, seed) for seed in range(150)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        " ".join(passage + random_words(4 + seed % 20, 1000 + seed))
        for seed in range(60)
    ]
    texts += [texts[7]] * 100
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    groups_df = group_near_duplicates(
        from_rows(spark, docs, DOCS_SCHEMA), BIGRAM_MINHASH, block_bytes=block_bytes
    )
    assert_same_rows(groups_df, brute_force(docs, 2))


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_words(60_000, 4)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, " one\t"),
        (6, "É"),
        (7, "é"),
        (None, "one"),
        (-8, "x y"),
    ]
    docs += [
        (9, "a b c d e"),
        (10, "a b c d e f"),
        (11, "a b c d"),
        (12, "x y"),
        (12, "x y"),
        (12, "p q"),
        (13, "P Q"),
    ]
    docs += [
        (14, " ".join(long_text)),
        (15, apply_random_edits(long_text, 500, 0)),
        (6, "É"),
        (None, "one"),
    ]
    df = from_rows(spark, docs, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["kept", "row", "size", "count"], lit("clash"))
    )
    assert_same_rows(group_near_duplicates(df, BIGRAM_MINHASH), brute_force(docs, 2))
    deduped_df = drop_near_duplicates(df, BIGRAM_MINHASH)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(id_,) for id_ in (1, 2, 3, 4, 6, 7, None, None, -8, 9, 11, 14)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(from_rows(spark, [], DOCS_SCHEMA)).collect() == []


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, i) for i in range(200, 300)),
        (7, 7),
        (200, 500),
    ]
    result_df = connected_components(
        from_rows(spark, [*edges, (None, 1), (900, 900)], "a bigint, b bigint")
    )
    assert_same_rows(
        result_df,
        [
            (node, min_id)
            for node, min_id in min_component_ids(edges).items()
            if node != min_id
        ],
    )


def test_query_matches_reference_sql(spark, sample):
    assert_agrees_with_sql(spark, queries.near_duplicate_groups, sample.folder)
