import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from passagework.llm import queries
from passagework.llm.metric_pages import (
    NO_SCORE,
    Sphere,
    best_first_search,
    bulk_load,
    squared_lengths,
)
from passagework.llm.metric_tree import MetricTree, quantize
from passagework.sources.tables import from_rows
from tests.llm.support import assert_agrees_with_sql
from tests.support import assert_same_rows

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def brute_force(entries, query_entries, k, exclude_self=False):
    hits = []
    for query_id, query_vector in query_entries:
        candidates = [
            (id_, vector)
            for id_, vector in entries
            if not (exclude_self and id_ == query_id)
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), id_)
            for id_, vector in candidates
        )[:k]
        hits += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(top_k, 1)
        ]
    return hits


def search_subtree(vectors, query_vectors, k, page_size):
    sphere = Sphere(squared_lengths(vectors).max())
    slots = bulk_load(np.arange(len(vectors)), vectors, vectors[0], sphere, page_size)
    return slots, best_first_search(
        slots,
        vectors[0],
        sphere,
        query_vectors,
        np.full(len(query_vectors), NO_SCORE),
        k,
    )


def clustered(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 8))
    centres *= 500 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(40, size=count)] + rng.normal(0, 3, (count, 8))
    ).astype(np.int64)


@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 100, 10**9]),
    st.integers(1, 90),
    st.integers(2, 9),
)
def test_subtree_search_is_exact_with_ties_duplicates_and_large_values(
    seed, bound, count, page_size
):
    vectors, query_vectors = np.split(
        np.random.default_rng(seed).integers(-bound, bound + 1, (count + 5, 3)), [count]
    )
    _, hits = search_subtree(vectors, query_vectors, 4, page_size)
    expected = brute_force(
        list(enumerate(vectors.tolist())), enumerate(query_vectors.tolist()), 4
    )
    assert list(zip(hits.query, hits.entry, hits.score)) == [
        (query, id_, score) for query, _, id_, score in expected
    ]


def test_stored_bounds_prune_most_distance_computations_on_clustered_vectors():
    vectors = clustered(4000)
    slots, hits = search_subtree(vectors, vectors[7:8], 5, 16)
    assert np.bincount(slots.page).max() <= 16
    assert sorted(slots.target[slots.leaf]) == list(range(4000))
    assert hits.computed < 400


def test_parent_distances_prune_more_than_radii_alone():
    vectors = np.array([[x, 0] for x in range(-100, 101)])
    _, hits = search_subtree(vectors, np.array([[100, 0]]), 1, 8)
    sphere = Sphere(100.0**2)
    single_page = bulk_load(np.arange(201), vectors, vectors[0], sphere, 256)
    bounded_hits = best_first_search(
        single_page, vectors[0], sphere, np.array([[-100, 0]]), np.array([9900]), 5
    )
    assert hits.entry.tolist() == [200]
    assert (bounded_hits.entry.tolist(), bounded_hits.computed) == ([0, 1], 3)


def test_search_across_cells_shards_and_blocks_with_many_duplicates(spark):
    entries = list(enumerate(clustered(400).tolist() + [[300] * 8] * 200))
    df = from_rows(spark, entries, VECTORS_SCHEMA)
    tree = MetricTree.build(df, "id", "vector", page_size=8, subtree_values=400)
    hits_df = tree.search(
        df.where("id % 7 = 0"), "id", "vector", 6, exclude_self=True, block_size=10
    )
    assert (
        tree.slots.where("leaf")
        .groupBy("cell", "shard")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )
    assert_same_rows(hits_df, brute_force(entries, entries[::7], 6, exclude_self=True))


def test_edge_case_rows_and_column_name_collisions(spark):
    valid = [(1, [2, 1]), (2, [3]), (3, []), (4, [0, 0]), (2**63 - 1, [-1, 5, 2])]
    duplicate_or_invalid = [
        (1, [2, 1]),
        (1, [1, 9]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40, 0]),
    ]
    df = from_rows(
        spark, valid + duplicate_or_invalid, "key bigint, values array<bigint>"
    )
    df = df.withColumns(dict.fromkeys(["id", "vector", "cell", "score"], lit("clash")))
    tree = MetricTree.build(df, "key", "values")
    assert_same_rows(tree.search(df, "key", "values", 9), brute_force(valid, valid, 9))
    higher_dim = [(8, [1, 1, 1, 7])]
    assert_same_rows(
        tree.search(from_rows(spark, higher_dim, VECTORS_SCHEMA), "id", "vector", 2),
        brute_force(valid, higher_dim, 2),
    )
    assert tree.search(df.limit(0), "key", "values", 3).collect() == []
    assert (
        MetricTree.build(df.limit(0), "key", "values")
        .search(df, "key", "values", 3)
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        tree.search(df, "key", "values", 0)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    input_vectors = [
        ([0.02, -0.001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
    ]
    rows = (
        from_rows(spark, input_vectors, "v array<float>")
        .select(quantize(col("v"), 64))
        .collect()
    )
    assert [row[0] for row in rows] == [[1, -1], None, None, None, None]


def test_query_matches_reference_sql(spark, sample):
    assert_agrees_with_sql(spark, queries.top_inner_products, sample.folder)
