import dataclasses
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from passagework.index.approximate import Effort
from passagework.index.corpus import Corpus, with_embedding
from passagework.index.spec import IndexSpec
from passagework.index.tuning import recall_by_probes
from passagework.index.vector_index import VectorIndex
from passagework.models.lexical import HashingEmbedder
from passagework.operators.blocks import match_in_blocks
from passagework.sources.scratch import create_scratch_schema
from passagework.sources.tables import from_rows
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

DIMENSION = 4
RNG = np.random.default_rng(4)
HOT_VECTOR = [1.0, 2.0, 0.0, -1.0]


def vector():
    """Return a random vector of small integers so that many scores tie; about a third are `HOT_VECTOR`."""
    return (
        HOT_VECTOR
        if RNG.random() < 0.33
        else RNG.integers(-2, 3, DIMENSION).astype(float).tolist()
    )


def team():
    return RNG.choice(["hot", "hot", "a", "b", "c", None])


ENTRIES = [
    (int(key), team(), RNG.choice(["x", "é", "Z", None]), vector())
    for key in RNG.permutation(300)
]
QUERIES = [
    (key, [team(), team()], [str(n) for n in range(key)], vector()) for key in range(40)
]
QUERIES += [
    (40, None, None, [0.0] * DIMENSION),
    (41, ["hot"], [None, "x"], [0.0] * DIMENSION),
]


@pytest.fixture(scope="module")
def entries(spark):
    return from_rows(
        spark, ENTRIES, "id bigint, team string, name string, vector array<float>"
    )


@pytest.fixture(scope="module")
def corpus(entries):
    return Corpus.of_vectors(entries.coalesce(2), "id", "vector", DIMENSION)


@pytest.fixture(scope="module")
def clustered(spark, entries):
    spec = IndexSpec.of_vectors("entries", "id", "vector", DIMENSION, approximate=True)
    return (
        VectorIndex(spark, f"{create_scratch_schema(spark)}.clustered")
        .create(spec, entries)
        .corpus()
    )


@pytest.fixture(scope="module")
def queries(spark):
    return from_rows(
        spark,
        QUERIES,
        "q int, teams array<string>, unwanted array<string>, vector array<float>",
    )


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def exhaustive_search(
    k, metric="cosine", allowed=lambda query, entry: True, tie=lambda entry: entry[0]
):
    matrix = np.array([entry[3] for entry in ENTRIES])
    for query in QUERIES:
        scores = {
            "cosine": brute_force.cosine_similarities(query[3], matrix),
            "dot": matrix @ query[3],
            "l2": -np.linalg.norm(matrix - query[3], axis=1).round(6),
        }[metric]
        ranked = sorted(
            (-score, tie(entry), entry[0])
            for score, entry in zip(scores, ENTRIES)
            if allowed(query, entry)
        )
        for rank, (neg_score, _, key) in enumerate(ranked[:k], 1):
            yield query[0], rank, key, float(
                neg_score if metric == "l2" else -neg_score
            )


def may_see(query, entry):
    return (
        entry[1] is not None
        and entry[1] in (query[1] or [])
        and str(entry[0]) not in (query[2] or [])
    )


@pytest.mark.parametrize("metric", ["cosine", "dot", "l2"])
def test_search_matches_exhaustive_ranking(corpus, queries, strategy, metric):
    hits_df = corpus.search(queries, "q", 3, vector="vector", metric=metric)
    tiled_plan_pattern = (
        r"MapInArrow match_tiles.*\n.*Sort .*\n.*Exchange hashpartitioning\(bucket"
    )
    assert bool(re.search(tiled_plan_pattern, get_physical_plan(hits_df))) == (
        strategy == "tiles"
    )
    assert "NestedLoop" not in get_physical_plan(
        hits_df
    ) and "Cartesian" not in get_physical_plan(hits_df)
    assert_same_rows(hits_df, exhaustive_search(3, metric))


@pytest.mark.parametrize("k", [2, 500])
def test_scopes_and_exclusions_apply_before_top_k(corpus, queries, strategy, k):
    hits_df = corpus.search(
        queries,
        "q",
        k,
        vector="vector",
        scope=("team", col("teams")),
        exclude=col("unwanted"),
    )
    assert_same_rows(hits_df, exhaustive_search(k, allowed=may_see))


def test_tiebreak_columns_apply_across_batches(
    corpus, queries, strategy, small_batches
):
    hits_df = corpus.search(queries, "q", 4, vector="vector", ties=["name"])
    assert_same_rows(
        hits_df, exhaustive_search(4, tie=lambda entry: (entry[2] or "", entry[0]))
    )


@pytest.mark.parametrize(
    ("filters", "passes"),
    [
        (
            {"id NOT": ("0", "003", "x", None, "9" * 30)},
            lambda entry: entry[0] not in (0, 3),
        ),
        (
            {"team NOT": "hot", "name": ["x", "é"]},
            lambda entry: entry[1] not in ("hot", None) and entry[2] in ("x", "é"),
        ),
        ({"team": []}, lambda entry: False),
    ],
)
def test_filters(corpus, queries, filters, passes):
    hits_df = corpus.where(filters).search(queries, "q", 2, vector="vector")
    assert_same_rows(
        hits_df, exhaustive_search(2, allowed=lambda _, entry: passes(entry))
    )


@pytest.mark.parametrize("strategy", ["tiles"], indirect=True)
def test_skewed_scope_is_split_into_bounded_tiles(spark, strategy):
    def compute_tile_stats(block, batches):
        scopes = [scope for batch in batches for scope in batch["scope"].to_pylist()]
        pair_count = sum(scopes.count(scope) for [scope] in block["scopes"].to_pylist())
        yield pa.record_batch(
            {"queries": [len(block)], "entries": [len(scopes)], "pairs": [pair_count]}
        )

    df = spark.range(1200).selectExpr(
        "id", "if(id < 400, 0, id) AS scope", "20 AS bytes"
    )
    join_inputs = df.selectExpr(
        "id AS query", "array(scope) AS scopes", "bytes"
    ), df.withColumnRenamed("id", "entry")
    tiles = match_in_blocks(
        *join_inputs,
        compute_tile_stats,
        StructType.fromDDL("queries long, entries long, pairs long"),
    ).rows.collect()
    assert sum(tile.pairs for tile in tiles) == 400 * 400 + 800
    assert max(max(tile.queries, tile.entries) for tile in tiles) < 150


def test_queries_must_use_same_embedder_as_corpus(spark):
    df = from_rows(
        spark, [(1, "red apple"), (2, "green pear"), (3, None)], "id int, text string"
    )
    corpus = Corpus.of_texts(df, "id", "text", HashingEmbedder(64))
    queries_df = df.withColumnRenamed("id", "q")
    hits_df = corpus.search(
        with_embedding(queries_df, "text", HashingEmbedder(64)),
        "q",
        1,
        vector="embedding",
    )
    assert_same_rows(hits_df, [(1, 1, 1, 1.0), (2, 1, 2, 1.0)])
    for mismatched_df in (
        with_embedding(queries_df, "text", HashingEmbedder(32)),
        queries_df.withColumn("embedding", lit([1.0] * 64)),
    ):
        with pytest.raises(ValueError, match="not embedded by the model of this index"):
            corpus.search(mismatched_df, "q", 1, vector="embedding")


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"text": "teams"},
        {"vector": "vector", "metric": "taxi"},
        {"vector": "vector", "effort": Effort()},
        {"vector": "vector", "columns": ["score"]},
    ],
)
def test_search_rejects_invalid_options(corpus, queries, options):
    with pytest.raises(ValueError):
        corpus.search(queries, "q", 1, **options)


def test_scoped_search_pushes_down_scope_filter(spark, schema, entries, queries):
    spec = dataclasses.replace(
        IndexSpec.of_vectors("entries", "id", "vector", DIMENSION), scope_column="team"
    )
    indexed_corpus = (
        VectorIndex(spark, f"{schema}.by_team").create(spec, entries).corpus()
    )
    hits_df = indexed_corpus.search(
        queries, "q", 2, vector="vector", scope=("team", lit(["a"]))
    )
    assert_same_rows(
        hits_df, exhaustive_search(2, allowed=lambda _, entry: entry[1] == "a")
    )
    assert "EqualTo(team,a)" in get_physical_plan(hits_df)


def test_probing_every_cell_is_exact(clustered, queries, strategy):
    filter_options = {"scope": ("team", col("teams")), "exclude": col("unwanted")}
    hits_df = clustered.search(
        queries, "q", 3, vector="vector", effort=Effort(probes=1000), **filter_options
    )
    assert_same_rows(hits_df, exhaustive_search(3, allowed=may_see))


def test_falls_back_to_exact_search_when_probes_return_too_few_hits(clustered, queries):
    assert_same_rows(
        clustered.search(queries, "q", 200, vector="vector", effort=Effort(probes=1)),
        exhaustive_search(200),
    )


def test_recall_report_matches_actual_search_recall(clustered, queries):
    report = {
        row.probes: row
        for row in recall_by_probes(
            clustered, queries, "q", "vector", 3, [2, 1000]
        ).collect()
    }
    approx_hits = {
        (hit.q, hit.id)
        for hit in clustered.search(
            queries, "q", 3, vector="vector", effort=Effort(probes=2)
        ).collect()
    }
    exact_hits = {(query, key) for query, _, key, _ in exhaustive_search(3)}
    assert (
        report[2].recall
        == pytest.approx(len(approx_hits & exact_hits) / len(exact_hits))
        and report[2].scanned < 0.5
    )
    assert report[1000][1:] == (len(QUERIES), 1.0, 1.0)


def test_single_and_batched_queries_return_same_hits(clustered, queries):
    def collect_hits(queries_df):
        return clustered.search(
            queries_df, "q", 3, vector="vector", effort=Effort(recall=0.6)
        ).collect()

    batch_hits = collect_hits(queries)
    for query in sorted({hit.q for hit in batch_hits})[:2]:
        assert_same_rows(
            collect_hits(queries.where(col("q") == query)),
            [hit for hit in batch_hits if hit.q == query],
        )
