import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, randn

from passagework.index import cells
from passagework.index.approximate import Effort
from passagework.index.centres import CentreFinder, nearest_centroids
from passagework.index.corpus import with_embedding
from passagework.index.spec import CellTrainingConfig, IndexSpec
from passagework.index.vector_index import VectorIndex, list_indexes
from passagework.models.lexical import HashingEmbedder
from passagework.sources import tables
from passagework.sources.scratch import materialize
from passagework.sources.tables import from_rows
from tests import brute_force
from tests.support import SpyEmbedder, assert_same_rows

VECTOR_INDEX_SPEC = IndexSpec.of_vectors("source", "id", "vector", 2)
BEFORE = [
    ("a", "red apple", "x"),
    ("b", "green pear", "x"),
    ("c", "plum", "x"),
    ("d", "fig", "x"),
    ("e", "lime", "x"),
]
AFTER = [
    ("a", "red apple", "x"),
    ("b", "green pear", "y"),
    ("c", "kiwi", "x"),
    ("d", None, "x"),
    ("f", "date", None),
]


def texts(spark, rows):
    return from_rows(spark, rows, "key string, text string, team string")


def vectors(spark, *rows):
    return from_rows(spark, rows, "id bigint, vector array<float>")


def make_changes(spark, *rows):
    return from_rows(
        spark,
        rows,
        "id bigint, commit_version bigint, change_type string, vector array<float>",
    )


def get_top_hit_text(index, question, **options):
    queries_df = from_rows(index.spark, [(1, question)], "q int, question string")
    return (
        index.corpus()
        .search(queries_df, "q", 1, text="question", columns=["text"], **options)
        .first()
        .text
    )


def assert_index_entries(index, rows):
    expected = [
        (*row, brute_force.embed(row[1], 32)) for row in rows if row[1] is not None
    ]
    assert_same_rows(
        index.entries().select("key", "text", "team", "embedding"), expected
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_sync_embeds_only_new_texts_and_matches_full_rebuild(
    spark, schema, tmp_path, approximate
):
    embedder = SpyEmbedder(str(tmp_path))
    source_table = f"{schema}.source"
    tables.create(texts(spark, BEFORE), source_table)
    index = VectorIndex(spark, f"{schema}.index").create(
        IndexSpec.of_texts(source_table, "key", "text", embedder, approximate)
    )
    tables.replace(texts(spark, AFTER), source_table)
    assert_index_entries(index, BEFORE)

    changes = [
        ("b", "update", False),
        ("c", "update", True),
        ("d", "delete", False),
        ("e", "delete", False),
    ]
    assert_same_rows(index.sync(), [*changes, ("f", "insert", True)])
    assert index.sync().isEmpty()
    assert embedder.texts() == sorted(
        [*(text for _, text, _ in BEFORE), "kiwi", "date"]
    )
    assert (
        get_top_hit_text(
            index, "KIWI", effort=Effort(probes=1) if approximate else None
        )
        == "kiwi"
    )
    index.compact()
    assert_index_entries(index, AFTER)


def test_failed_sync_leaves_index_unchanged_and_can_be_retried(spark, schema, tmp_path):
    spec = IndexSpec.of_texts("source", "key", "text", SpyEmbedder(str(tmp_path)))
    index = VectorIndex(spark, f"{schema}.index").create(spec, texts(spark, BEFORE))
    (tmp_path / "broken").touch()
    with pytest.raises(Exception, match="the embedder is down"):
        index.sync(texts(spark, AFTER))
    (tmp_path / "broken").unlink()
    assert get_top_hit_text(index, "lime") == "lime"
    index.sync(texts(spark, AFTER))
    assert_index_entries(index, AFTER)


def test_direct_writes_to_text_index_are_embedded_and_skipped_by_next_sync(
    spark, schema, tmp_path
):
    spec = IndexSpec.of_texts("source", "key", "text", SpyEmbedder(str(tmp_path)))
    index = VectorIndex(spark, f"{schema}.index").create(spec, texts(spark, BEFORE[:4]))
    index.follow(
        texts(spark, AFTER).withColumns(
            {"commit_version": lit(1), "change_type": lit("update")}
        )
    )
    assert_index_entries(index, AFTER)
    assert index.sync(texts(spark, AFTER)).isEmpty()


@pytest.mark.parametrize(("method", "survivors"), [("upsert", [1, 3]), ("follow", [3])])
def test_invalid_write_is_quarantined(spark, schema, method, survivors):
    index = VectorIndex(spark, f"{schema}.index").create(
        VECTOR_INDEX_SPEC, vectors(spark, (1, [1, 0]), (2, [0, 0]), (3, None))
    )
    getattr(index, method)(
        make_changes(
            spark,
            (1, 5, "update", [1]),
            (2, 5, "delete", None),
            (3, 5, "insert", [0, 1]),
        )
    )
    getattr(index, method)(
        make_changes(spark, (2, 4, "update", [1, 1]), (3, 4, "delete", None))
    )
    assert sorted(row.id for row in index.entries().collect()) == survivors
    assert_same_rows(
        index.quarantined(), [(3, None, "missing"), (1, 5, "wrong_dimension")]
    )


def test_index_rejects_invalid_sources_and_operations(spark, schema):
    index = VectorIndex(spark, f"{schema}.index")
    source_df = vectors(spark, (1, [1, 0]))
    with pytest.raises(ValueError, match="no primary key"):
        index.create(VECTOR_INDEX_SPEC, source_df.union(source_df))
    with pytest.raises(LookupError):
        index.corpus()
    assert index.ensure(VECTOR_INDEX_SPEC, source_df) == "created"
    with pytest.raises(ValueError, match="already exists"):
        index.create(VECTOR_INDEX_SPEC, source_df)
    with pytest.raises(ValueError, match="other settings"):
        index.ensure(IndexSpec.of_vectors("source", "id", "vector", 3), source_df)
    with pytest.raises(ValueError, match="needs a rebuild"):
        index.sync(source_df.withColumn("extra", lit(1)))
    with pytest.raises(ValueError, match="no primary key"):
        index.sync(source_df.union(source_df))


def test_create_rejects_mismatched_embedder(spark, schema, tmp_path):
    source_df = with_embedding(texts(spark, BEFORE), "text", HashingEmbedder(32))
    spec = IndexSpec.of_vectors(
        "source", "key", "embedding", 32, SpyEmbedder(str(tmp_path))
    )
    with pytest.raises(ValueError, match="was not embedded by"):
        VectorIndex(spark, f"{schema}.index").create(spec, source_df)


def test_drop_removes_index_tables_and_preserves_source_table(spark, schema):
    tables.create(vectors(spark, (1, [1, 0]), (2, None)), f"{schema}.source")
    index = VectorIndex(spark, f"{schema}.index")
    index.create(
        IndexSpec.of_vectors(f"{schema}.source", "id", "vector", 2, approximate=True)
    )
    index.upsert(make_changes(spark, (3, 1, "insert", [0, 1])))
    assert list_indexes(spark, schema) == [index.name]
    for name in (index.name, index.name, f"{schema}.source"):
        VectorIndex(spark, name).drop()
    assert [
        table.name
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ] == ["source"]


def test_cell_training_with_warm_up_sample_converges_on_full_dataset(spark):
    points = np.random.default_rng(5).normal(size=(2500, 3)).astype(np.float32)
    vectors_df = materialize(
        from_rows(spark, [(point,) for point in points], "vector array<float>"),
        "points",
    )
    model = cells.train_cells(
        vectors_df, 3, CellTrainingConfig(settled_share=0.96, warm_up_per_cell=8)
    )

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    assigned_cells, nearest_cells = (
        np.linalg.norm(unit_vectors[:, None] - c, axis=2).argmin(axis=1)
        for c in (model.anchors, model.centres)
    )
    assert model.count == 50 and np.mean(assigned_cells == nearest_cells) >= 0.95
    np.testing.assert_allclose(
        model.centres,
        [unit_vectors[assigned_cells == cell].mean(axis=0) for cell in range(50)],
        atol=1e-9,
    )


def test_region_search_has_high_recall_on_large_centroid_sets():
    rng = np.random.default_rng(6)
    cluster_means = rng.normal(size=(200, 32))
    centroids, points = (
        cluster_means[rng.integers(200, size=n)] + rng.normal(size=(n, 32))
        for n in (8192, 2000)
    )
    finder = CentreFinder(centroids, regions_visited=12)
    assert len(finder.regions) > 50
    assert (
        np.mean(
            finder.nearest(points) == nearest_centroids(points, centroids, 1).ravel()
        )
        >= 0.95
    )
    np.testing.assert_array_equal(
        finder.nearest(points[::-7]), finder.nearest(points)[::-7]
    )


def test_unclustered_vectors_are_assigned_accurately_across_thousands_of_cells(spark):
    vectors_df = materialize(
        spark.range(20_000).select(
            array(*map(randn, range(0, 1600, 100))).alias("vector")
        ),
        "noise",
    )
    model = cells.train_cells(
        vectors_df, 16, CellTrainingConfig(count=5000, settled_share=0.96)
    )
    points, assigned_cells = map(
        np.array,
        zip(*vectors_df.withColumn("cell", model.assign(col("vector"))).collect()),
    )
    nearest_cells = nearest_centroids(
        points / np.linalg.norm(points, axis=1, keepdims=True), model.centres, 1
    ).ravel()
    assert model.count == 5000 and (nearest_cells == assigned_cells).mean() >= 0.95
    for failing_config in (
        CellTrainingConfig(max_centre_bytes=100),
        CellTrainingConfig(settled_share=1.0, max_passes=1),
    ):
        with pytest.raises(ValueError, match="exceed max_centre_bytes|not settled"):
            cells.train_cells(vectors_df, 16, failing_config)


def test_stale_changes_do_not_overwrite_synced_entries(spark, schema):
    index = VectorIndex(spark, f"{schema}.index").create(
        VECTOR_INDEX_SPEC, vectors(spark)
    )
    index.follow(
        make_changes(
            spark,
            (1, 9, "insert", [1.0, 0.0]),
            (2, 9, "insert", [1.0, 0.0]),
            (3, 9, "delete", None),
        )
    )
    index.sync(vectors(spark, (2, [2.0, 0.0]), (3, [3.0, 0.0])))
    index.follow(
        make_changes(spark, *((key, 3, "update", [0.0, 1.0]) for key in (1, 2, 3)))
    )
    assert_same_rows(
        index.entries().select("id", "vector"), [(2, [2.0, 0.0]), (3, [3.0, 0.0])]
    )


def test_rejected_rebuild_and_noop_sync_leave_data_files_unchanged(spark, schema):
    def get_data_files():
        table_names = [
            table.name
            for table in spark.catalog.listTables(schema)
            if not table.isTemporary
        ]
        return {
            file
            for name in table_names
            for file in tables.read(spark, f"{schema}.{name}").inputFiles()
        }

    source_df = vectors(spark, (1, [1.0, 0.0]), (2, None))
    index = VectorIndex(spark, f"{schema}.index").create(VECTOR_INDEX_SPEC, source_df)
    original_files = get_data_files()
    for action in ("rebuild", "sync"):
        with pytest.raises(ValueError, match="no primary key"):
            index.ensure(
                VECTOR_INDEX_SPEC, source_df.union(source_df), if_exists=action
            )
    assert (
        index.sync(source_df).isEmpty()
        and get_data_files() == original_files
        and index.entries().count() == 1
    )
