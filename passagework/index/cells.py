"""Cells of an inverted file (IVF) index (Jegou et al., 2011), trained with distributed k-means."""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from passagework.functions.vectors import to_lists, to_matrix, normalize_rows
from passagework.index.centres import (
    CentreFinder,
    centroid_scores,
    nearest_centroids,
    steps,
)
from passagework.index.spec import CellTrainingConfig
from passagework.operators.matrix_sums import sum_partition_matrices
from passagework.sources.scratch import materialize

_CALIBRATION_KEY = "calibration"


class Cells:
    """IVF cells over L2-normalized vectors.

    A vector is assigned to the cell with the nearest anchor, so equal vectors always share a cell. A
    query probes the cells whose centroid (the mean of its training vectors) has the highest cosine similarity.

    Each `calibration` pair holds k as a fraction of all entries, and percentiles 0 to 100 of the
    probe count required to find the sample queries' exact top-k hits.
    """

    def __init__(
        self,
        spark: SparkSession,
        anchors: np.ndarray,
        centroids: np.ndarray,
        calibration: Sequence = (),
    ):
        self.spark = spark
        self.anchors = anchors
        self.centres = centroids
        self.calibration = calibration
        self.count, self.dimension = centroids.shape

    @classmethod
    def from_table(cls, df: DataFrame, dimension: int) -> "Cells":
        arrow_table = df.toArrow().sort_by("cell")
        anchors = to_matrix(arrow_table["anchor"], dimension)
        centroids = to_matrix(arrow_table["centre"], dimension)
        calibration = json.loads(
            df.schema["centre"].metadata.get(_CALIBRATION_KEY, "[]")
        )
        return cls(df.sparkSession, anchors, centroids, calibration)

    def to_table(self) -> DataFrame:
        """Return a DataFrame of `cell`, `anchor` and `centre`, with the calibration as column metadata."""
        cell_ids = pa.array(range(self.count), pa.int32())
        arrow_table = pa.table(
            {
                "cell": cell_ids,
                "anchor": to_lists(self.anchors),
                "centre": to_lists(self.centres),
            }
        )
        # Each batch is serialized into one task description, which has a size limit.
        df = self.spark.createDataFrame(
            pa.Table.from_batches(arrow_table.to_batches(max_chunksize=1024))
        )
        return df.withMetadata(
            "centre", {_CALIBRATION_KEY: json.dumps(self.calibration)}
        )

    def probes_for(self, k_fraction: float, recall: float) -> int:
        """Estimate the probe count needed for `recall`, given k as a fraction of the entries searched.

        Scales proportionally beyond the largest calibrated fraction. Without calibration, every cell is probed.
        """
        if not self.calibration:
            return self.count
        fractions, probe_counts = zip(
            *(
                (fraction, percentiles[math.ceil(100 * recall)])
                for fraction, percentiles in self.calibration
            )
        )
        return min(
            math.ceil(
                np.interp(k_fraction, fractions, probe_counts)
                * max(k_fraction / fractions[-1], 1)
            ),
            self.count,
        )

    def assign(self, vector: Column, regions_visited: int | None = None) -> Column:
        """Return the cell ID for a valid vector."""
        finder = CentreFinder(self.anchors, regions_visited)
        dimension = self.dimension

        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                finder.nearest(normalize_rows(to_matrix(vectors, dimension)))
            )

        return arrow_udf(find_nearest_cell, "int")(vector)

    def probe(self, vector: Column, probe_count: int) -> Column:
        """Return the IDs of the `probe_count` cells closest to a valid query vector, closest first."""
        unit_centroids, dimension, probe_count = (
            self._directions(),
            self.dimension,
            min(probe_count, self.count),
        )

        def find_cells_to_probe(vectors: pa.Array) -> pa.Array:
            return to_lists(
                nearest_centroids(
                    normalize_rows(to_matrix(vectors, dimension)),
                    unit_centroids,
                    probe_count,
                )
            )

        return arrow_udf(find_cells_to_probe, "array<int>").asNondeterministic()(vector)

    def probes_to_reach(
        self, queries: np.ndarray, target_cells: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, the probe count guaranteed to include its target cell."""
        unit_centroids = self._directions()
        required_probes = np.empty(len(queries), int)
        for batch in steps(queries, unit_centroids):
            scores = centroid_scores(normalize_rows(queries[batch]), unit_centroids)
            required_probes[batch] = (
                scores >= np.take_along_axis(scores, target_cells[batch, None], axis=1)
            ).sum(axis=1)
        return required_probes

    def _directions(self) -> np.ndarray:
        return normalize_rows(self.centres)


def train_cells(
    vectors_df: DataFrame,
    dimension: int,
    config: CellTrainingConfig = CellTrainingConfig(),
) -> Cells:
    """Cluster a materialized `vector` column of valid, non-zero vectors with Lloyd's algorithm.

    Returns fewer cells than requested only if there are too few distinct normalized vectors.
    """
    spark = vectors_df.sparkSession
    vector_count = vectors_df.count()
    if vector_count == 0:
        return Cells(spark, np.zeros((1, dimension)), np.zeros((1, dimension)))
    cell_count = config.count or math.isqrt(vector_count - 1) + 1
    if 8 * dimension * cell_count > config.max_centre_bytes:
        raise ValueError(
            f"{cell_count} centres exceed max_centre_bytes; raise that, or set a lower count"
        )

    centroids = ()
    if config.warm_up_per_cell:
        sample_df = materialize(
            vectors_df.sample(
                min(config.warm_up_per_cell * cell_count / vector_count, 1.0), seed=0
            ),
            "warm-up",
        )
        if (
            len(centroids := _init_centroids(sample_df, cell_count, dimension))
            == cell_count
        ):
            centroids = _refine_centroids(sample_df, centroids, config)[1]
    if len(centroids) < cell_count:
        centroids = _init_centroids(vectors_df, cell_count, dimension)
    return Cells(spark, *_refine_centroids(vectors_df, centroids, config))


def _init_centroids(
    vectors_df: DataFrame, cell_count: int, dimension: int
) -> np.ndarray:
    """Pick up to `cell_count` distinct unit vectors, sampling by hash so that duplicates count once."""
    candidates_df = (
        vectors_df.withColumn("draw", xxhash64("vector"))
        .dropDuplicates(["draw"])
        .orderBy("draw")
    )
    unit_vectors = normalize_rows(
        to_matrix(candidates_df.limit(2 * cell_count).toArrow()["vector"], dimension)
    )
    _, unique_indices = np.unique(unit_vectors.round(5), axis=0, return_index=True)
    return unit_vectors[np.sort(unique_indices)[:cell_count]]


def _refine_centroids(
    vectors_df: DataFrame, anchors: np.ndarray, config: CellTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least `settled_share` of the assignments are unchanged, then return the anchors and cell means."""
    finder = CentreFinder(anchors, config.regions_visited)
    means, _ = _lloyd_pass(vectors_df, finder, None)
    for _ in range(config.max_passes):
        next_finder = CentreFinder(means, config.regions_visited)
        next_means, unchanged_fraction = _lloyd_pass(vectors_df, next_finder, finder)
        if unchanged_fraction >= config.settled_share:
            return finder.centres, means
        finder, means = next_finder, next_means
    raise ValueError(
        f"The cells have not settled in {config.max_passes} passes; allow more, or a lower share"
    )


def _lloyd_pass(
    vectors_df: DataFrame, finder: CentreFinder, prev_finder: CentreFinder | None
) -> tuple[np.ndarray, float]:
    """Run one k-means iteration; return the cell means and the fraction of assignments unchanged from `prev_finder`."""
    cell_count, dimension = finder.centres.shape
    shape = (cell_count, dimension + 2)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["vector"], dimension))
            cell_ids = finder.nearest(unit_vectors)
            is_unchanged = (
                cell_ids == prev_finder.nearest(unit_vectors)
                if prev_finder
                else np.zeros(len(cell_ids))
            )
            np.add.at(
                totals,
                cell_ids,
                np.column_stack([unit_vectors, np.ones(len(cell_ids)), is_unchanged]),
            )
        return totals

    sums, sizes, unchanged_counts = np.hsplit(
        sum_partition_matrices(vectors_df, shape, sum_by_cell), [dimension, -1]
    )
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), finder.centres),
        unchanged_counts.sum() / sizes.sum(),
    )
