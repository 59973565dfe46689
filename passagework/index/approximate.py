"""Approximate nearest neighbour (ANN) search: each query scans only a few IVF cells."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    flatten,
    lit,
    transform,
    xxhash64,
)

from passagework.functions.sql_text import sql_literal
from passagework.functions.vectors import to_matrix
from passagework.index.cells import Cells
from passagework.models.settings import Recordable
from passagework.operators.blocks import Matches
from passagework.operators.nearest import nearest
from passagework.operators.partitioning import spread
from passagework.operators.ranking import top_k
from passagework.sources import tables
from passagework.sources.scratch import materialize

# The values of k for which probe counts are calibrated.
_CALIBRATION_DEPTHS = (1, 4, 10, 25, 60, 150)


@dataclass(frozen=True)
class Effort(Recordable):
    """Recall/cost trade-off: use a fixed number of `probes`, or the number calibrated for the target `recall`.

    Scopes up to `exact_scope_cells` times the average cell size use exact search, which is cheaper for them.
    """

    recall: float = 0.95
    probes: int | None = None
    exact_scope_cells: int = 4

    def __post_init__(self):
        if not 0 < self.recall <= 1 or (self.probes is not None and self.probes < 1):
            raise ValueError(
                "The recall must lie in (0, 1], and probes must be at least 1"
            )


def nearest_in_cells(
    queries_df: DataFrame,
    entries_df: DataFrame,
    cells: Cells,
    k: int,
    tiebreakers: Sequence[str],
    config: Effort,
) -> Matches:
    """Run a cosine `nearest` search over entries with a `cell` column, probing only each query's closest cells.

    Scores are exact. Small scopes and queries with fewer than `k` hits fall back to exact search.
    Probe counts derive from the stored calibration and the entries, so queries do not affect each other's hits.
    """

    def search(query_subset_df: DataFrame, candidates_df: DataFrame) -> Matches:
        return nearest(
            query_subset_df,
            candidates_df.drop("cell", "first_part"),
            cells.dimension,
            k,
            "cosine",
            tiebreakers,
        )

    queries_df = materialize(spread(queries_df, "query"), "queries")
    is_scoped = "scope" in entries_df.columns

    def get_probe_count(size: int) -> int:
        return config.probes or cells.probes_for(k / max(size, 1), config.recall)

    if is_scoped:
        plans, max_probes, entries_df = _partition_large_scopes(
            entries_df, cells, config.exact_scope_cells, get_probe_count
        )
    else:
        max_probes = config.probes or get_probe_count(entries_df.count())
        plans = expr(f"array(array(0, {max_probes}))")
        entries_df = entries_df.withColumn("first_part", lit(0))

    def get_partition_ids(plan: Column) -> Column:
        return transform(
            F.slice("cells", 1, plan[1].cast("int")), lambda cell: plan[0] + cell
        )

    ann_queries_df = queries_df.where(F.size(plans) > 0)
    in_large_scope = col("first_part").isNotNull()
    partition_ids = flatten(transform(plans, get_partition_ids))
    probed_df = ann_queries_df.withColumn(
        "cells", cells.probe(col("vector"), max_probes)
    )
    hits_df, query_count = search(
        probed_df.withColumn(
            "scopes", partition_ids if is_scoped else col("cells")
        ).drop("cells"),
        entries_df.where(in_large_scope).withColumn(
            "scope", col("first_part") + col("cell")
        ),
    )
    if is_scoped:
        small_scope_hits_df, query_count = search(
            queries_df, entries_df.where(~in_large_scope)
        )
        hits_df = top_k(
            hits_df.unionByName(small_scope_hits_df),
            ["query"],
            [desc("score"), *tiebreakers],
            k,
        )

    hits_df = materialize(hits_df, "hits")
    fallback_queries_df = ann_queries_df.join(
        hits_df.where(col("rank") == k), "query", "left_anti"
    )
    exact_matches = search(fallback_queries_df, entries_df)
    if exact_matches.query_count:
        hits_df = hits_df.join(fallback_queries_df, "query", "left_anti").unionByName(
            exact_matches.rows
        )
    return Matches(hits_df, query_count)


def calibrate_cells(
    cells: Cells,
    entries_df: DataFrame,
    queries_df: DataFrame | None = None,
    sample_size: int = 256,
) -> Cells:
    """Calibrate probe counts against exact search results for a hash sample of the query `vector` column.

    Probe counts depend on how well the data clusters, so they must be measured. `entries_df` needs `entry`,
    `vector` and `cell`. If `queries_df` is omitted, entries are used as queries and self-matches are excluded.
    """
    hashed_df = (entries_df if queries_df is None else queries_df).select(
        xxhash64("vector").alias("query"), "vector"
    )
    sample = (
        hashed_df.dropDuplicates(["query"])
        .orderBy("query")
        .limit(sample_size)
        .toArrow()
    )
    sample_df = cells.spark.createDataFrame(sample, hashed_df.schema)
    ground_truth_df = nearest(
        sample_df,
        entries_df,
        cells.dimension,
        _CALIBRATION_DEPTHS[-1],
        "cosine",
        ["entry", "cell"],
    ).rows
    hits = (
        (ground_truth_df.where("score < 1") if queries_df is None else ground_truth_df)
        .select("query", "rank", "cell")
        .toArrow()
    )
    calibration = []
    if hits.num_rows:
        hits = hits.sort_by([("query", "ascending"), ("rank", "ascending")])
        entry_count = entries_df.count()
        query_indices = (
            sample["query"].to_numpy().searchsorted(hits["query"].to_numpy())
        )
        required_probes = cells.probes_to_reach(
            to_matrix(sample["vector"], cells.dimension)[query_indices],
            hits["cell"].to_numpy(),
        )
        ranks = np.arange(len(query_indices)) - query_indices.searchsorted(
            query_indices
        )
        for depth in _CALIBRATION_DEPTHS:
            percentiles = np.percentile(
                required_probes[ranks < depth], range(101), method="higher"
            )
            calibration.append((depth / entry_count, percentiles.tolist()))
    return Cells(cells.spark, cells.anchors, cells.centres, calibration)


def _partition_large_scopes(
    entries_df: DataFrame,
    cells: Cells,
    exact_scope_cells: int,
    get_probe_count: Callable[[int], int],
) -> tuple[Column, int, DataFrame]:
    """Split each large scope into one logical partition per cell. At most `cells.count` scopes are split.

    Returns a column of [partition offset, probe count] for each large scope visible to a query, the maximum
    probe count, and the entries with their scope's offset in `first_part` (null for small scopes).
    """
    scope_sizes_df = (
        entries_df.groupBy("scope")
        .count()
        .where(col("count") > exact_scope_cells * cells.count)
    )
    large_scopes = scope_sizes_df.orderBy(desc("count"), "scope").take(cells.count)
    plans = [
        (scope, i * cells.count, get_probe_count(size))
        for i, (scope, size) in enumerate(large_scopes)
    ]

    scope_type = entries_df.schema["scope"].dataType.simpleString()
    map_args = ", ".join(
        f"{sql_literal(scope)}, array({offset}, {probe_count})"
        for scope, offset, probe_count in plans
    )
    lookup_sql = f"cast(map({map_args}) AS MAP<{scope_type}, ARRAY<BIGINT>>)"
    probe_plans = expr(
        f"array_compact(transform(scopes, scope -> try_element_at({lookup_sql}, scope)))"
    )
    offsets_df = tables.from_rows(
        entries_df.sparkSession,
        [plan[:2] for plan in plans],
        f"scope {scope_type}, first_part bigint",
    )
    return (
        probe_plans,
        max((plan[2] for plan in plans), default=1),
        entries_df.join(broadcast(offsets_df), "scope", "left"),
    )
