"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from passagework.operators.partitioning import materialize_compactly


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-root node. A component's smallest node is its root and ID.

    `edges` has two columns of the same orderable type. Self-loops, duplicates and edges with a null are ignored.

    In each iteration, a node takes its smallest neighbour as its parent. Parent edges then jump to the
    grandparent, and all other edges move to their endpoints' parents (Liu and Tarjan, 2019). The edge count
    never grows, chains halve each iteration, and a high-degree node's edges are never collected in one task.
    """
    edges = materialize_compactly(
        _canonicalize_edges(edges, *map(col, edges.columns), lit(True)), "links"
    )
    while not edges.where("moved").isEmpty():
        parents = materialize_compactly(
            edges.groupBy("high").agg(F.min("low").alias("low")), "pointers"
        )
        edges_with_parents = edges.join(parents.toDF("high", "own"), "high").join(
            parents.toDF("low", "next"), "low", "left"
        )
        is_parent_edge = col("low") == col("own")
        new_src = when(is_parent_edge, col("high")).otherwise(col("own"))
        has_moved = ~is_parent_edge | col("next").isNotNull()
        edges = materialize_compactly(
            _canonicalize_edges(
                edges_with_parents, new_src, coalesce("next", "low"), has_moved
            ),
            "links",
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    grouped_edges = df.where(src != dst).groupBy(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return grouped_edges.agg(F.max(has_moved).alias("moved"))
