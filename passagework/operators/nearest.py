"""Exact top-k similarity join.

Each task keeps a running top k per query. Only these partial results are then shuffled,
and a window function merges them.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from passagework.functions.metrics import METRICS
from passagework.operators.blocks import Matches, estimate_array_bytes, match_in_blocks
from passagework.operators.ranking import top_k
from passagework.operators.shortlists import TopKAccumulator


def nearest(
    queries_df: DataFrame,
    entries_df: DataFrame,
    dimension: int,
    k: int,
    metric: str,
    tiebreak_cols: Sequence[str] = ("entry",),
) -> Matches:
    """Return the `k` nearest entries per query as `query`, the tiebreak columns, `score` and a 1-based `rank`.

    `queries_df` has `query`, a valid `vector` and optionally `scopes` and `excluded` (a list of entries).
    `entries_df` has `entry`, a valid `vector`, optionally `scope`, and the columns in `tiebreak_cols`, which
    must include `entry` and break score ties in ascending order. For `l2`, lower scores are better.
    """
    if metric not in METRICS:
        raise ValueError(f"The metric must be one of {list(METRICS)}, not {metric!r}")
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def match_block(
        query_block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulator = TopKAccumulator(
            query_block, dimension, k, METRICS[metric], tiebreak_cols
        )
        for batch in batches:
            accumulator.offer(batch)
        yield from accumulator.result()

    row_bytes = lit(16 + 4 * dimension)
    query_bytes = row_bytes + estimate_array_bytes(queries_df, "excluded")
    join_inputs = queries_df.withColumn("bytes", query_bytes), entries_df.withColumn(
        "bytes", row_bytes
    )
    fields = [
        queries_df.schema["query"],
        *(entries_df.schema[name] for name in tiebreak_cols),
        StructField("gain", DoubleType()),
    ]
    matches = match_in_blocks(*join_inputs, match_block, StructType(fields))

    top_k_df = top_k(matches.rows, ["query"], [desc("gain"), *tiebreak_cols], k)
    score = F.abs("gain") if metric == "l2" else col("gain")
    return matches._replace(rows=top_k_df.withColumn("score", score).drop("gain"))
