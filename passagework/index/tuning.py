"""Metrics for tuning the probe count of an approximate search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from passagework.functions import vectors
from passagework.index.cells import Cells
from passagework.index.corpus import Corpus
from passagework.sources.scratch import materialize


def recall_by_probes(
    corpus: Corpus,
    queries_df: DataFrame,
    query_id: str,
    vector_column: str,
    k: int,
    probe_counts: Sequence[int],
) -> DataFrame:
    """Compute recall@k (`recall`) and the fraction of entries scanned (`scanned`) for each probe count (`probes`).

    One exact search covers all probe counts, because a ground-truth hit is found if and only if its cell is probed.
    """
    cells = Cells.from_table(corpus.cell_table, corpus.dimension)
    ground_truth_df = corpus.search(
        queries_df, query_id, k, vector=vector_column, columns=["cell"]
    )
    hit_counts_df = ground_truth_df.groupBy(query_id, "cell").agg(
        count("*").alias("hits")
    )
    cell_sizes_df = materialize(
        corpus.entries.groupBy("cell").agg(count("*").alias("size")), "cell-sizes"
    )
    entry_count = cell_sizes_df.agg(F.sum("size")).first()[0] or 0

    valid_queries_df = queries_df.where(
        vectors.is_valid(col(vector_column), corpus.dimension)
    )
    probe_structs = (
        struct(
            lit(n).alias("probes"), cells.probe(col(vector_column), n).alias("cells")
        )
        for n in probe_counts
    )
    probed_df = valid_queries_df.select(
        query_id, inline(array(*probe_structs))
    ).withColumn("cell", explode("cells"))
    stats_df = (
        probed_df.join(cell_sizes_df, "cell", "left")
        .join(hit_counts_df, [query_id, "cell"], "left")
        .fillna(0, ["size", "hits"])
    )
    query_count = count_distinct(query_id)
    return stats_df.groupBy("probes").agg(
        query_count.alias("queries"),
        try_divide(F.sum("hits"), query_count * min(k, entry_count)).alias("recall"),
        try_divide(F.sum("size"), query_count * float(entry_count)).alias("scanned"),
    )
