"""Streaming jobs that annotate and count reviews.

Duplicate reviews may arrive arbitrarily late, so neither job sets a watermark.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from passagework.models.base import ChatModel
from passagework.operators.partitioning import get_parallelism
from passagework.operators.resumable import not_yet_stored
from passagework.plans.dashboards import compute_daily_counts
from passagework.plans.reviews import annotate, annotate_with_customers, with_product
from passagework.sources import tables
from passagework.streaming.runner import StreamRun

# Deduplication state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def annotate_review_stream(
    reviews: DataFrame,
    customers: DataFrame,
    model: ChatModel,
    table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Annotate known customers' reviews and append them to `table`, skipping those already stored.

    Reviews are deduplicated against the target table, so a batch job can backfill it first, and a
    replayed batch adds only missing rows. Only row groups within a batch's id range are read.
    """

    def append_new_reviews(batch_df: DataFrame, _: str) -> None:
        in_id_range = col("review_id").between(
            *batch_df.agg(F.min("review_id"), F.max("review_id")).first()
        )
        new_reviews = not_yet_stored(
            batch_df.dropDuplicates(["review_id"]),
            table,
            ["review_id"],
            within=in_id_range,
        )
        tables.append(annotate_with_customers(new_reviews, customers, model), table)

    return run.start(reviews, append_new_reviews)


def maintain_daily_counts(
    reviews: DataFrame,
    products: DataFrame,
    model: ChatModel,
    table: str,
    run: StreamRun,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep `table` up to date with `compute_daily_counts` over all distinct reviews received so far.

    Review ids and counts are kept in streaming state, so each batch is processed incrementally. The
    number of state partitions is fixed on the first run and defaults to one per core.
    """
    projected_reviews = reviews.select("review_id", "review_date", "review")
    distinct_reviews = projected_reviews.mapInArrow(
        _deduplicate_locally, projected_reviews.schema
    ).dropDuplicates(["review_id"])
    daily_counts = compute_daily_counts(
        with_product(annotate(distinct_reviews, model), products)
    )
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_parallelism(reviews)
        ),
    }
    return run.start(
        daily_counts,
        lambda batch_df, _: tables.replace(batch_df, table),
        "complete",
        settings,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `review_id` before the shuffle to reduce skew.

    Streaming deduplication has no map-side step, so every duplicate of a review would otherwise go to one task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["review_id"]), batch["review_id"]))
