"""Streaming jobs for index updates and question answering."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passagework.index.vector_index import VectorIndex
from passagework.plans.chains import Chain
from passagework.sources import tables
from passagework.streaming.runner import StreamRun


def merge_change_stream(
    change_feed: DataFrame, index_name: str, run: StreamRun
) -> StreamingQuery:
    """Merge a stream of source changes into a stored index.

    The index tracks each key's version, even after a delete, so the stream is stateless
    and safely handles replays and arbitrarily late changes.
    """
    return run.start(
        change_feed,
        lambda batch_df, _: VectorIndex(batch_df.sparkSession, index_name).follow(
            batch_df
        ),
    )


def answer_questions(
    questions: DataFrame, chain: Chain, table: str, run: StreamRun
) -> StreamingQuery:
    """Run `chain` on a question stream and append the results to `table` exactly once, partitioned by `batch`."""
    return run.start(
        questions,
        lambda batch_df, batch_name: tables.append_batch_idempotent(
            chain.run(batch_df), table, batch_name
        ),
    )
