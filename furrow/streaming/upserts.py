"""Streaming upserts into versioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from furrow.sources.versioned import VersionedTable
from furrow.streaming.runner import StreamRun


def upsert_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    path: str,
    run: StreamRun,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert the stream's new and changed rows into a versioned table, and return the table.

    Rows hold totals rather than increments, so retrying a micro-batch after a failure is idempotent.
    `after_batch` is called with the full table after each upsert, before the micro-batch is committed.
    """
    table = VersionedTable(stream_df.sparkSession, path)
    table.create_if_absent(stream_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df)
        if after_batch:
            after_batch(table.read())

    run.execute(
        table=stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return table.read()
