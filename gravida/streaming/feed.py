"""Shared streaming helpers: the change feed source, the query runner and a versioned writer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gravida.session import ROCKSDB_STATE_STORE_SETTINGS, unless_set
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.scratch import scratch_scope, stored
from gravida.sources.store import StoredTable, Version
from gravida.sources.tables import Folders, stream_table

# Split a backlog into micro-batches of about this size to limit the work lost on failure.
BYTES_PER_BATCH = 64 * 2**30

# Progress keys of a streamed table: the checkpoint's query id and the last committed batch id.
STREAM_ID = "stream_id"
BATCH_ID = "batch_id"


def stream_feed(
    spark: SparkSession, data_dir: Folders, bytes_per_batch: int
) -> DataFrame:
    """Read the change feed as a streaming DataFrame."""
    return stream_table(spark, data_dir, CHANGE_FEED, bytes_per_batch=bytes_per_batch)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    poll_seconds: int | None,
) -> None:
    """Process all new data since the last run. With ``poll_seconds``, keep polling until stopped."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with unless_set(spark, ROCKSDB_STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_versioned_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[Version, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that atomically publishes one version of ``table`` per micro-batch.

    Each batch is materialized once, which also commits its state, and ``write_batch`` reads that
    copy. Spark replays a batch if the job stopped between publishing and checkpointing. The table
    records its last batch id and skips replays, which makes the write idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        previous_version = table.current()
        if previous_version.progress.get(STREAM_ID, stream_id) != stream_id:
            raise RuntimeError(f"{table.path} was written under another checkpoint")
        with scratch_scope():
            materialized_df = stored(batch_df)
            if batch_id > previous_version.progress.get(BATCH_ID, -1):
                with table.new_version(
                    keep_parts=True, after=previous_version
                ) as version:
                    version.progress |= {STREAM_ID: stream_id, BATCH_ID: batch_id}
                    write_batch(version, materialized_df)

    return stream_df.writeStream.foreachBatch(commit_batch)
