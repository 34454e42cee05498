"""Streaming job that maintains the audit table.

Redelivered changes are deduplicated on ``change_id``, and the Parquet sink commits each micro-batch
exactly once. Audit rows and rejected changes are partitions of one sink, so they commit atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.changes import audit_value_columns, changed_date
from gravida.operators.change_feed import CHANGE_ID, rejection_reason
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID, SCHEMAS
from gravida.sources.store import QUARANTINE
from gravida.sources.tables import Folders
from gravida.streaming.feed import BYTES_PER_BATCH, run_stream, stream_feed

STREAMED_AUDIT = "streamed_audit"
AUDIT = "audit"


def route_changes(feed_df: DataFrame) -> DataFrame:
    """Deduplicate changes and route each to ``audit`` or ``quarantine``, as recorded in ``part``."""
    changes_df = feed_df.dropDuplicates([CHANGE_ID]).withColumn(
        "reason", rejection_reason()
    )
    is_valid = F.isnull("reason")
    audit_row = F.struct(
        CHANGE_ID, PARTICIPANT_ID, *audit_value_columns(), changed_date()
    )
    return changes_df.select(
        F.when(is_valid, audit_row).alias(AUDIT),
        F.when(~is_valid, F.struct("*")).alias(QUARANTINE),
        F.when(is_valid, AUDIT).otherwise(QUARANTINE).alias("part"),
    )


def read_streamed_audit(
    spark: SparkSession, output_dir: str, part: str = AUDIT
) -> DataFrame:
    """Read the ``audit`` (default) or ``quarantine`` rows of all committed micro-batches."""
    schema = route_changes(spark.read.schema(SCHEMAS[CHANGE_FEED]).parquet()).schema
    output_df = spark.read.schema(schema).parquet(f"{output_dir}/{STREAMED_AUDIT}")
    return output_df.filter(F.col("part") == part).select(f"{part}.*")


def stream_change_audit(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append exactly one audit row per applied change, even if it is late or redelivered."""
    base_dir = output_dir or create_scratch_folder(spark)
    path = f"{base_dir}/{STREAMED_AUDIT}"
    changes_df = route_changes(stream_feed(spark, data_dir, bytes_per_batch))
    writer = (
        changes_df.writeStream.format("parquet")
        .partitionBy("part")
        .option("path", path)
    )
    run_stream(spark, writer, path, poll_seconds)
    return read_streamed_audit(spark, base_dir)
