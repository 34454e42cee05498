"""Streaming job that enforces participant id uniqueness on inserts.

The ``insert_attempts`` table records every attempt with its new row. Accepted attempts have a null
``notice``, so accepted ids and duplicate notices are committed atomically and stay consistent.

The state store tracks the change ids seen and, per participant id, the number of inserts delivered
and whether the id exists in demographics. Demographics files are ingested once each as a second
stream, so a micro-batch rescans neither them nor earlier attempts. Ids are tracked with an
aggregation, whose partial aggregation before the shuffle prevents skew from a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.guards import duplicate_notice
from gravida.operators.change_feed import (
    CHANGE_ID,
    INSERT,
    filter_applied_changes,
    is_op,
)
from gravida.operators.joins import lookup
from gravida.operators.stacking import union_by_name
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.store import Version, get_output_table
from gravida.sources.tables import Folders, stream_table
from gravida.streaming.feed import (
    BYTES_PER_BATCH,
    run_stream,
    stream_feed,
    build_versioned_writer,
)


def track_insert_attempts(feed_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """Build an update-mode stream of new insert attempts and the state of their participant ids.

    Within a micro-batch, an id's ``deliveries`` sum to its count from earlier batches: the state
    contributes the running total, and each delivery in the current batch contributes -1.
    """
    inserts_df = filter_applied_changes(feed_df).filter(is_op(INSERT))
    attempts_df = inserts_df.select(
        CHANGE_ID, PARTICIPANT_ID, "new_row"
    ).dropDuplicates([CHANGE_ID])
    deliveries_df = inserts_df.select(PARTICIPANT_ID, F.lit(-1).alias("deliveries"))
    existing_ids_df = demographics_df.select(
        PARTICIPANT_ID, F.lit(True).alias("is_stored")
    )
    totals_df = (
        union_by_name([deliveries_df, existing_ids_df])
        .groupBy(PARTICIPANT_ID)
        .agg(
            F.count("deliveries").alias("deliveries"),
            F.max("is_stored").alias("is_stored"),
        )
    )
    return union_by_name(
        [attempts_df, deliveries_df, totals_df.filter(F.col("deliveries") > 0)]
    )


def guard_batch(version: Version, batch: DataFrame) -> None:
    """Append a micro-batch's insert attempts, accepting only the first for each unused id."""
    is_stored = F.count("is_stored") > 0
    is_new_id = (F.sum("deliveries") == 0) & ~is_stored
    id_status_df = batch.groupBy(PARTICIPANT_ID).agg(
        F.when(is_new_id, F.min(CHANGE_ID)).alias("winner"),
        is_stored.alias("already_stored"),
    )
    attempts_df = batch.dropna(subset=CHANGE_ID).select(
        CHANGE_ID, PARTICIPANT_ID, "new_row.*"
    )
    is_duplicate = ~F.col(CHANGE_ID).eqNullSafe(F.col("winner"))
    notice = F.when(is_duplicate, duplicate_notice()).alias("notice")
    joined_df = lookup(attempts_df, id_status_df, PARTICIPANT_ID)
    version.append(joined_df.select(*attempts_df.columns, "already_stored", notice))


def stream_duplicate_guard(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Process incoming inserts and return the accepted and duplicate attempt counts per id.

    An id that was ever in demographics or accepted cannot be reused, even after a delete.
    Demographics files that arrive while the job is running take effect from the next micro-batch.
    A new stored version of demographics takes effect from the next run.
    """
    feed_df = stream_feed(spark, data_dir, bytes_per_batch)
    stream_df = track_insert_attempts(
        feed_df, stream_table(spark, data_dir, "demographics")
    )
    table = get_output_table(spark, output_dir, "insert_attempts")
    writer = build_versioned_writer(stream_df, table, guard_batch).outputMode("update")
    run_stream(spark, writer, table.path, poll_seconds)
    return (
        table.read()
        .groupBy(PARTICIPANT_ID)
        .agg(
            F.bool_and("already_stored").alias("already_stored"),
            F.count_if(F.col("notice").isNull()).alias("accepted_count"),
            F.count("notice").alias("duplicate_count"),
        )
    )
