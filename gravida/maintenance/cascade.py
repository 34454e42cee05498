"""Cascade participant deletes to all clinical tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.audited import to_change_records, open_table
from gravida.maintenance.working_table import WorkingTable
from gravida.operators.change_feed import (
    CHANGE_ID,
    DELETE,
    filter_applied_changes,
    is_op,
)
from gravida.operators.joins import lookup
from gravida.operators.stacking import union_with_label
from gravida.session import map_concurrently
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES, PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table


def get_deleted_participants(feed: DataFrame) -> DataFrame:
    """Return the participant ids whose latest applied change is a delete."""
    is_deleted = F.max_by(is_op(DELETE), CHANGE_ID).alias("deleted")
    latest_status = filter_applied_changes(feed).groupBy(PARTICIPANT_ID).agg(is_deleted)
    return latest_status.filter("deleted").select(PARTICIPANT_ID)


def cohort_delete_cascade(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Remove the feed's deleted participants from every clinical table, and return the counts.

    Each table is published atomically, and the job is idempotent. Earlier table versions still
    contain the deleted rows until a retention policy expires them.
    """
    target_dir = output_dir or create_scratch_folder(spark)
    tables = map_concurrently(
        spark, partial(open_table, spark, data_dir, target_dir), CLINICAL_TABLES
    )
    deleted_ids = stored(
        get_deleted_participants(read_table(spark, data_dir, CHANGE_FEED))
    )

    def delete_participants(table: WorkingTable) -> tuple[str, DataFrame]:
        before = table.rows
        with table.step("cascade"):
            table.write(lookup(before, deleted_ids, PARTICIPANT_ID, "left_anti"))
            table.audit(
                to_change_records(
                    before.join(deleted_ids, PARTICIPANT_ID, "left_semi"), DELETE
                )
            )
        return table.name, _counts(before, table.rows)

    return union_with_label(
        dict(map_concurrently(spark, delete_participants, tables)), "table_name"
    )


def _counts(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = union_with_label({"given": before, "remaining": after}, "side")
    remaining_count = F.count_if(F.col("side") == "remaining")
    per_participant = combined.groupBy(PARTICIPANT_ID).agg(
        (F.count("*") - 2 * remaining_count).alias("removed"),
        remaining_count.alias("remaining"),
    )
    totals = []
    for status in ("removed", "remaining"):
        totals.append(F.zeroifnull(F.sum(status)).alias(f"{status}_rows"))
        totals.append(F.count_if(F.col(status) > 0).alias(f"{status}_participants"))
    return per_participant.agg(*totals)
