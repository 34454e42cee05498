"""Checks that report feed changes a database would have warned about or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators.change_feed import (
    CHANGE_ID,
    DELETE,
    INSERT,
    filter_applied_changes,
    is_op,
    is_view_delete,
)
from gravida.operators.joins import lookup
from gravida.operators.ordered import with_running_columns
from gravida.operators.stacking import union_by_name
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import View

PROTECTED_VIEW = View(
    "vw_participant_ethnicity", "SELECT participant_id, ethnicity FROM {demographics}"
)

# Downstream consumers match on the exact text of these notices.
VIEW_DELETE_NOTICE = "Deletion from view vw_participant_ethnicity is not allowed."
DUPLICATE_NOTICE = "Duplicate participant_id already exist "


def duplicate_notice() -> Column:
    """Build the notice for an insert whose participant ID already exists."""
    return F.concat(F.lit(DUPLICATE_NOTICE), F.col(PARTICIPANT_ID).cast("string"))


def view_delete_guard(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return a notice for each delete against ``vw_participant_ethnicity`` that matches a row.

    Also creates the view. No job applies these deletes, so the rows are retained.
    """
    view_deletes_df = (
        read_table(spark, data_dir, CHANGE_FEED)
        .filter(is_view_delete())
        .select(CHANGE_ID, PARTICIPANT_ID)
    )
    view_df = PROTECTED_VIEW.open(spark, data_dir)
    return lookup(
        view_deletes_df.distinct(), view_df, PARTICIPANT_ID, keys_from=view_deletes_df
    ).select(
        CHANGE_ID,
        PARTICIPANT_ID,
        "ethnicity",
        F.lit(VIEW_DELETE_NOTICE).alias("notice"),
    )


def duplicate_insert_check(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flag each applied insert whose participant already existed at that point in the feed.

    A participant's stored row is ordered before their changes as an initial event with ``exists``
    set. An insert is then a duplicate if and only if the previous event has ``exists`` set.
    """
    existing_df = read_table(spark, data_dir, "demographics").select(
        PARTICIPANT_ID, F.lit(True).alias("exists")
    )
    changes_df = filter_applied_changes(
        read_table(spark, data_dir, CHANGE_FEED)
    ).select(
        PARTICIPANT_ID,
        CHANGE_ID,
        is_op(INSERT).alias("inserts"),
        (~is_op(DELETE)).alias("exists"),
    )
    events_df = union_by_name([existing_df, stored(changes_df)])
    inserted_ids_df = events_df.filter("inserts").select(PARTICIPANT_ID).distinct()
    lagged_df = with_running_columns(
        stored(lookup(events_df, inserted_ids_df, PARTICIPANT_ID, "left_semi")),
        [F.col(CHANGE_ID).isNotNull(), CHANGE_ID],
        group_by=[PARTICIPANT_ID],
        previous={"existed": "exists"},
        drop_copies=True,
    )
    is_duplicate = F.col("existed").eqNullSafe(True)
    return lagged_df.filter("inserts").select(
        CHANGE_ID,
        PARTICIPANT_ID,
        is_duplicate.alias("is_duplicate"),
        F.when(is_duplicate, duplicate_notice()).alias("notice"),
    )
