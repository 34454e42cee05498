"""Row version history (SCD Type 2) of demographics, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators.change_feed import (
    DETAIL_COLUMNS,
    LAST_CHANGE_ID,
    states_of_changes,
    table_to_states,
)
from gravida.operators.ordered import with_running_columns
from gravida.operators.stacking import union_by_name
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders, locate_table, read_table

VERSIONS = "demographics_versions"

# Sort order per participant: the initial row, the changes, then a sentinel for the last version.
_GIVEN, _CHANGE, _END = range(3)
_STEP_ORDER = ("stage", LAST_CHANGE_ID)


def build_row_versions(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build a numbered version for each maximal interval in which a participant exists unchanged.

    ``from_change_id`` is the change that opened the version, or null for the initial row.
    ``to_change_id`` is the change that closed it, or null if it is current. To handle skew, a
    participant with many changes is distributed across tasks.
    """
    initial_df = table_to_states(snapshot_df).withColumn("stage", F.lit(_GIVEN))
    changes_df = states_of_changes(feed_df).withColumn("stage", F.lit(_CHANGE))
    states_df = with_running_columns(
        union_by_name([initial_df, changes_df]),
        _STEP_ORDER,
        group_by=[PARTICIPANT_ID],
        previous={"before": "details"},
        drop_copies=True,
    )
    transitions_df = stored(
        states_df.filter(~F.col("details").eqNullSafe(F.col("before"))).drop("before")
    )

    sentinels_df = transitions_df.select(
        PARTICIPANT_ID, F.lit(_END).alias("stage")
    ).distinct()
    intervals_df = with_running_columns(
        union_by_name([transitions_df, sentinels_df]).withColumn(
            "opens", F.col("details").isNotNull().cast("int")
        ),
        _STEP_ORDER,
        group_by=[PARTICIPANT_ID],
        totals={"opened": "opens"},
        previous={"ended": "details", "from_change_id": LAST_CHANGE_ID},
    )
    return intervals_df.filter(F.col("ended").isNotNull()).select(
        PARTICIPANT_ID,
        (F.col("opened") - F.col("opens")).alias("version_number"),
        "ended.*",
        "from_change_id",
        F.col(LAST_CHANGE_ID).alias("to_change_id"),
    )


def demographics_version_history(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each demographics row, with its opening and closing change IDs."""
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("demographics", CHANGE_FEED)
    )
    return get_output_table(spark, output_dir, VERSIONS).replace(
        build_row_versions(*input_dfs)
    )


def demographics_as_of(
    spark: SparkSession, data_dir: Folders, *, change_id: int
) -> DataFrame:
    """Read demographics as of ``change_id`` (inclusive) from the stored version history."""
    has_started, has_ended = (
        F.col(bound) <= change_id for bound in ("from_change_id", "to_change_id")
    )
    versions_df = locate_table(spark, data_dir, VERSIONS).read(spark)
    active_df = versions_df.filter(
        ~has_started.eqNullSafe(False) & ~has_ended.eqNullSafe(True)
    )
    return active_df.select(PARTICIPANT_ID, *DETAIL_COLUMNS)
