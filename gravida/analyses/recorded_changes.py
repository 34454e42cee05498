"""Per-participant queries over the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm
from gravida.operators.change_feed import (
    CHANGE_ID,
    filter_applied_changes,
    refused_changes,
    is_upsert,
)
from gravida.operators.lateral import FOUND, RECENCY_RANK, asof_join
from gravida.operators.ordered_text import concat_text_chunks, merge_text_chunks
from gravida.operators.stacking import union_by_name
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import TableFunction

HISTORY_SEPARATOR = " -> "

# Spark pushes the rank limit below the shuffle by participant, so each task emits only its local
# top N changes per participant, however many rows it holds.
LATEST_CHANGES = TableFunction(
    "latest_changes",
    "wanted_id BIGINT, how_many INT DEFAULT 3",
    """
    SELECT participant_id, recency, change_id, op, changed_at, bmi_kgm2_v1, medications
    FROM (
        SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY change_id DESC) AS recency
        FROM (
            SELECT DISTINCT participant_id, change_id, op, changed_at,
                if(op = 'DELETE', old_row.bmi_kgm2_v1, new_row.bmi_kgm2_v1) AS bmi_kgm2_v1,
                if(op = 'DELETE', old_row.medications, new_row.medications) AS medications
            FROM {demographics_changes}
            WHERE op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL
               OR op = 'DELETE' AND NOT via_view
        )
    )
    WHERE participant_id = wanted_id AND recency <= how_many
    """,
)


def with_latest_changes(
    participants_df: DataFrame,
    data_dir: Folders,
    count: int = 3,
    *,
    keep_all: bool = False,
) -> DataFrame:
    """Lateral join each row to the latest ``count`` changes for its participant.

    Only applied changes are included, and redelivered events are deduplicated. ``recency`` ranks
    them by descending ``change_id``. Deletes report the old values; inserts and updates report the
    new ones. Rows with a null ``participant_id`` or no matching change are dropped, unless
    ``keep_all`` is set, in which case they appear once with null change columns.
    """
    spark = participants_df.sparkSession
    LATEST_CHANGES.register(spark, data_dir)
    return spark.sql(
        f"""SELECT asking.*, found.* EXCEPT ({PARTICIPANT_ID})
            FROM {{participants}} AS asking {"LEFT" if keep_all else "INNER"} JOIN
                 LATERAL {LATEST_CHANGES.name}(asking.{PARTICIPANT_ID}, {count:d}) AS found""",
        participants=participants_df,
    )


def gdm_latest_changes(
    spark: SparkSession, data_dir: Folders, *, count: int = 3
) -> DataFrame:
    """Return the latest applied demographics changes for each GDM patient.

    Calls the ``latest_changes(id, count)`` table function per patient and leaves it registered.
    """
    patients_df = read_table(spark, data_dir, "glucose_tests").filter(has_gdm())
    return with_latest_changes(patients_df.select(PARTICIPANT_ID), data_dir, count)


def latest_changes_of(
    spark: SparkSession, data_dir: Folders, *, participant_id: int, count: int = 3
) -> DataFrame:
    """Return the ``gdm_latest_changes`` columns for one participant, regardless of diagnosis."""
    LATEST_CHANGES.register(spark, data_dir)
    return spark.sql(
        f"SELECT * FROM {LATEST_CHANGES.name}(?, ?)", [participant_id, count]
    )


def changes_before_refusals(
    spark: SparkSession, data_dir: Folders, *, count: int = 3
) -> DataFrame:
    """Join each rejected change and its reason to the applied changes that preceded it.

    Matches the participant's latest ``count`` changes with a lower ``change_id``, as context for
    reviewing the quarantine. A rejected change with no match appears once, with nulls.
    """
    feed_df = read_table(spark, data_dir, CHANGE_FEED)
    change_cols = (CHANGE_ID, "op", "changed_at")
    rejected_df = stored(
        refused_changes(feed_df).select(CHANGE_ID, PARTICIPANT_ID, "reason")
    )
    applied_df = filter_applied_changes(feed_df).select(PARTICIPANT_ID, *change_cols)
    joined_df = asof_join(
        rejected_df, applied_df, PARTICIPANT_ID, CHANGE_ID, count=count, keep_all=True
    )
    earlier_cols = [F.col(FOUND)[name].alias(f"earlier_{name}") for name in change_cols]
    return joined_df.select(*rejected_df.columns, RECENCY_RANK, *earlier_cols)


def view_edit_conflicts(
    spark: SparkSession, data_dir: Folders, *, hours: int = 24
) -> DataFrame:
    """Find direct changes made shortly after the same row was edited through the view.

    Each is joined to the latest view edit in the preceding ``hours`` by event time, so changes
    without a timestamp are excluded. Log order alone determines which was applied last, and
    ``overrides_view_edit`` is true if the direct change was. Redelivered events are deduplicated.
    """
    applied_df = filter_applied_changes(read_table(spark, data_dir, CHANGE_FEED))
    direct_df = applied_df.filter("NOT via_view").select(
        CHANGE_ID, PARTICIPANT_ID, "op", "changed_at"
    )
    conflicts_df = asof_join(
        stored(direct_df.distinct()),
        applied_df.filter("via_view").select(CHANGE_ID, PARTICIPANT_ID, "changed_at"),
        PARTICIPANT_ID,
        "changed_at",
        then_by=[CHANGE_ID],
        inclusive=True,
        within=timedelta(hours=hours),
    )
    view_edit = F.col(FOUND)
    return conflicts_df.select(
        *direct_df.columns,
        view_edit[CHANGE_ID].alias("view_change_id"),
        view_edit["changed_at"].alias("view_changed_at"),
        (F.col(CHANGE_ID) > view_edit[CHANGE_ID]).alias("overrides_view_edit"),
    )


def medication_trail_pieces(
    spark: SparkSession, data_dir: Folders, *, separator: str = HISTORY_SEPARATOR
) -> DataFrame:
    """Return ``medication_trail`` in ordered chunks, for histories too long for one string."""
    return _split_medications(spark, data_dir, separator, skip_repeats=True)


def medication_trail(
    spark: SparkSession, data_dir: Folders, *, separator: str = HISTORY_SEPARATOR
) -> DataFrame:
    """Concatenate each participant's medication history into one string, with an entry count.

    The demographics value comes first, followed by inserts and updates in ``change_id`` order.
    Nulls and consecutive duplicates are skipped. Deletes do not end a history.
    """
    chunks_df = medication_trail_pieces(spark, data_dir, separator=separator)
    histories_df = merge_text_chunks(chunks_df, separator, [PARTICIPANT_ID])
    return histories_df.toDF(PARTICIPANT_ID, "trail", "entry_count")


def medications_tried(
    spark: SparkSession, data_dir: Folders, *, separator: str = "; "
) -> DataFrame:
    """Concatenate each participant's distinct medication entries in order of first occurrence.

    Uses the same entries as ``medication_trail``, deduplicated by exact match. The result stays
    short even if a faulty producer repeatedly alternates between a few values.
    """
    chunks_df = _split_medications(spark, data_dir, separator, distinct=True)
    medications_df = merge_text_chunks(chunks_df, separator, [PARTICIPANT_ID])
    return medications_df.toDF(PARTICIPANT_ID, "medications", "entry_count")


def _split_medications(
    spark: SparkSession, data_dir: Folders, separator: str, **options: bool
) -> DataFrame:
    baseline_df = read_table(spark, data_dir, "demographics").select(
        PARTICIPANT_ID, "medications"
    )
    upserts_df = (
        read_table(spark, data_dir, CHANGE_FEED)
        .filter(is_upsert() & F.col(PARTICIPANT_ID).isNotNull())
        .select(PARTICIPANT_ID, "new_row.medications", CHANGE_ID)
    )
    return concat_text_chunks(
        union_by_name([baseline_df, upserts_df]),
        "medications",
        separator,
        order_by=[F.col(CHANGE_ID).isNotNull(), CHANGE_ID],
        group_by=[PARTICIPANT_ID],
        **options,
    )
