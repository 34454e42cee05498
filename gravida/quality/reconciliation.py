"""Null-aware reconciliation of IDs and rows between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators.change_feed import (
    CHANGE_ID,
    DELETE,
    UPDATE,
    filter_applied_changes,
    is_op,
)
from gravida.operators.membership import (
    filter_not_in,
    find_unmatched_rows,
    with_in_subquery_flag,
)
from gravida.operators.stacking import union_with_label
from gravida.session import map_concurrently
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.tables import Folders, locate_table, read_table

AUDITED_COLUMNS = ("ethnicity", "age_above_30", "height_m", "bmi_kgm2_v1")


def feed_id_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return row counts for IDs found only in the change feed or only in demographics.

    ``verdict`` is ``absent`` if the ID is definitely missing from the other table, and
    ``undecided`` if a null ID on either side could match. Null IDs form one group per table.
    """
    pairs = {"demographics": CHANGE_FEED, CHANGE_FEED: "demographics"}
    id_dfs = {
        name: read_table(spark, data_dir, name).select(PARTICIPANT_ID) for name in pairs
    }

    def find_unmatched_ids(name: str) -> DataFrame:
        return find_unmatched_rows(
            id_dfs[name], id_dfs[pairs[name]], PARTICIPANT_ID, "is_certain"
        )

    unmatched_df = union_with_label(
        dict(zip(pairs, map_concurrently(spark, find_unmatched_ids, pairs))),
        "table_name",
    )
    verdict = F.when(F.bool_and("is_certain"), "absent").otherwise("undecided")
    return unmatched_df.groupBy("table_name", PARTICIPANT_ID).agg(
        F.count("*").alias("row_count"), verdict.alias("verdict")
    )


def rows_absent_from(
    spark: SparkSession, data_dir: Folders, *, table: str, other: str
) -> DataFrame:
    """Return rows of ``table`` whose participant is not in ``other``, with ``NOT IN`` semantics."""
    df, other_df = (
        locate_table(spark, data_dir, name).read(spark) for name in (table, other)
    )
    return filter_not_in(df, other_df, PARTICIPANT_ID)


def changes_of_unknown_participants(
    spark: SparkSession, data_dir: Folders
) -> DataFrame:
    """Count changes by ``op`` for participants that are definitely missing from demographics.

    Inserts are expected here. Updates and deletes either follow such an insert or are orphaned.
    """
    feed_df, demographics_df = (
        read_table(spark, data_dir, name) for name in (CHANGE_FEED, "demographics")
    )
    unmatched_df = filter_not_in(
        feed_df.select("op", "change_id", PARTICIPANT_ID),
        demographics_df,
        PARTICIPANT_ID,
    )
    return (
        unmatched_df.distinct()
        .groupBy("op")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct(PARTICIPANT_ID).alias("participant_count"),
        )
    )


def unexplained_old_rows(
    spark: SparkSession, data_dir: Folders, *, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Return applied updates and deletes whose before image matches no known participant state.

    Each indicates a change missing from the feed. Known states are the participant's demographics
    row and all their after images in the feed, regardless of order, compared on ``columns``.
    ``verdict`` is ``absent`` if every state differs in a non-null value, and ``undecided`` if a
    null could hide a match. Redelivered changes are deduplicated, and changes without a before
    image are skipped.
    """
    applied_df = filter_applied_changes(read_table(spark, data_dir, CHANGE_FEED))
    join_keys = [PARTICIPANT_ID, *columns]
    old_cols, new_cols = (
        [F.col(struct_name)[c].alias(c) for c in columns]
        for struct_name in ("old_row", "new_row")
    )
    after_images_df = applied_df.filter(~is_op(DELETE)).select(
        PARTICIPANT_ID, *new_cols
    )
    known_states_df = (
        read_table(spark, data_dir, "demographics")
        .select(join_keys)
        .union(after_images_df)
    )
    updates_and_deletes_df = applied_df.filter(
        is_op(UPDATE, DELETE) & F.isnotnull("old_row")
    )
    before_images_df = updates_and_deletes_df.select(
        CHANGE_ID, PARTICIPANT_ID, "op", *old_cols
    )
    unmatched_df = with_in_subquery_flag(
        before_images_df, known_states_df, join_keys, "is_recorded"
    ).filter("is_recorded IS NOT TRUE")
    verdict = F.when(F.isnull("is_recorded"), "undecided").otherwise("absent")
    return unmatched_df.select(
        CHANGE_ID, PARTICIPANT_ID, "op", verdict.alias("verdict")
    ).distinct()
