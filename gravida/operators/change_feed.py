"""Validate a change data capture (CDC) feed and merge it into a table.

A feed row has a ``change_id``, a ``participant_id``, an ``op``, ``via_view`` and the structs
``old_row`` and ``new_row``. Changes are ordered by ``change_id`` alone, and rows with the same id
are duplicate deliveries of one change.

Merging works on *states*: rows of ``participant_id``, ``last_change_id`` and ``details``, where
null details mark a tombstone. The state with the highest ``last_change_id`` wins, so merging is
order-independent and idempotent. This makes late-arriving and replayed changes safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.operators.edits import deduplicate_keep_last
from gravida.operators.membership import with_exists_flag
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID, SCHEMAS

CHANGE_ID = "change_id"
LAST_CHANGE_ID = "last_change_id"

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
OPERATIONS = (INSERT, UPDATE, DELETE)

DETAIL_COLUMNS = SCHEMAS[CHANGE_FEED]["new_row"].dataType.fieldNames()


def is_op(*operations: str) -> Column:
    """Check whether ``op`` is one of the operations. Matching is case- and whitespace-sensitive."""
    return F.col("op").isin(*operations)


def is_upsert() -> Column:
    """Check whether a change is an insert or update with a non-null ``new_row``."""
    # The second predicate matches no extra rows, but enables nested column pruning. Unless a query
    # references a struct field, Spark reads every field, including long text, for the null check.
    has_new_row = F.col("new_row").isNotNull() | F.col(
        "new_row.bmi_kgm2_v1"
    ).eqNullSafe(0)
    return is_op(INSERT, UPDATE) & has_new_row


def is_view_delete() -> Column:
    """Check whether a change is a delete issued through the protected view."""
    return is_op(DELETE) & F.col("via_view")


def filter_applied_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that take effect, without removing duplicate deliveries."""
    return feed.filter(_is_applicable())


def refused_changes(feed: DataFrame) -> DataFrame:
    """Return the rejected changes, deduplicated, with a ``reason`` column."""
    rejected = feed.filter(~_is_applicable().eqNullSafe(True))
    # Streaming keeps the compared columns in state, so use only the id. Batch is faster on full rows.
    deduplicated = (
        rejected.dropDuplicates([CHANGE_ID])
        if feed.isStreaming
        else rejected.distinct()
    )
    return deduplicated.withColumn("reason", rejection_reason())


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is applicable."""
    return (
        F.when(_is_applicable(), None)
        .when(F.col("op").isNull() | ~is_op(*OPERATIONS), "unknown_operation")
        .when(F.col(PARTICIPANT_ID).isNull(), "missing_participant_id")
        .when(is_view_delete(), "delete_through_view")
        .otherwise("missing_new_row")
    )


def exclude_known_changes(changes: DataFrame, known_changes: DataFrame) -> DataFrame:
    """Return the changes whose id is not in ``known_changes``.

    Only ids are shuffled if nearly all are new, or nearly all are known, as in a replayed feed.
    """
    flagged = with_exists_flag(changes, known_changes, CHANGE_ID, "_is_known")
    return flagged.filter("NOT _is_known").drop("_is_known")


def table_to_states(table: DataFrame) -> DataFrame:
    """Convert table rows to states. Any change supersedes a row with no ``last_change_id``."""
    has_change_id = LAST_CHANGE_ID in table.columns
    last_change_id = (
        F.col(LAST_CHANGE_ID) if has_change_id else F.lit(None).cast("bigint")
    )
    details = F.struct(*DETAIL_COLUMNS).alias("details")
    return table.select(PARTICIPANT_ID, last_change_id.alias(LAST_CHANGE_ID), details)


def states_of_changes(feed: DataFrame) -> DataFrame:
    """Convert each applied change to the resulting participant state."""
    return filter_applied_changes(feed).select(
        PARTICIPANT_ID,
        F.col(CHANGE_ID).alias(LAST_CHANGE_ID),
        F.when(~is_op(DELETE), F.col("new_row")).alias("details"),
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each participant."""
    return deduplicate_keep_last(states, [PARTICIPANT_ID], [LAST_CHANGE_ID])


def upsert_states(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` states into ``existing`` (one row per participant), keeping the latest.

    Unaffected rows only go through an anti-join, so a small feed does not shuffle a large table.
    """
    incoming_ids = incoming.select(PARTICIPANT_ID).distinct()
    unaffected = existing.join(incoming_ids, PARTICIPANT_ID, "left_anti")
    matched = existing.dropna(subset=LAST_CHANGE_ID).join(
        incoming_ids, PARTICIPANT_ID, "left_semi"
    )
    return unaffected.unionByName(get_latest_states(matched.unionByName(incoming)))


def get_active_rows(states: DataFrame) -> DataFrame:
    """Convert the latest states to table rows with ``last_change_id``, dropping tombstones."""
    active = states.filter(F.col("details").isNotNull())
    return active.select(PARTICIPANT_ID, "details.*", LAST_CHANGE_ID)


def merge_changes(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert or delete each participant's row according to their latest applied change."""
    return get_active_rows(
        upsert_states(table_to_states(table), states_of_changes(feed))
    )


def _is_applicable() -> Column:
    is_direct_delete = is_op(DELETE) & ~F.col("via_view")
    return F.col(PARTICIPANT_ID).isNotNull() & (is_upsert() | is_direct_delete)
