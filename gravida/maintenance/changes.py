"""Apply the change feed to demographics and maintain its audit trail."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.audited import (
    AUDIT_LOG,
    ENROL,
    FEED_POSITION,
    MERGE,
    SOURCE_CHANGE_ID,
    AuditedDemographicsTable,
    AuditLogCounts,
)
from gravida.operators.change_feed import (
    CHANGE_ID,
    INSERT,
    LAST_CHANGE_ID,
    UPDATE,
    filter_applied_changes,
    is_op,
    merge_changes,
    refused_changes,
    is_upsert,
)
from gravida.operators.diff import diff_rows
from gravida.operators.edits import deduplicate_keep_last, with_serial_ids
from gravida.operators.joins import lookup
from gravida.operators.ordered import with_running_columns, with_row_number
from gravida.operators.stacking import (
    create_single_row_df,
    union_by_name,
    union_with_label,
)
from gravida.session import run_concurrently
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.scratch import scratch_scope, stored
from gravida.sources.store import QUARANTINE, get_output_table
from gravida.sources.tables import Folders, read_validated_table, read_table


class MergeCounts(NamedTuple):
    """The number of new changes a merge logged and rejected, and how many logged ones were stale."""

    logged_count: int
    refused_count: int
    stale_count: int


def audit_value_columns() -> list[Column]:
    """Return the audit columns for a change record with ``op``, ``old_row`` and ``new_row``.

    An insert logs the new values and a delete the old ones. An update logs the old values with
    the new BMI.
    """

    def audit_value(column: str, *new_value_ops: str) -> Column:
        new = F.col(f"new_row.{column}")
        old = F.col(f"old_row.{column}")
        return F.when(is_op(*new_value_ops), new).otherwise(old)

    return [
        audit_value("ethnicity", INSERT).alias("ethnicity"),
        audit_value("age_above_30", INSERT).alias("age_above_30"),
        audit_value("height_m", INSERT).try_cast("decimal(10,2)").alias("height_m"),
        audit_value("bmi_kgm2_v1", INSERT, UPDATE)
        .try_cast("decimal(10,2)")
        .alias("bmi_kgm2_v1"),
        F.initcap("op").alias("operation"),
    ]


def changed_date() -> Column:
    """Return a change's event time, falling back to its arrival time if the source omitted it."""
    return F.coalesce("changed_at", "received_at").alias("changed_date")


def build_audit_rows(feed: DataFrame) -> DataFrame:
    """Build one audit row per delivery of an applied change. Redeliveries produce duplicates."""
    applied = filter_applied_changes(feed)
    return applied.select(
        CHANGE_ID, PARTICIPANT_ID, *audit_value_columns(), changed_date()
    )


def build_audit_log(feed: DataFrame) -> DataFrame:
    """Deduplicate the audit rows and prepend a sequential ``log_id`` in change id order."""
    audit_rows = build_audit_rows(feed)
    numbered = with_row_number(audit_rows, [CHANGE_ID], "log_id", drop_copies=True)
    return numbered.select("log_id", *audit_rows.columns)


def merge_feed(table: AuditedDemographicsTable, feed: DataFrame) -> MergeCounts:
    """Within a step, log and apply new changes, and quarantine the rejected ones.

    Each participant's latest change upserts or deletes the row, unless that change is stale.
    """

    def apply_changes(changes: DataFrame) -> AuditLogCounts:
        if LAST_CHANGE_ID in table.rows.columns and changes.isEmpty():
            return AuditLogCounts()
        if (positions := table.feed_positions()) is not None:
            joined = lookup(changes, positions, PARTICIPANT_ID, "left", keys_from=feed)
            is_stale = (F.col(CHANGE_ID) <= F.col(FEED_POSITION)).eqNullSafe(True)
            changes = joined.withColumn("is_stale", is_stale).drop(FEED_POSITION)
        # Without joins, rereading a few feed columns is cheaper than materializing all of them.
        if positions is not None or table.version.locations(AUDIT_LOG):
            changes = stored(changes)
        log_counts, _ = run_concurrently(
            table.spark, lambda: table.audit(changes), lambda: write_latest(changes)
        )
        return log_counts

    def write_latest(changes: DataFrame) -> None:
        non_stale = changes.filter("NOT is_stale").select(
            PARTICIPANT_ID, CHANGE_ID, "op", "new_row"
        )
        latest = stored(deduplicate_keep_last(non_stale, [PARTICIPANT_ID], [CHANGE_ID]))
        table.write_merged(table.after(latest, F.col(CHANGE_ID).alias(LAST_CHANGE_ID)))

    def quarantine(changes: DataFrame) -> int:
        metrics = Observation()
        table.version.append(
            changes.observe(metrics, F.count("*").alias("rows")), QUARANTINE
        )
        return metrics.get["rows"]

    with scratch_scope():
        applied, rejected = _get_new_changes(table, feed)
        log_counts, rejected_count = run_concurrently(
            table.spark,
            lambda: apply_changes(_to_log_format(table, applied)),
            lambda: quarantine(rejected),
        )
    return MergeCounts(log_counts.rows, rejected_count, log_counts.stale)


def enrol_participants(table: AuditedDemographicsTable, feed: DataFrame) -> int:
    """Within a step, assign ids to inserts that lack one, add and log them, and return the count.

    New ids start above the maximum id in the feed, the table, its log and its quarantine. An insert
    that a merge quarantined for its missing id is removed from quarantine.
    """
    version = table.version
    needs_id = is_op(INSERT) & is_upsert() & F.col(PARTICIPANT_ID).isNull()
    max_logged_id = F.lit(table.greatest_logged_id()).cast("bigint")
    history_dfs = [
        create_single_row_df(table.spark).withColumn(PARTICIPANT_ID, max_logged_id)
    ]
    if version.locations(QUARANTINE):
        history_dfs.append(version.read(QUARANTINE))
    used_ids = union_by_name(
        df.select(PARTICIPANT_ID) for df in (table.rows, feed, *history_dfs)
    )
    # The table may contain enrolments made before it was loaded into this folder.
    has_enrolments = SOURCE_CHANGE_ID in table.rows.columns
    known_ids = (
        [table.rows.select(SOURCE_CHANGE_ID).toDF(CHANGE_ID)] if has_enrolments else []
    )
    with scratch_scope():
        requests = table.unseen(
            stored(feed.filter(needs_id).distinct()), AUDIT_LOG, known=known_ids
        )
        pending = stored(_to_log_format(table, requests).drop(PARTICIPANT_ID))
        if has_enrolments and pending.isEmpty():
            return 0
        enrolled = stored(
            with_serial_ids(pending, PARTICIPANT_ID, [CHANGE_ID], used_ids)
        )
        source_change_id = F.col(CHANGE_ID).alias(SOURCE_CHANGE_ID)
        enrolled_rows = enrolled.select(PARTICIPANT_ID, "new_row.*", source_change_id)
        new_rows = union_by_name([table.rows.limit(0), enrolled_rows])
        if version.locations(QUARANTINE):
            still_quarantined = version.read(QUARANTINE).join(
                enrolled, CHANGE_ID, "left_anti"
            )
            version.write(still_quarantined, QUARANTINE)
        log_counts, _ = run_concurrently(
            table.spark, lambda: table.audit(enrolled), lambda: table.add(new_rows)
        )
    return log_counts.rows


def demographics_audit_log(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's sequentially numbered audit table, and quarantine rejected changes."""
    feed = read_validated_table(spark, data_dir, CHANGE_FEED)
    table = get_output_table(spark, output_dir, "demographics_audit_log")
    with table.new_version() as version:
        run_concurrently(
            spark,
            lambda: version.write(build_audit_log(feed)),
            lambda: version.write(refused_changes(feed), QUARANTINE),
        )
    return version.read()


def demographics_merge_changes(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into demographics, writing the rows, audit log and quarantine as one version.

    Runs against the same folder are incremental: merging a feed in batches, in any order, gives the
    same result as merging it all at once. Derived columns would be outdated in changed rows, so
    they are set to null there. Backfill them afterwards.
    """
    feed, table = run_concurrently(
        spark,
        lambda: read_validated_table(spark, data_dir, CHANGE_FEED),
        lambda: AuditedDemographicsTable(spark, data_dir, output_dir),
    )
    with table.step(MERGE) as version:
        version.facts |= merge_feed(table, feed)._asdict()
    return table.rows.drop(SOURCE_CHANGE_ID)


def demographics_net_changes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Collapse the feed to its net changes, for applying to a replica.

    The result has at most one change per participant, and none for a row that ends up unchanged.
    Inserts and updates carry the new values; deletes carry nulls.
    """
    before = read_table(spark, data_dir, "demographics")
    after = merge_changes(before, read_table(spark, data_dir, CHANGE_FEED))
    return diff_rows(before, after, PARTICIPANT_ID).select(
        PARTICIPANT_ID, "op", "new_row.*"
    )


def enrol_with_serial_ids(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Assign sequential ids to the feed's inserts that lack one, and add them to demographics.

    New ids start above every id ever used. Enrolment is idempotent: a participant keeps the
    assigned id, and is not re-enrolled after a delete.
    """
    feed = read_validated_table(spark, data_dir, CHANGE_FEED)
    table = AuditedDemographicsTable(spark, data_dir, output_dir)
    with table.step(ENROL) as version:
        version.facts["enrolled_rows"] = enrol_participants(table, feed)
    return table.rows.drop(LAST_CHANGE_ID)


def bmi_change_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each BMI the feed wrote per participant, with its version number and previous value.

    A delete does not reset a participant's history.
    """
    bmi_upserts = (
        read_table(spark, data_dir, CHANGE_FEED)
        .filter(is_upsert() & F.col(PARTICIPANT_ID).isNotNull())
        .select(CHANGE_ID, PARTICIPANT_ID, F.col("new_row.bmi_kgm2_v1").alias("bmi"))
    )
    versions = with_running_columns(
        stored(bmi_upserts),
        [CHANGE_ID],
        group_by=[PARTICIPANT_ID],
        number="version_number",
        previous={"previous_bmi": "bmi"},
        drop_copies=True,
    )
    bmi_change = (F.col("bmi") - F.col("previous_bmi")).alias("bmi_change")
    return versions.select(
        CHANGE_ID, PARTICIPANT_ID, "version_number", "bmi", "previous_bmi", bmi_change
    )


def _get_new_changes(
    table: AuditedDemographicsTable, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return applied changes not yet logged, and rejected changes not yet logged or quarantined."""
    applied = filter_applied_changes(feed)
    rejected = refused_changes(feed)
    if not any(table.version.locations(part) for part in (AUDIT_LOG, QUARANTINE)):
        return applied, rejected
    changes_by_kind = {
        "applied": applied,
        "refused": table.unseen(stored(rejected), QUARANTINE),
    }
    # Union both kinds before checking them against the log, so its ids are read only once.
    new_changes = table.unseen(union_with_label(changes_by_kind, "_kind"), AUDIT_LOG)
    return (
        new_changes.filter("_kind = 'applied'").select(applied.columns),
        new_changes.filter("_kind = 'refused'").select(rejected.columns),
    )


def _to_log_format(table: AuditedDemographicsTable, changes: DataFrame) -> DataFrame:
    """Convert feed changes to the input schema that the audit log expects."""
    columns = [CHANGE_ID, PARTICIPANT_ID, "op", "old_row", "new_row", changed_date()]
    return table.fitted(changes.select(*columns, F.lit(False).alias("is_stale")))
