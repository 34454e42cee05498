"""Persistent backups, session-scoped snapshots and batched copies of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.numeric import integer_divide
from gravida.maintenance.audited import AuditedDemographicsTable
from gravida.operators.change_feed import DELETE, INSERT, is_op
from gravida.operators.diff import diff_columns, have_same_rows, diff_rows
from gravida.operators.ordered import with_row_number
from gravida.sources.schemas import PARTICIPANT_ID, diff_schemas
from gravida.sources.store import StoredTable, Version, get_output_table
from gravida.sources.tables import (
    Folders,
    to_folder_list,
    locate_table,
    read_validated_table,
    stable_row_id,
)
from gravida.sources.views import create_session_snapshot

log = logging.getLogger(__name__)

BACKUP = "demographics_backup"
BATCHES = "batches"
COLUMN_DIFFERENCES = "column_differences"
BATCH_SIZE = 100


class BackupError(RuntimeError):
    """Raised when a new backup differs from its source, or a restored table from its backup."""


def create_backup(source: DataFrame, table: StoredTable) -> DataFrame:
    """Back up ``source`` and return the copy. It replaces the previous backup only once verified."""
    with table.new_version() as version:
        version.write(source)
        if not have_same_rows(source, version.read()):
            raise BackupError(f"The copy in {table.path} differs from its source")
        version.facts["verified"] = True
    return version.read()


def find_backup_differences(base: DataFrame, backup: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between a table and its backup, and log schema differences."""
    if schema_diffs := diff_schemas(base.schema, backup.schema):
        log.warning("In the backup, %s", "; ".join(schema_diffs))
    else:
        log.info("The backup has the columns and types of its base table")
    diff_type = (
        F.when(is_op(INSERT), "missing_from_backup")
        .when(is_op(DELETE), "missing_from_base")
        .otherwise("changed")
    )
    changes = diff_rows(backup, base, key)
    return changes.select(key, diff_type.alias("difference"), "changed_columns")


def compare_with_backup(base: DataFrame, table: StoredTable) -> DataFrame:
    """Return the participants whose rows differ between ``base`` and its stored backup.

    The column-level diff is written to the backup's ``column_differences`` part.
    """
    backup = table.current()
    with table.new_version(keep_parts=True) as version:
        version.write(
            diff_columns(base, backup.read(), PARTICIPANT_ID), COLUMN_DIFFERENCES
        )
        version.facts = backup.facts
    return find_backup_differences(base, backup.read(), PARTICIPANT_ID)


def write_in_batches(
    version: Version, source: DataFrame, batch_size: int = BATCH_SIZE
) -> None:
    """Copy ``source`` and add a ``batches`` part with per-batch statistics in id order.

    All batches are written by one parallel job. The statistics are then computed from the written
    rows, so they reflect what was actually loaded, and only the ids are shuffled.
    """
    version.write(source)
    ids = version.read().select(PARTICIPANT_ID, stable_row_id().alias("row_id"))
    batch_number = integer_divide(F.col("position") - 1, batch_size) + 1
    batch_stats = (
        with_row_number(ids, ids.columns, "position")
        .groupBy(batch_number.alias("batch_number"))
        .agg(
            F.count("*").alias("batch_rows"),
            F.max("position").alias("total_rows"),
            F.min(PARTICIPANT_ID).alias("first_participant_id"),
            F.max(PARTICIPANT_ID).alias("last_participant_id"),
        )
    )
    version.write(batch_stats, BATCHES)


def back_up_demographics(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write a verified copy of demographics to ``demographics_backup``, replacing any older one."""
    demographics = locate_table(spark, data_dir, "demographics").read(spark)
    return create_backup(demographics, get_output_table(spark, output_dir, BACKUP))


def changes_since_backup(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Diff the current demographics against the backup in the output folder."""
    demographics = locate_table(spark, data_dir, "demographics").read(spark)
    return compare_with_backup(
        demographics, get_output_table(spark, output_dir, BACKUP)
    )


def restore_demographics(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Restore the rows and schema of demographics from the backup in the output folder.

    The existing rows are not read, so this works even if they are corrupt. The restored table is
    published only once verified, and the backup is left unchanged. The audit log is preserved and
    records the restore, so the next merge does not reapply changes merged since the backup.
    """
    backup = get_output_table(spark, output_dir, BACKUP).read()
    table = AuditedDemographicsTable(
        spark, [output_dir, *to_folder_list(data_dir)], output_dir, checked=False
    )
    with table.step("restore") as version:
        table.start_over(backup)
        if table.rows.dtypes != backup.dtypes or not have_same_rows(backup, table.rows):
            raise BackupError(
                f"The restored {table.stored.path} differs from its backup"
            )
        version.facts["verified"] = True
    return table.rows


def documentation_session_backup(
    spark: SparkSession, data_dir: Folders, *, source: str = "documentation_track"
) -> DataFrame:
    """Snapshot a table as the session-scoped view ``<source>_backup``."""
    return create_session_snapshot(
        read_validated_table(spark, data_dir, source), f"{source}_backup"
    )


def infant_batch_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    source: str = "infant_outcomes",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load a table into a new, empty ``<source>_copy`` and return per-batch statistics.

    The rows are published atomically, so an interrupted load leaves the copy empty and can be rerun.
    """
    if batch_size < 1:
        raise ValueError("A batch holds at least one row")
    source_df = read_validated_table(spark, data_dir, source)
    target_table = get_output_table(spark, output_dir, f"{source}_copy")
    with target_table.new_version() as empty_version:
        empty_version.clear(source_df.schema)
    with target_table.new_version() as loaded_version:
        write_in_batches(loaded_version, source_df, batch_size)
    return loaded_version.read(BATCHES)
