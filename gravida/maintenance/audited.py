"""The stored demographics table and the sequential audit log shared by all of its writers.

Each log row has a gapless ``log_id``, the ``step_number`` and ``writer`` that added it, the
``participant_id``, the ``op``, and the ten declared columns as ``old_row`` and ``new_row``. Rows
from the change feed also carry its ``change_id``. Replaying the log on the input table reproduces
the stored table.

The log also holds all the history that writers need: which changes were merged or enrolled, which
ids have ever been used, and each participant's high-water mark (``feed_position``). A change at or
below that position is late-arriving: it is logged with ``is_stale`` set and is not applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gravida.maintenance.working_table import STEPS, WorkingTable
from gravida.operators.change_feed import (
    CHANGE_ID,
    DELETE,
    DETAIL_COLUMNS,
    INSERT,
    LAST_CHANGE_ID,
    is_op,
    exclude_known_changes,
)
from gravida.operators.diff import have_same_rows, diff_rows, row_hash
from gravida.operators.edits import deduplicate_keep_last, require_new_keys
from gravida.operators.membership import with_exists_flag
from gravida.operators.ordered import with_row_number
from gravida.operators.stacking import create_single_row_df, union_by_name
from gravida.sources.schemas import PARTICIPANT_ID, SCHEMAS
from gravida.sources.scratch import scratch_scope, stored
from gravida.sources.store import ROWS, Version, get_output_table
from gravida.sources.tables import Folders, read_table

DEMOGRAPHICS = "demographics"
AUDIT_LOG = "audit_log"

SOURCE_CHANGE_ID = "source_change_id"

# Writer names that other writers filter the log on.
MERGE = "merge"
ENROL = "enrol"
DELIVERY = "delivery"

# The op logged, with a null participant id, when the table is truncated before a restore.
TRUNCATE = "TRUNCATE"

# Progress keys: the audit log's row count, the maximum participant id in the log, and the maximum
# change id merged so far.
LOG_ROWS = "log_rows"
MAX_LOGGED_ID = "greatest_logged_id"
FEED_POSITION = "feed_position"

# Progress key for cached metadata about the rows written by the last merge. It is valid only while
# the table's folders are unchanged, so any other write invalidates it.
MERGED_ROWS = "merged_rows"

# Derived from a row's other values, so they are reset to null when the feed rewrites the row.
BACKFILLED_COLUMNS = ("age", "birth_year", "high_risk_pregnancy")

_DETAILS = [SCHEMAS[DEMOGRAPHICS][name] for name in DETAIL_COLUMNS]


class AuditLogMismatchError(RuntimeError):
    """Raised when replaying the audit log does not reproduce the stored table."""


class AuditLogCounts(NamedTuple):
    """The number of rows appended to the log, and how many of them are stale."""

    rows: int = 0
    stale: int = 0


class AuditedDemographicsTable(WorkingTable):
    """The demographics table in the output folder, opened for writing.

    If the input files have changed since they were last read, they are ingested first as a separate
    step: participants that no other writer has modified are synced to the input. Ingestion fails if
    the input uses an id that enrolment has already assigned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Folders,
        output_dir: str | None,
        checked: bool = True,
    ):
        super().__init__(
            spark, data_dir, output_dir, DEMOGRAPHICS, logged=True, checked=checked
        )

    def audit(self, changes: DataFrame) -> AuditLogCounts:
        """Within a step, append changes to the log, ordered by ``change_id`` or else participant id.

        ``changes`` needs ``participant_id``, ``op`` and the structs ``old_row`` and ``new_row``.
        Changes from the feed also need ``changed_date`` and ``is_stale``, and are deduplicated.
        """
        progress = self.version.progress
        from_feed = CHANGE_ID in changes.columns
        if not from_feed:
            defaults = {CHANGE_ID: F.lit(None).cast("bigint"), "is_stale": F.lit(False)}
            changes = changes.withColumns(
                {**defaults, "changed_date": F.localtimestamp()}
            )
        # A delete by a non-merge writer supersedes every change up to the current feed position.
        delete_position = F.when(
            is_op(DELETE), F.lit(progress.get(FEED_POSITION)).cast("bigint")
        )
        order_by = (
            [CHANGE_ID] if from_feed else [F.isnotnull(PARTICIPANT_ID), PARTICIPANT_ID]
        )
        entries = with_row_number(
            changes, order_by, "log_id", drop_copies=from_feed
        ).select(
            (F.col("log_id") + progress.get(LOG_ROWS, 0)).alias("log_id"),
            F.lit(progress[STEPS]).alias("step_number"),
            F.lit(self.writer).alias("writer"),
            F.lit(self.statement_number).cast("int").alias("statement_number"),
            CHANGE_ID,
            PARTICIPANT_ID,
            "op",
            *[
                cast_struct(changes, name, _DETAILS).alias(name)
                for name in ("old_row", "new_row")
            ],
            "changed_date",
            "is_stale",
            (F.col(CHANGE_ID) if self.writer == MERGE else delete_position).alias(
                FEED_POSITION
            ),
        )
        max_position = F.greatest(
            F.max(FEED_POSITION), F.lit(progress.get(FEED_POSITION))
        )
        batch_max_id = F.max(PARTICIPANT_ID).try_cast("bigint")
        max_id = F.greatest(batch_max_id, F.lit(progress.get(MAX_LOGGED_ID)))
        metrics = Observation()
        counts = F.count("*").alias("rows"), F.count_if("is_stale").alias("stale")
        maxima = max_position.alias("reached"), max_id.alias(MAX_LOGGED_ID)
        self.version.append(entries.observe(metrics, *counts, *maxima), AUDIT_LOG)
        # If the log was started without tracking the maximum id, an earlier row may hold a larger one.
        if MAX_LOGGED_ID in progress or not progress.get(LOG_ROWS):
            progress[MAX_LOGGED_ID] = metrics.get[MAX_LOGGED_ID]
        progress[FEED_POSITION] = metrics.get["reached"]
        progress[LOG_ROWS] = progress.get(LOG_ROWS, 0) + metrics.get["rows"]
        return AuditLogCounts(metrics.get["rows"], metrics.get["stale"])

    def replace(self, rows: DataFrame) -> None:
        """Within a step, overwrite the table and log the rows whose declared columns changed."""
        before = conform_to_audit_schema(self.rows)
        self.write(rows)
        with scratch_scope():
            self.audit(
                stored(
                    diff_rows(
                        before, conform_to_audit_schema(self.rows), PARTICIPANT_ID
                    )
                )
            )

    def start_over(self, rows: DataFrame) -> None:
        """Within a step, truncate the table and insert ``rows``, without reading the old rows."""
        self.write(rows)
        truncate_record = create_single_row_df(self.spark).select(
            F.lit(TRUNCATE).alias("op")
        )
        self.audit(
            union_by_name([to_change_records(self.rows, INSERT), truncate_record])
        )

    def write_merged(self, rows: DataFrame) -> None:
        """Within a step, write the merged rows and cache metadata to avoid reading them back."""
        if self.buckets or self.writer != MERGE:
            # Bucketing adds a shuffle, and a task retried upstream of it would be counted twice.
            self.write(rows)
            return
        metrics = Observation()
        positions_logged = self._logs_all_positions()
        self.write(rows.observe(metrics, F.count("*").alias("rows")))
        self.version.progress[MERGED_ROWS] = {
            "folders": list(self.version.folders[ROWS]),
            "count": metrics.get["rows"],
            "positions_logged": positions_logged,
        }

    def count(self) -> int:
        """Return the row count, using the count cached by the last merge if it is still valid."""
        metadata = self._merged_rows()
        return metadata["count"] if metadata else self.rows.count()

    def unseen(
        self, changes: DataFrame, *parts: str, known: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the feed changes whose id appears in neither ``parts`` nor ``known``."""
        seen = [
            self.version.read(p).select(CHANGE_ID)
            for p in parts
            if self.version.locations(p)
        ]
        seen += known
        return exclude_known_changes(changes, union_by_name(seen)) if seen else changes

    def greatest_logged_id(self) -> int | None:
        """Return the maximum participant id in the log, or None if it has none."""
        if MAX_LOGGED_ID in self.version.progress or not self.version.locations(
            AUDIT_LOG
        ):
            return self.version.progress.get(MAX_LOGGED_ID)
        return self.version.read(AUDIT_LOG).agg(F.max(PARTICIPANT_ID)).first()[0]

    def feed_positions(self) -> DataFrame | None:
        """Return the latest ``feed_position`` per participant, or None if none can exist yet."""
        sources = []
        if self.version.progress.get(FEED_POSITION) is not None:
            sources.append(
                self.version.read(AUDIT_LOG).select(PARTICIPANT_ID, FEED_POSITION)
            )
        if not self._logs_all_positions():
            row_position = F.col(LAST_CHANGE_ID).alias(FEED_POSITION)
            sources.append(self.rows.select(PARTICIPANT_ID, row_position))
        if not sources:
            return None
        max_position = F.max(FEED_POSITION).alias(FEED_POSITION)
        return union_by_name(sources).dropna().groupBy(PARTICIPANT_ID).agg(max_position)

    def fitted(self, changes: DataFrame) -> DataFrame:
        """Cast ``new_row`` to the table's current schema, which may have been migrated."""
        fields = [field for field in self.rows.schema if field.name in DETAIL_COLUMNS]
        return changes.withColumn("new_row", cast_struct(changes, "new_row", fields))

    def after(self, changes: DataFrame, *columns: Column) -> DataFrame:
        """Return the table's rows with ``changes`` applied.

        Expects at most one change per participant, already cast by ``fitted``. Upserted rows also
        get ``columns``, and keep their existing values in user-added columns.
        """
        upserts = changes.filter(~is_op(DELETE)).select(
            PARTICIPANT_ID, "new_row.*", *columns
        )
        extra_values = self.rows.drop(*upserts.columns[1:], *BACKFILLED_COLUMNS)
        if len(extra_values.columns) > 1:
            preserved_values = extra_values.join(upserts, PARTICIPANT_ID, "left_semi")
            upserts = upserts.join(preserved_values, PARTICIPANT_ID, "left")
        return union_by_name(
            [self.rows.join(changes, PARTICIPANT_ID, "left_anti"), upserts]
        )

    def _merged_rows(self) -> dict:
        cached = self.version.progress.get(MERGED_ROWS)
        return (
            cached
            if cached and cached["folders"] == self.version.folders.get(ROWS)
            else {}
        )

    def _logs_all_positions(self) -> bool:
        """Return whether every ``last_change_id`` in the table is guaranteed to be in the log."""
        is_tracked = LAST_CHANGE_ID in self.rows.columns
        return not is_tracked or self._merged_rows().get("positions_logged", False)

    def _take_delivery(self, given: DataFrame) -> None:
        inserts = self.fitted(to_change_records(given, INSERT))
        diff_inputs = [self.rows, inserts.select(PARTICIPANT_ID, "new_row.*")]
        if self.version.locations(AUDIT_LOG):
            log = self.version.read(AUDIT_LOG)
            enrolled = log.filter(F.col("writer") == ENROL).select(
                PARTICIPANT_ID, CHANGE_ID
            )
            if SOURCE_CHANGE_ID in given.columns:
                join_keys = [PARTICIPANT_ID, SOURCE_CHANGE_ID]
                given = given.join(enrolled.toDF(*join_keys), join_keys, "left_anti")
            require_new_keys(given, enrolled, PARTICIPANT_ID)
            modified_ids = (
                log.filter(F.col("writer") != DELIVERY)
                .select(PARTICIPANT_ID)
                .distinct()
            )
            diff_inputs = [
                df.join(modified_ids, PARTICIPANT_ID, "left_anti") for df in diff_inputs
            ]
        with scratch_scope(), self.step(DELIVERY):
            changes = stored(diff_rows(*diff_inputs, PARTICIPANT_ID))
            if self.audit(changes).rows:
                self.write(self.after(changes))


def open_table(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None,
    name: str,
    logged: bool = False,
) -> WorkingTable:
    """Open a clinical table in the output folder for writing."""
    if name == DEMOGRAPHICS:
        return AuditedDemographicsTable(spark, data_dir, output_dir)
    return WorkingTable(spark, data_dir, output_dir, name, logged=logged)


def to_change_records(rows: DataFrame, op: str) -> DataFrame:
    """Convert rows to insert or delete change records, according to ``op``."""
    row = F.struct("*")
    old, new = (F.when(F.lit(op == target_op), row) for target_op in (DELETE, INSERT))
    return rows.select(
        PARTICIPANT_ID,
        F.lit(op).alias("op"),
        old.alias("old_row"),
        new.alias("new_row"),
    )


def cast_struct(
    rows: DataFrame, struct_col: str, fields: Iterable[StructField]
) -> Column:
    """Cast a struct column to ``fields``. Missing fields and failed casts become null."""
    field_names = rows.schema[struct_col].dataType.names
    field_exprs = ", ".join(
        f"try_cast({f'{struct_col}.{field.name}' if field.name in field_names else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return F.expr(f"if({struct_col} IS NULL, NULL, struct({field_exprs}))")


def conform_to_audit_schema(rows: DataFrame) -> DataFrame:
    """Project demographics to exactly the declared columns, cast to their declared types."""
    nested = rows.select(PARTICIPANT_ID, F.struct("*").alias("row"))
    conformed = nested.withColumn("row", cast_struct(nested, "row", _DETAILS))
    return conformed.select(PARTICIPANT_ID, "row.*")


def replay_audit_log(
    given: DataFrame,
    log: DataFrame,
    value_cols: Sequence[Column | str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Replay an audit log, or a prefix of it, on the ``given`` table.

    Returns the participant id and ``value_cols``: the declared columns or expressions over them.
    """
    truncated_at = (
        log.filter(is_op(TRUNCATE)).select(F.zeroifnull(F.max("log_id"))).scalar()
    )
    effective = log.filter(~F.col("is_stale") & (F.col("log_id") > truncated_at))
    flat = effective.select(PARTICIPANT_ID, "log_id", "op", "new_row.*")
    changes = flat.select(
        PARTICIPANT_ID, "log_id", is_op(DELETE).alias("is_deleted"), *value_cols
    )
    latest = deduplicate_keep_last(changes, [PARTICIPANT_ID], ["log_id"])
    modified_ids = effective.select(PARTICIPANT_ID).distinct()
    base = (
        conform_to_audit_schema(given)
        .filter(truncated_at == 0)
        .select(PARTICIPANT_ID, *value_cols)
    )
    unmodified = base.join(modified_ids, PARTICIPANT_ID, "left_anti")
    return unmodified.union(
        latest.filter("NOT is_deleted").drop("log_id", "is_deleted")
    )


def verify_audit_log(given: DataFrame, version: Version) -> None:
    """Raise unless replaying the version's log on the ``given`` table reproduces its rows."""
    # Rows are compared by hash anyway, so hash first to avoid sorting and shuffling the values.
    hash_col = row_hash(DETAIL_COLUMNS).alias("values_hash")
    expected, actual = (
        conform_to_audit_schema(df).select(PARTICIPANT_ID, hash_col)
        for df in (given, version.read())
    )
    if version.locations(AUDIT_LOG):
        expected = replay_audit_log(given, version.read(AUDIT_LOG), [hash_col])
    if not have_same_rows(expected, actual):
        raise AuditLogMismatchError(
            f"The audit log of {version.path} does not lead to its rows"
        )


def get_audit_history(version: Version) -> DataFrame:
    """Flatten a version's log to the values written or deleted, with an ``in_table`` flag."""
    row_values = F.when(is_op(DELETE), F.col("old_row")).otherwise(F.col("new_row"))
    id_cols = ["log_id", "step_number", CHANGE_ID, PARTICIPANT_ID]
    log = version.read(AUDIT_LOG).select(*id_cols, "op", row_values.alias("row"))
    flagged = with_exists_flag(log, version.read(), PARTICIPANT_ID, "in_table")
    return flagged.select(
        *id_cols, F.initcap("op").alias("operation"), "row.*", "in_table"
    )


def replay_demographics(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    step: int | None = None,
) -> DataFrame:
    """Replay the stored audit log on the input demographics, optionally only up to ``step``.

    Without ``step``, the job fails unless the result matches the stored table.
    """
    input_df = read_table(spark, data_dir, DEMOGRAPHICS)
    version = get_output_table(spark, output_dir, DEMOGRAPHICS).current()
    if step is None:
        verify_audit_log(input_df, version)
        step = version.progress[STEPS]
    return replay_audit_log(
        input_df, version.read(AUDIT_LOG).filter(F.col("step_number") <= step)
    )
