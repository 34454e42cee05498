"""Sequential execution and logging of user-defined statements on the clinical tables.

A statement's condition and values are evaluated once and materialized in a scratch table. The new
rows and the log both derive from it, so they stay consistent even if the statement is
non-deterministic, such as one that uses random values or the current time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from gravida.maintenance.audited import (
    AUDIT_LOG,
    DEMOGRAPHICS,
    to_change_records,
    open_table,
)
from gravida.maintenance.changes import (
    audit_value_columns,
    enrol_participants,
    merge_feed,
)
from gravida.maintenance.migration import Migration
from gravida.maintenance.working_table import STEPS, WorkingTable
from gravida.operators.change_feed import DELETE, INSERT, UPDATE
from gravida.operators.edits import align_to_table_schema, require_new_keys
from gravida.operators.membership import with_in_subquery_flag
from gravida.operators.stacking import union_by_name
from gravida.session import run_concurrently
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import CLINICAL_TABLES, PARTICIPANT_ID, SINGLE_ROW_TABLES
from gravida.sources.scratch import scratch_scope, stored
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders

# Table part that logs the old and new value of every assignment made by an update.
ASSIGNMENTS = "assignments"
ASSIGNMENT_COLUMNS = (
    "statement_number int, table_name string, participant_id bigint, column_name string, "
    "old_text string, new_text string, old_number double, new_number double"
)

# Progress key that checkpoints which statements of each named script have run on a table.
SCRIPTS = "scripts"


class Statement(Protocol):
    """A single operation in a script."""

    table: str

    def run(self, table: WorkingTable) -> int:
        """Apply and log the statement within a table step, and return the matched row count."""


@dataclass(frozen=True)
class Insert:
    """Insert rows, filling omitted columns with null. IDs must be new in tables with unique IDs."""

    rows: DataFrame
    table: str = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        new_rows_df, count = _materialize_and_count(
            align_to_table_schema(table.rows, self.rows), F.lit(True)
        )
        if table.name in SINGLE_ROW_TABLES:
            require_new_keys(table.rows, new_rows_df, PARTICIPANT_ID)
        elif not new_rows_df.filter(F.isnull(PARTICIPANT_ID)).isEmpty():
            raise ValueError(f"Every row needs a {PARTICIPANT_ID}")
        changes_df = to_change_records(new_rows_df, INSERT)
        run_concurrently(
            table.spark, lambda: table.add(new_rows_df), lambda: table.audit(changes_df)
        )
        return count


@dataclass(frozen=True)
class Update:
    """Set non-ID columns of the matching rows to SQL expressions evaluated on the old row."""

    assignments: Mapping[str, str]
    where: str = "true"
    table: str = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        schema = table.rows.schema
        is_matched = F.col("_matched")
        fields = [
            f for f in schema if f.name in self.assignments and f.name != PARTICIPANT_ID
        ]
        if invalid_columns := sorted(
            self.assignments.keys() - {field.name for field in fields}
        ):
            raise ValueError(f"Cannot assign to {invalid_columns}")
        values = [
            F.expr(self.assignments[f.name]).cast(f.dataType).alias(f.name)
            for f in fields
        ]
        flagged_df = _flag_matches(table.rows, self.where)
        flagged_df, count = _materialize_and_count(
            flagged_df.withColumn("_new", F.when(is_matched, F.struct(*values))),
            is_matched,
        )

        def get_new_value(name: str) -> Column:
            if name not in self.assignments:
                return F.col(name)
            return (
                F.when(is_matched, F.col("_new")[name])
                .otherwise(F.col(name))
                .alias(name)
            )

        new_values = [get_new_value(name) for name in schema.names]
        changes_df = flagged_df.filter(is_matched).select(
            PARTICIPANT_ID,
            F.lit(UPDATE).alias("op"),
            F.struct(*schema.names).alias("old_row"),
            F.struct(*new_values).alias("new_row"),
        )
        run_concurrently(
            table.spark,
            lambda: table.write(flagged_df.select(new_values)),
            lambda: table.audit(changes_df),
            lambda: table.version.append(
                _build_assignment_log(table, changes_df, fields), ASSIGNMENTS
            ),
        )
        return count


@dataclass(frozen=True)
class Delete:
    """Delete the rows that match a SQL condition."""

    where: str
    table: str = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        return _delete_flagged_rows(table, _flag_matches(table.rows, self.where))


@dataclass(frozen=True)
class DeleteNotIn:
    """Delete rows whose ``keys`` are ``NOT IN`` ``other``, keeping rows where that test is null."""

    other: DataFrame
    keys: Sequence[str] = (PARTICIPANT_ID,)
    table: str = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        membership_df = with_in_subquery_flag(
            table.rows, self.other, self.keys, "_matched"
        )
        return _delete_flagged_rows(table, _flag_matches(membership_df, "NOT _matched"))


@dataclass(frozen=True)
class AddColumn:
    """Add an all-null column of the given SQL type. Matches no rows and logs nothing."""

    name: str
    kind: str
    table: str = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        table.write(Migration(add={self.name: self.kind}).apply(table.rows))
        return 0


@dataclass(frozen=True)
class Merge:
    """Merge a feed's unprocessed changes into demographics."""

    feed: DataFrame
    table: ClassVar[str] = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        return merge_feed(table, self.feed).logged_count


@dataclass(frozen=True)
class Enrol:
    """Assign the next participant IDs to a feed's inserts that do not have one yet."""

    feed: DataFrame
    table: ClassVar[str] = DEMOGRAPHICS

    def run(self, table: WorkingTable) -> int:
        return enrol_participants(table, self.feed)


@dataclass(frozen=True)
class StatementResult:
    """The result of a statement, including its table step number and matched row count."""

    statement_number: int
    table: WorkingTable
    step_number: int
    matched_rows: int


def run_script(
    spark: SparkSession,
    data_dir: Folders,
    statements: Sequence[Statement],
    *,
    output_dir: str | None = None,
    name: str = "",
) -> list[StatementResult]:
    """Run statements in order. Each commits its table and log rows atomically.

    With a ``name``, each statement runs only once per output folder: repeating the call resumes an
    interrupted script, and new statements may be appended. Without one, all statements run again.
    """
    if not statements:
        raise ValueError("Give something to insert, update or delete")
    table_names = dict.fromkeys(statement.table for statement in statements)
    if unknown_tables := [
        table for table in table_names if table not in CLINICAL_TABLES
    ]:
        raise ValueError(f"There are no clinical tables {unknown_tables}")
    target_dir = output_dir or create_scratch_folder(spark)
    tables = {
        table: open_table(spark, data_dir, target_dir, table, logged=True)
        for table in table_names
    }

    def run_statement(number: int, statement: Statement) -> StatementResult:
        table = tables[statement.table]
        checkpoint = (
            table.version.progress.get(SCRIPTS, {}).get(name, {}).get(str(number))
        )
        if checkpoint is None:
            with scratch_scope(), table.step(
                type(statement).__name__.lower(), number
            ) as version:
                checkpoint = {"step_number": version.progress[STEPS]}
                checkpoint["matched_rows"] = statement.run(table)
                version.facts |= {"statement_number": number, **checkpoint}
                if name:
                    completed = version.progress.setdefault(SCRIPTS, {}).setdefault(
                        name, {}
                    )
                    completed[str(number)] = checkpoint
        return StatementResult(number, table, **checkpoint)

    return [
        run_statement(number, statement)
        for number, statement in enumerate(statements, 1)
    ]


def derive_script_name(statements: Sequence[Statement]) -> str:
    """Hash the statements into a script name. Scripts that hold DataFrames need an explicit one."""
    if any(
        isinstance(value, DataFrame)
        for stmt in statements
        for value in vars(stmt).values()
    ):
        raise ValueError("A script that brings its own rows needs a name")
    return hashlib.sha256(repr(list(statements)).encode()).hexdigest()[:16]


def read_assignment_log(results: Sequence[StatementResult]) -> DataFrame:
    """Read the assignment log for the given statement results.

    The log has one row per update, matched row and assigned column, even if the value is unchanged.
    Numeric values are in ``old_number`` and ``new_number``, all others in ``old_text`` and
    ``new_text``.
    """
    empty_df = results[0].table.spark.read.schema(ASSIGNMENT_COLUMNS).parquet()
    log_dfs = [
        table.version.read(ASSIGNMENTS).filter(
            F.col("step_number").isin(
                [r.step_number for r in results if r.table is table]
            )
        )
        for table in dict.fromkeys(result.table for result in results)
        if table.version.locations(ASSIGNMENTS)
    ]
    return union_by_name([empty_df, *log_dfs]).select(empty_df.columns)


def run_statements(
    spark: SparkSession,
    data_dir: Folders,
    statements: Sequence[Statement],
    *,
    output_dir: str | None = None,
    name: str = "",
) -> DataFrame:
    """Run a script on demographics and return the audit rows of all statements run so far."""
    target_dir = output_dir or create_scratch_folder(spark)
    run_script(spark, data_dir, statements, output_dir=target_dir, name=name)
    audit_df = get_output_table(spark, target_dir, DEMOGRAPHICS).read(AUDIT_LOG)
    statement_audit_df = audit_df.dropna(subset="statement_number")
    return statement_audit_df.select(
        "log_id", "statement_number", PARTICIPANT_ID, *audit_value_columns()
    )


def edit_demographics(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    insert: str = "",
    update: Sequence[str] = (),
    where: str = "true",
    delete_where: str = "",
) -> DataFrame:
    """Run an audited insert (from a SQL query), update (``column=expression``) or delete."""
    assignments = {
        name.strip(): sql for name, sql in (clause.split("=", 1) for clause in update)
    }
    statements = [
        *([Insert(spark.sql(insert))] if insert else []),
        *([Update(assignments, where)] if update else []),
        *([Delete(delete_where)] if delete_where else []),
    ]
    return run_statements(spark, data_dir, statements, output_dir=output_dir)


def _flag_matches(df: DataFrame, condition: str) -> DataFrame:
    return df.withColumn("_matched", F.expr(condition).eqNullSafe(True))


def _delete_flagged_rows(table: WorkingTable, flagged_df: DataFrame) -> int:
    flagged_df, count = _materialize_and_count(flagged_df, F.col("_matched"))
    deleted_df, remaining_df = (
        flagged_df.filter(condition).drop("_matched")
        for condition in ("_matched", "NOT _matched")
    )
    changes_df = to_change_records(deleted_df, DELETE)
    run_concurrently(
        table.spark, lambda: table.write(remaining_df), lambda: table.audit(changes_df)
    )
    return count


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows that match ``condition`` in a single evaluation."""
    observation = Observation()
    materialized_df = stored(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def _build_assignment_log(
    table: WorkingTable, changes_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    def build_log_entry(field: StructField) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        values = [
            (F.col(f"{prefix}_row")[field.name] if is_applicable else F.lit(None))
            .cast(dtype)
            .alias(f"{prefix}_{suffix}")
            for suffix, dtype, is_applicable in [
                ("text", "string", not is_numeric),
                ("number", "double", is_numeric),
            ]
            for prefix in ("old", "new")
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    return changes_df.select(
        F.lit(table.version.progress[STEPS]).alias("step_number"),
        F.lit(table.statement_number).cast("int").alias("statement_number"),
        F.lit(table.name).alias("table_name"),
        PARTICIPANT_ID,
        F.inline(F.array(*map(build_log_entry, fields))),
        F.localtimestamp().alias("changed_date"),
    )
