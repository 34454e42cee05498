"""Write access to a clinical table: resolves its current rows and commits one step at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gravida.sources.buckets import BUCKETS, write_bucketed
from gravida.sources.store import Version, get_output_table
from gravida.sources.tables import (
    Folders,
    fingerprint_tables,
    to_folder_list,
    is_resolved_from,
    locate_table,
    read_validated_table,
    read_version_rows,
)

# Progress keys for a table with edit history: its step count and its input file fingerprint.
STEPS = "steps"
INPUT_FILES = "input_files"


class ChangedInputError(RuntimeError):
    """Raised when a table's input files have changed since the table was edited."""


class WorkingTable:
    """The table ``name`` in the output folder, opened for writing.

    The table is initialized from the input. Once its edits are ``logged`` it has a history, and
    every later writer resumes from the stored rows, whether or not the output folder is one of its
    inputs. If ``checked`` is set, the input columns are validated against the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Folders,
        output_dir: str | None,
        name: str,
        *,
        logged: bool = False,
        checked: bool = True,
    ):
        self.spark, self.name = spark, name
        self.stored = get_output_table(spark, output_dir, name)
        self.version = self.stored.current()
        self.buckets: int | None = self.version.facts.get(BUCKETS)
        has_history = STEPS in self.version.progress
        self._logged = logged or has_history
        self._input_files = None
        search_dirs = [*to_folder_list(data_dir), output_dir]
        if self.version.locations() and is_resolved_from(self.stored, search_dirs):
            self.rows = read_version_rows(self.version)
            return

        if self._logged:
            self._input_files = fingerprint_tables(spark, data_dir, [name])
        if checked:
            input_df = read_validated_table(spark, data_dir, name)
        else:
            input_df = locate_table(spark, data_dir, name).read(spark)
        if not has_history:
            self.rows, self.version = input_df, Version(
                spark, self.stored.path, self.version.number
            )
            return
        self.rows = read_version_rows(self.version)
        if self._input_files != self.version.progress.get(INPUT_FILES):
            self._take_delivery(input_df)

    @contextmanager
    def step(
        self, writer: str, statement_number: int | None = None
    ) -> Iterator[Version]:
        """Commit all writes in the block atomically as one version, or roll back on failure.

        Raises ``FileExistsError`` if another writer has committed since the rows were read.
        """
        previous_version = self.version
        previous_df = self.rows
        self.writer, self.statement_number = writer, statement_number
        try:
            with self.stored.new_version(
                keep_parts=True, after=previous_version
            ) as self.version:
                if self._logged:
                    self.version.progress[STEPS] = (
                        previous_version.progress.get(STEPS, 0) + 1
                    )
                if self._input_files:
                    self.version.progress[INPUT_FILES] = self._input_files
                if self.buckets:
                    self.version.facts[BUCKETS] = self.buckets
                yield self.version
                if not self.version.locations():
                    self.write(self.rows)
        except BaseException:
            self.version, self.rows = previous_version, previous_df
            raise

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table's rows within a step, preserving any bucketing."""
        if self.buckets:
            self.version.clear(rows.schema)
            write_bucketed(rows, self.version.new_folder(), self.buckets)
        else:
            self.version.write(rows)
        self.rows = read_version_rows(self.version)

    def add(self, new_rows_df: DataFrame) -> None:
        """Append rows within a step, rewriting the existing rows only when necessary."""
        if (
            self.version.locations()
            and not self.buckets
            and new_rows_df.dtypes == self.rows.dtypes
        ):
            self.version.append(new_rows_df)
            self.rows = self.version.read()
        else:
            self.write(self.rows.unionByName(new_rows_df, allowMissingColumns=True))

    def audit(self, changes_df: DataFrame) -> None:
        """Record row changes within a step. A no-op here, as only demographics has an audit log."""

    def _take_delivery(self, input_df: DataFrame) -> None:
        raise ChangedInputError(
            f"The input's {self.name} is not the one that {self.stored.path} was edited from. Name "
            "the output folder as the first input to go on from the edits, or take another one."
        )
