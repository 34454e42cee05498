"""Schema migrations that add, drop and cast columns, and diff the result against a backup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.audited import AuditedDemographicsTable
from gravida.maintenance.backups import BACKUP, COLUMN_DIFFERENCES, create_backup
from gravida.operators.diff import diff_columns
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders


@dataclass(frozen=True)
class Migration:
    """Columns to add (filled with nulls), drop and cast. Data types are SQL type strings."""

    add: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    retype: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the migrated DataFrame. Values that cannot be cast become null."""
        if PARTICIPANT_ID in (*self.drop, *self.retype):
            raise ValueError(f"{PARTICIPANT_ID} must stay as it is")
        existing_names = {name.lower() for name in df.columns}
        if conflicting := [name for name in self.add if name.lower() in existing_names]:
            raise ValueError(f"The table already has the columns {conflicting}")
        if missing := [
            name for name in (*self.drop, *self.retype) if name not in df.columns
        ]:
            raise ValueError(f"The table has no columns {missing}")
        columns = {
            name: F.col(name).try_cast(dtype) for name, dtype in self.retype.items()
        }
        columns |= {name: F.lit(None).cast(dtype) for name, dtype in self.add.items()}
        return df.withColumns(columns).drop(*self.drop)


STUDY_MIGRATION = Migration(
    add={"high_risk_pregnancy": "boolean"},
    drop=["medications"],
    retype={"height_m": "decimal(10,2)", "bmi_kgm2_v1": "decimal(10,2)"},
)


def demographics_schema_migration(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    migration: Migration = STUDY_MIGRATION,
) -> DataFrame:
    """Back up and migrate demographics, and return a per-column diff against the backup.

    A migration that is incompatible with the schema, such as one already applied, fails before the
    backup is overwritten. Changed values are audited. Any job that does not need a dropped column
    can run on the migrated table, and ``restore_demographics`` rolls the migration back.
    """
    table = AuditedDemographicsTable(spark, data_dir, output_dir, checked=False)
    migrated_df = migration.apply(table.rows)
    backup_df = create_backup(table.rows, get_output_table(spark, output_dir, BACKUP))
    with table.step("migration") as version:
        table.replace(migrated_df)
        version.write(
            diff_columns(table.rows, backup_df, PARTICIPANT_ID), COLUMN_DIFFERENCES
        )
    return version.read(COLUMN_DIFFERENCES)
