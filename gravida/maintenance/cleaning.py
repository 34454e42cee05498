"""Jobs that delete or repair bad rows. Each records its affected row count in the version's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.medication import DRUG_COLUMN, UNKNOWN_DRUG
from gravida.maintenance.working_table import WorkingTable
from gravida.operators.edits import delete_rows, update_rows
from gravida.sources.tables import Folders

IMPLAUSIBLE_VITALS = (
    "systolic_bp_v1 < diastolic_bp_v1 OR pulse_v1 = 0 OR "
    "systolic_bp_v3 < diastolic_bp_v3 OR pulse_v3 = 0"
)


def remove_repeats(table: WorkingTable) -> None:
    """Within a step, drop exact duplicate rows and record the count as ``removed_rows``."""
    before = table.rows
    table.write(before.distinct())
    row_deltas = before.select(F.lit(1).alias("sign")).union(
        table.rows.select(F.lit(-1))
    )
    table.version.facts["removed_rows"] = row_deltas.agg(
        F.zeroifnull(F.sum("sign"))
    ).first()[0]


def fill_missing_drugs(glucose_tests: DataFrame) -> DataFrame:
    """Replace null drug values with 'Unknown'. Empty and blank strings are left unchanged."""
    return update_rows(
        glucose_tests,
        {DRUG_COLUMN: F.lit(UNKNOWN_DRUG)},
        where=F.col(DRUG_COLUMN).isNull(),
    )


def body_composition_dedup(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the body compositions table, keeping every distinct measurement."""
    table = WorkingTable(spark, data_dir, output_dir, "body_compositions")
    with table.step("cleaning"):
        remove_repeats(table)
    return table.rows


def medication_fill_unknown(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Fill null drug values in the glucose tests table, and record ``updated_rows``."""
    table = WorkingTable(spark, data_dir, output_dir, "glucose_tests")
    with table.step("cleaning") as version:
        version.facts["updated_rows"] = table.rows.filter(
            F.col(DRUG_COLUMN).isNull()
        ).count()
        table.write(fill_missing_drugs(table.rows))
    return table.rows


def implausible_vitals_delete(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    condition: str = IMPLAUSIBLE_VITALS,
) -> DataFrame:
    """Delete the vital signs rows that match a SQL condition, and record ``deleted_rows``.

    The default matches swapped blood pressures or a pulse of 0. Rows where it is null are kept.
    """
    table = WorkingTable(spark, data_dir, output_dir, "vital_signs")
    with table.step("cleaning") as version:
        version.facts["deleted_rows"] = table.rows.filter(condition).count()
        table.write(delete_rows(table.rows, F.expr(condition)))
    return table.rows
