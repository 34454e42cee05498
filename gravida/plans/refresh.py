"""Refresh all of the study's stored tables in a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.vitals import ranked_arterial_pressures
from gravida.maintenance import (
    backfills,
    backups,
    changes,
    cleaning,
    partitioned,
    stored_results,
)
from gravida.maintenance.audited import (
    AUDIT_LOG,
    MERGE,
    AuditedDemographicsTable,
    open_table,
)
from gravida.maintenance.working_table import WorkingTable
from gravida.operators.stacking import union_with_label
from gravida.plans.resume import build_if_stale
from gravida.session import map_concurrently
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES, PARTICIPANT_ID
from gravida.sources.store import Version, get_output_table
from gravida.sources.tables import Folders, fingerprint_tables, read_validated_tables


@dataclass(frozen=True)
class RefreshStep:
    """A step that builds one stored table.

    ``write`` receives the new version, the input tables and the options. If the output is a
    clinical table, it is also the first input, and ``write`` receives that table opened for writing
    in place of both the version and the first input.
    """

    output: str
    inputs: Sequence[str]
    write: Callable[..., None]
    options: dict[str, Any] = field(default_factory=dict)


def study_tables_refresh(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    seed: int = 0,
    as_of_year: int | None = None,
) -> DataFrame:
    """Clean, merge, derive and write the study's tables, and return row and participant counts.

    All inputs are validated before anything is written. Outputs whose input files and options are
    unchanged are skipped, so an interrupted run resumes where it stopped and a rerun is a no-op.
    Birth years are computed relative to ``as_of_year``, which defaults to the current year.
    """
    steps = [
        RefreshStep(
            "body_compositions", ["body_compositions"], cleaning.remove_repeats
        ),
        RefreshStep(
            "demographics",
            ["demographics", CHANGE_FEED],
            _write_demographics,
            {"seed": seed, "as_of_year": as_of_year or date.today().year},
        ),
        RefreshStep("glucose_tests", ["glucose_tests"], _write_glucose_tests),
        RefreshStep("gdm_patients_list", ["glucose_tests"], _write_gdm_patients),
        RefreshStep("map_analysis", ["vital_signs"], _write_map_analysis),
        RefreshStep(
            "birth_weight_bands",
            ["infant_outcomes"],
            partitioned.write_birth_weight_bands,
        ),
        RefreshStep(
            "infant_outcomes_copy", ["infant_outcomes"], backups.write_in_batches
        ),
    ]
    versions = run_steps(
        spark, data_dir, output_dir or create_scratch_folder(spark), steps
    )
    outputs = {name: version.read() for name, version in versions.items()}
    outputs["demographics_audit"] = versions["demographics"].read(AUDIT_LOG)
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct(PARTICIPANT_ID).alias("participant_count"),
    ]
    return union_with_label(
        {name: df.agg(*counts) for name, df in outputs.items()}, "output_name"
    )


def run_steps(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str,
    steps: Sequence[RefreshStep],
) -> dict[str, Version]:
    """Rebuild each step's table if stale. Steps read only source tables, so run concurrently."""
    # Fingerprint the inputs before listing them for reading. A file that arrives in between then
    # triggers a rebuild on the next run, and is never recorded as processed without being read.
    fingerprints = map_concurrently(
        spark, lambda step: fingerprint_tables(spark, data_dir, step.inputs), steps
    )
    input_names = sorted({name for step in steps for name in step.inputs})
    tables = read_validated_tables(spark, data_dir, input_names)

    def run_step(step_with_fingerprint: tuple[RefreshStep, str]) -> Version:
        step, fingerprint = step_with_fingerprint
        inputs = [tables[name] for name in step.inputs]
        build_key = f"files {fingerprint}, options {step.options}"
        write = partial(step.write, **step.options)
        if step.output in CLINICAL_TABLES:
            table = open_table(spark, data_dir, output_dir, step.output)
            draft = table.step(MERGE)
            return build_if_stale(
                table.stored, build_key, lambda _: write(table, *inputs[1:]), draft
            )
        output_table = get_output_table(spark, output_dir, step.output)
        return build_if_stale(
            output_table, build_key, lambda version: write(version, *inputs)
        )

    versions = map_concurrently(spark, run_step, zip(steps, fingerprints))
    return {step.output: version for step, version in zip(steps, versions)}


def _write_demographics(
    table: AuditedDemographicsTable, feed: DataFrame, *, seed: int, as_of_year: int
) -> None:
    """Merge the change feed before deriving columns, so that they reflect the updated rows."""
    changes.merge_feed(table, feed)
    imputed_df = backfills.with_imputed_age(table.rows, seed, as_of_year)
    table.write(backfills.with_high_risk_flag(imputed_df))


def _write_glucose_tests(table: WorkingTable) -> None:
    predicted_df = backfills.with_therapy_prediction(table.rows)
    table.write(cleaning.fill_missing_drugs(predicted_df))


def _write_gdm_patients(version: Version, glucose_tests: DataFrame) -> None:
    version.write(stored_results.get_gdm_patients(glucose_tests))


def _write_map_analysis(version: Version, vital_signs: DataFrame) -> None:
    version.write(ranked_arterial_pressures(vital_signs))
