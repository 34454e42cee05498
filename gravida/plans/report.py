"""Answering all of the study's questions in one restartable run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gravida.operators.stacking import values_as_rows
from gravida.plans import catalog
from gravida.plans.resume import build_if_stale
from gravida.session import map_concurrently
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import CLINICAL_TABLES
from gravida.sources.store import Version, get_output_table
from gravida.sources.tables import (
    Folders,
    fingerprint_tables,
    pinned_tables,
    read_validated_tables,
)


def study_report_run(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Store the answer to each study question under its name, and list how many rows each has.

    It checks the tables and defines the shared views first. Answers already stored for the same
    input files are kept, so a run that stopped goes on where it was. Answers that are tables of
    the study, such as the GDM patient list, come from ``study_tables_refresh`` instead.

    Who is due a day before or after whom is stored as ``consecutive_edd_partners``, which holds
    every pair in at most two rows for each participant.
    """
    inputs = f"files {fingerprint_tables(spark, data_dir, CLINICAL_TABLES)}"
    folder = output_dir or create_scratch_folder(spark)

    def answer(question: Callable[[SparkSession, str], DataFrame]) -> tuple[str, int]:
        def write(version: Version) -> None:
            written = Observation()
            version.write(
                question(spark, data_dir).observe(written, F.count("*").alias("rows"))
            )
            version.facts["row_count"] = written.get["rows"]

        stored = build_if_stale(
            get_output_table(spark, folder, question.__name__), inputs, write
        )
        return question.__name__, stored.facts["row_count"]

    with pinned_tables(spark, data_dir, CLINICAL_TABLES):
        read_validated_tables(spark, data_dir, CLINICAL_TABLES)
        catalog.register_shared_views(spark, data_dir)
        row_counts = dict(map_concurrently(spark, answer, catalog.STUDY_QUESTIONS))
    return values_as_rows(spark, row_counts, "result_name", "row_count", "bigint")
