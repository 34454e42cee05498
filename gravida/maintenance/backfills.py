"""Jobs that add a derived column to a table and backfill it for all rows.

Each job writes the whole table and returns the new column alongside its source columns.
An existing column is overwritten, so a job can be rerun on its own output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.medication import DRUG_COLUMN
from gravida.functions.clinical import (
    HIGH_RISK_SMOKING,
    is_high_risk_pregnancy,
    is_flag_set,
)
from gravida.functions.seeded import random_integer
from gravida.maintenance.audited import open_table
from gravida.maintenance.working_table import WorkingTable
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders

# The reference year of the study's tables.
STUDY_YEAR = 2025

# Inclusive age range for each value of the age flag.
AGES_UP_TO_30 = (18, 30)
AGES_ABOVE_30 = (31, 50)

# Drug values that indicate a participant is on therapy. Matching ignores case and surrounding spaces.
THERAPY_DRUGS = ("insulin", "metformin", "metformininsulin")

HBA1C_READINGS = ("hba1c_v1", "hba1c_v2", "hba1c_v3")


def with_high_risk_flag(
    demographics: DataFrame, smoking_labels: Sequence[str] = HIGH_RISK_SMOKING
) -> DataFrame:
    """Add the ``high_risk_pregnancy`` flag."""
    return demographics.withColumn(
        "high_risk_pregnancy", is_high_risk_pregnancy(smoking_labels)
    )


def with_imputed_age(
    demographics: DataFrame, seed: int = 0, as_of_year: int | None = None
) -> DataFrame:
    """Impute a random ``age`` consistent with the age flag, and derive ``birth_year`` from it.

    ``as_of_year`` defaults to the current year. Both columns are null if the flag is unknown.
    """
    flag = F.col("age_above_30")
    younger_age = random_integer(PARTICIPANT_ID, seed, *AGES_UP_TO_30)
    older_age = random_integer(PARTICIPANT_ID, seed, *AGES_ABOVE_30)
    imputed = demographics.withColumn(
        "age", F.when(flag == 0, younger_age).when(flag == 1, older_age)
    )
    year = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    return imputed.withColumn("birth_year", year - F.col("age"))


def with_therapy_prediction(
    glucose_tests: DataFrame, drugs: Sequence[str] = THERAPY_DRUGS
) -> DataFrame:
    """Add ``therapy_prediction``: already on therapy, needs therapy (HbA1c rose), or neither.

    The study treats a missing HbA1c as 0, so a reading that follows a null counts as an increase.
    """
    takes_drug = F.trim(DRUG_COLUMN).rlike(
        rf"(?i)\A({'|'.join(map(re.escape, drugs))})\z"
    )
    first, second, third = (F.zeroifnull(reading) for reading in HBA1C_READINGS)
    hba1c_increased = (second > first) | (third > second)
    prediction = (
        F.when(
            is_flag_set("glucose_lowering_therapy") | takes_drug, "Already on therapy"
        )
        .when(
            (F.col("glucose_lowering_therapy") == 0) & hba1c_increased, "Need therapy"
        )
        .otherwise("Stable/unknown")
    )
    return glucose_tests.withColumn("therapy_prediction", prediction)


def high_risk_backfill(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    smoking_labels: Sequence[str] = HIGH_RISK_SMOKING,
) -> DataFrame:
    """Backfill the high-risk pregnancy flag in demographics."""
    table = open_table(spark, data_dir, output_dir, "demographics")
    backfilled = _run_backfill(table, with_high_risk_flag(table.rows, smoking_labels))
    risk_factors = [
        "ethnicity",
        "age_above_30",
        "smoking",
        "alcohol_intake",
        "highrisk",
    ]
    return backfilled.select(PARTICIPANT_ID, *risk_factors, "high_risk_pregnancy")


def impute_ages(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    seed: int = 0,
    as_of_year: int | None = None,
) -> DataFrame:
    """Backfill a random age and its birth year in demographics, by default as of the current year."""
    table = open_table(spark, data_dir, output_dir, "demographics")
    backfilled = _run_backfill(table, with_imputed_age(table.rows, seed, as_of_year))
    return backfilled.select(PARTICIPANT_ID, "age_above_30", "age", "birth_year")


def impute_age_birth_year(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run ``impute_ages`` as of the study year, so the result does not depend on the run date."""
    return impute_ages(
        spark, data_dir, output_dir=output_dir, seed=seed, as_of_year=STUDY_YEAR
    )


def therapy_prediction_backfill(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    drugs: Sequence[str] = THERAPY_DRUGS,
) -> DataFrame:
    """Backfill ``therapy_prediction`` in the glucose tests: who is on therapy and who may need it."""
    table = open_table(spark, data_dir, output_dir, "glucose_tests")
    backfilled = _run_backfill(table, with_therapy_prediction(table.rows, drugs))
    return backfilled.select(
        PARTICIPANT_ID,
        "glucose_lowering_therapy",
        DRUG_COLUMN,
        *HBA1C_READINGS,
        "therapy_prediction",
    )


def _run_backfill(table: WorkingTable, df: DataFrame) -> DataFrame:
    with table.step("backfill"):
        table.write(df)
    return table.rows
