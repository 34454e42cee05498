"""Glucose-lowering medication use, derived from the free-text ``insulin_metformin`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm
from gravida.functions.numeric import percentage, ratio, integer_divide
from gravida.operators.ordered import with_running_columns
from gravida.operators.stacking import aggregates_as_rows
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table

DRUG_COLUMN = "insulin_metformin"
UNKNOWN_DRUG = "Unknown"

# Raw values for each regimen on the clinic's forms. The 'Metformnin' typo matches the source data.
REGIMEN_SPELLINGS = {
    "Insulin": ("Insulin",),
    "Insulin & Metformin": ("MetforminInsulin",),
    "No Medication": ("No",),
    "Metformin": ("Metformnin",),
}


def medication_mix(
    spark: SparkSession,
    data_dir: Folders,
    *,
    spellings: Mapping[str, Sequence[str]] = REGIMEN_SPELLINGS,
) -> DataFrame:
    """Compute the percentage of GDM patients on each regimen, truncated to an integer.

    Patients with any other value stay in the denominator, so the total can be under 100.
    """
    percentages = {
        regimen: integer_divide(
            100 * F.count_if(F.col(DRUG_COLUMN).isin(*variants)), F.count("*")
        )
        for regimen, variants in spellings.items()
    }
    patients = read_table(spark, data_dir, "glucose_tests").filter(has_gdm())
    return aggregates_as_rows(patients, percentages, "medication_type", "percentage")


def insulin_use_shares(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute three insulin usage metrics.

    ``any_insulin_pct`` is the percentage of GDM patients whose drug entry mentions insulin.
    ``insulin_only_pct`` divides the count of exact 'Insulin' entries, regardless of diagnosis, by
    the GDM patient count, so it can exceed 100. ``initial_i_count`` counts all entries that start
    with 'i' or 'I'.
    """
    drug = F.col(DRUG_COLUMN)
    insulin_only_pct = ratio(
        100 * F.count_if(drug == "Insulin"), F.count_if(has_gdm()), places=0
    )
    return read_table(spark, data_dir, "glucose_tests").agg(
        percentage(_mentions_insulin(), among=has_gdm()).alias("any_insulin_pct"),
        insulin_only_pct.cast("bigint").alias("insulin_only_pct"),
        F.count_if(drug.substr(1, 1).isin("i", "I")).alias("initial_i_count"),
    )


def cumulative_insulin_share(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the cumulative percentage of GDM patients on insulin, by month of first consent.

    Patients without a dated form are accumulated last, so the final total covers all GDM patients.
    """
    first_month = F.trunc(F.min("date_form_signed"), "month").alias("enrolment_month")
    forms = read_table(spark, data_dir, "documentation_track")
    monthly_counts = (
        read_table(spark, data_dir, "glucose_tests")
        .filter(has_gdm())
        .join(forms.groupBy(PARTICIPANT_ID).agg(first_month), PARTICIPANT_ID, "left")
        .groupBy("enrolment_month")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_mentions_insulin()).alias("insulin_count"),
        )
    )
    totals = {"cumulative_cases": "case_count", "cumulative_insulin": "insulin_count"}
    running_totals = with_running_columns(
        stored(monthly_counts), ["enrolment_month"], totals=totals
    )
    insulin_pct = ratio(100 * F.col("cumulative_insulin"), F.col("cumulative_cases"))
    return running_totals.withColumn("cumulative_insulin_pct", insulin_pct)


def medication_letter_position(
    spark: SparkSession, data_dir: Folders, *, letter: str = "n"
) -> DataFrame:
    """Return the first 1-based position of ``letter`` in each distinct drug entry, or 0 if absent.

    Matching is case-insensitive. Null and empty entries are replaced with 'Unknown'.
    """
    entry = _fill_unknown_drug(F.col(DRUG_COLUMN)).alias(DRUG_COLUMN)
    entries = read_table(spark, data_dir, "glucose_tests").select(entry).distinct()
    # Lowercasing the whole string could change its length and shift the position.
    normalized = F.translate(DRUG_COLUMN, letter.upper(), letter.lower())
    return entries.withColumn("letter_position", F.instr(normalized, letter.lower()))


def medication_initial_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants by the first character of their drug entry (case-sensitive).

    Null and empty entries are grouped as 'Unknown'.
    """
    initial = _fill_unknown_drug(F.col(DRUG_COLUMN).substr(1, 1)).alias("initial")
    by_initial = read_table(spark, data_dir, "glucose_tests").groupBy(initial)
    return by_initial.agg(F.count("*").alias("participant_count"))


def _mentions_insulin() -> Column:
    return F.col(DRUG_COLUMN).rlike("(?i)insulin")


def _fill_unknown_drug(text: Column) -> Column:
    return F.when(text != "", text).otherwise(UNKNOWN_DRUG)
