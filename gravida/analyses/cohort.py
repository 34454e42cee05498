"""Cohort demographics: group breakdowns and height and BMI rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import (
    HIGH_BMI,
    gdm_status,
    has_gdm,
    is_flag_valid,
    is_flag_set,
)
from gravida.functions.labels import bucketize
from gravida.functions.numeric import mean_reading, percentage
from gravida.operators.joins import lookup
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

# Standard body mass index categories. Each cutoff is the lower bound of the next category.
BMI_CATEGORIES = ("Underweight", "Normal weight", "Overweight", "Obese")
BMI_CUTS = (18.5, HIGH_BMI, 30)


def ethnicity_age_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants by ethnicity and age band. An unknown age counts as 'Below 30'."""
    age_band = (
        F.when(is_flag_set("age_above_30"), "Above 30")
        .otherwise("Below 30")
        .alias("age_criteria")
    )
    grouped = read_table(spark, data_dir, "demographics").groupBy("ethnicity", age_band)
    return grouped.agg(F.count("*").alias("participant_count"))


def ethnicity_gdm_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants by ethnicity and GDM status."""
    grouped = _read_demographics_with_diagnosis(spark, data_dir).groupBy(
        "ethnicity", gdm_status().alias("gdm_status")
    )
    return grouped.agg(F.count("*").alias("participant_count"))


def gdm_prevalence_by_ethnicity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute GDM case count and prevalence by ethnicity, excluding unknown diagnoses."""
    grouped = _read_demographics_with_diagnosis(spark, data_dir).groupBy("ethnicity")
    return grouped.agg(
        F.count("*").alias("participant_count"),
        F.count_if(has_gdm()).alias("gdm_count"),
        percentage(has_gdm()).alias("gdm_pct"),
    )


def bmi_categories(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants by visit 1 BMI category, in ascending BMI order."""
    category = bucketize("bmi_kgm2_v1", BMI_CUTS, BMI_CATEGORIES).alias("bmi_category")
    return (
        read_table(spark, data_dir, "demographics")
        .filter(F.col("bmi_kgm2_v1").isNotNull())
        .groupBy(category)
        .agg(F.count("*").alias("patient_count"))
        .orderBy(F.array_position(F.lit(list(BMI_CATEGORIES)), F.col("bmi_category")))
    )


def bmi_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants, distinct BMI values and medication entries per BMI category.

    ``medication_count`` is null if the ``medications`` column has been dropped from the table.
    """
    participants = read_table(spark, data_dir, "demographics").filter(
        F.isnotnull("bmi_kgm2_v1")
    )
    category = bucketize("bmi_kgm2_v1", BMI_CUTS, BMI_CATEGORIES).alias("bmi_category")
    medication_count = (
        F.count("medications") if "medications" in participants.columns else F.lit(None)
    )
    return participants.groupBy(category).agg(
        F.count("*").alias("patient_count"),
        F.count_distinct("bmi_kgm2_v1").alias("bmi_values"),
        medication_count.cast("bigint").alias("medication_count"),
    )


def counselling_weight_change(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute mean weight change by nutritional counselling status, ignoring duplicate rows."""
    change_column = "weight_change_percent"
    counselling_column = "nutritional_counselling"
    measurements = read_table(spark, data_dir, "body_compositions").filter(
        F.col(change_column).isNotNull()
    )
    deduplicated = measurements.distinct().select(PARTICIPANT_ID, change_column)
    participants = read_table(spark, data_dir, "demographics").filter(
        F.col(counselling_column).isNotNull()
    )
    return (
        lookup(deduplicated, participants, PARTICIPANT_ID, keys_from=measurements)
        .groupBy(counselling_column)
        .agg(
            F.count("*").alias("participant_count"),
            mean_reading(change_column).alias("avg_weight_change_percent"),
        )
    )


def second_tallest(
    spark: SparkSession, data_dir: Folders, *, rank: int = 2
) -> DataFrame:
    """Return all participants whose height has the given descending dense ``rank`` (default 2).

    Filtering on a scalar subquery avoids ranking the whole table.
    """
    height = F.col("height_m")
    participants = read_table(spark, data_dir, "demographics").filter(
        height.isNotNull()
    )
    target_height = (
        participants.select(height)
        .distinct()
        .orderBy(height.desc())
        .offset(rank - 1)
        .limit(1)
    )
    return participants.filter(height == target_height.scalar()).select(
        PARTICIPANT_ID, height, F.lit(rank).cast("bigint").alias("height_rank")
    )


def highest_bmi_v3(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the participant with the highest rounded visit 3 BMI, breaking ties by lowest id."""
    max_weights = (
        read_table(spark, data_dir, "body_compositions")
        .groupBy(PARTICIPANT_ID)
        .agg(F.max("weight_v3").alias("weight_v3"))
    )
    bmi = F.rint(F.try_divide("weight_v3", F.col("height_m") * F.col("height_m")))
    return (
        read_table(spark, data_dir, "demographics")
        .join(max_weights, PARTICIPANT_ID)
        .select(PARTICIPANT_ID, "height_m", "weight_v3", bmi.alias("bmi_v3"))
        .filter(F.col("bmi_v3").isNotNull())
        .orderBy(F.desc("bmi_v3"), PARTICIPANT_ID)
        .limit(1)
    )


def _read_demographics_with_diagnosis(
    spark: SparkSession, data_dir: Folders
) -> DataFrame:
    diagnoses = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_valid("diagnosed_gdm")
    )
    return read_table(spark, data_dir, "demographics").join(diagnoses, PARTICIPANT_ID)
