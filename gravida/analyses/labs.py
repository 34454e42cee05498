"""Blood and urine markers and their changes between visits 1 and 3."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm, is_anemic, is_flag_valid, is_flag_set
from gravida.functions.numeric import (
    correlation,
    percent_change,
    percent_change_sql,
    round_statistic,
)
from gravida.operators.joins import with_group_aggregates
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import View

# Normal range (inclusive) for the percent change in the liver enzyme ALT.
NORMAL_ALT_CHANGE = (5.9, 97.1)

CALCIUM_TREND = View(
    "calcium_trend",
    f"""
    SELECT participant_id, calcium_v1, calcium_v3,
           {percent_change_sql("calcium_v1", "calcium_v3")} AS calcium_change_percent
    FROM {{biomarkers}} JOIN {{glucose_tests}} USING (participant_id)
    WHERE diagnosed_gdm = 1 AND calcium_v1 IS NOT NULL AND calcium_v3 IS NOT NULL
    """,
)


def calcium_trend(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the percent change in calcium for GDM patients with both readings, sorted ascending.

    The change is null if the visit 1 reading is 0. Also registers the
    ``calcium_trend`` view.
    """
    # Adding the id to the sort key avoids partition skew when many rows share the same change.
    sort_keys = [F.asc_nulls_last("calcium_change_percent"), PARTICIPANT_ID]
    return CALCIUM_TREND.open(spark, data_dir).orderBy(*sort_keys)


def kidney_marker_rise(
    spark: SparkSession, data_dir: Folders, *, above: float = 20
) -> DataFrame:
    """Return participants whose creatinine and urine albumin both rose by over ``above`` percent.

    The albumin change is rounded before comparison, like the lab-reported creatinine change.
    """
    changes = read_table(spark, data_dir, "kidney_function").select(
        PARTICIPANT_ID,
        "creatinine_change_percent",
        percent_change("u_albumin_v1", "u_albumin_v3").alias(
            "u_albumin_change_percent"
        ),
    )
    return changes.filter(
        (F.col("creatinine_change_percent") > above)
        & (F.col("u_albumin_change_percent") > above)
    )


def creatinine_stddev(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the sample standard deviation of visit 1 urine creatinine, including outliers."""
    stddev = round_statistic(F.stddev_samp("u_creatinine_v1"), 2).alias(
        "stddev_u_creatinine_v1"
    )
    return read_table(spark, data_dir, "kidney_function").agg(stddev)


def abnormal_alt(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return participants on vitamin D supplements whose ALT change is outside the normal range."""
    is_abnormal = ~F.col("alt_change_percent").between(*NORMAL_ALT_CHANGE)
    return (
        read_table(spark, data_dir, "biomarkers")
        .filter(is_flag_set("vitd_supplements") & is_abnormal)
        .select(PARTICIPANT_ID, "alt_change_percent", "vitd_supplements")
    )


def vitd_deficiency_liver_review(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Classify the ALT change of each participant diagnosed with vitamin D deficiency."""
    change, (low, high) = F.col("alt_change_percent"), NORMAL_ALT_CHANGE
    status = (
        F.when(change.isNull() | F.isnan(change), "unmeasured")
        .when(change < low, "abnormal_low")
        .when(change > high, "abnormal_high")
        .otherwise("normal")
    )
    return (
        read_table(spark, data_dir, "biomarkers")
        .filter(is_flag_set("diagnosed_with_vitd_deficiency"))
        .select(PARTICIPANT_ID, change, status.alias("alt_status"), "vitd_supplements")
    )


def has_vitd_drop_over_50_percent() -> Column:
    """Check whether vitamin D dropped by over 50 percent. Doubling avoids rounding error."""
    v1 = F.col("vitd_v1")
    doubled_v3 = 2 * F.col("vitd_v3")
    return ((v1 > 0) & (doubled_v3 < v1)) | ((v1 < 0) & (doubled_v3 > v1))


def vitd_drop(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return participants whose vitamin D fell by more than half, with the percentage drop."""
    drop_percent = (-percent_change("vitd_v1", "vitd_v3")).alias("percentage_drop")
    large_drops = read_table(spark, data_dir, "biomarkers").filter(
        has_vitd_drop_over_50_percent()
    )
    return large_drops.select(PARTICIPANT_ID, "vitd_v1", "vitd_v3", drop_percent)


def vitd_gdm_correlation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the Pearson correlation between the raw vitamin D deficiency and GDM codes."""
    coefficient = correlation(
        F.col("diagnosed_with_vitd_deficiency"), F.col("diagnosed_gdm")
    )
    return (
        read_table(spark, data_dir, "biomarkers")
        .join(read_table(spark, data_dir, "glucose_tests"), PARTICIPANT_ID)
        .agg(round_statistic(coefficient, 5).alias("correlation"))
    )


def vitd_levels_by_gdm(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute mean vitamin D by GDM status at visits 1 and 3, and its correlation with GDM.

    Each visit includes all participants with a known diagnosis and a finite level at that visit.
    """

    def build_visit_stats(visit: int) -> Column:
        raw_level = F.col(f"vitd_v{visit}")
        level = F.when(F.abs(raw_level) < math.inf, raw_level)
        groups = {"gdm": F.when(has_gdm(), level), "non_gdm": F.when(~has_gdm(), level)}
        return F.struct(
            F.lit(visit).alias("visit"),
            *[
                F.count(levels).alias(f"{group}_count")
                for group, levels in groups.items()
            ],
            *[
                F.avg(levels).alias(f"{group}_mean_level")
                for group, levels in groups.items()
            ],
            round_statistic(correlation(level, F.col("diagnosed_gdm")), 5).alias(
                "correlation"
            ),
        )

    diagnoses = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_valid("diagnosed_gdm")
    )
    cohort = read_table(spark, data_dir, "biomarkers").join(diagnoses, PARTICIPANT_ID)
    return cohort.agg(
        F.array(build_visit_stats(1), build_visit_stats(3)).alias("visits")
    ).select(F.inline("visits"))


def gdm_with_anemia(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count GDM patients who were anaemic at either visit."""
    anemic = read_table(spark, data_dir, "biomarkers").filter(is_anemic())
    patients = read_table(spark, data_dir, "glucose_tests").filter(has_gdm())
    return anemic.join(patients, PARTICIPANT_ID).agg(
        F.count("*").alias("participant_count")
    )


def hemoglobin_change_by_ethnicity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each participant's haemoglobin change and the mean change for their ethnicity.

    Integer outputs use half-even rounding. Null ethnicity is treated as a separate group.
    """
    ethnicities = read_table(spark, data_dir, "demographics").select(
        PARTICIPANT_ID, "ethnicity"
    )
    readings = read_table(spark, data_dir, "biomarkers").select(
        PARTICIPANT_ID, "hb_v1", "hb_v3"
    )
    change = F.col("hb_v3") - F.col("hb_v1")
    joined = stored(
        ethnicities.join(readings.filter(change.isNotNull()), PARTICIPANT_ID)
    )
    aggregates = {"group_mean_change": F.avg(change)}
    return with_group_aggregates(joined, "ethnicity", aggregates).select(
        *joined.columns,
        F.rint(change).try_cast("int").alias("hb_change"),
        "group_mean_change",
        F.rint("group_mean_change")
        .try_cast("int")
        .alias("avg_hb_change_per_ethnicity"),
    )
