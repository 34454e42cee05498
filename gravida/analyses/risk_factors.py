"""Associations between known risk factors and gestational diabetes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm, has_high_bmi, is_flag_valid, is_flag_set
from gravida.functions.numeric import correlation, percentage, ratio
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

MEASURED_FACTORS = ("height_m", "bmi_kgm2_v1")
FLAG_FACTORS = (
    "age_above_30",
    "alcohol_intake",
    "family_history",
    "highrisk",
    "previous_gdm",
    "diagnosed_with_vitd_deficiency",
)


def gdm_risk_factor_shares(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the prevalence of age over 30, high BMI, family history and high risk in GDM cases.

    Only ``cohort_gdm_over_30_pct`` uses the whole cohort as its denominator. The last two columns
    cover patients with a family history or the high-risk flag, a proxy for personal history.
    """
    is_case = has_gdm()
    has_history = is_flag_set("highrisk") | is_flag_set("family_history")
    return (
        read_table(spark, data_dir, "demographics")
        .join(read_table(spark, data_dir, "glucose_tests"), PARTICIPANT_ID)
        .agg(
            percentage(is_case & is_flag_set("age_above_30")).alias(
                "cohort_gdm_over_30_pct"
            ),
            percentage(is_flag_set("age_above_30"), among=is_case).alias("over_30_pct"),
            percentage(has_high_bmi(), among=is_case).alias("high_bmi_pct"),
            percentage(is_flag_set("family_history"), among=is_case).alias(
                "family_history_pct"
            ),
            percentage(is_flag_set("highrisk"), among=is_case).alias("highrisk_pct"),
            ratio(F.count_if(is_case & has_history), F.count_if(is_case)).alias(
                "history_proportion"
            ),
        )
        .withColumn(
            "history_pct", F.rint(100 * F.col("history_proportion")).cast("int")
        )
    )


def gdm_own_and_family_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the proportions of GDM patients by personal and family history.

    Only a flag of 1 counts as a history, so patients without a screening record are still included.
    """
    has_own_history, has_family_history = (
        is_flag_set(flag).eqNullSafe(True)
        for flag in ("previous_gdm", "family_history")
    )
    group_conditions = {
        "own_only": has_own_history & ~has_family_history,
        "family_only": ~has_own_history & has_family_history,
        "both": has_own_history & has_family_history,
        "neither": ~has_own_history & ~has_family_history,
        "either": has_own_history | has_family_history,
    }
    group_aggs = [
        F.struct(
            F.lit(name).alias("history_group"),
            F.count_if(in_group).alias("case_count"),
            ratio(F.count_if(in_group), F.count("*")).alias("proportion"),
        )
        for name, in_group in group_conditions.items()
    ]
    return (
        read_table(spark, data_dir, "glucose_tests")
        .filter(has_gdm())
        .join(read_table(spark, data_dir, "demographics"), PARTICIPANT_ID)
        .join(
            read_table(spark, data_dir, "screening").filter(has_own_history),
            PARTICIPANT_ID,
            "left",
        )
        .agg(F.array(*group_aggs).alias("shares"))
        .select(F.inline("shares"))
    )


def gdm_factor_correlations(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank eight candidate factors by their absolute correlation with the GDM diagnosis.

    Each factor uses all participants with a valid diagnosis flag and a valid value for that factor.
    All eight are aggregated in a single pass and ranked by sorting an array in the one result row.
    """
    cohort = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_valid("diagnosed_gdm")
    )
    for name in ("demographics", "screening", "biomarkers"):
        cohort = cohort.join(read_table(spark, data_dir, name), PARTICIPANT_ID, "left")
    factor_cols = {name: F.col(name) for name in MEASURED_FACTORS}
    factor_cols |= {
        name: F.when(is_flag_valid(name), F.col(name)) for name in FLAG_FACTORS
    }
    factor_aggs = [
        _aggregate_factor_result(name, value) for name, value in factor_cols.items()
    ]
    ranked_df = cohort.agg(F.sort_array(F.array(*factor_aggs)).alias("findings"))
    return ranked_df.select(F.posexplode("findings").alias("place", "finding")).select(
        "finding.factor",
        "finding.pair_count",
        "finding.correlation",
        (F.col("place") + 1).alias("strength_rank"),
    )


def _aggregate_factor_result(factor: str, value: Column) -> Column:
    """Aggregate one factor into a struct that sorts by strongest correlation, then by name."""
    coefficient = correlation(value, F.col("diagnosed_gdm"))
    # Round so that floating-point error does not break ties between equally strong factors.
    sort_key = F.coalesce(-F.round(F.abs(coefficient), 12), F.lit(1.0))
    return F.struct(
        sort_key.alias("weakness"),
        F.lit(factor).alias("factor"),
        F.count(value).alias("pair_count"),
        coefficient.alias("correlation"),
    )
