"""Analyses of pregnancy dating, duration and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import gdm_status, has_gdm, is_flag_valid, is_flag_set
from gravida.functions.dates import is_in_year
from gravida.functions.numeric import mean_reading, percentage
from gravida.sources.schemas import PARTICIPANT_ID, SCHEMAS
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import View

FULL_TERM_WEEKS = 40

GESTATIONAL_DAYS = View(
    "gestational_days",
    r"""
    WITH fields AS (
        SELECT participant_id, gestational_age_v1,
               split_part(gestational_age_v1, '+', 1) AS week_field,
               split_part(gestational_age_v1, '+', 2) AS day_field,
               try_cast(regexp_extract(week_field, r'\A\s*(-?[0-9]+)\s*\z') AS INT) AS weeks,
               try_cast(regexp_extract(day_field, r'\A\s*(-?[0-9]+)\s*\z') AS INT) AS days
        FROM {pregnancy_info}
    )
    SELECT participant_id, gestational_age_v1,
           nvl2(gestational_age_v1, try_cast(7L * weeks + if(day_field = '', 0, days) AS INT), 0)
               AS gestational_days
    FROM fields
    """,
)

# Expand the dating method abbreviations used on the forms, and label nulls as 'Unknown'.
_EDD_METHOD_LABEL_SQL = """decode(edd_estimation_method,
    'CRL', 'Crown-Rump Length',
    'BPD', 'Biparietal Diameter',
    NULL, 'Unknown',
    edd_estimation_method) AS edd_estimation_method"""

_LABELLED_COLUMNS = ", ".join(
    _EDD_METHOD_LABEL_SQL if name == "edd_estimation_method" else name
    for name in SCHEMAS["pregnancy_info"].fieldNames()
)

EDD_METHOD_LABELS = View(
    "edd_method_labels", f"SELECT {_LABELLED_COLUMNS} FROM {{pregnancy_info}}"
)


def gestational_days(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Parse gestational age from a ``weeks+days`` string into a number of days.

    The days part is optional, and null input gives 0. Non-integer parts give null instead of
    failing the job. Also registers the ``gestational_days`` view.
    """
    return GESTATIONAL_DAYS.open(spark, data_dir)


def edd_method_labels(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return pregnancy records with full dating method names, and register ``edd_method_labels``."""
    return EDD_METHOD_LABELS.open(spark, data_dir)


def post_term_days(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return pregnancies past full term, with the delay in days rounded half to even."""
    weeks = F.col("ga_delivery")
    days_delayed = (
        F.rint((weeks - FULL_TERM_WEEKS) * 7).try_cast("bigint").alias("days_delayed")
    )
    post_term_df = read_table(spark, data_dir, "pregnancy_info").filter(
        weeks > FULL_TERM_WEEKS
    )
    return post_term_df.select(PARTICIPANT_ID, weeks, days_delayed)


def delivery_age_by_gdm(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the mean gestational age at delivery by GDM status."""
    diagnoses_df = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_valid("diagnosed_gdm")
    )
    return (
        read_table(spark, data_dir, "pregnancy_info")
        .join(diagnoses_df, PARTICIPANT_ID)
        .groupBy(gdm_status().alias("gdm_status"))
        .agg(mean_reading("ga_delivery").alias("avg_gestational_age_weeks"))
    )


def miscarriage_exposure(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the percentages of participants who miscarried with and without smoking or drinking.

    Participants with unknown exposure count towards the total but towards neither numerator.
    """
    miscarriages_df = read_table(spark, data_dir, "pregnancy_info").filter(
        is_flag_set("miscarried")
        | is_flag_set("miscarriage_after_28_weeks")
        | is_flag_set("miscarriage_before_28_weeks")
    )
    is_exposed = (F.col("smoking") == "Current") | is_flag_set("alcohol_intake")
    return (
        read_table(spark, data_dir, "demographics")
        .join(miscarriages_df, PARTICIPANT_ID, "left_semi")
        .agg(
            F.count("*").alias("total_miscarriages"),
            percentage(is_exposed).alias("using_pct"),
            percentage(~is_exposed).alias("not_using_pct"),
        )
    )


def caesarean_share(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute caesareans with and without GDM, each as a percentage of the whole cohort.

    A null diagnosis is treated as non-GDM. See ``caesarean_rate_by_gdm`` to compare the groups.
    """
    is_caesarean = is_flag_set("caesarean")
    is_non_gdm = F.zeroifnull("diagnosed_gdm") == 0
    return _read_deliveries(spark, data_dir).agg(
        percentage(is_caesarean & has_gdm()).alias("with_gdm_pct"),
        percentage(is_caesarean & is_non_gdm).alias("without_gdm_pct"),
    )


def caesarean_rate_by_gdm(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the caesarean rate by GDM status, for rows with valid GDM and caesarean flags."""
    return (
        _read_deliveries(spark, data_dir)
        .filter(is_flag_valid("diagnosed_gdm") & is_flag_valid("caesarean"))
        .groupBy(gdm_status().alias("gdm_status"))
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(is_flag_set("caesarean")).alias("caesarean_count"),
            percentage(is_flag_set("caesarean")).alias("caesarean_pct"),
        )
    )


def common_anesthesia(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the most frequent anaesthesia value other than 'No', breaking ties lexicographically."""
    return (
        read_table(spark, data_dir, "maternal_health_info")
        .filter(F.col("epidural_spinal") != "No")
        .groupBy(F.col("epidural_spinal").alias("anesthesia"))
        .agg(F.count("*").alias("participant_count"))
        .orderBy(F.desc("participant_count"), "anesthesia")
        .limit(1)
    )


def year_ethnicity_cohort(
    spark: SparkSession,
    data_dir: Folders,
    *,
    year: int = 2015,
    ethnicity: str = "White",
) -> DataFrame:
    """Return the joined pregnancy and demographic records for one ethnicity and due-date year."""
    pregnancies_df = read_table(spark, data_dir, "pregnancy_info").filter(
        is_in_year("edd_v1", year)
    )
    demographics_df = read_table(spark, data_dir, "demographics").filter(
        F.col("ethnicity") == ethnicity
    )
    return pregnancies_df.join(demographics_df, PARTICIPANT_ID)


def _read_deliveries(spark: SparkSession, data_dir: Folders) -> DataFrame:
    diagnoses_df = read_table(spark, data_dir, "glucose_tests")
    return read_table(spark, data_dir, "maternal_health_info").join(
        diagnoses_df, PARTICIPANT_ID
    )
