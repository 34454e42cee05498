"""Enrolment trends. The admission date is the date the consent form was signed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.dates import is_in_year, weekday_name
from gravida.operators.edits import deduplicate_keep_last
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

SIGNED_DATE_COLUMN = "date_form_signed"


def signups_by_year(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count consent forms by year signed. Undated forms are grouped under a null year."""
    forms = read_table(spark, data_dir, "documentation_track")
    by_year = forms.groupBy(F.year(SIGNED_DATE_COLUMN).alias("year_signed"))
    return by_year.agg(F.count("*").alias("participant_count"))


def admissions_by_month(
    spark: SparkSession, data_dir: Folders, *, year: int = 2015
) -> DataFrame:
    """Count the consent forms signed in each month of ``year``."""
    return (
        read_table(spark, data_dir, "documentation_track")
        .filter(is_in_year(SIGNED_DATE_COLUMN, year))
        .groupBy(
            F.year(SIGNED_DATE_COLUMN).alias("year_signed"),
            F.month(SIGNED_DATE_COLUMN).alias("month_signed"),
        )
        .agg(F.count("*").alias("participant_count"))
    )


def admissions_in_month(
    spark: SparkSession, data_dir: Folders, *, month: int = 5
) -> DataFrame:
    """Count the consent forms signed in ``month`` of each year, for seasonal comparison."""
    return (
        read_table(spark, data_dir, "documentation_track")
        .filter(F.month(SIGNED_DATE_COLUMN) == month)
        .groupBy(F.year(SIGNED_DATE_COLUMN).alias("year_signed"))
        .agg(F.count("*").alias("participant_count"))
    )


def signings_by_weekday(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count distinct participants by weekday signed. Undated forms have a null weekday."""
    return (
        read_table(spark, data_dir, "documentation_track")
        .groupBy(F.weekday(SIGNED_DATE_COLUMN).alias("weekday"))
        .agg(F.count_distinct(PARTICIPANT_ID).alias("unique_participants"))
        .select(
            weekday_name(F.col("weekday")).alias("day_of_the_week"),
            "unique_participants",
        )
    )


def busiest_signing_day(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the weekday with the most distinct signers, breaking ties alphabetically."""
    sort_keys = [F.desc("unique_participants"), F.asc_nulls_last("day_of_the_week")]
    return signings_by_weekday(spark, data_dir).orderBy(*sort_keys).limit(1)


def latest_consent_forms(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each participant's last signed consent form, breaking ties by latest ``us_edd``."""
    forms = read_table(spark, data_dir, "documentation_track")
    return deduplicate_keep_last(
        forms, [PARTICIPANT_ID], [SIGNED_DATE_COLUMN, "us_edd"]
    )
