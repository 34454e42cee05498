"""Analyses of GDM diagnosis, HbA1c and the oral glucose tolerance test (OGTT)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm, is_flag_set
from gravida.functions.numeric import row_mean, ratio
from gravida.operators.stacking import aggregates_as_rows
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import TableFunction, View

log = logging.getLogger(__name__)

OGTT_READINGS = ("ogtt_0h", "ogtt_1h", "ogtt_2h")

# HbA1c in DCCT percent is slope * (IFCC mmol/mol) + intercept. The alert threshold is 5.9
# percent, and 41 is the smallest integer IFCC value that reaches it.
DCCT_SLOPE = "0.0915"
DCCT_INTERCEPT = "2.15"
HBA1C_ALERT_THRESHOLD_IFCC = 41

HBA1C_PROGRESSION = View(
    "hba1c_progression",
    """
    WITH course AS (
        SELECT *,
               coalesce(hba1c_v3, hba1c_v2) AS latest,
               least(hba1c_v1, nvl2(hba1c_v3, hba1c_v2, NULL)) AS lowest_before
        FROM {glucose_tests}
        WHERE diagnosed_gdm = 1
    )
    SELECT participant_id, hba1c_v1, hba1c_v2, hba1c_v3,
           CASE WHEN latest IS NULL THEN 'INSUFFICIENT DATA'
                WHEN latest > lowest_before THEN 'Progression'
                WHEN latest < lowest_before AND hba1c_v1 IS NOT NULL THEN 'Regression'
                ELSE 'STABLE'
           END AS status
    FROM course
    """,
)

HBA1C_UNIT_CONVERSION = TableFunction(
    "hba1c_unit_conversion",
    "",
    f"""
    SELECT participant_id,
           hba1c_v1 AS hba1c_v1_ifcc_value,
           ({DCCT_SLOPE} * hba1c_v1 + {DCCT_INTERCEPT})::DECIMAL(14, 4) AS hba1c_v1_dcct_value,
           CASE WHEN hba1c_v1 IS NULL THEN 'No data'
                WHEN hba1c_v1 < {HBA1C_ALERT_THRESHOLD_IFCC} THEN 'Normal'
                ELSE 'Requires Attention'
           END AS hba1c_v1_status
    FROM {{glucose_tests}}
    """,
)


def gdm_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count participants with and without GDM, excluding unknown diagnoses."""
    counts = {
        "GDM": F.count_if(has_gdm()),
        "NON GDM": F.count_if(F.col("diagnosed_gdm") == 0),
    }
    glucose_tests = read_table(spark, data_dir, "glucose_tests")
    return aggregates_as_rows(glucose_tests, counts, "category", "participant_count")


def hba1c_progression(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Classify each GDM patient's HbA1c trend and register the ``hba1c_progression`` view.

    The latest follow-up reading is compared with the lowest earlier one, so a drop followed by a
    partial rebound is 'Progression'. 'Regression' requires a new minimum and a visit 1 reading.
    """
    return HBA1C_PROGRESSION.open(spark, data_dir)


def hba1c_progression_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count GDM patients by HbA1c progression status, sorted by ascending count."""
    by_status = hba1c_progression(spark, data_dir).groupBy("status")
    return by_status.agg(F.count("*").alias("participant_count")).orderBy(
        "participant_count"
    )


def hba1c_unit_conversion(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return visit 1 HbA1c in IFCC and DCCT units, with its alert status.

    Also registers the SQL table function ``hba1c_unit_conversion()``.
    """
    HBA1C_UNIT_CONVERSION.register(spark, data_dir)
    return spark.sql(f"SELECT * FROM {HBA1C_UNIT_CONVERSION.name}()")


def hba1c_high_ogtt(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the max, min and mean visit 3 HbA1c where the lab flagged the OGTT as high."""
    high_ogtt = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_set("ogtt_high_10")
    )
    return high_ogtt.agg(
        F.max("hba1c_v3").alias("max_hba1c"),
        F.min("hba1c_v3").alias("min_hba1c"),
        ratio(F.sum("hba1c_v3"), F.count("hba1c_v3")).alias("avg_hba1c"),
    )


def ogtt_screen(
    spark: SparkSession, data_dir: Folders, *, threshold: float = 7.78
) -> DataFrame:
    """Flag participants as suspected if their rounded mean OGTT reading exceeds ``threshold``.

    Only tests with all three readings are screened. Logs a warning if there are none.
    """
    all_present = " AND ".join(f"{reading} IS NOT NULL" for reading in OGTT_READINGS)
    complete_tests = read_table(spark, data_dir, "glucose_tests").filter(all_present)
    if complete_tests.isEmpty():
        log.warning("No participant has all three OGTT readings")
    means = complete_tests.select(
        PARTICIPANT_ID, row_mean(OGTT_READINGS).alias("mean_ogtt")
    )
    is_suspected = F.col("mean_ogtt") > threshold
    return means.withColumn(
        "status", F.when(is_suspected, "suspected").otherwise("not suspected")
    )
