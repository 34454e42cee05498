"""Cross-table reports for the participant follow-up team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.glucose import HBA1C_ALERT_THRESHOLD_IFCC
from gravida.analyses.labs import has_vitd_drop_over_50_percent
from gravida.functions import clinical
from gravida.functions.labels import concat_matching_labels
from gravida.operators.joins import lookup
from gravida.operators.stacking import union_by_name
from gravida.sources.schemas import PARTICIPANT_ID, MULTI_ROW_TABLES
from gravida.sources.tables import Folders, read_table

# Measures taken at both visits 1 and 3, keyed by the table that holds their _v1 and _v3 columns.
REPEATED_MEASURES = {
    "biomarkers": ("calcium", "hb", "vitd"),
    "glucose_tests": ("hba1c",),
    "kidney_function": ("u_albumin",),
    "body_compositions": ("weight",),
    "vital_signs": ("systolic_bp", "diastolic_bp", "pulse"),
}


def participant_alert_list(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return participants who meet any screening rule, with their alerts in alphabetical order.

    The tables are unioned and aggregated instead of joined, so duplicate keys cannot cause fan-out.
    """
    rules_by_table = {
        "biomarkers": {
            "anemia": clinical.is_anemic(),
            "vitd_drop": (F.col("vitd_v1") > 0) & has_vitd_drop_over_50_percent(),
        },
        "vital_signs": {
            "hypertension": clinical.has_stage_2_hypertension(),
            "pulse": clinical.abs_pulse_change() > clinical.PULSE_TOLERANCE,
        },
        "infant_outcomes": {"newborn": clinical.newborn_needs_attention()},
    }
    alert_dfs = [
        read_table(spark, data_dir, name)
        .select(
            PARTICIPANT_ID,
            *[condition.alias(alert) for alert, condition in rules.items()],
        )
        .filter(" OR ".join(rules))
        for name, rules in rules_by_table.items()
    ]
    diagnoses = read_table(spark, data_dir, "glucose_tests").select(
        PARTICIPANT_ID,
        "diagnosed_gdm",
        (F.col("hba1c_v1") >= HBA1C_ALERT_THRESHOLD_IFCC).alias("hba1c"),
    )
    unioned = union_by_name([*alert_dfs, diagnoses])
    alert_columns = sorted(set(unioned.columns) - {PARTICIPANT_ID, "diagnosed_gdm"})
    alert_flags = {alert: F.bool_or(alert) for alert in alert_columns}
    return (
        unioned.groupBy(PARTICIPANT_ID)
        .agg(
            concat_matching_labels(alert_flags, ", ").alias("alerts"),
            sum(F.when(flag, 1).otherwise(0) for flag in alert_flags.values()).alias(
                "alert_count"
            ),
            F.max("diagnosed_gdm").alias("diagnosed_gdm"),
        )
        .filter(F.col("alert_count") > 0)
    )


def visit_change_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize each repeated measure's completeness and change from visit 1 to 3, by GDM status.

    Exact duplicate rows count once. Percent changes exclude pairs with a baseline of 0.
    """
    tables = {name: read_table(spark, data_dir, name) for name in REPEATED_MEASURES}
    readings = union_by_name(
        _collect_readings_per_row(name, table) for name, table in tables.items()
    )
    multi_row_df = union_by_name(
        table for name, table in tables.items() if name in MULTI_ROW_TABLES
    )
    diagnoses = tables["glucose_tests"]

    status = F.coalesce(clinical.gdm_status(), F.lit("Unknown")).alias("gdm_status")
    v1, v3 = F.col("v1"), F.col("v3")
    change_percent = F.try_divide(100 * (v3 - v1), v1)
    return (
        lookup(readings, diagnoses, PARTICIPANT_ID, "left", keys_from=multi_row_df)
        .select(status, F.inline("readings"))
        .groupBy("measure_name", "gdm_status")
        .agg(
            F.count("*").alias("row_count"),
            F.count(v3 - v1).alias("pair_count"),
            F.count_if(v3 > v1).alias("rose"),
            F.count_if(v3 < v1).alias("fell"),
            F.count_if(v3 == v1).alias("unchanged"),
            F.avg(change_percent).alias("mean_change_percent"),
            F.stddev_samp(change_percent).alias("stddev_change_percent"),
        )
    )


def _collect_readings_per_row(table_name: str, df: DataFrame) -> DataFrame:
    readings = [
        F.struct(
            F.lit(measure).alias("measure_name"),
            F.col(f"{measure}_v1").cast("double").alias("v1"),
            F.col(f"{measure}_v3").cast("double").alias("v3"),
        )
        for measure in REPEATED_MEASURES[table_name]
    ]
    deduplicated = df.distinct() if table_name in MULTI_ROW_TABLES else df
    return deduplicated.select(PARTICIPANT_ID, F.array(*readings).alias("readings"))
