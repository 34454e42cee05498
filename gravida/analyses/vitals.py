"""Blood pressure and pulse analyses. Repeat measurements are separate rows, and all are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import (
    PULSE_TOLERANCE,
    has_stage_2_hypertension,
    is_flag_set,
    abs_pulse_change,
)
from gravida.functions.numeric import integer_divide
from gravida.operators.joins import lookup
from gravida.operators.ordered import with_dense_rank
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

VISITS = ("v1", "v3")

# Normal range of mean arterial pressure (MAP) in mmHg, inclusive.
MIN_NORMAL_MAP = 70
MAX_NORMAL_MAP = 100


def compute_mean_arterial_pressures(vital_signs_df: DataFrame) -> DataFrame:
    """Compute MAP and its category at both visits, for each complete set of readings.

    A visit's MAP is ``(2 * diastolic + systolic) / 3``, truncated to whole mmHg.
    ``map_avg`` is the mean of the two visits before truncation.
    """
    weighted_sums = {
        visit: 2 * _diastolic(visit) + _systolic(visit) for visit in VISITS
    }
    weighted_total = weighted_sums["v1"] + weighted_sums["v3"]
    map_by_visit = {
        visit: integer_divide(weighted_sums[visit], 3).cast("int") for visit in VISITS
    }
    return vital_signs_df.filter(weighted_total.isNotNull()).select(
        PARTICIPANT_ID,
        *[map_by_visit[visit].alias(f"map_{visit}") for visit in VISITS],
        *[
            _map_category(map_by_visit[visit]).alias(f"category_{visit}")
            for visit in VISITS
        ],
        F.round(weighted_total / 6, 2).alias("map_avg"),
    )


def ranked_arterial_pressures(vital_signs_df: DataFrame) -> DataFrame:
    """Dense-rank ``compute_mean_arterial_pressures`` by the truncated mean MAP, descending."""
    mean_map = integer_divide(F.col("map_v1").cast("bigint") + F.col("map_v3"), 2)
    return with_dense_rank(
        compute_mean_arterial_pressures(vital_signs_df), [-mean_map], "map_rank"
    )


def arterial_pressure_distribution(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count complete readings by MAP category at visit 1, at visit 3, and at both combined."""
    v1_col, v3_col = "category_v1", "category_v3"
    grouped = compute_mean_arterial_pressures(
        read_table(spark, data_dir, "vital_signs")
    ).groupBy(v1_col, v3_col)
    breakdown = (
        F.when(F.grouping(v3_col) == 1, "visit_1")
        .when(F.grouping(v1_col) == 1, "visit_3")
        .otherwise("both")
    )
    return (
        grouped.count()
        .groupingSets([[v1_col], [v3_col], [v1_col, v3_col]], v1_col, v3_col)
        .agg(breakdown.alias("breakdown"), F.sum("count").alias("patient_count"))
        .select("breakdown", v1_col, v3_col, "patient_count")
    )


def arterial_pressure_per_visit(
    spark: SparkSession, data_dir: Folders, *, exact: bool = False
) -> DataFrame:
    """Compute MAP as diastolic plus a third of pulse pressure, for visits with both pressures.

    The division is truncated unless ``exact`` is set. Swapped readings have a negative pulse
    pressure, so the result can be 1 mmHg higher than in ``compute_mean_arterial_pressures``.
    """

    def compute_visit_map(visit: str) -> Column:
        diastolic = _diastolic(visit)
        pulse_pressure = _systolic(visit) - _diastolic(visit)
        pressure = (
            diastolic + pulse_pressure / 3
            if exact
            else (diastolic + integer_divide(pulse_pressure, 3)).cast("int")
        )
        return pressure.alias(f"map_{visit}")

    readings_df = read_table(spark, data_dir, "vital_signs")
    return readings_df.select(
        PARTICIPANT_ID, *[compute_visit_map(visit) for visit in VISITS]
    )


def pulse_outliers(
    spark: SparkSession, data_dir: Folders, *, tolerance: int = PULSE_TOLERANCE
) -> DataFrame:
    """Return all pulse readings of participants with any pulse change above ``tolerance`` bpm."""
    readings_df = read_table(spark, data_dir, "vital_signs")
    pulses_df = readings_df.select(PARTICIPANT_ID, "pulse_v1", "pulse_v3")
    outlier_ids_df = (
        pulses_df.filter(abs_pulse_change() > tolerance)
        .select(PARTICIPANT_ID)
        .distinct()
    )
    return lookup(pulses_df, outlier_ids_df, PARTICIPANT_ID, "left_semi").withColumns(
        {
            "pulse_diff": abs_pulse_change().try_cast("int"),
            "outlier_status": F.lit("Outlier"),
        }
    )


def preeclampsia_crosstab(
    spark: SparkSession, data_dir: Folders, *, unmeasured: str = "1. Normal"
) -> DataFrame:
    """Count readings with and without pre-eclampsia by visit-3 blood pressure stage.

    The study classifies readings with both visit-3 pressures missing as normal. Pass a different
    ``unmeasured`` label to report them separately.
    """
    systolic = _systolic("v3")
    diastolic = _diastolic("v3")
    # Stage thresholds in mmHg, most severe first. Either pressure alone qualifies for a stage.
    stage = (
        F.when(systolic.isNull() & diastolic.isNull(), unmeasured)
        .when((systolic > 180) | (diastolic > 120), "5. Hypertension_crisis")
        .when(has_stage_2_hypertension(), "4. Hypertension_stage2")
        .when((systolic >= 130) | (diastolic >= 80), "3. Hypertension_stage1")
        .when(systolic >= 120, "2. Elevated")
        .otherwise("1. Normal")
    )
    readings_df = read_table(spark, data_dir, "vital_signs")
    pressures_df = readings_df.select(
        PARTICIPANT_ID, "systolic_bp_v3", "diastolic_bp_v3"
    )
    return (
        lookup(
            pressures_df,
            read_table(spark, data_dir, "maternal_health_info"),
            PARTICIPANT_ID,
        )
        .groupBy(stage.alias("hypertension_status"))
        .agg(
            F.count_if(is_flag_set("pre_eclampsia")).alias("preeclampsia_count"),
            F.count_if(F.col("pre_eclampsia") == 0).alias("non_preeclampsia_count"),
        )
    )


def _systolic(visit: str) -> Column:
    return F.col(f"systolic_bp_{visit}").cast("bigint")


def _diastolic(visit: str) -> Column:
    return F.col(f"diastolic_bp_{visit}").cast("bigint")


def _map_category(pressure: Column) -> Column:
    return (
        F.when(pressure < MIN_NORMAL_MAP, "LOW")
        .when(pressure > MAX_NORMAL_MAP, "HIGH")
        .otherwise("NORMAL")
    )
