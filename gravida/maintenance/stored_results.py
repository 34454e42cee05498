"""Materialized views and tables for frequently read results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.vitals import ranked_arterial_pressures
from gravida.functions.clinical import has_gdm
from gravida.operators.ordered import with_running_columns
from gravida.sources.schemas import CLINICAL_TABLES, PARTICIPANT_ID, SINGLE_ROW_TABLES
from gravida.sources.store import get_output_table
from gravida.sources.tables import (
    Folders,
    read_validated_tables,
    read_validated_table,
    stable_row_id,
)
from gravida.sources.views import MaterializedView

_AMOUNT_TYPE = "decimal(38,2)"


def get_gdm_patients(glucose_tests_df: DataFrame) -> DataFrame:
    """Return the IDs of the participants diagnosed with GDM."""
    return glucose_tests_df.filter(has_gdm()).select(PARTICIPANT_ID)


def gdm_patient_list(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> MaterializedView:
    """Return the ``gdm_patients_list`` materialized view of GDM patients."""
    return MaterializedView(
        spark,
        output_dir,
        "gdm_patients_list",
        lambda: get_gdm_patients(
            read_validated_table(spark, data_dir, "glucose_tests")
        ),
    )


def map_analysis(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> MaterializedView:
    """Return the ``map_analysis`` materialized view of ranked mean arterial pressures."""
    return MaterializedView(
        spark,
        output_dir,
        "map_analysis",
        lambda: ranked_arterial_pressures(
            read_validated_table(spark, data_dir, "vital_signs")
        ),
    )


def gdm_patient_list_refresh(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Open the materialized view of GDM patients, building it if needed, then refresh it."""
    view = gdm_patient_list(spark, data_dir, output_dir)
    view.open()
    return view.refresh()


def arterial_pressure_ranking(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize MAP, its category and a cohort-wide rank for every complete set of readings."""
    return map_analysis(spark, data_dir, output_dir).refresh()


def participant_wide_record(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized record per participant, joined from all clinical tables.

    Tables with multiple rows per participant are first aggregated over their distinct rows, so
    every join is one-to-one. The intake JSON column is dropped.
    """
    tables = read_validated_tables(spark, data_dir, CLINICAL_TABLES)
    summary_dfs = [
        _aggregate_by_participant(
            tables["documentation_track"], first_form_signed=F.min("date_form_signed")
        ),
        _aggregate_by_participant(
            tables["body_compositions"].distinct(),
            mean_weight_change_percent=F.avg("weight_change_percent"),
        ),
        _aggregate_by_participant(
            tables["vital_signs"],
            max_systolic_bp_v3=F.max("systolic_bp_v3"),
            max_diastolic_bp_v3=F.max("diastolic_bp_v3"),
        ),
        _aggregate_by_participant(
            tables["infant_outcomes"].distinct(),
            min_birth_weight=F.min("birth_weight"),
            infant_count=F.count("*"),
        ),
    ]
    wide_df, *detail_dfs = [tables[name] for name in SINGLE_ROW_TABLES]
    for right_df in [*detail_dfs, *summary_dfs]:
        wide_df = wide_df.join(right_df, PARTICIPANT_ID, "left")
    wide_df = wide_df.drop("info").fillna({"infant_count": 0})
    return get_output_table(spark, output_dir, "participant_wide_record").replace(
        wide_df
    )


def decrementing_series(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    start: int = 50,
) -> DataFrame:
    """Write a running balance per user in ``events``, subtracting each event value from ``start``.

    Values are rounded to two decimal places, and null or non-finite values count as 0. Events are
    applied in timestamp order, nulls last. Step 0 is the opening balance. A value that overflows
    the balance's decimal type fails the job.
    """
    amount = F.coalesce(F.col("value").cast(_AMOUNT_TYPE), F.lit(0).cast(_AMOUNT_TYPE))
    events_df = read_validated_table(spark, data_dir, "events").select(
        "user_id",
        "ts",
        "event_id",
        amount.alias("size"),
        stable_row_id().alias("row_id"),
    )
    running_totals_df = with_running_columns(
        events_df,
        ["ts", "event_id", "size", "row_id"],
        group_by=["user_id"],
        number="step",
        totals={"spent": "size"},
    )
    # Explode step 1 into steps 0 and 1 to add the opening row without another pass to find users.
    step = F.col("step")
    step_number = F.explode(F.sequence(F.when(step == 1, 0).otherwise(step), step))
    is_event = F.col("step_number") > 0
    balances_df = running_totals_df.withColumn("step_number", step_number).select(
        "user_id",
        "step_number",
        F.when(is_event, F.col("ts")).alias("ts"),
        (start - F.when(is_event, F.col("spent")).otherwise(0))
        .cast(_AMOUNT_TYPE)
        .alias("balance"),
        F.when(is_event, -F.col("size")).alias("reduced_by"),
    )
    return get_output_table(spark, output_dir, "decrementing_series").replace(
        balances_df
    )


def _aggregate_by_participant(df: DataFrame, **aggregates: Column) -> DataFrame:
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(PARTICIPANT_ID).agg(*agg_cols)
