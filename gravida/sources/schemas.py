"""Declared schemas for the study tables.

Suffixes ``_v1`` to ``_v3`` denote study visits. Flags are 1 for yes, 0 for no and null for unknown.
Invalid codes also occur, so rules compare against 1 or 0 explicitly and never test for "not 0".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PARTICIPANT_ID = "participant_id"

_ID = LongType()
_FLAG = IntegerType()
_INT = IntegerType()
_MEASUREMENT = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_DEMOGRAPHIC_DETAILS = {
    "ethnicity": _TEXT,
    "age_above_30": _FLAG,
    "height_m": _MEASUREMENT,
    "bmi_kgm2_v1": _MEASUREMENT,
    "smoking": _TEXT,
    "alcohol_intake": _FLAG,
    "family_history": _FLAG,
    "highrisk": _FLAG,
    "medications": _TEXT,
    "nutritional_counselling": _FLAG,
}

_CLINICAL_SCHEMAS = {
    "demographics": _struct(participant_id=_ID, **_DEMOGRAPHIC_DETAILS),
    "body_compositions": _struct(
        participant_id=_ID,
        weight_v1=_MEASUREMENT,
        weight_v3=_MEASUREMENT,
        weight_change_percent=_MEASUREMENT,
        abdominal_circumference_v3=_MEASUREMENT,
    ),
    "biomarkers": _struct(
        participant_id=_ID,
        calcium_v1=_MEASUREMENT,
        calcium_v3=_MEASUREMENT,
        hb_v1=_MEASUREMENT,
        hb_v3=_MEASUREMENT,
        diagnosed_with_vitd_deficiency=_FLAG,
        alt_change_percent=_MEASUREMENT,
        vitd_supplements=_FLAG,
        vitd_v1=_MEASUREMENT,
        vitd_v3=_MEASUREMENT,
    ),
    "glucose_tests": _struct(
        participant_id=_ID,
        diagnosed_gdm=_FLAG,
        hba1c_v1=_INT,
        hba1c_v2=_INT,
        hba1c_v3=_INT,
        glucose_lowering_therapy=_FLAG,
        insulin_metformin=_TEXT,
        ogtt_0h=_MEASUREMENT,
        ogtt_1h=_MEASUREMENT,
        ogtt_2h=_MEASUREMENT,
        ogtt_high_10=_FLAG,
    ),
    "documentation_track": _struct(
        participant_id=_ID, date_form_signed=_DATE, us_edd=_DATE
    ),
    "pregnancy_info": _struct(
        participant_id=_ID,
        gestational_age_v1=_TEXT,
        ga_delivery=_MEASUREMENT,
        edd_v1=_DATE,
        edd_consistent_with_lmp=_FLAG,
        edd_estimation_method=_TEXT,
        twins=_FLAG,
        delivered_before_36_weeks=_FLAG,
        still_birth=_FLAG,
        miscarried=_FLAG,
        miscarriage_after_28_weeks=_FLAG,
        miscarriage_before_28_weeks=_FLAG,
    ),
    "kidney_function": _struct(
        participant_id=_ID,
        creatinine_change_percent=_MEASUREMENT,
        u_albumin_v1=_MEASUREMENT,
        u_albumin_v3=_MEASUREMENT,
        u_creatinine_v1=_MEASUREMENT,
    ),
    "vital_signs": _struct(
        participant_id=_ID,
        diastolic_bp_v1=_INT,
        systolic_bp_v1=_INT,
        diastolic_bp_v3=_INT,
        systolic_bp_v3=_INT,
        pulse_v1=_INT,
        pulse_v3=_INT,
    ),
    "maternal_health_info": _struct(
        participant_id=_ID, epidural_spinal=_TEXT, caesarean=_FLAG, pre_eclampsia=_FLAG
    ),
    "infant_outcomes": _struct(
        participant_id=_ID,
        apgar_1_min=_INT,
        apgar_3_min=_INT,
        birth_weight=_MEASUREMENT,
        birth_injury_fracture=_FLAG,
        fetal_hypoglycaemia=_FLAG,
        fetal_jaundice=_FLAG,
    ),
    "screening": _struct(participant_id=_ID, previous_gdm=_FLAG, info=_TEXT),
}

CLINICAL_TABLES = tuple(_CLINICAL_SCHEMAS)

# Clinical tables by grain: any number of rows per participant, or one row per participant.
MULTI_ROW_TABLES = (
    "body_compositions",
    "documentation_track",
    "vital_signs",
    "infant_outcomes",
)
SINGLE_ROW_TABLES = tuple(
    name for name in CLINICAL_TABLES if name not in MULTI_ROW_TABLES
)

CHANGE_FEED = "demographics_changes"

SCHEMAS = {
    **_CLINICAL_SCHEMAS,
    CHANGE_FEED: _struct(
        change_id=_ID,
        participant_id=_ID,
        op=_TEXT,
        via_view=BooleanType(),
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        old_row=_struct(**_DEMOGRAPHIC_DETAILS),
        new_row=_struct(**_DEMOGRAPHIC_DETAILS),
    ),
    "events": _struct(
        event_id=_ID,
        ts=_TIMESTAMP,
        user_id=_ID,
        event_type=_TEXT,
        value=_MEASUREMENT,
        props=_TEXT,
    ),
}

# Columns added by this library's jobs, listed so that job output is accepted as input.
DERIVED_COLUMNS = {
    "demographics": (
        "age",
        "birth_year",
        "high_risk_pregnancy",
        "last_change_id",
        "source_change_id",
    ),
    "glucose_tests": ("therapy_prediction",),
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


def cast_to_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns present in ``df``, cast to their declared types."""
    declared_dtypes = [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS[table_name]
    ]
    if df.dtypes == declared_dtypes:
        return df
    target_dtypes = [
        (name, dtype) for name, dtype in declared_dtypes if name in df.columns
    ]
    return df.selectExpr(
        *[f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in target_dtypes]
    )


def validate_schema(expected: StructType, actual: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` listing any differences in column names or types."""
    if differences := diff_schemas(expected, actual):
        raise SchemaMismatchError(f"{table_name}: {'; '.join(differences)}")


def diff_schemas(expected: StructType, actual: StructType) -> list[str]:
    """Return a message for each missing column, unexpected column or type mismatch.

    Column order and nullability are ignored because Parquet columns are resolved by name and
    always written as nullable.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    differences = []
    for name, dtype in expected_types.items():
        if name not in actual_types:
            differences.append(f"{name} is missing")
        elif actual_types[name] != dtype:
            differences.append(f"{name} is {actual_types[name]} instead of {dtype}")
    return differences + [
        f"{name} is unexpected" for name in actual_types if name not in expected_types
    ]
