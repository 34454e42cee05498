"""Clinical rules shared by multiple jobs.

Each rule is a column expression over the study's tables. A condition on a missing reading
evaluates to null, which filters and ``when`` treat as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Haemoglobin in g/dL below which a participant is anaemic, at visits 1 and 3.
ANEMIA_HB_V1 = 11.0
ANEMIA_HB_V3 = 10.5

# An Apgar score is normal at 7 or above and critical at 3 or below. Low birth weight is < 2.5 kg.
NORMAL_APGAR = 7
CRITICAL_APGAR = 3
LOW_BIRTH_WEIGHT = 2.5

HIGH_BMI = 25

# Maximum allowed pulse change between visits, in beats per minute.
PULSE_TOLERANCE = 20

# Smoking labels that mark a pregnancy as high-risk. The study matches them in lower case only.
HIGH_RISK_SMOKING = ("current", "ex")


def is_flag_set(flag: str) -> Column:
    """Check whether a flag equals 1. Invalid codes count as not set."""
    return F.col(flag) == 1


def is_flag_valid(flag: str) -> Column:
    """Check whether a flag is 0 or 1."""
    return F.col(flag).isin(0, 1)


def has_gdm() -> Column:
    """Check whether gestational diabetes (GDM) was diagnosed."""
    return is_flag_set("diagnosed_gdm")


def gdm_status() -> Column:
    """Return 'GDM' or 'Non-GDM', or null for a missing or invalid diagnosis code."""
    return F.when(has_gdm(), "GDM").when(F.col("diagnosed_gdm") == 0, "Non-GDM")


def has_high_bmi() -> Column:
    """Check whether the participant was overweight or obese at visit 1."""
    return F.col("bmi_kgm2_v1") >= HIGH_BMI


def is_high_risk_pregnancy(smoking_labels: Sequence[str] = HIGH_RISK_SMOKING) -> Column:
    """Check whether age, smoking or the clinic's flag makes the pregnancy high-risk. Never null."""
    has_smoking_risk = F.col("smoking").isin(*smoking_labels)
    return F.coalesce(
        is_flag_set("age_above_30") | has_smoking_risk | is_flag_set("highrisk"),
        F.lit(False),
    )


def is_anemic() -> Column:
    """Check whether haemoglobin was low at either visit."""
    return (F.col("hb_v1") < ANEMIA_HB_V1) | (F.col("hb_v3") < ANEMIA_HB_V3)


def has_stage_2_hypertension() -> Column:
    """Check whether visit-3 pressure is at least 140 mmHg systolic or 90 mmHg diastolic."""
    return (F.col("systolic_bp_v3") >= 140) | (F.col("diastolic_bp_v3") >= 90)


def abs_pulse_change() -> Column:
    """Return the absolute difference in pulse between visits 1 and 3."""
    return F.abs(F.col("pulse_v3").cast("bigint") - F.col("pulse_v1"))


def newborn_warning_signs() -> list[Column]:
    """Return predicates for a low Apgar score at one and three minutes, and low birth weight."""
    return [
        F.col("apgar_1_min") < NORMAL_APGAR,
        F.col("apgar_3_min") < NORMAL_APGAR,
        F.col("birth_weight") < LOW_BIRTH_WEIGHT,
    ]


def newborn_needs_attention() -> Column:
    """Check whether a newborn shows any warning sign."""
    low_apgar_1_min, low_apgar_3_min, low_birth_weight = newborn_warning_signs()
    return low_apgar_1_min | low_apgar_3_min | low_birth_weight
