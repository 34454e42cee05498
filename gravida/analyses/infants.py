"""Birth outcomes. There is one row per infant, keyed by the mother's id, so twins count twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import (
    CRITICAL_APGAR,
    NORMAL_APGAR,
    has_gdm,
    newborn_needs_attention,
    newborn_warning_signs,
)
from gravida.functions.numeric import ratio
from gravida.operators.joins import lookup
from gravida.operators.ordered import with_row_number
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table, stable_row_id
from gravida.sources.views import TableFunction

COMPLICATIONS = ("birth_injury_fracture", "fetal_hypoglycaemia", "fetal_jaundice")

_OUTCOME_COLUMNS = (
    PARTICIPANT_ID,
    "previous_gdm",
    "diagnosed_gdm",
    "apgar_1_min",
    "apgar_3_min",
    "birth_weight",
    *COMPLICATIONS,
    "gestational_age_v1 AS gestational_age",
    "ga_delivery",
    "delivered_before_36_weeks",
    "still_birth",
)

# Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
# shuffle. The redundant _id_hash join key forces a reshuffle of the mothers' side, and of the
# result in a lateral join, so AQE can split a skewed participant_id in both joins.
BIRTH_OUTCOMES = TableFunction(
    "birth_outcomes",
    "mother_id BIGINT",
    f"""
    SELECT {", ".join(_OUTCOME_COLUMNS)}
    FROM (SELECT *, hash(participant_id) AS _id_hash FROM {{glucose_tests}})
    JOIN {{pregnancy_info}} USING (participant_id)
    JOIN {{screening}} USING (participant_id)
    JOIN (SELECT *, hash(participant_id) AS _id_hash FROM {{infant_outcomes}})
        USING (participant_id, _id_hash)
    WHERE participant_id = mother_id
    """,
)


def newborn_attention(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return newborns with a low Apgar score or low birth weight, who may need immediate care."""
    at_risk = read_table(spark, data_dir, "infant_outcomes").filter(
        newborn_needs_attention()
    )
    return at_risk.select(PARTICIPANT_ID, "apgar_1_min", "apgar_3_min", "birth_weight")


def apgar_recovery_order(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return infants whose Apgar score improved from critical to normal, numbered from 1.

    Rows are numbered by ascending 1-minute score, then descending 3-minute score, then mother's id.
    """
    apgar_1_min = F.col("apgar_1_min")
    apgar_3_min = F.col("apgar_3_min")
    recovered = (
        read_table(spark, data_dir, "infant_outcomes")
        .select(
            PARTICIPANT_ID, apgar_1_min, apgar_3_min, stable_row_id().alias("row_id")
        )
        .filter((apgar_1_min <= CRITICAL_APGAR) & (apgar_3_min >= NORMAL_APGAR))
    )
    sort_keys = [apgar_1_min, -apgar_3_min, PARTICIPANT_ID, "row_id"]
    return with_row_number(recovered, sort_keys, "recovery_order").select(
        PARTICIPANT_ID,
        apgar_1_min,
        apgar_3_min,
        F.lit("Critical").alias("apgar_1_condition"),
        F.lit("Normal").alias("apgar_3_condition"),
        "recovery_order",
    )


def infant_composite_score(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the mean number of warning signs and complications per infant, by GDM status.

    Complication codes are summed as stored. Any non-null diagnosis other than 1 counts as non-GDM.
    """
    score_terms = [sign.cast("bigint") for sign in newborn_warning_signs()]
    score_terms += [F.col(complication) for complication in COMPLICATIONS]
    scores = read_table(spark, data_dir, "infant_outcomes").select(
        PARTICIPANT_ID, sum(F.zeroifnull(term) for term in score_terms).alias("score")
    )
    diagnoses = read_table(spark, data_dir, "glucose_tests").filter(
        "diagnosed_gdm IS NOT NULL"
    )
    return (
        lookup(scores, diagnoses, PARTICIPANT_ID)
        .groupBy(F.when(has_gdm(), "GDM").otherwise("Non-GDM").alias("gdm_status"))
        .agg(
            F.count("*").alias("total_infants"),
            ratio(F.sum("score"), F.count("*"), places=3).alias("avg_composite_score"),
        )
    )


def gdm_birth_outcomes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return past and current GDM status and the birth outcome for each infant of a GDM patient.

    Also registers the table function ``birth_outcomes(id)``, which looks up a single participant.
    It supports lateral joins in SQL: ``FROM cohort, LATERAL birth_outcomes(cohort.id)``.
    """
    BIRTH_OUTCOMES.register(spark, data_dir)
    patients = read_table(spark, data_dir, "glucose_tests").filter(has_gdm())
    return _join_birth_outcomes(patients, data_dir)


def get_birth_outcomes(participants: DataFrame, data_dir: Folders) -> DataFrame:
    """What ``birth_outcomes(id)`` gives for each distinct ``participant_id`` of a frame.

    A mother with very many rows is spread over the tasks, whatever the session's settings.
    """
    glucose_tests = read_table(participants.sparkSession, data_dir, "glucose_tests")
    ids = participants.select(PARTICIPANT_ID).distinct()
    return _join_birth_outcomes(
        glucose_tests.join(ids, PARTICIPANT_ID, "left_semi"), data_dir
    )


def birth_outcomes_of(
    spark: SparkSession, data_dir: Folders, *, participant_id: int
) -> DataFrame:
    """Return the ``gdm_birth_outcomes`` columns for one participant, regardless of diagnosis."""
    BIRTH_OUTCOMES.register(spark, data_dir)
    return spark.sql(f"SELECT * FROM {BIRTH_OUTCOMES.name}(?)", [participant_id])


def _join_birth_outcomes(glucose_tests: DataFrame, data_dir: Folders) -> DataFrame:
    spark = glucose_tests.sparkSession
    mothers = glucose_tests
    for table_name in ("pregnancy_info", "screening"):
        mothers = mothers.join(read_table(spark, data_dir, table_name), PARTICIPANT_ID)
    infants = read_table(spark, data_dir, "infant_outcomes")
    return lookup(infants, mothers, PARTICIPANT_ID).selectExpr(*_OUTCOME_COLUMNS)
