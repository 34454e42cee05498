"""Relative risk of each maternal and neonatal outcome associated with gestational diabetes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.infants import COMPLICATIONS
from gravida.functions.clinical import (
    LOW_BIRTH_WEIGHT,
    has_gdm,
    is_flag_valid,
    is_flag_set,
)
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

FLAGGED_OUTCOMES = {
    "maternal_health_info": ("caesarean", "pre_eclampsia"),
    "pregnancy_info": ("delivered_before_36_weeks", "still_birth"),
    "infant_outcomes": COMPLICATIONS,
}

# Birth weights at or above this value (kg) are treated as data entry errors.
IMPLAUSIBLE_BIRTH_WEIGHT = 6

# Standard normal quantile for a 95% confidence interval.
Z = 1.96


def gdm_outcome_risks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute GDM vs. non-GDM risk ratios and 95% confidence intervals for eight outcomes.

    A participant has an outcome if any of their rows records it, and is excluded from that outcome
    if no row has a valid value. The ratio is null unless both groups have at least one event.
    """
    cohort = read_table(spark, data_dir, "glucose_tests").filter(
        is_flag_valid("diagnosed_gdm")
    )
    outcomes = []
    for table in FLAGGED_OUTCOMES:
        outcome_flags = _build_outcome_flags(table)
        flag_aggs = [
            F.bool_or(flag).alias(name) for name, flag in outcome_flags.items()
        ]
        per_participant = (
            read_table(spark, data_dir, table).groupBy(PARTICIPANT_ID).agg(*flag_aggs)
        )
        cohort = cohort.join(per_participant, PARTICIPANT_ID, "left")
        outcomes += outcome_flags
    counts = cohort.agg(F.array(*map(_counts, outcomes)).alias("all")).select(
        F.inline("all")
    )

    gdm_count, gdm_events, non_gdm_count, non_gdm_events = map(
        F.col, counts.columns[1:]
    )
    has_ratio = (gdm_events > 0) & (non_gdm_events > 0)
    risk_ratio = (gdm_events / gdm_count) / (non_gdm_events / non_gdm_count)
    error_factor = F.exp(
        Z
        * F.sqrt(
            (1 / gdm_events - 1 / gdm_count) + (1 / non_gdm_events - 1 / non_gdm_count)
        )
    )
    metrics = {
        "risk_ratio": risk_ratio,
        "ci_low": risk_ratio / error_factor,
        "ci_high": risk_ratio * error_factor,
    }
    return counts.withColumns(
        {name: F.when(has_ratio, metric) for name, metric in metrics.items()}
    )


def _build_outcome_flags(table: str) -> dict[str, Column]:
    """Build a boolean column for each of the table's outcomes, null if missing or invalid."""
    outcome_flags = {
        flag: F.when(is_flag_valid(flag), is_flag_set(flag))
        for flag in FLAGGED_OUTCOMES[table]
    }
    if table == "infant_outcomes":
        weight = F.col("birth_weight")
        is_plausible = (weight >= 0) & (weight < IMPLAUSIBLE_BIRTH_WEIGHT)
        outcome_flags["low_birth_weight"] = F.when(
            is_plausible, weight < LOW_BIRTH_WEIGHT
        )
    return outcome_flags


def _counts(outcome: str) -> Column:
    """Aggregate one outcome's participant and event counts for the GDM and non-GDM groups."""
    fields = [F.lit(outcome).alias("outcome")]
    for group, in_group in (("gdm", has_gdm()), ("non_gdm", ~has_gdm())):
        has_outcome = F.when(in_group, F.col(outcome))
        fields.append(F.count(has_outcome).alias(f"{group}_count"))
        fields.append(F.count_if(has_outcome).alias(f"{group}_events"))
    return F.struct(*fields)
