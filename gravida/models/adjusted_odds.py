"""Odds ratios of the main risk factors, each adjusted for the others.

With binary factors, the participant and case counts per factor combination are sufficient
statistics for logistic regression. Spark aggregates them in one pass, and the fit iterates over at
most 16 rows instead of scanning the cohort on every iteration.
"""

from __future__ import annotations

import logging
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm, has_high_bmi, is_flag_valid
from gravida.operators.stacking import values_as_rows
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table

log = logging.getLogger(__name__)

FACTORS = ("age_above_30", "high_bmi", "family_history", "highrisk")
TERMS = ("intercept", *FACTORS)

MAX_ITERATIONS = 200
TOLERANCE = 1e-9


def gdm_adjusted_odds(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the adjusted odds ratio of GDM for each factor, using complete cases only.

    Logs whether the fit converged. The ratios are null if there is no unique finite estimate.
    """
    cohort_df = (
        read_table(spark, data_dir, "demographics")
        .join(read_table(spark, data_dir, "glucose_tests"), PARTICIPANT_ID)
        .withColumns({"high_bmi": has_high_bmi().cast("int"), "intercept": F.lit(1)})
    )
    for flag in (*FACTORS, "diagnosed_gdm"):
        cohort_df = cohort_df.filter(is_flag_valid(flag))
    counts_df = cohort_df.groupBy(*TERMS).agg(F.count_if(has_gdm()), F.count("*"))
    counts = np.array(counts_df.collect(), dtype=np.int64).reshape(-1, len(TERMS) + 2)
    design = counts[:, :-2]
    cases = counts[:, -2]
    totals = counts[:, -1]

    coefficients = fit_grouped_logit(design, cases, totals)
    ratios = (
        [None] * len(TERMS) if coefficients is None else np.exp(coefficients).tolist()
    )
    odds_df = values_as_rows(
        spark, dict(zip(TERMS, ratios)), "term", "odds_ratio", "double"
    )
    return odds_df.withColumn(
        "participant_count", F.lit(int(totals.sum())).cast("bigint")
    )


def fit_grouped_logit(
    design: np.ndarray, cases: np.ndarray, totals: np.ndarray
) -> np.ndarray | None:
    """Fit the coefficients by Newton's method, or return None if there is no unique finite MLE."""
    if not has_unique_mle(design, cases, totals):
        log.warning(
            "The fit cannot converge: the factors are collinear or separate the cases"
        )
        return None
    coefficients = np.zeros(design.shape[1])
    for iteration in range(1, MAX_ITERATIONS + 1):
        logits = design @ coefficients
        p_case = 1 / (1 + np.exp(-logits))
        p_noncase = 1 / (1 + np.exp(logits))
        gradient = design.T @ (cases * p_noncase - (totals - cases) * p_case)
        step = np.linalg.solve(
            (design.T * (totals * p_case * p_noncase)) @ design, gradient
        )
        max_logit_change = np.abs(design @ step).max()
        # Damp the step: one that changes no logit by more than 1 always increases the likelihood.
        coefficients += step / max(max_logit_change, 1)
        if max_logit_change < TOLERANCE:
            log.info("The fit converged in %d steps", iteration)
            return coefficients
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} steps")


def has_unique_mle(design: np.ndarray, cases: np.ndarray, totals: np.ndarray) -> bool:
    """Check whether the likelihood has exactly one finite maximum (Albert and Anderson, 1984).

    It does unless the design matrix is collinear, or a hyperplane separates cases from non-cases
    (complete or quasi-complete separation). A separating hyperplane can be rotated until it passes
    through enough design rows to determine it, so only hyperplanes through those rows are tested.
    """
    num_terms = design.shape[1]
    if len(design) < num_terms or np.linalg.matrix_rank(design) < num_terms:
        return False
    row_subsets = np.array(list(combinations(design, num_terms - 1)))
    normals = np.linalg.svd(row_subsets)[2][:, -1]
    margins = normals @ np.vstack([design[cases > 0], -design[cases < totals]]).T
    is_separating = (margins > -TOLERANCE).all(axis=1) | (margins < TOLERANCE).all(
        axis=1
    )
    return not is_separating.any()
