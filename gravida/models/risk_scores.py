"""Predict each participant's GDM risk from data available at the first visit.

The model is a logistic regression on binary flags and unbinned measurements. Participants with
identical inputs are aggregated into one weighted row, which is cheaper and gives the same fit.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import is_flag_valid, is_flag_set
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table

log = logging.getLogger(__name__)

LABEL = "diagnosed_gdm"
WEIGHT = "participants"

# Every fifth id is held out for testing.
TEST_SPLIT_MODULUS = 5

# Minimal regularization to keep the coefficients finite in a small cohort.
L2_PENALTY = 1e-4

# Coefficients are rounded to mask floating-point differences caused by task summation order.
COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class Reading:
    """Scaling parameters for a numeric feature, which is centered on its ``typical`` value.

    Beyond ``spread`` the scaled value grows only logarithmically, so that a data entry error cannot
    dominate the fit. Missing and non-finite values are imputed with the typical value.
    """

    typical: float
    spread: float


NUMERIC_FEATURES = {"bmi_kgm2_v1": Reading(25, 30), "hba1c_v1": Reading(33, 30)}
FLAG_FEATURES = ("age_above_30", "family_history", "highrisk", "previous_gdm")
FEATURES = (
    *NUMERIC_FEATURES,
    *FLAG_FEATURES,
    *[f"{flag}_unknown" for flag in FLAG_FEATURES],
)


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression."""

    intercept: float
    coefficients: dict[str, float] = field(default_factory=dict)

    def risk(self) -> Column:
        """Return the predicted probability as a column expression over the features."""
        terms = [weight * F.col(name) for name, weight in self.coefficients.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def gdm_risk_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score every participant with a glucose test, and log the ROC AUC on the test split."""
    is_labelled = is_flag_valid(LABEL)
    is_holdout = F.col(PARTICIPANT_ID) % TEST_SPLIT_MODULUS == 0
    split = (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    cohort = (
        read_table(spark, data_dir, "demographics")
        .join(read_table(spark, data_dir, "glucose_tests"), PARTICIPANT_ID)
        .join(read_table(spark, data_dir, "screening"), PARTICIPANT_ID, "left")
        .select(PARTICIPANT_ID, split.alias("data_split"), LABEL, *_feature_columns())
    )
    grouped = cohort.filter(is_labelled).groupBy("data_split", LABEL, *FEATURES)
    weighted_df = stored(grouped.agg(F.count("*").alias(WEIGHT)))
    model = train(weighted_df.filter(F.col("data_split") == "train"))
    auc = compute_roc_auc(model, weighted_df.filter(F.col("data_split") == "test"))
    log.info("Area under the ROC curve on the test rows: %s", auc)
    return cohort.select(
        PARTICIPANT_ID, "data_split", LABEL, model.risk().alias("risk")
    )


def train(weighted_df: DataFrame) -> RiskModel:
    """Fit the model to weighted rows. If a class is absent, predict the smoothed GDM base rate."""
    negatives, positives = _count_labels(weighted_df)
    if not (negatives and positives):
        return RiskModel(math.log((positives + 0.5) / (negatives + 0.5)))
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(
        labelCol=LABEL, weightCol=WEIGHT, regParam=L2_PENALTY
    ).fit(features_df)
    coefficients = [
        round(float(value), COEFFICIENT_DECIMALS) for value in model.coefficients
    ]
    return RiskModel(
        round(model.intercept, COEFFICIENT_DECIMALS), dict(zip(FEATURES, coefficients))
    )


def compute_roc_auc(model: RiskModel, weighted_df: DataFrame) -> float | None:
    """Return the model's exact ROC AUC, or None if either class is absent."""
    if not all(_count_labels(weighted_df)):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=LABEL, weightCol=WEIGHT, numBins=0
    )
    return evaluator.evaluate(weighted_df.withColumn("risk", model.risk()))


def _feature_columns() -> list[Column]:
    features = []
    for name, scaling in NUMERIC_FEATURES.items():
        scaled = F.asinh((F.col(name) - float(scaling.typical)) / scaling.spread)
        features.append(
            F.when(F.abs(scaled) < math.inf, scaled).otherwise(0.0).alias(name)
        )
    for flag in FLAG_FEATURES:
        features.append(F.when(is_flag_set(flag), 1).otherwise(0).alias(flag))
        features.append(
            F.when(is_flag_valid(flag), 0).otherwise(1).alias(f"{flag}_unknown")
        )
    return features


def _count_labels(weighted_df: DataFrame) -> tuple[int, int]:
    """Return the number of participants without and with GDM, in that order."""
    counts = [F.sum(F.when(F.col(LABEL) == label, F.col(WEIGHT))) for label in (0, 1)]
    negatives, positives = weighted_df.agg(*counts).first()
    return negatives or 0, positives or 0
