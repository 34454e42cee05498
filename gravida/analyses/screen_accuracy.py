"""Diagnostic accuracy of a screening measure at every candidate threshold (ROC analysis)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.analyses.glucose import OGTT_READINGS
from gravida.functions.clinical import has_gdm
from gravida.functions.numeric import row_mean
from gravida.operators.ordered import with_running_columns
from gravida.operators.stacking import aggregates_as_rows
from gravida.sources.scratch import stored
from gravida.sources.tables import Folders, read_table


def compute_threshold_accuracy(
    df: DataFrame, measure: Column, is_case: Column
) -> DataFrame:
    """Compute the confusion matrix, sensitivity and specificity at each value of a measure.

    Values above the threshold are classified as positive. Rows with a null measure or diagnosis
    are dropped. Sensitivity is null if there are no cases, and specificity if there are no
    controls. Rows are aggregated once by value, and the counts are then summed cumulatively.
    """
    valid_df = df.select(measure.alias("threshold"), is_case.alias("is_case")).dropna()
    counts_df = valid_df.groupBy("threshold").agg(
        F.count_if("is_case").alias("cases"),
        F.count_if(~F.col("is_case")).alias("others"),
    )
    counts_df = stored(counts_df)
    false_negatives = F.col("false_negatives")
    true_negatives = F.col("true_negatives")
    total_cases, total_controls = (
        counts_df.select(F.sum(name)).scalar() for name in ("cases", "others")
    )
    running_totals = {"false_negatives": "cases", "true_negatives": "others"}
    return with_running_columns(counts_df, ["threshold"], totals=running_totals).select(
        "threshold",
        (total_cases - false_negatives).alias("true_positives"),
        (total_controls - true_negatives).alias("false_positives"),
        false_negatives,
        true_negatives,
        F.try_divide(total_cases - false_negatives, total_cases).alias("sensitivity"),
        F.try_divide(true_negatives, total_controls).alias("specificity"),
    )


def ogtt_threshold_accuracy(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the confusion matrix of ``ogtt_screen`` at every threshold, for threshold selection.

    Uses complete tests with a diagnosis of 0 or 1 whose rounded mean fits ``decimal(10,2)``.
    """
    tests_df = read_table(spark, data_dir, "glucose_tests").filter(
        F.col("diagnosed_gdm").isin(0, 1)
    )
    mean_glucose = row_mean(OGTT_READINGS).try_cast("decimal(10,2)")
    return compute_threshold_accuracy(tests_df, mean_glucose, has_gdm())


def ogtt_best_thresholds(
    spark: SparkSession, data_dir: Folders, *, target: float = 0.9
) -> DataFrame:
    """Select the best OGTT threshold under each of three rules, with its confusion matrix.

    ``youden`` maximises the sum of sensitivity and specificity. ``rule_out`` is the highest
    threshold that meets the ``target`` sensitivity, and ``rule_in`` the lowest that meets the
    ``target`` specificity. Ties go to the lowest threshold. A rule no threshold meets is omitted.
    """
    roc_df = ogtt_threshold_accuracy(spark, data_dir)
    tp, fp, fn, tn = (F.col(name).cast("decimal(18)") for name in roc_df.columns[1:5])
    threshold = F.col("threshold")
    is_defined = F.expr("sensitivity + specificity IS NOT NULL")
    scores = {
        # Youden's index multiplied by both group sizes, which preserves ties exactly.
        "youden": F.when(is_defined, tp * tn - fp * fn),
        "rule_out": F.when(F.col("sensitivity") >= target, threshold),
        "rule_in": F.when(F.col("specificity") >= target, -threshold),
    }

    def select_best_row(score: Column) -> Column:
        sort_key = F.when(score.isNotNull(), F.struct(score, -threshold))
        return F.max_by(F.struct(*roc_df.columns), sort_key)

    best_df = aggregates_as_rows(
        roc_df,
        {rule: select_best_row(score) for rule, score in scores.items()},
        "rule",
        "choice",
    )
    return best_df.filter(F.isnotnull("choice")).select("rule", "choice.*")
