import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gravida.functions import numeric


def reference_round(value: Fraction) -> float:
    """Round to two decimal places, with ties rounded away from zero."""
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


def evaluate(spark, expression, schema, *values):
    return [
        row[0]
        for row in spark.createDataFrame(values, schema).select(expression).collect()
    ]


def test_percent_change_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    baselines = [0.8, 1.6, 2.4, 3.2, 16.0, -6.4]
    pairs = [
        (rng.choice(baselines), rng.randrange(-4000, 4000) / 1000) for _ in range(3000)
    ]
    exact_changes = [
        100 * (Fraction(str(new)) / Fraction(str(old)) - 1) for old, new in pairs
    ]
    assert sum((change * 100).denominator == 2 for change in exact_changes) > 100

    actual = evaluate(
        spark, numeric.percent_change("a", "b"), "a double, b double", *pairs
    )
    assert actual == [reference_round(change) for change in exact_changes]


def test_percent_change_preserves_precision_at_any_magnitude(spark):
    pairs = [
        (1.6e-30, 1.61e-30),
        (1.6e30, 1.61e30),
        (1.6, 1.60999999999999),
        (-0.16, -0.159),
    ]
    actual = evaluate(
        spark, numeric.percent_change("a", "b"), "a double, b double", *pairs
    )
    assert actual == [0.63, 0.63, 0.62, -0.63]


def test_percent_change_handles_zero_null_and_extreme_values(spark):
    pairs = [(0.0, 1.0), (None, 1.0), (1.0, None), (2e300, 3e300), (1.5e-10, 3e-10)]
    actual = evaluate(
        spark, numeric.percent_change("a", "b"), "a double, b double", *pairs
    )
    assert actual == [None, None, None, 50.0, 100.0]


@pytest.mark.parametrize(
    ("readings", "mean"),
    [
        ([1.0, 1.01, None], 1.01),
        ([-1.0, -1.01], -1.01),
        ([0.1, 0.7, 0.3, 0.04], 0.29),
        ([4e15, 2.0], 2e15 + 1),
        ([39.00499999999], 39.0),
        ([0.01, -1e-20], 0.0),
        ([1e10, -1e10, 3.015], 1.01),
        ([1e300, -1e300, 3.015], 1.01),
        ([math.inf, 1.0], math.inf),
        ([None], None),
    ],
)
def test_mean_reading(spark, readings, mean):
    assert evaluate(spark, numeric.mean_reading("x"), "x double", *zip(readings)) == [
        mean
    ]


def test_row_mean_is_null_if_any_input_is_null(spark):
    values = [
        (7.785, 7.785, 7.785),
        (7.78, 7.78, 7.79),
        (1.0, None, 1.0),
        (3e15, 0.0, 0.0),
    ]
    mean = numeric.row_mean(["a", "b", "c"])
    actual = evaluate(spark, mean, "a double, b double, c double", *values)
    assert actual == [7.79, 7.78, None, 1e15]


def test_row_mean_matches_exact_arithmetic_at_and_near_rounding_ties(spark):
    rng = random.Random(0)
    offsets = [0, 0, 0, 1e-11, -1e-11, 1e-15]
    values = [
        [rng.randrange(-2000, 2000) * 5 / 1000 + rng.choice(offsets) for _ in range(3)]
        for _ in range(3000)
    ]
    actual = evaluate(
        spark, numeric.row_mean("abc"), "a double, b double, c double", *values
    )
    assert actual == [
        reference_round(sum(Fraction(str(x)) for x in row) / 3) for row in values
    ]


def test_pair_count_is_exact_and_raises_on_overflow(spark):
    sizes = [0, 1, 2, 5, 3_500_000_000, 4_000_000_001]
    pair_count = numeric.pair_count(F.col("n"))
    assert evaluate(spark, pair_count, "n long", *zip(sizes)) == [
        math.comb(n, 2) for n in sizes
    ]
    with pytest.raises(PySparkException, match="64 bits"):
        evaluate(spark, pair_count, "n long", (5_000_000_000,))


def test_ratio_rounds_half_away_from_zero(spark):
    values = [(1, 8), (-1, 8), (201, 200), (1, 0), (10**12 + 5 * 10**9 - 1, 10**12)]
    actual = evaluate(
        spark, numeric.ratio(F.col("n"), F.col("d")), "n long, d long", *values
    )
    assert actual == [0.13, -0.13, 1.01, None, 1.0]


def test_percentage_counts_nulls_in_denominator(spark):
    values = [(True, True), (None, True), (False, True), (True, None)]
    overall_pct = numeric.percentage(F.col("met"))
    group_pct = numeric.percentage(F.col("met"), among=F.col("member"))
    percentages = F.array(overall_pct, group_pct)
    assert evaluate(spark, percentages, "met boolean, member boolean", *values) == [
        [50.0, 33.33]
    ]


def test_integer_divide_truncates_toward_zero(spark):
    quotient = numeric.integer_divide(F.col("n"), F.col("d"))
    values = [(8, 3), (-8, 3), (8, 0), (2**62 + 1, 1)]
    assert evaluate(spark, quotient, "n long, d long", *values) == [
        2,
        -2,
        None,
        2**62 + 1,
    ]


def test_correlation_uses_complete_pairs_only(spark):
    pairs = [(1.0, 2.0), (2.0, 1.0), (4.0, 7.0)]
    coefficient = numeric.correlation(F.col("x"), F.col("y"))
    actual = evaluate(
        spark, coefficient, "x double, y double", *pairs, (99.0, None), (None, -99.0)
    )
    assert actual == [pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])]


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(1000, numPartitions=7).withColumn("constant", F.lit(0.1))
    assert (
        df.agg(numeric.correlation(F.col("constant"), F.col("id"))).first()[0] is None
    )


def test_round_statistic_ignores_floating_point_error_at_ties(spark):
    stddev = numeric.round_statistic(F.stddev_samp("x"), 2)
    assert evaluate(spark, stddev, "x double", (2.0,), (2.005,), (2.01,)) == [0.01]
