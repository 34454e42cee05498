import calendar
from datetime import date

import pytest
from pyspark.sql import functions as F

from gravida.functions.dates import is_in_year, month_name, weekday_name
from gravida.functions.labels import bucketize, concat_matching_labels
from tests.support import rows


def test_bucketize_assigns_boundary_value_to_upper_bucket(spark):
    df = spark.createDataFrame(zip([None, 0.9, 1.0, 1.9, 2.0]), "x double")
    labelled_df = df.withColumn("label", bucketize("x", [1, 2], ["low", "mid", "high"]))
    assert [label for _, label in rows(labelled_df)] == [
        None,
        "low",
        "mid",
        "mid",
        "high",
    ]


@pytest.mark.parametrize(
    ("cuts", "labels"), [([2, 1], "abc"), ([1, 1], "abc"), ([1, 2], "ab")]
)
def test_bucketize_rejects_invalid_boundaries(cuts, labels):
    with pytest.raises(ValueError):
        bucketize("x", cuts, list(labels))


def test_concat_matching_labels_includes_only_true_conditions(spark):
    conditions = {"z": "true", "y": "false", "x": "boolean(null)", "w": "true"}
    labels = concat_matching_labels(
        {name: F.expr(sql) for name, sql in conditions.items()}, "+"
    )
    assert rows(spark.range(1).select(labels)) == [("z+w",)]


def test_is_in_year_includes_first_and_last_day(spark):
    days = [
        date(2014, 12, 31),
        date(2015, 1, 1),
        date(2015, 12, 31),
        date(2016, 1, 1),
        None,
    ]
    df = spark.createDataFrame(zip(days), "day date")
    assert rows(df.filter(is_in_year("day", 2015))) == [(days[1],), (days[2],)]


def test_month_and_weekday_names(spark):
    number = F.col("id").cast("int")
    months_df = spark.range(1, 13).select("id", month_name(number))
    weekdays_df = spark.range(7).select("id", weekday_name(number))
    assert [name for _, name in rows(months_df)] == list(calendar.month_name[1:])
    assert [name for _, name in rows(weekdays_df)] == list(calendar.day_name)
