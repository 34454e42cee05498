import pytest

from gravida.operators.diff import have_same_rows, diff_rows
from tests.support import rows


@pytest.mark.parametrize(
    ("other", "same"),
    [
        ([(2, 3), (1, None), (2, 3)], True),
        ([(None, 1), (2, 3), (2, 3)], False),
        ([(1, None), (2, 3)], False),
        ([(1, None)], False),
        ([], False),
    ],
)
def test_have_same_rows_respects_nulls_and_duplicates_but_ignores_order(
    spark, other, same
):
    df = spark.createDataFrame([(1, None), (2, 3), (2, 3)], "a int, b int")
    assert have_same_rows(df, spark.createDataFrame(other, df.schema)) is same


def test_have_same_rows_is_false_for_different_columns(spark):
    assert not have_same_rows(spark.range(3), spark.range(3).toDF("renamed"))


def test_diff_rows_reports_operation_and_changed_columns(spark):
    schema = "id int, a string, b double"
    before = [(1, "x", None), (2, "x", 1.0), (3, None, None), (4, "", 1.0)]
    after = [(1, "x", None), (2, "X", None), (4, None, 1.0), (5, None, None)]
    changes_df = diff_rows(
        spark.createDataFrame(before, schema),
        spark.createDataFrame(after, schema),
        "id",
    )
    assert rows(changes_df, "id op changed_columns") == [
        (2, "UPDATE", "a,b"),
        (3, "DELETE", None),
        (4, "UPDATE", "a"),
        (5, "INSERT", None),
    ]
