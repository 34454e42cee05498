import pytest
from pyspark.sql import functions as F

from gravida.operators import edits
from tests.support import rows


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(1, 1, 2), (2, None, 4), (3, 6, 5)], "id long, a int, b int"
    )


def test_align_to_table_schema_fills_missing_columns(spark, table):
    aligned_df = edits.align_to_table_schema(
        table, spark.range(9, 10), defaults={"b": F.lit(7)}
    )
    assert aligned_df.dtypes == table.dtypes
    assert rows(aligned_df) == [(9, None, 7)]


def test_align_to_table_schema_rejects_unknown_columns(spark, table):
    with pytest.raises(ValueError, match="typo"):
        edits.align_to_table_schema(table, spark.range(1).toDF("typo"))


def test_serial_ids_continue_from_max_existing_id(spark, table):
    new_df = spark.createDataFrame([("b",), ("a",)], "name string")
    assert rows(edits.with_serial_ids(new_df, "id", ["name"], table)) == [
        ("a", 4),
        ("b", 5),
    ]
    assert rows(edits.with_serial_ids(new_df, "id", ["name"], table.limit(0))) == [
        ("a", 1),
        ("b", 2),
    ]


def test_update_evaluates_assignments_against_original_row(table):
    swapped_df = edits.update_rows(
        table, {"a": F.col("b"), "b": F.col("a")}, F.expr("a > b")
    )
    assert rows(swapped_df) == [(1, 1, 2), (2, None, 4), (3, 5, 6)]


def test_delete_keeps_rows_where_condition_is_null(table):
    assert rows(edits.delete_rows(table, F.expr("a > b")), "id") == [(1,), (2,)]


def test_deduplicate_keep_last_groups_null_keys_and_breaks_ties(spark):
    versions_df = spark.createDataFrame(
        [
            ("x", None, 1),
            ("y", None, 2),
            ("z", 1, None),
            ("a", 1, 5),
            ("b", 1, 5),
            ("c", 2, None),
        ],
        "note string, key int, version int",
    )
    deduplicated_df = edits.deduplicate_keep_last(versions_df, ["key"], ["version"])
    assert rows(deduplicated_df) == [("b", 1, 5), ("c", 2, None), ("y", None, 2)]
