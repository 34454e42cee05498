"""Helpers for unioning DataFrames and unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregates_as_rows(
    df: DataFrame, aggregates: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Compute same-typed aggregates in one pass and return one row each, even for empty input."""
    wide_df = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return wide_df.unpivot([], None, label_col, value_col)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def values_as_rows(
    spark: SparkSession,
    values: Mapping[str, object],
    label_col: str,
    value_col: str,
    data_type: str,
) -> DataFrame:
    """Create one row per entry of a small mapping, without ``createDataFrame``'s Python tasks."""
    literals = [
        F.lit(value).cast(data_type).alias(name) for name, value in values.items()
    ]
    return (
        create_single_row_df(spark)
        .select(*literals)
        .unpivot([], None, label_col, value_col)
    )
