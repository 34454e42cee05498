"""Exact and sketch-based column profiling. Each function scans the table once for all columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NumericType

from gravida.operators.stacking import aggregates_as_rows
from gravida.session import shuffle_width

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14

# A quantile's rank error is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2_000


def get_columns_by_type(
    table: DataFrame, data_type: type[DataType] = AtomicType
) -> list[str]:
    """Return the names of the columns of ``data_type``; by default, all non-nested columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, data_type)
    ]


def exact_statistics(table: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and the min and max of every atomic column.

    Value counts are computed first, so frequent values are pre-aggregated before the shuffle.
    All statistics are derived from those counts.
    """
    columns = get_columns_by_type(table)
    numeric_cols = get_columns_by_type(table, NumericType)
    quoted_cols = [f"`{name}`" for name in columns]
    value_counts_df = table.groupingSets(
        [[column] for column in quoted_cols], *quoted_cols
    ).agg(F.count("*").alias("_rows"))

    def build_agg_sql(name: str) -> str:
        column = f"`{name}`"
        number, text = (column, "NULL") if name in numeric_cols else ("NULL", column)
        row_count = f"zeroifnull(sum(_rows)) div {len(columns)}"
        return f"""
            {row_count} AS row_count,
            {row_count} - zeroifnull(sum(_rows) FILTER (WHERE {column} IS NOT NULL)) AS null_count,
            count({column}) AS distinct_count,
            double(min({number})) AS min_number, double(max({number})) AS max_number,
            string(min({text})) AS min_text, string(max({text})) AS max_text"""

    return _unpivot_summaries(
        value_counts_df, {name: build_agg_sql(name) for name in columns}
    )


def estimate_distinct_counts(table: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of every atomic column."""

    def build_agg_sql(name: str) -> str:
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        sketch = f"hll_sketch_agg({hashed}, {HLL_REGISTER_BITS})"
        return f"""
            count(`{name}`) AS non_null_count,
            hll_sketch_estimate({sketch}) AS distinct_estimate"""

    return _compute_sketches(
        table, {name: build_agg_sql(name) for name in get_columns_by_type(table)}
    )


def estimate_percentiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 0 to 100 of each column with a non-null value. Min and max are exact."""
    percentages = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))

    def build_agg_sql(name: str) -> str:
        value = f"double(`{name}`)"
        percentiles = (
            f"percentile_approx({value}, array({percentages}), {QUANTILE_ACCURACY})"
        )
        return f"""
            count({value}) AS value_count,
            concat(array(min({value})), {percentiles}, array(max({value}))) AS bounds"""

    summary_df = _compute_sketches(
        table, {name: build_agg_sql(name) for name in columns}
    )
    exploded_df = summary_df.select(
        "*", F.posexplode("bounds").alias("percent_point", "bound_value")
    )
    return exploded_df.select(
        "column_name", "percent_point", "value_count", "bound_value"
    )


def estimate_frequent_values(
    table: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Estimate counts of the values making up at least ``min_share`` of a column's non-null values.

    A frequent-items sketch with k counters has an error below 3 / k of the value count. It is sized
    for an error of a tenth of ``min_share``, so there are no false negatives, and no value below
    half that threshold is reported.
    """
    num_counters = math.ceil(30 / min_share)

    def build_agg_sql(name: str) -> str:
        top_k = f"approx_top_k(string(`{name}`), {math.ceil(2 / min_share)}, {num_counters})"
        return f"""
            count(`{name}`) AS non_null_count,
            {top_k} FILTER (WHERE `{name}` IS NOT NULL) AS candidates"""

    summary_df = _compute_sketches(
        table, {name: build_agg_sql(name) for name in columns}
    )
    return (
        summary_df.select(
            "*", F.inline("candidates").alias("value_text", "count_estimate")
        )
        .filter(F.col("count_estimate") >= F.col("non_null_count") * (0.75 * min_share))
        .select("column_name", "value_text", "count_estimate", "non_null_count")
    )


def _compute_sketches(table: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute the sketch aggregates for each column.

    A single task merges all partial sketches, so the input is coalesced to bound their number by
    cluster size rather than file count.
    """
    spark = table.sparkSession
    num_partitions = max(shuffle_width(spark), spark.sparkContext.defaultParallelism)
    return _unpivot_summaries(table.coalesce(num_partitions), agg_exprs)


def _unpivot_summaries(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    structs = {name: F.expr(f"struct({fields})") for name, fields in agg_exprs.items()}
    unpivoted_df = aggregates_as_rows(df, structs, "column_name", "summary")
    return unpivoted_df.select("column_name", "summary.*")
