"""Ordered string aggregation: concatenate each group's values, sorted by other columns.

A plain ``listagg`` collects and sorts all rows of a group in one task. Here it runs in two stages:
first per sort range, which spreads a large group across tasks, then over the few resulting chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.operators.ordered import SortOrder, with_running_columns


def concat_text_chunks(
    rows: DataFrame,
    value: str,
    separator: str,
    *,
    order_by: SortOrder,
    group_by: Sequence[str],
    skip_repeats: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Concatenate each group's values into consecutive chunks.

    Each chunk has an increasing ``piece`` ID, its ``text`` and its value count in ``entries``.
    Chunks can together hold text beyond the 2 GiB limit of a single string.

    Null values are skipped, but empty strings are kept. Null sort keys come last, and ties are
    broken by value. ``skip_repeats`` drops consecutive duplicates. ``distinct`` keeps only the
    first occurrence of each value.
    """
    if distinct:
        rows, order_by = _deduplicate_keep_first(rows, value, order_by, group_by)
    non_null_df = rows.withColumn("_entry", F.col(value).cast("string")).dropna(
        subset="_entry"
    )
    numbered_df = with_running_columns(
        non_null_df,
        [*order_by, value],
        group_by=group_by,
        number="_place",
        previous={"_before": "_entry"} if skip_repeats else None,
        stretch="piece",
        drop_copies=skip_repeats,
    )
    if skip_repeats:
        numbered_df = numbered_df.filter(~F.col("_entry").eqNullSafe(F.col("_before")))
    return numbered_df.groupBy(*group_by, "piece").agg(
        _listagg("_entry", separator, "_place").alias("text"),
        F.count("*").alias("entries"),
    )


def merge_text_chunks(
    chunks_df: DataFrame, separator: str, group_by: Sequence[str]
) -> DataFrame:
    """Merge chunks into one row per non-empty group, with full ``text`` and total ``entries``."""
    return chunks_df.groupBy(*group_by).agg(
        _listagg("text", separator, "piece").alias("text"),
        F.sum("entries").alias("entries"),
    )


def _deduplicate_keep_first(
    rows: DataFrame, value: str, order_by: SortOrder, group_by: Sequence[str]
) -> tuple[DataFrame, SortOrder]:
    """Return the first occurrence of each value per group, and the columns to sort the result by.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    sort_cols = [f"_order_{index}" for index in range(len(order_by))]
    key_cols = list(dict.fromkeys([*group_by, value]))
    renamed_df = rows.select(*key_cols, *order_by).toDF(*key_cols, *sort_cols)
    nulls_last_fields = [
        field for name in sort_cols for field in (F.isnull(name), name)
    ]
    first_df = renamed_df.groupBy(*key_cols).agg(
        F.min(F.struct(*nulls_last_fields)).alias("_first")
    )
    return (
        first_df.select(*key_cols, *[f"_first.{name}" for name in sort_cols]),
        sort_cols,
    )


def _listagg(column: str, separator: str, order: str) -> Column:
    separator_sql = f"string(X'{separator.encode().hex()}')"
    return F.expr(f"listagg({column}, {separator_sql}) WITHIN GROUP (ORDER BY {order})")
