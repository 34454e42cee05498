"""Insert, update and delete operations as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.operators.ordered import SortOrder, with_row_number


class DuplicateKeyError(ValueError):
    """Raised when new rows would introduce a duplicate or null key."""


def require_new_keys(table: DataFrame, new_rows: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if any new key is null, duplicated or already in the table."""
    key_counts = new_rows.groupBy(key).count()
    invalid_keys = key_counts.filter(F.col(key).isNull() | (F.col("count") > 1)).select(
        key
    )
    if conflicts := invalid_keys.union(
        table.select(key).join(key_counts, key, "left_semi")
    ).take(5):
        raise DuplicateKeyError(
            f"{key} is taken, repeated or null: {[row[0] for row in conflicts]}"
        )


def align_to_table_schema(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast new rows to the schema of ``table``, filling missing columns with a default or null."""
    if unknown_cols := [name for name in new_rows.columns if name not in table.columns]:
        raise ValueError(f"The table has no columns {unknown_cols}")
    exprs = {**(defaults or {}), **{name: F.col(name) for name in new_rows.columns}}
    aligned_cols = [
        exprs.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
        for c in table.schema
    ]
    return new_rows.select(*aligned_cols)


def with_serial_ids(
    new_rows: DataFrame, id_col: str, order_by: SortOrder, existing: DataFrame
) -> DataFrame:
    """Assign consecutive ids in ``id_col``, starting after the maximum id in ``existing``."""
    max_id = existing.agg(F.zeroifnull(F.max(id_col))).scalar()
    return with_row_number(new_rows, order_by, id_col).withColumn(
        id_col, F.col(id_col) + max_id
    )


def update_rows(
    table: DataFrame, assignments: Mapping[str, Column], where: Column
) -> DataFrame:
    """Update the rows where the condition is true. All assignments use the pre-update values."""
    return table.withColumns(
        {
            name: F.when(where, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_rows(table: DataFrame, where: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it is null are kept."""
    return table.filter(~where.eqNullSafe(True))


def deduplicate_keep_last(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Null keys are grouped together; nulls sort first.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the
    shuffle. The remaining columns break ties, which makes the result deterministic.
    """
    other_cols = [name for name in table.columns if name not in (*keys, *order_by)]
    last_rows = table.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*").select(*table.columns)
