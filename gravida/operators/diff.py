"""Compare two snapshots of a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gravida.functions.labels import concat_matching_labels
from gravida.operators.change_feed import DELETE, INSERT, UPDATE
from gravida.sources.schemas import diff_schemas


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so without the null indicators (1, null) and (null, 1) would collide.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({hash_args})")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same columns and rows, including duplicate counts.

    Compares sums of 64-bit row hashes, which scans each side once and shuffles no rows.
    """
    if diff_schemas(left.schema, right.schema):
        return False
    decimal_hash = row_hash(left.columns).cast("decimal(28,0)")
    signed_hashes = left.select(decimal_hash.alias("hash")).union(
        right.select(-decimal_hash)
    )
    return not signed_hashes.agg(F.sum("hash")).first()[0]


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a keyed table.

    Each has the key, ``op``, the structs ``old_row`` and ``new_row``, and for updates the
    comma-separated ``changed_columns``. Comparisons are null-safe. Only columns present on both
    sides with the same type are compared; ``diff_columns`` reports on the others.
    """
    common_cols = [
        name
        for name, dtype in before.dtypes
        if name != key and (name, dtype) in after.dtypes
    ]
    old, new = F.col("old_row"), F.col("new_row")
    joined = before.select(key, F.struct(*common_cols).alias("old_row")).join(
        after.select(key, F.struct(*common_cols).alias("new_row")), key, "full"
    )
    op = F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    change_flags = {name: ~old[name].eqNullSafe(new[name]) for name in common_cols}
    changed_columns = F.when(op == UPDATE, concat_matching_labels(change_flags, ","))
    return joined.filter(~old.eqNullSafe(new)).select(
        key, op.alias("op"), old, new, changed_columns.alias("changed_columns")
    )


def diff_columns(base: DataFrame, backup: DataFrame, key: str) -> DataFrame:
    """Compare the type and non-null count of each column in a keyed table and its backup.

    For columns present on both sides, ``changed_values`` counts the shared keys whose values differ.
    Comparisons are null-safe. If the types differ, values are compared numerically when both types
    are numeric, and as strings otherwise.
    """
    sides = {"backup": backup, "base": base}
    types = {side: dict(table.dtypes) for side, table in sides.items()}
    struct_dfs = [
        table.select(key, F.struct("*").alias(side)) for side, table in sides.items()
    ]
    in_both = F.isnotnull("backup") & F.isnotnull("base")
    null_count = F.lit(None).cast("bigint")

    def summarize_column(name: str) -> Column:
        values = {side: F.col(side)[name] for side in sides if name in types[side]}
        if missing_sides := sides.keys() - values.keys():
            difference = f"missing_from_{missing_sides.pop()}"
            changed_count = null_count
        else:
            dtypes = [table.schema[name].dataType for table in sides.values()]
            same_type = types["backup"][name] == types["base"][name]
            comparable = same_type or all(
                isinstance(dtype, NumericType) for dtype in dtypes
            )
            old, new = (
                value if comparable else value.cast("string")
                for value in values.values()
            )
            difference = "same_type" if same_type else "type_differs"
            changed_count = F.count_if(in_both & ~old.eqNullSafe(new))
        counts = {
            side: F.count(values[side]) if side in values else null_count
            for side in sides
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            *[
                F.lit(types[side].get(name)).cast("string").alias(f"{side}_type")
                for side in sides
            ],
            F.lit(difference).alias("difference"),
            *[count.alias(f"{side}_values") for side, count in counts.items()],
            changed_count.alias("changed_values"),
        )

    summaries = F.array(*map(summarize_column, types["backup"] | types["base"])).alias(
        "columns"
    )
    return (
        struct_dfs[0]
        .join(struct_dfs[1], key, "full")
        .agg(summaries)
        .select(F.inline("columns"))
    )
