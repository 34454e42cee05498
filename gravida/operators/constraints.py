"""Validate database-style key and value constraints on existing data.

Parquet does not enforce constraints, so these checks find the rows a database would have rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.operators.joins import lookup

ROW_ID = "_row_id"


@dataclass(frozen=True)
class Rule:
    """A named constraint on one column, with the condition under which a row violates it."""

    column: str
    name: str
    is_broken: Column


def not_null(column: str) -> Rule:
    """Require a non-null value. This is the only rule that a null violates."""
    return Rule(column, "not_null", F.col(column).isNull())


def one_of(column: str, allowed: Sequence) -> Rule:
    """Require an exact match with one of the allowed values."""
    return Rule(column, "enum", ~F.col(column).isin(*allowed))


def in_range(column: str, low: float, high: float) -> Rule:
    """Require a value in ``[low, high)``."""
    return Rule(column, "range", (F.col(column) < low) | (F.col(column) >= high))


def unique_key(key: str) -> Rule:
    """Require a unique key. Every row after the first for a given key is a violation."""
    return Rule(key, "unique_key", F.col(ROW_ID) != F.col("first_row_id"))


def foreign_key(key: str) -> Rule:
    """Require the key to exist in the parent table."""
    return Rule(key, "foreign_key", F.col("is_orphan"))


def find_invalid_keys(
    df: DataFrame, key: str, parent: DataFrame | None = None
) -> DataFrame:
    """Return keys that are duplicated or missing from ``parent``, shuffling only keys and row ids.

    ``df`` must have a ``ROW_ID`` column that uniquely identifies each row.
    """
    grouped = df.dropna(subset=key).groupBy(key)
    key_stats = grouped.agg(
        F.count("*").alias("key_rows"), F.min(ROW_ID).alias("first_row_id")
    )
    if parent is None:
        key_stats = key_stats.withColumn("is_orphan", F.lit(False))
    else:
        parent_keys = (
            parent.select(key).distinct().withColumn("is_orphan", F.lit(False))
        )
        key_stats = key_stats.join(parent_keys, key, "left").fillna({"is_orphan": True})
    return key_stats.filter("key_rows > 1 OR is_orphan")


def find_violations(
    df: DataFrame, rules: Sequence[Rule], key: str, invalid_keys: DataFrame
) -> DataFrame:
    """Return each row once per violated rule, with ``column_name`` and ``rule_name`` prepended.

    ``invalid_keys`` is the result of ``find_invalid_keys``. Materialize it first so that Spark
    knows its size and avoids shuffling a table with few invalid keys.
    """
    violated_rules = [F.when(rule.is_broken, _rule_label(rule)) for rule in rules]
    invalid_df = lookup(df, invalid_keys, key, "left").filter(
        F.coalesce(*violated_rules).isNotNull()
    )
    columns = [name for name in df.columns if name != ROW_ID]
    return invalid_df.select(
        F.inline(F.array_compact(F.array(*violated_rules))), *columns
    )


def count_violations_by_rule(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the result of ``find_violations`` by rule, reporting 0 for rules with no violations."""
    label = F.struct("column_name", "rule_name")
    counts = [
        _rule_label(rule).withField(
            "violation_count", F.count_if(label == _rule_label(rule))
        )
        for rule in rules
    ]
    return violations.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _rule_label(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule_name")
    )
