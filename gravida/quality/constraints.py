"""The study's key and value constraints, and the job that validates all tables against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravida.maintenance.partitioned import BIRTH_WEIGHT_BANDS
from gravida.operators import constraints
from gravida.operators.change_feed import CHANGE_ID, OPERATIONS
from gravida.operators.constraints import ROW_ID, Rule
from gravida.operators.stacking import union_with_label
from gravida.session import map_concurrently
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES, PARTICIPANT_ID
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders, read_validated_tables, stable_row_id

DEMOGRAPHIC_FLAGS = (
    "age_above_30",
    "alcohol_intake",
    "family_history",
    "highrisk",
    "nutritional_counselling",
)


def get_primary_key(table_name: str) -> str:
    """Return the table's primary key column."""
    return CHANGE_ID if table_name == CHANGE_FEED else PARTICIPANT_ID


def has_foreign_key(table_name: str) -> bool:
    """Return whether the table's participant IDs must all exist in demographics."""
    return table_name not in ("demographics", CHANGE_FEED)


def get_table_rules(table_name: str) -> list[Rule]:
    """Return the validation rules for a table."""
    rules = [constraints.unique_key(get_primary_key(table_name))]
    if has_foreign_key(table_name):
        rules.append(constraints.foreign_key(PARTICIPANT_ID))
    if table_name == "demographics":
        rules += [constraints.one_of(flag, (0, 1)) for flag in DEMOGRAPHIC_FLAGS]
    elif table_name == CHANGE_FEED:
        rules += [
            constraints.not_null(column)
            for column in (PARTICIPANT_ID, "op", "changed_at")
        ]
        rules.append(constraints.one_of("op", OPERATIONS))
    elif table_name == "infant_outcomes":
        min_weight, *_, max_weight = BIRTH_WEIGHT_BANDS.edges
        rules.append(constraints.in_range("birth_weight", min_weight, max_weight))
    return rules


def cohort_constraint_check(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each rule and write them to ``constraint_quarantine``.

    The quarantine has two parts per table: one with the invalid rows and the rule each violated,
    and ``<table>_keys`` with the duplicate and orphan keys. A schema mismatch fails the job.
    """
    tables = read_validated_tables(spark, data_dir, (*CLINICAL_TABLES, CHANGE_FEED))

    with get_output_table(
        spark, output_dir, "constraint_quarantine"
    ).new_version() as quarantine:

        def validate_table(name: str) -> DataFrame:
            key = get_primary_key(name)
            rules = get_table_rules(name)
            df = tables[name].withColumn(ROW_ID, stable_row_id())
            parent_df = tables["demographics"] if has_foreign_key(name) else None
            quarantine.write(
                constraints.find_invalid_keys(df, key, parent_df), f"{name}_keys"
            )
            invalid_keys_df = quarantine.read(f"{name}_keys")
            quarantine.write(
                constraints.find_violations(df, rules, key, invalid_keys_df), name
            )
            return constraints.count_violations_by_rule(quarantine.read(name), rules)

        violation_counts = map_concurrently(spark, validate_table, tables)
    return union_with_label(dict(zip(tables, violation_counts)), "table_name")
