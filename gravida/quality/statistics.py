"""Data dictionary and profiling statistics for stored tables. Schemas are read from the files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gravida.operators import profile
from gravida.operators.stacking import union_with_label, values_as_rows
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES, PARTICIPANT_ID
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders, read_raw_tables, read_table

log = logging.getLogger(__name__)

PROFILED_TABLES = ("demographics", "kidney_function", "pregnancy_info", "biomarkers")

# Free-text columns prone to inconsistent spelling, plus the change feed's skewed key.
WATCHED_COLUMNS = {
    "demographics": ("ethnicity", "smoking", "medications"),
    "glucose_tests": ("insulin_metformin",),
    CHANGE_FEED: (PARTICIPANT_ID,),
}

STATISTICS = "table_statistics"
GATHERED_AT = "gathered_at"
LAST_GATHERED = "last_gathered"


def data_dictionary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the columns, data types, row count and null cell count of each clinical table."""

    def describe_table(df: DataFrame) -> DataFrame:
        column_types = ", ".join(f"{name}: {dtype}" for name, dtype in df.dtypes)
        non_null_count_sql = " + ".join(f"count(`{name}`)" for name in df.columns)
        return df.agg(
            F.lit(len(df.columns)).alias("total_columns"),
            F.lit("{" + column_types + "}").alias("columns_with_datatypes"),
            F.count("*").alias("row_count"),
            F.expr(f"count(*) * {len(df.columns)} - ({non_null_count_sql})").alias(
                "null_cells"
            ),
        )

    return _summarise_tables(spark, data_dir, CLINICAL_TABLES, describe_table)


def table_statistics(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = PROFILED_TABLES,
) -> DataFrame:
    """Compute exact column statistics and append them to a history table with a timestamp.

    Logs when each table was last profiled, if ever. The ``last_gathered`` part holds the latest
    timestamp for every clinical table, or null if it has never been profiled.
    """
    stats_df = _summarise_tables(spark, data_dir, tables, profile.exact_statistics)
    now = datetime.now(UTC)
    table = get_output_table(spark, output_dir, STATISTICS)
    last_gathered = table.current().facts
    for name in tables:
        log.info(
            "Statistics of %s last gathered: %s", name, last_gathered.get(name, "never")
        )
    with table.new_version(keep_parts=True) as version:
        version.append(stats_df.withColumn(GATHERED_AT, F.lit(now)))
        version.facts = last_gathered | dict.fromkeys(tables, now.isoformat())
        timestamps = dict.fromkeys(CLINICAL_TABLES) | version.facts
        last_gathered_df = values_as_rows(
            spark, timestamps, "table_name", GATHERED_AT, "timestamp"
        )
        version.write(last_gathered_df, LAST_GATHERED)
    return version.read().filter(F.col(GATHERED_AT) == now).drop(GATHERED_AT)


def get_statistics_timestamps(
    spark: SparkSession, output_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> dict[str, datetime | None]:
    """Return when ``table_statistics`` last profiled each table, or None if it never has."""
    timestamps = get_output_table(spark, output_dir, STATISTICS).current().facts
    return {
        name: datetime.fromisoformat(timestamps[name]) if name in timestamps else None
        for name in tables
    }


def distinct_count_estimates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the approximate distinct count of each column, without shuffling the values."""
    tables = (*PROFILED_TABLES, CHANGE_FEED)
    return _summarise_tables(spark, data_dir, tables, profile.estimate_distinct_counts)


def histogram_bound_estimates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the bounds of a 100-bin equi-height histogram for each measurement column."""

    def estimate_bounds(df: DataFrame) -> DataFrame:
        return profile.estimate_percentiles(
            df, profile.get_columns_by_type(df, DoubleType)
        )

    return _summarise_tables(spark, data_dir, PROFILED_TABLES, estimate_bounds)


def common_value_estimates(
    spark: SparkSession, data_dir: Folders, *, share: float = 0.01
) -> DataFrame:
    """Estimate which values have a frequency of at least ``share`` in each monitored column.

    These are the dominant spellings and the hot keys.
    """
    frequent_value_dfs = {
        name: profile.estimate_frequent_values(
            read_table(spark, data_dir, name), columns, share
        )
        for name, columns in WATCHED_COLUMNS.items()
    }
    return union_with_label(frequent_value_dfs, "table_name")


def _summarise_tables(
    spark: SparkSession,
    data_dir: Folders,
    names: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    tables = read_raw_tables(spark, data_dir, names)
    return union_with_label(
        {name: summarise(df) for name, df in tables.items()}, "table_name"
    )
