"""How well ``participant_id`` ties the tables together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators.joins import SAMPLE_FRACTION, hash_isin
from gravida.operators.stacking import union_by_name, union_with_label
from gravida.session import shuffle_width
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES, PARTICIPANT_ID
from gravida.sources.tables import Folders, read_raw_tables, read_table

# Target rows per task when counting IDs. Spark sizes partitions by bytes, and IDs compress so well
# that it would assign a task more of them than fit in memory.
ROWS_PER_TASK = 1_000_000


def duplicate_participant_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the IDs with multiple rows in a clinical table, whether or not the rows are identical.

    Each task holds one entry per ID, with a count for every table. Duplicates are rare, so map-side
    aggregation would use memory for little benefit. It is applied only to hot IDs.
    """
    table_number = F.array_position(F.lit(list(CLINICAL_TABLES)), F.col("table_name"))
    ids_df = _union_table_ids(spark, data_dir).select(
        table_number.alias("table_number"), PARTICIPANT_ID
    )
    num_tasks, hot_hashes = _estimate_tasks_and_hot_ids(ids_df)
    is_hot = hash_isin([PARTICIPANT_ID], hot_hashes)
    split_dfs = ids_df.filter(~is_hot).repartition(
        num_tasks, PARTICIPANT_ID
    ), ids_df.filter(is_hot)
    counts = [
        F.count_if(F.col("table_number") == position).alias(name)
        for position, name in enumerate(CLINICAL_TABLES, 1)
    ]
    return (
        union_by_name(df.groupBy(PARTICIPANT_ID).agg(*counts) for df in split_dfs)
        .unpivot(PARTICIPANT_ID, None, "table_name", "duplicate_count")
        .filter(F.col("duplicate_count") > 1)
        .select("table_name", PARTICIPANT_ID, "duplicate_count")
    )


def missing_and_orphan_records(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return participants missing from each clinical table, and orphan IDs not in demographics.

    A single aggregation counts each ID's rows across all tables, avoiding an outer join per table.
    """
    counts = [
        F.count_if(F.col("table_name") == name).alias(name) for name in CLINICAL_TABLES
    ]
    counts_df = _union_table_ids(spark, data_dir).groupBy(PARTICIPANT_ID).agg(*counts)
    is_enrolled = F.col("demographics") > 0
    problem = F.when(is_enrolled, "missing").otherwise("orphan").alias("problem")
    return (
        counts_df.unpivot(
            [PARTICIPANT_ID, "demographics"], None, "table_name", "row_count"
        )
        .filter(is_enrolled != (F.col("row_count") > 0))
        .select("table_name", PARTICIPANT_ID, problem, "row_count")
    )


def participant_key_coverage(
    spark: SparkSession, data_dir: Folders, *, column: str = PARTICIPANT_ID
) -> DataFrame:
    """Return ``column``'s position and row, distinct and null counts in each table that has it."""

    def compute_coverage(df: DataFrame) -> DataFrame:
        key_counts_df = df.groupBy(column).count()
        return key_counts_df.agg(
            F.lit(df.columns.index(column) + 1).alias("column_position"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count(column).alias("distinct_keys"),
            F.zeroifnull(F.sum(F.when(F.col(column).isNull(), F.col("count")))).alias(
                "null_keys"
            ),
        )

    tables = read_raw_tables(spark, data_dir, (*CLINICAL_TABLES, CHANGE_FEED))
    coverage = {
        name: compute_coverage(df)
        for name, df in tables.items()
        if column in df.columns
    }
    if not coverage:
        raise ValueError(f"No table has a column {column!r}")
    return union_with_label(coverage, "table_name")


def _union_table_ids(spark: SparkSession, data_dir: Folders) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in CLINICAL_TABLES}
    ids_by_table = {name: df.select(PARTICIPANT_ID) for name, df in tables.items()}
    return union_with_label(ids_by_table, "table_name")


def _estimate_tasks_and_hot_ids(ids_df: DataFrame) -> tuple[int, list[int]]:
    """Return the number of tasks needed and the hashes of hot IDs that would fill half a task.

    Both are estimated from a sample. They affect only the query plan, never the result.
    """
    num_partitions = shuffle_width(ids_df.sparkSession)
    sample_df = ids_df.select(F.xxhash64(PARTICIPANT_ID).alias("hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    duplicates_df = sample_df.rollup("hash").count().filter(F.col("count") > 1)
    counts = dict(
        duplicates_df.orderBy(F.desc("count")).limit(2 * num_partitions + 1).collect()
    )
    sample_size = counts.pop(None, 0)
    num_tasks = max(
        num_partitions, math.ceil(sample_size / SAMPLE_FRACTION / ROWS_PER_TASK)
    )
    return num_tasks, [
        id_hash
        for id_hash, count in counts.items()
        if 2 * count > sample_size / num_tasks
    ]
