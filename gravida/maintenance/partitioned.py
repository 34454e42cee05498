"""Partitioned and bucketed table layouts, optimized for their read patterns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.audited import open_table
from gravida.operators.stacking import union_with_label
from gravida.session import map_concurrently, shuffle_width
from gravida.sources.layouts import BAND, HashLayout, RangeLayout
from gravida.sources.schemas import PARTICIPANT_ID, SINGLE_ROW_TABLES
from gravida.sources.store import QUARANTINE, StoredTable, Version, get_output_table
from gravida.sources.tables import Folders, read_validated_table

# Clinical birth weight bands, with boundaries in kg.
BIRTH_WEIGHT_BANDS = RangeLayout(
    "birth_weight",
    names=("extremely_low_bw", "very_low_bw", "low_bw", "normal_bw", "high_bw"),
    edges=(0, 1, 1.5, 2.5, 4, 6),
)

ETHNICITY_HASH_LAYOUT = HashLayout("ethnicity")

SOURCE_ROWS = "source_rows"

# The bucket count scales with cohort size, from MIN_BUCKETS up to the shuffle partition count.
PARTICIPANTS_PER_BUCKET = 500_000
MIN_BUCKETS = 8


def write_birth_weight_bands(version: Version, infant_outcomes: DataFrame) -> None:
    """Write distinct (participant, weight) pairs partitioned by band, and quarantine the rest.

    Written rows record their input row count in ``source_rows``, and quarantined rows in
    ``refused_rows``. Rows with a null weight are skipped. Every input row is either written,
    quarantined or skipped.
    """
    key_cols = [PARTICIPANT_ID, "birth_weight"]
    deduplicated_df = (
        infant_outcomes.filter(F.col("birth_weight").isNotNull())
        .groupBy(*key_cols)
        .agg(F.count("*").alias(SOURCE_ROWS))
        .withColumn(BAND, BIRTH_WEIGHT_BANDS.band())
    )
    version.write(deduplicated_df.filter(F.col(BAND).isNotNull()), partition_by=[BAND])

    # Read duplicates from the written output, so only the few out-of-range weights are reshuffled.
    row_count = F.col(SOURCE_ROWS)
    duplicates_df = (
        version.read()
        .filter(row_count > 1)
        .select(*key_cols, (row_count - 1).alias("refused_rows"))
    )
    out_of_range_df = deduplicated_df.filter(F.col(BAND).isNull()).select(
        *key_cols, row_count.alias("refused_rows")
    )
    rejected_df = union_with_label(
        {"repeated_key": duplicates_df, "weight_outside_bands": out_of_range_df},
        "reason",
    )
    version.write(rejected_df.select(*key_cols, "reason", "refused_rows"), QUARANTINE)


def birth_weight_partition_load(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None
) -> DataFrame:
    """Write birth weights partitioned into five bands. Rejected rows do not fail the load."""
    table = get_output_table(spark, output_dir, "birth_weight_bands")
    _load_birth_weights(data_dir, table)
    return table.read().drop(SOURCE_ROWS)


def birth_weight_range_read(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    low: float = 0,
    high: float = 1,
) -> DataFrame:
    """Read the stored birth weights in ``[low, high)``, using partition pruning.

    The partitioned table is loaded first if it does not exist in ``output_dir``.
    """
    table = get_output_table(spark, output_dir, "birth_weight_bands")
    if not table.exists():
        _load_birth_weights(data_dir, table)
    return BIRTH_WEIGHT_BANDS.read_range(table, low, high).drop(SOURCE_ROWS)


def ethnicity_layout_counts(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    ethnicity: str = "Asian",
) -> DataFrame:
    """Partition demographics by ethnicity, then count all groups and one via partition pruning."""
    table = get_output_table(spark, output_dir, "demographics_by_ethnicity")
    demographics_df = ETHNICITY_HASH_LAYOUT.write(
        read_validated_table(spark, data_dir, "demographics"), table
    )
    lookups = {
        "all": demographics_df,
        "single": ETHNICITY_HASH_LAYOUT.read_value(table, ethnicity),
    }
    grouped = union_with_label(lookups, "lookup").groupBy("lookup", "ethnicity")
    return grouped.agg(F.count("*").alias("participant_count"))


def compute_bucket_count(participants_df: DataFrame) -> int:
    """Compute the bucket count for a table with one row per participant."""
    full_buckets = participants_df.count() // PARTICIPANTS_PER_BUCKET
    return min(
        max(full_buckets, MIN_BUCKETS), shuffle_width(participants_df.sparkSession)
    )


def participant_bucket_layout(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the one-row-per-participant tables with matching buckets and return their row counts.

    Nearly every query joins these tables on participant ID. When read from ``output_dir`` they join
    without a shuffle, so the shuffle cost is paid only once. Later edits preserve the bucketing.
    Tables with multiple rows per participant are excluded, since a hot key would skew its bucket.
    """
    open_by_name = partial(open_table, spark, data_dir, output_dir)
    tables = dict(
        zip(SINGLE_ROW_TABLES, map_concurrently(spark, open_by_name, SINGLE_ROW_TABLES))
    )
    buckets = buckets or compute_bucket_count(tables["demographics"].rows)

    def write_and_count(name: str) -> DataFrame:
        table = tables[name]
        table.buckets = buckets
        with table.step("layout"):
            table.write(table.rows)
        return table.rows.agg(F.count("*").alias("row_count"))

    return union_with_label(
        dict(zip(tables, map_concurrently(spark, write_and_count, tables))),
        "table_name",
    )


def _load_birth_weights(data_dir: Folders, table: StoredTable) -> None:
    infants_df = read_validated_table(table.spark, data_dir, "infant_outcomes")
    with table.new_version() as version:
        write_birth_weight_bands(version, infants_df)
