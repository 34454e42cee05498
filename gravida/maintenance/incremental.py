"""Incremental batch loading of the change feed into one table and an append-only audit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.maintenance.audited import LOG_ROWS, MERGE, AuditedDemographicsTable
from gravida.maintenance.changes import merge_feed
from gravida.operators.stacking import create_single_row_df
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.scratch import scratch_scope, stored
from gravida.sources.tables import Folders, read_validated_table

RUNS = "runs"

DELIVERY_CUTOFF_DATES = ("2025-03-01", "2025-05-01", "2025-07-01")


def load_delivery(
    table: AuditedDemographicsTable, batch_df: DataFrame, run_number: int
) -> None:
    """Merge a batch's unprocessed changes into demographics and commit one version.

    Appends applied changes to the audit log, rejected changes to the quarantine, and a row of
    metrics to the ``runs`` part. A change is stale if a later one has already been loaded; stale
    changes are logged but not applied.
    """
    with scratch_scope(), table.step(MERGE) as version:
        # Materialize the batch: the merge reads it repeatedly, and the feed may be much larger.
        metrics = merge_feed(table, stored(batch_df))._asdict()
        metrics["audit_rows"] = version.progress.get(LOG_ROWS, 0)
        metrics["table_rows"] = table.count()
        metric_cols = [
            F.lit(count).cast("bigint").alias(name) for name, count in metrics.items()
        ]
        run_df = create_single_row_df(table.spark).select(
            F.lit(run_number).alias("run_number"), *metric_cols
        )
        version.append(run_df, RUNS)


def demographics_incremental_load(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    cuts: Sequence[str] = DELIVERY_CUTOFF_DATES,
) -> DataFrame:
    """Load the feed in one run per arrival-time window and return the metrics for each run.

    A timestamp equal to a cutoff belongs to the later run. The first load into a folder starts from
    the input demographics table. Reloading a batch adds only the changes that have arrived since.
    """
    feed_df = read_validated_table(spark, data_dir, CHANGE_FEED)
    table = AuditedDemographicsTable(spark, data_dir, output_dir)
    cutoff_conditions = [
        F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")
        for cutoff in sorted(cuts)
    ]
    windows = zip([F.lit(True), *cutoff_conditions], [*cutoff_conditions, F.lit(False)])
    for run_number, (has_started, has_ended) in enumerate(windows, 1):
        load_delivery(table, feed_df.filter(has_started & ~has_ended), run_number)

    count_aggs = [
        F.sum(name).alias(name)
        for name in ("logged_count", "refused_count", "stale_count")
    ]
    # Take the sizes from the run's last load that logged changes, falling back to its first load.
    recency = F.when(F.col("logged_count") > 0, F.col("audit_rows")).otherwise(
        -F.col("audit_rows")
    )
    size_aggs = [
        F.max_by(name, recency).alias(name) for name in ("audit_rows", "table_rows")
    ]
    return table.version.read(RUNS).groupBy("run_number").agg(*count_aggs, *size_aggs)
