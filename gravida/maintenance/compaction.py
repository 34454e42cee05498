"""Compact the small files produced by streaming writes and log appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravida.operators.stacking import values_as_rows
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders


def compact_table(
    spark: SparkSession, data_dir: Folders, *, output_dir: str | None = None, table: str
) -> DataFrame:
    """Compact a stored table's multi-folder parts, and return each part's previous folder count.

    The data is unchanged. Do not run this concurrently with the table's other writers.
    """
    stored_table = get_output_table(spark, output_dir, table)
    previous = stored_table.current()
    if not previous.number:
        raise FileNotFoundError(f"There is no stored table {stored_table.path}")
    folder_counts = {part: len(folders) for part, folders in previous.folders.items()}
    fragmented_parts = [part for part, count in folder_counts.items() if count > 1]
    with stored_table.new_version(keep_parts=True, after=previous) as version:
        version.facts = previous.facts
        version.write_parts(
            {part: previous.read(part).hint("rebalance") for part in fragmented_parts}
        )
    return values_as_rows(spark, folder_counts, "part", "folders_before", "int")
