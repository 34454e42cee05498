"""Streaming job that flags high-risk pregnancies as their rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravida.maintenance.backfills import with_high_risk_flag
from gravida.operators.change_feed import CHANGE_ID, is_upsert
from gravida.sources.files import create_scratch_folder
from gravida.sources.schemas import PARTICIPANT_ID
from gravida.sources.tables import Folders
from gravida.streaming.feed import BYTES_PER_BATCH, run_stream, stream_feed


def stream_high_risk_flag(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write every delivered insert and update to ``flagged_rows`` with its high-risk flag.

    The transformation is stateless, so the built-in Parquet sink gives exactly-once output. Returns
    the flag along with the columns it is derived from.
    """
    upserts_df = stream_feed(spark, data_dir, bytes_per_batch).filter(is_upsert())
    flagged_df = with_high_risk_flag(
        upserts_df.select(CHANGE_ID, PARTICIPANT_ID, "new_row.*")
    )
    path = f"{output_dir or create_scratch_folder(spark)}/flagged_rows"
    writer = flagged_df.writeStream.format("parquet").option("path", path)
    run_stream(spark, writer, path, poll_seconds)
    output_df = spark.read.schema(flagged_df.schema).parquet(path)
    return output_df.select(
        CHANGE_ID,
        PARTICIPANT_ID,
        "age_above_30",
        "smoking",
        "highrisk",
        "high_risk_pregnancy",
    )
