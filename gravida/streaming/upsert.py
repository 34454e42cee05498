"""Streaming upsert into a copy of demographics, tolerating late and duplicate changes.

Rewriting the table per micro-batch would cost the same however few rows changed, so it uses
merge-on-read. Each batch appends its latest states to the delta part (``recent``), and reads merge
them over the base part (``settled``). The two are compacted once the delta is large enough relative
to the base. Deleted participants are kept as tombstones so that a late update cannot restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators import change_feed
from gravida.operators.stacking import union_by_name
from gravida.sources.files import Folder
from gravida.sources.store import QUARANTINE, StoredTable, Version, get_output_table
from gravida.sources.tables import Folders, read_validated_table
from gravida.streaming.feed import (
    BYTES_PER_BATCH,
    run_stream,
    stream_feed,
    build_versioned_writer,
)

BASE_PART = "settled"
DELTA_PART = "recent"

# Compacting at this delta-to-base size ratio keeps the amortised cost per change constant.
COMPACTION_THRESHOLD = 0.25


def read_current_rows(table: StoredTable) -> DataFrame:
    """Read the table's active rows as of the last committed micro-batch."""
    return change_feed.get_active_rows(_read_latest_states(table.current()))


def initialise_table(table: StoredTable, demographics_df: DataFrame) -> None:
    """Publish ``demographics_df`` as the initial version of the merge target."""
    states_df = change_feed.table_to_states(demographics_df)
    with table.new_version() as version:
        version.write(states_df, BASE_PART)
        version.clear(states_df.schema, DELTA_PART)


def to_states_and_rejections(feed_df: DataFrame) -> DataFrame:
    """Convert changes to rows with either a ``state`` (applied) or ``refused`` (rejected) struct.

    Merging a state is idempotent, so only the ids of rejected changes are kept for deduplication.
    """
    transforms = {
        "state": change_feed.states_of_changes,
        "refused": change_feed.refused_changes,
    }
    return union_by_name(
        transform(feed_df).select(F.struct("*").alias(name))
        for name, transform in transforms.items()
    )


def upsert_batch(version: Version, batch: DataFrame) -> None:
    """Upsert a batch's states and quarantine its rejected changes, compacting first if needed."""
    states_df, rejected_df = (
        batch.filter(F.isnotnull(name)).select(f"{name}.*") for name in batch.columns
    )
    if _size(version, DELTA_PART) > COMPACTION_THRESHOLD * _size(version, BASE_PART):
        version.write(_read_latest_states(version), BASE_PART)
        version.clear(states_df.schema, DELTA_PART)
    version.append_parts(
        {DELTA_PART: change_feed.get_latest_states(states_df), QUARANTINE: rejected_df}
    )


def stream_demographics_upsert(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert changes into ``streamed_demographics``, seeding it from demographics on first run."""
    feed_df = stream_feed(spark, data_dir, bytes_per_batch)
    table = get_output_table(spark, output_dir, "streamed_demographics")
    if not table.exists():
        initialise_table(table, read_validated_table(spark, data_dir, "demographics"))
    writer = build_versioned_writer(
        to_states_and_rejections(feed_df), table, upsert_batch
    )
    run_stream(spark, writer, table.path, poll_seconds)
    return read_current_rows(table)


def _read_latest_states(version: Version) -> DataFrame:
    return change_feed.upsert_states(version.read(BASE_PART), version.read(DELTA_PART))


def _size(version: Version, part: str) -> int:
    return sum(
        Folder(version.spark, folder).size_in_bytes()
        for folder in version.locations(part)
    )
