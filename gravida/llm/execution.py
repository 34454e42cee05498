"""Helpers for running Python on Arrow batches and bounded groups, and for salted joins."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gravida.session import ARROW_BATCH_SETTINGS, shuffle_width
from gravida.sources.files import Folder, create_scratch_folder

# Skewed groups are split into salt buckets of about this many rows, capped at a few per task.
ROWS_PER_SALT_BUCKET = 128
SALT_BUCKETS_PER_TASK = 4

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set Arrow batch limits if they are unset.

    Sessions from ``build_session`` already have the limits. In other sessions they stay set after
    this call, because DataFrames are evaluated lazily.
    """
    for name, value in ARROW_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive Spark already distributed.
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark)
    name = f"{scratch_dir.rpartition('/')[2]}.zip"
    Folder(spark, scratch_dir).add_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/{name}")
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Prepare the workers and apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Prepare the workers and run ``applyInArrow``. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    # Repartition explicitly: Spark coalesces partitions by byte size, a poor proxy for compute cost.
    grouped = df.repartition(shuffle_width(df.sparkSession), *group_cols).groupBy(
        *group_cols
    )
    return grouped.applyInArrow(lambda group: func(group), schema)


def salted_join(
    df: DataFrame, groups_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups_df``, salting hot keys to avoid skew.

    ``groups_df`` has one row per value of ``on``, with the group's row count in ``size``. Rows of
    the largest groups are spread across salt buckets, and the group's row is replicated to each.
    Only a few groups per task can cause skew, which bounds the broadcast list of hot keys.
    ``groups_df`` is read twice, so it should be materialized.
    """
    max_buckets = shuffle_width(df.sparkSession) * SALT_BUCKETS_PER_TASK
    largest_groups = (
        groups_df.filter(F.col("size") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("size"), on)
        .limit(max_buckets)
    )
    target_buckets = F.least(
        F.ceil(F.col("size") / ROWS_PER_SALT_BUCKET), F.lit(max_buckets)
    )
    hot_keys = F.broadcast(largest_groups.select(on, target_buckets.alias("_slices")))
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = df.join(hot_keys, on, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), num_buckets).alias("_slice")
    )
    replicated_df = groups_df.join(hot_keys, on, "left").select(
        *groups_df.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_slice"),
    )
    return salted_df.join(replicated_df, [on, "_slice"], how).drop("_slice")
