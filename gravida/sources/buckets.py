"""Read and write Parquet data bucketed by participant ID, for shuffle-free joins.

Spark stores bucketing metadata only in the catalog, so a directory is temporarily registered as
an external table while it is written or while a read is planned.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gravida.sources.files import Folder
from gravida.sources.schemas import PARTICIPANT_ID

log = logging.getLogger(__name__)

# Key in ``Version.facts`` that records the number of buckets the version was written with.
BUCKETS = "buckets"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to a new directory."""
    writer = df.repartition(num_buckets, PARTICIPANT_ID).write.format("parquet")
    writer = writer.bucketBy(num_buckets, PARTICIPANT_ID).sortBy(PARTICIPANT_ID)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, path=Folder(df.sparkSession, path).full_path())


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory, falling back to plain Parquet if the catalog is not writable."""
    try:
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                    CLUSTERED BY ({PARTICIPANT_ID}) SORTED BY ({PARTICIPANT_ID})
                    INTO {num_buckets} BUCKETS LOCATION {Folder(spark, path).full_path()!r}"""
            )
            return spark.table(table_name)
    except AnalysisException as exc:
        log.warning("Reading %s without its buckets: %s", path, exc)
        return spark.read.schema(schema).parquet(path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"gravida_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
