"""Readers for the tables in a data folder.

A table is either raw Parquet input (a file or folder ``NAME.parquet``) or a versioned table stored
by a job as ``NAME``. ``data_dir`` may be a list of folders, in which case the first match wins. For
example, ``["TABLES", "DATA"]`` prefers cleaned job output and falls back to the raw input.

Raw input is validated against the declared schema. Stored tables are not, because their schema
changes are intentional: reads must keep working after a column is added, dropped or retyped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gravida.session import map_concurrently
from gravida.sources.buckets import BUCKETS, read_bucketed
from gravida.sources.files import Folder
from gravida.sources.schemas import (
    DERIVED_COLUMNS,
    SCHEMAS,
    cast_to_declared_schema,
    validate_schema,
)
from gravida.sources.store import StoredTable, Version

Folders = str | Sequence[str]

_pinned_locations: ContextVar[dict[tuple[str, ...], Location]] = ContextVar("pinned")


@dataclass(frozen=True)
class Location:
    """A table's file path or glob, plus its version if it is a stored table."""

    path: str
    version: Version | None = None
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its physical schema."""
        if self.version:
            return read_version_rows(self.version)
        return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(
            self.path
        )

    def read_declared(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table and cast it to its declared schema. See ``read_table``."""
        df = self.read(spark)
        declared_schema = SCHEMAS[name]
        if not self.version:
            actual_schema = StructType(
                [field for field in df.schema if field.name in declared_schema.names]
            )
            validate_schema(declared_schema, actual_schema, name)
        return cast_to_declared_schema(df, name)


def read_version_rows(version: Version) -> DataFrame:
    """Read a table version, using a bucketed read if it was written with buckets."""
    if buckets := version.facts.get(BUCKETS):
        return read_bucketed(
            version.spark, *version.locations(), version.schema(), buckets
        )
    return version.read()


def locate_table(spark: SparkSession, data_dir: Folders, name: str) -> Location:
    """Resolve a table's location. Within a folder, a stored table takes precedence over raw input."""
    if pinned_location := _pinned_locations.get({}).get(
        (name, *to_folder_list(data_dir))
    ):
        return pinned_location
    for folder in to_folder_list(data_dir):
        version = StoredTable(spark, f"{folder}/{name}").current()
        if version.locations():
            return Location(version.glob(), version)
        if Folder(spark, raw_path := f"{folder}/{name}.parquet").exists():
            return Location(raw_path)
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


@contextmanager
def pinned_tables(
    spark: SparkSession, data_dir: Folders, names: Sequence[str]
) -> Iterator[None]:
    """Resolve the tables' locations and schemas once, and reuse them for all reads in the block.

    Those reads see the same table versions even if newer ones are published in the meantime.
    """

    def resolve_location(name: str) -> tuple[tuple[str, ...], Location]:
        location = locate_table(spark, data_dir, name)
        return (name, *to_folder_list(data_dir)), replace(
            location, schema=location.read(spark).schema
        )

    token = _pinned_locations.set(
        dict(map_concurrently(spark, resolve_location, names))
    )
    try:
        yield
    finally:
        _pinned_locations.reset(token)


def is_resolved_from(table: StoredTable, data_dir: Folders) -> bool:
    """Return whether looking up the table's name in ``data_dir`` resolves to this stored table."""
    resolved_version = locate_table(
        table.spark, data_dir, table.path.rpartition("/")[2]
    ).version
    return (
        resolved_version is not None
        and resolved_version.folders == table.current().folders
    )


def to_folder_list(data_dir: Folders) -> list[str]:
    """Normalise one or more folders to a list of path strings."""
    return [
        *map(str, [data_dir] if isinstance(data_dir, str | os.PathLike) else data_dir)
    ]


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read a table's declared columns, cast to their declared types.

    Raises if raw input is missing a declared column or has a type mismatch. A column dropped from a
    stored table fails only the queries that reference it.
    """
    return locate_table(spark, data_dir, name).read_declared(spark, name)


def read_validated_table(
    spark: SparkSession, data_dir: Folders, name: str
) -> DataFrame:
    """Read all columns of a table, validating the schema of raw input.

    Used by jobs that persist a table's rows. Columns derived by other jobs are preserved, while an
    unknown column in raw input raises an error.
    """
    location = locate_table(spark, data_dir, name)
    df = location.read(spark)
    derived_columns = DERIVED_COLUMNS.get(name, ())
    if not location.version:
        actual_schema = StructType(
            [field for field in df.schema if field.name not in derived_columns]
        )
        validate_schema(SCHEMAS[name], actual_schema, name)
    return df


def read_validated_tables(
    spark: SparkSession, data_dir: Folders, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, validating all of them before any is used."""
    tables = map_concurrently(
        spark, lambda name: read_validated_table(spark, data_dir, name), names
    )
    return dict(zip(names, tables))


def read_raw_tables(
    spark: SparkSession, data_dir: Folders, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, without schema validation, for profiling."""
    tables = map_concurrently(
        spark, lambda name: locate_table(spark, data_dir, name).read(spark), names
    )
    return dict(zip(names, tables))


def stream_table(
    spark: SparkSession,
    data_dir: Folders,
    name: str,
    *,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, validating raw input against the declared schema first."""
    read_validated_table(spark, data_dir, name)
    location = locate_table(spark, data_dir, name)
    schema = location.version.schema() if location.version else SCHEMAS[name]
    # The file source treats a plain path as a directory. An empty glob also matches a single file.
    path_glob = location.path + "{}"
    # The default maxFileAge would skip new files dated over a week before the latest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return cast_to_declared_schema(reader.parquet(path_glob), name)


def stable_row_id() -> Column:
    """Return a row id, derived from file path and row index, that distinguishes duplicate rows.

    The id is deterministic across task retries, which ``monotonically_increasing_id`` and ``rand``
    do not guarantee. It must be selected before any join or aggregation.
    """
    return F.expr("shiftright(xxhash64(_metadata.file_path), 1) + _metadata.row_index")


def fingerprint_tables(
    spark: SparkSession, data_dir: Folders, names: Sequence[str]
) -> str:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    paths = [locate_table(spark, data_dir, name).path for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]
