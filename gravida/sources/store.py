"""Versioned Parquet tables with atomic commits.

Spark overwrites a directory by clearing it first, and cannot commit two directories atomically.
Each write therefore goes to a new directory, and a manifest file, written last, lists the
directories that make up the new version::

    demographics/
        _versions/0000000002.json      the highest number is the current version
        rows-5f1c.../                  plain Parquet
        audit_log-90ab.../

A job that fails before committing publishes nothing, and readers of older versions are unaffected
because no files are deleted. Writes use optimistic concurrency control: if two writers start from
the same version, the second to commit fails.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gravida.session import map_concurrently
from gravida.sources.files import Folder, create_scratch_folder
from gravida.sources.names import repoint_catalog_entries
from gravida.sources.schemas import validate_schema

log = logging.getLogger(__name__)

ROWS = "rows"
QUARANTINE = "quarantine"

_METADATA_FIELDS = ("number", "schemas", "folders", "facts", "progress")


@dataclass
class Version:
    """A snapshot of a stored table: its rows and any auxiliary parts, such as an audit log.

    ``facts`` holds metadata for this version only. ``progress`` holds checkpoint state that is
    carried forward with the parts, so the next writer knows where to resume.
    """

    spark: SparkSession
    path: str
    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def locations(self, part: str = ROWS) -> list[str]:
        """Return a part's Parquet directories for external readers. Empty if nothing was written."""
        return [f"{self.path}/{folder}" for folder in self.folders.get(part, ())]

    def glob(self, part: str = ROWS) -> str:
        """Return a glob pattern matching all of a part's directories."""
        return f"{self.path}/{{{','.join(self.folders[part])}}}"

    def schema(self, part: str = ROWS) -> StructType:
        """Return the schema of a part."""
        if part not in self.schemas:
            raise FileNotFoundError(f"{self.path} has no published part {part!r}")
        return StructType.fromJson(self.schemas[part])

    def read(self, part: str = ROWS) -> DataFrame:
        """Read a part as a DataFrame."""
        return self.spark.read.schema(self.schema(part)).parquet(*self.locations(part))

    def clear(self, schema: StructType, part: str = ROWS) -> None:
        """Truncate a part and set its schema."""
        self.schemas[part] = schema.jsonValue()
        self.folders[part] = []

    def new_folder(self, part: str = ROWS) -> str:
        """Register a new directory for a part and return its path for the caller to write to."""
        self.folders[part].append(f"{part}-{uuid.uuid4().hex}")
        return self.locations(part)[-1]

    def write(
        self, rows: DataFrame, part: str = ROWS, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a part with ``rows``."""
        self.clear(rows.schema, part)
        rows.write.parquet(
            self.new_folder(part), partitionBy=list(partition_by) or None
        )

    def write_parts(self, parts: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple parts concurrently."""
        map_concurrently(self.spark, lambda part: self.write(parts[part], part), parts)

    def append(self, rows: DataFrame, part: str = ROWS) -> DataFrame:
        """Append ``rows`` to an unpartitioned part, creating it if needed, and read them back."""
        if part not in self.schemas:
            self.clear(rows.schema, part)
        validate_schema(self.schema(part), rows.schema, self.path)
        rows.write.parquet(folder := self.new_folder(part))
        return self.spark.read.schema(rows.schema).parquet(folder)

    def append_parts(self, parts: Mapping[str, DataFrame]) -> None:
        """Append to multiple parts concurrently."""
        map_concurrently(self.spark, lambda part: self.append(parts[part], part), parts)


class StoredTable:
    """A versioned table whose committed versions are stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        manifest_name = self._versions.last_name("*.json")
        manifest = (
            json.loads(self._versions.read_text(manifest_name)) if manifest_name else {}
        )
        return Version(
            self.spark,
            self.path,
            **{k: manifest[k] for k in _METADATA_FIELDS if k in manifest},
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.last_name("*.json") is not None

    def read(self, part: str = ROWS) -> DataFrame:
        """Read the latest version of a part. Use ``current`` for consistent reads across parts."""
        return self.current().read(part)

    @contextmanager
    def new_version(
        self, *, keep_parts: bool = False, after: Version | None = None
    ) -> Iterator[Version]:
        """Stage the next version and commit it if the block exits without an error.

        The version starts empty, or inherits the base version's parts and progress if
        ``keep_parts`` is set. The base is ``after``, the version the caller read, and defaults to
        the current version. The commit raises ``FileExistsError`` if another version has been
        committed since the base.
        """
        base_version = after or self.current()
        staged = Version(self.spark, self.path, base_version.number + 1)
        if keep_parts:
            staged.schemas, staged.progress = dict(base_version.schemas), deepcopy(
                base_version.progress
            )
            staged.folders = {
                part: list(names) for part, names in base_version.folders.items()
            }
        yield staged
        manifest = {key: getattr(staged, key) for key in _METADATA_FIELDS}
        self._versions.add_text(f"{staged.number:010d}.json", json.dumps(manifest))
        log.info(
            "Published version %d of %s %s",
            staged.number,
            self.path,
            staged.facts or "",
        )
        if staged.locations():
            repoint_catalog_entries(
                self.spark, self.path, staged.glob(), staged.schema()
            )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically overwrite the table's rows and read them back. Other parts are preserved."""
        with self.new_version(keep_parts=True) as version:
            version.write(rows, partition_by=partition_by)
        return version.read()

    def superseded_folders(self) -> list[str]:
        """List directories left by older versions and aborted runs, for retention cleanup.

        Call this only when no job is writing to the table, or the result will include that job's
        uncommitted directories.
        """
        referenced_folders = {
            folder for folders in self.current().folders.values() for folder in folders
        }
        names = Folder(self.spark, self.path).names("[^_]*")
        return [
            f"{self.path}/{name}" for name in names if name not in referenced_folders
        ]


def get_output_table(
    spark: SparkSession, output_dir: str | None, name: str
) -> StoredTable:
    """Return the table ``name`` in ``output_dir``, or in a scratch directory for a dry run."""
    return StoredTable(spark, f"{output_dir or create_scratch_folder(spark)}/{name}")
