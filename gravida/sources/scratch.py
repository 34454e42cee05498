"""Materialize intermediate results so they are computed once and reused."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from gravida.session import SHUFFLE_CLEANUP_SETTINGS, unless_set
from gravida.sources.files import Folder, create_scratch_folder

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage and read them back.

    Unlike a cache this survives executor loss, and unlike a checkpoint it is compressed and
    columnar. Upstream shuffle files are released immediately, unless the session overrides shuffle
    cleanup. The data is retained until the enclosing ``scratch_scope`` or the session ends.
    """
    return _write_and_reload(rows, _scoped_scratch_folders.get([]))


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the scratch tables it created."""
    outer_scope_folders = _scoped_scratch_folders.get([])
    with scratch_scope():
        return _write_and_reload(build_df(), outer_scope_folders)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables materialized within the block and delete them on exit."""
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def _write_and_reload(rows: DataFrame, scratch_folders: list[Folder]) -> DataFrame:
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    scratch_folders.append(Folder(spark, path))
    with unless_set(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
