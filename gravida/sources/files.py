"""File system operations that Spark's readers and writers do not provide.

They use the application's Hadoop configuration, so they access the same storage as Spark.
"""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import SparkSession

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_lock = Lock()


class Folder:
    """A directory on shared storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, or None, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the directory and its subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file. See ``add_bytes``."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, contents: bytes) -> None:
        """Atomically create a file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the directory recursively. Intended for scratch directories the caller created."""
        self._fs.delete(self._path, True)

    def new_temporary_folder(self, sc: SparkContext) -> str:
        """Create a uniquely named subdirectory that is deleted when Spark stops or exits."""
        temp_dir = self._new_path(self._path, f"gravida-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        original_stop = sc.stop

        def cleanup_and_stop() -> None:
            try:
                self._fs.delete(temp_dir, True)
            finally:
                original_stop()

        # Patch stop() because PySpark has no session shutdown hook.
        sc.stop = cleanup_and_stop
        return temp_dir.toString()

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._new_path(self._path, pattern))


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that survives executor loss and is deleted with the session.

    The path is under the shared directory configured in ``spark.checkpoint.dir``. That setting is
    optional only in local mode, where executors share a disk and Spark's local directory is used
    as a fallback.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        if sc not in _scratch_roots:
            shared_dir = Folder(spark, _get_shared_folder(spark))
            _scratch_roots[sc] = shared_dir.new_temporary_folder(sc)
        return f"{_scratch_roots[sc]}/{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.local.dir", tempfile.gettempdir()).split(",")[0]
