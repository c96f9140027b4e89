"""Hadoop FileSystem helpers for file operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._new_path(path)).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        subdir_path = self._child(subdir)
        if not self._files.exists(subdir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(subdir_path)
        )

    def size(self, subdir: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(self._child(subdir)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, raising FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has published {target_path.toString()}"
            )

    def temporary_until_exit(self) -> str:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._create_temporary()
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def removable(self) -> tuple[str, Callable[[], None]]:
        """Create a unique temporary subdirectory and return its path and a cleanup callback."""
        temp_dir = self._create_temporary()
        return temp_dir.toString(), lambda: self._files.delete(temp_dir, True)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique temporary subdirectory that is deleted when the context exits."""
        temp_dir, cleanup = self.removable()
        try:
            yield temp_dir
        finally:
            cleanup()

    def _create_temporary(self):
        temp_dir = self._child(f"scratch-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        return temp_dir
