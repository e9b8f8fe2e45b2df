"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Files may arrive with old modification times, which the streaming file source skips by default.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name, even given its explicit path."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def names(self, folder: str, pattern: str | None = None) -> list[str]:
        """Return the sorted names directly inside ``folder``, optionally filtered by a glob."""
        if pattern is None:
            entries = self._system.listStatus(self._path(folder))
        else:
            entries = self._system.globStatus(
                self._path(f"{escape_glob_path(folder)}/{pattern}")
            )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        self.write_bytes(path, content.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, source: str, target: str) -> None:
        """Copy a file to a new path on any file system."""
        source = self._path(source)
        target = self._path(target)
        target_fs = target.getFileSystem(self._conf)
        self._hadoop.FileUtil.copy(
            self._system, source, target_fs, target, False, self._conf
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a path in a single operation. Raise ``FileExistsError`` if the target exists."""
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._conf
        )
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(self._path(source), self._path(target), no_overwrite)
        except Py4JJavaError as error:
            if self.exists(source) and self.exists(target):
                raise FileExistsError(target) from error
            raise

    def remove(self, path: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._system.delete(self._path(path), True)
