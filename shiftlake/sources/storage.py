"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *(part.strip("/") for part in parts)])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Storage:
    """Hadoop FileSystem wrapper for control files and directory listings, not for table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def absolute(self, path: str) -> str:
        """Qualify the path with its scheme and host, so it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def names_in(self, directory: str) -> list[str]:
        """Return sorted entry names, or ``[]`` for a missing directory. Other errors propagate."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def new_folder(self, parent: str, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a unique directory under ``parent`` and return its name and a cleanup callback.

        The callback is the only delete operation exposed, so a run can only delete what it created.
        """
        name = unique_name(prefix)
        fs, hadoop_path = self._locate(join_path(parent, name))
        fs.mkdirs(hadoop_path)
        return name, lambda: fs.delete(hadoop_path, True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent``, yield its name, and delete it on exit."""
        name, cleanup = self.new_folder(parent, "shiftlake")
        try:
            yield name
        finally:
            cleanup()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` rather than overwriting."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(hadoop_path.getParent(), unique_name("_draft"))
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)
