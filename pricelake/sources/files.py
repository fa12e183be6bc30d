"""Minimal Hadoop FileSystem wrapper for any storage accessible to the Spark session."""

import re
from functools import cache, cached_property

from pyspark.sql import SparkSession


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


class Folder:
    """A path on the session's Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._to_path = _java_class(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def absolute_path(self) -> str:
        """The fully qualified path, including the file system scheme. Independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._to_path(self._path, name) if name else self._path

    def exists(self, child: str = "") -> bool:
        """Return whether the directory, or the given entry in it, exists."""
        return self._fs.exists(self._child(child))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return self.glob("*")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory.

        Paths are fetched from the JVM as one string because a Py4J call per path would be slower than the listing.
        """
        root = f"{self.absolute_path}/"
        matches = self._fs.globStatus(
            self._to_path(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) + pattern)
        )
        paths = _java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        listing = _java_class(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{root}")[1:])

    def make(self, child: str) -> None:
        """Create an empty subdirectory."""
        self._fs.mkdirs(self._child(child))

    def read_text(self, child: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, child: str, text: str) -> None:
        """Write a small text file, creating the directory if needed. Fails if the file exists."""
        stream = self._fs.create(self._child(child), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
