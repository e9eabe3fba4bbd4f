"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark can access.

No operation overwrites data, and a directory can be deleted only by the instance that created it.
Writes are committed by renaming, so the file system must support atomic directory renames, as
Spark's own streaming checkpoints also require.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike, fspath
from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str | PathLike):
        self.spark = spark
        self.uri = fspath(uri).rstrip("/")
        self._created_here = False

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Self:
        return type(self)(self.spark, self.uri.rpartition("/")[0])

    @property
    def qualified(self) -> str:
        """The fully qualified URI, as reported by Spark's file sources."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def size_bytes(self) -> int:
        return self._store.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Self]:
        """Return matches under this directory sorted by path, or an empty list if it is missing."""
        statuses = self._store.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetch all paths as one string; a JVM call per path takes seconds for thousands of paths.
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        uris = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [type(self)(self.spark, uri) for uri in sorted(uris.split("\0"))]

    def move_to(self, target: Self) -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._store.mkdirs(target._path.getParent())
        if not self._store.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    @contextmanager
    def created_atomically(self) -> Iterator[Self]:
        """Yield a hidden staging directory and rename it to this location if the block succeeds."""
        staging_dir = self.parent / "_drafts" / generate_unique_name()
        yield staging_dir
        staging_dir.move_to(self)
        self._created_here = True

    def discard(self) -> None:
        """Delete the directory that this instance created with ``created_atomically``."""
        if not self._created_here:
            raise PermissionError(f"{self} was not created by this run")
        self._store.delete(self._path, True)

    @cached_property
    def _path(self):
        return _get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _store(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
