"""Utilities for markers, listings and small text files on any Spark-accessible file system.

PySpark has no file API of its own, so all calls to Hadoop's API through the JVM live in this module.
Python workers have no JVM gateway, so tasks open files through Arrow instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """A file listing entry. The name is bytes because file systems do not guarantee an encoding."""

    name: bytes
    length: int
    modified_millis: int


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def url(self) -> str:
        """Return the fully qualified URL for use in tasks, resolved through any mount table."""
        path = self._system.makeQualified(self._path)
        missing_suffix = ""
        while not self._system.exists(path):
            path, missing_suffix = (
                path.getParent(),
                f"/{path.getName()}{missing_suffix}",
            )
        return self._system.resolvePath(path).toString().rstrip("/") + missing_suffix

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def files(self) -> Iterator[ListedFile]:
        """Yield every top-level file in this folder, without filtering by name."""
        uri = self._system.makeQualified(self._path).toUri()
        if uri.getScheme() == "file":
            # Hadoop's local listing fails on colons and omits names its locale cannot decode.
            with os.scandir(os.fsencode(uri.getPath())) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    stat = entry.stat()
                    yield ListedFile(
                        entry.name, stat.st_size, stat.st_mtime_ns // 10**6
                    )
            return
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                name = status.getPath().getName().encode()
                yield ListedFile(name, status.getLen(), status.getModificationTime())

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder, or 0 if it is missing."""
        if not self._system.exists(self._path):
            return 0
        return self._system.getContentSummary(self._path).getLength()

    def mark(self) -> None:
        """Create an empty marker file. This is atomic because there is no content to write."""
        self._system.create(self._path, False).close()

    def remove(self) -> None:
        """Recursively delete this path. Only use this on paths that the caller created."""
        self._system.delete(self._path, True)

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def open_in_task(url: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.url`` to an Arrow file system and a path within it."""
    root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", url, re.DOTALL).groups()
    fs, base_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
    return fs, base_path.rstrip("/") + path


def read_in_task(folder_url: str, file_names: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the content of each named file in a folder."""
    fs, folder = open_in_task(folder_url)
    for name in file_names:
        path = f"{folder}/".encode() + name
        is_local = isinstance(fs, LocalFileSystem)
        with (
            open(path, "rb") if is_local else fs.open_input_file(path.decode())
        ) as file:
            yield file.read()
