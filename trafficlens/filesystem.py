"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

GLOB_CHARACTERS = r"[\\*?\[\]{}]"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(GLOB_CHARACTERS, r"\\\g<0>", path)


class DirectoryEntry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Location:
    """A fully qualified path with the few metadata operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = self._hadoop("Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def prefix(self) -> str:
        """The path with a trailing slash, the common prefix of everything in this folder."""
        return f"{self.path.rstrip('/')}/"

    @property
    def arrow_uri(self) -> str:
        """The path as an Arrow-compatible URI, for use inside tasks."""
        return re.sub(r"\As3a:", "s3:", self._path.toUri().toASCIIString())

    def relative(self, path: str) -> str:
        """Convert a fully qualified path under this folder to a relative path."""
        return f"{path}/".removeprefix(self.prefix).rstrip("/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entry(self) -> DirectoryEntry | None:
        """Return the entry for this exact path, or None if it does not exist."""
        return (
            _entries([self._system.getFileStatus(self._path)])[0]
            if self.exists()
            else None
        )

    def entries(self) -> list[DirectoryEntry]:
        """List the folder's contents, or return an empty list if it does not exist."""
        return _entries(self._system.listStatus(self._path)) if self.exists() else []

    def entries_below(self, name_glob: str) -> list[DirectoryEntry]:
        """Recursively list entries whose names match the glob. Names are filtered in the JVM."""
        name_filter = self._hadoop("GlobFilter")(name_glob)
        to_paths = self._hadoop("FileUtil").stat2Paths
        matches, level_glob = [], escape_glob(self.prefix)
        try:
            # Match folders only: files have no "." entry.
            while folders := self._system.globStatus(
                self._hadoop("Path")(rf"{level_glob}\.")
            ):
                matches += _entries(
                    self._system.listStatus(to_paths(folders), name_filter)
                )
                level_glob += "*/"
        except IllegalArgumentException:
            # A glob cannot traverse a folder with a colon in its name, so fall back to recursion.
            matches = _entries(self._system.listStatus(self._path, name_filter))
            for folder in self.folders():
                matches += Location(self.spark, folder.path).entries_below(name_glob)
        return matches

    def folders(self) -> list[DirectoryEntry]:
        """List the immediate subfolders."""
        return [entry for entry in self.entries() if entry.is_folder]

    def has_matches(self) -> bool:
        """Return whether the path matches anything when treated as a glob."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the Parquet table in this folder with an explicit schema to skip schema inference."""
        return self.spark.read.schema(schema).parquet(escape_glob(self.path))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Write a small new file; fails if the path already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename within one file system; fails if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        folder = ManagedFolder(self / f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            folder.remove()

    def application_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = ManagedFolder(self / f"{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(folder._path)
        return folder

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class ManagedFolder(Location):
    """A folder created by this run. A run may only delete folders that it created."""

    def __init__(self, location: Location):
        vars(self).update(vars(location))
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.make_folder()

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only ``subpath`` if given."""
        self._system.delete((self / subpath)._path if subpath else self._path, True)


def _entries(statuses) -> list[DirectoryEntry]:
    return sorted(
        DirectoryEntry(
            status.getPath().toString(), status.isDirectory(), status.getLen()
        )
        for status in statuses
    )
