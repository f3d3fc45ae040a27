"""File listing and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect
from collections.abc import Mapping
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class FileInfo(NamedTuple):
    """File metadata. ``name`` is a ``/``-separated path relative to the listed directory."""

    name: str
    size: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet paths without glob expansion. Return an empty DataFrame if none are given."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._locate().getFileSystem(self._settings)

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._locate(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the relative paths that match a glob pattern, in code-point order."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in self._each(statuses, "getPath")
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def files(self, recursive: bool = False) -> list[FileInfo]:
        """List files in code-point order. Return an empty list if the directory is missing."""
        file_infos = []
        pending_dirs = [""] if self._fs.isDirectory(self._locate()) else []
        while pending_dirs:
            prefix = pending_dirs.pop()
            statuses = self._fs.listStatus(self._locate(prefix))
            getters = ("getPath", "isFile", "getLen", "getModificationTime")
            for path, is_file, size, modified_ms in zip(
                *(self._each(statuses, g) for g in getters)
            ):
                name = prefix + path.rpartition("/")[2]
                if is_file.lower() == "true":
                    file_infos.append(FileInfo(name, int(size), int(modified_ms)))
                elif recursive:
                    pending_dirs.append(f"{name}/")
        return sorted(file_infos)

    def _each(self, statuses, getter: str) -> list[str]:
        """Return one property of each FileStatus as a string, in a fixed number of JVM calls."""
        if not statuses:
            return []
        commons = "org.apache.commons"
        values = self._class(f"{commons}.collections4.iterators.TransformIterator")(
            self._class(f"{commons}.collections4.iterators.ArrayIterator")(statuses),
            self._class(f"{commons}.collections4.functors.InvokerTransformer")(
                getter, None, None
            ),
        )
        try:
            return (
                self._class(f"{commons}.lang3.StringUtils")
                .join(values, "\0")
                .split("\0")
            )
        except Py4JJavaError:
            # Bulk reflection fails on non-public classes, so fall back to per-entry calls.
            return [str(getattr(status, getter)()) for status in statuses]

    def set_modified(self, name: str, modified_ms: int) -> None:
        self._fs.setTimes(self._locate(name), modified_ms, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to a new relative path, which must not exist yet."""
        target = self._locate(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(
            temp_name, json.dumps(value, ensure_ascii=False, indent=2).encode()
        )
        self.rename(temp_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class CommitLog:
    """A log of numbered JSON records, each appended after its data is successfully written.

    Work without a record is uncommitted and is redone on restart. The log supports only
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def records(self, start_version: int = 0) -> list[dict]:
        """Return the records from ``start_version`` onward, oldest first."""
        return [
            self._folder.read_json(self._name(n))
            for n in range(start_version, self.count())
        ]

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        count = self.count()
        return self._folder.read_json(self._name(count - 1)) if count else {}

    def add(self, entry: dict) -> None:
        self._folder.write_json(self._name(self.count()), entry)

    def count(self) -> int:
        """Count records by exponential search, which stays fast as micro-batches accumulate."""

        def is_unused(version: int) -> bool:
            return not self._folder.exists(self._name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect(range(upper_bound), False, key=is_unused)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


class KeyValueLog:
    """A key-value store backed by a commit log of changes.

    Every 16th record is a full snapshot, so a read replays at most 16 records.
    """

    SNAPSHOT_EVERY = 16

    def __init__(self, spark: SparkSession, path: str):
        self._journal = CommitLog(spark, path)

    def read(self) -> dict | None:
        """Return the current state, or None if nothing has been written."""
        latest_version = self._journal.count() - 1
        if latest_version < 0:
            return None
        records = self._journal.records(
            latest_version - latest_version % self.SNAPSHOT_EVERY
        )
        return {key: value for changes in records for key, value in changes.items()}

    def update(self, changes: Mapping) -> None:
        snapshot = (
            self.read() if self._journal.count() % self.SNAPSHOT_EVERY == 0 else None
        )
        self._journal.add({**(snapshot or {}), **changes})
