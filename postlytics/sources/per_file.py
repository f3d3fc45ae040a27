"""Datasets partitioned by source dump file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlytics.session import unsorted_writes
from postlytics.sources.filesystem import Folder, KeyValueLog, escape_glob, read_parquet
from postlytics.sources.schemas import TEXT, record, merge_schemas

_PARTITION_PREFIX = "file_name="
_EMPTY_MARKER = "_EMPTY"


def _decode_partition_name(partition: str) -> str:
    """Decode the value in a Spark partition folder name; the default partition maps to ``""``."""
    encoded = partition.removeprefix(_PARTITION_PREFIX)
    return "" if encoded == "__HIVE_DEFAULT_PARTITION__" else unquote(encoded)


class PerFileStore:
    """A dataset partitioned by ``file_name``, so each file can be replaced or read independently.

    Operations on a subset of files never scan other partitions. A version log records which
    version of each input file has been fully written. The presence of rows cannot show that: an
    interrupted job leaves partial output, and an empty input produces none.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        **read_options: str,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._versions = KeyValueLog(spark, f"{path}/_journal")
        self._schema = schema
        self._format = file_format
        self._read_options = {"basePath": self._folder.path, **read_options}

    def file_names(self) -> list[str]:
        """Return the names of files with non-empty partitions, in code-point order."""
        empty_folders = {
            marker.split("/")[0]
            for marker in self._folder.names(f"{_PARTITION_PREFIX}*/{_EMPTY_MARKER}")
        }
        return sorted(
            name
            for name, folder in self._partitions().items()
            if folder not in empty_folders
        )

    def read(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or those of ``file_names`` without listing or opening other partitions."""
        partitions = self._partitions()
        selected = (
            partitions.keys()
            if file_names is None
            else partitions.keys() & set(file_names)
        )
        folders = sorted(partitions[name] for name in selected)
        # Declare file_name so that partition type inference does not parse "0012" as a number.
        schema = merge_schemas(
            self._schema or self._stored_schema(folders), record(file_name=TEXT)
        )
        if not selected:
            return read_parquet(self._spark, schema)
        if len(selected) == len(partitions):
            paths = [self._folder.path]
        else:
            paths = [f"{self._folder.path}/{folder}" for folder in folders]
        df = self._spark.read.load(
            [escape_glob(path) for path in paths],
            self._format,
            schema,
            **self._read_options,
        )
        return df.fillna({"file_name": ""}) if "" in selected else df

    def replace(self, df: DataFrame, file_names: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        Existing partitions listed in ``file_names`` are truncated if ``df`` has no rows for them.
        All other partitions are left unchanged.
        """
        partitions = self._partitions()
        target_folders = [
            partitions[name] for name in partitions.keys() & set(file_names)
        ]
        previous_parts = {folder: self._parts(folder) for folder in target_folders}
        self._overwrite(df, self._folder.path, "dynamic")
        for folder, parts in previous_parts.items():
            if self._parts(folder) == parts:
                empty_df = read_parquet(self._spark, df.schema)
                self._overwrite(empty_df, f"{self._folder.path}/{folder}", "static")
                self._folder.write_bytes(f"{folder}/{_EMPTY_MARKER}", b"")

    def complete_versions(self) -> dict[str, str] | None:
        """Return the version of each file marked complete, or None if no job ever finished."""
        versions = self._versions.read()
        return versions and {
            name: version for name, version in versions.items() if version
        }

    def mark_complete(self, versions: Mapping[str, str]) -> None:
        self._versions.update(versions)

    def mark_unfinished(self, file_names: Iterable[str]) -> None:
        """Clear the completion status of files before a rewrite, in case it is interrupted."""
        self._versions.update(dict.fromkeys(file_names))

    def _partitions(self) -> dict[str, str]:
        return {
            _decode_partition_name(folder): folder
            for folder in self._folder.names(f"{_PARTITION_PREFIX}*")
        }

    def _parts(self, folder: str) -> list[str]:
        """List one partition's part files, whose names are unique to each write."""
        return self._folder.names(f"{escape_glob(folder)}/part-*")

    def _overwrite(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.format(self._format).partitionBy("file_name")
        with unsorted_writes(df.sparkSession):
            writer.option("partitionOverwriteMode", mode).save(path, mode="overwrite")

    def _stored_schema(self, folders: list[str]) -> StructType:
        part = next((part for folder in folders for part in self._parts(folder)), None)
        if part is None:
            return record()
        path = escape_glob(f"{self._folder.path}/{part}")
        return self._spark.read.load(path, self._format).schema
