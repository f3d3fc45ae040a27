"""Intermediate tables that an operator materializes in shared storage between passes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from postlytics.session import new_scratch_path
from postlytics.sources.filesystem import read_parquet

# Shuffle files are no longer needed once a table is written, and splitting a skewed join key is
# always worth a possible extra shuffle.
_WRITE_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


class Workspace:
    """A scratch directory for one operator's intermediate tables, deleted on exit.

    Writing a table truncates lineage, so losing an executor recomputes at most one pass. It
    also lets both sides of a later join use plain shuffles, whose skewed partitions adaptive
    query execution can split across tasks.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder = new_scratch_path(spark, f"{purpose}-work")
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is deleted when the workspace closes."""
        return self._store(df, f"{self._folder}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` outside the workspace so that callers can read it after cleanup."""
        return self._store(df, new_scratch_path(self._spark, self._purpose))

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        with _temporarily_enable(self._spark, _WRITE_CONF_KEYS):
            df.write.parquet(path, compression="zstd")
        return read_parquet(self._spark, df.schema, path)


@contextmanager
def _temporarily_enable(
    spark: SparkSession, settings: tuple[str, ...]
) -> Iterator[None]:
    original_values = {setting: spark.conf.get(setting) for setting in settings}
    try:
        for setting in settings:
            spark.conf.set(setting, "true")
        yield
    finally:
        for setting, value in original_values.items():
            spark.conf.set(setting, value)
