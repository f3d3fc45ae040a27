"""Upserts on plain Parquet, for deployments without a transactional table format."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from postlytics.sources.filesystem import Folder, CommitLog, read_parquet
from postlytics.sources.schemas import TEXT, record

RUNS_PER_COMPACTION = 8
_SMALL_RUN_BYTES = 64 << 10
_RANGE_BITS = 6
_SOURCES_SCHEMA = record(source=TEXT)


class MergedTable:
    """A merge-on-read table that commits each batch atomically.

    ``combine`` reduces rows of the table's ``schema`` to one per key. It must be associative and
    commutative, as it is reapplied to its own output. A merge writes only the combined batch, as
    a new *run*, and then a commit log entry listing the active runs; a failure before the commit
    leaves the table unchanged. Reads combine the runs. Size-tiered compaction merges eight runs
    of similar size into one, so a row is rewritten about once per eightfold growth of the table.

    Runs are sorted by ``sorted_by``, an integer or whole-second timestamp key column, which
    enables data skipping through Parquet statistics. Files are never deleted, so older
    snapshots remain readable; see ``superseded_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._journal = CommitLog(spark, f"{path}/journal")
        self._schema = schema
        self._combine = combine
        self._sorted_by = sorted_by

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered by a predicate on the key."""
        df = self._read(self._runs(), "rows", self._schema)
        return self._combined(df if predicate is None else df.filter(predicate))

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        """Read up to a few dozen key ranges that tightly cover the batch's ``sorted_by`` values."""
        if not self._runs():
            return self.read()
        key = col(self._sorted_by)
        key_type = self._schema[self._sorted_by].dataType
        keys_df = batch_df.select(key.cast("long").alias("n")).dropna()
        low, high = keys_df.selectExpr(
            "coalesce(min(n), 0)", "coalesce(max(n), 0)"
        ).first()
        shift = max((high - low).bit_length() - _RANGE_BITS, 0)
        ranges = (
            keys_df.groupBy(shiftright("n", shift))
            .agg(F.min("n"), F.max("n"))
            .collect()
        )
        predicates = (
            key.between(lit(a).cast(key_type), lit(b).cast(key_type))
            for _, a, b in ranges
        )
        return self.read(reduce(or_, predicates, lit(False)))

    def merge(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        sources: DataFrame | None = None,
    ) -> None:
        """Merge ``df`` into the table.

        Streaming callers pass ``batch_id`` so that a batch replayed after a restart is skipped.
        ``sources``, a single-column DataFrame of names, is committed atomically with the rows.
        """
        state = self._journal.latest() or {"runs": {}, "batch_id": -1}
        if batch_id is not None:
            if batch_id <= state["batch_id"]:
                return
            state["batch_id"] = batch_id
        runs = state["runs"]
        runs |= self._write(self._combined(df), sources)
        self._journal.add(state)
        while runs_to_compact := _select_runs_to_compact(runs):
            runs |= self._compacted(runs_to_compact)
            for run in runs_to_compact:
                del runs[run]
            self._journal.add(state)

    def merged_sources(self) -> DataFrame:
        """Return the ``source`` names committed by all merges so far."""
        return self._sources(self._runs())

    def superseded_folders(self) -> list[str]:
        """List the run folders replaced by compaction, which a retention job may remove."""
        snapshots = [set(entry["runs"]) for entry in self._journal.records()]
        superseded_runs = set().union(*snapshots).difference(*snapshots[-1:])
        return sorted(f"{self._data.path}/{run}" for run in superseded_runs)

    def _runs(self) -> dict[str, int]:
        return self._journal.latest().get("runs", {})

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self._schema.names)

    def _read(
        self, runs: Iterable[str], subfolder: str, schema: StructType
    ) -> DataFrame:
        paths = (f"{self._data.path}/{run}/{subfolder}" for run in runs)
        return read_parquet(self._spark, schema, *paths)

    def _sources(self, runs: Iterable[str]) -> DataFrame:
        return self._read(self._having_sources(runs), "sources", _SOURCES_SCHEMA)

    def _having_sources(self, runs: Iterable[str]) -> list[str]:
        return [run for run in runs if self._data.exists(f"{run}/sources")]

    def _compacted(self, runs: list[str]) -> dict[str, int]:
        df = self._combined(self._read(runs, "rows", self._schema))
        df = df.repartitionByRange(self._sorted_by) if self._sorted_by else df
        sources = self._sources(runs).distinct() if self._having_sources(runs) else None
        return self._write(df, sources)

    def _write(self, df: DataFrame, sources: DataFrame | None) -> dict[str, int]:
        """Write a new run and return its name with its size in bytes."""
        run = uuid.uuid4().hex
        df = df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
        df.write.parquet(f"{self._data.path}/{run}/rows")
        if sources is not None:
            sources.toDF(*_SOURCES_SCHEMA.names).write.parquet(
                f"{self._data.path}/{run}/sources"
            )
        return {run: self._data.size(run)}


def _select_runs_to_compact(runs: dict[str, int]) -> list[str]:
    size_tiers = {
        run: int(math.log(max(size / _SMALL_RUN_BYTES, 1), RUNS_PER_COMPACTION))
        for run, size in runs.items()
    }
    ((target_tier, count),) = Counter(size_tiers.values()).most_common(1)
    return [
        run
        for run in runs
        if size_tiers[run] == target_tier and count >= RUNS_PER_COMPACTION
    ]


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*totals)

    return combine
