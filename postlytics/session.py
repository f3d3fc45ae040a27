"""Spark session helpers and shared storage for intermediate data."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.filesystem import read_parquet

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Keep this low: each open Parquet writer holds buffers that cannot spill to disk.
OPEN_FILES_PER_TASK = 8

_writing_sessions = []
_writing_lock = threading.Lock()


def build_session(app_name: str = "postlytics") -> SparkSession:
    """Return a session for the CLI. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster without it is
    refused, because data on one machine's disk would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    shared_dir = configured_dir or current_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="postlytics-")
    shared_dir = shared_dir.rstrip("/")
    if not current_dir or urlsplit(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir if configured_dir else sc.getCheckpointDir() or shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so downstream steps survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch path and read it back."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes skip the per-task sort.

    A task falls back to sorting its remaining rows once it reaches ``OPEN_FILES_PER_TASK``
    output partitions. The config is session-scoped, so it stays set until the last overlapping
    context exits. A value set by the caller is left unchanged.
    """
    java_session = spark._jsparkSession
    with _writing_lock:
        owns_conf = (
            java_session in _writing_sessions
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
            _writing_sessions.append(java_session)
    try:
        yield
    finally:
        if owns_conf:
            with _writing_lock:
                _writing_sessions.remove(java_session)
                if java_session not in _writing_sessions:
                    spark.conf.unset(OPEN_FILES_SETTING)


def built_once(build: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an expression builder per SparkContext to avoid repeating hundreds of JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
