"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playmart.storage import OwnedDirectory

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Set within a `scratch_scope`. Stored in the session config so that the scope's threads and streams also see it.
_SCOPE_SETTING = "playmart.scratch"

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads write accepted and rejected rows in one pass; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the INT96 default, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default of 4 MB would give a task only 32 song files, of a few hundred bytes each.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_run_folder_lock = threading.Lock()
_run_folders: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def session_builder(app_name: str = "playmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and catalog are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used as scratch storage shared by all executors.

    Falls back to a temporary folder only in local mode, where no other machine needs access.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return this run's subfolder of the shared folder. It is created on first use and removed at process exit."""
    with _run_folder_lock:
        if spark.sparkContext not in _run_folders:
            run_dir = OwnedDirectory(spark, get_shared_folder(spark), "playmart")
            atexit.register(_remove_if_reachable, run_dir)
            _run_folders[spark.sparkContext] = run_dir.path
        return _run_folders[spark.sparkContext]


def _remove_if_reachable(folder: OwnedDirectory) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    return spark.conf.get(_SCOPE_SETTING, None) or get_run_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the current `scratch_scope`, or with the run if there is none."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder for intermediate files and remove it on exit."""
    scratch_dir = OwnedDirectory(spark, _get_scratch_root(spark), prefix)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, the scratch files backing all results that the session creates within the block.

    In a long-lived session, wrap each query in a scope, together with the action that consumes its result.
    """
    with scratch_folder(spark, "scope") as folder, configured(
        spark, {_SCOPE_SETTING: folder}
    ):
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and replaces Spark's size
    estimate with the actual size. Pass a `scratch_folder` if the copy need not outlive the job.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], in_turn: bool = False
) -> list[T]:
    """Run independent jobs concurrently to make use of idle cores.

    Waits for all jobs, then returns their results in order or raises the first failure. With `in_turn`,
    jobs run sequentially and stop at the first failure.
    """
    if in_turn:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
