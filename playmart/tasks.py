"""Helpers for running Python tasks, for the few steps that Spark's built-in operators cannot express."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.session import get_run_folder
from playmart.storage import HadoopPath

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parent
_ship_lock = threading.Lock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that do not have it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{get_run_folder(spark)}/{_PACKAGE_DIR.name}.zip"
        HadoopPath(spark, zip_path).write_new(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)


def get_small_batch_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that caps Arrow batches at 2 MB, unless the session already sets a limit.

    Spark's default 10,000 rows can be tens of megabytes of documents, which both the JVM and Python copy off-heap.
    """
    return {
        BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, None) or str(2**21)
    }


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, batch_func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Apply `batch_func(batches, **kwargs)` to each partition."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from batch_func(batches, **kwargs)
        release_memory()

    return df.mapInArrow(process_partition, schema)
