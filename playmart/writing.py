"""Parquet writer and write settings for table data files."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sizing import get_max_partition_bytes
from playmart.session import configured

# Each task sorts its entire input partition, and this much input expands to a few hundred MB of rows. Row groups are
# not splittable, so they are capped at the same size to keep that bound for downstream writes that read these files.
TARGET_PARTITION_BYTES = 16 * 2**20

# Applied only when not already set on the session.
_DEFAULT_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Dictionary encoding hashes and compares every string byte by byte. zstd level 1 removes the same redundancy faster.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": TARGET_PARTITION_BYTES,
}

_settings_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_settings_restore_stacks: dict[SparkSession, ExitStack] = {}


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply session-only write settings. The last concurrent write to finish restores the originals."""
    with _settings_lock:
        if not _active_write_counts[spark]:
            settings = {
                key: spark.conf.get(key, value)
                for key, value in _DEFAULT_WRITE_SETTINGS.items()
            }
            settings["spark.sql.files.maxPartitionBytes"] = str(
                min(get_max_partition_bytes(spark), TARGET_PARTITION_BYTES)
            )
            _settings_restore_stacks[spark] = ExitStack()
            _settings_restore_stacks[spark].enter_context(configured(spark, settings))
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                _settings_restore_stacks.pop(spark).close()


def write_files(
    df: DataFrame, path: str, partition_columns: Sequence[str] = ()
) -> None:
    """Write a DataFrame to `path` as Parquet, optionally partitioned by the given columns."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    with _write_settings(df.sparkSession):
        writer = df.write.options(compression=codec, **_PARQUET_OPTIONS)
        (
            writer.mode("append").partitionBy(*partition_columns)
            if partition_columns
            else writer
        ).parquet(path)
