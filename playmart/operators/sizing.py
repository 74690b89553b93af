"""Broadcast and partitioning helpers based on Spark's DataFrame size statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from playmart.session import materialize

# Input below this size rarely gets its own task: default splits and Parquet row groups are at least this large.
_MIN_SPLIT_BYTES = 4 * 2**20

# Minimum input size that justifies the overhead of a task when rows are expensive to process.
_MIN_TASK_BYTES = 2**17

# This much Parquet data expands to roughly 100 MB in a sort or a hash table.
TASK_BYTES = 8 * 2**20

# With a single partition, Spark discards the shuffle keys and runs downstream operators in that one task too.
_MIN_TASKS = 2

# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most input that one task is to read, `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows lie within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if needed to give `fits_broadcast` a reliable size estimate.

    Spark assumes an aggregate is about as large as its input, which greatly overestimates a dimension built from a log.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input is too small to use all cores; otherwise return it unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions
        > size_bytes // min(_MIN_SPLIT_BYTES, get_max_partition_bytes(df.sparkSession))
        + 1
        else df
    )


def estimate_task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the tasks needed to keep the cores busy, with at most `task_bytes` of source data per task."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if size_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return max(_MIN_TASKS, parallelism, size_bytes // task_bytes + 1)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count with input size to bound memory per task.

    An aggregation or window whose keys include these then needs no further shuffle or hash table over a whole split.
    """
    return df.repartition(estimate_task_count(df), *keys)
