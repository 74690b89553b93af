"""Gapless row numbers without a global sort.

Once written to Parquet, each row is identified by its file and row index, which are stable across task retries.
Adding the row count of all preceding files to that index gives a global row number without shuffling the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import count_by_key

# Up to this many files, as in most micro-batches, offsets are inlined in the query plan to save a scan and a join.
MAX_INLINED_FILES = 32

# Each file's entry takes about 120 bytes, so this caps the broadcast at about 120 MB.
MAX_BROADCAST_FILES = 1_000_000

# Spark names its files part-00000-..., so a prefix of this length splits them into at most 1000 groups.
_SHELF_WIDTH = len("part-000")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `file_no`, `row_no` within the file and the global `position`, all zero-based and gapless.

    `df` must be a scan of Parquet files that Spark wrote to one directory. It may omit only each file's trailing rows.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS row_no"
    )
    files = count_by_key(indexed, ["_file"], "_rows")
    if len(df._jdf.inputFiles()) <= MAX_INLINED_FILES:
        offsets, _ = _build_offset_lookup(files, "_file")
        indexed = indexed.withColumns(
            {"file_no": offsets[0].cast("int"), "_first": offsets[1]}
        )
    else:
        indexed = indexed.join(_compute_file_offsets(files), "_file")
    return indexed.select(
        *df.columns,
        "file_no",
        "row_no",
        (F.col("_first") + F.col("row_no")).alias("position"),
    )


def _build_offset_lookup(files: DataFrame, key: str) -> tuple[Column, int]:
    """Return a lookup from a low-cardinality key to its (file offset, row offset), and the total file count."""
    # The dummy entry gives the map its type when there are no files.
    entries = [F.lit(""), F.expr("array(0L, 0L)")]
    file_count = 0
    row_count = 0
    for value, group_files, group_rows in sorted(
        files.groupBy(key).agg(F.count("*"), F.sum("_rows")).collect()
    ):
        entries += [F.lit(value), F.expr(f"array({file_count}L, {row_count}L)")]
        file_count = file_count + group_files
        row_count = row_count + group_rows
    return F.create_map(*entries)[F.col(key)], file_count


def _compute_file_offsets(files: DataFrame) -> DataFrame:
    """Compute each file's number and row offset. Only totals per file name prefix are collected to the driver."""
    files = files.withColumn("_shelf", F.left("_file", F.lit(_SHELF_WIDTH)))
    prefix_offsets, file_count = _build_offset_lookup(files, "_shelf")
    prefix_window = Window.partitionBy("_shelf").orderBy("_file")
    offsets = files.select(
        "_file",
        (prefix_offsets[0] + F.row_number().over(prefix_window) - 1)
        .cast("int")
        .alias("file_no"),
        (prefix_offsets[1] + F.sum("_rows").over(prefix_window) - F.col("_rows")).alias(
            "_first"
        ),
    )
    return F.broadcast(offsets) if file_count <= MAX_BROADCAST_FILES else offsets


def with_identity(df: DataFrame, name: str, seed: int = 0, step: int = 1) -> DataFrame:
    """Prepend an identity column `name` to a Parquet scan, with the unique values seed, seed + step, and so on."""
    return with_file_position(df).select(
        (F.col("position") * step + seed).alias(name), *df.columns
    )
