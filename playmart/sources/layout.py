"""Inspect the physical layout of tables and write read-optimized copies.

Every write follows its table's declared layout (see `Table.store`). The copies add native Spark bucketing or a global
sort, at the cost of a shuffle. Each copy is a new table whose name must not already exist in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import create_local_df
from playmart.schema import PARTITION_COLUMN, Table
from playmart.sources.warehouse import PIECE, Warehouse

# Spark appends the bucket ID to the name of each bucket file: part-00000-<uuid>_00003.c000.snappy.parquet.
_BUCKET_IN_FILE_NAME = r"_(\d+)\."


def store_bucketed(
    warehouse: Warehouse, table: Table, rows: DataFrame, buckets: int | None = None
) -> None:
    """Write a table bucketed by its hash key, with each file sorted by its sort key.

    The catalog records the bucketing, so later aggregations and joins on the key need no shuffle. Defaults to
    one bucket per core. To mitigate skew, rows are range-partitioned by bucket and sort key, so a hot key's
    bucket is written by many tasks rather than one. The input partition ID breaks any remaining ties.
    """
    buckets = buckets or max(2, warehouse.spark.sparkContext.defaultParallelism)
    bucketed_df = table.conform(rows).withColumns(
        {
            "_bucket": F.pmod(F.hash(table.hash_key), F.lit(buckets)),
            "_split": F.spark_partition_id(),
        }
    )
    repartitioned_df = bucketed_df.repartitionByRange(
        "_bucket", table.sort_key or table.hash_key, "_split"
    )
    writer = repartitioned_df.select(*table.columns).write.bucketBy(
        buckets, table.hash_key
    )
    if table.sort_key:
        writer = writer.sortBy(table.sort_key)
    warehouse.create_database()
    writer.saveAsTable(warehouse.qualified(table), format="parquet")


def store_sorted(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Write a globally sorted table with one sort key range per file, so that key lookups can skip other files.

    The remaining columns act as tiebreakers, which lets a hot key span multiple files.
    """
    sort_columns = [
        table.sort_key,
        *(name for name in table.columns if name != table.sort_key),
    ]
    warehouse.create_database()
    table.conform(rows).orderBy(*sort_columns).write.saveAsTable(
        warehouse.qualified(table), format="parquet"
    )


def read_table_copy(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.spark.table(warehouse.qualified(table))


def get_row_positions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each staging row's hash and sort keys, 1-based load number, and 0-based bucket, file and row numbers."""
    file_groups = warehouse.pieces(table)
    load_numbers = {load: i for i, load in enumerate(warehouse.loads(table), 1)}
    df = warehouse.read_files(table, file_groups).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    files = df.select(PIECE, "file_name").distinct()
    file_counts = dict(files.groupBy(PIECE).count().collect())
    file_offset = 0
    group_metadata = []
    for group in file_groups:
        group_metadata.append(
            (group.number, min(map(load_numbers.get, group.loads)), file_offset)
        )
        file_offset += file_counts.get(group.number, 0)
    files = files.join(
        create_local_df(
            warehouse.spark, group_metadata, f"{PIECE} int, load_no int, first_file int"
        ),
        PIECE,
    )
    file_no = (
        F.col("first_file")
        + F.row_number().over(Window.partitionBy(PIECE).orderBy("file_name"))
        - 1
    )
    return df.join(files.withColumn("file_no", file_no), [PIECE, "file_name"]).select(
        "load_no",
        F.col(table.hash_key).alias("hash_key"),
        F.col(table.sort_key).alias("sort_key"),
        F.col(PARTITION_COLUMN).cast("int").alias("bucket_no"),
        "file_no",
        F.col("row_index").alias("row_no"),
    )


def count_rows_by_bucket(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count a bucketed table's rows by `key_value` and the `bucket_no` parsed from their file names."""
    keys_df = read_table_copy(warehouse, table).select(
        F.col(table.hash_key).alias("key_value"),
        F.col("_metadata.file_name").alias("file_name"),
    )
    bucket = (
        F.regexp_extract("file_name", _BUCKET_IN_FILE_NAME, 1)
        .cast("int")
        .alias("bucket_no")
    )
    counts_per_file = keys_df.groupBy("key_value", "file_name").count()
    return counts_per_file.groupBy("key_value", bucket).agg(
        F.sum("count").alias("row_count")
    )
