"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns; `columns` maps each new name to the old one."""
    return df.select(*columns.values()).toDF(*columns)


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once.

    Spark inlines a column's expression into every filter on it, but cannot push those filters through a generator.
    """
    return df.withColumns(dict(columns)).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def count_by_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per distinct key as `count_col`. Nulls are grouped together."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def aggregate_per_column(
    df: DataFrame, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per `column_name` with its aggregates, all computed in a single pass."""
    results = [
        F.struct(F.lit(name).alias("column_name"), *aggregates)
        for name, aggregates in measures.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Like `union_all`, with each DataFrame's mapping key in a leading column named `label_col`."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def row_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count for each `table_name`, including 0 for empty tables."""
    return union_with_label(
        "table_name",
        {table: count_by_key(df, [], count_col) for table, df in tables.items()},
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
