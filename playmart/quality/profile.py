"""Column-level profiling for any flat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import create_local_df, count_by_key


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty-string and distinct counts, top value frequency and maximum string length.

    All metrics are exact. The table is scanned once, and only each task's distinct values are shuffled.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    as_strings = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted = as_strings.unpivot([], None, "column_name", "value")
    # Add a zero-count null row per column so that every column appears in the result even if the table is empty.
    placeholders = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, cells bigint",
    )
    value = F.col("value")

    def frequency_if(condition: Column) -> Column:
        return F.when(condition, F.col("cells")).otherwise(0)

    return (
        count_by_key(unpivoted, ["column_name", "value"], "cells")
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(frequency_if(value.isNull())).alias("null_rows"),
            F.sum(frequency_if(value == "")).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(frequency_if(value.isNotNull())).alias("top_value_rows"),
            F.max(
                F.when(F.col("column_name").isin(*string_cols), F.length(value))
            ).alias("max_length"),
        )
    )
