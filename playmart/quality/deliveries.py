"""Data quality audits to run on raw JSON before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.json_values import is_blank
from playmart.functions.text import folders_of
from playmart.operators.frames import aggregate_per_column
from playmart.sources.raw import RawSource
from playmart.sources.records import raw_value, parse_json_members, parse_typed_columns


def folder_inventory(source: RawSource) -> DataFrame:
    """Return recursive file, record and byte counts and the latest modification time for every folder."""
    file_stats = source.bodies.groupBy("file_path").agg(
        F.count_if(~is_blank(F.col("body"))).alias("records"),
        F.sum(F.octet_length("body")).alias("body_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    exploded = file_stats.select(
        "*", F.posexplode(folders_of(F.col("file_path"))).alias("above", "folder")
    )
    return exploded.groupBy("folder", (F.col("above") + 1).alias("depth")).agg(
        F.count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("body_bytes").alias("body_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def key_drift(source: RawSource) -> DataFrame:
    """Report schema drift: each top-level JSON key, when it first appeared and whether it maps to a column."""
    exploded = parse_json_members(source.bodies).withColumn(
        "json_key", F.explode(F.array_distinct(F.map_keys("members")))
    )
    key_stats = exploded.groupBy("json_key").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("members")[F.col("json_key")].isNull()).alias("null_values"),
        F.min("modified_at").alias("first_seen"),
    )
    return key_stats.withColumn(
        "mapped",
        F.col("json_key").isin(*(key for key in source.keys if key is not None)),
    )


def length_violations(source: RawSource) -> DataFrame:
    """Count the raw values that exceed each string column's length limit, and report the maximum length."""
    metrics = {
        name: [
            F.lit(limit).alias("max_allowed"),
            F.count(name).alias("filled_values"),
            F.count_if(F.col(name) > limit).alias("too_long"),
            F.max(name).alias("longest"),
        ]
        for name, limit in source.table.limits.items()
    }
    return aggregate_per_column(
        parse_typed_columns(source).select(
            *(F.length(name).alias(name) for name in metrics)
        ),
        metrics,
    )


def coercion_failures(source: RawSource) -> DataFrame:
    """Count the non-null raw values and the successful and failed casts for each numeric column."""
    metrics = {
        field.name: [
            F.lit(field.data_type).alias("data_type"),
            F.count(raw_value(field.name)).alias("filled_values"),
            F.count(field.name).alias("converted_values"),
        ]
        for field in source.table.fields
        if not field.is_text
    }
    counts = aggregate_per_column(parse_typed_columns(source), metrics)
    return counts.withColumn(
        "bad_values", F.col("filled_values") - F.col("converted_values")
    )
