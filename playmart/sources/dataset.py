"""Readers for a dataset directory: five Parquet tables holding the staged history and the next raw batch.

`app_events` and `song_catalog` have the schemas of the two staging tables. `event_lines` and `song_files`
hold raw payloads, and `event_paths` maps event JSON paths to columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.model import EVENTS_STAGING, SONGS_STAGING
from playmart.sources.raw import Delivery, RawSource
from playmart.streaming.runner import file_stream

SCHEMAS = {
    "app_events": EVENTS_STAGING.schema,
    "song_catalog": SONGS_STAGING.schema,
    "event_lines": "file_path string, line_no bigint, modified_at timestamp, body string",
    "song_files": "file_path string, modified_at timestamp, body string",
    "event_paths": "path_no bigint, json_path string",
}


class History(NamedTuple):
    """Staged events and the staged song catalog."""

    events: DataFrame
    catalog: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str = "app_events"
) -> DataFrame:
    # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def read_history(spark: SparkSession, data_dir: str) -> History:
    return History(read_events(spark, data_dir), read_catalog(spark, data_dir))


def read_event_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the event JSON paths in column order. This config table has one row per column, so is safe to collect."""
    return [
        row.json_path
        for row in sorted(read_table(spark, data_dir, "event_paths").collect())
    ]


def read_raw_events(spark: SparkSession, data_dir: str) -> RawSource:
    return RawSource.of_events(
        read_table(spark, data_dir, "event_lines"), read_event_paths(spark, data_dir)
    )


def read_raw_songs(spark: SparkSession, data_dir: str) -> RawSource:
    files = read_table(spark, data_dir, "song_files")
    return RawSource.of_songs(files.withColumn("line_no", F.lit(1).cast("bigint")))


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(read_raw_events(spark, data_dir), read_raw_songs(spark, data_dir))
