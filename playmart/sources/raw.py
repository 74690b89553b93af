"""Raw, unparsed JSON records as rows of (file_path, line_no, modified_at, body)."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart.model import EVENTS_STAGING, SONGS_STAGING
from playmart.operators.joins import lookup_join
from playmart.schema import Table
from playmart.sources.manifest import (
    list_files,
    normalize_metadata_path,
    read_file_lines,
    read_whole_files,
)
from playmart.storage import HadoopPath

_TOP_LEVEL_PATH = re.compile(r"\$\['([^']*)'\]")


def scan_lines(reader: DataStreamReader, prefix: str) -> DataFrame:
    """Stream lines from the files that land under a prefix, each with the start offset of its file split.

    Spark's file source skips empty files and names that start with `_` or `.`; a batch load includes them.
    """
    return reader.text(prefix, lineSep="\n", recursiveFileLookup=True).select(
        normalize_metadata_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("body"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def add_read_order(raw_df: DataFrame) -> DataFrame:
    """Add `read_order` to the output of `scan_lines`. Call this before any shuffle or sort.

    Input without a `split_start` column is returned unchanged.
    """
    if "split_start" not in raw_df.columns:
        return raw_df
    return raw_df.withColumn("read_order", F.monotonically_increasing_id())


def assign_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Populate `line_no` for a subset of `all_lines_df`, a complete, materialized copy of the source files' lines.

    Returns `subset_df` unchanged if `all_lines_df` has no `read_order` column.
    """
    if "read_order" not in all_lines_df.columns:
        return subset_df
    split_keys = ["file_path", "split_start"]
    splits = all_lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    joined_df = subset_df.join(
        splits.select(*split_keys, (last_line - F.col("last_read")).alias("shift")),
        split_keys,
    )
    return joined_df.withColumn("line_no", F.col("read_order") + F.col("shift")).select(
        *subset_df.columns
    )


def read_json_paths(spark: SparkSession, mapping_file: str) -> list[str]:
    """Read the JSON paths from a mapping file of the form {"jsonpaths": ["$['artist']", ...]}."""
    return json.loads(HadoopPath(spark, mapping_file).read())["jsonpaths"]


@dataclass(frozen=True)
class RawSource:
    """Raw records and their target table.

    With `json_paths`, paths map to columns by position. Otherwise, JSON keys map to columns by name.
    File-based sources also have a file `manifest` and a `read` function that loads any subset of it.
    """

    name: str
    bodies: DataFrame
    table: Table
    json_paths: Sequence[str] | None = None
    manifest: DataFrame | None = None
    read: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of_events(cls, raw_df: DataFrame, json_paths: Sequence[str]) -> RawSource:
        return cls("events", raw_df, EVENTS_STAGING, json_paths)

    @classmethod
    def of_songs(cls, raw_df: DataFrame) -> RawSource:
        return cls("songs", raw_df, SONGS_STAGING)

    @classmethod
    def of_log_files(cls, manifest: DataFrame, json_paths: Sequence[str]) -> RawSource:
        return cls(
            "events",
            read_file_lines(manifest),
            EVENTS_STAGING,
            json_paths,
            manifest,
            read_file_lines,
        )

    @classmethod
    def of_song_files(cls, manifest: DataFrame) -> RawSource:
        return cls(
            "songs",
            read_whole_files(manifest),
            SONGS_STAGING,
            None,
            manifest,
            read_whole_files,
        )

    @property
    def keys(self) -> list[str | None]:
        """The top-level JSON key for each path, or None if the path is not of the form $['key']."""
        if self.json_paths is None:
            return self.table.columns
        return [
            match and match[1]
            for match in map(_TOP_LEVEL_PATH.fullmatch, self.json_paths)
        ]

    def with_bodies(self, raw_df: DataFrame) -> RawSource:
        return replace(self, bodies=raw_df, manifest=None)

    def without_files(self, excluded_files: DataFrame) -> RawSource:
        """Return a copy that excludes the given files by `file_path`. With a manifest, they are never opened."""
        if self.manifest is None:
            return self.with_bodies(
                lookup_join(self.bodies, excluded_files, ["file_path"], "anti")
            )
        remaining_files = self.manifest.join(excluded_files, "file_path", "anti")
        return replace(
            self, bodies=self.read(remaining_files), manifest=remaining_files
        )


class Delivery(NamedTuple):
    """Raw input from the app: activity logs as JSON Lines, and one JSON file per song."""

    events: RawSource
    songs: RawSource

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        event_prefix: str,
        song_prefix: str,
        json_paths: Sequence[str],
    ) -> Delivery:
        """Create a dataset from the files under the event and song prefixes, which may be globs."""
        return cls(
            RawSource.of_log_files(list_files(spark, event_prefix), json_paths),
            RawSource.of_song_files(list_files(spark, song_prefix)),
        )
