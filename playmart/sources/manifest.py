"""List and read all files under a prefix, on the executors.

Spark's built-in readers skip empty files and names that start with `_` or `.`, and they keep the full file listing on
the driver. A load must account for every file, and there is one per song, so the listing is kept in a DataFrame (the
manifest) instead. Tasks open the files through pyarrow, which supports local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import create_local_df, union_all
from playmart.operators.sizing import get_max_partition_bytes
from playmart.session import materialize
from playmart.storage import HadoopPath
from playmart.tasks import Batches, map_batches

# Non-data paths created by writers: success markers, checksums, and temporary or streaming metadata folders.
_MARKER_PATTERN = re.compile(
    r"/(?:_SUCCESS|\.[^/]*\.crc)\Z|/(?:_temporary|_spark_metadata)(?:/|\Z)"
)

_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|lz4|zst)\z"

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**15
_ROWS_PER_BATCH = 10_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_BODY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "body": pa.binary(),
        "split_start": pa.int64(),
        "read_order": pa.int64(),
    }
)


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Recursively list the files under a prefix or glob as a manifest of (file_path, modified_at, size).

    Folders are listed breadth-first until there is at least one per core; each task then lists its own recursively.
    """
    roots = [(normalize_path(path),) for path in HadoopPath(spark, prefix).matches()]
    if not roots:
        raise FileNotFoundError(prefix)
    num_cores = spark.sparkContext.defaultParallelism
    files_by_level = []
    folders = create_local_df(spark, roots, "file_path string")
    num_folders = len(roots)
    while num_folders:
        schema = "file_path string, modified_at timestamp, size long, is_folder boolean"
        repartitioned_df = folders.repartition(min(num_folders, num_cores))
        entries = materialize(
            map_batches(
                repartitioned_df,
                _list_folders,
                schema,
                to_the_bottom=num_folders >= num_cores,
            )
        )
        files_by_level.append(entries.filter("NOT is_folder").drop("is_folder"))
        folders = entries.filter("is_folder").select("file_path")
        num_folders = folders.count()
    return union_all(files_by_level)


def normalize_path(uri: str) -> str:
    """Normalize a fully qualified path to the manifest's path format."""
    return re.sub(r"\Afile:/+", "/", uri)


def normalize_metadata_path(uri: Column) -> Column:
    """Normalize a path from Spark's `_metadata` column to the manifest's path format."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"\Afile:/+", "/"
    )


def read_whole_files(manifest: DataFrame) -> DataFrame:
    """Read each listed file as one row of (file_path, modified_at, body, line_no), with many files per task."""
    raw_df = _read(
        manifest.select("*", F.lit(0).alias("start"), F.col("size").alias("length")),
        by_line=False,
    )
    return raw_df.select(
        "file_path", "modified_at", "body", F.lit(1).cast("bigint").alias("line_no")
    )


def read_file_lines(manifest: DataFrame) -> DataFrame:
    """Read the listed files as one row per line. LF is the only separator, and an empty file yields one blank line.

    Large files are split across tasks, and a task cannot know how many lines precede its split. `line_no` is therefore
    left null; a load derives it later from `split_start` and `read_order`, only for the few lines that it rejects.
    """
    max_split_bytes = get_max_partition_bytes(manifest.sparkSession)
    size = F.greatest("size", F.lit(1))
    length = F.when(
        F.col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN), size
    ).otherwise(F.least(size, F.lit(max_split_bytes)))
    start_offsets = F.explode(F.sequence(F.lit(0), size - 1, length))
    splits = manifest.select("*", start_offsets.alias("start"), length.alias("length"))
    return _read(splits, by_line=True).withColumn("line_no", F.lit(None).cast("bigint"))


def _read(splits: DataFrame, by_line: bool) -> DataFrame:
    spark = splits.sparkSession
    num_splits, cost_bytes = splits.agg(
        F.count("*"), F.sum(F.col("length") + _FILE_OPEN_COST_BYTES)
    ).first()
    num_tasks = max(
        1,
        min(
            num_splits,
            max(
                spark.sparkContext.defaultParallelism,
                (cost_bytes or 0) // get_max_partition_bytes(spark),
            ),
        ),
    )
    schema = "file_path string, modified_at timestamp, body binary, split_start long, read_order long"
    raw_df = map_batches(
        splits.repartition(num_tasks), _read_splits, schema, by_line=by_line
    )
    return raw_df.withColumn("body", F.col("body").cast("string"))


@cache
def _file_system(base_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for `scheme://authority` and its root path prefix, such as a bucket name."""
    file_system, root = fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", base_uri) + "/"
    )
    return file_system, root.rstrip("/")


def resolve_filesystem(file_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a manifest path to a file system and a path within it."""
    base_uri = re.match(r"(?:[\w+.-]+://[^/]*)?", file_path)[0]
    file_system, root = _file_system(base_uri)
    return file_system, root + file_path.removeprefix(base_uri)


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _list_folders(batches: Batches, to_the_bottom: bool) -> Batches:
    def list_entries(uri: str) -> Iterator[tuple]:
        file_system, path = resolve_filesystem(uri)
        path_info = file_system.get_file_info(path)
        selector = fs.FileSelector(path, recursive=to_the_bottom)
        for entry in (
            [path_info] if path_info.is_file else file_system.get_file_info(selector)
        ):
            relative_path = entry.path.removeprefix(path)
            is_pending_folder = (
                entry.type == fs.FileType.Directory and not to_the_bottom
            )
            if (entry.is_file or is_pending_folder) and not _MARKER_PATTERN.search(
                relative_path or f"/{entry.base_name}"
            ):
                yield uri + relative_path, entry.mtime, entry.size, is_pending_folder

    uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
    return _to_record_batches(
        (entry for uri in uris for entry in list_entries(uri)), _ENTRY_SCHEMA
    )


def _read_splits(batches: Batches, by_line: bool) -> Batches:
    rows = (
        (split["file_path"], split["modified_at"], body, split["start"], read_order)
        for batch in batches
        for split in batch.to_pylist()
        for read_order, body in enumerate(_read_bodies(split, by_line))
    )
    return _to_record_batches(rows, _BODY_SCHEMA)


def _read_bodies(split: dict, by_line: bool) -> Iterator[bytes]:
    """Yield the whole file or, with `by_line`, each line that starts within the split."""
    file_system, path = resolve_filesystem(split["file_path"])
    start, length = split["start"], split["length"]
    is_whole_file = length >= split["size"]
    raw_stream = (
        file_system.open_input_stream(path)
        if is_whole_file
        else file_system.open_input_file(path)
    )
    with io.BufferedReader(raw_stream, 2**20 if by_line else 2**13) as stream:
        if not by_line:
            yield stream.read()
            return
        offset = start
        if start:
            raw_stream.seek(start - 1)
            offset += len(stream.readline()) - 1
        while (is_whole_file or offset < start + length) and (
            line := stream.readline()
        ):
            yield line.removeprefix(b"" if offset else b"\xef\xbb\xbf").removesuffix(
                b"\n"
            ).removesuffix(b"\r")
            offset += len(line)
        if offset == 0:
            yield b""
