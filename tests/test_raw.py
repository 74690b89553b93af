import gzip
import json
from collections import defaultdict

import pytest

from playmart.plans import queries, staging
from playmart.session import materialize
from playmart.sources.dataset import read_event_paths, read_table
from playmart.sources.manifest import list_files, read_file_lines, read_whole_files
from playmart.sources.raw import (
    Delivery,
    RawSource,
    assign_line_numbers,
    read_json_paths,
)
from tests.comparing import to_multiset
from tests.made_up import EVENT_PATHS, write_files


def read_lines(spark, prefix):
    return read_file_lines(list_files(spark, prefix))


def read_files(spark, prefix):
    return read_whole_files(list_files(spark, prefix))


def _collect_lines_by_filename(bodies_df):
    materialized_df = materialize(bodies_df)
    numbered_rows = assign_line_numbers(materialized_df, materialized_df).collect()
    return sorted(
        (row.file_path.rpartition("/")[2], row.line_no, row.body)
        for row in numbered_rows
    )


def test_reads_lines_from_nested_and_compressed_files(spark, tmp_path):
    write_files(tmp_path, {"a.json": "1\n\n3", "2019/month=01/b.json": "x\r\ny\r\n"})
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(b"z\n"))
    assert _collect_lines_by_filename(read_lines(spark, str(tmp_path))) == [
        ("a.json", 1, "1"),
        ("a.json", 2, ""),
        ("a.json", 3, "3"),
        ("b.json", 1, "x"),
        ("b.json", 2, "y"),
        ("c.json.gz", 1, "z"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    prefix = write_files(
        tmp_path, {name: "\n".join(map(str, range(1, 2001))) for name in ("a", "b")}
    )
    assert read_lines(spark, prefix).rdd.getNumPartitions() > 10
    assert _collect_lines_by_filename(read_lines(spark, prefix)) == [
        (name, n, str(n)) for name in "ab" for n in range(1, 2001)
    ]


def test_song_file_is_read_as_single_record(spark, tmp_path):
    prefix = write_files(
        tmp_path, {"A/B/C/one.json": '{\n "title": "Tidé"\n}\n', "two.json": "{}"}
    )
    assert _collect_lines_by_filename(read_files(spark, prefix)) == [
        ("one.json", 1, '{\n "title": "Tidé"\n}\n'),
        ("two.json", 1, "{}"),
    ]


@pytest.mark.parametrize("read", [read_lines, read_files])
def test_skips_only_known_marker_files(spark, tmp_path, read):
    data_files = {
        "C/_b.json": "1",
        "_B/c.json": "2",
        ".d/.e f+%.json": "3",
        "empty.json": "",
        "cr.json": '{"a":\r1}',
    }
    marker_files = {
        "_SUCCESS": "",
        "C/._b.json.crc": "x",
        "_temporary/0/part.json": "x",
    }
    prefix = write_files(tmp_path / "a prefix", data_files | marker_files)
    assert _collect_lines_by_filename(read(spark, prefix)) == sorted(
        (name.rpartition("/")[2], 1, body) for name, body in data_files.items()
    )


def test_list_files_accepts_glob_or_single_file_and_rejects_missing_path(
    spark, tmp_path
):
    prefix = write_files(
        tmp_path, {"01/a.json": "1", "02/b.json": "2", "10/c.json": "3"}
    )
    assert list_files(spark, f"file://{prefix}/0*").count() == 2
    assert (
        list_files(spark, f"{prefix}/10/c.json").first().file_path
        == f"{prefix}/10/c.json"
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{prefix}/nowhere")


def test_loaded_files_are_not_reopened(spark, warehouse, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"{}"))
    staging.load_source(
        warehouse, RawSource.of_song_files(list_files(spark, str(tmp_path)))
    )
    # Corrupt the loaded file so that any attempt to read it again fails.
    prefix = write_files(tmp_path, {"a.json.gz": "not gzip", "b.json": "{}"})
    source = RawSource.of_song_files(list_files(spark, prefix))
    assert _collect_lines_by_filename(
        staging.exclude_loaded_files(warehouse, source).bodies
    ) == [("b.json", 1, "{}")]


def test_staging_from_files_matches_staging_from_tables(
    spark, warehouse, small_dir, tmp_path
):
    files = defaultdict(
        str,
        {
            row.file_path: row.body
            for row in read_table(spark, small_dir, "song_files").collect()
        },
    )
    for row in sorted(read_table(spark, small_dir, "event_lines").collect()):
        files[row.file_path] += f"{row.body}\n"
    raw_dir = write_files(tmp_path, files)
    raw_dataset = Delivery.from_folders(
        spark, f"{raw_dir}/logs", f"{raw_dir}/songs", read_event_paths(spark, small_dir)
    )
    assert to_multiset(staging.stage_delivery(warehouse, raw_dataset)) == to_multiset(
        queries.stage_sources(spark, small_dir)
    )


def test_reads_json_paths_from_mapping_file(spark, tmp_path):
    write_files(
        tmp_path, {"paths.json": json.dumps({"jsonpaths": EVENT_PATHS}, indent=2)}
    )
    assert read_json_paths(spark, str(tmp_path / "paths.json")) == EVENT_PATHS
