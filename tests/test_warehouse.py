import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.model import EVENTS_STAGING, SONGS
from playmart.operators.frames import create_local_df
from playmart.plans import queries, sql
from playmart.schema import Field, Table, text
from playmart.session import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from playmart.sources import changelogs, layout
from playmart.sources.dataset import read_catalog, read_events
from playmart.sources.warehouse import Warehouse
from tests.comparing import to_multiset, run_sql, to_tuples

NUMBERS = Table("numbers", (Field("id", "bigint"),))
LATEST = Table("latest", NUMBERS.fields)
DAILY = Table(
    "daily",
    (Field("day", "date"), Field("id", "bigint")),
    section_by=lambda: F.col("day"),
)
TOTALS = Table(
    "totals", (Field("id", "bigint"), Field("total", "bigint", merge="sum(total)"))
)


def _files(df):
    return sorted(urlparse(uri).path for uri in df.inputFiles())


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in ("a", "b", "a"):
        warehouse.append(NUMBERS, spark.range(2), load_id)
    assert sorted(to_tuples(warehouse.read(NUMBERS))) == [(0,), (0,), (1,), (1,)]


def test_failed_write_leaves_no_rows(spark, warehouse):
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        "assert_true(id != 99) IS NULL"
    )
    with pytest.raises(PySparkException):
        warehouse.append(NUMBERS, failing_df, "a")
    assert spark.table(warehouse.qualified(NUMBERS)).count() == 0
    assert warehouse.append(NUMBERS, spark.range(3), "a").count() == 3


def test_uncommitted_files_are_not_visible_to_readers(spark, warehouse, stop_before):
    stop_before(NUMBERS.name)
    with pytest.raises(InterruptedError):
        warehouse.append(NUMBERS, spark.range(5))
    assert spark.table(warehouse.qualified(NUMBERS)).count() == 0


def test_catalog_exposes_schema_and_constraints_and_rejects_direct_inserts(
    spark, warehouse
):
    table = Table("people", (text("name", 3),))
    warehouse.create(table)
    assert spark.table(warehouse.qualified(table)).columns == ["name"]
    assert ("playmart.limits", '{"name": 3}') in to_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(table)}")
    )
    with pytest.raises(PySparkException, match="EXPECT_TABLE_NOT_VIEW"):
        spark.sql(f"INSERT INTO {warehouse.qualified(table)} VALUES ('Anna')")


def test_replace_can_read_target_table_and_retains_one_previous_version(
    spark, warehouse
):
    warehouse.replace(LATEST, spark.range(1))
    versions = [
        warehouse.replace(LATEST, warehouse.read(LATEST).selectExpr("id + 1 AS id"))
        for _ in range(3)
    ]
    assert [to_tuples(version) for version in versions[1:]] == [[(2,)], [(3,)]]
    assert spark.table(f"{warehouse.database}.latest_files").count() == 2


def test_replace_retains_versions_from_other_runs(spark, warehouse):
    warehouse.replace(LATEST, spark.range(1), "earlier")
    later_run = Warehouse(spark, warehouse.database)
    for _ in range(3):
        later_run.replace(LATEST, spark.range(5))
    assert (
        spark.table(f"{warehouse.database}.latest_files").filter("piece = 0").count()
        == 1
    )


def test_interrupted_replace_preserves_existing_data(spark, warehouse, stop_before):
    warehouse.replace(LATEST, spark.range(1))
    stop_before(LATEST.name)
    with pytest.raises(InterruptedError):
        warehouse.replace(LATEST, spark.range(5))
    assert to_tuples(warehouse.read(LATEST)) == [(0,)]


def test_replace_overwrites_only_specified_partitions(spark, warehouse):
    day1, day2, day3 = (datetime.date(2019, 1, day) for day in (1, 2, 3))
    warehouse.replace(
        DAILY, create_local_df(spark, [(day1, 1), (day2, 1), (day3, 1)], DAILY.schema)
    )
    warehouse.replace(
        DAILY, create_local_df(spark, [(day2, 2)], DAILY.schema), sections=[str(day2)]
    )
    assert sorted(to_tuples(warehouse.read(DAILY))) == [(day1, 1), (day2, 2), (day3, 1)]
    warehouse.replace(
        DAILY,
        create_local_df(spark, [(day3, 3)], DAILY.schema),
        sections=[str(day2), str(day3)],
    )
    assert sorted(to_tuples(spark.table(warehouse.qualified(DAILY)))) == [
        (day1, 1),
        (day3, 3),
    ]


def test_changelog_is_compacted_without_rewriting_large_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(changelogs, "LOOSE_WRITES", 3)
    changelogs.append_changes(
        warehouse, TOTALS, spark.range(50_000).withColumn("total", F.lit(1))
    )
    [base_piece] = warehouse.pieces(TOTALS)
    for load_id in "abcdeab":
        changelogs.append_changes(
            warehouse, TOTALS, spark.sql("SELECT 7 AS id, 1 AS total"), load_id
        )
    assert base_piece in warehouse.pieces(TOTALS) and len(warehouse.pieces(TOTALS)) <= 3
    assert to_tuples(spark.table(warehouse.qualified(TOTALS)).filter("total > 1")) == [
        (7, 6)
    ]


@pytest.mark.parametrize("table", [NUMBERS, LATEST])
def test_drop_deletes_data_and_is_idempotent(spark, tmp_path, table):
    warehouse = Warehouse(spark, f"dropping_{table.name}", str(tmp_path / "it's here"))
    for _ in range(2):
        (warehouse.replace if table is LATEST else warehouse.append)(
            table, spark.range(3)
        )
    assert warehouse.read(table).count() == (3 if table is LATEST else 6)
    assert list(tmp_path.glob("it's here/**/*.parquet"))
    warehouse.drop(table)
    warehouse.drop(table)
    assert not warehouse.exists(table)
    assert not list(tmp_path.rglob("*.parquet"))


def test_rejects_invalid_database_name_and_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a`; b")
    with pytest.raises(ValueError, match="load id"):
        warehouse.append(NUMBERS, spark.range(1), "a/b")


def test_scratch_folder_deletes_only_its_own_directory(spark):
    with scratch_folder(spark, "outer") as outer:
        with scratch_folder(spark, "inner") as inner:
            spark.range(1).write.parquet(f"{inner}/rows")
        assert Path(urlparse(outer).path).exists()
        assert not Path(urlparse(inner).path).exists()


def test_scratch_scope_deletes_materialized_files_on_exit(spark):
    with scratch_scope(spark):
        files = _files(materialize(spark.range(5)))
        assert all(Path(path).exists() for path in files)
    assert files and not any(Path(path).exists() for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_bucketed_files_are_sorted_and_group_by_avoids_shuffle(
    spark, warehouse, odd_dir
):
    events_df = read_events(spark, odd_dir)
    layout.store_bucketed(warehouse, EVENTS_STAGING, events_df, buckets=4)
    bucketed_df = layout.read_table_copy(warehouse, EVENTS_STAGING)
    assert to_multiset(bucketed_df) == to_multiset(events_df)
    assert (
        "Exchange"
        not in bucketed_df.groupBy("userid")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    for path in _files(bucketed_df):
        artists = pyarrow.parquet.read_table(path)["artist"].to_pylist()
        assert artists == sorted(artists, key=lambda name: (name is not None, name))


def test_sorted_files_contain_consecutive_key_ranges(
    spark, warehouse, configure, odd_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    layout.store_sorted(warehouse, SONGS, read_catalog(spark, odd_dir))
    files = _files(layout.read_table_copy(warehouse, SONGS))
    ids = [
        key
        for path in files
        for key in pyarrow.parquet.read_table(path)["song_id"].to_pylist()
    ]
    assert len(files) > 1
    assert ids == sorted(ids, key=lambda key: (key is not None, key))


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_each_hash_key_maps_to_one_bucket(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.layout_hash_key(spark, data_dir)
    assert to_multiset(result_df.drop("bucket_no")) == to_multiset(
        run_sql(sql.ROWS_PER_HASH_KEY, data_dir)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_rows_are_ordered_by_sort_key_within_each_file(
    spark, request, configure, folder
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = request.getfixturevalue(folder)
    row_positions = sorted(
        queries.layout_sort_key(spark, data_dir).collect(),
        key=lambda row: (row.file_no, row.row_no),
    )
    assert to_multiset([row[:2] for row in row_positions]) == to_multiset(
        run_sql(sql.SORT_KEYS, data_dir)
    )
    for table_name, file_no in {(row.table_name, row.file_no) for row in row_positions}:
        rows = [
            row
            for row in row_positions
            if (row.table_name, row.file_no) == (table_name, file_no)
        ]
        assert [row.row_no for row in rows] == list(range(len(rows)))
        assert rows == sorted(
            rows, key=lambda row: (row.sort_key is not None, row.sort_key or "")
        )
