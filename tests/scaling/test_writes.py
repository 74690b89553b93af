"""Scaling tests for table writes and surrogate key assignment on synthetic rows."""

import threading
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from playmart.plans.inserts import insert, rejected_rows
from playmart.schema import Field, Table, text
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse
from tests.comparing import to_tuples

VISITS = Table(
    "visits",
    (Field("key", "bigint"), Field("at", "timestamp", required=True), text("page", 3)),
    identity="key",
    sort_key="at",
)
WRITE_SETTINGS = (
    "spark.sql.parquet.outputTimestampType",
    "spark.sql.files.maxPartitionBytes",
)


def _files(df):
    return [pyarrow.parquet.ParquetFile(urlparse(uri).path) for uri in df.inputFiles()]


def _make_visits(spark):
    return spark.range(1000, numPartitions=1).selectExpr(
        "timestamp_seconds(id) AS at", "'top' AS page"
    )


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    for key in WRITE_SETTINGS:
        session.conf.unset(key)
    return session


def test_large_sorted_write_is_split_across_tasks(spark, stages_of, tmp_path):
    digests_df = spark.range(600_000, numPartitions=12).selectExpr(
        "id", "sha2(string(id), 256) AS name"
    )
    digests_df.write.parquet(str(tmp_path / "rows"), compression="none")
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", "1")
    table = Table(
        "names",
        (Field("id", "bigint"), Field("name", "string")),
        hash_key="id",
        sort_key="name",
    )
    with stages_of() as stages:
        table.store(
            isolated_session.read.parquet(str(tmp_path / "rows")),
            str(tmp_path / "stored"),
        )
    [write_stage] = [stage for stage in stages if stage.outputRecords()]
    assert write_stage.outputRecords() == 600_000
    assert write_stage.numTasks() >= 3


def test_strings_and_timestamps_use_efficient_parquet_encodings(plain_session):
    [parquet_file] = _files(
        insert(Warehouse.scratch(plain_session), VISITS, _make_visits(plain_session))
    )
    _, at_column, page_column = map(parquet_file.metadata.row_group(0).column, range(3))
    assert (
        at_column.physical_type,
        page_column.has_dictionary_page,
        page_column.compression,
    ) == ("INT64", False, "ZSTD")
    assert at_column.statistics.has_min_max and page_column.statistics.has_min_max


def test_write_respects_explicit_session_parquet_config(plain_session):
    plain_session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    plain_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    [parquet_file] = _files(
        insert(Warehouse.scratch(plain_session), VISITS, _make_visits(plain_session))
    )
    at_column = parquet_file.metadata.row_group(0).column(1)
    assert (at_column.physical_type, at_column.compression) == ("INT96", "GZIP")


def test_config_is_restored_only_after_all_concurrent_writes_finish_or_fail(
    plain_session, monkeypatch, tmp_path
):
    visits_df = _make_visits(plain_session)
    original_write = DataFrameWriter.parquet
    table = Table.like("visits", visits_df)
    start_barrier = threading.Barrier(2, timeout=60)
    first_write_done = threading.Event()

    def write_in_order(writer, path):
        start_barrier.wait()
        if "second" in path:
            first_write_done.wait(60)
        original_write(writer, path)

    def run_failing_write():
        with pytest.raises(PySparkException):
            table.store(visits_df.selectExpr("page", "page"), str(tmp_path / "first"))
        first_write_done.set()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_in_order)
    run_concurrently(
        plain_session,
        run_failing_write,
        lambda: table.store(visits_df, str(tmp_path / "second")),
    )
    [parquet_file] = _files(plain_session.read.parquet(str(tmp_path / "second")))
    assert parquet_file.metadata.row_group(0).column(0).physical_type == "INT64"
    assert [plain_session.conf.get(key, None) for key in WRITE_SETTINGS] == [None, None]


@pytest.mark.parametrize("sort_key", ["at", "page", "key", None])
def test_interleaved_rejected_rows_leave_no_surrogate_key_gaps(
    spark, warehouse, configure, sort_key
):
    configure({"spark.sql.files.maxRecordsPerFile": "25000"})
    table = Table(VISITS.name, VISITS.fields, identity="key", sort_key=sort_key)
    visits_df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 10 = 0, NULL, timestamp_seconds(45000 - id)) AS at",
        "CASE id % 10 WHEN 1 THEN 'long' WHEN 2 THEN NULL ELSE 'äöü' END AS page",
    )
    inserted_df = insert(warehouse, table, visits_df)
    keys, source_ids = zip(
        *to_tuples(inserted_df.selectExpr("key", "45000 - unix_seconds(at)")),
        strict=True,
    )
    assert sorted(keys) == list(range(72_000))
    assert sorted(source_ids) == [n for n in range(90_000) if n % 10 > 1]
    rejection_counts_df = (
        rejected_rows(warehouse, table)
        .groupBy("missing_column", "overlong_column")
        .count()
    )
    assert set(to_tuples(rejection_counts_df)) == {
        ("at", None, 9000),
        (None, "page", 9000),
    }
