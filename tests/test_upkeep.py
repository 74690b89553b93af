"""Tests for compaction, user erasure and quarantine replay, using synthetic events."""

import datetime
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet
import pytest

from playmart import cli
from playmart.model import ALL_TABLES, EVENTS_STAGING, SONGPLAYS, STAGING_TABLES
from playmart.operators.frames import create_local_df
from playmart.plans import etl, incremental, queries, sql, staging, star, upkeep
from playmart.sources import layout
from playmart.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import to_multiset, run_sql, to_tuples
from tests.made_up import (
    event,
    event_json,
    generate_edge_case_events,
    generate_edge_case_songs,
    make_raw_events,
)

LOADS = [generate_edge_case_events(50, seed) for seed in range(3)]
SONGS = generate_edge_case_songs(12)


def _collect_tables(warehouse, with_ids=False):
    return {
        table.name: to_multiset(
            warehouse.read(table).select(
                *(table.columns if with_ids else table.supplied_columns)
            )
        )
        for table in ALL_TABLES
    }


def _rebuild_and_collect(spark, events):
    warehouse = Warehouse.scratch(spark)
    etl.run(warehouse, made_up.history(spark, events, SONGS))
    return _collect_tables(warehouse)


def _list_data_files(warehouse):
    return set(Path(urlparse(warehouse.location).path).rglob("*.parquet"))


def _assert_file_layout(row_positions):
    buckets_by_key = defaultdict(set)
    rows_by_file = defaultdict(list)
    for row in sorted(row_positions, key=lambda row: row.row_no):
        buckets_by_key[row.hash_key].add(row.bucket_no)
        rows_by_file[row.file_no].append(row)
    assert all(len(buckets) == 1 for buckets in buckets_by_key.values())
    assert sorted(rows_by_file) == list(range(len(rows_by_file)))
    for rows in rows_by_file.values():
        assert len({(row.bucket_no, row.load_no) for row in rows}) == 1
        assert [row.row_no for row in rows] == list(range(len(rows)))
        assert rows == sorted(
            rows, key=lambda row: (row.sort_key is not None, row.sort_key or "")
        )


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with two event loads applied to the star schema and a third that is only staged."""
    warehouse.append(
        STAGING_TABLES[1], made_up.make_dataframe(spark, "song_catalog", SONGS)
    )
    for events in LOADS:
        incremental.update_star(warehouse)
        warehouse.append(
            EVENTS_STAGING, made_up.make_dataframe(spark, "app_events", events)
        )
    return warehouse


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_loads_are_bucketed_and_sorted_by_declared_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    row_positions = queries.stage_with_layout(spark, data_dir).collect()
    assert to_multiset([row[:4] for row in row_positions]) == to_multiset(
        run_sql(sql.STAGED_KEYS, data_dir)
    )
    for table in STAGING_TABLES:
        _assert_file_layout(
            [row for row in row_positions if row.table_name == table.name]
        )


def test_compaction_preserves_rows_ids_layout_and_incremental_state(
    spark, loaded, stop_before
):
    tables_before = _collect_tables(loaded, with_ids=True)
    stop_before(SONGPLAYS.name)
    with pytest.raises(InterruptedError):
        upkeep.compact(loaded)
    report = {row.table_name: row for row in upkeep.compact(loaded).collect()}
    assert _collect_tables(loaded, with_ids=True) == tables_before
    assert report["songplays"].files_after < report["songplays"].files_before
    assert not any(row.leftovers or row.changed_rows for row in report.values())
    _assert_file_layout(layout.get_row_positions(loaded, EVENTS_STAGING).collect())

    monday_plays_df = star.read_plays_for_date(loaded, datetime.date(2018, 11, 5))
    assert (
        monday_plays_df.count()
        == sum(
            row[1].date() == datetime.date(2018, 11, 5)
            for row in tables_before["songplays"]
        )
        > 0
    )
    assert len(monday_plays_df.inputFiles()) == 1 < report["songplays"].files_after

    compacted_files = _list_data_files(loaded)
    upkeep.compact(loaded)
    assert _list_data_files(loaded) == compacted_files
    incremental.update_star(loaded)
    assert _collect_tables(loaded) == _rebuild_and_collect(spark, sum(LOADS, []))
    ids = sorted(row.songplay_id for row in loaded.read(SONGPLAYS).collect())
    assert ids == list(range(len(ids)))


def test_interrupted_erasure_resumes_and_purges_users_from_all_files(
    spark, loaded, stop_before
):
    songplays_before = to_multiset(loaded.read(SONGPLAYS))
    users_df = create_local_df(spark, [("1",), ("2",), (None,)], "user_id string")
    stop_before(SONGPLAYS.name)
    with pytest.raises(InterruptedError):
        upkeep.erase_users(loaded, users_df)
    assert upkeep.erase_users(loaded, users_df) == []

    assert to_multiset(loaded.read(SONGPLAYS)) == to_multiset(
        [row for row in songplays_before if row[2] not in ("1", "2")]
    )
    for path in _list_data_files(loaded):
        rows = pyarrow.parquet.ParquetFile(path).read().to_pylist()
        assert not any(
            row.get("userid", row.get("user_id")) in ("1", "2") for row in rows
        )
    incremental.update_star(loaded)
    assert _collect_tables(loaded) == _rebuild_and_collect(
        spark, [row for row in sum(LOADS, []) if row["userid"] not in ("1", "2")]
    )


def test_erasure_reports_files_from_earlier_runs_without_deleting_them(
    spark, warehouse, tmp_path, capsys
):
    warehouse.append(
        EVENTS_STAGING, made_up.make_dataframe(spark, "app_events", [event()])
    )
    [path] = _list_data_files(warehouse)
    create_local_df(spark, [("1",)], "user_id string").write.parquet(
        str(tmp_path / "users")
    )
    assert (
        cli.main(
            ["erase", warehouse.database, "--users", str(tmp_path / "users")], spark
        )
        == 0
    )
    assert warehouse.read(EVENTS_STAGING).count() == 0
    reported_dir = (
        capsys.readouterr().out.removeprefix("still to be deleted: file:").strip()
    )
    assert path.exists() and path.is_relative_to(reported_dir)


def test_interrupted_replay_recovers_records_once_and_persists_length_limits(
    spark, warehouse, stop_before
):
    # The overlong names and the malformed line are synthetic test data.
    long_record, longer_record = (
        event_json(event(firstname="n" * length)) for length in (30, 50)
    )
    staging.load_source(
        warehouse,
        make_raw_events(
            spark,
            {"a": [event_json(event()), long_record, long_record, longer_record, "{"]},
        ),
    )
    staging.load_source(
        warehouse,
        make_raw_events(spark, {"refused": [long_record]}),
        on_error=staging.OnError.SKIP_FILE,
    )
    stop_before(EVENTS_STAGING.name)
    with pytest.raises(InterruptedError):
        staging.replay_quarantine(warehouse, EVENTS_STAGING, {"firstname": 40})
    for _ in range(2):
        staging.replay_quarantine(warehouse, EVENTS_STAGING, {"firstname": 40})
        assert to_multiset(warehouse.read(EVENTS_STAGING).select("firstname")) == {
            ("Ann",): 1,
            ("n" * 30,): 2,
        }
        quarantined_df = warehouse.read(staging.LOAD_ERRORS).select(
            "file_path", "line_no", "fault"
        )
        assert sorted(to_tuples(quarantined_df)) == [
            ("a", 4, "too_long"),
            ("a", 5, "malformed"),
            ("refused", 1, "too_long"),
        ]
    assert (
        staging.load_source(
            Warehouse(spark, warehouse.database),
            make_raw_events(spark, {"b": [long_record]}),
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="firstname"):
        staging.replay_quarantine(warehouse, EVENTS_STAGING, {"firstname": 30})
