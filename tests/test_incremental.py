"""Tests for incremental jobs: each must match a full rebuild, be safe to interrupt, and be idempotent."""

import datetime

import pytest

from playmart.functions.dates import DAY_MS
from playmart.model import ALL_TABLES, SONGPLAYS, TIME
from playmart.plans import daily, dimensions, etl, incremental
from playmart.sources.raw import Delivery
from playmart.sources.records import get_valid_records
from playmart.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import to_multiset, to_tuples
from tests.made_up import (
    MONDAY_MS,
    event,
    event_json,
    generate_edge_case_events,
    generate_edge_case_songs,
    make_raw_events,
    make_raw_songs,
    song,
)

OLD_EVENTS = generate_edge_case_events(60)
NEW_EVENTS = generate_edge_case_events(40, seed=2)
OLD_SONGS = generate_edge_case_songs(12)
NEW_SONGS = generate_edge_case_songs(12, seed=2)


def _collect_tables(warehouse):
    return {
        table.name: to_multiset(warehouse.read(table).select(*table.supplied_columns))
        for table in ALL_TABLES
    }


@pytest.fixture(scope="module")
def delivery(spark):
    song_files = {f"{index}.json": row for index, row in enumerate(NEW_SONGS)}
    return Delivery(
        make_raw_events(spark, {"log.json": [*map(event_json, NEW_EVENTS)]}),
        make_raw_songs(spark, song_files),
    )


@pytest.fixture(scope="module")
def rebuilt(spark):
    warehouse = Warehouse.scratch(spark)
    etl.run(
        warehouse,
        made_up.history(spark, OLD_EVENTS + NEW_EVENTS, OLD_SONGS + NEW_SONGS),
    )
    return _collect_tables(warehouse)


@pytest.mark.parametrize("stopped_at", [None, "songs_staging", "songplays", "time"])
def test_ingesting_delivery_twice_matches_full_rebuild(
    spark, warehouse, delivery, rebuilt, stop_before, stopped_at
):
    etl.run(warehouse, made_up.history(spark, OLD_EVENTS, OLD_SONGS))
    initial_fact_rows = to_multiset(warehouse.read(SONGPLAYS))
    if stopped_at:
        stop_before(stopped_at)
        with pytest.raises(InterruptedError):
            incremental.ingest_delivery(warehouse, delivery)
    else:
        incremental.ingest_delivery(warehouse, delivery)
    incremental.ingest_delivery(warehouse, delivery)

    fact_rows = to_multiset(warehouse.read(SONGPLAYS))
    assert _collect_tables(warehouse) == rebuilt
    assert initial_fact_rows < fact_rows
    assert sorted(row[0] for row in fact_rows.elements()) == list(
        range(fact_rows.total())
    )


def test_update_includes_rows_staged_during_and_after_resumed_run(
    spark, warehouse, rebuilt
):
    history = made_up.history(spark, OLD_EVENTS, OLD_SONGS)
    etl.resume_run(warehouse, history, "first", until=SONGPLAYS)
    etl.stage(warehouse, made_up.history(spark, NEW_EVENTS, []))
    etl.resume_run(warehouse, history, "first")
    etl.stage(warehouse, made_up.history(spark, [], NEW_SONGS))
    incremental.update_star(warehouse)
    assert _collect_tables(warehouse) == rebuilt


def test_update_completes_interrupted_initial_build(
    spark, warehouse, delivery, rebuilt, stop_before
):
    stop_before(TIME.name)
    with pytest.raises(InterruptedError):
        etl.run(warehouse, made_up.history(spark, OLD_EVENTS, OLD_SONGS))
    incremental.ingest_delivery(warehouse, delivery)
    assert _collect_tables(warehouse) == rebuilt


def test_reset_clears_file_load_history(warehouse, delivery):
    incremental.ingest_delivery(warehouse, delivery)
    initial_tables = _collect_tables(warehouse)
    etl.reset(warehouse)
    incremental.ingest_delivery(warehouse, delivery)
    assert _collect_tables(warehouse) == initial_tables


def test_backfill_loads_only_unmatched_events_and_is_idempotent(spark, warehouse):
    etl.run(
        warehouse,
        made_up.history(
            spark, [event(), event(song="Late", ts=MONDAY_MS + 1000)], [song()]
        ),
    )
    late_songs = make_raw_songs(
        spark,
        {"a.json": song(song_id="SO2", title="Late"), "b.json": song(song_id="SO3")},
    )
    for _ in range(2):
        incremental.backfill_catalog(warehouse, late_songs)
        assert sorted(
            to_tuples(warehouse.read(SONGPLAYS).select("songplay_id", "song_id"))
        ) == [(0, "SO1"), (1, "SO2")]
        assert warehouse.read(TIME).count() == 2


def test_merge_users_ignores_late_and_duplicate_events(spark, warehouse):
    newest_event = event(level="free", iteminsession=2)
    stale_event = event(level="paid", iteminsession=1)
    for batch in (
        [newest_event],
        [stale_event],
        [stale_event, newest_event],
        [event(ts=None)],
    ):
        users_df = dimensions.merge_users(
            warehouse,
            dimensions.extract_user_records(
                made_up.make_dataframe(spark, "app_events", batch)
            ),
        )
        assert to_tuples(users_df) == [("1", "Ann", None, "F", "free", MONDAY_MS, 2)]


def test_upsert_songs_overwrites_all_attributes(spark, warehouse):
    catalog_df = made_up.make_dataframe(
        spark, "song_catalog", [song(year=1999), song(song_id="SO2")]
    )
    dimensions.init_current_songs(warehouse, catalog_df)
    raw_songs = make_raw_songs(
        spark, {"a.json": song(title="Earlier"), "b.json": song(title="Later")}
    )
    for _ in range(2):
        merged_df = dimensions.upsert_songs(warehouse, get_valid_records(raw_songs))
        assert sorted(to_tuples(merged_df)) == [
            ("SO1", "Later", "AR1", None, None),
            ("SO2", "Tide", "AR1", None, None),
        ]


def test_refresh_overwrites_only_affected_date_partitions(spark, warehouse):
    events = [event(), event(ts=MONDAY_MS + DAY_MS)]
    daily.refresh_daily_plays(warehouse, made_up.history(spark, events, [song()]))
    unaffected_files = {
        path
        for path in warehouse.read(daily.DAILY_PLAYS).inputFiles()
        if "2018-11-06" in path
    }

    new_events = [event(), event(userid="2")]
    for _ in range(2):
        history = made_up.history(spark, events + new_events, [song()])
        daily.refresh_daily_plays(
            warehouse, history, made_up.make_dataframe(spark, "app_events", new_events)
        )
        summary_df = warehouse.read(daily.DAILY_PLAYS)
        assert sorted(to_tuples(summary_df)) == [
            (datetime.date(2018, 11, 5), 2, 2),
            (datetime.date(2018, 11, 6), 1, 1),
        ]
        assert set() < unaffected_files < set(summary_df.inputFiles())
