"""Tests that streaming results match batch results regardless of arrival order or mid-batch failures."""

import datetime
import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from playmart import cli
from playmart.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from playmart.model import EVENTS_STAGING, SONGPLAYS, TIME
from playmart.plans.dimensions import CURRENT_USERS
from playmart.plans.sql import UNNUMBERED_SONGPLAYS
from playmart.plans.staging import LOAD_ERRORS, load_source
from playmart.sources.dataset import read_catalog
from playmart.sources.manifest import list_files
from playmart.sources.raw import RawSource
from playmart.streaming import boards, feeds, spells, sql
from playmart.streaming.runner import StreamJob, file_stream
from tests.comparing import assert_matches_sql, to_tuples
from tests.made_up import (
    EVENT_PATHS,
    MONDAY_MS,
    make_arrow_table,
    event,
    make_dataframe,
    song,
    write_files,
)

# Maps each streaming job factory to its target table, the equivalent batch SQL, and whether it needs the song catalog.
FEEDS = {
    feeds.songplays_feed: (SONGPLAYS, UNNUMBERED_SONGPLAYS, True),
    feeds.time_feed: (TIME, sql.STREAM_DIM_TIME, True),
    feeds.users_feed: (CURRENT_USERS, sql.STREAM_USERS_UPSERT, False),
    feeds.unique_events_feed: (feeds.UNIQUE_EVENTS, sql.STREAM_DEDUPE_EVENTS, False),
    boards.hourly_plays_feed: (boards.HOURLY_PLAYS, sql.STREAM_HOURLY_PLAYS, True),
    boards.location_board_feed: (
        boards.LOCATION_LEADERBOARD,
        sql.STREAM_TOP_SONG_PER_LOCATION,
        True,
    ),
    spells.spells_feed: (spells.LISTENING_SESSIONS, sql.STREAM_LISTENING_SPELLS, False),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def events(spark, inbox):
    """Return a streaming DataFrame that reads one file per micro-batch from the inbox directory."""
    return (
        file_stream(spark, batch_bytes=1)
        .schema(EVENTS_STAGING.schema)
        .parquet(str(inbox))
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_stream_matches_batch_after_failures_and_replays(
    spark, warehouse, odd_dir, events, inbox, checkpoint, stop_before, feed
):
    table, expected_sql, needs_catalog = FEEDS[feed]
    job = feed(warehouse, events, *[read_catalog(spark, odd_dir)] * needs_catalog)
    event_log = pyarrow.parquet.read_table(f"{odd_dir}/app_events.parquet")

    pyarrow.parquet.write_table(event_log[:200], inbox / "1.parquet")
    job.catch_up(checkpoint)

    pyarrow.parquet.write_table(event_log[200:400], inbox / "2.parquet")
    stop_before(table.name)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(checkpoint)

    def apply_then_fail(batch_df, load_id):
        job.apply_batch(batch_df, load_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        StreamJob(job.stream, apply_then_fail).catch_up(checkpoint)

    pyarrow.parquet.write_table(event_log[400:], inbox / "3.parquet")
    job.catch_up(checkpoint)

    result_df = warehouse.read(table)
    assert_matches_sql(
        result_df.drop("songplay_id", "last_item", "first_ms", "last_ms"),
        expected_sql,
        odd_dir,
    )
    if table.identity:
        assert sorted(row[0] for row in to_tuples(result_df)) == list(
            range(result_df.count())
        )


def test_late_event_merges_two_sessions_across_week_boundary(
    warehouse, events, inbox, checkpoint
):
    midnight = MONDAY_MS - 10 * HOUR_MS
    half_hour = 30 * MINUTE_MS
    job = spells.spells_feed(warehouse, events)
    batches = [
        [midnight - half_hour, midnight + half_hour, midnight + 2 * half_hour + 1],
        [None],
        [midnight],
    ]
    session_counts = []
    for batch_index, timestamps in enumerate(batches):
        batch = make_arrow_table("app_events", [event(ts=ts) for ts in timestamps])
        pyarrow.parquet.write_table(batch, inbox / f"{batch_index}.parquet")
        job.catch_up(checkpoint)
        session_counts.append(warehouse.read(spells.LISTENING_SESSIONS).count())
    assert session_counts == [3, 3, 2]
    first_session = min(to_tuples(warehouse.read(spells.LISTENING_SESSIONS)))
    assert first_session[1:5] == (
        datetime.datetime(2018, 11, 4, 23, 30),
        datetime.datetime(2018, 11, 5, 0, 30),
        3,
        3,
    )


def _process_batches(job, inbox, checkpoint, *batches):
    for rows in batches:
        pyarrow.parquet.write_table(
            make_arrow_table("app_events", rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job.catch_up(checkpoint)


def test_late_event_merges_into_multi_day_session(warehouse, events, inbox, checkpoint):
    session_events = [
        event(ts=ts) for ts in range(MONDAY_MS, MONDAY_MS + 9 * DAY_MS, 30 * MINUTE_MS)
    ]
    _process_batches(
        spells.spells_feed(warehouse, events),
        inbox,
        checkpoint,
        session_events[:5] + session_events[6:],
        [session_events[5]],
    )
    assert [
        row.events for row in warehouse.read(spells.LISTENING_SESSIONS).collect()
    ] == [len(session_events)]


def test_out_of_range_timestamps_are_not_merged_into_one_session(
    warehouse, events, inbox, checkpoint
):
    timestamps = [-(2**63), 10**15, 10**15 + 1, 10**16, 2**63 - 1]
    _process_batches(
        spells.spells_feed(warehouse, events),
        inbox,
        checkpoint,
        [event(ts=ts) for ts in timestamps],
    )
    event_counts_df = (
        warehouse.read(spells.LISTENING_SESSIONS).orderBy("first_ms").select("events")
    )
    assert to_tuples(event_counts_df) == [(1,), (2,), (1,), (1,)]


@pytest.mark.parametrize(
    ("feed", "pieces_read", "pieces_replaced"),
    [
        (spells.spells_feed, 1, 1),
        (feeds.unique_events_feed, 1, 0),
        (boards.location_board_feed, 1, 0),
        (feeds.users_feed, 0, 0),
    ],
)
def test_very_late_event_reads_and_rewrites_only_affected_partitions(
    spark, warehouse, events, inbox, checkpoint, feed, pieces_read, pieces_replaced
):
    table, _, needs_catalog = FEEDS[feed]
    job = feed(
        warehouse,
        events,
        *[make_dataframe(spark, "song_catalog", [song()])] * needs_catalog,
    )
    weekly_events = [
        event(ts=MONDAY_MS + n * WEEK_MS, userid=str(n % 5), location=f"town {n}")
        for n in range(20)
    ]
    _process_batches(job, inbox, checkpoint, weekly_events)

    # Corrupt every file outside the late event's partitions so that any unnecessary read fails.
    tables = [table, boards.LOCATION_TITLE_PLAYS] if needs_catalog else [table]
    oldest_event_df = make_dataframe(
        spark, "app_events", [weekly_events[0]]
    ).selectExpr("*", "ts AS first_ms", "ts AS last_ms")
    affected_partitions = tables[-1].sections_of(oldest_event_df) - {"all"}
    pieces_before = {
        piece for target_table in tables for piece in warehouse.pieces(target_table)
    }
    for piece in pieces_before:
        for path in (
            Path(urlparse(piece.folder).path).glob("*.parquet")
            if piece.section not in affected_partitions
            else ()
        ):
            path.write_bytes(bytes(path.stat().st_size))
    _process_batches(job, inbox, checkpoint, [weekly_events[0] | {"ts": MONDAY_MS + 1}])

    assert (
        sum(piece.section in affected_partitions for piece in pieces_before)
        == pieces_read
    )
    assert (
        len(
            pieces_before
            - {
                piece
                for target_table in tables
                for piece in warehouse.pieces(target_table)
            }
        )
        == pieces_replaced
    )


def test_log_files_are_staged_on_arrival(
    spark, warehouse, tmp_path, inbox, checkpoint, stop_before
):
    write_files(tmp_path, {"paths.json": json.dumps({"jsonpaths": EVENT_PATHS})})
    command = [
        "stream",
        warehouse.database,
        "--events",
        str(inbox),
        "--checkpoint",
        checkpoint,
    ]
    command += ["--mapping", str(tmp_path / "paths.json")]

    write_files(inbox, {"loaded +before.json": '{"ts":0}'})
    load_source(
        warehouse, RawSource.of_log_files(list_files(spark, str(inbox)), EVENT_PATHS)
    )
    write_files(
        inbox, {"01/a.json": '{"ts":1}\n\n{"ts":\r1}\n', "_late.json": '{"ts":3}'}
    )
    cli.main(command, spark)
    # The truncated line is synthetic test data.
    write_files(inbox, {"02/b.json": '{"ts":2}\n{"ts":'})
    stop_before(EVENTS_STAGING.name)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        cli.main(command, spark)
    cli.main(command, spark)

    assert sorted(row.ts for row in warehouse.read(EVENTS_STAGING).collect()) == [
        0,
        1,
        1,
        2,
        3,
    ]
    assert to_tuples(
        warehouse.read(LOAD_ERRORS).select("line_no", "fault", "body")
    ) == [(2, "malformed", '{"ts":')]
