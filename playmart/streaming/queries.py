"""Streaming queries that each replay all available input from a dataset directory into a new scratch database."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.model import EVENTS_STAGING, SONGPLAYS, TIME
from playmart.plans.dimensions import CURRENT_USERS
from playmart.schema import Table
from playmart.session import new_scratch_path
from playmart.sources.dataset import read_catalog, read_event_paths, stream_table
from playmart.sources.raw import RawSource
from playmart.sources.warehouse import Warehouse
from playmart.streaming import boards, feeds, spells
from playmart.streaming.runner import StreamJob


def _replay_stream(
    spark: SparkSession,
    table: Table,
    job_factory: Callable[..., StreamJob],
    *inputs: object,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    job_factory(warehouse, *inputs).catch_up(new_scratch_path(spark, "stream"))
    return warehouse.read(table)


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw logs into staging as they arrive, quarantining invalid records."""
    source = RawSource.of_events(
        stream_table(spark, data_dir, "event_lines"), read_event_paths(spark, data_dir)
    )
    return _replay_stream(spark, EVENTS_STAGING, feeds.staging_feed, source)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by joining streamed events to the stored song catalog."""
    return _replay_stream(
        spark,
        SONGPLAYS,
        feeds.songplays_feed,
        stream_table(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a time dimension row for each new second with a play."""
    return _replay_stream(
        spark,
        TIME,
        feeds.time_feed,
        stream_table(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each user."""
    return _replay_stream(
        spark, CURRENT_USERS, feeds.users_feed, stream_table(spark, data_dir)
    ).drop("last_item")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within and across micro-batches."""
    return _replay_stream(
        spark,
        feeds.UNIQUE_EVENTS,
        feeds.unique_events_feed,
        stream_table(spark, data_dir),
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play counts and playing time per hour and level."""
    inputs = stream_table(spark, data_dir), read_catalog(spark, data_dir)
    return _replay_stream(spark, boards.HOURLY_PLAYS, boards.hourly_plays_feed, *inputs)


def stream_top_song_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each location's most played title."""
    inputs = stream_table(spark, data_dir), read_catalog(spark, data_dir)
    return _replay_stream(
        spark, boards.LOCATION_LEADERBOARD, boards.location_board_feed, *inputs
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    sessions = _replay_stream(
        spark,
        spells.LISTENING_SESSIONS,
        spells.spells_feed,
        stream_table(spark, data_dir),
    )
    return sessions.drop("first_ms", "last_ms")
