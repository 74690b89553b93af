"""Entry points that run each analytics query on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, catalog, estimates, networks, sessions
from playmart.sources.dataset import read_catalog, read_events, read_history
from playmart.sources.warehouse import Warehouse


def plays_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays and listeners by day of week and hour."""
    return audience.plays_by_hour_of_week(read_history(spark, data_dir))


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and sessions by device type and level."""
    return audience.plays_by_device(read_history(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by day, month and year, plus a grand total."""
    return audience.calendar_rollup(read_history(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play count, distinct songs and artists, activity and most played artist."""
    return audience.listener_profiles(read_history(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners over trailing 1-, 7- and 28-day windows for each day."""
    return audience.active_listeners(read_history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention by cohort."""
    return audience.retention_cohorts(read_history(spark, data_dir))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free users, paid users, upgrades and downgrades per week."""
    return audience.weekly_conversion(read_events(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten songs, with their rank in the previous week."""
    return catalog.weekly_chart(read_history(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog songs, played songs and plays by release decade."""
    return catalog.plays_by_decade(read_history(spark, data_dir))


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a 10-degree grid."""
    return catalog.plays_by_origin(read_history(spark, data_dir))


def artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's catalog size, plays, listeners and play time."""
    return catalog.artist_audience(read_history(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end times, song and error counts, and entry and exit pages."""
    return sessions.session_summaries(read_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its halfway point."""
    return sessions.skip_rates(read_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return the three titles most often played next."""
    return sessions.next_songs(read_events(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the top five artists by Jaccard similarity of their sessions."""
    return networks.similar_artists(read_history(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the artist ids that resolve to the same artist through shared names."""
    return networks.identity_groups(read_catalog(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist transitions within sessions."""
    return networks.compute_artist_pagerank(read_events(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    return estimates.listeners_per_artist(read_history(spark, data_dir))


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily listener sketches and merge them to estimate distinct listeners over longer periods."""
    daily_sketches = Warehouse.scratch(spark).save(
        "daily_audience", estimates.daily_audience(read_history(spark, data_dir))
    )
    return estimates.audience_rollup(daily_sketches)


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent titles in the event log, which skew the join on title."""
    return estimates.frequent_titles(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for free and paid sessions."""
    return estimates.session_quantiles(read_events(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's row count to identify those small enough to replicate."""
    return estimates.estimate_dimension_sizes(read_history(spark, data_dir))
