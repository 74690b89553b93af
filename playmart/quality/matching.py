"""Audits of the title join: events that are dropped, duplicated or attributed to the wrong artist.

Both sides are aggregated before joining, so the audits measure join fan-out without materializing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.operators.frames import filter_not_null, project, count_by_key
from playmart.operators.fuzzy import edit_distance_join
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import first_per_group
from playmart.plans.events import event_date, null_if_guest
from playmart.sources.dataset import History


def audit_daily_matches(history: History) -> DataFrame:
    """Count total, matched and ambiguous events and wrong-artist matches for each UTC date."""
    catalog = project(
        filter_not_null(history.catalog, "title"),
        {"song": "title", "artist": "artist_name"},
    )
    by_artist = count_by_key(catalog, ["song", "artist"], "own")
    by_title = catalog.groupBy("song").agg(
        F.count("*").alias("matches"), F.count("artist").alias("named")
    )
    event_counts = history.events.groupBy(
        event_date().alias("event_date"), "song", "artist"
    ).agg(F.count("*").alias("rows"))
    matched = lookup_join(
        event_counts, by_title, ["song"], "left", profile=history.events
    )
    matched = lookup_join(
        matched, by_artist, ["song", "artist"], "left", profile=history.events
    )

    def weighted_count_if(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("rows") * weight).otherwise(0))

    matches = F.col("matches")
    return (
        matched.fillna(0, ["named", "own"])
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("events"),
            weighted_count_if(F.isnotnull("song")).alias("song_events"),
            weighted_count_if(matches >= 1).alias("matched_events"),
            weighted_count_if(matches >= 2).alias("ambiguous_events"),
            weighted_count_if(matches >= 1, matches).alias("pairs"),
            weighted_count_if(
                F.isnotnull("artist"), F.col("named") - F.col("own")
            ).alias("wrong_artist_pairs"),
        )
    )


def find_duplicate_titles(history: History) -> DataFrame:
    """Find titles with multiple catalog rows and the `extra_rows` that each adds to the fact table."""
    title_stats = (
        filter_not_null(history.catalog, "title")
        .groupBy("title")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
            F.count_distinct("artist_id").alias("artist_ids"),
        )
    )
    event_counts = count_by_key(
        history.events.withColumnRenamed("song", "title"), ["title"], "events"
    )
    duplicates = (
        title_stats.filter("catalog_rows > 1")
        .join(event_counts, "title", "left")
        .fillna(0, ["events"])
    )
    return duplicates.withColumn(
        "extra_rows", F.col("events") * (F.col("catalog_rows") - 1)
    )


def unmatched_songs(history: History) -> DataFrame:
    """Return play statistics for each artist and song whose title is missing from the catalog."""
    song_stats = (
        filter_not_null(history.events, "song")
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(null_if_guest("userid")).alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return _filter_unmatched_titles(song_stats, history)


def _filter_unmatched_titles(song_stats: DataFrame, history: History) -> DataFrame:
    titles = history.catalog.select(F.col("title").alias("song")).distinct()
    return lookup_join(
        song_stats, titles, ["song"], "anti", profile=history.events
    ).select(*song_stats.columns)


def find_fuzzy_matches(history: History, max_distance: int = 2) -> DataFrame:
    """Find the same artist's closest catalog title for each unmatched song, ignoring case and surrounding spaces."""
    unmatched = _filter_unmatched_titles(
        count_by_key(
            filter_not_null(history.events, "artist", "song"),
            ["artist", "song"],
            "events",
        ),
        history,
    )
    songs = filter_not_null(history.catalog, "title", "song_id").withColumnRenamed(
        "artist_name", "artist"
    )
    normalized = songs.select(
        "artist", "song_id", "title", normalize_text(F.col("title")).alias("known")
    )
    # Titles with the same normalized form have identical edit distances, so keep only the one that wins the tie-break.
    deduplicated = first_per_group(
        normalized, ["artist", "known"], ["song_id", "title"]
    )
    candidates = edit_distance_join(
        unmatched.withColumn("sought", normalize_text(F.col("song"))),
        deduplicated,
        ["artist"],
        "sought",
        "known",
        max_distance,
    )
    best_matches = first_per_group(
        candidates, ["artist", "song"], ["distance", "song_id", "title"]
    )
    return best_matches.select(
        "artist", "song", "song_id", "title", "distance", "events"
    )
