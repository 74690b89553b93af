"""Catalog analytics: compare the available songs and artists with actual plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date, week_start
from playmart.operators.frames import filter_not_null, count_by_key
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group
from playmart.plans.events import null_if_guest
from playmart.plans.star import (
    compute_catalog_weights,
    paid_plays,
    filter_valid_song_events,
    seconds_played,
    total_plays,
    build_weighted_plays,
)
from playmart.session import materialize
from playmart.sources.dataset import History


def _floor_to_tens(value: Column) -> Column:
    return (F.floor(value / 10) * 10).cast("int")


def weekly_chart(history: History, limit: int = 10) -> DataFrame:
    """Return each week's most played songs, with their rank among all songs in the previous week.

    To avoid ranking entire weeks, the previous rank is computed by counting the songs ranked at or above a song
    that week. This takes one comparison per (chart entry, song) pair.
    """
    weekly_plays = materialize(
        build_weighted_plays(history, "start_time", "song_id", "user_id")
        .groupBy(
            week_start(utc_date(F.col("start_time"))).alias("week_start"), "song_id"
        )
        .agg(total_plays(), F.count_distinct(null_if_guest()).alias("listeners"))
    )
    previous_week = weekly_plays.selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "plays AS before"
    )
    top_songs = top_per_group(
        weekly_plays, ["week_start"], desc_with_tie_breakers("plays", "song_id"), limit
    )
    chart = materialize(
        top_songs.join(previous_week, ["week_start", "song_id"], "left")
    )

    comparison_songs = previous_week.withColumnsRenamed(
        {"song_id": "rival_id", "before": "rival_plays"}
    )
    ranks_at_or_above = (
        "rival_plays > before OR (rival_plays = before AND rival_id <= song_id)"
    )
    previous_ranks = (
        lookup_join(
            comparison_songs,
            chart.select("week_start", "song_id", "before"),
            ["week_start"],
        )
        .filter(ranks_at_or_above)
        .groupBy("week_start", "song_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return chart.join(previous_ranks, ["week_start", "song_id"], "left").select(
        *top_songs.columns, "previous_rank"
    )


def plays_by_decade(history: History) -> DataFrame:
    """Count catalog songs, played songs and plays by release decade. Unknown years map to a null decade."""
    catalog = history.catalog.withColumn(
        "decade", F.when(F.col("year") > 0, _floor_to_tens(F.col("year")))
    )
    title_counts = count_by_key(
        filter_valid_song_events(history.events), ["title"], "events"
    )
    matched = compute_catalog_weights(catalog, "title", "decade", "song_id").join(
        title_counts, "title"
    )
    plays = matched.selectExpr("decade", "song_id", "plays * events AS plays")
    catalog_songs = catalog.select("decade", "song_id", F.lit(0).alias("plays"))
    song_totals = (
        plays.unionByName(catalog_songs).groupBy("decade", "song_id").agg(total_plays())
    )
    decade_totals = materialize(
        song_totals.groupBy("decade").agg(
            F.count("song_id").alias("catalog_songs"),
            F.count_if(F.col("plays") > 0).alias("played_songs"),
            total_plays(),
        )
    )
    return decade_totals.withColumn(
        "play_share", F.try_divide("plays", decade_totals.agg(F.sum("plays")).scalar())
    )


def plays_by_origin(history: History) -> DataFrame:
    """Count plays, artists and listeners by the artist's 10-degree grid cell (null for missing or invalid coordinates)."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    cell_cols = {
        "lat_cell": F.when(has_valid_coords, _floor_to_tens(latitude)),
        "lon_cell": F.when(has_valid_coords, _floor_to_tens(longitude)),
    }
    plays = build_weighted_plays(
        history._replace(catalog=history.catalog.withColumns(cell_cols)),
        *cell_cols,
        "artist_id",
        "user_id",
    )
    return plays.groupBy(*cell_cols).agg(
        total_plays(),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct(null_if_guest()).alias("listeners"),
    )


def artist_audience(history: History) -> DataFrame:
    """Return catalog size, plays, listeners and play time per artist id, including artists with no plays."""
    plays = build_weighted_plays(
        history, "artist_id", "song_id", "user_id", "level", "duration", "start_time"
    )
    audience = plays.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("played_songs"),
        total_plays(),
        F.count_distinct(null_if_guest()).alias("listeners"),
        paid_plays(),
        seconds_played(),
        F.max("start_time").alias("last_play"),
    )
    catalog = filter_not_null(history.catalog, "artist_id")
    artists = catalog.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("catalog_songs")
    )
    return artists.join(audience, "artist_id", "left").fillna(0)
