"""Top artist and top song reports over the star schema.

`reproductions` counts joined rows, including fan-out: a play counts once per matching dimension row, so twice for
a user with two subscription levels. Dimensions are pre-aggregated before the join, which gives the same counts
without materializing the duplicate rows. Ties are broken by name ascending, nulls last.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import calendar_parts
from playmart.model import ARTISTS, SONGS, USERS
from playmart.operators.frames import filter_not_null, union_with_label, count_by_key
from playmart.operators.joins import lookup_join, star_join
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group
from playmart.operators.sizing import ensure_size_stats
from playmart.plans.star import Star
from playmart.sources.dataset import History

# Default filter values for the two standard reports.
REPORT_GENDER = "F"
REPORT_LOCATION = "Atlanta-Sandy Springs-Roswell, GA"


def _count_by_attribute(
    play_counts: DataFrame,
    dimension: DataFrame,
    key: str,
    attribute: str,
    *group_cols: str,
) -> DataFrame:
    """Aggregate per-ID play counts into `reproductions` by dimension attribute."""
    joined = play_counts.join(
        count_by_key(dimension, [key, attribute], "dimension_rows"), key
    )
    return joined.groupBy(attribute, *group_cols).agg(
        F.expr("sum(plays * dimension_rows) AS reproductions")
    )


def _count_plays_by_artist(star: Star, user_filter: Column) -> DataFrame:
    user_counts = ensure_size_stats(
        count_by_key(
            star.dimension(USERS).filter(user_filter),
            ["user_id", "gender"],
            "user_rows",
        )
    )

    def with_gender_and_year(plays: DataFrame) -> DataFrame:
        joined = star.with_year(
            lookup_join(plays.drop("level", "location"), user_counts, ["user_id"]).drop(
                "user_id"
            )
        )
        return joined.withColumn("plays", F.col("plays") * F.col("user_rows"))

    play_counts = star.count_plays(
        "artist_id", ["gender", "year"], with_gender_and_year
    )
    return _count_by_attribute(
        play_counts, star.dimension(ARTISTS), "artist_id", "name", "gender", "year"
    )


def _count_plays_by_title(star: Star, location_filter: Column) -> DataFrame:
    play_counts = star.count_plays(
        "song_id", ["location"], lambda plays: plays.filter(location_filter)
    )
    return _count_by_attribute(
        play_counts, star.dimension(SONGS), "song_id", "title", "location"
    )


def top_artists(star: Star, gender: str = REPORT_GENDER, limit: int = 3) -> DataFrame:
    """Return the top (artist name, play year) pairs for a user gender, by descending play count."""
    counts = _count_plays_by_artist(star, F.col("gender") == gender).drop("gender")
    return counts.orderBy(
        *desc_with_tie_breakers("reproductions", "name", "year")
    ).limit(limit)


def top_artists_per_gender_year(star: Star, limit: int = 3) -> DataFrame:
    """Return the most played artist names for each user gender and year."""
    counts = _count_plays_by_artist(star, F.lit(True))
    return top_per_group(
        counts,
        ["gender", "year"],
        desc_with_tie_breakers("reproductions", "name"),
        limit,
    )


def top_songs(star: Star, location: str = REPORT_LOCATION, limit: int = 1) -> DataFrame:
    """Return a listener location's top titles by descending play count. Songs sharing a title are counted together."""
    counts = _count_plays_by_title(star, F.col("location") == location)
    return counts.orderBy(*desc_with_tie_breakers("reproductions", "title")).limit(
        limit
    )


def top_songs_per_location(star: Star, limit: int = 3) -> DataFrame:
    """Return the most played titles for each non-null location."""
    counts = _count_plays_by_title(star, F.isnotnull("location"))
    return top_per_group(
        counts, ["location"], desc_with_tie_breakers("reproductions", "title"), limit
    )


def standard_reports(
    star: Star, gender: str = REPORT_GENDER, location: str = REPORT_LOCATION
) -> DataFrame:
    """Union the top artists for a user gender and the top song for a location into one DataFrame."""
    reports = {
        "top_artists": top_artists(star, gender).withColumnRenamed("name", "label"),
        "top_song": top_songs(star, location).withColumnRenamed("title", "label"),
    }
    return union_with_label("report", reports).select(
        "report", "label", "year", "location", "reproductions"
    )


def top_artists_in_year(
    history: History, gender: str = REPORT_GENDER, year: int = 2018, limit: int = 3
) -> DataFrame:
    """Return the most played artist names for a user gender and UTC year, without double counting.

    Gender is read from the event, and each event counts once per distinct artist name matching its title.
    """
    start_ms, end_ms = (
        1000 * calendar.timegm((boundary, 1, 1, 0, 0, 0))
        for boundary in (year, year + 1)
    )
    events = filter_not_null(history.events, "userid", "sessionid").withColumnRenamed(
        "song", "title"
    )
    filtered_events = events.filter(
        (F.col("gender") == gender) & F.col("ts").between(start_ms, end_ms - 1)
    )
    title_artists = (
        filter_not_null(history.catalog, "song_id", "artist_id", "artist_name")
        .select("title", "artist_name")
        .distinct()
    )
    joined = lookup_join(
        title_artists,
        count_by_key(filtered_events, ["title"], "events"),
        ["title"],
        profile=history.catalog,
    )
    counts = joined.groupBy(F.col("artist_name").alias("name")).agg(
        F.sum("events").alias("reproductions")
    )
    return counts.orderBy(*desc_with_tie_breakers("reproductions", "name")).limit(limit)


def wide_plays(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize plays so analysts can query them without joins.

    Returns one row per play and combination of matching dimension rows. Plays with no matching user are dropped.
    Calendar attributes are derived from `start_time`, which is equivalent to joining the time dimension.
    """
    keys = ["start_time", "user_id", "session_id", "song_id", "artist_id"]
    dimensions = {
        "user_id": users.select(
            "user_id", "gender", F.col("level").alias("user_level")
        ),
        "song_id": songs.select("song_id", "title", "duration"),
        "artist_id": artists.select("artist_id", F.col("name").alias("artist_name")),
    }
    joined = star_join(
        songplays.select(*keys, F.col("level").alias("play_level")), dimensions
    )
    return joined.withColumns(calendar_parts(F.col("start_time"))).select(
        *keys,
        "play_level",
        "gender",
        "user_level",
        "title",
        "duration",
        "artist_name",
        "hour",
        "week",
    )
