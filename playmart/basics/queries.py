"""One query per basic operation, run on a dataset directory using the same code as the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import dates
from playmart.model import ALL_TABLES, SONGPLAYS, SONGS
from playmart.operators.constraints import first_overlong_column
from playmart.operators.frames import (
    filter_not_null,
    union_with_label,
    project,
    row_counts,
    count_by_key,
)
from playmart.operators.identity import with_identity
from playmart.operators.joins import star_join
from playmart.operators.ranking import desc_with_tie_breakers
from playmart.operators.sizing import ensure_size_stats
from playmart.plans import etl, star
from playmart.plans.inserts import rejected_rows
from playmart.plans.reports import REPORT_LOCATION
from playmart.session import materialize
from playmart.sources.dataset import (
    SCHEMAS,
    read_catalog,
    read_delivery,
    read_events,
    read_history,
    read_table,
)
from playmart.sources.records import parse_typed_columns
from playmart.sources.warehouse import Warehouse


def _read_events_with_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).select(
        "userid", "ts", dates.to_second(F.col("ts")).alias("start_time")
    )


def _count_events_by(date_part: str, spark: SparkSession, data_dir: str) -> DataFrame:
    events = _read_events_with_start_time(spark, data_dir).withColumns(
        dates.calendar_parts(F.col("start_time"))
    )
    return count_by_key(events, [date_part], "events")


def staged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, stage the history, and list every column with its table's row count."""
    warehouse = Warehouse.scratch(spark)
    etl.reset(warehouse)
    etl.stage(warehouse, read_history(spark, data_dir))
    return warehouse.describe(ALL_TABLES)


def appended_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog to `songs`, selecting the five target columns by name and keeping duplicates."""
    return Warehouse.scratch(spark).append(SONGS, read_catalog(spark, data_dir))


def numbered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with consecutive ids starting at 0."""
    return with_identity(
        materialize(star.build_fact_rows(read_history(spark, data_dir))),
        SONGPLAYS.identity,
    )


def rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches rejected from the fact table, each with its first missing required column."""
    warehouse = Warehouse.scratch(spark)
    etl.populate_table(warehouse, SONGPLAYS, read_history(spark, data_dir))
    return filter_not_null(rejected_rows(warehouse, SONGPLAYS), "missing_column").drop(
        "overlong_column"
    )


def overlong_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that exceed a staging length limit, each with the first offending column."""
    checked_by_source = {
        source.name: parse_typed_columns(source).withColumn(
            "column_name", first_overlong_column(source.table)
        )
        for source in read_delivery(spark, data_dir)
    }
    return filter_not_null(
        union_with_label("source", checked_by_source), "column_name"
    ).select("source", "file_path", "line_no", "column_name")


def catalog_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist of every catalog row, using the dimension's column names."""
    return project(read_catalog(spark, data_dir), star.ARTIST_COLUMNS)


def named_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that feed the users dimension: those with a non-null first name, even if empty."""
    return filter_not_null(read_events(spark, data_dir), "firstname")


def events_at_location(
    spark: SparkSession, data_dir: str, location: str = REPORT_LOCATION
) -> DataFrame:
    """Return the events that exactly match the given location."""
    return read_events(spark, data_dir).filter(F.col("location") == location)


def weekday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events on days that the time dimension flags as weekdays."""
    return _read_events_with_start_time(spark, data_dir).filter(
        dates.day_of_week(F.col("start_time")).isin(*dates.TUESDAY_TO_SATURDAY)
    )


def events_per_weekday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by weekday flag. The flag is false for a null timestamp."""
    return _count_events_by("weekday", spark, data_dir)


def busy_seconds_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct play start times and the peak plays per second for each level."""
    return spark.sql(
        """
        WITH seconds AS (SELECT level, start_time, sum(plays) AS plays FROM {plays} GROUP BY level, start_time)
        SELECT level, count(*) AS busy_seconds, max(plays) AS peak_plays FROM seconds GROUP BY level
        """,
        plays=star.build_weighted_plays(
            read_history(spark, data_dir), "level", "start_time"
        ),
    )


def title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to the catalog on title, before NOT NULL constraints are checked."""
    return star.build_fact_candidates(read_history(spark, data_dir))


def plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the title and duration of every `songs` row with the same song id."""
    history = read_history(spark, data_dir)
    songs = star.build_song_rows(history.catalog).select("song_id", "title", "duration")
    return star.join_plays_to_dimension(
        history,
        songs,
        "song_id",
        ["song_id", "start_time", "location", "title", "duration"],
    )


def plays_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to every name of its artist. The dimension is broadcast if it is small enough."""
    history = read_history(spark, data_dir)
    artists = ensure_size_stats(
        star.build_artist_rows(history.catalog).select("artist_id", "name")
    )
    return star.join_plays_to_dimension(
        history, artists, "artist_id", ["artist_id", "start_time", "user_id", "name"]
    )


def plays_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the users, artists and time dimensions, producing the rows the artist report counts."""
    history = read_history(spark, data_dir)
    plays = materialize(
        star.build_fact_rows(history, columns=["start_time", "user_id", "artist_id"])
    )
    dimensions = {
        "start_time": star.build_time_rows(plays).select("start_time", "year"),
        "artist_id": star.build_artist_rows(history.catalog).select(
            "artist_id", "name"
        ),
        "user_id": star.user_rows(history.events).select("user_id", "gender"),
    }
    return star_join(plays, dimensions).select(*plays.columns, "gender", "name", "year")


def user_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user rows, treating nulls as equal, before rows with a null id are rejected."""
    return star.user_rows(read_events(spark, data_dir))


def played_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct play start times, at second precision."""
    return (
        star.build_weighted_plays(read_history(spark, data_dir), "start_time")
        .select("start_time")
        .distinct()
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the dataset's tables."""
    return row_counts({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def song_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song events by title and location."""
    return count_by_key(
        filter_not_null(read_events(spark, data_dir), "song"),
        ["song", "location"],
        "reproductions",
    )


def song_location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (title, location) pairs, sorted by descending play count."""
    return song_location_counts(spark, data_dir).orderBy(
        *desc_with_tie_breakers("reproductions", "song", "location")
    )


def top_song_locations(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the most played (title, location) pairs. A per-partition top-N avoids a full sort."""
    return song_location_ranking(spark, data_dir).limit(limit)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event time to epoch seconds, truncating toward zero."""
    return read_events(spark, data_dir).select(
        "ts", dates.trunc_div(F.col("ts"), 1000).alias("seconds")
    )


def event_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event time to the timestamp that the fact table would store."""
    return _read_events_with_start_time(spark, data_dir)


def event_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event time as a UTC string and parse it back into a timestamp."""
    formatted = _read_events_with_start_time(spark, data_dir).select(
        "ts", dates.format_utc(F.col("start_time")).alias("clock")
    )
    return formatted.withColumn("start_time", dates.parse_utc(F.col("clock")))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by UTC hour, 0 to 23."""
    return _count_events_by("hour", spark, data_dir)


def events_per_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day of the month."""
    return _count_events_by("day", spark, data_dir)


def events_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by ISO week number."""
    return _count_events_by("week", spark, data_dir)


def events_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by month, 1 to 12."""
    return _count_events_by("month", spark, data_dir)


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by calendar year."""
    return _count_events_by("year", spark, data_dir)


def events_per_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day of the week, 0 (Sunday) to 6 (Saturday)."""
    return _count_events_by("day_of_week", spark, data_dir)
