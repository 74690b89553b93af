"""Transformations that derive the star schema from the staging tables. This module performs no writes."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import (
    TUESDAY_TO_SATURDAY,
    calendar_parts,
    to_second,
    utc_date,
)
from playmart.model import DIMENSION_KEYS, SONGPLAYS, SONGS, TIME, USERS
from playmart.operators.frames import filter_not_null, project, count_by_key
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import (
    fits_broadcast,
    ensure_size_stats,
    repartition_by_keys,
    estimate_task_count,
)
from playmart.schema import Table
from playmart.sources.dataset import History
from playmart.sources.warehouse import Warehouse

# Mappings from dimension columns to their source columns in staging.
USER_COLUMNS = {
    "user_id": "userid",
    "first_name": "firstname",
    "last_name": "lastname",
    "gender": "gender",
    "level": "level",
}
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "name": "artist_name",
    "location": "artist_location",
    "latitude": "artist_latitude",
    "longitude": "artist_longitude",
}

# Join keys for matching events to catalog rows.
TITLE_MATCH = ("title",)
FULL_MATCH = ("title", "artist_name", "duration")

# Fact table columns sourced from the catalog.
_CATALOG_ID_COLUMNS = ("song_id", "artist_id")

# Event columns that reports can filter or group plays by, in addition to song and artist.
_PLAY_EVENT_COLUMNS = ("start_time", "user_id", "level", "location")

DataFrameTransform = Callable[[DataFrame], DataFrame]


def song_events(events: DataFrame) -> DataFrame:
    """Return the events that have a song, with columns renamed to match the fact table and catalog."""
    return filter_not_null(events, "song").select(
        F.col("song").alias("title"),
        F.col("artist").alias("artist_name"),
        F.col("length").alias("duration"),
        "ts",
        to_second(F.col("ts")).alias("start_time"),
        utc_date(to_second(F.col("ts"))).alias("play_date"),
        F.col("userid").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def select_fact_event_columns(
    events: DataFrame, match: Collection[str] = TITLE_MATCH
) -> DataFrame:
    """Select the join keys and all event-sourced fact columns, which excludes the two catalog IDs."""
    return song_events(events).select(
        *match,
        *(
            name
            for name in SONGPLAYS.supplied_columns
            if name not in _CATALOG_ID_COLUMNS
        ),
    )


def match_songs(
    fact_events: DataFrame, catalog: DataFrame, match: Collection[str] = TITLE_MATCH
) -> DataFrame:
    """Inner join the output of `select_fact_event_columns` to the catalog.

    Strings must match exactly. Each event yields one row per matching catalog row, including duplicates, and
    unmatched events are dropped. Joining on title alone credits every artist who has a song with that title.
    """
    songs = filter_not_null(catalog, *match).select(*match, *_CATALOG_ID_COLUMNS)
    return lookup_join(fact_events, songs, list(match)).select(
        *SONGPLAYS.supplied_columns
    )


def build_fact_candidates(
    history: History, match: Collection[str] = TITLE_MATCH
) -> DataFrame:
    """Build a candidate fact row for every event-catalog match, including rows missing required values."""
    return match_songs(
        select_fact_event_columns(history.events, match), history.catalog, match
    )


def build_fact_rows(
    history: History,
    match: Collection[str] = TITLE_MATCH,
    columns: Sequence[str] = SONGPLAYS.supplied_columns,
) -> DataFrame:
    """Build the fact rows that have all required values, taking `columns` from the catalog where available.

    Both sides are filtered and projected before the join, because salting blocks predicate and projection pushdown.
    """
    songs = filter_not_null(history.catalog, *match, *_CATALOG_ID_COLUMNS)
    catalog_cols = [
        name for name in columns if name in songs.columns and name not in match
    ]
    event_cols = [name for name in columns if name not in (*catalog_cols, *match)]
    events = filter_valid_song_events(history.events).select(*match, *event_cols)
    return lookup_join(events, songs.select(*match, *catalog_cols), list(match)).select(
        *columns
    )


def join_plays_to_dimension(
    history: History, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join plays to a dimension on the song or artist `key` and select `columns`.

    The dimension is first joined to the catalog, which supplies the key, so the events are joined only once.
    """
    aliases = {name: f"dimension_{name}" for name in dimension.columns if name != key}
    songs = filter_not_null(history.catalog, *TITLE_MATCH, *_CATALOG_ID_COLUMNS).select(
        *TITLE_MATCH, *_CATALOG_ID_COLUMNS
    )
    catalog = lookup_join(songs, dimension.withColumnsRenamed(aliases), [key])
    plays = build_fact_rows(
        history._replace(catalog=ensure_size_stats(catalog)),
        columns=[aliases.get(name, name) for name in columns],
    )
    return plays.toDF(*columns)


def filter_valid_song_events(events: DataFrame) -> DataFrame:
    """Return the `song_events` with no nulls in the event columns required by the fact table."""
    return song_events(filter_not_null(events, "ts", "userid", "sessionid"))


def compute_catalog_weights(catalog: DataFrame, *columns: str) -> DataFrame:
    """Group catalog rows that have a title and both IDs by `columns`, with the row count as the `plays` weight."""
    return count_by_key(
        filter_not_null(catalog, "title", "song_id", "artist_id"), columns, "plays"
    )


def join_catalog_weights(
    valid_events: DataFrame,
    catalog: DataFrame,
    *columns: str,
    match: Collection[str] = TITLE_MATCH,
) -> DataFrame:
    """Join catalog `columns` and the `plays` weight onto the output of `filter_valid_song_events`.

    The catalog is pre-aggregated by the join keys and those columns, so a title shared by many rows does not
    cause join fan-out.
    """
    return lookup_join(
        valid_events, compute_catalog_weights(catalog, *match, *columns), list(match)
    )


def build_weighted_plays(
    history: History, *columns: str, match: Collection[str] = TITLE_MATCH
) -> DataFrame:
    """Build plays for aggregation: a `plays` weight plus `columns` from `song_events`, falling back to the catalog.

    If the join needs a shuffle and no timestamp is requested, events are pre-aggregated to reduce shuffle volume.
    """
    events = filter_valid_song_events(history.events)
    event_cols = [name for name in events.columns if name in (*match, *columns)]
    songs = compute_catalog_weights(
        history.catalog, *match, *(name for name in columns if name not in event_cols)
    )
    if fits_broadcast(songs) or {"ts", "start_time"} & set(columns):
        return lookup_join(events.select(*event_cols), songs, list(match)).select(
            *columns, "plays"
        )
    matched = lookup_join(
        count_by_key(events, event_cols, "events"), songs, list(match), profile=events
    )
    return matched.select(*columns, (F.col("events") * F.col("plays")).alias("plays"))


def total_plays() -> Column:
    """Return an aggregate that counts the plays in `build_weighted_plays` output."""
    return F.sum("plays").alias("plays")


def paid_plays() -> Column:
    """Return an aggregate that counts the paid-tier plays in `build_weighted_plays` output. Requires `level`."""
    return F.sum(F.when(F.col("level") == "paid", F.col("plays")).otherwise(0)).alias(
        "paid_plays"
    )


def seconds_played() -> Column:
    """Return an aggregate for the exact total `duration` of `build_weighted_plays` output, or 0 if all are null."""
    return (
        F.coalesce(F.sum(F.col("duration") * F.col("plays")), F.lit(0))
        .cast("decimal(19,5)")
        .alias("seconds")
    )


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user rows from events with a first name. A user seen at two levels gets two rows."""
    return project(filter_not_null(events, "firstname"), USER_COLUMNS).distinct()


def build_song_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct song rows, including songs that were never played."""
    return catalog.select(*SONGS.columns).distinct()


def build_artist_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct artist rows. An ID with two names or locations gets two rows."""
    return project(catalog, ARTIST_COLUMNS).distinct()


def build_dimension_candidates(history: History, table: Table) -> DataFrame:
    """Build candidate rows for `users`, `songs` or `artists`, including rows missing required values."""
    if table is USERS:
        return user_rows(history.events)
    return (
        build_song_rows(history.catalog)
        if table is SONGS
        else build_artist_rows(history.catalog)
    )


def build_calendar_rows(df: DataFrame, weekdays: Collection[int]) -> DataFrame:
    """Return each distinct `start_time` with all its calendar attributes."""
    return (
        df.select("start_time")
        .distinct()
        .withColumns(calendar_parts(F.col("start_time"), weekdays))
    )


def build_time_rows(
    plays: DataFrame, weekdays: Collection[int] = TUESDAY_TO_SATURDAY
) -> DataFrame:
    """Build the time dimension, with one row for each second that has a play.

    By default `weekday` flags day numbers 2 to 6, which are Tuesday to Saturday because Sunday is 0. Pass
    `MONDAY_TO_FRIDAY` for the working week.
    """
    return build_calendar_rows(plays, weekdays).select(*TIME.columns)


def read_plays_for_date(warehouse: Warehouse, date: datetime.date) -> DataFrame:
    """Read the stored plays for one UTC date, scanning only that month's partition."""
    month_plays = warehouse.read(
        SONGPLAYS, sections=[date.isoformat().rpartition("-")[0]]
    )
    return month_plays.filter(utc_date(F.col("start_time")) == date.isoformat())


class StoredStar:
    """Read-only view of the star schema stored in a warehouse, used by reports and audits."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def dimension(self, table: Table) -> DataFrame:
        return self._warehouse.read(table)

    def plays(self) -> DataFrame:
        """Return the fact table with all its keys and a `plays` weight column."""
        return self._warehouse.read(SONGPLAYS).withColumn("plays", F.lit(1))

    def plays_of(self, key: str) -> DataFrame:
        """Return one key column of the fact table and the `plays` weight column."""
        return self.plays().select(key, "plays")

    def with_year(self, plays: DataFrame) -> DataFrame:
        """Add `year` by joining to `time`. Rerunning without a reset duplicates `time` rows too, so this can fan out."""
        time_dim = self.dimension(TIME).select("start_time", "year")
        return lookup_join(plays, time_dim, ["start_time"], profile=self.plays())

    def count_plays(
        self, key: str, group_cols: Sequence[str], transform: DataFrameTransform
    ) -> DataFrame:
        """Apply `transform` to filter or enrich the plays, then count them by song or artist `key` and `group_cols`."""
        return (
            transform(self.plays().select(key, *_PLAY_EVENT_COLUMNS, "plays"))
            .groupBy(key, *group_cols)
            .agg(total_plays())
        )


class DerivedStar:
    """Star schema computed on demand from the history, for ad hoc queries without a full build."""

    def __init__(self, history: History):
        self._history = history

    def dimension(self, table: Table) -> DataFrame:
        if table is TIME:
            return build_time_rows(
                repartition_by_keys(self.plays_of("start_time"), "start_time")
            )
        return filter_not_null(
            build_dimension_candidates(self._history, table), *table.required_columns
        )

    def plays(self) -> DataFrame:
        return build_weighted_plays(self._history, *DIMENSION_KEYS.values())

    def plays_of(self, key: str) -> DataFrame:
        """See `StoredStar.plays_of`. The side without the key is pre-aggregated by title to avoid join fan-out."""
        if key in _CATALOG_ID_COLUMNS:
            return self.count_plays(key, [], lambda events: events)
        events = filter_valid_song_events(self._history.events).select("title", key)
        songs = compute_catalog_weights(self._history.catalog, "title")
        return lookup_join(
            events, songs, ["title"], tasks=estimate_task_count(events)
        ).select(key, "plays")

    def with_year(self, plays: DataFrame) -> DataFrame:
        """Derive `year` from `start_time`. A single build has one `time` row per second, so no join is needed."""
        return plays.withColumn(
            "year", F.year(utc_date(F.col("start_time"))).cast("smallint")
        )

    def count_plays(
        self, key: str, group_cols: Sequence[str], transform: DataFrameTransform
    ) -> DataFrame:
        """See `StoredStar.count_plays`. Events are pre-aggregated by title before the join to the catalog."""
        events = filter_valid_song_events(self._history.events).select(
            "title", *_PLAY_EVENT_COLUMNS, F.lit(1).alias("plays")
        )
        title_counts = (
            transform(events)
            .groupBy("title", *group_cols)
            .agg(F.sum("plays").alias("events"))
        )
        matched = title_counts.join(
            compute_catalog_weights(self._history.catalog, "title", key), "title"
        )
        return matched.groupBy(key, *group_cols).agg(
            F.sum(F.col("events") * F.col("plays")).alias("plays")
        )


Star = StoredStar | DerivedStar
