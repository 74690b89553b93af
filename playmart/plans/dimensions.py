"""Dimensions with one row per id or validity period, so joins do not fan out plays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import MONDAY_TO_FRIDAY, millis_to_timestamp, to_second
from playmart.model import SONGS, USERS
from playmart.operators.frames import filter_not_null, project, count_by_key
from playmart.operators.ranking import first_per_group, desc_with_tie_breakers
from playmart.operators.sequences import (
    time_block,
    with_next_time,
    with_previous,
    with_sequence_number,
)
from playmart.plans.events import filter_signed_in_events
from playmart.plans.star import ARTIST_COLUMNS, USER_COLUMNS, build_calendar_rows
from playmart.schema import Field, Table
from playmart.session import materialize
from playmart.sources.changelogs import append_changes
from playmart.sources.warehouse import Warehouse

USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")
SONG_ATTRIBUTES = ("title", "artist_id", "year", "duration")

# Sorting by these columns, descending with nulls last, puts a user's latest event first.
_RECENCY_COLUMNS = (
    "last_ts",
    "last_item",
    "level",
    "first_name",
    "last_name",
    "gender",
)

# A changelog merged on read to the latest record per user. `last_ts` and `last_item` let it ignore late events.
_USER_ID, *_SIGHTED = (
    *USERS.fields,
    Field("last_ts", "bigint"),
    Field("last_item", "smallint"),
)
CURRENT_USERS = Table(
    "current_users",
    (
        _USER_ID,
        *(
            replace(
                field, merge=f"max(struct({', '.join(_RECENCY_COLUMNS)})).{field.name}"
            )
            for field in _SIGHTED
        ),
    ),
)
CURRENT_SONGS = Table("current_songs", SONGS.fields)


def extract_user_records(events: DataFrame) -> DataFrame:
    """Project events with a user id and first name onto the `current_users` schema."""
    recency_mapping = {"last_ts": "ts", "last_item": "iteminsession"}
    return project(
        filter_not_null(events, "userid", "firstname"), USER_COLUMNS | recency_mapping
    )


def _latest_per_user(user_records: DataFrame) -> DataFrame:
    return first_per_group(
        user_records, ["user_id"], [F.desc(name) for name in _RECENCY_COLUMNS]
    )


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return one row per user, taking all attributes from their latest event with a first name."""
    return _latest_per_user(extract_user_records(events))


def merge_users(
    warehouse: Warehouse, user_records: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Upsert the output of `extract_user_records` into `current_users` and return the table.

    Stale and duplicate events have no effect. Writes one row per user in the batch, without reading other users.
    """
    append_changes(warehouse, CURRENT_USERS, _latest_per_user(user_records), load_id)
    return warehouse.read(CURRENT_USERS)


def init_current_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Overwrite `current_songs` with the first row per song id, ordered by attributes ascending with nulls last."""
    songs = filter_not_null(catalog, "song_id").select(*SONGS.columns)
    order_by = [F.asc_nulls_last(name) for name in SONG_ATTRIBUTES]
    return warehouse.replace(
        CURRENT_SONGS, first_per_group(songs, ["song_id"], order_by)
    )


def upsert_songs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert valid song records into `current_songs` and return the table.

    The most recently uploaded file overwrites all attributes, even with nulls. Ties are broken by descending path.
    """
    warehouse.create(CURRENT_SONGS)
    updates = filter_not_null(records, "song_id").select(
        *SONGS.columns, "modified_at", "file_path"
    )
    # Existing rows have a null `modified_at`, so incoming records take precedence.
    versions = updates.unionByName(
        warehouse.read(CURRENT_SONGS), allowMissingColumns=True
    )
    order_by = [F.desc("modified_at"), F.desc("file_path")]
    return warehouse.replace(
        CURRENT_SONGS, first_per_group(versions, ["song_id"], order_by)
    )


def get_canonical_artists(catalog: DataFrame) -> DataFrame:
    """Return the most frequent catalog variant for each artist id, with the number of distinct `variants`."""
    variants = count_by_key(
        project(filter_not_null(catalog, "artist_id"), ARTIST_COLUMNS),
        list(ARTIST_COLUMNS),
        "catalog_rows",
    )
    order_by = desc_with_tie_breakers(
        "catalog_rows", "name", "location", "latitude", "longitude"
    )
    most_frequent = first_per_group(variants, ["artist_id"], order_by).drop(
        "catalog_rows"
    )
    return most_frequent.join(
        count_by_key(variants, ["artist_id"], "variants"), "artist_id"
    )


def build_event_calendar(events: DataFrame) -> DataFrame:
    """Build a time dimension with one row per second that has an event of any type. Weekdays are Monday to Friday."""
    return build_calendar_rows(
        filter_not_null(events, "ts").select(
            to_second(F.col("ts")).alias("start_time")
        ),
        MONDAY_TO_FRIDAY,
    )


def get_level_observations(events: DataFrame) -> DataFrame:
    """Return `level` and `previous_level` per user and `ts`. 'paid' takes precedence over 'free' at the same `ts`."""
    observations = (
        filter_not_null(filter_signed_in_events(events), "level")
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    return with_previous(observations, ["user_id"], "ts", "level", "previous_level")


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with no gaps or overlaps between periods."""
    changes = (
        get_level_observations(events)
        .filter("level IS DISTINCT FROM previous_level")
        .drop("previous_level")
    )
    versions = with_sequence_number(
        materialize(changes), ["user_id"], time_block("ts"), ["ts"], "version"
    )
    return with_next_time(versions, ["user_id"], "ts", "next_ts").select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        millis_to_timestamp(F.col("ts")).alias("valid_from"),
        millis_to_timestamp(F.col("next_ts")).alias("valid_to"),
        F.isnull("next_ts").alias("is_current"),
    )
