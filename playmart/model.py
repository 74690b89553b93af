"""The warehouse's seven tables: two staging tables, one fact table and four dimension tables.

No table has a primary key. Dimensions are deduplicated on all columns, so an id can appear in several rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date
from playmart.schema import Field, Table, text


def _start_month() -> Column:
    return F.left(utc_date(F.col("start_time")).cast("string"), F.lit(len("2018-11")))


EVENTS_STAGING = Table(
    "events_staging",
    (
        text("artist", 200),
        text("auth", 50),
        text("firstname", 20),
        text("gender", 10),
        Field("iteminsession", "smallint"),
        text("lastname", 20),
        Field("length", "decimal(9,5)"),
        text("level", 20),
        text("location", 100),
        text("method", 10),
        text("page", 50),
        Field("registration", "decimal(14,1)"),
        Field("sessionid", "bigint"),
        text("song", 200),
        Field("status", "smallint"),
        Field("ts", "bigint"),
        text("useragent", 300),
        text("userid", 10),
    ),
    hash_key="userid",
    sort_key="artist",
)

SONGS_STAGING = Table(
    "songs_staging",
    (
        text("artist_id", 50),
        Field("artist_latitude", "decimal(9,6)"),
        text("artist_location", 200),
        Field("artist_longitude", "decimal(9,6)"),
        text("artist_name", 200),
        Field("duration", "decimal(9,5)"),
        Field("num_songs", "smallint"),
        text("song_id", 50),
        text("title", 200),
        Field("year", "smallint"),
    ),
    hash_key="artist_id",
    sort_key="artist_name",
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp", required=True),
        text("user_id", 10, required=True),
        text("level", 20),
        text("song_id", 50, required=True),
        text("artist_id", 50, required=True),
        Field("session_id", "bigint", required=True),
        text("location", 100),
        text("user_agent", 300),
    ),
    identity="songplay_id",
    section_by=_start_month,
    sort_key="start_time",
)

USERS = Table(
    "users",
    (
        text("user_id", 10, required=True),
        text("first_name", 20, required=True),
        text("last_name", 20),
        text("gender", 10),
        text("level", 20),
    ),
)

SONGS = Table(
    "songs",
    (
        text("song_id", 50),
        text("title", 200),
        text("artist_id", 50),
        Field("year", "smallint"),
        Field("duration", "decimal(9,5)"),
    ),
    sort_key="song_id",
)

ARTISTS = Table(
    "artists",
    (
        text("artist_id", 50, required=True),
        text("name", 200),
        text("location", 200),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
    ),
    sort_key="artist_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp"),
        Field("hour", "smallint"),
        Field("day", "smallint"),
        Field("week", "smallint"),
        Field("month", "smallint"),
        Field("year", "smallint"),
        Field("weekday", "boolean"),
    ),
    section_by=_start_month,
)

# Tables are listed in load order.
STAGING_TABLES = (EVENTS_STAGING, SONGS_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES

# The join key between the fact table and each dimension.
DIMENSION_KEYS = {
    USERS: "user_id",
    SONGS: "song_id",
    ARTISTS: "artist_id",
    TIME: "start_time",
}
