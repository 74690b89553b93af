"""Shared filters and column expressions for staged events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import millis_to_timestamp, utc_date
from playmart.operators.frames import filter_not_null, count_by_key

# The user id that the app logs for everyone who is not signed in.
GUEST_USER_ID = ""

# Session ids are not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")


def event_date() -> Column:
    """Return the UTC date of an event's `ts`."""
    return utc_date(millis_to_timestamp(F.col("ts")))


def null_if_guest(user_id_column: str = "user_id") -> Column:
    """Replace the guest user id with null, so that distinct counts exclude guests."""
    return F.nullif(F.col(user_id_column), F.lit(GUEST_USER_ID))


def exclude_guests(df: DataFrame) -> DataFrame:
    """Drop rows whose `user_id` is the guest id or null."""
    return df.filter(F.col("user_id") != GUEST_USER_ID)


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Return events with a timestamp and a signed-in user, renaming `userid` to `user_id`."""
    return exclude_guests(
        filter_not_null(events, "ts").withColumnRenamed("userid", "user_id")
    )


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null timestamp and `SESSION_KEY`, including guest events."""
    valid_events = filter_not_null(events, "userid", "sessionid", "ts")
    return valid_events.withColumnsRenamed(
        {"userid": "user_id", "sessionid": "session_id"}
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all columns, adding the occurrence count as `copies`."""
    return count_by_key(events, events.columns, "copies")
