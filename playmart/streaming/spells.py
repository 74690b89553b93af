"""Sessionization: group each user's events into listening sessions by inactivity gap, ignoring logged session ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import DAY_MS, MINUTE_MS, floor_div, millis_to_timestamp
from playmart.operators.changes import apply_bloom_filter
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import merge_intervals
from playmart.plans.events import filter_signed_in_events
from playmart.schema import Field, Table
from playmart.session import materialize, scratch_folder
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamJob

SESSION_GAP_MS = 30 * MINUTE_MS

_LONG_SESSION_PARTITION = "long"
_SESSION_AGG_COLUMNS = ("user_id", "first_ms", "last_ms", "events", "song_events")


def _epoch_day(column_name: str) -> Column:
    return floor_div(F.col(column_name), DAY_MS)


def _session_partition() -> Column:
    """Return a session's partition: its end day, or a shared one for the rare sessions spanning three or more dates."""
    return F.when(
        _epoch_day("last_ms") - _epoch_day("first_ms") > 1, _LONG_SESSION_PARTITION
    ).otherwise(_epoch_day("last_ms").cast("string"))


# `first_ms` and `last_ms` are raw epoch milliseconds. Gaps are computed from them, even outside the timestamp range.
LISTENING_SESSIONS = Table(
    "listening_spells",
    (
        Field("user_id", "string"),
        Field("started_at", "timestamp"),
        Field("ended_at", "timestamp"),
        Field("events", "bigint"),
        Field("song_events", "bigint"),
        Field("first_ms", "bigint"),
        Field("last_ms", "bigint"),
    ),
    section_by=_session_partition,
)


def _to_single_event_sessions(events: DataFrame) -> DataFrame:
    """Convert each signed-in event to a single-event session."""
    return (
        filter_signed_in_events(events)
        .select("user_id", "ts", "ts", F.lit(1), F.isnotnull("song").cast("int"))
        .toDF(*_SESSION_AGG_COLUMNS)
    )


def _get_nearby_partitions(
    sessions: DataFrame, days_before: int = 0, days_after: int = 0
) -> set[str]:
    days = F.explode(
        F.sequence(
            _epoch_day("first_ms") - days_before, _epoch_day("last_ms") + days_after
        )
    )
    return {str(day) for (day,) in sessions.select(days).distinct().collect()}


def spells_feed(
    warehouse: Warehouse, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> StreamJob:
    """Maintain the sessions in `listening_spells`, including open ones. A late event can merge two sessions.

    Each batch reads only the partitions near its events, merges only its own users' sessions, and overwrites only the
    partitions whose sessions change.
    """
    warehouse.create(LISTENING_SESSIONS)
    gap_days = -(-gap_ms // DAY_MS)

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return merge_intervals(sessions, ["user_id"], "first_ms", "last_ms", gap_ms)

    def read_sessions(partitions: set[str]) -> DataFrame:
        return warehouse.read(LISTENING_SESSIONS, sections=partitions).select(
            *_SESSION_AGG_COLUMNS, F.lit(0).alias("fresh")
        )

    def update_sessions(batch_df: DataFrame, load_id: str) -> None:
        with scratch_folder(warehouse.spark, "spells") as scratch_dir:
            batch_sessions = materialize(
                merge_sessions(batch_df.withColumn("fresh", F.lit(1))), scratch_dir
            )
            batch_users = batch_sessions.select("user_id").distinct()
            candidate_partitions = _get_nearby_partitions(
                batch_sessions, gap_days, gap_days + 1
            ) | {_LONG_SESSION_PARTITION}
            existing_sessions = lookup_join(
                apply_bloom_filter(read_sessions(candidate_partitions), batch_users),
                batch_users,
                ["user_id"],
                "semi",
            )
            merged_sessions = materialize(
                merge_sessions(batch_sessions.unionByName(existing_sessions)),
                scratch_dir,
            )

            changed_sessions = merged_sessions.filter("fresh > 0")
            changed_partitions = (
                _get_nearby_partitions(changed_sessions)
                | LISTENING_SESSIONS.sections_of(changed_sessions)
            ) & candidate_partitions
            other_user_sessions = lookup_join(
                read_sessions(changed_partitions), batch_users, ["user_id"], "anti"
            )
            sessions = other_user_sessions.unionByName(
                merged_sessions.filter(_session_partition().isin(*changed_partitions))
            ).withColumn("day", _session_partition())
            timestamp_columns = {
                "started_at": millis_to_timestamp(F.col("first_ms")),
                "ended_at": millis_to_timestamp(F.col("last_ms")),
            }
            warehouse.replace(
                LISTENING_SESSIONS,
                sessions.hint("rebalance", "day").withColumns(timestamp_columns),
                load_id,
                changed_partitions,
            )

    return StreamJob(_to_single_event_sessions(events), update_sessions)
