"""Session analytics. Sessions are keyed by (user id, session id) and include guest sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import millis_to_timestamp
from playmart.operators.frames import filter_not_null, count_by_key
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group
from playmart.operators.sequences import time_block, with_next_time, with_previous
from playmart.operators.sizing import repartition_by_keys
from playmart.plans.events import SESSION_KEY, filter_session_events


def _deduplicate_session_events(events: DataFrame) -> DataFrame:
    """Deduplicate session events. Partitioning by session and hour colocates duplicates and bounds task size."""
    bucketed_events = filter_session_events(events).withColumn(
        "_block", time_block("ts")
    )
    return (
        repartition_by_keys(bucketed_events, *SESSION_KEY, "_block")
        .distinct()
        .drop("_block")
    )


def session_summaries(events: DataFrame) -> DataFrame:
    """Return each session's time range, song and error counts, and entry and exit pages. Duplicate events count once."""
    sort_key = F.struct("ts", "iteminsession", "page")
    return (
        _deduplicate_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            millis_to_timestamp(F.min("ts")).alias("started_at"),
            millis_to_timestamp(F.max("ts")).alias("ended_at"),
            F.count("*").alias("events"),
            F.count("song").alias("song_events"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute skip rates per artist and song. A skip is a play whose next session event precedes its halfway point.

    Duplicate events count once. A song with no later event in its session has an unknown outcome and is not counted.
    """
    session_events = _deduplicate_session_events(events).select(
        *SESSION_KEY, "ts", "artist", "song", "length"
    )
    song_starts = filter_not_null(
        with_next_time(session_events, SESSION_KEY, "ts", "next_ts"), "song", "next_ts"
    ).filter("length > 0")
    is_skipped = F.try_subtract("next_ts", "ts") < F.col("length") * 500
    song_counts = song_starts.groupBy("artist", "song").agg(
        F.count("*").alias("starts"), F.count_if(is_skipped).alias("skips")
    )
    return song_counts.withColumn("skip_rate", F.col("skips") / F.col("starts"))


def transitions(events: DataFrame, column: str) -> DataFrame:
    """Count transitions between consecutive values of `column` (`source` to `target`) within sessions.

    Null values are skipped without breaking the sequence, and timestamp ties are ordered by value.
    """
    session_events = (
        filter_not_null(filter_session_events(events), column)
        .select(*SESSION_KEY, "ts", F.col(column).alias("target"))
        .distinct()
    )
    transition_pairs = filter_not_null(
        with_previous(session_events, SESSION_KEY, "ts", value="target", name="source"),
        "source",
    )
    return count_by_key(transition_pairs, ["source", "target"], "weight")


def next_songs(events: DataFrame, limit: int = 3) -> DataFrame:
    """For each title, return the titles most often played next and their transition probabilities."""
    transition_counts = transitions(events, "song").toDF(
        "song", "next_song", "transitions"
    )
    totals = transition_counts.groupBy("song").agg(F.sum("transitions").alias("total"))
    top_transitions = top_per_group(
        transition_counts,
        ["song"],
        desc_with_tie_breakers("transitions", "next_song"),
        limit,
    )
    return top_transitions.join(totals, "song").select(
        *top_transitions.columns,
        (F.col("transitions") / F.col("total")).alias("probability"),
    )
