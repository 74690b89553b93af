"""Audience analytics: activity, devices and retention. A listener is any user id except the shared guest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import (
    calendar_parts,
    day_of_week,
    trunc_div,
    utc_hour,
    week_start,
)
from playmart.functions.text import device_of
from playmart.operators.frames import create_local_df, count_by_key, union_all
from playmart.plans.dimensions import get_level_observations
from playmart.plans.events import event_date, null_if_guest, exclude_guests
from playmart.plans.star import paid_plays, total_plays, build_weighted_plays
from playmart.sources.dataset import History


def _get_listener_plays(history: History, *columns: str) -> DataFrame:
    return exclude_guests(build_weighted_plays(history, "user_id", *columns))


def plays_by_hour_of_week(history: History) -> DataFrame:
    """Count plays and listeners by level, day of week and hour, with each hour's `share` of its level's plays."""
    start_time = F.col("start_time")
    hourly_plays = (
        build_weighted_plays(history, "level", "start_time", "user_id")
        .groupBy(
            "level",
            day_of_week(start_time).alias("day_of_week"),
            utc_hour(start_time).alias("hour"),
        )
        .agg(total_plays(), F.count_distinct(null_if_guest()).alias("listeners"))
    )
    # After aggregation, each level's window partition has at most 168 rows.
    return hourly_plays.withColumn(
        "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def plays_by_device(history: History) -> DataFrame:
    """Count plays, listeners and sessions by device type and level."""
    return (
        build_weighted_plays(history, "user_agent", "level", "user_id", "session_id")
        .groupBy(device_of(F.col("user_agent")).alias("device"), "level", "user_id")
        .agg(total_plays(), F.count_distinct("session_id").alias("sessions"))
        .groupBy("device", "level")
        .agg(
            total_plays(),
            F.count(null_if_guest()).alias("listeners"),
            F.sum("sessions").alias("sessions"),
        )
    )


def calendar_rollup(history: History) -> DataFrame:
    """Compute exact counts of plays, paid plays, listeners and songs by day, month and year, plus a grand total.

    Plays are pre-aggregated to one row per (day, user) and one per (day, song). Rolling those up
    expands to a third as many rows as a rollup with two distinct counts would.
    """
    period_cols = ["year", "month", "day"]
    plays = build_weighted_plays(history, "start_time", "level", "user_id", "song_id")
    daily_plays = (
        plays.withColumns(calendar_parts(F.col("start_time")))
        .groupingSets(
            [[*period_cols, "user_id"], [*period_cols, "song_id"]],
            *period_cols,
            "user_id",
            "song_id",
        )
        .agg(total_plays(), paid_plays())
    )
    rolled_up_plays = daily_plays.groupingSets(
        [[*period_cols[:depth], "user_id", "song_id"] for depth in range(4)],
        *period_cols,
        "user_id",
        "song_id",
    ).agg(total_plays(), F.sum("paid_plays").alias("paid_plays"))

    # An all-null row keeps the grand total in the result when there are no plays.
    null_row = create_local_df(plays.sparkSession, [(None,)], "year smallint")
    # Each play appears in both a user row and a song row. Sum only song rows to avoid double counting.
    play_sum_exprs = [
        F.expr(f"sum(if(song_id IS NULL, 0, {name})) AS {name}")
        for name in ("plays", "paid_plays")
    ]
    period_totals = (
        union_all([rolled_up_plays, null_row])
        .groupBy(*period_cols)
        .agg(
            *play_sum_exprs,
            F.count(null_if_guest()).alias("listeners"),
            F.count("song_id").alias("songs"),
        )
    )
    grain = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in reversed(period_cols)),
        F.lit("all"),
    )
    return period_totals.select(grain.alias("grain"), "*")


def listener_profiles(history: History) -> DataFrame:
    """Return one row per listener with play count, distinct songs and artists, activity and most played artist."""
    distinct_cols = {
        "songs": "song_id",
        "artists": "artist_id",
        "sessions": "session_id",
        "active_days": "play_date",
    }
    plays = _get_listener_plays(history, "start_time", *distinct_cols.values())
    grouped_plays = plays.groupingSets(
        [["user_id", column] for column in distinct_cols.values()],
        "user_id",
        *distinct_cols.values(),
    ).agg(
        total_plays(),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    is_artist_row = F.isnotnull("artist_id")
    return grouped_plays.groupBy("user_id").agg(
        F.sum(F.when(is_artist_row, F.col("plays"))).alias("plays"),
        *(F.count(column).alias(name) for name, column in distinct_cols.items()),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.min(F.when(is_artist_row, F.struct(-F.col("plays"), "artist_id")))[
            "artist_id"
        ].alias("top_artist_id"),
    )


def active_listeners(
    history: History, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each date with a play, return the exact listener count in each trailing window, given in days.

    A listener is counted only from their most recent active day, until their next one. This turns
    each distinct count into a sum over (date, span) groups rather than over individual listeners.
    """
    active_days = (
        _get_listener_plays(history, "play_date")
        .select("user_id", F.col("play_date").alias("date"))
        .distinct()
    )
    days_until_next = F.datediff(
        F.lead("date").over(Window.partitionBy("user_id").orderBy("date")), "date"
    )
    span_counts = count_by_key(
        active_days.withColumn("span", F.least(days_until_next, F.lit(max(windows)))),
        ["date", "span"],
        "listeners",
    )
    age = F.col("age")
    return (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("date", age).alias("play_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                F.sum(F.when(age < days, F.col("listeners"))).alias(
                    f"listeners_{days}d"
                )
                for days in windows
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def retention_cohorts(history: History) -> DataFrame:
    """Compute weekly retention, with listeners grouped into cohorts by the week of their first play."""
    plays = _get_listener_plays(history, "play_date")
    active_weeks = plays.select(
        "user_id", week_start(F.col("play_date")).alias("week")
    ).distinct()
    cohort_activity = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = trunc_div(F.datediff("week", "cohort_week"), 7).cast("int")
    return (
        count_by_key(
            cohort_activity.withColumn("weeks_since", weeks_since),
            ["cohort_week", "weeks_since"],
            "listeners",
        )
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def weekly_conversion(events: DataFrame) -> DataFrame:
    """Count free users, paid users, upgrades and downgrades per week."""
    level = F.col("level")
    previous_level = F.col("previous_level")
    return (
        get_level_observations(events)
        .groupBy(week_start(event_date()).alias("week_start"), "user_id")
        .agg(
            F.bool_or(level == "free").alias("free"),
            F.bool_or(level == "paid").alias("paid"),
            F.count_if((previous_level == "free") & (level == "paid")).alias(
                "upgrades"
            ),
            F.count_if((previous_level == "paid") & (level == "free")).alias(
                "downgrades"
            ),
        )
        .groupBy("week_start")
        .agg(
            F.count_if("free").alias("free_users"),
            F.count_if("paid").alias("paid_users"),
            F.sum("upgrades").alias("upgrades"),
            F.sum("downgrades").alias("downgrades"),
        )
    )
