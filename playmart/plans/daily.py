"""A daily play aggregate table that handles late-arriving and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import DAY_MS, clamp_epoch_ms
from playmart.operators.frames import filter_not_null
from playmart.plans.events import event_date
from playmart.plans.star import build_weighted_plays
from playmart.schema import Field, Table
from playmart.sources.dataset import History
from playmart.sources.warehouse import Warehouse

DAILY_PLAYS = Table(
    "daily_plays",
    (Field("play_date", "date"), Field("plays", "bigint"), Field("users", "bigint")),
    section_by=lambda: F.col("play_date"),
)


def daily_plays(history: History) -> DataFrame:
    """Count plays and distinct user ids per UTC date, after dropping exact duplicate events."""
    plays = build_weighted_plays(
        history._replace(events=history.events.distinct()), "ts", "user_id"
    )
    return plays.groupBy(event_date().alias("play_date")).agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("users")
    )


def refresh_daily_plays(
    warehouse: Warehouse, history: History, new_events: DataFrame | None = None
) -> None:
    """Recompute `daily_plays` for the dates with song plays in `new_events`, or for all dates if it is omitted.

    `history` must include the new events. Distinct user counts are not additive and redelivered events must not be
    double-counted, so each affected date is recomputed from all its events. This also makes the refresh idempotent.
    """
    events, partitions = history.events, None
    if new_events is not None:
        new_events = filter_not_null(new_events, "song", "ts").select(
            clamp_epoch_ms(F.col("ts")).alias("ts")
        )
        start_ts, end_ts = new_events.agg(
            F.min("ts") - DAY_MS, F.max("ts") + DAY_MS
        ).first()
        events_in_range = events.filter(F.col("ts").between(start_ts, end_ts))
        # There are fewer than four million possible dates, which bounds the broadcast size.
        affected_dates = F.broadcast(
            new_events.select(event_date().alias("touched")).distinct()
        )
        events = events_in_range.join(
            affected_dates, event_date() == F.col("touched"), "semi"
        )
        partitions = DAILY_PLAYS.sections_of(
            new_events.select(event_date().alias("play_date"))
        )
    # There are few rows, but each is written to its own file, so repartition to write them in parallel.
    daily_counts = daily_plays(history._replace(events=events)).repartition(
        warehouse.spark.sparkContext.defaultParallelism
    )
    warehouse.replace(DAILY_PLAYS, daily_counts, sections=partitions)
