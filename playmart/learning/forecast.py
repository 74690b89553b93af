"""Forecast one week of hourly play counts from the preceding weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import DAY_MS, HOUR_MS, WEEK_MS, floor_div, trunc_div
from playmart.operators.frames import union_all
from playmart.plans.star import build_weighted_plays
from playmart.sources.dataset import History


def hourly_forecast(
    history: History, cutoff_ms: int, lookback_weeks: int = 4
) -> DataFrame:
    """Return `actual` and `forecast` plays for the 168 hours from the cutoff, forecasting from earlier plays only.

    An hour's forecast is the average total for its day of the week times the hour's average share of a day. This
    estimates 31 parameters rather than 168, which reduces overfitting. If the history is shorter than
    `lookback_weeks`, each day of the week is averaged over its occurrences since the first play.
    """
    offset_ms = F.col("ts") - cutoff_ms
    hour = F.col("hour")
    events = history.events.filter(
        F.col("ts").between(
            cutoff_ms - lookback_weeks * WEEK_MS, cutoff_ms + WEEK_MS - 1
        )
    )
    plays = build_weighted_plays(history._replace(events=events), "ts")
    hour_spine = events.sparkSession.range(0, WEEK_MS // HOUR_MS, numPartitions=1).toDF(
        "hour"
    )
    hourly_counts = (
        union_all(
            [
                plays.withColumn(
                    "hour", trunc_div(F.pmod(offset_ms, F.lit(WEEK_MS)), HOUR_MS)
                ),
                hour_spine,
            ]
        )
        .groupBy("hour")
        .agg(
            F.sum(F.when(offset_ms >= 0, F.col("plays")).otherwise(0)).alias("actual"),
            F.sum(F.when(offset_ms < 0, F.col("plays")).otherwise(0)).alias("earlier"),
            F.min(F.when(offset_ms < 0, floor_div(offset_ms, DAY_MS))).alias(
                "first_day"
            ),
        )
    )
    first_day = hourly_counts.agg(F.min("first_day")).scalar()
    day_occurrences = F.greatest(
        F.floor((trunc_div(hour, 24) - first_day) / 7), F.lit(1)
    )
    hourly_counts = hourly_counts.withColumn(
        "usual", F.col("earlier") / day_occurrences
    )
    day_window = Window.partitionBy(trunc_div(hour, 24))
    hour_of_day_window = Window.partitionBy(hour % 24)
    share_of_day = F.try_divide(
        F.sum("usual").over(hour_of_day_window),
        F.sum("day_total").over(hour_of_day_window),
    )
    return hourly_counts.withColumn(
        "day_total", F.sum("usual").over(day_window)
    ).select(
        F.timestamp_millis(hour * HOUR_MS + cutoff_ms).alias("hour_start"),
        "actual",
        (F.col("day_total") * F.coalesce(share_of_day, F.lit(0))).alias("forecast"),
    )
