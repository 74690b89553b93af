"""Approximate aggregations using bounded-size sketches, for cases where exact results would shuffle every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date, week_start
from playmart.model import SONGS
from playmart.operators.frames import filter_not_null, union_with_label, count_by_key
from playmart.plans.events import SESSION_KEY, filter_session_events, exclude_guests
from playmart.plans.star import (
    ARTIST_COLUMNS,
    USER_COLUMNS,
    total_plays,
    build_weighted_plays,
)
from playmart.sources.dataset import History

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Sketches are first merged into this many groups, so no single task receives a sketch from every other task.
_MERGE_GROUPS = 256

_MAX_SPAN = 2**63 - 1


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def _group_by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def listeners_per_artist(history: History) -> DataFrame:
    """Return the exact play count and approximate listener count per artist, excluding guests."""
    plays = exclude_guests(build_weighted_plays(history, "artist_id", "user_id"))
    listeners = F.hll_sketch_estimate(_hll_sketch("user_id"))
    return plays.groupBy("artist_id").agg(
        total_plays(), listeners.alias("listeners_estimate")
    )


def daily_audience(history: History) -> DataFrame:
    """Return the exact play count and an HLL sketch of listeners per date, excluding guests."""
    plays = exclude_guests(build_weighted_plays(history, "start_time", "user_id"))
    play_date = utc_date(F.col("start_time")).alias("play_date")
    return plays.groupBy(play_date).agg(
        total_plays(), _hll_sketch("user_id").alias("sketch")
    )


def audience_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_audience` output to plays and approximate listeners by day, week and month, plus a grand total."""
    date = F.col("play_date")
    period_starts = {
        "day": date,
        "week": week_start(date),
        "month": F.trunc(date, "month"),
        "all": F.lit(None).cast("date"),
    }
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        daily_sketches.select(
            F.explode(period_map).alias("grain", "period_start"), "plays", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            total_plays(),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "listeners_estimate"
            ),
        )
    )


def frequent_titles(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: every title with at least `min_share` of song events, and none with less than half that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of its rows, and may omit a title with twice
    that frequency. Sketches are sized to keep both within `min_share` / 4, and the threshold is 0.75 * `min_share`.
    """
    songs = filter_not_null(events, "song").select("song")
    k = math.ceil(8 / min_share)
    max_items_tracked = math.ceil(3.5 * 8 / min_share)
    top_k = F.call_function("approx_top_k", "song", F.lit(k), F.lit(max_items_tracked))
    return (
        _group_by_merge_group(songs)
        .agg(top_k.alias("top"))
        .select(F.inline("top"))
        .groupBy(F.col("item").alias("song"))
        .agg(F.sum("count").alias("events_estimate"))
        .withColumn("song_events", count_by_key(songs, [], "song_events").scalar())
        .filter(F.col("events_estimate") >= F.col("song_events") * min_share * 0.75)
    )


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles, within 0.1 percentile points, for sessions with and without a paid event."""
    duration_ms = F.coalesce(F.try_subtract(F.max("ts"), F.min("ts")), F.lit(_MAX_SPAN))
    has_paid_event = F.bool_or(F.col("level").eqNullSafe("paid"))
    sessions = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(duration_ms.alias("span"), has_paid_event.alias("paid"))
    )
    duration_percentiles = F.percentile_approx(
        "span", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    session_stats = sessions.groupBy("paid").agg(
        F.count("*").alias("sessions"), duration_percentiles.alias("spans")
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "spans")
    ).alias("percentile", "span_ms")
    return session_stats.select("*", exploded_percentiles).select(
        "paid", "percentile", "sessions", "span_ms"
    )


def estimate_dimension_sizes(history: History) -> DataFrame:
    """Estimate the row count of each dimension table without building it."""
    dimension_sources = {
        "users": filter_not_null(history.events, "userid", "firstname").select(
            *USER_COLUMNS.values()
        ),
        "songs": history.catalog.select(*SONGS.columns),
        "artists": filter_not_null(history.catalog, "artist_id").select(
            *ARTIST_COLUMNS.values()
        ),
        "time": build_weighted_plays(history, "start_time").select("start_time"),
    }

    def estimate_distinct_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so (null, 'a') and ('a', null) would collide without the null flags.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        sketches = _group_by_merge_group(df).agg(_hll_sketch(row_hash).alias("sketch"))
        return sketches.agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rows_estimate")
        )

    return union_with_label(
        "table_name",
        {name: estimate_distinct_rows(df) for name, df in dimension_sources.items()},
    )
