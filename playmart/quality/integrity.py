"""Audits of the star schema's required columns and its undeclared primary and foreign keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.model import ARTISTS, DIMENSION_KEYS, SONGPLAYS, SONGS, TIME, USERS
from playmart.operators.frames import (
    union_with_label,
    create_local_df,
    aggregate_per_column,
    count_by_key,
    union_all,
)
from playmart.operators.sizing import repartition_by_keys
from playmart.plans.star import (
    Star,
    build_dimension_candidates,
    song_events,
    total_plays,
)
from playmart.schema import Table
from playmart.sources.dataset import History


def _count_null_patterns(df: DataFrame, count_col: str) -> DataFrame:
    """Count the rows on one side of the title join by title and by which required fact columns are null."""
    required_cols = [name for name in SONGPLAYS.required_columns if name in df.columns]
    flagged = df.select(
        "title",
        *(F.when(F.isnotnull(name), True).alias(name) for name in required_cols),
    )
    return count_by_key(flagged, flagged.columns, count_col)


def _count_nulls(df: DataFrame, table: Table, weight: Column) -> DataFrame:
    metrics = {
        name: [
            F.sum(weight).alias("checked_rows"),
            F.sum(F.when(F.isnull(name), weight)).alias("null_rows"),
        ]
        for name in table.required_columns
    }
    return aggregate_per_column(df, metrics).fillna(0)


def audit_required_values(history: History) -> DataFrame:
    """Count nulls in each required star schema column across the candidate rows a build would produce."""
    events = _count_null_patterns(song_events(history.events), "events")
    songs = _count_null_patterns(history.catalog, "songs")
    matched = events.join(songs, "title")
    audits = {
        SONGPLAYS.name: _count_nulls(
            matched, SONGPLAYS, F.col("events") * F.col("songs")
        )
    }
    for table in (USERS, ARTISTS):
        audits[table.name] = _count_nulls(
            build_dimension_candidates(history, table), table, F.lit(1)
        )
    return union_with_label("table_name", audits)


def _key_as_string(key: str) -> Column:
    # Use epoch seconds: distinct timestamps can cast to the same string when daylight saving time ends.
    value = F.unix_seconds(key) if key == "start_time" else F.col(key)
    return value.cast("string").alias("key_value")


def _count_key_usage(star: Star, dimensions: Collection[Table]) -> DataFrame:
    """Count the `dimension_rows` and referencing `plays` for each dimension and `key_value`.

    Uses one aggregation per dimension instead of a join. IDs repeat across plays and benefit from map-side aggregation.
    Timestamps are nearly unique and would fill the hash table with the whole split, so they are repartitioned first.
    """
    usage = {}
    for table in dimensions:
        key = DIMENSION_KEYS[table]
        fact_keys = star.plays_of(key).select(
            key, F.lit(0).alias("dimension_rows"), "plays"
        )
        all_keys = fact_keys.union(
            star.dimension(table).select(key, F.lit(1), F.lit(0))
        )
        grouped = (
            repartition_by_keys(all_keys, key) if table is TIME else all_keys
        ).groupBy(key)
        totals = grouped.agg(
            F.sum("dimension_rows").alias("dimension_rows"), total_plays()
        )
        usage[table.name] = totals.select(
            _key_as_string(key), "dimension_rows", "plays"
        )
    return union_with_label("table_name", usage)


def find_key_conflicts(star: Star) -> DataFrame:
    """Find duplicate dimension keys and the number of plays that a join on each would overcount."""
    return _count_key_usage(star, (USERS, SONGS, ARTISTS)).filter(
        "key_value IS NOT NULL AND dimension_rows > 1"
    )


def audit_orphans(star: Star) -> DataFrame:
    """Count orphaned plays, plays matching multiple rows, and unreferenced rows for each dimension."""
    usage = _count_key_usage(star, DIMENSION_KEYS)
    dimension_names = create_local_df(
        usage.sparkSession,
        [(table.name,) for table in DIMENSION_KEYS],
        "table_name string",
    )
    dimension_rows = F.col("dimension_rows")
    plays = F.col("plays")
    return (
        union_all([usage, dimension_names])
        .groupBy("table_name")
        .agg(
            F.sum(F.when(dimension_rows == 0, plays).otherwise(0)).alias(
                "orphan_plays"
            ),
            F.sum(F.when(dimension_rows > 1, plays).otherwise(0)).alias(
                "multiplied_plays"
            ),
            F.sum(F.when(plays == 0, dimension_rows).otherwise(0)).alias("unused_rows"),
        )
    )
