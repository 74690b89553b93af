"""Streaming jobs that maintain aggregate tables and update them for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import hour_start
from playmart.operators.changes import apply_bloom_filter
from playmart.operators.frames import filter_not_null, union_all
from playmart.plans.star import (
    filter_valid_song_events,
    seconds_played,
    total_plays,
    join_catalog_weights,
)
from playmart.schema import Field, Table
from playmart.sources.changelogs import append_changes, compact_changelog
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamJob

HOURLY_PLAYS = Table(
    "hourly_plays",
    (
        Field("hour_start", "timestamp"),
        Field("level", "string"),
        Field("plays", "bigint"),
        Field("seconds", "decimal(19,5)"),
    ),
)

# Both tables are changelogs: the first holds each batch's new plays, the second each batch's top title per location.
LOCATION_TITLE_PLAYS = Table(
    "location_title_plays",
    (
        Field("location", "string"),
        Field("title", "string"),
        Field("plays", "bigint", merge="sum(plays)"),
    ),
    hash_key="location",
    buckets=64,
    sort_key="location",
)
LOCATION_LEADERBOARD = Table(
    "location_board",
    (
        Field("location", "string"),
        Field("title", "string", merge="min(struct(-plays, title)).title"),
        Field("plays", "bigint", merge="max(plays)"),
        Field("location_plays", "bigint", merge="sum(location_plays)"),
    ),
)


def hourly_plays_feed(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> StreamJob:
    """Maintain play counts and playing time per hour and level in `hourly_plays`. Late events count by event time."""
    warehouse.create(HOURLY_PLAYS)

    def update_hourly_totals(batch_df: DataFrame, load_id: str) -> None:
        plays = join_catalog_weights(batch_df, catalog).withColumn(
            "hour_start", hour_start(F.col("start_time"))
        )
        batch_totals = plays.groupBy("hour_start", "level").agg(
            total_plays(), seconds_played()
        )
        hourly_groups = batch_totals.unionByName(warehouse.read(HOURLY_PLAYS)).groupBy(
            "hour_start", "level"
        )
        warehouse.replace(
            HOURLY_PLAYS,
            hourly_groups.agg(total_plays(), F.sum("seconds").alias("seconds")),
            load_id,
        )

    return StreamJob(
        filter_valid_song_events(events).select(
            "title", "start_time", "level", "duration"
        ),
        update_hourly_totals,
    )


def location_board_feed(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> StreamJob:
    """Maintain each location's most played title in `location_board`.

    Counts only increase, so a location's top title is either unchanged or in the current batch. Only the batch's titles
    are aggregated, reading just their locations' buckets, and only the top one per location is appended.
    """
    warehouse.create(LOCATION_LEADERBOARD)
    keys = ["location", "title"]

    def update_leaderboard(batch_df: DataFrame, load_id: str) -> None:
        counts_table = warehouse.as_recorded(LOCATION_TITLE_PLAYS)
        batch_counts = (
            join_catalog_weights(batch_df, catalog).groupBy(*keys).agg(total_plays())
        )
        batch_counts = warehouse.append(
            counts_table, batch_counts.repartition(counts_table.section()), load_id
        )
        bucket_rows = warehouse.read_files(
            counts_table,
            warehouse.pieces(
                counts_table, sections=counts_table.sections_of(batch_counts)
            ),
        )
        # The Bloom filter keeps either all rows for a key or none, so even false positives get correct totals.
        totals = (
            apply_bloom_filter(bucket_rows, batch_counts.select(*keys))
            .groupBy(*keys)
            .agg(total_plays())
        )
        changes = union_all(
            [totals, batch_counts.withColumn("location_plays", F.col("plays"))]
        ).groupBy("location")
        top_titles = changes.agg(
            *(
                F.expr(field.merge).alias(field.name)
                for field in LOCATION_LEADERBOARD.fields
                if field.merge
            )
        )
        append_changes(warehouse, LOCATION_LEADERBOARD, top_titles, load_id)
        compact_changelog(warehouse, counts_table)

    return StreamJob(
        filter_not_null(filter_valid_song_events(events), "location").select(
            *keys, "ts"
        ),
        update_leaderboard,
    )
