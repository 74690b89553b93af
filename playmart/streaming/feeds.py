"""Streaming jobs that load the core warehouse tables, reusing the batch jobs' code."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from playmart.model import EVENTS_STAGING, SONGPLAYS, TIME
from playmart.operators.changes import find_new_rows
from playmart.plans import dimensions, star
from playmart.plans.etl import DEFAULT_BUILD_CONFIG, Rules
from playmart.plans.events import event_date
from playmart.plans.incremental import append_new_time_rows
from playmart.plans.inserts import insert
from playmart.plans.staging import load_source, exclude_loaded_files
from playmart.schema import Table
from playmart.session import materialize, scratch_folder
from playmart.sources.raw import RawSource, add_read_order
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamJob

UNIQUE_EVENTS = Table("unique_events", EVENTS_STAGING.fields, section_by=event_date)


def staging_feed(
    warehouse: Warehouse, source: RawSource, skip_loaded_files: bool = False
) -> StreamJob:
    """Append a streaming source's valid records to its staging table and quarantine the rest.

    `skip_loaded_files` lets the stream take over a prefix from batch loads. Each file must then arrive in a single
    micro-batch, as it does with `scan_lines`.
    """
    warehouse.create(source.table)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_source = source.with_bodies(add_read_order(batch_df))
        load_source(
            warehouse,
            (
                exclude_loaded_files(warehouse, batch_source)
                if skip_loaded_files
                else batch_source
            ),
            load_id,
        )

    return StreamJob(source.bodies, load_batch)


def songplays_feed(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> StreamJob:
    """Join streamed events to the song catalog and append the plays to `songplays` with gapless sequential ids."""
    warehouse.create(SONGPLAYS)

    def append_plays(batch_df: DataFrame, load_id: str) -> None:
        insert(
            warehouse,
            SONGPLAYS,
            star.match_songs(batch_df, catalog, config.match),
            load_id,
            config.strict,
        )

    return StreamJob(star.select_fact_event_columns(events, config.match), append_plays)


def time_feed(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> StreamJob:
    """Append one row to the `time` dimension for each distinct second with a play."""
    warehouse.create(TIME)

    def append_time_rows(batch_df: DataFrame, load_id: str) -> None:
        plays = star.join_catalog_weights(batch_df, catalog, match=config.match)
        with scratch_folder(warehouse.spark, "seconds") as scratch_dir:
            append_new_time_rows(
                warehouse,
                materialize(plays.select("start_time").distinct(), scratch_dir),
                load_id,
                config,
            )

    return StreamJob(
        star.filter_valid_song_events(events).select(*config.match, "start_time"),
        append_time_rows,
    )


def users_feed(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Upsert each user's latest record into `current_users`."""
    warehouse.create(dimensions.CURRENT_USERS)
    return StreamJob(
        dimensions.extract_user_records(events),
        partial(dimensions.merge_users, warehouse),
    )


def unique_events_feed(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Deduplicate events into `unique_events`, keeping the first occurrence no matter how late duplicates arrive.

    Duplicates have the same `ts`, so only the date partitions present in the batch are read.
    """
    warehouse.create(UNIQUE_EVENTS)

    def append_new_events(batch_df: DataFrame, load_id: str) -> None:
        existing_df = warehouse.read(
            UNIQUE_EVENTS, sections=UNIQUE_EVENTS.sections_of(batch_df)
        )
        warehouse.append(
            UNIQUE_EVENTS,
            find_new_rows(batch_df, existing_df).repartitionByRange("ts", "userid"),
            load_id,
        )

    return StreamJob(events, append_new_events)
