"""Incrementally load new files into an existing star schema.

An update first records its staging loads as lineage, then writes the five star tables under one load id, `time`
last. A lineage entry whose load id is missing from `time` marks an interrupted job, which the next update resumes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    SONGS_STAGING,
    TIME,
    USERS,
)
from playmart.operators.changes import apply_bloom_filter, find_new_rows
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import lookup_join
from playmart.plans import etl, star
from playmart.plans.etl import DEFAULT_BUILD_CONFIG, Rules
from playmart.plans.inserts import insert
from playmart.plans.staging import load_source, exclude_loaded_files
from playmart.schema import Table
from playmart.session import run_concurrently
from playmart.sources.dataset import History
from playmart.sources.raw import Delivery, RawSource
from playmart.sources.warehouse import Warehouse, new_load_id

_BACKFILL = "backfill"

# The processing stage of a completed star load and of the staging loads it consumed.
SETTLED = "settled"


def ingest_delivery(
    warehouse: Warehouse, delivery: Delivery, config: Rules = DEFAULT_BUILD_CONFIG
) -> str:
    """Stage files that have not been loaded yet, then run `update_star`."""
    _stage_new_files(warehouse, delivery, new_load_id(), config)
    return update_star(warehouse, config)


def backfill_catalog(
    warehouse: Warehouse, songs: RawSource, config: Rules = DEFAULT_BUILD_CONFIG
) -> str:
    """Ingest song files like `ingest_delivery`, but match old events only against titles new to the catalog."""
    _stage_new_files(warehouse, [songs], new_load_id(_BACKFILL), config)
    return update_star(warehouse, config)


def _stage_new_files(
    warehouse: Warehouse, sources: Iterable[RawSource], load_id: str, config: Rules
) -> None:
    def stage_source(source: RawSource) -> None:
        load_source(
            warehouse, exclude_loaded_files(warehouse, source), load_id, config.on_error
        )

    run_concurrently(
        warehouse.spark,
        *(partial(stage_source, source) for source in sources),
        in_turn=config.strict,
    )


def update_star(warehouse: Warehouse, config: Rules = DEFAULT_BUILD_CONFIG) -> str:
    """Load data staged since the last build or update into the star schema and return the load id.

    The result matches a full rebuild except for the fact table's surrogate keys: new events are joined to all
    songs, old events are joined to new songs, and only rows not already present are added to the dimensions.
    """
    for table in ALL_TABLES:
        warehouse.create(table)
    staging_loads = etl.get_staged_load_ids(warehouse)
    lineage = etl.read_lineage(warehouse)
    processed_loads = {
        staging_load
        for completed_id in warehouse.loads(TIME)
        for staging_load in lineage.pop(completed_id, ())
    }
    # A run interrupted repeatedly has one lineage entry per attempt. Resume the attempt that wrote the fact table.
    for interrupted_id in sorted(
        lineage, key=lambda load_id: not warehouse.has_load(SONGPLAYS, load_id)
    ):
        if lineage[interrupted_id] <= staging_loads - processed_loads:
            _extend_star(
                warehouse,
                processed_loads,
                lineage[interrupted_id],
                interrupted_id,
                config,
            )
            processed_loads |= lineage[interrupted_id]

    load_id = new_load_id("update")
    etl.record_lineage(warehouse, staging_loads - processed_loads, load_id)
    _extend_star(
        warehouse, processed_loads, staging_loads - processed_loads, load_id, config
    )
    return load_id


def get_load_stage_lookup(warehouse: Warehouse) -> Callable[[str], object]:
    """Return a function mapping a load id to its processing stage. Loads at the same stage are always read together."""
    lineage = etl.read_lineage(warehouse)
    completed_loads = set(warehouse.loads(TIME))
    settled_loads = completed_loads.union(
        *(lineage.pop(load_id, ()) for load_id in completed_loads)
    )
    stored_loads = {
        load_id for table in ALL_TABLES for load_id in warehouse.loads(table)
    }

    def get_load_stage(load_id: str) -> object:
        if load_id in settled_loads:
            return SETTLED
        interrupted_ids = frozenset(
            update_id
            for update_id, staging_loads in lineage.items()
            if load_id == update_id or load_id in staging_loads
        )
        return interrupted_ids, load_id.startswith(_BACKFILL), load_id in stored_loads

    return get_load_stage


def _extend_star(
    warehouse: Warehouse,
    old_loads: set[str],
    new_loads: set[str],
    load_id: str,
    config: Rules,
) -> None:
    def append_new_rows(table: Table) -> None:
        if table is SONGPLAYS:
            new_rows = _find_new_matches(warehouse, old_loads, new_loads, config)
        else:
            candidates = star.build_dimension_candidates(
                etl.read_staged_history(warehouse, new_loads), table
            )
            new_rows = (
                find_new_rows(candidates, warehouse.read(table))
                if warehouse.pieces(table)
                else candidates
            )
        insert(warehouse, table, new_rows, load_id, config.strict)

    jobs = [
        partial(append_new_rows, table) for table in (SONGPLAYS, USERS, SONGS, ARTISTS)
    ]
    run_concurrently(warehouse.spark, *jobs, in_turn=config.strict)
    append_new_time_rows(
        warehouse, warehouse.read(SONGPLAYS, [load_id]), load_id, config
    )


def _find_new_matches(
    warehouse: Warehouse, old_loads: set[str], new_loads: set[str], config: Rules
) -> DataFrame:
    """Return matches involving a new event or a new song. Old rows are Bloom-filtered by title before the join."""
    old = etl.read_staged_history(warehouse, old_loads)
    new = etl.read_staged_history(warehouse, new_loads)
    candidate_songs = apply_bloom_filter(
        old.catalog, new.events.select(F.col("song").alias("title"))
    )
    new_event_matches = star.build_fact_candidates(
        History(new.events, candidate_songs.union(new.catalog)), config.match
    )

    backfill_loads = {load_id for load_id in new_loads if load_id.startswith(_BACKFILL)}
    new_songs = warehouse.read(SONGS_STAGING, new_loads - backfill_loads)
    if backfill_loads:
        # An event needs backfilling only if its title is new to the catalog, so filter the songs instead of the log.
        backfill_songs = filter_not_null(
            warehouse.read(SONGS_STAGING, backfill_loads), "title"
        )
        songs_with_new_titles = lookup_join(
            backfill_songs, old.catalog.select("title").distinct(), ["title"], "anti"
        )
        new_songs = new_songs.unionByName(songs_with_new_titles)
    candidate_events = apply_bloom_filter(
        old.events, new_songs.select(F.col("title").alias("song"))
    )
    return new_event_matches.union(
        star.build_fact_candidates(History(candidate_events, new_songs), config.match)
    )


def append_new_time_rows(
    warehouse: Warehouse,
    plays: DataFrame,
    load_id: str,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> None:
    """Append a `time` row for each `start_time` in `plays` that is not already in the dimension."""
    new_start_times = find_new_rows(
        plays.select("start_time"),
        warehouse.read(TIME, sections=TIME.sections_of(plays)),
    )
    insert(
        warehouse, TIME, star.build_time_rows(new_start_times, config.weekdays), load_id
    )
