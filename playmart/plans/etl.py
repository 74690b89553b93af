"""Warehouse lifecycle: reset, stage, populate the star schema, resume and tear down."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import TUESDAY_TO_SATURDAY
from playmart.model import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.constraints import (
    LoadRefused,
    enforce_constraints,
    first_missing_column,
)
from playmart.operators.frames import union_with_label
from playmart.operators.sizing import repartition_if_small
from playmart.plans import star
from playmart.plans.inserts import insert, get_quarantine_table, rejected_rows
from playmart.plans.reports import standard_reports
from playmart.plans.staging import OnError, load_source
from playmart.schema import Table
from playmart.session import run_concurrently
from playmart.sources.dataset import History
from playmart.sources.raw import Delivery, RawSource
from playmart.sources.warehouse import Warehouse, new_load_id

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rules:
    """Configuration for a star schema build.

    `match` lists the join keys between events and the catalog, and `weekdays` the day numbers that the time
    dimension flags as weekdays. A `strict` build fails on the first invalid row instead of quarantining it.
    """

    match: Collection[str] = star.TITLE_MATCH
    weekdays: Collection[int] = TUESDAY_TO_SATURDAY
    strict: bool = False

    @property
    def on_error(self) -> OnError:
        return OnError.FAIL if self.strict else OnError.SKIP_RECORD


DEFAULT_BUILD_CONFIG = Rules()

# Table properties on `time` map each star load to its staging loads. An entry is committed once `time` has that load.
_INPUTS_PROPERTY_PREFIX = "inputs."


def drop_core_tables(warehouse: Warehouse) -> None:
    """Drop the seven core tables and their data, keeping quarantine tables and any others."""
    for table in ALL_TABLES:
        warehouse.drop(table)


def reset(warehouse: Warehouse) -> None:
    """Drop the seven core tables and recreate them empty with their declared schemas."""
    drop_core_tables(warehouse)
    for table in ALL_TABLES:
        warehouse.create(table)


def read_staged_history(
    warehouse: Warehouse, load_ids: Collection[str] | None = None
) -> History:
    """Read the staging tables, optionally filtered to `load_ids`."""
    return History(*(warehouse.read(table, load_ids) for table in STAGING_TABLES))


def get_staged_load_ids(warehouse: Warehouse) -> set[str]:
    return {load_id for table in STAGING_TABLES for load_id in warehouse.loads(table)}


def record_lineage(
    warehouse: Warehouse, staging_loads: Collection[str], load_id: str
) -> None:
    """Record the staging loads consumed by a star load, so that incremental updates skip them."""
    warehouse.set_properties(
        TIME, {_INPUTS_PROPERTY_PREFIX + load_id: sorted(staging_loads)}
    )


def read_lineage(warehouse: Warehouse) -> dict[str, set[str]]:
    """Return a mapping from each star load id to its staging load ids."""
    properties = warehouse.properties(TIME).items()
    return {
        key.removeprefix(_INPUTS_PROPERTY_PREFIX): set(load_ids)
        for key, load_ids in properties
        if key.startswith(_INPUTS_PROPERTY_PREFIX)
    }


def offered_rows(
    warehouse: Warehouse,
    table: Table,
    history: History,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> DataFrame:
    """Build a star table's candidate rows, before validation. The time dimension derives from the stored fact table."""
    if table is SONGPLAYS:
        return star.build_fact_candidates(
            history._replace(events=repartition_if_small(history.events)), config.match
        )
    if table is TIME:
        return star.build_time_rows(warehouse.read(SONGPLAYS), config.weekdays)
    return star.build_dimension_candidates(history, table)


def populate_table(
    warehouse: Warehouse,
    table: Table,
    history: History,
    config: Rules = DEFAULT_BUILD_CONFIG,
    load_id: str | None = None,
) -> DataFrame:
    """Append the rows derived from `history` to one star table and return them as stored."""
    return insert(
        warehouse,
        table,
        offered_rows(warehouse, table, history, config),
        load_id,
        config.strict,
    )


def _stage_table(
    warehouse: Warehouse,
    table: Table,
    source: RawSource | DataFrame,
    config: Rules,
    load_id: str,
) -> None:
    if isinstance(source, RawSource):
        load_source(warehouse, source, load_id, config.on_error)
    else:
        warehouse.append(
            table,
            (
                enforce_constraints(source, warehouse.as_recorded(table))
                if config.strict
                else source
            ),
            load_id,
        )


def stage(
    warehouse: Warehouse,
    sources: Delivery | History,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> None:
    """Append raw JSON or typed DataFrames to both staging tables."""
    load_id = new_load_id()
    table_sources = zip(STAGING_TABLES, sources, strict=True)
    jobs = [
        partial(_stage_table, warehouse, table, source, config, load_id)
        for table, source in table_sources
    ]
    run_concurrently(warehouse.spark, *jobs, in_turn=config.strict)


def populate(
    warehouse: Warehouse,
    history: History,
    config: Rules = DEFAULT_BUILD_CONFIG,
    load_id: str | None = None,
) -> None:
    """Append to the fact table and the four dimensions.

    Only the time dimension depends on the fact table, so the other inserts run concurrently with those two.
    A strict build runs them all sequentially, so that no table is loaded after a failure.
    """
    load_id = load_id or new_load_id()

    def populate_sequentially(*tables: Table) -> None:
        for table in tables:
            populate_table(warehouse, table, history, config, load_id)

    chains = (
        [STAR_TABLES]
        if config.strict
        else [(SONGPLAYS, TIME), (USERS,), (SONGS,), (ARTISTS,)]
    )
    run_concurrently(
        warehouse.spark, *(partial(populate_sequentially, *chain) for chain in chains)
    )


def build_star(warehouse: Warehouse, config: Rules = DEFAULT_BUILD_CONFIG) -> None:
    """Populate the star schema from all staged data."""
    staging_loads = get_staged_load_ids(warehouse)
    load_id = new_load_id()
    record_lineage(warehouse, staging_loads, load_id)
    populate(warehouse, read_staged_history(warehouse, staging_loads), config, load_id)


def run(
    warehouse: Warehouse,
    sources: Delivery | History,
    config: Rules = DEFAULT_BUILD_CONFIG,
) -> None:
    """Stage the sources, then populate the star schema from all staged data.

    Writes are append-only, so rerunning on the same database without `reset` duplicates earlier rows.
    Use `incremental.ingest_delivery` to update an existing star schema.
    """
    stage(warehouse, sources, config)
    build_star(warehouse, config)


def get_completed_tables(warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Map each table completed by `run_id` to the attempt number that loaded it."""
    prefix = _attempt_id(run_id, "")
    return {
        table.name: int(load_id.removeprefix(prefix))
        for table in ALL_TABLES
        for load_id in warehouse.loads(table)
        if load_id.startswith(prefix)
    }


def _attempt_id(run_id: str, attempt: int | str) -> str:
    return f"{run_id}.attempt-{attempt}"


def resume_run(
    warehouse: Warehouse,
    sources: Delivery | History,
    run_id: str,
    config: Rules = DEFAULT_BUILD_CONFIG,
    until: Table = TIME,
) -> None:
    """Start or resume a run, loading its pending tables in order up to and including `until`.

    Publishing a table's load also marks the step as complete, so the write and the checkpoint are atomic.
    """
    completed = get_completed_tables(warehouse, run_id)
    load_id = _attempt_id(run_id, max(completed.values(), default=0) + 1)
    pending_tables = [
        table
        for table in ALL_TABLES[: ALL_TABLES.index(until) + 1]
        if table.name not in completed
    ]
    for table, source in zip(STAGING_TABLES, sources, strict=True):
        if table in pending_tables:
            _stage_table(warehouse, table, source, config, load_id)

    if pending_star_tables := [
        table for table in pending_tables if table in STAR_TABLES
    ]:
        # Build all five tables from the fact table's staging loads, even if more data has been staged since.
        fact_attempt = completed.get(SONGPLAYS.name)
        staging_loads = (
            read_lineage(warehouse)[_attempt_id(run_id, fact_attempt)]
            if fact_attempt
            else get_staged_load_ids(warehouse)
        )
        record_lineage(warehouse, staging_loads, load_id)
        for table in pending_star_tables:
            populate_table(
                warehouse,
                table,
                read_staged_history(warehouse, staging_loads),
                config,
                load_id,
            )


def summarize_star(warehouse: Warehouse) -> DataFrame:
    """Count the rows stored, rejected for nulls and rejected for string length in each star table."""
    outcomes = {
        table.name: warehouse.read(table).select(F.lit("row_count").alias("kind"))
        for table in STAR_TABLES
    }
    rejection_reason = F.when(F.isnull("missing_column"), "too_long_rows").otherwise(
        "null_rows"
    )
    for table in STAR_TABLES:
        if warehouse.exists(get_quarantine_table(table)):
            outcomes[table.name] = outcomes[table.name].union(
                rejected_rows(warehouse, table).select(rejection_reason)
            )
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("row_count", "null_rows", "too_long_rows")
    ]
    return union_with_label(
        "table_name", {name: df.agg(*counts) for name, df in outcomes.items()}
    )


def summarize_run(warehouse: Warehouse) -> DataFrame:
    """Combine the row counts and both standard reports into one DataFrame of (section, label, detail, total)."""
    counts = warehouse.row_counts(ALL_TABLES).selectExpr(
        "'row_count'", "table_name", "string(NULL)", "row_count"
    )
    reports = standard_reports(star.StoredStar(warehouse))
    reports = reports.selectExpr(
        "report", "label", "coalesce(string(year), location)", "reproductions"
    )
    return counts.union(reports).toDF("section", "label", "detail", "total")


def try_strict_build(warehouse: Warehouse, history: History) -> DataFrame:
    """Run a strict build and return a status row per step instead of raising `LoadRefused`.

    Counts of candidate rows and rows missing a required value are included for skipped steps too, so that
    a single report shows everything blocking a strict build.
    """
    config = Rules(strict=True)
    load_id = new_load_id()
    failed_table = None
    for table in STAR_TABLES:
        warehouse.create(table)
    try:
        populate(warehouse, history, config, load_id)
    except LoadRefused as error:
        logger.warning("strict build stopped: %s", error)
        failed_table = error.table

    steps = {}
    for step_no, table in enumerate(STAR_TABLES, start=1):
        incomplete_status = "failed" if table.name == failed_table else "skipped"
        steps[table.name] = offered_rows(warehouse, table, history, config).agg(
            F.lit(step_no).alias("step_no"),
            F.count("*").alias("offered_rows"),
            F.count(first_missing_column(table)).alias("bad_rows"),
            F.lit(
                "stored" if warehouse.has_load(table, load_id) else incomplete_status
            ).alias("status"),
        )
    return union_with_label("table_name", steps).join(
        warehouse.row_counts(STAR_TABLES, "stored_rows"), "table_name"
    )
