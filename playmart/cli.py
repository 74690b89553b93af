"""Command-line interface: one subcommand per warehouse job, plus `query` for running dataset queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.dates import TUESDAY_TO_SATURDAY
from playmart.model import ALL_TABLES, ARTISTS, SONGPLAYS, SONGS, STAGING_TABLES, USERS
from playmart.operators.constraints import LoadRefused
from playmart.operators.frames import union_all
from playmart.plans import etl, incremental, reports, staging, star, upkeep
from playmart.quality.integrity import audit_orphans
from playmart.session import scratch_scope, session_builder
from playmart.sources import layout
from playmart.sources.manifest import list_files
from playmart.sources.raw import Delivery, RawSource, read_json_paths, scan_lines
from playmart.sources.warehouse import Warehouse
from playmart.streaming.feeds import staging_feed
from playmart.streaming.runner import file_stream

_QUERY_PACKAGES = ("plans", "quality", "analytics", "streaming", "learning", "basics")

_OPTIONS = {
    "database": {"help": "name of the database in the session's catalog"},
    "--path": {"help": "the database's folder, unless the catalog knows it"},
    "--events": {"required": True, "help": "prefix of the JSON Lines activity logs"},
    "--songs": {"required": True, "help": "prefix of the song files"},
    "--mapping": {
        "required": True,
        "help": 'file with the event paths: {"jsonpaths": [...]}',
    },
    "--on-error": {
        "type": staging.OnError,
        "choices": list(staging.OnError),
        "default": staging.OnError.SKIP_RECORD,
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at the first faulty row instead of quarantining it",
    },
    "--full-match": {
        "action": "store_true",
        "help": "match plays on artist and duration as well as title",
    },
    "--weekdays": {
        "type": int,
        "nargs": "+",
        "default": TUESDAY_TO_SATURDAY,
        "help": "days to flag; 0 is Sunday",
    },
    "--run-id": {
        "help": "name the run; the same command then resumes it where it stopped"
    },
    "--gender": {"default": reports.REPORT_GENDER},
    "--location": {"default": reports.REPORT_LOCATION},
    "--to": {
        "required": True,
        "help": "database for the copies, which must not have them yet",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--target-mb": {
        "type": int,
        "default": upkeep.TARGET_FILE_BYTES // 2**20,
        "help": "the file size to aim for",
    },
    "--users": {
        "required": True,
        "help": "Parquet file or folder with a column user_id",
    },
    "--limits": {
        "required": True,
        "type": json.loads,
        "help": 'the new limits: {"events_staging": {"song": 400}}',
    },
}
_SOURCES = ("--events", "--songs", "--mapping")
_RULES = ("--strict", "--full-match", "--weekdays")


def _build_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    return Delivery.from_folders(
        spark, options.events, options.songs, read_json_paths(spark, options.mapping)
    )


def _build_rules(options: argparse.Namespace) -> etl.Rules:
    return etl.Rules(
        star.FULL_MATCH if options.full_match else star.TITLE_MATCH,
        options.weekdays,
        options.strict,
    )


def _reset(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop and recreate the seven tables, leaving them empty."""
    etl.reset(warehouse)


def _stage(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the raw JSON into the staging tables."""
    return staging.stage_delivery(
        warehouse, _build_delivery(warehouse.spark, options), on_error=options.on_error
    )


def _populate(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Populate the star schema from the staging tables."""
    etl.build_star(warehouse, _build_rules(options))
    return etl.summarize_star(warehouse)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Stage the raw JSON, populate the star schema, count the rows and run both reports."""
    if options.run_id:
        etl.resume_run(
            warehouse,
            _build_delivery(warehouse.spark, options),
            options.run_id,
            _build_rules(options),
        )
    else:
        etl.run(
            warehouse, _build_delivery(warehouse.spark, options), _build_rules(options)
        )
    return etl.summarize_run(warehouse)


def _increment(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Incrementally load new files into staging and the star schema."""
    incremental.ingest_delivery(
        warehouse, _build_delivery(warehouse.spark, options), _build_rules(options)
    )
    return warehouse.row_counts(ALL_TABLES)


def _update(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Update the star schema with rows loaded by `stage` or `stream` since the last update."""
    incremental.update_star(warehouse, _build_rules(options))
    return warehouse.row_counts(ALL_TABLES)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load new song files and backfill the plays that match them."""
    songs = RawSource.of_song_files(list_files(warehouse.spark, options.songs))
    incremental.backfill_catalog(warehouse, songs, _build_rules(options))
    return warehouse.row_counts(ALL_TABLES)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage log files as they arrive, skipping those already loaded."""
    json_paths = read_json_paths(warehouse.spark, options.mapping)
    # Spark's file stream ignores hidden and empty files, so batch-load them first.
    ignored_files = list_files(warehouse.spark, options.events).filter(
        "size = 0 OR file_path RLIKE '/[_.]'"
    )
    batch_source = staging.exclude_loaded_files(
        warehouse, RawSource.of_log_files(ignored_files, json_paths)
    )
    if not batch_source.manifest.isEmpty():
        staging.load_source(warehouse, batch_source)
    stream_source = RawSource.of_events(
        scan_lines(file_stream(warehouse.spark), options.events), json_paths
    )
    feed = staging_feed(warehouse, stream_source, skip_loaded_files=True)
    feed.start(options.checkpoint, options.interval).awaitTermination()


def _replay(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Raise the staging tables' length limits and load the quarantined records that now pass validation."""
    limits_by_table = {
        table: options.limits.get(table.name, {}) for table in STAGING_TABLES
    }
    replay_results = [
        staging.replay_quarantine(warehouse, table, new_limits)
        for table, new_limits in limits_by_table.items()
    ]
    return union_all(replay_results).groupBy("source", "fault").count()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Compact small files in the seven tables and list the obsolete directories."""
    return upkeep.compact(warehouse, options.target_mb * 2**20)


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete the given users' rows from all tables and list the old directories that must also be deleted."""
    for folder in upkeep.erase_users(
        warehouse, warehouse.spark.read.parquet(options.users)
    ):
        print(f"still to be deleted: {folder}")


def _counts(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Count the rows of the seven tables."""
    return warehouse.row_counts(ALL_TABLES)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show the top artists for a listener gender and the top song for a location."""
    return reports.standard_reports(
        star.StoredStar(warehouse), options.gender, options.location
    )


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Count orphaned plays, plays with multiple dimension matches, and unreferenced dimension rows."""
    return audit_orphans(star.StoredStar(warehouse))


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Save the plays joined to their dimensions as the denormalized table `wide_plays`."""
    warehouse.save(
        "wide_plays",
        reports.wide_plays(*map(warehouse.read, (SONGPLAYS, USERS, SONGS, ARTISTS))),
    )


def _layout(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy the staging tables (bucketed) and songs and artists (sorted by id) to another database."""
    target_warehouse = Warehouse(warehouse.spark, options.to, options.path)
    for table in STAGING_TABLES:
        layout.store_bucketed(target_warehouse, table, warehouse.read(table))
    for table in (SONGS, ARTISTS):
        layout.store_sorted(target_warehouse, table, warehouse.read(table))


def _drop(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop the seven tables with their data."""
    etl.drop_core_tables(warehouse)


_JOBS = {
    "reset": (_reset, ()),
    "stage": (_stage, (*_SOURCES, "--on-error")),
    "populate": (_populate, _RULES),
    "run": (_run, (*_SOURCES, *_RULES, "--run-id")),
    "increment": (_increment, (*_SOURCES, *_RULES)),
    "update": (_update, _RULES),
    "backfill": (_backfill, ("--songs", *_RULES)),
    "stream": (_stream, ("--events", "--mapping", "--checkpoint", "--interval")),
    "replay": (_replay, ("--limits",)),
    "compact": (_compact, ("--target-mb",)),
    "erase": (_erase, ("--users",)),
    "counts": (_counts, ()),
    "report": (_report, ("--gender", "--location")),
    "audit": (_audit, ()),
    "export": (_export, ()),
    "layout": (_layout, ("--to",)),
    "drop": (_drop, ()),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"playmart.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A listening-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in ("database", "--path", *options):
            job_parser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "queries", help="List the queries that run on a dataset folder."
    )
    query_parser = subparsers.add_parser("query", help="Run one of those queries.")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir",
        help="folder with app_events.parquet, song_catalog.parquet and the raw tables",
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    spark = spark or session_builder().getOrCreate()
    with scratch_scope(spark):
        try:
            if options.command == "query":
                result = discover_queries()[options.name](spark, options.data_dir)
            else:
                result = _JOBS[options.command][0](
                    Warehouse(spark, options.database, options.path), options
                )
        except LoadRefused as error:
            print(f"refused: {error}", file=sys.stderr)
            return 1
        if options.command == "query" and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=False)
    return 0
