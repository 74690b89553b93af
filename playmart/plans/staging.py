"""Load raw JSON into the staging tables and track the outcome of every record."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import LoadRefused
from playmart.operators.frames import union_with_label, union_all
from playmart.operators.joins import lookup_join
from playmart.schema import Field, Table
from playmart.session import materialize, run_concurrently, scratch_folder
from playmart.sources.raw import Delivery, RawSource, assign_line_numbers
from playmart.sources.records import decode
from playmart.sources.warehouse import Warehouse, new_load_id

# Quarantine table: every rejected record, with its raw text.
LOAD_ERRORS = Table(
    "load_errors",
    (
        Field("source", "string"),
        Field("file_path", "string"),
        Field("line_no", "bigint"),
        Field("fault", "string"),
        Field("column_name", "string"),
        Field("body", "string"),
    ),
)

# Audit log: the status and record counts of every file read by a load.
LOADED_FILES = Table(
    "loaded_files",
    (
        Field("file_path", "string"),
        Field("blank_bodies", "bigint"),
        Field("records", "bigint"),
        Field("bad_records", "bigint"),
        Field("first_bad_line", "bigint"),
        Field("status", "string"),
        Field("stored_rows", "bigint"),
    ),
)

# Load ID prefix for replays. A replay revalidates the whole quarantine, so its entries supersede all earlier ones.
_REPLAY = "replay"

# Table property holding the JSON path mapping used by the latest load.
_JSON_PATHS = "json_paths"


class OnError(StrEnum):
    """How a load handles an invalid record."""

    SKIP_RECORD = "skip-record"
    SKIP_FILE = "skip-file"
    FAIL = "fail"


def get_error_rows(source: RawSource, records: DataFrame) -> DataFrame:
    """Return a source's invalid decoded records in the `LOAD_ERRORS` schema."""
    return (
        records.filter("fault IS NOT NULL")
        .withColumn("source", F.lit(source.name))
        .select(*LOAD_ERRORS.columns)
    )


def load_source(
    warehouse: Warehouse,
    source: RawSource,
    load_id: str | None = None,
    on_error: OnError = OnError.SKIP_RECORD,
) -> DataFrame:
    """Append a source's valid records to its staging table and return the stored rows.

    Each body is parsed once: a single write partitions the records by outcome. Errors and per-file
    statistics are logged from those partitions, and the accepted partition is published last, which commits
    the load. The load is skipped if the table already contains `load_id`.
    """
    table, load_id = warehouse.as_recorded(source.table), load_id or new_load_id()
    if warehouse.has_load(table, load_id):
        return warehouse.read(table, [load_id])
    with warehouse.draft(table) as draft_dir:
        records = _write_by_outcome(
            table, decode(replace(source, table=table)), draft_dir, on_error
        )
        rejected = assign_line_numbers(records.filter("outcome = 'rejected'"), records)
        errors = get_error_rows(source, rejected)
        file_stats = _summarize_files(
            records.filter("outcome != 'rejected'").union(rejected), on_error
        )
        if on_error == OnError.FAIL and (error := errors.drop("body").first()):
            raise LoadRefused(
                table.name,
                error.fault,
                error.column_name,
                f"{error.file_path}:{error.line_no}",
            )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.write_load(
                LOAD_ERRORS, errors, _log_entry_id(table, load_id)
            ),
            lambda: warehouse.write_load(
                LOADED_FILES, file_stats, _log_entry_id(table, load_id)
            ),
        )
        warehouse.publish(
            table,
            f"{draft_dir}/outcome=accepted",
            load_id,
            properties={_JSON_PATHS: source.json_paths},
        )
    return warehouse.read(table, [load_id])


def _write_by_outcome(
    table: Table, decoded: DataFrame, output_dir: str, on_error: OnError
) -> DataFrame:
    spark = decoded.sparkSession
    is_invalid = F.isnotnull("fault")
    outcome = (
        F.when(F.col("blank"), "blank")
        .when(is_invalid, "rejected")
        .otherwise("accepted")
    )
    records = decoded.withColumns(
        {"outcome": outcome, "body": F.when(is_invalid, F.col("body"))}
    )
    if on_error == OnError.SKIP_FILE:
        with scratch_folder(spark, "decoded") as scratch_dir:
            table.store_by_outcome(
                _withhold_invalid_files(materialize(records, scratch_dir), scratch_dir),
                output_dir,
            )
    else:
        table.store_by_outcome(records, output_dir)
    return spark.read.schema(records.schema).parquet(output_dir)


def _withhold_invalid_files(records: DataFrame, scratch_dir: str) -> DataFrame:
    invalid_files = (
        records.filter("outcome = 'rejected'")
        .select("file_path", F.lit(True).alias("spoiled"))
        .distinct()
    )
    flagged = lookup_join(
        records, materialize(invalid_files, scratch_dir), ["file_path"], "left"
    )
    is_withheld = F.col("spoiled") & (F.col("outcome") == "accepted")
    return flagged.withColumn(
        "outcome", F.when(is_withheld, "withheld").otherwise(F.col("outcome"))
    ).drop("spoiled")


def _summarize_files(records: DataFrame, on_error: OnError) -> DataFrame:
    outcome = F.col("outcome")
    file_stats = records.groupBy("file_path").agg(
        F.count_if(outcome == "blank").alias("blank_bodies"),
        F.count_if(outcome != "blank").alias("records"),
        F.count_if(outcome == "rejected").alias("bad_records"),
        F.min(F.when(outcome == "rejected", F.col("line_no"))).alias("first_bad_line"),
        F.count_if(outcome == "accepted").alias("stored_rows"),
    )
    is_refused = F.lit(on_error == OnError.SKIP_FILE) & (F.col("bad_records") > 0)
    return file_stats.withColumn(
        "status", F.when(is_refused, "refused").otherwise("loaded")
    )


def _log_entry_id(table: Table, load_id: str) -> str:
    """Return the ID that identifies one table's load in the shared log tables."""
    return f"{table.name}.{load_id}"


def read_log_entries(warehouse: Warehouse, log_table: Table, table: Table) -> DataFrame:
    """Read a staging table's `LOAD_ERRORS` or `LOADED_FILES` entries, excluding interrupted or reset loads."""
    warehouse.create(log_table)
    load_ids = warehouse.loads(table)
    if log_table is LOAD_ERRORS:
        load_ids = load_ids[
            max(
                (
                    i
                    for i, load_id in enumerate(load_ids)
                    if load_id.startswith(_REPLAY)
                ),
                default=0,
            ) :
        ]
    return warehouse.read(
        log_table, [_log_entry_id(table, load_id) for load_id in load_ids]
    )


def exclude_loaded_files(warehouse: Warehouse, source: RawSource) -> RawSource:
    """Return the source without the files already loaded into its staging table."""
    file_log = read_log_entries(warehouse, LOADED_FILES, source.table)
    return source.without_files(
        file_log.filter("status = 'loaded'").select("file_path")
    )


def replay_quarantine(
    warehouse: Warehouse, table: Table, limits: Mapping[str, int]
) -> DataFrame:
    """Raise the given length limits of a staging table and load the quarantined records that are now valid.

    The new limits are persisted and apply to later loads. Source files are not reread. A single commit stages the
    records and removes them from quarantine, so an interrupted replay is safe to retry. Records from refused files stay
    quarantined, since those files must be resent. Returns each evaluated record's location and current `fault`.
    """
    old_limits = warehouse.as_recorded(table).limits
    if invalid_cols := [
        name
        for name, limit in limits.items()
        if limit < old_limits.get(name, limit + 1)
    ]:
        raise ValueError(
            f"{table.name}: only existing limits can be raised, not those of {', '.join(invalid_cols)}"
        )
    warehouse.set_properties(table, {"limits": old_limits | dict(limits)})
    table, load_id = warehouse.as_recorded(table), new_load_id(_REPLAY)

    quarantined = read_log_entries(warehouse, LOAD_ERRORS, table)
    refused_files = (
        read_log_entries(warehouse, LOADED_FILES, table)
        .filter("status = 'refused'")
        .select("file_path")
    )
    skipped, replayable = (
        lookup_join(quarantined, refused_files, ["file_path"], how)
        for how in ("semi", "anti")
    )
    json_paths = warehouse.properties(table).get(_JSON_PATHS)
    source = RawSource(
        table.name,
        replayable.select("source", "file_path", "line_no", "body"),
        table,
        json_paths,
    )
    with warehouse.draft(table) as draft_dir:
        records = _write_by_outcome(
            table, decode(source, numbers_first=True), draft_dir, OnError.SKIP_RECORD
        )
        results = materialize(
            union_all([records, skipped]).select(
                "source", "file_path", "line_no", "fault"
            )
        )
        remaining_errors = union_all([records.filter("outcome = 'rejected'"), skipped])
        warehouse.write_load(
            LOAD_ERRORS, remaining_errors, _log_entry_id(table, load_id)
        )
        warehouse.publish(table, f"{draft_dir}/outcome=accepted", load_id)

    entries = {
        entry
        for entry in warehouse.loads(LOAD_ERRORS)
        if entry.startswith(_log_entry_id(table, ""))
    }
    warehouse.retire(
        LOAD_ERRORS,
        warehouse.pieces(LOAD_ERRORS, entries - {_log_entry_id(table, load_id)}),
    )
    return results


def stage_delivery(
    warehouse: Warehouse,
    dataset: Delivery,
    load_id: str | None = None,
    on_error: OnError = OnError.SKIP_RECORD,
) -> DataFrame:
    """Load the events, then the songs, and return file and record counts per staging table."""
    load_id = load_id or new_load_id()
    stats_by_table = {}
    for source in dataset:
        load_source(warehouse, source, load_id, on_error)
        stats_by_table[source.table.name] = warehouse.read(
            LOADED_FILES, [_log_entry_id(source.table, load_id)]
        ).agg(
            F.count("*").alias("files"),
            F.sum("blank_bodies").alias("blank_bodies"),
            F.sum("stored_rows").alias("loaded_rows"),
            F.sum("bad_records").alias("rejected_rows"),
        )
    return union_with_label("table_name", stats_by_table).fillna(0)
