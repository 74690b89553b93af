"""Warehouse maintenance: small-file compaction and user data erasure.

Both jobs rewrite only the affected file groups and swap them in with one commit per table. Replaced files are deleted
if the same run wrote them. Replaced files from earlier runs are no longer referenced by any table but remain in
storage: both jobs return their directories for the operator to delete.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import ALL_TABLES, EVENTS_STAGING, SONGPLAYS, TIME, USERS
from playmart.operators.changes import count_differing_rows, apply_bloom_filter
from playmart.operators.frames import create_local_df
from playmart.operators.joins import lookup_join
from playmart.plans import incremental
from playmart.plans.inserts import get_quarantine_table
from playmart.schema import PARTITION_COLUMN, Table
from playmart.session import materialize, run_concurrently, scratch_folder
from playmart.sources.commits import FileGroup
from playmart.sources.warehouse import PIECE, Warehouse

TARGET_FILE_BYTES = 128 * 2**20

# Tasks get uneven shares of a partition. A file may exceed the target by this factor to avoid a small trailing file.
_OVERSIZE_FACTOR = 1.25

_MAX_CONCURRENT_PARTITIONS = 16

# Table property mapping each compacted partition to its target file size and output directory.
_COMPACTED = "compacted"

_COMPACTION_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint,"
    " files_before bigint, files_after bigint, leftovers array<string>"
)

# Tables that contain user data, mapped to their user ID column.
_USER_ID_COLUMNS = {
    EVENTS_STAGING: "userid",
    SONGPLAYS: "user_id",
    USERS: "user_id",
    get_quarantine_table(SONGPLAYS): "user_id",
    get_quarantine_table(USERS): "user_id",
}

LoadStageLookup = Callable[[str], object]


class _StorageStats(NamedTuple):
    rows: int = 0
    files: int = 0
    bytes: int = 0


def compact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files across loads in all seven tables, preserving rows, IDs and layout.

    New files are validated against the old ones before replacing them. Returns, per table, the row and file counts
    before and after, the changed row count and the unreferenced directories (`leftovers`). Rerunning rewrites nothing.
    """
    get_stage = incremental.get_load_stage_lookup(warehouse)
    jobs = [
        partial(_compact_table, warehouse, table, target_bytes, get_stage)
        for table in ALL_TABLES
    ]
    return create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, *jobs),
        _COMPACTION_REPORT_SCHEMA,
    )


def _group_by_load_stage(
    file_groups: Iterable[FileGroup], get_stage: LoadStageLookup
) -> dict[object, list[FileGroup]]:
    """Group file groups by load stage. Later updates never need to distinguish loads within a stage."""
    by_stage = defaultdict(list)
    for group in file_groups:
        by_stage[get_stage(min(group.loads))].append(group)
    return by_stage


def _get_file_group_stats(
    warehouse: Warehouse, table: Table
) -> dict[FileGroup, _StorageStats]:
    """Return the row, file and byte counts of each non-empty file group."""
    file_groups = {group.number: group for group in warehouse.pieces(table)}
    by_file = warehouse.read_files(table, file_groups.values()).groupBy(
        PIECE, "_metadata.file_name", "_metadata.file_size"
    )
    totals = (
        by_file.count()
        .groupBy(PIECE)
        .agg(F.sum("count"), F.count("*"), F.sum("file_size"))
    )
    return {
        file_groups[group_id]: _StorageStats(*stats)
        for group_id, *stats in totals.collect()
    }


def _sum_stats(stats: Iterable[_StorageStats]) -> _StorageStats:
    return _StorageStats(*map(sum, zip(*stats)))


def _compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int, get_stage: LoadStageLookup
) -> tuple:
    warehouse.create(table)
    table, stats = warehouse.as_recorded(table), _get_file_group_stats(warehouse, table)
    candidates = _select_compaction_candidates(
        stats, warehouse.properties(table).get(_COMPACTED, {}), target_bytes, get_stage
    )
    changed_rows = (
        _compact_file_groups(
            warehouse,
            table,
            {group: stats[group] for group in candidates},
            target_bytes,
        )
        if candidates
        else 0
    )
    warehouse.release(table)
    before = _sum_stats(stats.values())
    after = _sum_stats(
        (_get_file_group_stats(warehouse, table) if candidates else stats).values()
    )
    return (
        table.name,
        before.rows,
        after.rows,
        changed_rows,
        before.files,
        after.files,
        warehouse.leftovers(table),
    )


def _select_compaction_candidates(
    stats: Mapping[FileGroup, _StorageStats],
    compacted: Mapping[str, list],
    target_bytes: int,
    get_stage: LoadStageLookup,
) -> list[FileGroup]:
    """Select groups of small files in partitions where compaction could reduce the file count and has not yet run.

    There is one commit per table, so once the star schema is in use, loads it has not processed wait for a later run.
    """
    by_stage = _group_by_load_stage(stats, get_stage)
    by_partition = defaultdict(list)
    candidates = []
    for group in by_stage.get(incremental.SETTLED) or max(
        by_stage.values(), key=len, default=[]
    ):
        if stats[group].bytes < stats[group].files * target_bytes / 2:
            by_partition[group.section].append(group)
    for partition, file_groups in by_partition.items():
        totals, (last_target, last_dir) = _sum_stats(
            map(stats.get, file_groups)
        ), compacted.get(partition, (0, ""))
        is_compacted = target_bytes <= last_target and all(
            last_dir in group.folder for group in file_groups
        )
        if totals.files > math.ceil(totals.bytes / target_bytes) and not is_compacted:
            candidates += file_groups
    return candidates


def _compact_partition(
    df: DataFrame,
    table: Table,
    stats: _StorageStats,
    target_bytes: int,
    output_dir: str,
) -> None:
    """Write one partition as sorted files near the target size. Its rows are co-located, so no shuffle is needed."""
    coalesced = df.coalesce(math.ceil(stats.bytes / target_bytes))
    ordered = (
        coalesced.sortWithinPartitions(table.sort_key) if table.sort_key else coalesced
    )
    max_rows_per_file = math.ceil(
        stats.rows * min(_OVERSIZE_FACTOR * target_bytes / stats.bytes, 1)
    )
    ordered.write.option("maxRecordsPerFile", max_rows_per_file).parquet(output_dir)


def _compact_file_groups(
    warehouse: Warehouse,
    table: Table,
    stats: Mapping[FileGroup, _StorageStats],
    target_bytes: int,
) -> int:
    """Rewrite file groups into fewer files and return the changed row count. Raises if that count is not 0."""
    file_groups = list(stats)
    totals = _sum_stats(stats.values())
    original = warehouse.read_pieces(table, file_groups)
    with warehouse.draft(table) as draft_dir:

        def rewrite_partition(partition: str) -> None:
            partition_groups = [
                group for group in file_groups if group.section == partition
            ]
            df = warehouse.read_pieces(table, partition_groups)
            partition_stats = _sum_stats(map(stats.get, partition_groups))
            _compact_partition(
                df,
                table,
                partition_stats,
                target_bytes,
                f"{draft_dir}/rows/{PARTITION_COLUMN}={partition}",
            )

        for batch in batched(
            sorted({group.section for group in file_groups}), _MAX_CONCURRENT_PARTITIONS
        ):
            run_concurrently(
                warehouse.spark,
                *(partial(rewrite_partition, partition) for partition in batch),
            )
        compacted = warehouse.spark.read.schema(table.schema).parquet(
            f"{draft_dir}/rows"
        )
        if changed_rows := count_differing_rows(
            original, compacted.select(*table.columns)
        ):
            raise RuntimeError(
                f"compaction would change {changed_rows} rows of {table.name}; the table is as it was"
            )
        if len(compacted.inputFiles()) < totals.files:
            compacted_partitions = {
                group.section: [target_bytes, draft_dir.rpartition("/")[2]]
                for group in file_groups
            }
            properties = {
                _COMPACTED: warehouse.properties(table).get(_COMPACTED, {})
                | compacted_partitions
            }
            warehouse.publish(table, f"{draft_dir}/rows", None, file_groups, properties)
    return changed_rows


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete all rows for each `user_id` from staged events, the fact table, `users` and the star quarantine tables.

    `time` rows referenced only by these users are also deleted; all other rows and IDs are preserved. Rerun to complete
    an interrupted erasure. Unparsed bodies in `load_errors` cannot be attributed to a user and are retained.
    Returns directories from earlier runs that may still contain erased rows. Erasure is complete once they are deleted.
    """
    get_stage = incremental.get_load_stage_lookup(warehouse)
    for table in (*_USER_ID_COLUMNS, TIME):
        warehouse.create(table)
    with scratch_folder(warehouse.spark, "erasure") as scratch_dir:
        users = materialize(users.select("user_id").distinct(), scratch_dir)
        # Delete from the time dimension first, while the fact table still links timestamps to these users.
        plays = warehouse.read(SONGPLAYS).select("user_id", "start_time")
        user_times = materialize(
            _filter_by_keys(plays, users).select("start_time").distinct(), scratch_dir
        )
        shared_times = lookup_join(
            apply_bloom_filter(plays, user_times), users, ["user_id"], "anti"
        ).select("start_time")
        _delete_by_keys(
            warehouse,
            TIME,
            materialize(
                user_times.join(shared_times.distinct(), "start_time", "anti"),
                scratch_dir,
            ),
            get_stage,
        )
        jobs = [
            partial(_delete_by_keys, warehouse, table, users.toDF(column), get_stage)
            for table, column in _USER_ID_COLUMNS.items()
        ]
        run_concurrently(warehouse.spark, *jobs)
    return [
        path
        for table in (*_USER_ID_COLUMNS, TIME)
        for path in warehouse.leftovers(table)
    ]


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(apply_bloom_filter(df, keys), keys, keys.columns, "semi")


def _delete_by_keys(
    warehouse: Warehouse, table: Table, keys: DataFrame, get_stage: LoadStageLookup
) -> None:
    """Delete the rows matching `keys`, rewriting only the file groups that contain them."""
    file_groups = warehouse.pieces(table)
    matched = _filter_by_keys(
        warehouse.read_files(table, file_groups).select(PIECE, *keys.columns), keys
    )
    affected_ids = {
        group_id for (group_id,) in matched.select(PIECE).distinct().collect()
    }
    for stage_groups in _group_by_load_stage(
        (group for group in file_groups if group.number in affected_ids), get_stage
    ).values():
        remaining = lookup_join(
            warehouse.read_pieces(table, stage_groups), keys, keys.columns, "anti"
        )
        warehouse.write(table, remaining, None, stage_groups)
    warehouse.release(table)


def find_inactive_users(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return the `user_id` of each signed-in user whose latest timestamped event is before `cutoff_ms`."""
    last_seen = (
        events.filter("userid != ''")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(F.max("ts").alias("ts"))
    )
    return last_seen.filter(F.col("ts") < cutoff_ms).select("user_id")
