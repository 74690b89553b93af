"""Merge-on-read changelog tables, which keep the cost of a write proportional to the batch size."""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from playmart.schema import Table
from playmart.sources.warehouse import Warehouse
from playmart.storage import HadoopPath

# A changelog is compacted once it has more active commits than this.
LOOSE_WRITES = 8


def append_changes(
    warehouse: Warehouse,
    table: Table,
    changes_df: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append changes to a table with `merge` columns and compact it if needed."""
    warehouse.append(table, changes_df, load_id)
    compact_changelog(warehouse, table)


def compact_changelog(warehouse: Warehouse, table: Table) -> None:
    """Compact the latest commits into one, working backwards until a commit exceeds their combined size.

    A row is therefore rewritten about once each time its commit doubles in size, rather than once per batch.
    """
    commits = [
        list(file_groups)
        for _, file_groups in groupby(warehouse.pieces(table), attrgetter("commit"))
    ]
    if len(commits) <= LOOSE_WRITES:
        return
    groups_to_compact, total_size = [], 0
    for num_selected, file_groups in enumerate(reversed(commits)):
        commit_size = sum(
            HadoopPath(warehouse.spark, group.folder).size() for group in file_groups
        )
        if num_selected >= 2 and commit_size > total_size:
            break
        groups_to_compact = groups_to_compact + file_groups
        total_size = total_size + commit_size
    warehouse.write(
        table, warehouse.read_pieces(table, groups_to_compact), None, groups_to_compact
    )
