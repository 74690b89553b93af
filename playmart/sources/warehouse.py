"""A database of Parquet tables with atomic writes.

Each write goes to a new directory that is invisible to readers until a single commit file is added (see `commits`).
This commit log persists across sessions and lets a restarted job or stream skip completed loads.

The catalog mirrors the commit log. Each table is a view that selects its declared columns from the active partitions
of the managed table `<name>_files`. If a session's catalog entries are missing or stale, they are restored from the log.
Only one job may write to a table at a time.
"""

from __future__ import annotations

import datetime
import json
import logging
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import create_local_df, row_counts
from playmart.schema import PARTITION_COLUMN, Table
from playmart.session import new_scratch_path
from playmart.sources.commits import CommitState, FileGroup
from playmart.storage import OwnedDirectory, HadoopPath

logger = logging.getLogger(__name__)

PIECE = "piece"


def new_load_id(prefix: str = "load") -> str:
    """Generate a unique load id that includes the type of load and its UTC start time."""
    return f"{prefix}-{datetime.datetime.now(datetime.UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_filter(file_groups: Iterable[FileGroup]) -> str:
    """Build a partition filter. Consecutive numbers collapse into ranges to keep it short after many appends."""
    ranges, in_values = [], ["-1"]
    for _, run in groupby(
        enumerate(sorted(group.number for group in file_groups)),
        lambda pair: pair[1] - pair[0],
    ):
        numbers = [str(number) for _, number in run]
        if len(numbers) > 8:
            ranges.append(f"{PIECE} BETWEEN {numbers[0]} AND {numbers[-1]}")
        else:
            in_values += numbers
    return " OR ".join([*ranges, f"{PIECE} IN ({', '.join(in_values)})"])


class Warehouse:
    """A database in the session's catalog. `location` applies only if the database is not registered yet."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark, self.database = spark, database
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
        )
        self._location = str(HadoopPath(spark, location or default_location))
        self._is_in_catalog = False
        self._locks: dict[str, threading.RLock] = {}
        self._commits: dict[str, CommitState] = {}
        self._mirrored: dict[str, str] = {}
        self._own_pieces: set[str] = set()
        self._own_replaced: dict[str, list[FileGroup]] = defaultdict(list)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty database in the shared scratch directory."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    @property
    def location(self) -> str:
        """The database directory. Once the database is registered, by any job, the catalog's location takes precedence."""
        if not self._is_in_catalog and self.spark.catalog.databaseExists(self.database):
            uri = dict(
                self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
            )["Location"]
            self._location, self._is_in_catalog = (
                str(HadoopPath(self.spark, unquote(uri))),
                True,
            )
        return self._location

    def qualified(self, table: Table, suffix: str = "") -> str:
        return f"`{self.database}`.`{table.name}{suffix}`"

    # Catalog operations

    def exists(self, table: Table) -> bool:
        with self._opened(table) as commits:
            return commits.count > 0

    def create_database(self) -> None:
        if not self._is_in_catalog:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
            )

    def create(self, table: Table) -> None:
        """Create a table with its types, required columns, length limits and layout, if it does not exist."""
        with self._opened(table) as commits:
            if not commits.count:
                self._commit(table, commits)

    def drop(self, table: Table) -> None:
        """Drop a table and its data, if it exists."""
        if self.exists(table):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table, '_files')}")
            self._own_replaced.pop(table.name, None)

    def properties(self, table: Table) -> dict[str, object]:
        with self._opened(table) as commits:
            return dict(commits.properties)

    def set_properties(self, table: Table, properties: Mapping[str, object]) -> None:
        with self._opened(table) as commits:
            self._commit(table, commits, properties=properties)

    def as_recorded(self, table: Table) -> Table:
        """Return the table definition with the length limits and bucket count stored in this database."""
        return table.with_rules(self.properties(table))

    def describe(self, tables: Collection[Table]) -> DataFrame:
        """Return one row per catalog column with its position, type, required flag and table row count."""
        column_rows = []
        for table in tables:
            required = self.properties(table)["required"]
            for position, (column, data_type) in enumerate(
                self.spark.table(self.qualified(table)).dtypes, start=1
            ):
                column_rows.append(
                    (table.name, position, column, data_type, column in required)
                )
        schema = "table_name string, column_no int, column_name string, data_type string, required boolean"
        return create_local_df(self.spark, column_rows, schema).join(
            self.row_counts(tables), "table_name"
        )

    # Reading

    def loads(self, table: Table) -> list[str]:
        """Return the committed load ids, oldest first, including loads whose rows were compacted or replaced."""
        with self._opened(table) as commits:
            return list(commits.loads)

    def has_load(self, table: Table, load_id: str) -> bool:
        with self._opened(table) as commits:
            return load_id in commits.loads

    def pieces(
        self,
        table: Table,
        load_ids: Collection[str] | None = None,
        sections: Collection[str] | None = None,
    ) -> list[FileGroup]:
        """Return the active file groups, optionally filtered by load id and by partition (`sections`)."""
        with self._opened(table) as commits:
            file_groups = list(commits.pieces.values())
        if load_ids is not None:
            requested_ids = set(load_ids)
            file_groups = [
                group
                for group in file_groups
                if not group.loads.isdisjoint(requested_ids)
            ]
        return (
            file_groups
            if sections is None
            else [group for group in file_groups if group.section in sections]
        )

    def read(
        self,
        table: Table,
        load_ids: Collection[str] | None = None,
        sections: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. Loads that were compacted together are read together."""
        return self.read_pieces(table, self.pieces(table, load_ids, sections))

    def read_pieces(self, table: Table, file_groups: Iterable[FileGroup]) -> DataFrame:
        """Read the given file groups. If there are none, `limit(0)` lets Spark optimize away downstream joins."""
        file_groups = list(file_groups)
        df = self.spark.sql(self._selection(table, file_groups))
        return df if file_groups else df.limit(0)

    def read_files(self, table: Table, file_groups: Iterable[FileGroup]) -> DataFrame:
        """Read the rows as physically stored, each with its `piece`, `section` and Spark's `_metadata`."""
        return self.spark.table(self.qualified(table, "_files")).filter(
            _build_partition_filter(file_groups)
        )

    def row_counts(
        self, tables: Iterable[Table], count_column: str = "row_count"
    ) -> DataFrame:
        return row_counts(
            {table.name: self.read(table) for table in tables}, count_column
        )

    # Writing

    def append(
        self, table: Table, df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Append rows as one load and return them as stored. An already committed load is skipped."""
        load_id = load_id or new_load_id()
        if not self.has_load(table, load_id):
            self.write(table, df, load_id)
        return self.read(table, [load_id])

    def write_load(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Write rows as one load, overwriting any earlier attempt with the same id."""
        self.write(table, df, load_id, self.pieces(table, [load_id]))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        sections: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or the partitions in `sections`, and return the table. `df` may be derived from it.

        An already committed load is skipped.
        """
        load_id = load_id or new_load_id()
        if not self.has_load(table, load_id):
            self.write(table, df, load_id, self.pieces(table, sections=sections))
        return self.read(table)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Like `replace`, but infer the table definition from the DataFrame."""
        return self.replace(Table.like(name, df), df)

    def write(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None,
        replaced: Collection[FileGroup] = (),
    ) -> None:
        """Write rows in the table's layout and `publish` them."""
        with self.draft(table) as temp_path:
            self.as_recorded(table).store(table.conform(df), f"{temp_path}/rows")
            self.publish(table, f"{temp_path}/rows", load_id, replaced)

    @contextmanager
    def draft(self, table: Table) -> Iterator[str]:
        """Yield a temporary directory under the table's directory, and delete its unpublished contents on exit.

        The table exists afterwards, whether or not anything was published.
        """
        self.create_database()
        temp_dir = OwnedDirectory(self.spark, f"{self.location}/{table.name}", "write")
        try:
            yield temp_dir.path
        finally:
            temp_dir.remove(keep=[group.folder for group in self.pieces(table)])
            self.create(table)

    def publish(
        self,
        table: Table,
        data_dir: str,
        load_id: str | None,
        replaced: Collection[FileGroup] = (),
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically add the files that `Table.store` wrote to `data_dir` and remove `replaced` from the table.

        Without a load id, the commit is a rewrite of the replaced file groups' loads rather than a new load.
        """
        if load_id is not None and not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id may hold letters, digits, '_', '.' and '-' only: {load_id!r}"
            )
        partition_names = [
            name
            for name in HadoopPath(self.spark, data_dir).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        with self._opened(table) as commits:
            relative_path = data_dir.removeprefix(f"{commits.folder}/")
            partition_paths = {
                name.partition("=")[2]: f"{relative_path}/{name}"
                for name in sorted(partition_names)
            }
            self._commit(table, commits, load_id, partition_paths, replaced, properties)
            self._own_pieces.update(f"{data_dir}/{name}" for name in partition_names)
        logger.info(
            "published %s in %s.%s",
            load_id or "rewritten files",
            self.database,
            table.name,
        )

    def retire(self, table: Table, file_groups: Collection[FileGroup]) -> None:
        """Remove file groups from the table without replacing them."""
        with self._opened(table) as commits:
            self._commit(table, commits, replaced=file_groups)

    def release(self, table: Table) -> None:
        """Drop the replaced partitions that this instance wrote. Files from earlier runs are never deleted."""
        if file_groups := self._own_replaced.pop(table.name, None):
            partitions = ", ".join(map(self._partition, file_groups))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table, '_files')} DROP IF EXISTS {partitions}"
            )

    def leftovers(self, table: Table) -> list[str]:
        """List the table's orphaned directories: replaced file groups and uncommitted writes from killed runs."""
        root = f"{self.location}/{table.name}"
        active_dirs = {group.folder for group in self.pieces(table)}
        ancestor_dirs = {
            directory[:end]
            for directory in active_dirs
            for end, char in enumerate(directory)
            if char == "/"
        }

        def find_orphans(directory: str) -> Iterator[str]:
            for name in HadoopPath(self.spark, directory).names():
                if (path := f"{directory}/{name}") in ancestor_dirs:
                    yield from find_orphans(path)
                elif (
                    path not in active_dirs
                    and not name.startswith("_")
                    and HadoopPath(self.spark, path).size()
                ):
                    yield path

        return sorted(find_orphans(root))

    # Syncing the catalog with the commit log

    @contextmanager
    def _opened(self, table: Table) -> Iterator[CommitState]:
        with self._locks.setdefault(table.name, threading.RLock()):
            if (table_dir := f"{self.location}/{table.name}") not in self._commits:
                self._commits[table_dir] = CommitState(self.spark, table_dir)
            commits = self._commits[table_dir]
            commits.catch_up()
            if commits.count and self._mirrored.get(table.name) != commits.version:
                # Another job has committed, so the partitions tracked here may have been dropped or renumbered.
                self._own_replaced.pop(table.name, None)
                if not self._catalog_shows(table, commits):
                    self._attach(table, commits)
                    self._mirror(
                        table, commits, commits.pieces.values(), commits.properties
                    )
                self._mirrored[table.name] = commits.version
            yield commits

    def _catalog_shows(self, table: Table, commits: CommitState) -> bool:
        view = self.qualified(table)
        if not self.spark.catalog.tableExists(view):
            return False
        return (
            f"/* {commits.version} */"
            in self.spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
        )

    def _attach(self, table: Table, commits: CommitState) -> None:
        files_table = self.qualified(table, "_files")
        self.create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files_table} ({table.schema}) USING parquet"
            f" PARTITIONED BY ({PIECE} int, {PARTITION_COLUMN} string)"
        )
        # Spark only creates a managed table in an empty directory, but allows pointing it to a non-empty one afterwards.
        self.spark.sql(
            f"ALTER TABLE {files_table} SET LOCATION {_quote_literal(commits.folder)}"
        )

    def _commit(
        self,
        table: Table,
        commits: CommitState,
        load_id: str | None = None,
        partition_paths: Mapping[str, str] | None = None,
        replaced: Collection[FileGroup] = (),
        properties: Mapping[str, object] | None = None,
    ) -> None:
        if not commits.count:
            self._attach(table, commits)
            properties = {**table.rules, **(properties or {})}
        first_new_number = commits.next_piece
        commits.add(load_id, partition_paths, replaced, properties)
        added_groups = [
            commits.pieces[number]
            for number in range(first_new_number, commits.next_piece)
        ]
        self._mirror(table, commits, added_groups, properties or {})
        self._mirrored[table.name] = commits.version
        if replaced:
            # Defer deleting the files this commit replaced, since running queries may still be reading them.
            self.release(table)
            self._own_replaced[table.name] = [
                group for group in replaced if group.folder in self._own_pieces
            ]

    def _mirror(
        self,
        table: Table,
        commits: CommitState,
        added_groups: Collection[FileGroup],
        changed_properties: Mapping[str, object],
    ) -> None:
        if added_groups:
            partitions = " ".join(
                f"{self._partition(group)} LOCATION {_quote_literal(group.folder)}"
                for group in added_groups
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table, '_files')} ADD IF NOT EXISTS {partitions}"
            )
        view = self.qualified(table)
        query = self._selection(table, commits.pieces.values(), commits.version)
        rules = {key: json.dumps(commits.properties[key]) for key in table.rules}
        properties_sql = ", ".join(
            f"'playmart.{key}' = {_quote_literal(value)}"
            for key, value in rules.items()
        )
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(
                f"CREATE VIEW {view} TBLPROPERTIES ({properties_sql}) AS {query}"
            )
            return
        self.spark.sql(f"ALTER VIEW {view} AS {query}")
        if rules.keys() & changed_properties.keys():
            self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ({properties_sql})")

    def _selection(
        self, table: Table, file_groups: Iterable[FileGroup], comment: str = ""
    ) -> str:
        columns = ", ".join(
            f"{field.merge or f'`{field.name}`'} AS `{field.name}`"
            for field in table.fields
        )
        group_by = " GROUP BY ALL" if any(field.merge for field in table.fields) else ""
        files_table = self.qualified(table, "_files")
        return f"SELECT {columns} /* {comment} */ FROM {files_table} WHERE {_build_partition_filter(file_groups)}{group_by}"

    @staticmethod
    def _partition(file_group: FileGroup) -> str:
        return f"PARTITION ({PIECE} = {file_group.number}, {PARTITION_COLUMN} = {_quote_literal(file_group.section)})"
