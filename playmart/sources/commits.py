"""A table's durable commit log: one small marker file per completed write, stored in the table's folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.storage import HadoopPath


@dataclass(frozen=True)
class FileGroup:
    """The files that one commit wrote to one table partition, and the IDs of the loads whose rows they contain."""

    number: int
    commit: int
    section: str
    folder: str
    loads: frozenset[str]


class CommitState:
    """Table state replayed from the commit log: completed `loads`, active file groups (`pieces`) and `properties`."""

    def __init__(self, spark: SparkSession, table_folder: str):
        self.folder = table_folder
        self._markers = HadoopPath(spark, f"{table_folder}/_commits")
        self._start_over(None)

    def _start_over(self, first_marker: bytes | None) -> None:
        self._first_marker = first_marker
        self.count = 0
        self.next_piece = 0
        self.loads: dict[str, int] = {}
        self.pieces: dict[int, FileGroup] = {}
        self.properties: dict[str, object] = {}

    def _marker(self, commit_number: int) -> HadoopPath:
        return self._markers / f"{commit_number:010}.json"

    @property
    def version(self) -> str:
        """An identifier that changes on every commit, and when the table is dropped and recreated."""
        return f"{self.properties.get('table_id')}-{self.count}"

    def catch_up(self) -> None:
        """Replay any new commit markers in commit order."""
        first_marker = self._marker(0)
        if (
            content := first_marker.read() if first_marker.exists() else None
        ) != self._first_marker:
            self._start_over(content)
        while (marker := self._marker(self.count)).exists():
            self._apply(**json.loads(marker.read()))

    def add(
        self,
        load_id: str | None = None,
        folders: Mapping[str, str] | None = None,
        replaced: Collection[FileGroup] = (),
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Commit `folders`, one per partition, in place of the `replaced` file groups.

        Without a `load_id`, the new file groups inherit the load IDs of those they replace.
        """
        initial_properties = {} if self.count else {"table_id": uuid.uuid4().hex}
        commit = {
            "load_id": load_id,
            "folders": dict(folders or {}),
            "replaced": sorted({group.number for group in replaced}),
            "properties": {**initial_properties, **(properties or {})},
        }
        self._marker(self.count).write_new(json.dumps(commit).encode())
        self.catch_up()

    def _apply(
        self,
        load_id: str | None,
        folders: dict[str, str],
        replaced: list[int],
        properties: dict,
    ) -> None:
        inherited_loads = frozenset().union(
            *{self.pieces.pop(group_number).loads for group_number in replaced}
        )
        loads = frozenset([load_id]) if load_id else inherited_loads
        for partition, folder in folders.items():
            self.pieces[self.next_piece] = FileGroup(
                self.next_piece, self.count, partition, f"{self.folder}/{folder}", loads
            )
            self.next_piece += 1
        if load_id:
            self.loads[load_id] = self.count
        self.properties |= properties
        self.count += 1
