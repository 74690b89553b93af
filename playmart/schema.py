"""How a table is declared: its columns, their rules and its layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.writing import write_files

PARTITION_COLUMN = "section"


@dataclass(frozen=True)
class Field:
    """A column. `limit` bounds a text, in Unicode code points; a required column refuses null.

    `merge` is an SQL aggregate. A table with such columns is written as a log of changes, and read as one row per
    distinct value of its other columns.
    """

    name: str
    data_type: str
    required: bool = False
    limit: int | None = None
    merge: str | None = None

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


def text(name: str, limit: int, required: bool = False) -> Field:
    """A text column of at most `limit` code points."""
    return Field(name, "string", required, limit)


@dataclass(frozen=True)
class Table:
    """A table. `identity` names a column that inserts generate.

    Rows are stored in sections, which can be read and replaced apart: one per bucket of the `hash_key`, or one per
    value of the expression `section_by`, such as a month. Within a file they follow the `sort_key`.
    """

    name: str
    fields: tuple[Field, ...]
    identity: str | None = None
    hash_key: str | None = None
    buckets: int = 8
    section_by: Callable[[], Column] | None = None
    sort_key: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> Table:
        """A table without rules that has the columns of a DataFrame."""
        return cls(
            name, tuple(Field(column, data_type) for column, data_type in rows.dtypes)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_columns(self) -> list[str]:
        """The columns that an insert has to bring: all but the generated one."""
        return [name for name in self.columns if name != self.identity]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def limits(self) -> dict[str, int]:
        return {
            field.name: field.limit for field in self.fields if field.limit is not None
        }

    @property
    def rules(self) -> dict[str, object]:
        """What a warehouse records with the table, for later writers and readers."""
        layout = {
            "hash_key": self.hash_key,
            "buckets": self.buckets,
            "sort_key": self.sort_key,
        }
        return {"required": self.required_columns, "limits": self.limits, **layout}

    def with_rules(self, rules: Mapping[str, object]) -> Table:
        """The table under other `limits`, in place of all its own, or with another number of `buckets`."""
        limits = rules.get("limits", self.limits)
        fields = tuple(
            replace(field, limit=limits.get(field.name)) for field in self.fields
        )
        return replace(self, fields=fields, buckets=rules.get("buckets", self.buckets))

    @property
    def schema(self) -> str:
        """Names and types alone, as a reader takes them."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Pick the table's columns from rows by name, in the table's order and types."""
        casts = [
            f"CAST(`{field.name}` AS {field.data_type}) AS `{field.name}`"
            for field in self.fields
        ]
        return rows.selectExpr(*casts)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.hash_key), F.lit(self.buckets))

    def section(self) -> Column:
        """The name of the section that a row belongs in."""
        if self.hash_key:
            return self._bucket().cast("string")
        return (
            F.coalesce(self.section_by().cast("string"), F.lit("none"))
            if self.section_by
            else F.lit("all")
        )

    def sections_of(self, rows: DataFrame) -> set[str]:
        """The sections that rows touch. There are as many as buckets or dates at most."""
        return {
            section for (section,) in rows.select(self.section()).distinct().collect()
        }

    def store(self, rows: DataFrame, folder: str) -> None:
        """Write rows to a folder in the table's layout, without a shuffle."""
        if self.hash_key or self.section_by or self.sort_key:
            # A bucket's number gives the same folder as its name, and is cheaper to sort by.
            section = self._bucket() if self.hash_key else self.section()
            self._write_sections(
                rows.select(section.alias(PARTITION_COLUMN), "*"), folder
            )
        else:
            write_files(rows, f"{folder}/{PARTITION_COLUMN}=all")

    def store_by_outcome(self, rows: DataFrame, folder: str) -> None:
        """`store` in one subfolder per `outcome`. Rows that are not accepted share a section, to make few files."""
        section = F.when(F.col("outcome") == "accepted", self.section()).otherwise(
            "all"
        )
        self._write_sections(
            rows.withColumn(PARTITION_COLUMN, section), folder, "outcome"
        )

    def _write_sections(self, rows: DataFrame, folder: str, *outer: str) -> None:
        ordered = rows.sortWithinPartitions(
            *outer, PARTITION_COLUMN, *filter(None, [self.sort_key])
        )
        write_files(ordered, folder, [*outer, PARTITION_COLUMN])
