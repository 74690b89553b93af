"""NOT NULL and length constraints, which Parquet tables can declare but do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schema import Table


class LoadRefused(ValueError):
    """Raised when a strict load or insert encounters an invalid row. Nothing is written."""

    def __init__(
        self, table: str, reason: str, column: str | None, location: str | None = None
    ):
        self.table = table
        self.fault = reason
        self.column = column
        self.place = location
        target = table if column is None else f"{table}.{column}"
        super().__init__(
            f"{target}: {reason}" + (f" at {location}" if location else "")
        )


def first_missing_column(table: Table) -> Column:
    """Return the name of the first required column that is null, or null if there is none."""
    missing = [F.when(F.isnull(name), name) for name in table.required_columns]
    return F.coalesce(*missing, F.lit(None).cast("string"))


def first_overlong_column(table: Table) -> Column:
    """Return the name of the first text column that exceeds its length limit, or null if there is none."""
    # Counting code points scans the string, so skip it when the byte length is already within the limit.
    too_long = [
        F.when((F.octet_length(name) > limit) & (F.length(name) > limit), name)
        for name, limit in table.limits.items()
    ]
    return F.coalesce(*too_long, F.lit(None).cast("string"))


def enforce_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Add an assertion that fails any action, naming the column, if a row violates a table constraint.

    The assertion is a filter because Spark would prune an unused assertion column.
    """
    violation = F.coalesce(
        F.concat(first_missing_column(table), F.lit(": null_value")),
        F.concat(first_overlong_column(table), F.lit(": too_long")),
    )
    return df.filter(
        F.assert_true(
            violation.isNull(), F.concat(F.lit(f"{table.name}."), violation)
        ).isNull()
    )
