"""Helpers for building complex column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return a column as valid UTF-8. Null becomes empty, and invalid bytes become replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def bytes_or_empty(name: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string. The optimizer parses it once, not per row."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer conflicts with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
