"""Parse raw JSON bodies into typed, validated records.

A whitespace-only body is blank and does not count as a record. Any other body is one record with at most one
reported error: `malformed` if it is not a single JSON object, otherwise the error of its first invalid column,
either `too_long` for a string over its length limit or `bad_value` for a value that does not fit a numeric column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.json_values import (
    is_blank,
    number_value,
    parse_json_object,
    text_value,
)
from playmart.operators.frames import with_expensive_columns
from playmart.operators.sizing import repartition_if_small
from playmart.schema import Field
from playmart.sources.raw import RawSource


def parse_json_members(raw_df: DataFrame) -> DataFrame:
    """Add `members`, a map of each body's top-level values; null unless the body is a single JSON object."""
    return repartition_if_small(raw_df).withColumn(
        "members", parse_json_object(F.col("body"))
    )


def raw_value(name: str) -> Column:
    """Return a column's original, uncast value from the output of `parse_typed_columns`."""
    return F.col(f"given_{name}")


def parse_typed_columns(source: RawSource) -> DataFrame:
    """Add `is_object` and the table's typed columns without validation. Values that fail to cast become null."""
    table = source.table
    body = F.col("body")
    members = F.col("members")
    json_keys = {
        name: key
        for name, key in zip(table.columns, source.keys, strict=False)
        if key is not None
    }
    null_string = F.lit(None).cast("string")
    raw_columns = {
        f"given_{name}": members[json_keys[name]] if name in json_keys else null_string
        for name in table.columns
    }
    raw_columns["is_object"] = members.isNotNull()
    extracted_df = with_expensive_columns(
        parse_json_members(source.bodies), raw_columns
    ).drop("members")

    def cast_field(field: Field) -> Column:
        member = raw_value(field.name)
        key = json_keys.get(field.name, "")
        return (
            text_value(member, body, key)
            if field.is_text
            else number_value(member, body, key, field.data_type)
        )

    return with_expensive_columns(
        extracted_df, {field.name: cast_field(field) for field in table.fields}
    )


def decode(source: RawSource, numbers_first: bool = False) -> DataFrame:
    """Parse and validate the bodies, adding the typed columns, `blank`, `fault` and the failing `column_name`.

    With `numbers_first`, a `bad_value` error in any column takes precedence over `too_long`.
    """
    table = source.table
    numeric_columns = [field.name for field in table.fields if not field.is_text]
    error_conditions = {
        name: F.length(name) > limit for name, limit in table.limits.items()
    }
    error_conditions |= {
        name: raw_value(name).isNotNull() & F.isnull(name) for name in numeric_columns
    }
    check_order = [*numeric_columns, *table.limits] if numbers_first else table.columns
    column_checks = [
        F.when(error_conditions[name], name)
        for name in check_order
        if name in error_conditions
    ]
    validated_df = parse_typed_columns(source).select(
        *source.bodies.columns,
        *table.columns,
        "is_object",
        is_blank(F.col("body")).alias("blank"),
        F.coalesce(*column_checks, F.lit(None).cast("string")).alias("column_name"),
    )
    error_code = (
        F.when(~F.col("is_object") & ~F.col("blank"), "malformed")
        .when(F.col("column_name").isin(*numeric_columns), "bad_value")
        .when(F.isnotnull("column_name"), "too_long")
    )
    return validated_df.withColumn("fault", error_code).drop("is_object")


def get_valid_records(source: RawSource) -> DataFrame:
    """Return the valid typed records, including duplicates, each with its file, line and modification time."""
    return (
        decode(source)
        .filter("fault IS NULL AND NOT blank")
        .drop("body", "blank", "fault", "column_name")
    )
