"""Top-N ranking, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_with_tie_breakers(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: `measure` descending, then `tie_breakers` ascending, with nulls last."""
    return [F.desc(measure), *(F.asc_nulls_last(name) for name in tie_breakers)]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a one-based `rank` column after the keys.

    For limits up to 1000, Spark plans a filtered `row_number` as a window group limit on both sides of the
    shuffle, so each task emits at most `limit` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("rank"), *non_key_cols).filter(
        F.col("rank") <= limit
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its original columns."""
    return top_per_group(df, keys, order_by, 1).select(*df.columns)
