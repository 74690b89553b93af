"""Process each key's rows in time order without sending all of them to a single task.

A window partitioned by user would send a shared account's entire history to one task. These operators split
each history into time blocks, process the blocks independently, and then resolve the boundaries using a few rows
per block. Times are epoch milliseconds; keys and times must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR_MS, floor_div
from playmart.operators.sizing import repartition_by_keys


def time_block(time_col: str) -> Column:
    """Return the timestamp's hourly block, which holds at most 3.6 million distinct timestamps."""
    return floor_div(F.col(time_col), HOUR_MS)


def _with_blockwise_lag(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[Column | str],
    name: str,
    lag_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add column `name` with the value `lag_fn` reads from the nearest preceding row in a time-based ordering.

    Rows with no result in their own block are evaluated again against the last rows of the other blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged = repartition_by_keys(
        df.withColumn("_block", time_block(time_col)), *keys, "_block"
    ).select(
        *df.columns,
        lag_fn(block_window).alias("_found"),
        F.lead(time_col).over(block_window).isNull().alias("_closes"),
    )
    resolved = lagged.filter("_found IS NOT NULL").select(
        *df.columns, F.col("_found").alias(name)
    )
    boundary_rows = lagged.filter("_found IS NULL OR _closes").withColumn(
        name, lag_fn(key_window)
    )
    return resolved.unionByName(
        boundary_rows.filter("_found IS NULL").select(*df.columns, name)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value: str, name: str
) -> DataFrame:
    """Add column `name` with the non-null `value` of the key's previous row, ordered by time, then value."""
    return _with_blockwise_lag(
        df,
        keys,
        time_col,
        [time_col, value],
        name,
        lambda window: F.lag(value).over(window),
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add column `name` with the key's earliest timestamp strictly after the current row's."""

    def get_next_time(window: WindowSpec) -> Column:
        # Among tied rows, lag returns a later timestamp only for the first; the running minimum forward-fills it.
        later_time = F.nullif(F.lag(time_col).over(window), F.col(time_col))
        return F.min(later_time).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return _with_blockwise_lag(
        df, keys, time_col, [F.desc(time_col)], name, get_next_time
    )


def with_sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name` with a one-based row number per key, ordered by `block`, then `order_by`.

    Each block is numbered in one task and each key's block sizes are summed in one, so use many moderately sized blocks.
    """
    blocked = df.withColumn("_block", block)
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "count"
    )
    offsets = (
        blocked.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", offset.alias("_earlier"))
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return blocked.join(offsets, [*keys, "_block"]).select(
        *df.columns, (F.col("_earlier") + row_in_block).alias(name)
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Merge each key's intervals that are at most `gap` apart, summing their other columns.

    Intervals that start in the same time bucket of width `gap` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of how many rows the key has.
    """
    if gap <= 0:
        raise ValueError("the gap must be positive")
    sum_cols = [name for name in intervals.columns if name not in (*keys, start, end)]
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = intervals.groupBy(*keys, floor_div(F.col(start), gap).alias("_slot")).agg(
        *aggregates
    )

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", F.col(start) > F.try_add(prev_max_end, F.lit(gap))
    )
    numbered = flagged.withColumn("_run", F.count_if("_opens").over(key_window))
    return numbered.groupBy(*keys, "_run").agg(*aggregates).select(*intervals.columns)
