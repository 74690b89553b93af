"""Scaling tests for session analytics on a synthetic event log."""

import re

from playmart.analytics import sessions
from playmart.model import EVENTS_STAGING


def _get_query_plan(spark, transform, num_events):
    """Return the physical plan for a log of `num_events` rows without materializing them."""
    columns = [
        f"try_cast(id AS {field.data_type}) AS {field.name}"
        for field in EVENTS_STAGING.fields
    ]
    return (
        transform(spark.range(num_events).selectExpr(*columns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def _get_block_partition_counts(plan):
    return {
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(.*_block#\d+L?, (\d+)\)", plan
        )
    }


def test_session_summaries_partition_count_scales_with_input_size(spark):
    [small_count], [large_count] = (
        _get_block_partition_counts(
            _get_query_plan(spark, sessions.session_summaries, num_events)
        )
        for num_events in (10**8, 10**9)
    )
    assert large_count > 9 * small_count


def test_skip_rates_partition_count_scales_with_input_size(spark):
    [small_count], [large_count] = (
        _get_block_partition_counts(
            _get_query_plan(spark, sessions.skip_rates, num_events)
        )
        for num_events in (10**8, 10**9)
    )
    assert large_count > 9 * small_count
