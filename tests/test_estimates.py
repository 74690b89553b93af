"""Check that each approximate query matches the exact result within its stated error bound."""

import numpy as np
import pytest

from playmart.analytics import estimates, queries, sql
from playmart.plans.sql import TABLE_ROW_COUNTS
from tests.comparing import run_sql, to_tuples


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _index_by_key(result, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in to_tuples(result)}


def test_approx_listeners_per_artist_within_tolerance(spark, data_dir):
    exact = _index_by_key(run_sql(sql.EXACT_LISTENERS_PER_ARTIST, data_dir), 1)
    expected = {
        key: (plays, pytest.approx(listeners, rel=0.05, abs=1))
        for key, (plays, listeners) in exact.items()
    }
    assert (
        _index_by_key(queries.approx_listeners_per_artist(spark, data_dir), 1)
        == expected
    )


def test_approx_audience_rollup_within_tolerance(spark, data_dir):
    exact = _index_by_key(run_sql(sql.EXACT_AUDIENCE_ROLLUP, data_dir), 2)
    expected = {
        key: (plays, pytest.approx(listeners, rel=0.05, abs=1))
        for key, (plays, listeners) in exact.items()
    }
    assert _index_by_key(queries.approx_audience_rollup(spark, data_dir), 2) == expected


def test_approx_dimension_sizes_within_tolerance(spark, data_dir):
    exact_counts = dict(to_tuples(run_sql(TABLE_ROW_COUNTS, data_dir)))
    expected = {
        name: pytest.approx(exact_counts[name], rel=0.05)
        for name in ("users", "songs", "artists", "time")
    }
    assert dict(to_tuples(queries.approx_dimension_sizes(spark, data_dir))) == expected


def _assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {song for song, count in exact_counts.items() if count >= 0.005 * total} <= {
        song for song, _, _ in actual
    }
    for song, estimate, reported_total in actual:
        assert exact_counts[song] >= 0.0025 * total
        assert abs(estimate - exact_counts[song]) <= 0.0025 * total
        assert reported_total == total


def test_approx_heavy_titles_within_tolerance(spark, data_dir):
    exact_counts = dict(to_tuples(run_sql(sql.EXACT_TITLE_COUNTS, data_dir)))
    _assert_heavy_hitters(
        to_tuples(queries.approx_heavy_titles(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_with_high_cardinality_and_many_partitions(spark):
    song_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 402 = 1 THEN 'light' ELSE string(id) END AS song"
    events_df = spark.range(0, 400_000, numPartitions=300).selectExpr(song_expr)
    _assert_heavy_hitters(
        to_tuples(estimates.frequent_titles(events_df)),
        dict(to_tuples(events_df.groupBy("song").count())),
    )


def test_approx_session_quantiles_within_tolerance(spark, data_dir):
    sessions = to_tuples(run_sql(sql.EXACT_SESSION_SPANS, data_dir))
    actual = _index_by_key(queries.approx_session_quantiles(spark, data_dir), 2)
    assert set(actual) == {
        (paid, percentile)
        for paid, _ in sessions
        for percentile in (25, 50, 75, 90, 99)
    }
    for (paid, percentile), (count, estimate) in actual.items():
        durations = np.array(
            [duration for session_paid, duration in sessions if session_paid == paid]
        )
        assert count == len(durations)
        assert estimate in durations
        assert (
            100 * np.mean(durations < estimate) - 0.5
            <= percentile
            <= 100 * np.mean(durations <= estimate) + 0.5
        )
