"""Compare every query that has a SQL equivalent against DuckDB on realistic, edge-case and empty datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from playmart.cli import discover_queries
from playmart.plans.sql import UNNUMBERED_SONGPLAYS
from tests.comparing import assert_matches_sql, to_tuples
from tests.made_up import event, event_json, make_log_lines, song, write_dataset

QUERIES = discover_queries()

# These queries return the fact table, whose surrogate keys must be gapless but may be assigned in any order.
QUERIES_WITH_SURROGATE_KEYS = ("fact_songplays", "stream_songplays", "numbered_plays")


def _get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def _assert_query_matches_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_SURROGATE_KEYS:
        assert_matches_sql(
            result_df.drop("songplay_id"), UNNUMBERED_SONGPLAYS, data_dir
        )
        ids = sorted(row[0] for row in to_tuples(result_df))
        assert ids == list(range(len(ids)))
    else:
        assert_matches_sql(result_df, _get_reference_sql(name), data_dir)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently on one dataset, since a single query leaves most cores idle."""
    session = spark.newSession()
    data_dir = request.getfixturevalue(request.param)
    if request.param == "odd_dir":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_assert_query_matches_sql, session, data_dir, name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if _get_reference_sql(name) or name in QUERIES_WITH_SURROGATE_KEYS
    ],
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "active_listeners",
        "approx_session_quantiles",
        "dim_time",
        "late_event_day_refresh",
        "listening_sessions",
        "song_skip_rates",
        "stream_listening_spells",
        "user_level_history",
        "weekly_song_chart",
    ],
)
def test_query_handles_extreme_timestamps(spark, tmp_path, name):
    events = [
        event(ts=ts, length=Decimal(1), level=str(ts % 2))
        for ts in (-(2**63), -(10**15), 1, 10**15, 2**63 - 1)
    ]
    lines = make_log_lines({"log": [*map(event_json, events)]})
    data_dir = write_dataset(
        tmp_path, app_events=events, song_catalog=[song()], event_lines=lines
    )
    assert QUERIES[name](spark, data_dir).collect()
