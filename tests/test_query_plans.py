"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playmart.cli import discover_queries
from playmart.operators.identity import MAX_INLINED_FILES, with_identity
from playmart.operators.sizing import repartition_if_small
from playmart.plans import etl, incremental
from playmart.session import materialize
from playmart.sources.dataset import History, read_history, read_raw_events
from playmart.sources.records import get_valid_records

QUERIES = discover_queries()

# Queries that need no Python UDFs or collect_list/collect_set. Those at the end of the list persist their results.
PLAIN_QUERIES = """
    active_listeners approx_dimension_sizes approx_heavy_titles approx_listeners_per_artist approx_session_quantiles
    artist_audience dim_artists_one_per_id dim_users_latest dimension_key_conflicts fact_songplays_full_match
    free_to_paid_conversion hourly_play_forecast json_key_drift json_prefix_scan listening_sessions
    max_length_violations near_title_matches next_song_transitions not_null_violations plays_by_artist_origin
    plays_by_device plays_by_hour_of_week plays_calendar_rollup retention_cohorts song_skip_rates
    staging_column_profile star_orphan_audit title_fanout_report title_match_audit top_artists_by_gender
    top_artists_in_year top_artists_per_gender_year top_song_by_location top_songs_per_location unmatched_songs
    user_listening_profile
    dedupe_staged_events etl_end_to_end late_catalog_backfill user_level_history users_upsert wide_plays_export
""".split()


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans_of_query(spark, odd_dir, configure, monkeypatch):
    """Return a function that captures the physical plans of a query's writes, followed by the plan of its result."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def record_plan_and_write(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def get_plans(name):
        record_plan(QUERIES[name](spark, odd_dir))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return get_plans


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_global_window(
    no_broadcast, plans_of_query, name
):
    plan = plans_of_query(name)
    assert not re.search(r"Cartesian|NestedLoop|Python|Pandas|collect_(list|set)", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_small_catalog_is_broadcast_without_shuffling_events(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["title_matches"](spark, odd_dir))
    assert "BroadcastHashJoin [title" in plan
    assert "Exchange hashpartitioning" not in plan


def test_large_catalog_is_joined_on_salted_titles(spark, odd_dir, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    plan = plan_of(QUERIES["title_matches"](spark, odd_dir))
    assert re.search(r"SortMergeJoin \[title#\d+, _salt", plan)


def test_location_report_pushes_down_filter_and_prunes_columns(
    spark, odd_dir, no_broadcast, plan_of
):
    plan = plan_of(QUERIES["top_song_by_location"](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(location," in plan
    assert (
        "struct<location:string,sessionid:bigint,song:string,ts:bigint,userid:string>"
        in plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(QUERIES["dim_users_latest"](spark, odd_dir)),
    )


def test_filtering_records_does_not_reparse_json(spark, odd_dir, plan_of):
    assert (
        plan_of(
            get_valid_records(read_raw_events(spark, odd_dir)).where("ts > 0")
        ).count("from_json(ArrayType")
        == 1
    )


def test_with_identity_shuffles_only_per_file_row_counts(spark, no_broadcast, plan_of):
    plan = plan_of(
        with_identity(
            materialize(spark.range(100, numPartitions=MAX_INLINED_FILES + 1)), "number"
        )
    )
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"_file", "_shelf"}
    assert "BroadcastHashJoin [_file" in plan


def test_with_identity_avoids_shuffle_and_join_for_few_files(
    spark, no_broadcast, plan_of
):
    plan = plan_of(with_identity(materialize(spark.range(10)), "number"))
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "name", ["plays_with_songs", "plays_with_artists", "wide_plays_export"]
)
def test_joined_plays_prune_columns_push_down_filters_and_join_on_title_once(
    no_broadcast, plans_of_query, name
):
    plan = plans_of_query(name)
    scans = [
        line
        for line in plan.splitlines()
        if "app_events" in line and "song:string" in line
    ]
    assert scans and not any("useragent" in scan for scan in scans)
    assert all(
        f"IsNotNull({column})" in scan
        for scan in scans
        for column in ("ts", "userid", "sessionid")
    )
    assert len(re.findall(r"Join \[title", plan)) == 1


def test_events_are_aggregated_by_day_before_joining_large_catalog(
    no_broadcast, plans_of_query
):
    assert re.search(
        r"keys=\[title#\d+, play_date#\d+, user_id#\d+\]",
        plans_of_query("active_listeners"),
    )


def test_incremental_update_filters_old_events_before_shuffle(
    spark, odd_dir, warehouse, no_broadcast, plan_of
):
    history = read_history(spark, odd_dir)
    etl.stage(warehouse, history)
    old_load_ids = etl.get_staged_load_ids(warehouse)
    etl.stage(
        warehouse,
        History(history.events.limit(0), history.catalog.where("title = 'Harbor'")),
    )
    matches_df = incremental._find_new_matches(
        warehouse,
        old_load_ids,
        etl.get_staged_load_ids(warehouse) - old_load_ids,
        etl.DEFAULT_BUILD_CONFIG,
    )
    matching_event_count = history.events.where("song = 'Harbor'").count()
    assert (
        matches_df.count()
        == matching_event_count * history.catalog.where("title = 'Harbor'").count()
        > 0
    )
    # No exchange may sit between a scan of the old events (one that includes their first piece) and its semi join.
    plan_fragments = re.split(
        r"FileScan parquet \S*events_staging.*piece#\d+ IN \(-1,0", plan_of(matches_df)
    )[:-1]
    assert plan_fragments and all(
        fragment.rfind("LeftSemi") > fragment.rfind("Exchange")
        for fragment in plan_fragments
    )


def test_large_input_is_not_repartitioned(spark):
    large_df = spark.range(10**12).select(F.col("id"))
    assert repartition_if_small(large_df) is large_df
