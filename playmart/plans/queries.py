"""Warehouse jobs that run against a dataset directory. Jobs that write tables use a new scratch database.

A dataset stores its raw JSON as tables of record bodies. To read files under a path prefix, the underlying jobs
accept a `Delivery.from_folders`, which is how the CLI calls them.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import TUESDAY_TO_SATURDAY
from playmart.model import (
    ALL_TABLES,
    ARTISTS,
    EVENTS_STAGING,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.changes import with_merge_action
from playmart.operators.frames import (
    filter_not_null,
    union_with_label,
    create_local_df,
    row_counts,
    union_all,
)
from playmart.operators.identity import with_file_position
from playmart.plans import (
    daily,
    dimensions,
    etl,
    incremental,
    reports,
    staging,
    star,
    upkeep,
)
from playmart.plans.events import deduplicate_events
from playmart.plans.inserts import insert
from playmart.plans.reports import REPORT_GENDER, REPORT_LOCATION
from playmart.plans.staging import OnError
from playmart.plans.star import DerivedStar, StoredStar
from playmart.schema import Table
from playmart.session import materialize, run_concurrently, scratch_folder
from playmart.sources import layout
from playmart.sources.dataset import (
    read_catalog,
    read_delivery,
    read_events,
    read_history,
    read_raw_events,
    read_raw_songs,
)
from playmart.sources.records import get_valid_records
from playmart.sources.warehouse import Warehouse

START_OF_DECEMBER_2018_MS = 1_543_622_400_000
START_OF_2019_MS = 1_546_300_800_000


def _build_stored_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    etl.populate(warehouse, read_history(spark, data_dir))
    return warehouse


def _build_stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    etl.run(warehouse, read_history(spark, data_dir))
    return warehouse


def load_events_staging(
    spark: SparkSession, data_dir: str, on_error: OnError = OnError.SKIP_RECORD
) -> DataFrame:
    """Load the raw activity logs into `events_staging` using the JSON path mapping."""
    return staging.load_source(
        Warehouse.scratch(spark), read_raw_events(spark, data_dir), on_error=on_error
    )


def load_songs_staging(
    spark: SparkSession, data_dir: str, on_error: OnError = OnError.SKIP_RECORD
) -> DataFrame:
    """Load the raw song files into `songs_staging`, matching JSON keys to columns by name."""
    return staging.load_source(
        Warehouse.scratch(spark), read_raw_songs(spark, data_dir), on_error=on_error
    )


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both raw sources and count their files and their blank, loaded and rejected records."""
    return staging.stage_delivery(
        Warehouse.scratch(spark), read_delivery(spark, data_dir)
    )


def stage_with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the history, then the raw delivery, and return each row's bucket, file and position."""
    warehouse = Warehouse.scratch(spark)
    etl.stage(warehouse, read_history(spark, data_dir))
    etl.stage(warehouse, read_delivery(spark, data_dir))
    return union_with_label(
        "table_name",
        {
            table.name: layout.get_row_positions(warehouse, table)
            for table in STAGING_TABLES
        },
    )


def replay_quarantine(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Stage the raw delivery, replay quarantined records with scaled length limits, and return each outcome."""
    warehouse = Warehouse.scratch(spark)
    etl.stage(warehouse, read_delivery(spark, data_dir))

    def replay(table: Table) -> DataFrame:
        replayed = staging.replay_quarantine(
            warehouse, table, {name: factor * n for name, n in table.limits.items()}
        )
        outcome = (
            F.when(F.isnull("fault"), "recovered").otherwise("kept").alias("outcome")
        )
        staged_rows = (
            warehouse.read(table).agg(F.count("*")).scalar().alias("staged_rows")
        )
        return replayed.select(
            "source", "file_path", "line_no", outcome, "fault", staged_rows
        )

    return union_all(
        run_concurrently(spark, *(partial(replay, table) for table in STAGING_TABLES))
    )


def strict_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files, skipping any file with an invalid record, and return each file's status."""
    warehouse = Warehouse.scratch(spark)
    staging.load_source(
        warehouse, read_raw_events(spark, data_dir), on_error=OnError.SKIP_FILE
    )
    return staging.read_log_entries(
        warehouse, staging.LOADED_FILES, EVENTS_STAGING
    ).drop("blank_bodies")


def fact_songplays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the fact table by joining events to the catalog on title, with surrogate keys starting at 0."""
    return etl.populate_table(
        Warehouse.scratch(spark),
        SONGPLAYS,
        read_history(spark, data_dir),
        etl.Rules(strict=strict),
    )


def fact_songplays_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that match the catalog on title, artist name and duration."""
    return star.build_fact_rows(read_history(spark, data_dir), star.FULL_MATCH)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension."""
    return insert(
        Warehouse.scratch(spark), USERS, star.user_rows(read_events(spark, data_dir))
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song dimension."""
    return insert(
        Warehouse.scratch(spark),
        SONGS,
        star.build_song_rows(read_catalog(spark, data_dir)),
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist dimension."""
    return insert(
        Warehouse.scratch(spark),
        ARTISTS,
        star.build_artist_rows(read_catalog(spark, data_dir)),
    )


def dim_time(
    spark: SparkSession, data_dir: str, weekdays: Collection[int] = TUESDAY_TO_SATURDAY
) -> DataFrame:
    """Load the fact table, then the time dimension from its start times at one-second grain."""
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)
    etl.populate_table(warehouse, SONGPLAYS, history)
    return etl.populate_table(warehouse, TIME, history, etl.Rules(weekdays=weekdays))


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their latest name, gender and level."""
    return dimensions.get_latest_users(read_events(spark, data_dir)).drop("last_item")


def dim_artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist ID, keeping its most frequent variant."""
    return dimensions.get_canonical_artists(read_catalog(spark, data_dir))


def dim_time_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for all events at one-second grain, with Monday to Friday as weekdays."""
    return dimensions.build_event_calendar(read_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's subscription level history as SCD Type 2 validity intervals."""
    return Warehouse.scratch(spark).save(
        "user_level_history",
        dimensions.build_level_history(read_events(spark, data_dir)),
    )


def dedupe_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged events and write them with their occurrence counts."""
    return Warehouse.scratch(spark).save(
        "events_cleaned", deduplicate_events(read_events(spark, data_dir))
    )


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five star schema tables and count the inserted and rejected rows."""
    summary = etl.summarize_star(_build_stored_star(spark, data_dir))
    return summary.selectExpr(
        "table_name", "row_count", "null_rows + too_long_rows AS rejected_rows"
    )


def star_insert_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from staging tables with no length limits, and count the rows its constraints reject."""
    warehouse = Warehouse.scratch(spark)
    for table in STAGING_TABLES:
        warehouse.create(table.with_rules({"limits": {}}))
    etl.stage(warehouse, read_history(spark, data_dir))
    etl.run(warehouse, read_delivery(spark, data_dir))
    return etl.summarize_star(warehouse)


def strict_star_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, stopping at the first NOT NULL violation, and return each step's status."""
    return etl.try_strict_build(Warehouse.scratch(spark), read_history(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven tables and return their row counts."""
    return _build_stored_warehouse(spark, data_dir).row_counts(ALL_TABLES)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw JSON into staging and the star schema, and return the row counts and both reports."""
    warehouse = Warehouse.scratch(spark)
    etl.run(warehouse, read_delivery(spark, data_dir))
    return etl.summarize_run(warehouse)


def etl_rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts after an initial run, a rerun, and a third run following a reset."""
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)

    def run_and_count() -> DataFrame:
        etl.run(warehouse, history)
        return materialize(warehouse.row_counts(ALL_TABLES))

    counts = {1: run_and_count(), 2: run_and_count()}
    etl.reset(warehouse)
    return union_with_label("run_no", counts | {3: run_and_count()})


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the fact table, resume it, and return each table's row count and the attempt that loaded it."""
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)
    run_id = "history"
    etl.resume_run(warehouse, history, run_id, until=SONGPLAYS)
    etl.resume_run(warehouse, history, run_id)
    attempts = create_local_df(
        spark,
        etl.get_completed_tables(warehouse, run_id).items(),
        "table_name string, attempt int",
    )
    return warehouse.row_counts(ALL_TABLES).join(attempts, "table_name")


def identity_key_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the plays before 2019, then the rest, and return the ID range assigned to each batch."""
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)
    is_before_2019 = F.col("ts") < START_OF_2019_MS
    id_ranges = {}
    for batch_no, batch_filter in enumerate((is_before_2019, ~is_before_2019), start=1):
        inserted = etl.populate_table(
            warehouse,
            SONGPLAYS,
            history._replace(events=history.events.filter(batch_filter)),
        )
        id_ranges[batch_no] = inserted.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("songplay_id").alias("distinct_ids"),
            F.min("songplay_id").alias("min_id"),
            F.max("songplay_id").alias("max_id"),
        )
    return union_with_label("batch_no", id_ranges)


def top_artists_by_gender(
    spark: SparkSession, data_dir: str, gender: str = REPORT_GENDER, limit: int = 3
) -> DataFrame:
    """Return the most played (artist, year) pairs for a user gender; by default, the top three for female users."""
    return reports.top_artists(
        DerivedStar(read_history(spark, data_dir)), gender, limit
    )


def top_song_by_location(
    spark: SparkSession, data_dir: str, location: str = REPORT_LOCATION, limit: int = 1
) -> DataFrame:
    """Return the most played titles for a listener location; by default, only the top one."""
    return reports.top_songs(
        DerivedStar(read_history(spark, data_dir)), location, limit
    )


def top_artists_in_year(
    spark: SparkSession,
    data_dir: str,
    gender: str = REPORT_GENDER,
    year: int = 2018,
    limit: int = 3,
) -> DataFrame:
    """Return the most played artists for a user gender and year, without double counting."""
    return reports.top_artists_in_year(
        read_history(spark, data_dir), gender, year, limit
    )


def top_artists_per_gender_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists for each user gender and year."""
    return reports.top_artists_per_gender_year(
        DerivedStar(read_history(spark, data_dir))
    )


def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three titles for each location."""
    return reports.top_songs_per_location(DerivedStar(read_history(spark, data_dir)))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and run both standard reports against it."""
    return reports.standard_reports(StoredStar(_build_stored_star(spark, data_dir)))


def wide_plays_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the plays to their dimensions and write the result as a denormalized table."""
    history = read_history(spark, data_dir)
    columns = [
        name
        for name in SONGPLAYS.supplied_columns
        if name not in ("location", "user_agent")
    ]
    with scratch_folder(spark, "wide-plays") as scratch_dir:
        denormalized = reports.wide_plays(
            materialize(star.build_fact_rows(history, columns=columns), scratch_dir),
            materialize(star.user_rows(history.events), scratch_dir),
            star.build_song_rows(history.catalog),
            star.build_artist_rows(history.catalog),
        )
        return Warehouse.scratch(spark).save("wide_plays", denormalized)


def layout_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging tables bucketed by user and by artist, and return row counts per key and bucket."""
    warehouse = Warehouse.scratch(spark)
    table_inputs = zip(STAGING_TABLES, read_history(spark, data_dir), strict=True)
    run_concurrently(
        spark,
        *(
            partial(layout.store_bucketed, warehouse, table, df)
            for table, df in table_inputs
        ),
    )
    return union_with_label(
        "table_name",
        {
            table.name: layout.count_rows_by_bucket(warehouse, table)
            for table in STAGING_TABLES
        },
    )


def layout_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs and artists sorted by ID, and return each row's file and position."""
    warehouse = Warehouse.scratch(spark)
    catalog = read_catalog(spark, data_dir)

    def write_and_get_positions(table: Table, df: DataFrame) -> DataFrame:
        layout.store_sorted(
            warehouse, table, filter_not_null(df, *table.required_columns)
        )
        positions = with_file_position(layout.read_table_copy(warehouse, table))
        return positions.select(
            F.col(table.sort_key).alias("sort_key"), "file_no", "row_no"
        )

    songs, artists = run_concurrently(
        spark,
        partial(write_and_get_positions, SONGS, star.build_song_rows(catalog)),
        partial(write_and_get_positions, ARTISTS, star.build_artist_rows(catalog)),
    )
    return union_with_label("table_name", {SONGS.name: songs, ARTISTS.name: artists})


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into a star schema built from the history, and return row counts before and after."""
    warehouse = _build_stored_warehouse(spark, data_dir)
    before = warehouse.row_counts(STAR_TABLES, "rows_before")
    load_id = incremental.ingest_delivery(warehouse, read_delivery(spark, data_dir))
    added = row_counts(
        {table.name: warehouse.read(table, [load_id]) for table in STAR_TABLES},
        "rows_added",
    )
    return before.join(added, "table_name").withColumn(
        "rows_after", F.col("rows_before") + F.col("rows_added")
    )


def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema with plays of late-arriving catalog songs, and return the inserted plays."""
    warehouse = _build_stored_warehouse(spark, data_dir)
    load_id = incremental.backfill_catalog(warehouse, read_raw_songs(spark, data_dir))
    return warehouse.read(SONGPLAYS, [load_id]).drop(SONGPLAYS.identity)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    inactive_since_ms: int = START_OF_DECEMBER_2018_MS,
) -> DataFrame:
    """Delete inactive users from a loaded warehouse, and return each table's row counts before and after."""
    warehouse = _build_stored_warehouse(spark, data_dir)
    before = materialize(warehouse.row_counts(ALL_TABLES, "rows_before"))
    upkeep.erase_users(
        warehouse,
        upkeep.find_inactive_users(warehouse.read(EVENTS_STAGING), inactive_since_ms),
    )
    counts = before.join(warehouse.row_counts(ALL_TABLES, "rows_after"), "table_name")
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_removed",
        "rows_after",
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the raw logs into the history's current users, and return each with its merge action."""
    warehouse = Warehouse.scratch(spark)
    new_events = get_valid_records(read_raw_events(spark, data_dir))
    before = dimensions.merge_users(
        warehouse, dimensions.extract_user_records(read_events(spark, data_dir))
    )
    after = dimensions.merge_users(
        warehouse, dimensions.extract_user_records(new_events)
    )
    return with_merge_action(
        after.drop("last_item"), before, "user_id", dimensions.USER_ATTRIBUTES
    )


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw song records into the catalog's current songs, and return each song with its merge action."""
    warehouse = Warehouse.scratch(spark)
    before = dimensions.init_current_songs(warehouse, read_catalog(spark, data_dir))
    after = dimensions.upsert_songs(
        warehouse, get_valid_records(read_raw_songs(spark, data_dir))
    )
    return with_merge_action(after, before, "song_id", dimensions.SONG_ATTRIBUTES)


def late_event_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's daily plays, refresh dates affected by the raw logs, and return counts before and after."""
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)

    def summarize_history() -> DataFrame:
        daily.refresh_daily_plays(warehouse, history)
        return materialize(
            warehouse.read(daily.DAILY_PLAYS).select(
                "play_date", F.col("plays").alias("plays_before")
            )
        )

    before, new_events = run_concurrently(
        spark,
        summarize_history,
        lambda: staging.load_source(warehouse, read_raw_events(spark, data_dir)),
    )
    daily.refresh_daily_plays(
        warehouse,
        history._replace(events=history.events.unionByName(new_events)),
        new_events,
    )
    return warehouse.read(daily.DAILY_PLAYS).join(before, "play_date", "left").fillna(0)
