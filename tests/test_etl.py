"""Warehouse lifecycle tests on a synthetic dataset with hand-computed expected results."""

import datetime
import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart import cli
from playmart.functions.dates import MONDAY_TO_FRIDAY
from playmart.model import (
    ALL_TABLES,
    ARTISTS,
    EVENTS_STAGING,
    SONGPLAYS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.constraints import LoadRefused
from playmart.plans import etl, reports, staging
from playmart.plans.inserts import insert, rejected_rows
from playmart.plans.star import FULL_MATCH, StoredStar
from playmart.schema import Field, Table
from playmart.sources.manifest import list_files
from playmart.sources.raw import Delivery, RawSource
from playmart.sources.warehouse import Warehouse
from tests import made_up
from tests.comparing import to_multiset, to_tuples
from tests.made_up import EVENT_PATHS, event, event_json, make_raw_events, song

SONGS = [
    song(title="Harbor", duration=200.5),
    song(title="Harbor", duration=200.5),
    song(song_id="SO2", title="Harbor", artist_id="AR2", artist_name="Bo Reed", year=0),
    song(song_id="SO3", artist_name="Ada Vale & Cy"),
    song(
        song_id="SO4",
        title="Unheard",
        artist_id="AR3",
        artist_name="Dée",
        extra="ignored",
    ),
]
BEN = {"userid": "2", "firstname": "Ben", "gender": "M", "location": "Southport"}
CAI = {"userid": "3", "firstname": "Cai", "level": "paid", "location": "Southport"}
EVENTS = [
    event(song="Harbor", length=200.5, ts=1541289600796),
    event(level="paid", ts=1541412000100),
    event(**BEN | {"userid": 2}, ts=1541412000900),
    event(**BEN, artist="Cover Band", ts=1541894399999),
    event(**CAI, ts=1546257600000),
    event(**CAI, ts=1546300800000),
    event(**BEN, song="harbor", ts=1541500000000),
    event(userid="", firstname=None, song=None, ts=1541600000000),
]
ROW_COUNTS = {
    "events_staging": 8,
    "songs_staging": 5,
    "songplays": 8,
    "users": 4,
    "songs": 4,
    "artists": 4,
    "time": 5,
}

IDENTITY_TABLE = Table(
    "numbered",
    (Field("key", "bigint"), Field("id", "bigint", required=True)),
    identity="key",
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    files = {
        f"songs/A/{n % 2}/{n}.json": json.dumps(row, indent=n or None)
        for n, row in enumerate(SONGS)
    }
    files |= {
        f"logs/2018/{n}.json": "\n".join(map(event_json, EVENTS[n::2]))
        for n in range(2)
    }
    files["paths.json"] = json.dumps({"jsonpaths": EVENT_PATHS})
    return made_up.write_files(tmp_path_factory.mktemp("landing"), files)


@pytest.fixture(scope="module")
def delivery(spark, landing):
    return Delivery.from_folders(
        spark, f"{landing}/logs", f"{landing}/songs", EVENT_PATHS
    )


@pytest.fixture(scope="module")
def built(spark, delivery):
    warehouse = Warehouse.scratch(spark)
    etl.run(warehouse, delivery)
    return warehouse


def _get_row_counts(warehouse, tables=ALL_TABLES):
    return dict(to_tuples(warehouse.row_counts(tables)))


def _collect_songplay_ids(warehouse):
    return sorted(row.songplay_id for row in warehouse.read(SONGPLAYS).collect())


def test_row_counts(built):
    assert _get_row_counts(built) == ROW_COUNTS
    assert to_multiset(built.read(SONGPLAYS).select("song_id")) == {
        ("SO1",): 2,
        ("SO2",): 1,
        ("SO3",): 5,
    }


def test_time_dimension(built):
    assert sorted(to_tuples(built.read(TIME))) == [
        (datetime.datetime(2018, 11, 4), 0, 4, 44, 11, 2018, False),
        (datetime.datetime(2018, 11, 5, 10), 10, 5, 45, 11, 2018, False),
        (datetime.datetime(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, True),
        (datetime.datetime(2018, 12, 31, 12), 12, 31, 1, 12, 2018, False),
        (datetime.datetime(2019, 1, 1), 0, 1, 1, 1, 2019, True),
    ]


def test_reports_count_joined_rows_and_break_ties_by_name(built):
    assert to_tuples(reports.top_artists(StoredStar(built), limit=4)) == [
        ("Ada Vale", 2018, 7),
        ("Ada Vale & Cy", 2018, 7),
        ("Bo Reed", 2018, 2),
        ("Ada Vale", 2019, 1),
    ]
    assert to_tuples(reports.top_artists(StoredStar(built), "M", limit=1)) == [
        ("Ada Vale", 2018, 2)
    ]
    assert to_tuples(reports.top_songs(StoredStar(built), "Northtown")) == [
        ("Harbor", "Northtown", 3)
    ]
    assert to_tuples(reports.top_songs(StoredStar(built), "northtown")) == []


def test_build_config_controls_song_matching_and_weekdays(built, warehouse):
    etl.populate(
        warehouse,
        etl.read_staged_history(built),
        etl.Rules(FULL_MATCH, weekdays=(0, *MONDAY_TO_FRIDAY)),
    )
    assert to_tuples(warehouse.read(SONGPLAYS).select("song_id")) == [("SO1",)] * 2
    assert to_tuples(warehouse.read(TIME).select("day", "weekday")) == [(4, True)]


def test_second_run_appends_with_new_ids(warehouse, delivery):
    etl.run(warehouse, delivery)
    first_run_rows = to_multiset(warehouse.read(SONGPLAYS))
    etl.run(warehouse, delivery)
    assert _collect_songplay_ids(warehouse) == list(range(40))
    assert first_run_rows <= to_multiset(warehouse.read(SONGPLAYS))
    # Join fan-out: five times the plays, and twice the rows in each of users, artists and time.
    assert to_tuples(reports.top_artists(StoredStar(warehouse), limit=1)) == [
        ("Ada Vale", 2018, 7 * 5 * 2 * 2 * 2)
    ]


def test_reset_truncates_only_core_tables(spark, warehouse):
    unrelated_table = Table("other", EVENTS_STAGING.fields)
    for table in (unrelated_table, EVENTS_STAGING):
        warehouse.append(table, made_up.make_dataframe(spark, "app_events", [event()]))
    etl.reset(warehouse)
    columns = warehouse.describe(ALL_TABLES).collect()
    assert (
        len(columns),
        sum(row.required for row in columns),
        {row.row_count for row in columns},
    ) == (59, 8, {0})
    assert ("songplays", 3, "user_id", "string", True, 0) in map(tuple, columns)
    etl.drop_core_tables(warehouse)
    remaining_tables = [
        table.name
        for table in spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    ]
    assert remaining_tables == ["other", "other_files"]
    assert warehouse.read(unrelated_table).count() == 1


def test_resume_after_interrupted_write(warehouse, delivery, stop_before, monkeypatch):
    stop_before(USERS.name)
    with pytest.raises(InterruptedError):
        etl.resume_run(warehouse, delivery, "nightly")
    fact_rows = to_multiset(warehouse.read(SONGPLAYS))
    assert warehouse.read(USERS).count() == 0

    etl.resume_run(warehouse, delivery, "nightly")
    assert _get_row_counts(warehouse) == ROW_COUNTS
    assert to_multiset(warehouse.read(SONGPLAYS)) == fact_rows
    assert list(etl.get_completed_tables(warehouse, "nightly").values()) == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]

    monkeypatch.setattr(
        Warehouse, "draft", lambda *_: pytest.fail("a finished run wrote again")
    )
    etl.resume_run(warehouse, delivery, "nightly")


def test_ids_continue_after_empty_interrupted_and_external_loads(
    spark, warehouse, stop_before
):
    def insert_rows(count):
        return sorted(
            row.key
            for row in insert(warehouse, IDENTITY_TABLE, spark.range(count)).collect()
        )

    assert (insert_rows(2), insert_rows(0), insert_rows(1)) == ([0, 1], [], [2])
    stop_before(IDENTITY_TABLE.name)
    with pytest.raises(InterruptedError):
        insert_rows(5)
    assert insert_rows(1) == [3]
    warehouse.append(IDENTITY_TABLE, spark.sql("SELECT 100 AS key, 0 AS id"))
    assert insert_rows(1) == [101]


def test_task_retries_during_write_do_not_lose_or_duplicate_rows(spark, warehouse):
    @F.udf("boolean")
    def fail_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return True

    inserted_df = insert(
        warehouse,
        IDENTITY_TABLE,
        spark.range(0, 4000, numPartitions=4).filter(fail_first_attempt("id")),
    )
    assert [sorted(column) for column in zip(*to_tuples(inserted_df), strict=True)] == [
        list(range(4000))
    ] * 2


def test_incomplete_rows_are_quarantined(spark, warehouse):
    events = [
        event(ts=None),
        event(userid=None),
        event(sessionid=None),
        event(userid=""),
    ]
    etl.populate(
        warehouse,
        made_up.history(spark, events, [song(), song(title="Unheard", artist_id=None)]),
    )
    missing_columns = {
        SONGPLAYS: ["session_id", "start_time", "user_id"],
        USERS: ["user_id"],
        ARTISTS: ["artist_id"],
    }
    for table, columns in missing_columns.items():
        assert (
            sorted(
                row.missing_column for row in rejected_rows(warehouse, table).collect()
            )
            == columns
        )
    assert _get_row_counts(warehouse, STAR_TABLES) == {
        "songplays": 1,
        "users": 2,
        "songs": 2,
        "artists": 1,
        "time": 1,
    }


@pytest.mark.parametrize(
    ("extra_event", "extra_song", "statuses"),
    [
        (event(), song(), "stored stored stored stored stored"),
        (
            event(song=None, userid=None),
            song(),
            "stored failed skipped skipped skipped",
        ),
        (
            event(),
            song(title="Unheard", artist_id=None),
            "stored stored stored failed skipped",
        ),
    ],
)
def test_strict_build_keeps_tables_loaded_before_failure(
    spark, warehouse, extra_event, extra_song, statuses
):
    history = made_up.history(spark, [event(), extra_event], [song(), extra_song])
    steps = sorted(
        etl.try_strict_build(warehouse, history).collect(),
        key=lambda step: step.step_no,
    )
    assert [step.status for step in steps] == statuses.split()
    assert [step.stored_rows for step in steps] == [
        step.offered_rows * (step.status == "stored") for step in steps
    ]
    assert all(step.offered_rows for step in steps)


def test_strict_errors_include_table_and_column(spark, warehouse):
    with pytest.raises(LoadRefused, match="songplays.session_id"):
        etl.populate(
            warehouse,
            made_up.history(spark, [event(sessionid=None)], [song()]),
            etl.Rules(strict=True),
        )
    with pytest.raises(PySparkException, match="events_staging.firstname: too_long"):
        etl.stage(
            warehouse,
            made_up.history(spark, [event(firstname="n" * 21)], []),
            etl.Rules(strict=True),
        )


@pytest.mark.parametrize(
    ("table", "column", "events", "songs"),
    [
        ("songplays", "user_id", [event(userid="1" * 11)], [song()]),
        ("users", "first_name", [event(firstname="n" * 20 + " ")], [song()]),
        ("songs", "title", [], [song(title="\U0001f3b5" * 201)]),
        ("artists", "name", [], [song(artist_name="n" * 201)]),
    ],
)
def test_overlong_strings_fail_strict_insert_or_are_quarantined(
    spark, warehouse, table, column, events, songs
):
    [table] = [star_table for star_table in STAR_TABLES if star_table.name == table]
    history = made_up.history(spark, events, songs)
    with pytest.raises(LoadRefused, match=f"{table.name}.{column}: too_long"):
        etl.populate_table(warehouse, table, history, etl.Rules(strict=True))
    assert (
        etl.populate_table(warehouse, table, history).count()
        == warehouse.read(table).count()
        == 0
    )
    [rejected] = rejected_rows(warehouse, table).collect()
    assert (rejected.overlong_column, len(rejected[column])) == (
        column,
        table.limits[column] + 1,
    )


@pytest.fixture
def spoiled_logs(spark):
    """Return two log files, one of which contains a deliberately invalid record."""
    return make_raw_events(
        spark,
        {
            "clean": ['{"ts":1}', '{"ts":1}'],
            "spoiled": ['{"ts":2}', "", '{"ts":"soon"}'],
        },
    )


@pytest.mark.parametrize(
    ("on_error", "stored"), [("skip-record", [1, 1, 2]), ("skip-file", [1, 1])]
)
def test_invalid_records_are_quarantined_with_raw_text(
    warehouse, spoiled_logs, on_error, stored
):
    loaded_df = staging.load_source(
        warehouse, spoiled_logs, on_error=staging.OnError(on_error)
    )
    assert sorted(row.ts for row in loaded_df.collect()) == stored
    assert to_tuples(warehouse.read(staging.LOAD_ERRORS)) == [
        ("events", "spoiled", 3, "bad_value", "ts", '{"ts":"soon"}')
    ]


def test_error_line_numbers_are_preserved_across_file_splits(
    spark, warehouse, tmp_path, configure, no_broadcast
):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    # Every 100th line is deliberately malformed and contains its own line number.
    lines = [
        str(line_no) if line_no % 100 == 0 else '{"ts":1}' for line_no in range(1, 2001)
    ]
    prefix = made_up.write_files(tmp_path, {"a": "\n".join(lines)})
    source = RawSource.of_log_files(list_files(spark, prefix), EVENT_PATHS)
    staging.load_source(warehouse, staging.exclude_loaded_files(warehouse, source))
    errors = sorted(
        to_tuples(warehouse.read(staging.LOAD_ERRORS).select("line_no", "body"))
    )
    assert errors == [(line_no, str(line_no)) for line_no in range(100, 2001, 100)]


def test_rejected_file_can_be_reloaded(warehouse, spoiled_logs):
    staging.load_source(warehouse, spoiled_logs, on_error=staging.OnError.SKIP_FILE)
    pending_df = staging.exclude_loaded_files(warehouse, spoiled_logs).bodies
    assert {row.file_path for row in pending_df.collect()} == {"spoiled"}


def test_load_logs_reflect_only_successful_attempt(
    spark, warehouse, spoiled_logs, stop_before
):
    stop_before(EVENTS_STAGING.name)
    with pytest.raises(InterruptedError):
        staging.load_source(warehouse, spoiled_logs, "nightly")
    staging.load_source(
        warehouse, make_raw_events(spark, {"mended": ['{"ts":2}']}), "nightly"
    )
    assert to_tuples(warehouse.read(staging.LOADED_FILES)) == [
        ("mended", 0, 1, 0, None, "loaded", 1)
    ]
    assert to_tuples(warehouse.read(staging.LOAD_ERRORS)) == []


def test_failed_strict_load_writes_no_rows(warehouse, spoiled_logs):
    with pytest.raises(LoadRefused, match="events_staging.ts: bad_value at spoiled:3"):
        staging.load_source(warehouse, spoiled_logs, on_error=staging.OnError.FAIL)
    assert warehouse.read(EVENTS_STAGING).count() == 0


def test_cli_lifecycle(spark, landing, tmp_path, capsys):
    source_args = [
        "--events",
        f"{landing}/logs",
        "--songs",
        f"{landing}/songs",
        "--mapping",
        f"{landing}/paths.json",
    ]
    warehouse = Warehouse(spark, "by_command")
    assert (
        cli.main(["reset", "by_command", "--path", str(tmp_path / "database")], spark)
        == 0
    )
    assert cli.main(["run", "by_command", *source_args], spark) == 0
    assert cli.main(["increment", "by_command", *source_args], spark) == 0
    assert _get_row_counts(warehouse) == ROW_COUNTS
    assert cli.main(["report", "by_command", "--location", "Northtown"], spark) == 0
    assert "Harbor" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "stage",
                "by_command",
                *source_args,
                "--events",
                f"{landing}/songs",
                "--on-error",
                "fail",
            ],
            spark,
        )
        == 1
    )
    assert "refused: events_staging: malformed" in capsys.readouterr().err
    assert cli.main(["drop", "by_command"], spark) == 0
    assert not any(map(warehouse.exists, ALL_TABLES))


def test_cli_audit_export_and_layout(spark, built, capsys):
    assert cli.main(["audit", built.database], spark) == 0
    assert "|users|0|4|0|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main(["export", built.database], spark) == 0
    assert spark.table(f"{built.database}.wide_plays").count() == 22
    assert cli.main(["layout", built.database, "--to", "copies"], spark) == 0
    copied = [
        table for table in ALL_TABLES if table.sort_key and table is not SONGPLAYS
    ]
    assert all(
        to_multiset(spark.table(f"copies.{table.name}"))
        == to_multiset(built.read(table))
        for table in copied
    )


def test_cli_query(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "weekly_song_chart" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "input_row_counts",
                odd_dir,
                "--output",
                str(tmp_path / "counts"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 5
