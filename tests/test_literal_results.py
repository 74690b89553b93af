"""Tests for row ordering, query parameters and catalog contents that the SQL comparison does not cover."""

import pytest

from playmart.basics import queries as basics
from playmart.functions.dates import WEEK_MS
from playmart.plans.queries import top_artists_in_year
from tests.comparing import to_tuples
from tests.made_up import MONDAY_MS, event, song, write_dataset


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    overrides_2019 = {"gender": "M", "ts": MONDAY_MS + 9 * WEEK_MS}
    events = [
        event(),
        event(location=None),
        event(location="Bay", **overrides_2019),
        *[event(song="Harbor", **overrides_2019)] * 2,
    ]
    songs = [
        song(),
        song(song_id="SO2", title="Harbor", artist_id="AR2", artist_name="Bo Reed"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("literal"), app_events=events, song_catalog=songs
    )


def test_created_tables_match_declared_schemas(spark, data_dir):
    columns = sorted(to_tuples(basics.staged_schema(spark, data_dir)))
    assert len(columns) == 59
    assert ("events_staging", 7, "length", "decimal(9,5)", False, 5) in columns
    assert ("songs_staging", 10, "year", "smallint", False, 2) in columns
    assert columns[-5:] == [
        ("users", 1, "user_id", "string", True, 0),
        ("users", 2, "first_name", "string", True, 0),
        ("users", 3, "last_name", "string", False, 0),
        ("users", 4, "gender", "string", False, 0),
        ("users", 5, "level", "string", False, 0),
    ]


def test_ranking_orders_by_count_then_name_with_nulls_last(spark, data_dir):
    expected = [
        ("Harbor", "Northtown", 2),
        ("Tide", "Bay", 1),
        ("Tide", "Northtown", 1),
        ("Tide", None, 1),
    ]
    assert to_tuples(basics.song_location_ranking(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("gender", "year", "limit", "expected"),
    [
        ("F", 2018, 3, [("Ada Vale", 2)]),
        ("M", 2019, 3, [("Bo Reed", 2), ("Ada Vale", 1)]),
        ("M", 2019, 1, [("Bo Reed", 2)]),
        ("M", 2018, 3, []),
    ],
)
def test_top_artists_in_year_applies_filters_and_limit(
    spark, data_dir, gender, year, limit, expected
):
    assert (
        to_tuples(top_artists_in_year(spark, data_dir, gender, year, limit)) == expected
    )
