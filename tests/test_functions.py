import datetime

from pyspark.sql import functions as F

from playmart.functions import dates
from playmart.functions.text import device_of, folders_of
from playmart.operators.frames import create_local_df
from tests.comparing import to_tuples

EPOCH = datetime.datetime(1970, 1, 1)


def _apply_to_values(spark, column_fn, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in to_tuples(df.select(column_fn(F.col("value"))))]


def test_to_second_truncates_toward_zero(spark):
    seconds = _apply_to_values(
        spark,
        lambda ms: F.unix_seconds(dates.to_second(ms)),
        "bigint",
        [1999, -1, -1999, None],
    )
    assert seconds == [1, 0, -1, None]


def test_floor_div_rounds_down(spark):
    quotients = _apply_to_values(
        spark,
        lambda value: dates.floor_div(value, 10),
        "bigint",
        [9, 0, -1, -10, -(2**63)],
    )
    assert quotients == [0, 0, -1, -1, -(2**63) // 10]


def test_out_of_range_timestamps_are_clamped(spark):
    bounds = [datetime.datetime(1, 1, 8), datetime.datetime(9999, 12, 24, 23, 59, 59)]
    assert (
        _apply_to_values(spark, dates.to_second, "bigint", [-(2**63), 2**63 - 1])
        == bounds
    )


def test_calendar_parts_match_standard_library(spark):
    seconds = range(-400 * 86_400, 1_700_000_000, 86_400 * 3 + 3_607)
    timestamps_df = spark.range(seconds.start, seconds.stop, seconds.step).select(
        F.timestamp_seconds("id").alias("at")
    )
    expected = []
    for second in seconds:
        ts = EPOCH + datetime.timedelta(seconds=second)
        week_year, week, iso_weekday = ts.isocalendar()
        expected.append(
            (
                ts,
                ts.hour,
                ts.day,
                week,
                ts.month,
                ts.year,
                2 <= iso_weekday <= 6,
                week_year,
                iso_weekday % 7,
            )
        )
    assert (
        to_tuples(timestamps_df.withColumns(dates.calendar_parts(F.col("at"))))
        == expected
    )


def test_utc_formatting_and_parsing_ignore_dst_transitions(spark):
    millis = [
        start + n * 1_800_000
        for start in (1_520_726_400_000, 1_541_289_600_000)
        for n in range(20)
    ]
    timestamps = [EPOCH + datetime.timedelta(milliseconds=ms) for ms in millis]
    formatted = _apply_to_values(
        spark, lambda ms: dates.format_utc(dates.to_second(ms)), "bigint", millis
    )
    assert formatted == [str(ts) for ts in timestamps]
    assert _apply_to_values(spark, dates.parse_utc, "string", formatted) == timestamps


def test_extracts_device_from_user_agent(spark):
    devices = {
        "A (Phone; B) (C)": "Phone",
        "A ( TV ) B;": " TV ",
        "A (Car": "Car",
        "()": "",
        "A; B)": None,
        None: None,
    }
    assert _apply_to_values(spark, device_of, "string", devices) == list(
        devices.values()
    )


def test_extracts_parent_folders_from_path(spark):
    folders = {
        "a/b/c.json": ["a/", "a/b/"],
        "/a//": ["/", "/a/", "/a//"],
        "c.json": [],
        "": [],
    }
    assert _apply_to_values(spark, folders_of, "string", folders) == list(
        folders.values()
    )
