"""Test data builders. All users, songs and log lines are synthetic, and malformed records are intentional."""

from __future__ import annotations

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.sources.dataset import SCHEMAS, History
from playmart.sources.raw import RawSource

EVENT_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page registration"
    " sessionId song status ts userAgent userId"
).split()
EVENT_PATHS = [f"$['{key}']" for key in EVENT_KEYS]

UPLOADED_AT = datetime.datetime(2019, 2, 1, tzinfo=datetime.UTC)

# Monday, 5 November 2018, 10:00 UTC.
MONDAY_MS = 1_541_412_000_000


def event(**overrides) -> dict:
    defaults = {
        "userid": "1",
        "firstname": "Ann",
        "gender": "F",
        "level": "free",
        "sessionid": 1,
        "ts": MONDAY_MS,
    }
    return (
        defaults
        | {"song": "Tide", "artist": "Ada Vale", "location": "Northtown"}
        | overrides
    )


def song(**overrides) -> dict:
    return {
        "song_id": "SO1",
        "title": "Tide",
        "artist_id": "AR1",
        "artist_name": "Ada Vale",
    } | overrides


def event_json(row: dict) -> str:
    return json.dumps(
        {key: row[key.lower()] for key in EVENT_KEYS if key.lower() in row},
        default=float,
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        schema_ddl = (
            SCHEMAS[table_name].replace("`", '"').replace("timestamp", "timestamptz")
        )
        connection.execute(f"CREATE TABLE typed ({schema_ddl})")
        return pyarrow.Table.from_pylist(
            rows, connection.table("typed").to_arrow_table().schema
        )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def history(spark: SparkSession, events: list[dict], songs: list[dict]) -> History:
    return History(
        make_dataframe(spark, "app_events", events),
        make_dataframe(spark, "song_catalog", songs),
    )


def make_log_lines(lines_by_path: dict[str, list[str]]) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "modified_at": UPLOADED_AT,
            "body": line,
        }
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_raw_events(
    spark: SparkSession,
    lines_by_path: dict[str, list[str]],
    json_paths: list[str] = EVENT_PATHS,
) -> RawSource:
    return RawSource.of_events(
        make_dataframe(spark, "event_lines", make_log_lines(lines_by_path)), json_paths
    )


def make_raw_songs(spark: SparkSession, songs_by_path: dict[str, dict]) -> RawSource:
    raw_rows = make_log_lines(
        {path: [json.dumps(row, default=float)] for path, row in songs_by_path.items()}
    )
    return RawSource.of_songs(make_dataframe(spark, "event_lines", raw_rows))


def write_files(output_dir: Path, contents_by_path: dict[str, str]) -> str:
    for path, content in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(content, encoding="utf-8")
    return str(output_dir)


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as a Parquet dataset. Omitted tables are empty, except for the default JSONPath mapping."""
    tables.setdefault(
        "event_paths",
        [
            {"path_no": n, "json_path": path}
            for n, path in enumerate(EVENT_PATHS, start=1)
        ],
    )
    for name in SCHEMAS:
        pyarrow.parquet.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


_TITLES = [
    "Tide",
    "tide",
    " Tide",
    "Tidé",
    "Tidé",
    "",
    "～",
    "\U0001f3b5",
    'A "B" \\',
    "Harbor",
    "Harbour",
]
_ARTISTS = [
    "Ada Vale",
    "ADA VALE ",
    "Bo Reed",
    "Dée",
    "DÉE",
    "",
    " ",
    "～",
    "\U0001f3b5",
    None,
]

# Keep cardinality low so that ties, duplicates and nulls occur in every combination.
_EDGE_CASE_EVENT_VALUES = {
    "artist": _ARTISTS,
    "firstname": ["Ann", "Ann", "Ben", "", None],
    "gender": ["F", "F", "M", "f", None],
    "iteminsession": [0, 1, 2, None],
    "lastname": ["Lee", None],
    "length": [
        Decimal("120"),
        Decimal("120.00200"),
        Decimal("9999.99999"),
        Decimal("0"),
        Decimal("-1"),
        None,
    ],
    "level": ["free", "free", "paid", "paid", "Paid", "", None],
    "location": [
        "Atlanta-Sandy Springs-Roswell, GA",
        "Northtown",
        "northtown ",
        "",
        None,
    ],
    "page": ["NextSong", "Home", "Upgrade", None],
    "sessionid": [1, 1, 2, 3, 4, 5, 2**40, None],
    "song": [
        *_TITLES,
        "Tide",
        "Tide",
        "Tide",
        "TIDES ",
        "Habror",
        "T\U0001f3b5de",
        "x",
        "Nowhere",
        None,
        None,
    ],
    "status": [200, 400, 404, None],
    "useragent": [
        '"App/1 (Phone; OS 2)"',
        "App (Tablet) (Phone;",
        "App (\nTV",
        "App ()",
        "App; 1)",
        None,
    ],
    "userid": ["1", "1", "1", "1", "2", "3", "4", "5", "6", "7", "01", "", None],
}
_EDGE_CASE_SONG_VALUES = {
    "artist_id": [*(f"AR{number}" for number in range(12)), "", None],
    "artist_latitude": [
        Decimal("-0.5"),
        Decimal("90"),
        Decimal("90.000001"),
        Decimal("-10"),
        None,
    ],
    "artist_location": ["Leeds", "", None],
    "artist_longitude": [Decimal("-180"), Decimal("9.999999"), Decimal("181"), None],
    "artist_name": _ARTISTS,
    "duration": [Decimal("120"), Decimal("120.00200"), None],
    "song_id": [*(f"SO{number}" for number in range(20)), "", None],
    "title": [*_TITLES, "Unheard", None],
    "year": [1999, 2000, 5, 0, -3, None],
}


def generate_edge_case_events(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    days = [-1, 0, 0, 0, 1, 6, 7, 8, 21, 27, 28, 56, 57]
    offsets_ms = [
        0,
        1,
        999,
        MINUTE_MS,
        30 * MINUTE_MS,
        30 * MINUTE_MS + 1,
        HOUR_MS,
        14 * HOUR_MS - 1,
        14 * HOUR_MS,
    ]
    timestamps = [
        MONDAY_MS + day * DAY_MS + offset for day in days for offset in offsets_ms
    ] + [None, None, -1, -1500, 0]
    rows = [
        {
            column: rng.choice(values)
            for column, values in _EDGE_CASE_EVENT_VALUES.items()
        }
        | {"ts": rng.choice(timestamps)}
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def generate_edge_case_songs(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        {
            column: rng.choice(values)
            for column, values in _EDGE_CASE_SONG_VALUES.items()
        }
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def write_edge_case_dataset(output_dir: Path) -> str:
    events = generate_edge_case_events(600)
    invalid_lines = [
        "",
        " \t",
        "null",
        "[1]",
        '{"ts":',
        "{} {}",
        '{"ts":1.5}',
        '{"status":""}',
        '{"userId":"12345678901"}',
    ]
    valid_edge_case_lines = [
        "{}",
        ' {"userId":7,"ts":"12","userid":"8","extra":{"ts":1}} ',
        '{"length":1.000005}',
    ]
    logs = {
        "logs/2019/01/a.json": [
            *map(event_json, generate_edge_case_events(80, seed=2) + events[:20]),
            *valid_edge_case_lines,
        ],
        "logs/2019/b.json": [
            *map(event_json, generate_edge_case_events(20, seed=3)),
            *invalid_lines,
        ],
        "/Logs//blank.json": [""],
        "loose.json": [event_json(event(userid="new"))],
    }
    song_bodies = [
        json.dumps(row, default=float, indent=1)
        for row in generate_edge_case_songs(20, seed=2)
    ]
    song_bodies += [json.dumps(song(song_id="new", title="Nowhere"))]
    song_bodies += ["", "<error/>", '{"year":"unknown"}', '{"duration":1e4}']
    song_files = [
        {
            "file_path": f"songs/{n % 3}/{n}.json",
            "modified_at": UPLOADED_AT + datetime.timedelta(n % 2),
            "body": body,
        }
        for n, body in enumerate(song_bodies)
    ]
    return write_dataset(
        output_dir,
        app_events=events,
        song_catalog=generate_edge_case_songs(30),
        event_lines=make_log_lines(logs),
        song_files=song_files,
    )
