"""Tests for parsing and validating raw records. All records are synthetic, and some are deliberately invalid."""

from decimal import Decimal

import pytest

from playmart.sources.records import decode
from tests.made_up import EVENT_PATHS, make_raw_events

VALUES = [
    ('{"userId":7}', "userid", "7"),
    ('{"userId":""}', "userid", ""),
    ('{"userId":null}', "userid", None),
    ('{"userid":"7"}', "userid", None),
    ('{"extra":{"userId":"7"}}', "userid", None),
    (' \t{"song":" a "}\r\n', "song", " a "),
    (r'{"song":"\"\\\n🎵"}', "song", '"\\\n\U0001f3b5'),
    ('{"song":1.50}', "song", "1.50"),
    ('{"song":"1.50"}', "song", "1.50"),
    ('{"song":1e400}', "song", "1e400"),
    ('{"song":-0}', "song", "-0"),
    (r'{"page":"a\":1,","level":":2.0","song" : 1E3}', "song", "1E3"),
    ('{"song":true}', "song", "true"),
    ('{"song":{"a":[1,"b"],"c":2}}', "song", '{"a":[1,"b"],"c":2}'),
    ('{"userId":"' + "\U0001f3b5" * 10 + '"}', "userid", "\U0001f3b5" * 10),
    ('{"trace":"' + "x\\n" * 20_000 + '","song":1.0}', "song", "1.0"),
    ('{"length":1.234565}', "length", Decimal("1.23457")),
    ('{"length":-1.234565}', "length", Decimal("-1.23457")),
    ('{"length":1.2345649999999999999999}', "length", Decimal("1.23456")),
    ('{"length":"9999.999994"}', "length", Decimal("9999.99999")),
    ('{"length":2.5e2}', "length", Decimal("250")),
    ('{"registration":1540919166796.05}', "registration", Decimal("1540919166796.1")),
    ('{"status":"-32768"}', "status", -32768),
    ('{"status":200.0}', "status", 200),
    ('{"ts":9223372036854775807}', "ts", 2**63 - 1),
    ('{"ts":9007199254740993.0}', "ts", 2**53 + 1),
]

MALFORMED_BODIES = [
    '{"ts":1',
    "restarted",
    "null",
    "7",
    '[{"ts":1}]',
    '{"ts":1} x',
    '{"ts":1}{"ts":2}',
    '{"ts":1},{"ts":2}',
    '{"ts":1},{"seal":"0"}]',
    '{"ts":1,}',
    "{'ts':1}",
    '{"ts":01}',
    '{"length":NaN}',
    '{"song":"a\tb"}',
    " ",
]

INVALID_RECORD_CASES = [
    *((body, "malformed", None) for body in MALFORMED_BODIES),
    *(
        (f'{{"status":{value}}}', "bad_value", "status")
        for value in ('""', '" 1"', '"1\\n"', '"ok"', "true", "[1]")
    ),
    ('{"status":200.5}', "bad_value", "status"),
    ('{"status":200.00000000000000001}', "bad_value", "status"),
    *(
        (f'{{"status":{value}}}', "bad_value", "status")
        for value in ("1e-30", "1.00000000000000000001", '"1e-400"')
    ),
    ('{"status":32768}', "bad_value", "status"),
    ('{"ts":9223372036854775808}', "bad_value", "ts"),
    ('{"length":9999.999995}', "bad_value", "length"),
    ('{"length":1e400}', "bad_value", "length"),
    ('{"length":"NaN"}', "bad_value", "length"),
    ('{"userId":12345678901}', "too_long", "userid"),
    ('{"userId":"1234567890 "}', "too_long", "userid"),
    ('{"userId":"12345678901","ts":"x"}', "bad_value", "ts"),
    ('{"ts":"x","gender":"12345678901"}', "too_long", "gender"),
]

BLANK_BODIES = ["", " ", "\t\r\n"]


@pytest.fixture(scope="module")
def decoded(spark):
    bodies = [case[0] for case in VALUES + INVALID_RECORD_CASES] + BLANK_BODIES
    return {
        row.body: row
        for row in decode(make_raw_events(spark, {"log": bodies})).collect()
    }


def _truncate(value):
    return str(value)[:40]


@pytest.mark.parametrize(("body", "column", "value"), VALUES, ids=_truncate)
def test_valid_record(decoded, body, column, value):
    assert (decoded[body][column], decoded[body].fault, decoded[body].blank) == (
        value,
        None,
        False,
    )


@pytest.mark.parametrize(
    ("body", "fault", "column"), INVALID_RECORD_CASES, ids=_truncate
)
def test_invalid_record(decoded, body, fault, column):
    assert (decoded[body].fault, decoded[body].column_name) == (fault, column)


@pytest.mark.parametrize("body", BLANK_BODIES)
def test_blank_body_is_not_an_error(decoded, body):
    assert (decoded[body].blank, decoded[body].fault) == (True, None)


def test_json_paths_map_to_columns_by_position(spark):
    json_paths = ["$['b']", "$['a.b']", "$['b']", "$.a", "$['n']['m']"]
    row = decode(
        make_raw_events(
            spark,
            {"log": ['{"a":"x","b":"y","a.b":"z","n":{"m":1},"ts":5}']},
            json_paths,
        )
    ).first()
    assert (row.artist, row.auth, row.firstname) == ("y", "z", "y")
    assert (row.gender, row.iteminsession, row.ts, row.fault) == (
        None,
        None,
        None,
        None,
    )


def test_extra_json_paths_are_ignored(spark):
    row = decode(
        make_raw_events(
            spark, {"log": ['{"userId":"1","more":"x"}']}, [*EVENT_PATHS, "$['more']"]
        )
    ).first()
    assert (row.userid, row.fault) == ("1", None)
