"""Strict parsing of JSON objects and their values, built on `from_json`.

`from_json` alone is too permissive for ingestion: it ignores trailing content after the first value, and it
parses fractional numbers as doubles, which turns 1.50 into 1.5 and can change rounding. The rare values that
may have been altered are therefore re-parsed from a copy of the JSON text with its numbers quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MEMBERS_SCHEMA = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Group 2 is the next number that follows a colon outside any string; group 1 is the text up to it.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+-?\d))*+:\s*+)([-+.\deE]++)'
)

# Matches the normalized output of `from_json` for fractional numbers, exponent notation and -0.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity"|0)\z'

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NUMBER_PARTS_PATTERN = r"\A[+-]?(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def parse_json_object(json_text: Column) -> Column:
    """Parse JSON text into a map of its top-level fields. Return null unless it is exactly one object.

    The text is parsed as the first element of an array, followed by a sentinel containing the text's hash.
    The sentinel is the second element only if the text has no trailing content.
    """
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    parsed = F.array(
        F.from_json(wrapped_json, f"array<{_MEMBERS_SCHEMA}>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(
        parsed, lambda items: F.when(F.get(items, 1)["seal"] == sentinel, items[0])
    )[0]


def _extract_raw_value(json_text: Column, key: str) -> Column:
    return F.from_json(
        F.regexp_replace(json_text, _NEXT_NUMBER_PATTERN, '$1"$2"'), _MEMBERS_SCHEMA
    )[key]


def text_value(field: Column, json_text: Column, key: str) -> Column:
    """Return a `parse_json_object` field as text: strings unescaped, numbers verbatim, anything else as JSON."""
    return F.when(
        field.rlike(_NORMALIZED_NUMBER_PATTERN), _extract_raw_value(json_text, key)
    ).otherwise(field)


def number_value(field: Column, json_text: Column, key: str, data_type: str) -> Column:
    """Cast a `parse_json_object` field to a decimal or integer type; null if it is not a number that fits.

    Numeric strings are accepted. Decimals round half away from zero. Integer types accept integral values
    in any notation and reject fractional values.
    """
    value = field.try_cast(data_type)
    raw_value = _extract_raw_value(json_text, key)
    if data_type.startswith("decimal"):
        value = F.when(
            value.cast("double") == field.try_cast("double"), value
        ).otherwise(raw_value.try_cast(data_type))
    else:
        value = F.coalesce(
            value,
            F.when(
                _is_integral(raw_value),
                raw_value.try_cast("decimal(38,0)").try_cast(data_type),
            ),
        )
    return F.when(field.rlike(_NUMBER_PATTERN), value)


def _is_integral(raw_value: Column) -> Column:
    """Check whether a numeric string is integral from its digits and exponent, so rounding cannot hide a fraction."""

    def has_no_fraction(number: Column) -> Column:
        integer_part, fractional_part, exponent = (
            F.regexp_extract(number, _NUMBER_PARTS_PATTERN, group)
            for group in (1, 2, 3)
        )
        num_digits = F.length(
            F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
        )
        return (num_digits == 0) | (
            num_digits - F.length(integer_part)
            <= F.coalesce(exponent.try_cast("double"), F.lit(0))
        )

    return F.transform(F.array(raw_value), has_no_fraction)[0]
