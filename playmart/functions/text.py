"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string, for comparisons that ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def device_of(user_agent: Column) -> Column:
    """Extract the device from a user agent: from the first '(' to the next ';' or ')'. Null without a '('."""
    open_paren_pos = F.instr(user_agent, "(")
    details = F.substr(user_agent, open_paren_pos + 1)
    return F.when(
        open_paren_pos > 0,
        F.substring_index(F.substring_index(details, ";", 1), ")", 1),
    )


def folders_of(path: Column) -> Column:
    """Return every prefix of a path that ends in '/', shortest first."""
    segments = F.split(path, "/")
    return F.transform(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda _, index: F.concat(
            F.array_join(F.slice(segments, 1, index + 1), "/"), F.lit("/")
        ),
    )
