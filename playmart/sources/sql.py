"""DuckDB SQL equivalent of the raw JSON parsing, as common table expressions for the other `sql` modules."""

from playmart.model import EVENTS_STAGING, SONGS_STAGING
from playmart.schema import Field, Table


def _cast_sql(field: Field) -> str:
    column = f'"{field.name}"'
    if field.is_text:
        return column
    pattern = (
        r"[+-]?\d+(\.\d*)?"
        if field.data_type.startswith("decimal")
        else r"[+-]?\d+(\.0*)?"
    )
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS {field.data_type}) END"


def _is_invalid_sql(field: Field) -> str:
    return f'"{field.name}" IS NOT NULL AND {_cast_sql(field)} IS NULL'


def _error_case_sql(field: Field) -> str:
    if field.is_text:
        return f"""WHEN length("{field.name}") > {field.limit} THEN ['too_long', '{field.name}']"""
    return f"WHEN {_is_invalid_sql(field)} THEN ['bad_value', '{field.name}']"


def _build_record_ctes(
    name: str, source_relation: str, table: Table, key_exprs: list[str]
) -> str:
    """Build the CTEs <name>_texts (values as strings), <name>_records (typed, with errors) and valid_<name>s."""
    text_columns = ", ".join(
        f"""doc ->> ('/' || {key}) AS "{name}" """
        for name, key in zip(table.columns, key_exprs, strict=True)
    )
    return f"""
{name}_texts AS (
    SELECT *, {text_columns}
    FROM (
        SELECT file_path, line_no, modified_at, regexp_full_match(body, '[ \\t\\r\\n]*') AS blank,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body::JSON END AS doc
        FROM {source_relation}
    )
),
{name}_records AS (
    SELECT * EXCLUDE (finding), finding[1] AS fault, finding[2] AS column_name
    FROM (
        SELECT file_path, line_no, modified_at, blank,
               {", ".join(f'{_cast_sql(field)} AS "{field.name}"' for field in table.fields)},
               ({" OR ".join(_is_invalid_sql(field) for field in table.fields if not field.is_text)}) AS has_bad_value,
               CASE WHEN blank THEN NULL WHEN doc IS NULL THEN ['malformed', NULL]
                    {" ".join(map(_error_case_sql, table.fields))} END AS finding
        FROM {name}_texts
    )
),
valid_{name}s AS (
    SELECT * EXCLUDE (file_path, line_no, modified_at, blank, has_bad_value, fault, column_name)
    FROM {name}_records WHERE fault IS NULL AND NOT blank
)"""


_MAPPED_KEYS_CTE = r"""
mapped_keys AS (
    SELECT row_number() OVER (ORDER BY path_no) AS column_no,
           nullif(regexp_extract(json_path, '^\$\[''([^'']*)''\]$', 1), '') AS json_key
    FROM event_paths
)"""
_MAPPED_KEY_SUBQUERIES = [
    f"(SELECT json_key FROM mapped_keys WHERE column_no = {n + 1})"
    for n in range(len(EVENTS_STAGING.fields))
]

EVENT_RECORDS = f"{_MAPPED_KEYS_CTE},{_build_record_ctes('event', 'event_lines', EVENTS_STAGING, _MAPPED_KEY_SUBQUERIES)}"

SONG_RECORDS = _build_record_ctes(
    "song",
    "(SELECT *, 1::BIGINT AS line_no FROM song_files)",
    SONGS_STAGING,
    [f"'{column}'" for column in SONGS_STAGING.columns],
)
