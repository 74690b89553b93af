"""DuckDB reference SQL for each audit in `queries`, run on the dataset's tables. Tests compare the two results."""

from playmart.model import DIMENSION_KEYS, EVENTS_STAGING, SONGS_STAGING, STAR_TABLES
from playmart.plans.sql import STAR_CTES
from playmart.sources.sql import EVENT_RECORDS, SONG_RECORDS

_RECORDS = f"{EVENT_RECORDS}, {SONG_RECORDS}"
_SOURCES = {"event": EVENTS_STAGING, "song": SONGS_STAGING}
_KEYS = {table.name: key for table, key in DIMENSION_KEYS.items()}
_UNMATCHED = (
    "(FROM app_events ANTI JOIN song_catalog ON song = title WHERE song IS NOT NULL)"
)

JSON_PREFIX_SCAN = r"""
WITH bodies AS (
    SELECT 'events' AS source, file_path, modified_at, body FROM event_lines
    UNION ALL SELECT 'songs', file_path, modified_at, body FROM song_files
)
SELECT source, array_to_string(names[:depth], '/') || '/' AS folder, depth::INT AS depth,
       count(DISTINCT file_path) AS files, count(*) FILTER (regexp_matches(body, '[^ \t\r\n]')) AS records,
       sum(strlen(body))::BIGINT AS body_bytes, max(modified_at) AS last_modified
FROM (SELECT *, string_split(file_path, '/') AS names, unnest(range(1, len(names))) AS depth FROM bodies)
GROUP BY 1, 2, 3"""

JSON_KEY_DRIFT = f"""
WITH {_RECORDS},
docs AS (
    SELECT 'events' AS source, modified_at, doc FROM event_texts
    UNION ALL SELECT 'songs', modified_at, doc FROM song_texts
)
SELECT source, json_key, count(*) AS records, count(*) FILTER (json_type(doc, '/' || json_key) = 'NULL') AS null_values,
       min(modified_at) AS first_seen,
       if(source = 'songs', json_key IN {SONGS_STAGING.columns},
          '$[''' || json_key || ''']' IN (SELECT json_path FROM event_paths)) AS mapped
FROM (SELECT *, unnest(json_keys(doc)) AS json_key FROM docs) GROUP BY source, json_key"""

MAX_LENGTH_VIOLATIONS = f"WITH {_RECORDS} " + " UNION ALL ".join(
    f"""SELECT '{source}s' AS source, '{name}' AS column_name, {limit} AS max_allowed, count({name}) AS filled_values,
               count(*) FILTER (length({name}) > {limit}) AS too_long, max(length({name}))::INT AS longest
        FROM {source}_texts"""
    for source, table in _SOURCES.items()
    for name, limit in table.limits.items()
)

LOAD_TYPE_COERCION = f"WITH {_RECORDS} " + " UNION ALL ".join(
    f"""SELECT *, filled_values - converted_values AS bad_values FROM (
            SELECT '{source}s' AS source, '{field.name}' AS column_name, '{field.data_type}' AS data_type,
                   (SELECT count("{field.name}") FROM {source}_texts) AS filled_values,
                   (SELECT count("{field.name}") FROM {source}_records) AS converted_values)"""
    for source, table in _SOURCES.items()
    for field in table.fields
    if not field.is_text
)

LOAD_ERROR_REPORT = f"""
WITH {_RECORDS}
SELECT 'events' AS source, file_path, line_no, fault, column_name FROM event_records WHERE fault IS NOT NULL
UNION ALL SELECT 'songs', file_path, line_no, fault, column_name FROM song_records WHERE fault IS NOT NULL"""

STAGING_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_rows, count(*) FILTER (v::VARCHAR = '') AS empty_rows,
               count(DISTINCT v) AS distinct_values, coalesce(max(alike), 0) AS top_value_rows,
               {"max(length(v))" if field.is_text else "NULL"}::INT AS max_length
        FROM (SELECT "{field.name}" AS v, count(v) OVER (PARTITION BY v) AS alike FROM {name})"""
    for name, table in {
        "app_events": EVENTS_STAGING,
        "song_catalog": SONGS_STAGING,
    }.items()
    for field in table.fields
)

NOT_NULL_VIOLATIONS = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS checked_rows,
               count(*) - count({name}) AS null_rows
        FROM offered_{table.name}"""
    for table in STAR_TABLES
    for name in table.required_columns
)

DIMENSION_KEY_CONFLICTS = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS dimension_rows,
               (SELECT count(*) FROM songplays p WHERE p.{key} = d.{key}) AS plays
        FROM {name} d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for name, key in _KEYS.items()
    if name != "time"
)

STAR_ORPHAN_AUDIT = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (found = 0) AS orphan_plays,
               count(*) FILTER (found > 1) AS multiplied_plays,
               (SELECT count(*) FROM "{name}" ANTI JOIN songplays USING ({key})) AS unused_rows
        FROM (SELECT (SELECT count(*) FROM "{name}" d WHERE d.{key} = p.{key}) AS found FROM songplays p)"""
    for name, key in _KEYS.items()
)

TITLE_MATCH_AUDIT = """
SELECT epoch_ms(ts)::DATE AS event_date, count(*) AS events, count(song) AS song_events,
       count(*) FILTER (found >= 1) AS matched_events, count(*) FILTER (found >= 2) AS ambiguous_events,
       sum(found)::BIGINT AS pairs, sum(wrong)::BIGINT AS wrong_artist_pairs
FROM (
    SELECT ts, song, (SELECT count(*) FROM song_catalog WHERE title = song) AS found,
           (SELECT count(*) FROM song_catalog WHERE title = song AND artist_name <> artist) AS wrong
    FROM app_events
) GROUP BY ALL"""

TITLE_FANOUT_REPORT = """
SELECT *, events * (catalog_rows - 1) AS extra_rows
FROM (
    SELECT title, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
           count(DISTINCT artist_id) AS artist_ids, (SELECT count(*) FROM app_events WHERE song = title) AS events
    FROM song_catalog WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
)"""

UNMATCHED_SONGS = f"""
SELECT artist, song, count(*) AS events, count(DISTINCT nullif(userid, '')) AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_UNMATCHED} GROUP BY ALL"""

# DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
NEAR_TITLE_MATCHES = f"""
WITH pairs AS (
    SELECT artist, song, song_id, title, events, string_split(lower(trim(song, ' ')), '') AS sought,
           string_split(lower(trim(title, ' ')), '') AS known, list_sort(list_distinct(sought || known)) AS alphabet
    FROM ({UNMATCHED_SONGS}) JOIN song_catalog ON artist = artist_name WHERE title IS NOT NULL AND song_id IS NOT NULL
)
SELECT artist, song, song_id, title,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN sought IF c <> ''], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN known IF c <> ''], ''))::INT AS distance,
       events
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1"""
