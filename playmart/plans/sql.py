"""What each of `queries` returns, restated in DuckDB SQL over the dataset's tables. The tests compare the two."""

from playmart.model import (
    ALL_TABLES,
    ARTISTS,
    EVENTS_STAGING,
    SONGPLAYS,
    SONGS,
    SONGS_STAGING,
    STAR_TABLES,
    USERS,
)
from playmart.plans.reports import REPORT_LOCATION
from playmart.schema import Table
from playmart.sources.sql import EVENT_RECORDS, SONG_RECORDS

START_TIME = "make_timestamp(ts // 1000 * 1000000)"
FACT_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)
CALENDAR = """hour(start_time)::SMALLINT AS "hour", day(start_time)::SMALLINT AS "day",
    week(start_time)::SMALLINT AS "week", month(start_time)::SMALLINT AS "month", year(start_time)::SMALLINT AS "year"
"""


def build_star_ctes(events: str, catalog: str) -> str:
    """Define the seven tables, and the rows offered to them, from two relations."""
    return f"""
events_staging AS (FROM {events}),
songs_staging AS (FROM {catalog}),
offered_songplays AS (
    SELECT {START_TIME} AS start_time, userid AS user_id, sessionid AS session_id, useragent AS user_agent, *
    FROM events_staging JOIN songs_staging ON song = title
),
songplays AS (
    FROM offered_songplays
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
),
offered_users AS (
    SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM events_staging WHERE firstname IS NOT NULL
),
users AS (FROM offered_users WHERE user_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_staging),
offered_artists(artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM songs_staging
),
artists AS (FROM offered_artists WHERE artist_id IS NOT NULL),
"time" AS (SELECT DISTINCT start_time, {CALENDAR}, dayofweek(start_time) >= 2 AS weekday FROM songplays)"""


def _row_counts_sql(tables) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, count(*) AS row_count FROM "{table.name}" """
        for table in tables
    )


def _overlong_predicate(table: Table, factor: int = 1) -> str:
    return f"({' OR '.join(f'length({name}) > {factor * limit}' for name, limit in table.limits.items())}) IS TRUE"


def _unvalidated_rows_sql(stored: str, records: str, table: Table) -> str:
    readable = "NOT blank AND NOT has_bad_value AND fault IS DISTINCT FROM 'malformed'"
    return f"(FROM {stored} UNION ALL SELECT {', '.join(table.columns)} FROM {records} WHERE {readable})"


def _validation_counts_sql(table: Table, offered: str) -> str:
    return f"""
SELECT '{table.name}' AS table_name, count(*) FILTER (NOT {_overlong_predicate(table)}) AS row_count,
       (SELECT count(*) FROM {offered}) - count(*) AS null_rows, count(*) FILTER ({_overlong_predicate(table)}) AS too_long_rows
FROM {table.name}"""


def _replay_outcomes_sql(name: str, table: Table) -> str:
    return f"""
SELECT '{name}s' AS source, file_path, line_no, if(fault IS NULL, 'recovered', 'kept') AS outcome, fault,
       (SELECT count(*) FROM valid_{name}s) + count(*) FILTER (fault IS NULL) OVER () AS staged_rows
FROM (
    SELECT file_path, line_no, CASE WHEN first.fault = 'malformed' THEN 'malformed' WHEN has_bad_value THEN 'bad_value'
                                    WHEN {_overlong_predicate(table, 2)} THEN 'too_long' END AS fault
    FROM {name}_records AS first WHERE first.fault IS NOT NULL
)"""


def _latest_users_sql(events: str) -> str:
    return f"""
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM {events} WHERE userid IS NOT NULL AND firstname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, iteminsession DESC, level DESC, firstname DESC, lastname DESC, gender DESC
) = 1"""


def _daily_plays_sql(events: str) -> str:
    return f"""
WITH {build_star_ctes(f"(SELECT DISTINCT * FROM {events})", "song_catalog")}
SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS plays, count(DISTINCT user_id) AS users
FROM songplays GROUP BY ALL"""


STAR_CTES = build_star_ctes("app_events", "song_catalog")
_ALL_EVENTS = "(FROM app_events UNION ALL FROM valid_events)"

LEVEL_OBSERVATIONS_CTE = """
instants AS (
    SELECT userid AS user_id, ts, max(level) AS level,
           lag(max(level)) OVER (PARTITION BY userid ORDER BY ts) AS previous
    FROM app_events WHERE ts IS NOT NULL AND level IS NOT NULL AND userid <> '' GROUP BY userid, ts
)"""

_ARTIST_COUNTS = """
SELECT u.gender, year(p.start_time)::SMALLINT AS "year", a.name, count(*) AS reproductions
FROM songplays p JOIN users u USING (user_id) JOIN artists a USING (artist_id) GROUP BY ALL"""
_TITLE_COUNTS = """
SELECT s.title, p.location, count(*) AS reproductions FROM songplays p JOIN songs s USING (song_id) GROUP BY ALL"""
_TOP_ARTISTS = f"""
SELECT name, year, reproductions FROM ({_ARTIST_COUNTS})
WHERE gender = 'F' ORDER BY reproductions DESC, name, year LIMIT 3"""
_TOP_SONG = f"""
FROM ({_TITLE_COUNTS}) WHERE location = '{REPORT_LOCATION}' ORDER BY reproductions DESC, title LIMIT 1"""

LOAD_EVENTS_STAGING = f"WITH {EVENT_RECORDS} FROM valid_events"

LOAD_SONGS_STAGING = f"WITH {SONG_RECORDS} FROM valid_songs"

_LOAD_COUNT_COLUMNS = """count(DISTINCT file_path) AS files, count(*) FILTER (blank) AS blank_bodies,
    count(*) FILTER (fault IS NULL AND NOT blank) AS loaded_rows, count(fault) AS rejected_rows"""
STAGE_SOURCES = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}
SELECT 'events_staging' AS table_name, {_LOAD_COUNT_COLUMNS} FROM event_records
UNION ALL SELECT 'songs_staging', {_LOAD_COUNT_COLUMNS} FROM song_records"""

STRICT_STAGING_LOAD = f"""
WITH {EVENT_RECORDS}
SELECT *, if(bad_records > 0, 'refused', 'loaded') AS status, if(bad_records > 0, 0, records) AS stored_rows
FROM (
    SELECT file_path, count(*) FILTER (NOT blank) AS records, count(fault) AS bad_records,
           min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line
    FROM event_records GROUP BY file_path
)"""

# Which play gets which id is open, so this is the fact without its id.
UNNUMBERED_SONGPLAYS = f"WITH {STAR_CTES} SELECT {FACT_COLUMNS} FROM songplays"

FACT_SONGPLAYS_FULL_MATCH = (
    f"{UNNUMBERED_SONGPLAYS} WHERE artist = artist_name AND length = duration"
)

DIM_USERS = f"WITH {STAR_CTES} FROM users"

DIM_SONGS = f"WITH {STAR_CTES} FROM songs"

DIM_ARTISTS = f"WITH {STAR_CTES} FROM artists"

DIM_TIME = f'WITH {STAR_CTES} FROM "time"'

DIM_USERS_LATEST = _latest_users_sql("app_events")

DIM_ARTISTS_ONE_PER_ID = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude, count(*) OVER (PARTITION BY artist_id) AS variants
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name, location, latitude, longitude) = 1"""

DIM_TIME_ALL_EVENTS = f"""
SELECT start_time, {CALENDAR}, isodow(start_time) <= 5 AS weekday, isoyear(start_time)::SMALLINT AS week_year,
       dayofweek(start_time)::SMALLINT AS day_of_week
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM app_events WHERE ts IS NOT NULL)"""

USER_LEVEL_HISTORY = f"""
WITH {LEVEL_OBSERVATIONS_CTE}
SELECT user_id, (row_number() OVER runs)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER runs) AS valid_to, lead(ts) OVER runs IS NULL AS is_current
FROM instants WHERE level IS DISTINCT FROM previous WINDOW runs AS (PARTITION BY user_id ORDER BY ts)"""

DEDUPE_STAGED_EVENTS = "SELECT *, count(*) AS copies FROM app_events GROUP BY ALL"

POPULATE_STAR = f"""
WITH {STAR_CTES}
SELECT *, CASE table_name WHEN 'songplays' THEN (SELECT count(*) FROM offered_songplays)
                          WHEN 'users' THEN (SELECT count(*) FROM offered_users)
                          WHEN 'artists' THEN (SELECT count(*) FROM offered_artists)
                          ELSE row_count END - row_count AS rejected_rows
FROM ({_row_counts_sql(STAR_TABLES)})"""

STAR_INSERT_LENGTH_LIMITS = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}, {
    build_star_ctes(
        _unvalidated_rows_sql("app_events", "event_records", EVENTS_STAGING),
        _unvalidated_rows_sql("song_catalog", "song_records", SONGS_STAGING),
    )
}
{_validation_counts_sql(SONGPLAYS, "offered_songplays")} UNION ALL {_validation_counts_sql(USERS, "offered_users")}
UNION ALL {_validation_counts_sql(SONGS, "songs")} UNION ALL {_validation_counts_sql(ARTISTS, "offered_artists")}
UNION ALL SELECT 'time', count(DISTINCT start_time), 0, 0 FROM songplays WHERE NOT {_overlong_predicate(SONGPLAYS)}"""

REPLAY_QUARANTINE = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}
{_replay_outcomes_sql("event", EVENTS_STAGING)} UNION ALL {_replay_outcomes_sql("song", SONGS_STAGING)}"""

# Where a row lies is open, so these are the rows of `stage_with_layout` without their places.
STAGED_KEYS = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}
SELECT 'events_staging' AS table_name, 1 AS load_no, userid AS hash_key, artist AS sort_key FROM app_events
UNION ALL SELECT 'events_staging', 2, userid, artist FROM valid_events
UNION ALL SELECT 'songs_staging', 1, artist_id, artist_name FROM song_catalog
UNION ALL SELECT 'songs_staging', 2, artist_id, artist_name FROM valid_songs"""

STRICT_STAR_INSERT = f"""
WITH lenient AS ({POPULATE_STAR}),
steps AS (
    SELECT table_name, list_position({[table.name for table in STAR_TABLES]}, table_name) AS step_no,
           if(table_name = 'time' AND (SELECT rejected_rows > 0 FROM lenient WHERE table_name = 'songplays'),
              0, row_count + rejected_rows) AS offered_rows,
           rejected_rows AS bad_rows
    FROM lenient
),
outcomes AS (
    SELECT *, CASE sign(step_no - (SELECT min(step_no) FROM steps WHERE bad_rows > 0))
              WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'stored' END AS status
    FROM steps
)
SELECT *, if(status = 'stored', offered_rows, 0) AS stored_rows FROM outcomes"""

TABLE_ROW_COUNTS = f"WITH {STAR_CTES} {_row_counts_sql(ALL_TABLES)}"

ETL_END_TO_END = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}, {build_star_ctes("valid_events", "valid_songs")}
SELECT 'row_count' AS section, table_name AS label, NULL::VARCHAR AS detail, row_count AS total
FROM ({_row_counts_sql(ALL_TABLES)})
UNION ALL SELECT 'top_artists', name, year::VARCHAR, reproductions FROM ({_TOP_ARTISTS})
UNION ALL SELECT 'top_song', title, location, reproductions FROM ({_TOP_SONG})"""

ETL_RERUN_APPEND = f"""
WITH once AS ({TABLE_ROW_COUNTS})
SELECT 1 AS run_no, * FROM once
UNION ALL SELECT 2, table_name, row_count * if(table_name = 'songplays', 5, 2) FROM once
UNION ALL SELECT 3, * FROM once"""

ETL_RESUME_AFTER_STOP = f"""
SELECT *, if(table_name IN ('events_staging', 'songs_staging', 'songplays'), 1, 2) AS attempt
FROM ({TABLE_ROW_COUNTS})"""

IDENTITY_KEY_APPEND = f"""
WITH {STAR_CTES},
sizes AS (SELECT count(*) FILTER (ts < 1546300800000) AS early, count(*) - early AS late FROM songplays),
batches(batch_no, row_count, first_id) AS (SELECT 1, early, 0 FROM sizes UNION ALL SELECT 2, late, early FROM sizes)
SELECT batch_no, row_count, row_count AS distinct_ids, if(row_count > 0, first_id, NULL) AS min_id,
       min_id + row_count - 1 AS max_id
FROM batches"""

TOP_ARTISTS_BY_GENDER = f"WITH {STAR_CTES} {_TOP_ARTISTS}"

TOP_SONG_BY_LOCATION = f"WITH {STAR_CTES} {_TOP_SONG}"

TOP_ARTISTS_IN_YEAR = """
SELECT artist_name AS name, count(*) AS reproductions
FROM app_events JOIN (
    SELECT DISTINCT title, artist_name FROM song_catalog
    WHERE artist_name IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
) ON song = title
WHERE gender = 'F' AND year(epoch_ms(ts)) = 2018 AND userid IS NOT NULL AND sessionid IS NOT NULL
GROUP BY ALL ORDER BY reproductions DESC, name LIMIT 3"""

TOP_ARTISTS_PER_GENDER_YEAR = f"""
WITH {STAR_CTES}
SELECT gender, year, (row_number() OVER (PARTITION BY gender, year ORDER BY reproductions DESC, name))::INT AS rank,
       name, reproductions
FROM ({_ARTIST_COUNTS}) QUALIFY rank <= 3"""

TOP_SONGS_PER_LOCATION = f"""
WITH {STAR_CTES}
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY reproductions DESC, title))::INT AS rank,
       title, reproductions
FROM ({_TITLE_COUNTS}) WHERE location IS NOT NULL QUALIFY rank <= 3"""

RUN_REPORTS = f"""
WITH {STAR_CTES}
SELECT 'top_artists' AS report, name AS label, year, NULL::VARCHAR AS location, reproductions FROM ({_TOP_ARTISTS})
UNION ALL SELECT 'top_song', title, NULL, location, reproductions FROM ({_TOP_SONG})"""

WIDE_PLAYS_EXPORT = f"""
WITH {STAR_CTES}
SELECT start_time, user_id, session_id, song_id, p.artist_id, p.level AS play_level, u.gender, u.level AS user_level,
       s.title, s.duration, a.name AS artist_name, t.hour, t.week
FROM songplays p JOIN users u USING (user_id) JOIN artists a USING (artist_id) JOIN songs s USING (song_id)
JOIN "time" t USING (start_time)"""

# Which bucket or file a row gets is open, so these two state the rest of the layout queries.
ROWS_PER_HASH_KEY = """
SELECT 'events_staging' AS table_name, userid AS key_value, count(*) AS row_count FROM app_events GROUP BY userid
UNION ALL SELECT 'songs_staging', artist_id, count(*) FROM song_catalog GROUP BY artist_id"""

SORT_KEYS = f"""
WITH {STAR_CTES}
SELECT 'songs' AS table_name, song_id AS sort_key FROM songs UNION ALL SELECT 'artists', artist_id FROM artists"""

INCREMENTAL_STAR_LOAD = f"""
WITH {EVENT_RECORDS}, {SONG_RECORDS}
SELECT table_name, old.row_count AS rows_before, rebuilt.row_count - old.row_count AS rows_added,
       rebuilt.row_count AS rows_after
FROM (WITH {STAR_CTES} {_row_counts_sql(STAR_TABLES)}) old
JOIN (
    WITH {build_star_ctes(_ALL_EVENTS, "(FROM song_catalog UNION ALL FROM valid_songs)")} {_row_counts_sql(STAR_TABLES)}
) rebuilt USING (table_name)"""

LATE_CATALOG_BACKFILL = f"""
WITH {SONG_RECORDS}, {build_star_ctes("(FROM app_events ANTI JOIN song_catalog ON song = title)", "valid_songs")}
SELECT {FACT_COLUMNS} FROM songplays"""

USERS_UPSERT = f"""
WITH {EVENT_RECORDS}
SELECT merged.*,
       CASE WHEN old.user_id IS NULL THEN 'inserted'
            WHEN [old.first_name, old.last_name, old.gender, old.level]
                 IS DISTINCT FROM [merged.first_name, merged.last_name, merged.gender, merged.level] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ({_latest_users_sql(_ALL_EVENTS)}) merged LEFT JOIN ({DIM_USERS_LATEST}) old ON old.user_id = merged.user_id"""

SONGS_UPSERT = f"""
WITH {SONG_RECORDS},
old AS (
    SELECT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
),
winners AS (
    SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
),
changed AS (FROM winners EXCEPT FROM old)
SELECT *, if(song_id IN (SELECT song_id FROM old), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM old ANTI JOIN changed USING (song_id)"""

LATE_EVENT_DAY_REFRESH = f"""
WITH {EVENT_RECORDS}
SELECT refreshed.*, coalesce(old.plays, 0) AS plays_before
FROM ({_daily_plays_sql(_ALL_EVENTS)}) refreshed LEFT JOIN ({_daily_plays_sql("app_events")}) old USING (play_date)"""

_RETAINED_EVENTS = """(
    FROM app_events ANTI JOIN (
        SELECT userid FROM app_events WHERE userid <> '' GROUP BY userid HAVING max(ts) < 1543622400000
    ) USING (userid)
)"""
ERASE_USERS = f"""
SELECT table_name, old.row_count AS rows_before, old.row_count - new.row_count AS rows_removed,
       new.row_count AS rows_after
FROM ({TABLE_ROW_COUNTS}) AS old
JOIN (WITH {build_star_ctes(_RETAINED_EVENTS, "song_catalog")} {_row_counts_sql(ALL_TABLES)}) AS new USING (table_name)"""
