"""DuckDB reference SQL for each query in `queries`, over the dataset's tables. The tests compare the results."""

from playmart.model import EVENTS_STAGING, SONGS_STAGING
from playmart.plans.reports import REPORT_LOCATION
from playmart.plans.sql import FACT_COLUMNS, STAR_CTES, START_TIME
from playmart.sources.dataset import SCHEMAS
from playmart.sources.sql import EVENT_RECORDS, SONG_RECORDS


def _event_counts_sql(alias: str, date_function: str) -> str:
    return f'SELECT {date_function}({START_TIME})::SMALLINT AS "{alias}", count(*) AS events FROM app_events GROUP BY ALL'


APPENDED_SONGS = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"

REJECTED_PLAYS = f"""
WITH {STAR_CTES}
SELECT {FACT_COLUMNS},
       CASE WHEN ts IS NULL THEN 'start_time' WHEN user_id IS NULL THEN 'user_id' WHEN song_id IS NULL THEN 'song_id'
            WHEN artist_id IS NULL THEN 'artist_id' WHEN session_id IS NULL THEN 'session_id' END AS missing_column
FROM offered_songplays WHERE missing_column IS NOT NULL"""

OVERLONG_RECORDS = f"WITH {EVENT_RECORDS}, {SONG_RECORDS} " + " UNION ALL ".join(
    f"""SELECT '{source}s' AS source, file_path, line_no,
               CASE {" ".join(f"WHEN length({name}) > {limit} THEN '{name}'" for name, limit in table.limits.items())}
               END AS column_name
        FROM {source}_texts WHERE column_name IS NOT NULL"""
    for source, table in {"event": EVENTS_STAGING, "song": SONGS_STAGING}.items()
)

CATALOG_ARTISTS = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog"""

NAMED_EVENTS = "SELECT * FROM app_events WHERE firstname IS NOT NULL"

EVENTS_AT_LOCATION = f"SELECT * FROM app_events WHERE location = '{REPORT_LOCATION}'"

EVENT_START_TIMES = f"SELECT userid, ts, {START_TIME} AS start_time FROM app_events"

WEEKDAY_EVENTS = (
    f"{EVENT_START_TIMES} WHERE dayname(start_time) NOT IN ('Sunday', 'Monday')"
)

EVENTS_PER_WEEKDAY_FLAG = f"""
SELECT coalesce(dayofweek({START_TIME}) >= 2, false) AS weekday, count(*) AS events FROM app_events GROUP BY ALL"""

BUSY_SECONDS_PER_LEVEL = f"""
WITH {STAR_CTES}
SELECT level, count(DISTINCT start_time) AS busy_seconds, max(plays) AS peak_plays
FROM (SELECT level, start_time, count(*) OVER (PARTITION BY level, start_time) AS plays FROM songplays)
GROUP BY level"""

TITLE_MATCHES = f"WITH {STAR_CTES} SELECT {FACT_COLUMNS} FROM offered_songplays"

PLAYS_WITH_SONGS = f"""
WITH {STAR_CTES} SELECT song_id, start_time, location, s.title, s.duration FROM songplays JOIN songs s USING (song_id)"""

PLAYS_WITH_ARTISTS = f"""
WITH {STAR_CTES} SELECT artist_id, start_time, user_id, name FROM songplays JOIN artists USING (artist_id)"""

PLAYS_WITH_DIMENSIONS = f"""
WITH {STAR_CTES}
SELECT start_time, user_id, artist_id, u.gender, a.name, t.year
FROM songplays JOIN users u USING (user_id) JOIN artists a USING (artist_id) JOIN "time" t USING (start_time)"""

USER_TUPLES = f"WITH {STAR_CTES} FROM offered_users"

PLAYED_SECONDS = f'WITH {STAR_CTES} SELECT start_time FROM "time"'

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

SONG_LOCATION_COUNTS = """
SELECT song, location, count(*) AS reproductions FROM app_events WHERE song IS NOT NULL GROUP BY ALL"""

SONG_LOCATION_RANKING = (
    f"{SONG_LOCATION_COUNTS} ORDER BY reproductions DESC, song, location"
)

TOP_SONG_LOCATIONS = f"{SONG_LOCATION_RANKING} LIMIT 3"

EPOCH_SECONDS = "SELECT ts, ts // 1000 AS seconds FROM app_events"

EVENT_CLOCK_TIMES = f"""
SELECT ts, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS clock, start_time FROM ({EVENT_START_TIMES})"""

EVENTS_PER_HOUR = _event_counts_sql("hour", "hour")

EVENTS_PER_DAY_OF_MONTH = _event_counts_sql("day", "day")

EVENTS_PER_WEEK = _event_counts_sql("week", "week")

EVENTS_PER_MONTH = _event_counts_sql("month", "month")

EVENTS_PER_YEAR = _event_counts_sql("year", "year")

EVENTS_PER_DAY_OF_WEEK = _event_counts_sql("day_of_week", "dayofweek")
