"""DuckDB SQL equivalents of `queries`, run over the dataset's tables. The tests compare their results."""

from playmart.plans.sql import (
    DIM_TIME,
    DIM_USERS_LATEST,
    LOAD_EVENTS_STAGING,
    STAR_CTES,
)

STREAM_LOAD_EVENTS = LOAD_EVENTS_STAGING

STREAM_DIM_TIME = DIM_TIME

STREAM_USERS_UPSERT = DIM_USERS_LATEST

STREAM_DEDUPE_EVENTS = "SELECT DISTINCT * FROM app_events"

STREAM_HOURLY_PLAYS = f"""
WITH {STAR_CTES}
SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS plays,
       coalesce(sum(length), 0)::DECIMAL(19, 5) AS seconds
FROM songplays GROUP BY ALL"""

STREAM_TOP_SONG_PER_LOCATION = f"""
WITH {STAR_CTES}
SELECT location, title, count(*) AS plays, (sum(count(*)) OVER (PARTITION BY location))::BIGINT AS location_plays
FROM songplays WHERE location IS NOT NULL GROUP BY location, title
QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, title) = 1"""

STREAM_LISTENING_SPELLS = """
WITH marked AS (
    SELECT userid, ts, song, coalesce(ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000, true) AS opens
    FROM app_events WHERE ts IS NOT NULL AND userid <> ''
)
SELECT userid AS user_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       count(*) AS events, count(song) AS song_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM marked)
GROUP BY userid, spell"""
