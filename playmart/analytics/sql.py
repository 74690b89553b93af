"""DuckDB SQL reference implementations of `queries` over the dataset's tables. Tests compare the two results.

Statements prefixed with EXACT_ compute the ground truth used to validate the estimates.
"""

from playmart.plans.sql import LEVEL_OBSERVATIONS_CTE, STAR_CTES

_LISTENERS = "count(DISTINCT nullif(user_id, '')) AS listeners"
_WEEK = "date_trunc('week', start_time)::DATE"
_SESSION_EVENTS = """
(SELECT DISTINCT * FROM app_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL)"""


def _transitions_sql(column: str) -> str:
    return f"""
SELECT source, target, count(*) AS weight
FROM (
    SELECT {column} AS source, lead({column}) OVER (PARTITION BY userid, sessionid ORDER BY ts, {column}) AS target
    FROM (SELECT DISTINCT userid, sessionid, ts, {column} FROM {_SESSION_EVENTS} WHERE {column} IS NOT NULL)
) WHERE target IS NOT NULL GROUP BY ALL"""


PLAYS_BY_HOUR_OF_WEEK = f"""
WITH {STAR_CTES}
SELECT level, dayofweek(start_time)::SMALLINT AS day_of_week, hour(start_time)::SMALLINT AS "hour", count(*) AS plays,
       {_LISTENERS}, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM songplays GROUP BY 1, 2, 3"""

PLAYS_BY_DEVICE = f"""
WITH {STAR_CTES}
SELECT if(contains(user_agent, '('), regexp_extract(user_agent, '[(]([^;)]*)', 1), NULL) AS device, level,
       count(*) AS plays, {_LISTENERS}, count(DISTINCT (user_id, session_id)) AS sessions
FROM songplays GROUP BY ALL"""

PLAYS_CALENDAR_ROLLUP = f"""
WITH {STAR_CTES}
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       y::SMALLINT AS "year", m::SMALLINT AS "month", d::SMALLINT AS "day", count(*) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, {_LISTENERS}, count(DISTINCT song_id) AS songs
FROM (SELECT *, year(start_time) AS y, month(start_time) AS m, day(start_time) AS d FROM songplays)
GROUP BY ROLLUP (y, m, d)"""

USER_LISTENING_PROFILE = f"""
WITH {STAR_CTES}
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       count(DISTINCT session_id) AS sessions, count(DISTINCT start_time::DATE) AS active_days,
       min(start_time) AS first_play, max(start_time) AS last_play,
       first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays FROM songplays)
WHERE user_id <> '' GROUP BY user_id"""

ACTIVE_LISTENERS = f"""
WITH {STAR_CTES}, seen AS (SELECT DISTINCT user_id, start_time::DATE AS seen_on FROM songplays WHERE user_id <> '')
SELECT play_date, count(DISTINCT user_id) FILTER (seen_on = play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (seen_on > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM (SELECT DISTINCT seen_on AS play_date FROM seen) JOIN seen ON seen_on BETWEEN play_date - 27 AND play_date
GROUP BY play_date"""

RETENTION_COHORTS = f"""
WITH {STAR_CTES},
seen AS (
    SELECT user_id, {_WEEK} AS seen_in, min({_WEEK}) OVER (PARTITION BY user_id) AS cohort_week
    FROM songplays WHERE user_id <> ''
)
SELECT *, listeners / cohort_size AS retention
FROM (
    SELECT cohort_week, ((seen_in - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS listeners
    FROM seen GROUP BY ALL
) JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM seen GROUP BY ALL) USING (cohort_week)"""

FREE_TO_PAID_CONVERSION = f"""
WITH {LEVEL_OBSERVATIONS_CTE}
SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start,
       count(DISTINCT user_id) FILTER (level = 'free') AS free_users,
       count(DISTINCT user_id) FILTER (level = 'paid') AS paid_users,
       count(*) FILTER (previous = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (previous = 'paid' AND level = 'free') AS downgrades
FROM instants GROUP BY ALL"""

WEEKLY_SONG_CHART = f"""
WITH {STAR_CTES},
ranked AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS rank,
           song_id, plays, listeners
    FROM (SELECT {_WEEK} AS week_start, song_id, count(*) AS plays, {_LISTENERS} FROM songplays GROUP BY ALL)
)
SELECT chart.*, earlier.rank AS previous_rank
FROM ranked chart
LEFT JOIN ranked earlier ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
WHERE chart.rank <= 10"""

PLAYS_BY_RELEASE_DECADE = f"""
WITH {STAR_CTES}
SELECT if(year > 0, year // 10 * 10, NULL)::INT AS decade, count(DISTINCT song_id) AS catalog_songs,
       count(DISTINCT song_id) FILTER (played) AS played_songs, count(*) FILTER (played) AS plays,
       plays / nullif((SELECT count(*) FROM songplays), 0) AS play_share
FROM (SELECT year, song_id, true AS played FROM songplays UNION ALL SELECT year, song_id, false FROM song_catalog)
GROUP BY 1"""

PLAYS_BY_ARTIST_ORIGIN = f"""
WITH {STAR_CTES}
SELECT if(usable, floor(artist_latitude / 10) * 10, NULL)::INT AS lat_cell,
       if(usable, floor(artist_longitude / 10) * 10, NULL)::INT AS lon_cell,
       count(*) AS plays, count(DISTINCT artist_id) AS artists, {_LISTENERS}
FROM (SELECT *, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS usable FROM songplays) GROUP BY ALL"""

ARTIST_AUDIENCE = f"""
WITH {STAR_CTES}
SELECT artist_id, catalog_songs, count(DISTINCT song_id) AS played_songs, count(song_id) AS plays, {_LISTENERS},
       count(*) FILTER (level = 'paid') AS paid_plays, coalesce(sum(length), 0)::DECIMAL(19, 5) AS seconds,
       max(start_time) AS last_play
FROM (SELECT artist_id, count(DISTINCT song_id) AS catalog_songs FROM song_catalog GROUP BY ALL)
LEFT JOIN songplays USING (artist_id) WHERE artist_id IS NOT NULL GROUP BY ALL"""

LISTENING_SESSIONS = f"""
SELECT userid AS user_id, sessionid AS session_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       count(*) AS events, count(song) AS song_events, count(*) FILTER (status >= 400) AS errors,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM {_SESSION_EVENTS} GROUP BY ALL"""

SONG_SKIP_RATES = f"""
SELECT e.artist, e.song, count(*) AS starts, count(*) FILTER (2 * (n.ts - e.ts) < 1000 * e.length) AS skips,
       skips / starts AS skip_rate
FROM {_SESSION_EVENTS} e ASOF JOIN {_SESSION_EVENTS} n ON e.userid = n.userid AND e.sessionid = n.sessionid AND e.ts < n.ts
WHERE e.song IS NOT NULL AND e.length > 0 GROUP BY 1, 2"""

NEXT_SONG_TRANSITIONS = f"""
SELECT source AS song, (row_number() OVER (PARTITION BY source ORDER BY weight DESC, target))::INT AS rank,
       target AS next_song, weight AS transitions, weight / sum(weight) OVER (PARTITION BY source) AS probability
FROM ({_transitions_sql("song")}) QUALIFY rank <= 3"""

SIMILAR_ARTISTS = f"""
WITH {STAR_CTES},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT artist_id, user_id, session_id FROM songplays)
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_sessions,
           count(*) / (min(a.sessions + b.sessions) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id))::INT AS rank,
       similar_artist_id, shared_sessions, similarity
FROM pairs QUALIFY rank <= 5"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL
),
reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM named
    UNION SELECT r.artist_id, b.artist_id FROM reached r JOIN named a ON a.artist_id = r.other JOIN named b USING (name)
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id"""

ARTIST_FLOW_RANK = f"""
WITH RECURSIVE links AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM ({_transitions_sql("artist")}) WHERE source <> target
),
nodes AS (
    SELECT artist, 1 / count(*) OVER () AS even FROM (SELECT source AS artist FROM links UNION SELECT target FROM links)
),
scores(iteration, artist, even, score) AS (
    SELECT 0, artist, even, even FROM nodes
    UNION ALL
    SELECT iteration + 1, artist, even,
           0.15 * even + 0.85 * (coalesce(inflow, 0)
               + even * sum(if(artist IN (SELECT source FROM links), 0, score)) OVER ())
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN links ON artist = source GROUP BY target
    ) ON target = artist
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20"""

EXACT_LISTENERS_PER_ARTIST = f"""
WITH {STAR_CTES} SELECT artist_id, count(*) AS plays, {_LISTENERS} FROM songplays WHERE user_id <> '' GROUP BY ALL"""

EXACT_AUDIENCE_ROLLUP = f"""
WITH {STAR_CTES}
SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, start_time)::DATE END AS period_start,
       count(*) AS plays, {_LISTENERS}
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM songplays WHERE user_id <> '') GROUP BY ALL"""

EXACT_TITLE_COUNTS = "SELECT song, count(*) AS events FROM app_events WHERE song IS NOT NULL GROUP BY song"

EXACT_SESSION_SPANS = f"""
SELECT coalesce(bool_or(level = 'paid'), false) AS paid, max(ts) - min(ts) AS span_ms
FROM {_SESSION_EVENTS} GROUP BY userid, sessionid"""
