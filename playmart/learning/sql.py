"""Ground truth queries for model evaluation, in DuckDB SQL over the dataset's tables."""

from playmart.functions.dates import DAY_MS, HOUR_MS
from playmart.learning.queries import FORECAST_CUTOFF_MS, MODEL_CUTOFF_MS
from playmart.plans.sql import STAR_CTES

_BEFORE_CUTOFF = f"ts >= {MODEL_CUTOFF_MS - 28 * DAY_MS} AND ts < {MODEL_CUTOFF_MS}"
_AFTER_CUTOFF = f"ts >= {MODEL_CUTOFF_MS} AND ts < {MODEL_CUTOFF_MS + 28 * DAY_MS}"

SONGS_HEARD = f"""
WITH {STAR_CTES} SELECT DISTINCT user_id, song_id, ts >= {MODEL_CUTOFF_MS} AS later FROM songplays WHERE user_id <> ''"""

CHURN_OUTCOMES = f"""
SELECT userid, count(*) FILTER ({_AFTER_CUTOFF}) = 0 AS churned
FROM app_events WHERE userid <> '' GROUP BY userid HAVING count(*) FILTER ({_BEFORE_CUTOFF}) > 0"""

UPGRADE_OUTCOMES = f"""
SELECT userid, count(*) FILTER ({_AFTER_CUTOFF} AND level = 'paid') > 0 AS upgraded
FROM app_events WHERE userid <> '' GROUP BY userid
HAVING count(*) FILTER ({_BEFORE_CUTOFF} AND level = 'free') > 0 AND count(*) FILTER ({_BEFORE_CUTOFF} AND level = 'paid') = 0"""

SONGS_PER_TIME_OF_DAY = f"""
SELECT userid, [{", ".join(f"count(*) FILTER (hour(epoch_ms(ts)) // 4 = {block})" for block in range(6))}] AS songs
FROM app_events WHERE userid <> '' AND song IS NOT NULL AND ts IS NOT NULL GROUP BY userid"""

PLAYS_PER_HOUR_FROM_CUTOFF = f"""
WITH {STAR_CTES}
SELECT floor((ts - {FORECAST_CUTOFF_MS}) / {HOUR_MS})::BIGINT AS "hour", count(*) AS plays
FROM songplays GROUP BY ALL"""

NEXT_SONGS_AFTER_CUTOFF = f"""
WITH {STAR_CTES}
SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, song_id) AS next_song_id
FROM songplays WHERE artist = artist_name AND ts >= {MODEL_CUTOFF_MS} QUALIFY next_song_id <> song_id ORDER BY ALL"""
