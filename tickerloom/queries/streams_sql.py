"""DuckDB SQL queries for the expected output of the streaming jobs after all input is processed."""

from tickerloom.queries.inputs_sql import (
    BARS,
    DISTINCT_FETCHES,
    FIELDS,
    INDICATORS,
    MENTIONS_FROM_POSTS,
    POST_SENTIMENT_SCORES,
)
from tickerloom.queries.jobs_sql import POSTS_JOB

POSTS_STREAM_JOB = POSTS_JOB

STREAM_POSTS_DEDUP = """
SELECT id, fetched_at, created_utc, title, author, score
FROM forum_posts WHERE fetched_at <= created_utc + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
"""

STREAM_AUTHOR_BURSTS = """
WITH marked AS (
    SELECT *, created_utc > lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc)
         + INTERVAL 30 MINUTE AS starts
    FROM (SELECT DISTINCT author, id, created_utc FROM forum_posts WHERE author IS NOT NULL)
)
SELECT author, min(created_utc) AS first_post, max(created_utc) AS last_post, count(*) AS posts
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY author ORDER BY created_utc) AS burst FROM marked)
GROUP BY author, burst HAVING count(*) >= 2
"""

STREAM_DAILY_MENTIONS = f"""
WITH {DISTINCT_FETCHES}, {MENTIONS_FROM_POSTS} SELECT ticker, day, count(DISTINCT id) AS posts FROM mentions
GROUP BY ticker, day
"""

STREAM_SLIDING_SENTIMENT = f"""
WITH {DISTINCT_FETCHES}, {MENTIONS_FROM_POSTS}, {POST_SENTIMENT_SCORES},
titles AS (
    SELECT DISTINCT ticker, id, created_utc, title, title_label FROM mentions JOIN moods USING (id, fetched_at)
    WHERE in_title
)
SELECT ticker, window_start, count(*) AS headlines, count(*) FILTER (title_label = 'Positive') AS positive,
       count(*) FILTER (title_label = 'Negative') AS negative, (positive - negative) / headlines AS net_sentiment
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, created_utc) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM titles)
GROUP BY ticker, window_start
"""

STREAM_INDICATORS = f"""
WITH {BARS}, {INDICATORS}
SELECT *, count(*) OVER (PARTITION BY ticker) AS series_rows FROM indicators
QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

STREAM_MENTION_BAR_JOIN = f"""
WITH {DISTINCT_FETCHES}, {MENTIONS_FROM_POSTS}, {BARS}
SELECT DISTINCT m.ticker, id, day, b.date IS NOT NULL AS has_bar, open, close, volume
FROM mentions m LEFT JOIN bars b ON b.ticker = m.ticker AND b.date = m.day
"""

STREAM_PROFILE_UPSERT = f"""
WITH {FIELDS} SELECT kind, symbol, field, num_value, text_value, date_value, fetch_id FROM stored
"""
