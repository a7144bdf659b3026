"""DuckDB SQL queries for the post reports."""

from tickerloom.queries.inputs_sql import (
    FIRST_LOAD_FILTER,
    MENTIONS,
    POST_SENTIMENT_SCORES,
    POSTS,
    SCORED_MENTIONS,
    TEXT_SENTIMENT_SCORES,
)

LISTING_LOAD = r"""
WITH listing AS (SELECT DISTINCT nullif(COLUMNS(*), '') FROM listed_symbols WHERE symbol <> '')
SELECT symbol, count(*) AS listings, min(name) AS name, count(*) FILTER (asset_type = 'ETF') > 0 AS is_etf,
       count(*) FILTER (status = 'Active') > 0 AS is_active,
       min(try_cast(ipo_date AS DATE))
           FILTER (regexp_full_match(ipo_date, '\d{4}-\d\d-\d\d') AND ipo_date >= '0001') AS first_ipo,
       max(try_cast(delisting_date AS DATE))
           FILTER (regexp_full_match(delisting_date, '\d{4}-\d\d-\d\d') AND delisting_date >= '0001') AS last_delisting
FROM listing GROUP BY symbol
"""

POST_MENTIONS = f"WITH {MENTIONS} SELECT ticker, id, created_utc, in_title, in_selftext FROM mentions"

POST_CASHTAGS = f"""
WITH {MENTIONS},
found AS (
    SELECT id, piece, min([part, place]) AS first_at, count(*) AS n FROM pieces JOIN symbols ON piece = symbol
    GROUP BY ALL
)
SELECT id, coalesce(list(piece ORDER BY first_at) FILTER (piece IS NOT NULL), []) AS cashtags,
       coalesce(sum(n), 0)::INT AS occurrences
FROM posts LEFT JOIN found USING (id) GROUP BY id
"""

TICKER_DROPDOWN = f"""
WITH {MENTIONS}
SELECT ticker, count(*) AS posts, min(dense) AS position, min(entry) AS first_entry, min(dense) = 1 AS is_default
FROM (SELECT ticker, dense_rank() OVER (ORDER BY ticker) AS dense, row_number() OVER (ORDER BY ticker) AS entry
      FROM mentions)
GROUP BY ticker
"""

POSTS_OF_TICKER = f"""
WITH {MENTIONS}
SELECT id, forum, title, selftext, score, num_comments, author, created_utc, list(ticker ORDER BY ticker) AS cashtags
FROM mentions GROUP BY ALL HAVING bool_or(ticker = 'ZORQ')
"""

POST_SENTIMENT = (
    f"WITH {POSTS}, {POST_SENTIMENT_SCORES} SELECT * EXCLUDE (fetched_at) FROM moods"
)

POST_SENTIMENT_SETS = f"""
WITH {POSTS}, {POST_SENTIMENT_SCORES}
SELECT id, list_sort(list_distinct([title_label, title_score::VARCHAR])) AS title_sentiment,
       list_sort(list_distinct([selftext_label, selftext_score::VARCHAR])) AS selftext_sentiment
FROM moods
"""

POST_CARDS = f"""
WITH {SCORED_MENTIONS}
SELECT ticker, id, coalesce(title, '') AS title, coalesce(title_label || ', ' || title_score || ' %', '') AS title_line,
       coalesce(selftext_label || ', ' || selftext_score || ' %', '') AS text_line,
       strftime(created_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS posted,
       coalesce(score::VARCHAR, 'None') AS score_text, coalesce(num_comments::VARCHAR, 'None') AS comments_text,
       coalesce(author, 'None') AS author, coalesce(selftext, '') AS body
FROM scored
"""

TOP_POSTS_WINDOW = f"""
WITH {POSTS},
spans(time_filter, span) AS (
    VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR), ('week', INTERVAL 7 DAY),
           ('month', INTERVAL 1 MONTH), ('year', INTERVAL 12 MONTH), ('all', NULL)
),
starts AS (SELECT time_filter, (SELECT max(created_utc) FROM posts) - span AS since FROM spans)
SELECT time_filter, forum,
       (row_number() OVER (PARTITION BY time_filter, forum ORDER BY score DESC NULLS LAST, id))::INT AS rank,
       id, score, created_utc
FROM posts JOIN starts ON since IS NULL OR created_utc >= since QUALIFY rank <= 25
"""

TOP_POSTS_PER_TICKER = f"""
WITH {MENTIONS}
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY score DESC NULLS LAST, num_comments DESC NULLS LAST,
                           id))::INT AS rank,
       id, score, num_comments, title
FROM mentions QUALIFY rank <= 5
"""

POSTS_UPSERT = f"""
WITH {POSTS}
SELECT * FROM posts JOIN (
    SELECT id, CASE WHEN bool_and({FIRST_LOAD_FILTER}) THEN 'kept' WHEN bool_or({FIRST_LOAD_FILTER}) THEN 'updated'
                    ELSE 'inserted' END AS action
    FROM forum_posts GROUP BY id
) USING (id)
"""

POST_EDIT_HISTORY = """
WITH marked AS (
    SELECT *, [title, selftext, author] IS DISTINCT FROM
              lag([title, selftext, author]) OVER (PARTITION BY id ORDER BY fetched_at) AS changed
    FROM (SELECT DISTINCT * FROM forum_posts)
),
numbered AS (SELECT *, (sum(changed::INT) OVER (PARTITION BY id ORDER BY fetched_at))::INT AS version FROM marked)
SELECT id, version, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       count(*) AS fetches, title, selftext, author, last(score ORDER BY fetched_at) AS last_score
FROM numbered GROUP BY id, version, title, selftext, author
"""

CASHTAG_DICTIONARY_AUDIT = f"""
WITH {MENTIONS}
SELECT piece AS token, count(DISTINCT id) AS posts, count(DISTINCT id) FILTER (tagged) AS tagged_posts,
       CASE WHEN symbol IS NULL THEN 'unlisted'
            WHEN count(DISTINCT id) >= 10 AND tagged_posts < count(DISTINCT id) / 4 THEN 'ambiguous'
                 ELSE 'ok' END AS verdict
FROM pieces LEFT JOIN symbols ON piece = symbol
WHERE symbol IS NOT NULL OR (tagged AND regexp_full_match(piece, '[A-Z]{{1,6}}'))
GROUP BY piece, symbol
"""

SENTIMENT_SCORER_EVALUATION = f"""
WITH ratings(rating) AS (VALUES ('negative'), ('neutral'), ('positive')),
to_score AS (
    SELECT sentence AS text, label AS rated FROM labeled_sentences WHERE sentence <> '' AND label IN (FROM ratings)
),
{TEXT_SENTIMENT_SCORES},
guesses AS (SELECT rated, lower(label) AS guess FROM to_score JOIN tones USING (text))
SELECT rating AS label, count(*) FILTER (rated = rating) AS actual, count(*) FILTER (guess = rating) AS predicted,
       count(*) FILTER (rated = rating AND guess = rating) AS correct, correct / nullif(predicted, 0) AS precision,
       correct / nullif(actual, 0) AS recall, 2 * correct / nullif(actual + predicted, 0) AS f1
FROM ratings LEFT JOIN guesses ON rating IN (rated, guess) GROUP BY rating
"""
