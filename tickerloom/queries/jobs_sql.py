"""DuckDB SQL for the batch job outputs."""

from tickerloom.queries.inputs_sql import (
    DECODED,
    FACTS,
    FIELDS,
    INDICATORS,
    LAST_YEAR_BARS,
    MENTIONS,
    POSTS_FROM_MESSAGES,
    SUMMARIES,
)
from tickerloom.queries.posts_sql import POST_CARDS
from tickerloom.queries.prices_sql import BUSINESS_DAY_FILL

STORE_SETUP_JOB = f"""
WITH {FIELDS}
SELECT if(kind = 'stock', 'stocks_info', 'etfs_info') AS table_name, field AS column_name,
       CASE WHEN count(text_value) > 0 OR count(num_value) + count(date_value) = 0 THEN 'string'
            WHEN count(date_value) > 0 THEN 'timestamp'
            WHEN min(num_value) < -2147483648 OR max(num_value) > 2147483647 THEN 'double'
            WHEN bool_or(num_value <> floor(num_value)) THEN 'float' ELSE 'int' END AS column_type,
       false AS is_key
FROM fields GROUP BY kind, field
UNION ALL SELECT unnest(['stocks_info', 'etfs_info']), 'symbol', 'string', true
UNION ALL SELECT 'posts', name, type, name = 'id' FROM (
    VALUES ('id', 'string'), ('title', 'string'), ('selftext', 'string'), ('score', 'int'), ('num_comments', 'int'),
           ('author', 'string'), ('created_utc', 'timestamp'), ('url', 'string'), ('permalink', 'string'),
           ('subreddit', 'string'), ('cashtags', 'array<string>'), ('title_label', 'string'),
           ('title_score', 'double'), ('selftext_label', 'string'), ('selftext_score', 'double')
) post_columns(name, type)
"""

POSTS_JOB = f"""
WITH RECURSIVE {DECODED}, messages AS (FROM decoded), {POSTS_FROM_MESSAGES}
SELECT id, title, selftext, score, num_comments, author, created_utc, url, permalink, subreddit,
       coalesce(tags, []) AS cashtags, title_label, title_score, selftext_label, selftext_score
FROM posts JOIN moods USING (id)
LEFT JOIN (SELECT id, list(ticker ORDER BY ticker) AS tags FROM mentions GROUP BY id) USING (id)
"""

POSTS_INCREMENTAL_JOB = f"""
WITH RECURSIVE {DECODED},
assigned AS (
    SELECT msg_partition, msg_offset, id, (l.msg_time, msg_offset, msg_partition) AS place,
           1 + (max(l.msg_time) OVER so_far >= TIMESTAMPTZ '2024-07-01 00:00:00+00')::INT
             + (max(l.msg_time) OVER so_far >= TIMESTAMPTZ '2025-01-01 00:00:00+00')::INT AS run
    FROM post_log l LEFT JOIN decoded USING (msg_partition, msg_offset)
    WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset)
),
offers AS (
    SELECT run, max(place) AS best,
           max(max(place)) OVER (PARTITION BY id ORDER BY run ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS held
    FROM assigned WHERE id IS NOT NULL GROUP BY id, run
)
SELECT run_no, (SELECT count(*) FROM assigned WHERE run = run_no) AS messages,
       (SELECT count(*) FROM assigned WHERE run = run_no AND id IS NULL) AS rejected,
       (SELECT count(*) FROM offers WHERE run = run_no AND held IS NULL) AS inserted,
       (SELECT count(*) FROM offers WHERE run = run_no AND best > held) AS updated,
       (SELECT count(*) FROM offers WHERE run = run_no AND best < held) AS stale,
       (SELECT count(DISTINCT id) FROM assigned WHERE run <= run_no) AS stored_posts
FROM (VALUES (1), (2), (3)) runs(run_no)
"""

TICKER_INFO_JOB = f"""
WITH {MENTIONS}, {FIELDS},
filled AS (FROM stored WHERE num_value IS NOT NULL OR text_value IS NOT NULL OR date_value IS NOT NULL)
SELECT ticker, count(*) FILTER (route = 'stock') AS stock_records, count(*) FILTER (route = 'etf') AS etf_records,
       count(*) FILTER (route = 'rejected') AS rejected_records,
       (SELECT count(*) FROM filled f WHERE f.symbol = ticker AND kind = 'stock') AS stock_fields,
       (SELECT count(*) FROM filled f WHERE f.symbol = ticker AND kind = 'etf') AS etf_fields,
       CASE WHEN count(route) = 0 THEN 'missing' WHEN bool_and(route = 'rejected') THEN 'rejected'
            ELSE 'loaded' END AS outcome
FROM (SELECT DISTINCT ticker FROM mentions) LEFT JOIN routes ON symbol = ticker GROUP BY ticker
"""

STOCKS_JOB = f"""
WITH {MENTIONS}, {LAST_YEAR_BARS}, {INDICATORS}
SELECT * FROM indicators WHERE ticker IN (SELECT ticker FROM mentions)
"""

PRICE_STATISTICS_JOB = f"""
SELECT ticker, period, year, period_no, max(close) AS high, min(close) AS low
FROM (SELECT ticker, close, year(date)::INT AS year, unnest(['year', 'month', 'week']) AS period,
             unnest([0, month(date), week(date)])::INT AS period_no
      FROM ({BUSINESS_DAY_FILL}))
GROUP BY ALL
"""

DASHBOARD_PUBLISH_JOB = f"""
WITH {MENTIONS}, {LAST_YEAR_BARS}, {INDICATORS}, {FIELDS}, {FACTS}, {SUMMARIES},
charts AS (
    SELECT ticker, count(*) AS n, max(date) AS last_date, last(close ORDER BY date) AS last_close FROM indicators
    GROUP BY 1
)
SELECT ticker, row_number() OVER (ORDER BY ticker) AS position, t.posts, kind, short_name,
       (SELECT count(*) FROM facts f
        WHERE f.symbol = t.ticker AND f.kind = s.kind AND (num_value IS NOT NULL OR shown <> '')) AS facts,
       coalesce(n, 0) AS chart_rows, last_date, last_close
FROM (SELECT ticker, count(*) AS posts FROM mentions GROUP BY 1) t
LEFT JOIN charts USING (ticker) LEFT JOIN summaries s ON s.symbol = t.ticker
"""

DAILY_RUN_JOB = f"""
WITH RECURSIVE {DECODED},
messages AS (
    SELECT * EXCLUDE (schema_id) FROM decoded
    UNION ALL
    SELECT 0, 9223372036854775807, fetched_at, id, coalesce(title, 'None'), coalesce(selftext, 'None'), '', '', '', '',
           '', ''
    FROM forum_posts
    WHERE id <> '' AND created_utc BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at
      AND 'post_log-value' IN (SELECT subject FROM schema_versions)
), {POSTS_FROM_MESSAGES}, {LAST_YEAR_BARS}, {INDICATORS}, {FIELDS}, {SUMMARIES},
talk AS (
    SELECT ticker, count(*) AS posts, count(*) FILTER (title_label = 'Positive') AS positive,
           count(*) FILTER (title_label = 'Negative') AS negative
    FROM mentions JOIN moods USING (id) GROUP BY ticker
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM indicators
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
SELECT talk.*, kind, coalesce(n, 0) AS indicator_rows, date AS last_date, close, rsi, macd_hist
FROM talk LEFT JOIN newest USING (ticker) LEFT JOIN summaries ON symbol = talk.ticker
"""

TICKER_PAGE = f"""
WITH {MENTIONS}, {LAST_YEAR_BARS}, {INDICATORS}, {FIELDS}, {FACTS}, {SUMMARIES},
pages AS (
    SELECT symbol AS ticker, 'fact' AS section, field AS item, label, shown, num_value
    FROM facts SEMI JOIN summaries USING (symbol, kind)
    UNION ALL
    SELECT symbol, 'summary', item, NULL, shown, NULL
    FROM (UNPIVOT summaries ON COLUMNS(* EXCLUDE (symbol)) INTO NAME item VALUE shown)
    UNION ALL
    SELECT ticker, 'post', id, title, title_line, NULL FROM ({POST_CARDS})
    UNION ALL
    SELECT ticker, 'chart', date::VARCHAR, NULL, if(round(macd_hist, 3) >= 0, 'green', 'red'), round(close, 3)
    FROM indicators WHERE strftime(date, '%m-%d') NOT IN ('12-25', '01-01')
)
SELECT * EXCLUDE (ticker) FROM pages WHERE ticker = 'ZORQ' AND ticker IN (SELECT ticker FROM mentions)
"""


def _build_cashtags_as_of_sql(as_of: str) -> str:
    ipo_expr, delisting_expr = (
        f"if(regexp_full_match({col_name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {col_name} >= '0001', "
        f"try_cast({col_name} AS DATE), NULL)"
        for col_name in ("ipo_date", "delisting_date")
    )
    listing_sql = f"FROM whole_listing WHERE ({ipo_expr} > '{as_of}' OR {delisting_expr} <= '{as_of}') IS NOT TRUE"
    return (
        f"WITH listed_symbols AS ({listing_sql}) SELECT id, cashtags FROM ({POSTS_JOB})"
    )


LISTING_REFRESH_JOB = f"""
WITH whole_listing AS (FROM listed_symbols)
SELECT id, n.cashtags, [tag FOR tag IN n.cashtags IF NOT list_contains(o.cashtags, tag)] AS added,
       [tag FOR tag IN o.cashtags IF NOT list_contains(n.cashtags, tag)] AS removed
FROM ({_build_cashtags_as_of_sql("2020-01-01")}) o JOIN ({_build_cashtags_as_of_sql("2025-01-01")}) n USING (id)
"""
