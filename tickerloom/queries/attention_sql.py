"""DuckDB SQL equivalents of the attention reports."""

from tickerloom.queries.inputs_sql import (
    BARS,
    FIELDS,
    INDICATORS,
    MENTIONS,
    MENTIONS_FROM_POSTS,
    POST_SENTIMENT_SCORES,
    RETURNS,
    ROUTES,
    SCORED_MENTIONS,
)

MENTIONS_WITHOUT_DATA = f"""
WITH {MENTIONS}, {ROUTES}
SELECT * FROM (
    SELECT ticker, count(*) AS posts, max(created_utc) AS last_mention,
           ticker IN (SELECT ticker FROM price_bars) AS has_bars,
           ticker IN (SELECT symbol FROM routes WHERE reason IS NULL) AS has_profile
    FROM mentions GROUP BY ticker
) WHERE NOT has_bars OR NOT has_profile
"""

_DAILY_SENTIMENT = f"""{SCORED_MENTIONS},
daily AS (
    SELECT ticker, day, count(*) AS posts, count(DISTINCT author) AS authors,
           coalesce(sum(score), 0)::BIGINT AS total_score,
           count(*) FILTER (title_label = 'Positive') AS positive, count(*) FILTER (title_label = 'Neutral') AS neutral,
           count(*) FILTER (title_label = 'Negative') AS negative, (positive - negative) / count(*) AS net_sentiment
    FROM scored GROUP BY ticker, day
)"""

DAILY_TICKER_SENTIMENT = f"WITH {_DAILY_SENTIMENT} SELECT * FROM daily"

TICKER_DAILY_PANEL = f"""
WITH {SCORED_MENTIONS}, {BARS}, {INDICATORS},
talk AS (
    SELECT ticker, id, title_label, day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS date FROM scored
)
SELECT ticker, date, close, volume, rsi, macd_hist, count(id) AS posts,
       count(*) FILTER (title_label = 'Positive') AS positive, count(*) FILTER (title_label = 'Negative') AS negative,
       (sum(count(id)) OVER (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING))::BIGINT AS posts_5d
FROM indicators LEFT JOIN talk USING (ticker, date)
WHERE ticker IN (SELECT ticker FROM mentions) GROUP BY ticker, date, close, volume, rsi, macd_hist
"""

MENTION_SPIKES = f"""
WITH {MENTIONS}, daily AS (SELECT ticker, day, count(*) AS posts FROM mentions GROUP BY ALL)
SELECT *, 28 * posts / nullif(prior_posts, 0) AS lift,
       (row_number() OVER (PARTITION BY day ORDER BY posts DESC, ticker))::INT AS day_rank
FROM (SELECT d.*, (SELECT coalesce(sum(p.posts), 0) FROM daily p
                   WHERE p.ticker = d.ticker AND d.day - p.day BETWEEN 1 AND 28)::BIGINT AS prior_posts
      FROM daily d WHERE d.posts >= 5)
WHERE 28 * posts >= 3 * prior_posts
"""

INDICATOR_SCREENER = f"""
WITH {MENTIONS}, {BARS}, {INDICATORS},
newest AS (
    SELECT *, (SELECT max(date) FROM price_bars) AS today FROM indicators WHERE close IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
SELECT *, rank() OVER (ORDER BY posts_30d DESC) AS buzz_rank FROM (
    SELECT ticker, date, close, rsi,
           CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' WHEN rsi >= 30 THEN 'neutral' END AS zone,
           100 * atr / nullif(close, 0) AS atr_pct, close / nullif(ema_200, 0) - 1 AS ema_200_gap,
           today - date > 7 AS stale,
           (SELECT count(*) FROM mentions m WHERE m.ticker = n.ticker AND today - m.day BETWEEN 0 AND 29) AS posts_30d
    FROM newest n
)
"""

_FORWARD_RETURNS = f"""{RETURNS},
entry_bars AS (
    SELECT m.ticker, m.day, max(r.n) AS n
    FROM (SELECT DISTINCT ticker, day FROM mentions) m
    JOIN returns r ON r.ticker = m.ticker AND m.day - r.date BETWEEN 1 AND 7
    GROUP BY ALL
),
outcomes AS (
    SELECT m.ticker, m.id, e.date AS entry_date, e.close AS entry_close, a.close / e.close - 1 AS return_1,
           b.close / e.close - 1 AS return_5, c.close / e.close - 1 AS return_20
    FROM mentions m LEFT JOIN entry_bars x USING (ticker, day)
    LEFT JOIN returns e ON e.ticker = m.ticker AND e.n = x.n
    LEFT JOIN returns a ON a.ticker = m.ticker AND a.n = x.n + 1
    LEFT JOIN returns b ON b.ticker = m.ticker AND b.n = x.n + 5
    LEFT JOIN returns c ON c.ticker = m.ticker AND c.n = x.n + 20
)"""

MENTION_FORWARD_RETURNS = f"WITH {MENTIONS}, {_FORWARD_RETURNS} SELECT * FROM outcomes"

SENTIMENT_RETURN_CORRELATION = f"""
WITH {_DAILY_SENTIMENT}, {RETURNS}
SELECT d.ticker, count(*) AS days,
       if(count(DISTINCT net_sentiment) > 1 AND count(DISTINCT change) > 1, corr(net_sentiment, change),
          NULL) AS sentiment_corr,
       if(count(DISTINCT d.posts) > 1 AND count(DISTINCT abs(change)) > 1, corr(d.posts, abs(change)),
          NULL) AS attention_corr
FROM daily d ASOF JOIN returns r ON d.ticker = r.ticker AND d.day < r.date
WHERE r.date - d.day <= 7 AND change IS NOT NULL GROUP BY d.ticker HAVING count(*) >= 10
"""

SECTOR_BUZZ = f"""
WITH {MENTIONS}, {FIELDS},
placed AS (
    SELECT m.ticker, m.id, date_trunc('month', m.day)::DATE AS month,
           coalesce(last(text_value ORDER BY f.fetched_at, f.fetch_id), 'Unknown') AS sector
    FROM mentions m LEFT JOIN (FROM fields WHERE kind = 'stock' AND field = 'sector') f
      ON f.symbol = m.ticker AND f.fetched_at <= m.created_utc
    GROUP BY 1, 2, 3
)
SELECT month, sector, count(*) AS mentions, count(DISTINCT id) AS posts, count(DISTINCT ticker) AS tickers,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM placed GROUP BY month, sector
"""

AUTHOR_TRACK_RECORD = f"""
WITH {SCORED_MENTIONS}, {_FORWARD_RETURNS}
SELECT author, count(*) AS calls, count(DISTINCT ticker) AS tickers, count(*) FILTER (gain > 0) AS hits,
       hits / calls AS hit_rate, avg(gain) AS mean_gain
FROM (SELECT author, ticker, if(title_label = 'Positive', return_5, -return_5) AS gain
      FROM scored JOIN outcomes USING (ticker, id)
      WHERE author IS NOT NULL AND return_5 IS NOT NULL AND title_label IN ('Positive', 'Negative'))
GROUP BY author HAVING count(*) >= 5
"""

SENTIMENT_BACKTEST_JOB = f"""
WITH posts AS (FROM forum_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1),
{MENTIONS_FROM_POSTS}, {POST_SENTIMENT_SCORES}, {RETURNS},
positions AS (
    SELECT r.ticker, e.date, e.change,
           sign(sum((title_label = 'Positive')::INT - (title_label = 'Negative')::INT)) AS side
    FROM returns r JOIN returns e ON e.ticker = r.ticker AND e.n = r.n + 1
    JOIN (FROM mentions JOIN moods USING (id, fetched_at)) m
      ON m.ticker = r.ticker AND m.fetched_at::DATE BETWEEN r.date - 7 AND r.date - 1
    GROUP BY ALL HAVING side <> 0
),
days AS (
    SELECT date, count(*) FILTER (side > 0) AS longs, count(*) FILTER (side < 0) AS shorts,
           avg(side * change) AS day_return, product(greatest(0, 1 + day_return)) OVER (ORDER BY date) AS equity
    FROM positions GROUP BY date
)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (ORDER BY date)) AS drawdown FROM days
"""
