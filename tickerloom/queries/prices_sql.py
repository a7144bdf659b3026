"""DuckDB SQL queries for the price reports."""

from tickerloom.queries.inputs_sql import (
    BARS,
    FIRST_LOAD_FILTER,
    LAST_YEAR_BARS,
    LATEST_BAR,
    MENTIONS,
    RETURNS,
    SERIES,
)

BARS_UPSERT = f"""
WITH {BARS}, held AS (SELECT * FROM clean_fetches WHERE {FIRST_LOAD_FILTER} {LATEST_BAR})
SELECT b.*, CASE WHEN h.fetched_at IS NULL THEN 'inserted' WHEN h.fetched_at = b.fetched_at THEN 'kept'
                 WHEN [b.open, b.high, b.low, b.close, b.volume]
                      IS DISTINCT FROM [h.open, h.high, h.low, h.close, h.volume]
                 THEN 'restated' ELSE 'confirmed' END AS action
FROM bars b LEFT JOIN held h USING (ticker, date)
"""

BARS_PERIOD_FILTER = f"""
WITH {BARS},
periods(period, months, newest) AS (
    VALUES ('1d', NULL, 1), ('5d', NULL, 5), ('1mo', 1, NULL), ('3mo', 3, NULL), ('6mo', 6, NULL), ('1y', 12, NULL),
           ('2y', 24, NULL), ('5y', 60, NULL), ('10y', 120, NULL), ('ytd', NULL, NULL), ('max', NULL, NULL)
),
aged AS (
    SELECT *, max(date) OVER () AS today, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age FROM bars
)
SELECT ticker, period, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       first(close ORDER BY date) AS first_close, last(close ORDER BY date) AS last_close
FROM aged JOIN periods
  ON period = 'max' OR (period = 'ytd' AND year(date) = year(today)) OR age <= newest
       OR date >= today - to_months(months)
GROUP BY ticker, period
"""

BUSINESS_DAY_FILL = f"WITH {BARS}, {SERIES} SELECT * FROM series"

MENTIONED_PRICE_HISTORY = f"""
WITH {MENTIONS}, {LAST_YEAR_BARS}, {SERIES} SELECT * FROM series WHERE ticker IN (SELECT ticker FROM mentions)
"""

BARS_SPLIT_EVENTS = """
WITH closes AS (SELECT DISTINCT ticker, date, close, fetched_at FROM price_bars WHERE close > 0 AND isfinite(close)),
moved AS (
    SELECT n.ticker, n.date, n.fetched_at, o.close / n.close AS factor
    FROM closes n ASOF JOIN closes o ON n.ticker = o.ticker AND n.date = o.date AND n.fetched_at > o.fetched_at
    WHERE abs(factor - 1) >= 0.1
)
SELECT ticker, fetched_at, round(middle, 2 - floor(log10(middle))::INT) AS ratio, count(*) AS bars,
       min(date) AS first_date, max(date) AS last_date
FROM moved JOIN (SELECT ticker, fetched_at, median(factor) AS middle FROM moved GROUP BY ALL) USING (ticker, fetched_at)
WHERE factor BETWEEN 0.98 * middle AND 1.02 * middle GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

BARS_QUALITY_REPORT = f"""
WITH {BARS},
raw AS (SELECT ticker, date, count(*) AS n, count(DISTINCT fetched_at) AS fetches FROM price_bars GROUP BY ALL)
SELECT ticker, sum(n)::BIGINT AS raw_rows, sum(n - fetches)::BIGINT AS repeated_rows,
       count(*) FILTER (fetches > 1) AS refetched_dates, count(*) AS bars,
       count(*) FILTER (isodow(date) > 5) AS weekend_bars,
       count(*) FILTER (list_count([open, high, low, close, volume]) < 5) AS incomplete,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive,
       count(*) FILTER (high < open OR high < low OR high < close OR low > open OR low > close) AS inconsistent,
       coalesce(max(gap), 0)::INT AS longest_gap_days
FROM (SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM bars)
JOIN raw USING (ticker, date)
GROUP BY ticker
"""

WEEKLY_CANDLES = f"""
WITH {BARS}
SELECT ticker, isoyear(date)::INT AS iso_year, week(date)::INT AS iso_week,
       date_trunc('week', date)::DATE AS week_start,
       arg_min(b.open, date) AS open, max(b.high) AS high, min(b.low) AS low, arg_max(b.close, date) AS close,
       sum(b.volume) AS volume, max(b.close) AS close_high, min(b.close) AS close_low, count(*) AS bars
FROM bars b GROUP BY 1, 2, 3, 4
"""

ROLLING_52_WEEK_RANGE = f"""
WITH {BARS}
SELECT ticker, date, close, max(close) OVER whole AS high_52w, min(close) OVER whole AS low_52w,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM bars WHERE close IS NOT NULL
WINDOW whole AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 363 DAY PRECEDING),
       earlier AS (
           PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
"""

RANGE_PRESETS = f"""
WITH {BARS}, {SERIES},
presets(preset, months) AS (VALUES ('1m', 1), ('6m', 6), ('1y', 12), ('YTD', NULL), ('all', NULL))
SELECT ticker, preset, count(*) AS days, min(date) AS first_date, max(date) AS last_date, min(low) AS low,
       max(high) AS high, arg_max(close, date) / nullif(arg_min(close, date), 0) - 1 AS change
FROM (SELECT *, max(date) OVER (PARTITION BY ticker) AS newest FROM series)
JOIN presets ON preset = 'all' OR (preset = 'YTD' AND year(date) = year(newest)) OR date >= newest - to_months(months)
GROUP BY ticker, preset
"""

TICKER_RETURN_RISK = f"""
WITH {RETURNS}
SELECT ticker, count(change) AS returns, arg_max(close, date) / arg_min(close, date) - 1 AS total_return,
       stddev_samp(change) * sqrt(252) AS volatility, max(1 - close / peak) AS max_drawdown,
       CASE WHEN count(DISTINCT market) FILTER (change IS NOT NULL) > 1 THEN regr_slope(change, market) END AS beta
FROM (SELECT *, avg(change) OVER (PARTITION BY date) AS market FROM returns)
GROUP BY ticker
"""
