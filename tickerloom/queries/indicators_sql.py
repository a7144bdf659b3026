"""DuckDB SQL for the technical indicator reports."""

from tickerloom.queries.inputs_sql import (
    BARS,
    CLEAN_FETCHES,
    FIRST_LOAD_FILTER,
    INDICATORS,
    LAST_YEAR_BARS,
    LATEST_BAR,
    SERIES,
)

_WITH_INDICATORS = f"WITH {BARS}, {INDICATORS}"

RSI_14 = f"{_WITH_INDICATORS} SELECT ticker, date, rsi FROM computed"

EMA_21_50_200 = (
    f"{_WITH_INDICATORS} SELECT ticker, date, ema_21, ema_50, ema_200 FROM computed"
)

MACD_HISTOGRAM = f"{_WITH_INDICATORS} SELECT ticker, date, macd, macd_signal, macd_hist FROM computed"

ATR_14 = f"{_WITH_INDICATORS} SELECT ticker, date, true_range, atr FROM computed"

BOLLINGER_BANDS = (
    f"{_WITH_INDICATORS} SELECT ticker, date, bb_lower, bb_mid, bb_upper FROM computed"
)

INDICATORS_ALL = f"{_WITH_INDICATORS} SELECT * FROM indicators"

INDICATOR_ELIGIBILITY = f"""
WITH {LAST_YEAR_BARS}, {SERIES}
SELECT *, series_rows >= 34 AS eligible, close_rows >= 200 AS has_ema_200
FROM (SELECT ticker, (SELECT count(*) FROM bars b WHERE b.ticker = t.ticker) AS bars,
             (SELECT count(*) FROM series s WHERE s.ticker = t.ticker) AS series_rows,
             (SELECT count(close) FROM series s WHERE s.ticker = t.ticker) AS close_rows
      FROM (SELECT DISTINCT ticker FROM price_bars) t)
"""

INDICATORS_UPSERT = f"""
WITH first_run AS (
    WITH {CLEAN_FETCHES}, seen AS (SELECT * FROM clean_fetches WHERE {FIRST_LOAD_FILTER}),
    bars AS (
        SELECT * FROM seen WHERE date >= (SELECT max(date) - INTERVAL 12 MONTH FROM seen) {LATEST_BAR}
    ), {INDICATORS}
    SELECT *, 1 AS run_no FROM indicators
),
second_run AS (WITH {LAST_YEAR_BARS}, {INDICATORS} SELECT *, 2 AS run_no FROM indicators)
SELECT * FROM second_run UNION ALL SELECT * FROM first_run ANTI JOIN second_run USING (ticker, date)
"""

INDICATOR_CHART_SERIES = f"""{_WITH_INDICATORS}
SELECT *, if(open <= close, 'green', 'red') AS volume_color, if(macd_hist >= 0, 'green', 'red') AS macd_color
FROM (SELECT ticker, date, round(COLUMNS(* EXCLUDE (ticker, date)), 3) FROM indicators)
"""

INDICATOR_SIGNALS = f"""{_WITH_INDICATORS}
SELECT ticker, date, signal, close
FROM (SELECT ticker, date, close,
             unnest(['overbought', 'oversold', 'golden_cross', 'death_cross', 'macd_up', 'macd_down',
                     'above_band', 'below_band']) AS signal,
             unnest([rsi - 70, 30 - rsi, ema_50 - ema_200, ema_200 - ema_50, macd_hist, -macd_hist,
                     close - bb_upper, bb_lower - close]) AS gap
      FROM indicators WHERE close IS NOT NULL)
QUALIFY gap > 1e-6 AND lag(gap) OVER (PARTITION BY ticker, signal ORDER BY date) <= 1e-6
"""

INDICATOR_BACKTEST_TRADES = f"""{_WITH_INDICATORS},
prices AS (SELECT ticker, date, close FROM indicators WHERE close > 0),
orders AS (
    SELECT s.ticker, strategy, s.date AS signalled, signal = buy AS buys, p.date, p.close
    FROM ({INDICATOR_SIGNALS}) s
    JOIN (VALUES ('rsi', 'oversold', 'overbought'), ('macd', 'macd_up', 'macd_down'),
                 ('cross', 'golden_cross', 'death_cross'), ('bands', 'below_band', 'above_band'))
         rules(strategy, buy, sell) ON signal IN (buy, sell)
    ASOF JOIN prices p ON s.ticker = p.ticker AND s.date < p.date
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY s.ticker, strategy ORDER BY s.date)
),
trades AS (
    SELECT ticker, strategy, ((row_number() OVER w + 1) // 2)::INT AS trade_no, date AS entry_date,
           close AS entry_close, lead(date, 1, last_date) OVER w AS exit_date,
           lead(close, 1, last_close) OVER w AS exit_close, lead(date) OVER w IS NULL AS is_open
    FROM orders
    JOIN (SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close FROM prices GROUP BY 1)
    USING (ticker)
    WINDOW w AS (PARTITION BY ticker, strategy ORDER BY signalled) QUALIFY buys
)
SELECT t.*, exit_close / entry_close - 1 AS gain, 1 - min(close / entry_close) AS worst_loss
FROM trades t JOIN prices p ON t.ticker = p.ticker AND date BETWEEN entry_date AND exit_date GROUP BY ALL
"""
