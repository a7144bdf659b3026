"""DuckDB SQL queries for the profile reports."""

from tickerloom.queries.inputs_sql import FACTS, FIELDS, ROUTES, SUMMARIES

PROFILE_ROUTE = f"WITH {ROUTES} SELECT fetch_id, symbol, route, reason FROM routes"

PROFILE_NORMALIZE = f"WITH {FIELDS} SELECT * FROM fields"

_STORED = f"WITH {FIELDS} SELECT symbol, field, num_value, text_value, date_value, fetch_id FROM stored"

STOCK_INFO_UPSERT = f"{_STORED} WHERE kind = 'stock'"

ETF_INFO_UPSERT = f"{_STORED} WHERE kind = 'etf'"

PROFILE_SCHEMA_DRIFT = f"""
WITH {FIELDS},
totals AS (
    SELECT route AS kind, count(*) AS accepted, min(fetched_at) AS earliest, max(fetched_at) AS latest FROM routes
    GROUP BY 1
)
SELECT kind, field, count(*) AS records, count(num_value) AS numbers, count(text_value) AS texts,
       count(date_value) AS dates, records - numbers - texts - dates AS "nulls", records / accepted AS coverage,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       first_seen > earliest + INTERVAL 1440 HOUR AS is_new, last_seen < latest - INTERVAL 1440 HOUR AS is_gone
FROM fields JOIN totals USING (kind) GROUP BY kind, field, accepted, earliest, latest
"""

STOCK_FACT_TABLE = (
    f"WITH {FIELDS}, {FACTS} SELECT * EXCLUDE (kind) FROM facts WHERE kind = 'stock'"
)

ETF_FACT_TABLE = (
    f"WITH {FIELDS}, {FACTS} SELECT * EXCLUDE (kind) FROM facts WHERE kind = 'etf'"
)

TICKER_FACT_SHEET = f"WITH {FIELDS}, {FACTS}, {SUMMARIES} SELECT * FROM facts SEMI JOIN summaries USING (kind, symbol)"

TICKER_SUMMARY = f"WITH {FIELDS}, {SUMMARIES} SELECT * FROM summaries"

PROFILE_CHANGE_HISTORY = f"""
WITH {FIELDS},
marked AS (
    SELECT *, row_number() OVER w = 1 OR text_value IS DISTINCT FROM lag(text_value) OVER w AS changed
    FROM fields WHERE kind = 'stock' AND field IN ('shortName', 'sector', 'industry', 'recommendationKey')
    WINDOW w AS (PARTITION BY symbol, field ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY symbol, field ORDER BY fetched_at, fetch_id))::INT AS version
    FROM marked
)
SELECT symbol, field, version, text_value AS value, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol, field ORDER BY version) AS valid_to, count(*) AS records
FROM numbered GROUP BY symbol, field, version, text_value
"""

SECTOR_VALUATION = f"""
WITH {FIELDS},
companies AS (
    SELECT symbol, coalesce(max(text_value) FILTER (field = 'sector'), 'Unknown') AS sector,
           max(num_value) FILTER (field = 'marketCap' AND num_value > 0) AS cap,
           max(num_value) FILTER (field = 'trailingPE' AND num_value > 0) AS pe,
           max(num_value) FILTER (field = 'dividendYield') AS dividend
    FROM stored WHERE kind = 'stock' GROUP BY symbol
)
SELECT sector, count(*) AS stocks, sum(cap) AS market_cap, median(pe) AS median_pe,
       weighted_avg(dividend, cap) AS dividend_yield,
       first(symbol ORDER BY cap DESC, symbol) FILTER (cap IS NOT NULL) AS largest
FROM companies GROUP BY sector
"""
