"""DuckDB SQL for the parts of the model reports that don't depend on training."""

from tickerloom.queries.inputs_sql import BARS, MENTIONS, RETURNS

RANGE_CASES = f"""
WITH {BARS}
SELECT ticker, date, lead((high - low) / close) OVER w AS actual FROM bars WHERE close > 0 AND high >= low
WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY row_number() OVER w >= 20 AND date >= DATE '2024-10-01'
"""

BEHAVIOR_FEATURES = f"""
WITH {MENTIONS}, {RETURNS}
SELECT ticker, stddev_samp(change) * sqrt(252) AS volatility,
       (SELECT log10(1 + coalesce(avg(volume), 0)) FROM bars b WHERE b.ticker = r.ticker AND volume >= 0) AS log_volume,
       (SELECT log10(1 + count(*)) FROM mentions m WHERE m.ticker = r.ticker) AS log_posts
FROM returns r GROUP BY ticker HAVING count(change) >= 30
"""
