"""DuckDB SQL for the co-mention network reports."""

from tickerloom.queries.inputs_sql import MENTIONS, RETURNS

_PAIRS = f"""{MENTIONS},
counted AS (SELECT ticker, id, count(*) OVER (PARTITION BY ticker) AS n FROM mentions),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together, a.n AS posts_a, b.n AS posts_b
    FROM counted a JOIN counted b ON a.id = b.id AND a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 3
)"""

TICKER_CO_MENTIONS = f"""
WITH {_PAIRS}
SELECT *, together / (posts_a + posts_b - together) AS jaccard,
       together * (SELECT count(DISTINCT id) FROM mentions) / (posts_a * posts_b) AS lift
FROM pairs
"""

COMENTION_RETURN_CORRELATION = f"""
WITH {_PAIRS}, {RETURNS}
SELECT ticker_a, ticker_b, together, count(*) AS days,
       if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change),
          NULL) AS correlation
FROM pairs JOIN returns a ON a.ticker = ticker_a JOIN returns b ON b.ticker = ticker_b AND b.date = a.date
WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 30
"""

TICKER_COMMUNITIES = f"""
WITH RECURSIVE {_PAIRS},
edges AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM pairs WHERE 20 * together >= posts_a + posts_b - together
),
reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM mentions
    UNION SELECT r.ticker, e.other FROM reach r JOIN edges e ON e.ticker = r.reached
)
SELECT ticker, min(reached) AS community, count(*) AS members,
       (SELECT count(*) FROM edges e WHERE e.ticker = reach.ticker) AS links
FROM reach GROUP BY ticker
"""
