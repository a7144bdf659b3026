"""Shared DuckDB common table expressions (CTEs) used to compose the report queries.

They favor readability and deliberately use different algorithms from the Spark implementation.
"""

POSTS = """
posts AS (
    SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

# Treats each distinct fetch as a separate post.
DISTINCT_FETCHES = "posts AS (SELECT DISTINCT * FROM forum_posts)"

# Requires `posts`. Defines `pieces` (tokens) and `mentions`, which includes all post columns.
MENTIONS_FROM_POSTS = r"""
symbols AS (SELECT DISTINCT symbol FROM listed_symbols WHERE symbol <> ''),
texts AS (
    SELECT id, fetched_at, part,
           string_split(regexp_replace(coalesce(text, ''), '(\r\n|[\n\r\x{85}\x{2028}\x{2029}])\z', ''), ' ') AS chunks
    FROM (SELECT id, fetched_at, 1 AS part, title AS text FROM posts
          UNION ALL SELECT id, fetched_at, 2, selftext FROM posts)
),
pieces AS (
    SELECT id, fetched_at, part, place, string_split(chunk, '$')[-1] AS piece, contains(chunk, '$') AS tagged
    FROM (SELECT id, fetched_at, part, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS place FROM texts)
),
mentions AS (
    SELECT *, created_utc::DATE AS day
    FROM (SELECT piece AS ticker, id, fetched_at, bool_or(part = 1) AS in_title, bool_or(part = 2) AS in_selftext
          FROM pieces JOIN symbols ON piece = symbol GROUP BY ALL)
    JOIN posts USING (id, fetched_at)
)"""

MENTIONS = f"{POSTS}, {MENTIONS_FROM_POSTS}"

# Requires `to_score(text)`. Defines `tones(text, label, score)`, the sentiment of each distinct text.
TEXT_SENTIMENT_SCORES = """
tones AS (
    SELECT text,
           CASE WHEN text = '' THEN 'Empty Text' WHEN p > q THEN 'Positive' WHEN q > p THEN 'Negative'
                ELSE 'Neutral' END AS label,
           CASE WHEN text = '' THEN NULL WHEN p + q = 0 THEN 100.0::DOUBLE
                ELSE floor(10000 * greatest(p, q) / (p + q) + 0.5) / 100 END AS score
    FROM (SELECT DISTINCT text, md5(text) AS digest FROM to_score)
    JOIN (SELECT digest, count(*) FILTER (polarity > 0) AS p, count(*) FILTER (polarity < 0) AS q
          FROM (SELECT md5(text) AS digest, unnest([NULL] || regexp_extract_all(text, '[A-Za-z]+')[1:512]) AS run
                FROM (SELECT DISTINCT text FROM to_score))
          LEFT JOIN sentiment_words ON word = lower(run) GROUP BY ALL) USING (digest)
)"""

# Requires `posts`. Defines `moods`, the title and body sentiment with one row per post.
POST_SENTIMENT_SCORES = f"""
to_score AS (SELECT unnest([coalesce(title, ''), coalesce(selftext, '')]) AS text FROM posts), {TEXT_SENTIMENT_SCORES},
moods AS (
    SELECT id, fetched_at, t.label AS title_label, t.score AS title_score,
           s.label AS selftext_label, s.score AS selftext_score
    FROM posts JOIN tones t ON t.text = coalesce(title, '') JOIN tones s ON s.text = coalesce(selftext, '')
)"""

SCORED_MENTIONS = f"{MENTIONS}, {POST_SENTIMENT_SCORES}, scored AS (SELECT * FROM mentions JOIN moods USING (id, fetched_at))"

# Defines `decoded`, the valid messages. Parses each payload recursively as hex, so it requires WITH RECURSIVE.
DECODED = """
walk(msg_partition, msg_offset, rest, strings) AS (
    SELECT msg_partition, msg_offset, substr(hex(msg_value), 11), []::VARCHAR[]
    FROM post_log WHERE octet_length(msg_value) >= 5 AND hex(msg_value) LIKE '00%'
    UNION ALL
    SELECT msg_partition, msg_offset, substr(rest, length(varint) + zigzag + 1),
           list_append(strings, try(decode(unhex(substr(rest, length(varint) + 1, zigzag)))))
    FROM (SELECT *, least(2e9, list_sum([(('0x' || substr(varint, 2 * i + 1, 2))::INT % 128) * pow(128, i)
                                         FOR i IN range(length(varint) // 2)]))::BIGINT AS zigzag
          FROM (SELECT *, regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS varint FROM walk WHERE len(strings) < 9))
    WHERE zigzag % 2 = 0 AND length(varint) + zigzag <= length(rest)
),
bodies AS (SELECT * FROM walk WHERE list_count(strings) = 9 AND rest = ''),
decoded AS (
    SELECT msg_partition, msg_offset, msg_time, ('0x' || substr(hex(msg_value), 3, 8))::BIGINT AS schema_id,
           strings[1] AS id, strings[2] AS title, strings[3] AS selftext, strings[4] AS score,
           strings[5] AS num_comments, strings[6] AS author, strings[7] AS created_utc, strings[8] AS url,
           strings[9] AS permalink
    FROM bodies JOIN post_log USING (msg_partition, msg_offset) WHERE strings[1] <> ''
)"""

# Requires `messages` with the same columns as `decoded`. Defines `typed`.
TYPED = r"""
typed AS (
    SELECT msg_partition, msg_offset, msg_time, id, title, selftext,
           CASE WHEN regexp_full_match(score, ' *[+-]?[0-9]+ *') THEN try_cast(score AS INT) END AS score,
           CASE WHEN regexp_full_match(num_comments, ' *[+-]?[0-9]+ *')
                THEN try_cast(num_comments AS INT) END AS num_comments,
           author, CASE WHEN seconds < 253402300800 THEN to_timestamp(seconds) END AS created_utc,
           url, permalink, string_split(permalink, '/')[3] AS subreddit
    FROM (SELECT *, CASE WHEN regexp_full_match(created_utc, ' *[0-9]+(\.[0-9]+)? *')
                         THEN try_cast(split_part(created_utc, '.', 1) AS BIGINT) END AS seconds FROM messages)
)"""

# Requires `messages`. Defines `posts`, `mentions` and `moods` from the latest message per post id.
POSTS_FROM_MESSAGES = f"""{TYPED},
posts AS (
    SELECT *, msg_time AS fetched_at FROM typed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, msg_offset DESC, msg_partition DESC) = 1
), {MENTIONS_FROM_POSTS}, {POST_SENTIMENT_SCORES}"""

CLEAN_FETCHES = """
clean_fetches AS (
    SELECT DISTINCT ticker, date, if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
           if(isfinite(volume), volume, NULL) AS volume, fetched_at
    FROM price_bars
)"""

LATEST_BAR = (
    "QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1"
)

BARS = f"{CLEAN_FETCHES}, bars AS (SELECT * FROM clean_fetches {LATEST_BAR})"

LAST_YEAR_BARS = f"""{CLEAN_FETCHES},
bars AS (
    SELECT * FROM clean_fetches WHERE date >= (SELECT max(date) - INTERVAL 12 MONTH FROM price_bars) {LATEST_BAR}
)"""

# Requires `bars`.
SERIES = """
series AS (
    SELECT c.ticker, c.date, open, high, low, close, volume, b.date AS source_date
    FROM (SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM bars GROUP BY ticker) c
    ASOF JOIN bars b ON c.ticker = b.ticker AND c.date >= b.date
    WHERE isodow(c.date) <= 5
)"""

# Requires `bars`. Defines `computed` for every series row and `indicators` for series with enough history.
# Each exponential moving average is computed in closed form, as a weighted sum over all rows to date.
INDICATORS = f"""{SERIES},
closes AS (
    SELECT ticker, date, close, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS rise,
           CASE WHEN row_number() OVER w > 1 THEN greatest(
               abs(coalesce(high, close) - coalesce(low, close)),
               abs(coalesce(high, close) - lag(close) OVER w), abs(coalesce(low, close) - lag(close) OVER w)
           ) END AS true_range,
           list(close) OVER (w ROWS 19 PRECEDING) AS recent
    FROM series WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
averages AS (
    SELECT a.ticker, a.i, n,
           sum(b.close * if(b.i < n, pow(1 - 2 / (n + 1), a.i - n + 1) / n,
                            2 / (n + 1) * pow(1 - 2 / (n + 1), a.i - b.i))) AS average
    FROM closes a JOIN closes b ON a.ticker = b.ticker AND b.i <= a.i
    JOIN (VALUES (12), (21), (26), (50), (200)) lengths(n) ON a.i >= n - 1
    GROUP BY ALL
),
emas AS (
    SELECT ticker, i, max(average) FILTER (n = 12) - max(average) FILTER (n = 26) AS macd,
           max(average) FILTER (n = 21) AS ema_21, max(average) FILTER (n = 50) AS ema_50,
           max(average) FILTER (n = 200) AS ema_200
    FROM averages GROUP BY ticker, i
),
signal_lines AS (
    SELECT a.ticker, a.i, sum(b.macd * if(b.i <= 33, pow(0.8, a.i - 33) / 9, 0.2 * pow(0.8, a.i - b.i))) AS macd_signal
    FROM emas a JOIN emas b ON a.ticker = b.ticker AND b.i <= a.i WHERE a.i >= 33 GROUP BY ALL
),
wilder AS (
    SELECT ticker, i, 100 * sum(weight * greatest(rise, 0)) / nullif(sum(weight * abs(rise)), 0) AS rsi,
           sum(weight * true_range) / sum(weight) AS atr
    FROM (SELECT a.ticker, a.i, b.rise, b.true_range, pow(13 / 14, a.i - b.i) AS weight
          FROM closes a JOIN closes b ON a.ticker = b.ticker AND b.i BETWEEN 1 AND a.i WHERE a.i >= 14)
    GROUP BY ticker, i
),
computed AS (
    SELECT s.*, rsi, macd, macd_signal, macd - macd_signal AS macd_hist, ema_21, ema_50, ema_200, true_range, atr,
           if(i >= 19, list_avg(recent), NULL) AS bb_mid,
           bb_mid - 2 * list_stddev_pop(recent) AS bb_lower, bb_mid + 2 * list_stddev_pop(recent) AS bb_upper
    FROM series s LEFT JOIN closes USING (ticker, date) LEFT JOIN emas USING (ticker, i)
    LEFT JOIN signal_lines USING (ticker, i) LEFT JOIN wilder USING (ticker, i)
),
indicators AS (
    SELECT ticker, date, open, high, low, close, volume, rsi, macd_hist, ema_21, ema_50, ema_200, atr,
           bb_lower, bb_mid, bb_upper
    FROM computed QUALIFY count(*) OVER (PARTITION BY ticker) >= 34
)"""

RETURNS = f"""{BARS},
returns AS (
    SELECT ticker, date, close, close / lag(close) OVER w - 1 AS change, max(close) OVER w AS peak,
           row_number() OVER w AS n
    FROM bars WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
)"""

# Defines `routes`. DuckDB's parser accepts NaN, Infinity and trailing commas, which are invalid JSON.
ROUTES = r"""
answers AS (
    SELECT *, CASE WHEN json_valid(info) AND NOT regexp_matches(
                       regexp_replace(info, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                   THEN if(json_type(info) = 'OBJECT', info, NULL) END AS body
    FROM (SELECT DISTINCT * FROM ticker_profiles)
),
kinds AS (
    SELECT *, CASE json_extract(body, '$.quoteType')::VARCHAR WHEN '"EQUITY"' THEN 'stock'
         WHEN '"ETF"' THEN 'etf' END AS kind
    FROM answers
),
entries AS (
    SELECT fetch_id, e.key, e.value, e.type FROM kinds, json_each(body) e
    WHERE NOT list_contains(if(kind = 'stock', ['companyOfficers', 'address2', 'fax'], ['phone', 'trailingPegRatio']),
                            e.key)
),
repeated_keys AS (
    SELECT fetch_id FROM kinds, json_tree(body) t WHERE t.key IS NOT NULL
    GROUP BY fetch_id, t.parent, t.key HAVING count(*) > 1
),
reasons AS (
    SELECT fetch_id, symbol, fetched_at, kind,
           CASE WHEN info IS NULL THEN 'no_answer'
                WHEN body IS NULL OR fetch_id IN (FROM repeated_keys) THEN 'malformed'
                WHEN kind IS NULL THEN 'other_type'
                WHEN fetch_id IN (SELECT fetch_id FROM entries WHERE type IN ('ARRAY', 'OBJECT')) THEN 'nested_value'
           END AS reason
    FROM kinds
),
routes AS (SELECT * EXCLUDE (kind), if(reason IS NULL, kind, 'rejected') AS route FROM reasons)"""

# Defines `fields` and `stored`, which holds the latest field values per symbol.
FIELDS = f"""{ROUTES},
fields AS (
    SELECT fetch_id, if(kind = 'stock' AND key = '52WeekChange', 'WeekChange52', key) AS field, symbol, kind,
           fetched_at,
           CASE WHEN type = 'BOOLEAN' THEN (value::VARCHAR = 'true')::INT::DOUBLE
                WHEN is_epoch OR NOT isfinite(number) THEN NULL
                ELSE coalesce(round(try_cast(value::VARCHAR AS DECIMAL(38, 18)), 3)::VARCHAR::DOUBLE, number)
           END AS num_value,
           CASE WHEN type = 'VARCHAR' THEN nullif(value ->> '$', 'Infinity') END AS text_value,
           CASE WHEN is_epoch AND number BETWEEN -62135596800 AND 253402300799
                THEN DATE '1970-01-01' + floor(number / 86400)::INT END AS date_value
    FROM (SELECT *, route AS kind,
                 if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value::VARCHAR AS DOUBLE), NULL) AS number,
                 key = 'exDividendDate' AND number = floor(number) AS is_epoch
          FROM entries JOIN routes USING (fetch_id) WHERE reason IS NULL AND key <> 'symbol')
    QUALIFY row_number() OVER (PARTITION BY fetch_id, field ORDER BY key) = 1
),
stored AS (
    SELECT * FROM fields
    WHERE kind = 'stock' OR num_value IS NOT NULL OR text_value IS NOT NULL OR date_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, symbol, field ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

# Requires `stored`.
FACTS = """
facts AS (
    SELECT symbol, kind, field, ordinal, label, if(grouped, NULL, rounded::VARCHAR::DOUBLE) AS num_value,
           CASE WHEN text_value IS NOT NULL THEN text_value
                WHEN date_value IS NOT NULL THEN strftime(date_value, '%d/%m/%Y')
                WHEN grouped THEN coalesce(format('{:,}', trunc(rounded)::HUGEINT), '') END AS shown
    FROM (SELECT *, round(num_value::VARCHAR::DECIMAL(38, 3), 2) AS rounded,
                 list_contains(if(kind = 'stock',
                     ['fullTimeEmployees', 'averageDailyVolume10Day', 'marketCap', 'sharesOutstanding', 'sharesShort'],
                     ['averageDailyVolume10Day', 'averageVolume', 'totalAssets']), field) AS grouped
          FROM (SELECT DISTINCT kind, symbol FROM stored) JOIN fact_labels USING (kind)
          LEFT JOIN stored USING (kind, symbol, field))
)"""

# Requires `stored`.
SUMMARIES = """
summaries AS (
    SELECT symbol, kind, max(text_value) FILTER (field = 'shortName') AS short_name,
           max(text_value) FILTER (field = 'industry' AND kind = 'stock') AS industry,
           max(text_value) FILTER (field = 'sector' AND kind = 'stock') AS sector,
           max(text_value) FILTER (field = 'website' AND kind = 'stock') AS website,
           max(text_value) FILTER (field = 'legalType' AND kind = 'etf') AS legal_type,
           max(text_value) FILTER (field = 'fundFamily' AND kind = 'etf') AS fund_family,
           max(text_value) FILTER (field = 'category' AND kind = 'etf') AS category,
           max(text_value) FILTER (field = 'longBusinessSummary') AS summary
    FROM stored WHERE kind = 'stock' OR symbol NOT IN (SELECT symbol FROM stored WHERE kind = 'stock')
    GROUP BY symbol, kind
)"""

FIRST_LOAD_FILTER = "fetched_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'"
