"""DuckDB SQL queries for the topic reports."""

from tickerloom.queries.inputs_sql import DECODED, TYPED

TOPIC_DECODE = f"WITH RECURSIVE {DECODED} SELECT * FROM decoded"

TOPIC_QUARANTINE = f"""
WITH RECURSIVE {DECODED}
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN octet_length(msg_value) < 5 THEN 'short_frame'
            WHEN hex(msg_value) NOT LIKE '00%' THEN 'bad_magic' WHEN strings IS NULL THEN 'bad_body'
            ELSE 'no_id' END AS reason,
       octet_length(msg_value)::INT AS value_bytes
FROM post_log LEFT JOIN bodies USING (msg_partition, msg_offset)
WHERE coalesce(strings[1], '') = ''
"""

POSTS_TYPED = f"WITH RECURSIVE {DECODED}, messages AS (FROM decoded), {TYPED} SELECT * EXCLUDE (msg_time) FROM typed"

TOPIC_SCAN_FROM_OFFSET = """
SELECT msg_partition, msg_offset,
       min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00')
           OVER (PARTITION BY msg_partition) AS start_offset,
       msg_time, msg_key, msg_value
FROM post_log QUALIFY msg_offset >= start_offset
"""

TOPIC_DELIVERY_SUMMARY = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (msg_key IS NULL) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
       max(same_key) AS top_key_messages, count(*) FILTER (msg_time < newest) AS out_of_order
FROM (SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS same_key,
             max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest FROM post_log)
GROUP BY msg_partition
"""

TOPIC_REDELIVERIES = f"""
WITH RECURSIVE {DECODED}
SELECT id, count(*) AS messages, count(DISTINCT content) AS versions, count(DISTINCT msg_partition) AS partitions,
       min(msg_time) AS first_time, max(msg_time) AS last_time,
       count(DISTINCT content) FILTER (msg_time = newest) > 1 AS ambiguous
FROM (SELECT *, [title, selftext, score, num_comments, author, created_utc, url, permalink] AS content,
             max(msg_time) OVER (PARTITION BY id) AS newest FROM decoded)
GROUP BY id HAVING count(*) >= 2
"""

SCHEMA_LATEST_VERSION = """
SELECT subject, version, schema_id, schema_text, count(*) OVER (PARTITION BY subject) AS versions
FROM schema_versions QUALIFY version = max(version) OVER (PARTITION BY subject)
"""

TOPIC_SCHEMA_USAGE = """
WITH registered AS (SELECT * FROM schema_versions WHERE subject = 'post_log-value'),
used AS (
    SELECT ('0x' || substr(hex(msg_value), 3, 8))::BIGINT AS schema_id, count(*) AS messages,
           min(msg_time) AS first_time, max(msg_time) AS last_time
    FROM post_log WHERE octet_length(msg_value) >= 5 AND hex(msg_value) LIKE '00%' GROUP BY 1
)
SELECT *, CASE WHEN version IS NULL THEN 'unknown' WHEN version = (SELECT max(version) FROM registered) THEN 'current'
               ELSE 'outdated' END AS status
FROM used LEFT JOIN (SELECT schema_id, max(version) AS version FROM registered GROUP BY 1) USING (schema_id)
"""
