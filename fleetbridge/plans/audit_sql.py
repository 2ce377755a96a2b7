"""Reference SQL (DuckDB dialect) for the log, archive and retention jobs (test oracles)."""

AUDIT_EVENTS_CTE = r"""
al AS (
  SELECT *, string_split(line, '^') AS p,
    try_strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 8), '%Y%m%d') AS d
  FROM audit_lines QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
),
al2 AS (
  SELECT *, len(p) >= 5 AND regexp_full_match(p[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AS is_record
  FROM al
),
al3 AS (
  SELECT file_path, line_no, line, is_record,
    CASE WHEN is_record THEN d + to_seconds(CAST(substr(p[1],1,2) AS INT)*3600
      + CAST(substr(p[1],4,2) AS INT)*60 + CAST(substr(p[1],7,2) AS INT)) END AS rec_ts,
    CASE WHEN is_record THEN p[2] END AS rec_area,
    CASE WHEN is_record THEN p[3] END AS rec_device,
    CASE WHEN is_record THEN p[4] END AS rec_step,
    CASE WHEN is_record THEN array_to_string(p[5:], '^') END AS rec_message,
    CASE WHEN is_record THEN line_no END AS rec_line
  FROM al2
),
al4 AS (
  SELECT *, max(rec_line) OVER (PARTITION BY file_path ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner_line
  FROM al3
),
events AS (
  SELECT a.file_path, a.line_no, timezone('UTC', o.rec_ts) AS log_ts, o.rec_area AS area,
    o.rec_device AS device_id, o.rec_step AS step,
    CASE WHEN a.is_record THEN a.rec_message ELSE a.line END AS message,
    NOT a.is_record AS is_continuation
  FROM al4 a LEFT JOIN al3 o ON o.file_path = a.file_path AND o.line_no = a.owner_line
)"""

LOAD_AUDIT_LOGS_SQL = "WITH " + AUDIT_EVENTS_CTE + "\nSELECT * FROM events"

EXCHANGE_STATS_BY_DEVICE_SQL = "WITH " + AUDIT_EVENTS_CTE + r""",
m AS (
  SELECT area, device_id,
    CASE WHEN starts_with(message, 'pending commands: ') THEN 'pending_commands'
         WHEN starts_with(message, 'rows exported: ') THEN 'exported_rows'
         WHEN starts_with(message, 'applied rows: ') THEN 'applied_rows'
         WHEN starts_with(message, 'wait seconds: ') THEN 'wait_seconds' END AS metric,
    regexp_extract(message, '^(pending commands: |rows exported: |applied rows: |wait seconds: )([0-9]+)', 2) AS n
  FROM events WHERE NOT is_continuation
)
SELECT area, device_id, metric, count(*) AS events, sum(CAST(n AS BIGINT)) AS total,
  max(CAST(n AS BIGINT)) AS peak
FROM m WHERE metric IS NOT NULL AND n <> '' GROUP BY ALL"""

AUDIT_STEP_ERROR_SUMMARY_SQL = "WITH " + AUDIT_EVENTS_CTE + r"""
SELECT step, CAST(log_ts AS DATE) AS log_date, count(*) AS lines,
  count(*) FILTER (WHERE starts_with(message, 'ERROR')) AS errors,
  count(DISTINCT (area, device_id)) AS devices
FROM events WHERE NOT is_continuation GROUP BY ALL"""

LOG_MESSAGE_TEMPLATES_SQL = "WITH " + AUDIT_EVENTS_CTE + r""",
m AS (SELECT row_number() OVER () AS id, * FROM events WHERE NOT is_continuation),
w AS (
  SELECT id, unnest(string_split(message, ' ')) AS word,
    generate_subscripts(string_split(message, ' '), 1) AS place FROM m
),
c AS (
  SELECT id, place, CASE WHEN count(*) OVER (PARTITION BY place, word) >= 0.02 * (SELECT count(*) FROM m)
    THEN word END AS word FROM w
),
t AS (
  SELECT id, string_agg(coalesce(word, '<*>'), ' ' ORDER BY place) AS template
  FROM (SELECT *, lag(word) OVER (PARTITION BY id ORDER BY place) AS before FROM c)
  WHERE word IS NOT NULL OR place = 1 OR before IS NOT NULL GROUP BY id
)
SELECT template, count(*) AS messages, count(DISTINCT (area, device_id)) AS devices,
  min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM m JOIN t USING (id) GROUP BY template"""

EXPIRE_RETAINED_FILES_SQL = r"""
WITH f AS (
  SELECT file_path, 'landed' AS kind, min(landed_at) AS file_ts FROM landed_lines GROUP BY ALL
  UNION ALL
  SELECT DISTINCT file_path, 'log',
    timezone('UTC', try_strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 8), '%Y%m%d'))
  FROM audit_lines
)
SELECT file_path, kind, split_part(file_path, '/', 2) AS area,
  split_part(file_path, '/', 3) AS device_id, file_ts,
  file_ts <= TIMESTAMPTZ '2024-03-28 00:00:00+00' AS expired
FROM f"""

ARCHIVE_EXCHANGED_FILES_SQL = r"""
WITH l AS (
  SELECT * FROM landed_lines WHERE NOT suffix(file_path, '.tmp')
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
), f AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) AS line_count,
    string_agg(line || chr(10), '' ORDER BY line_no) AS content
  FROM l GROUP BY file_path
), n AS (
  SELECT *, array_to_string(string_split(regexp_extract(file_path, '[^/]*$'), '_')[3:], '_')
    AS name
  FROM f
)
SELECT file_path, split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
  'received' AS direction, name, strftime(timezone('UTC', landed_at), '%Y%m%d%H%M%S') || name
    AS archive_name,
  CAST(timezone('UTC', landed_at) AS DATE) AS archive_date, line_count,
  CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes, sha256(content) AS sha256
FROM n"""

ARCHIVE_WITHOUT_REPEATS_SQL = r"""
WITH l AS (
  SELECT * FROM landed_lines WHERE NOT suffix(file_path, '.tmp')
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
), p AS (
  SELECT *, coalesce(sum(CASE WHEN prefix(sha256(line), '0') THEN 1 ELSE 0 END) OVER (
    PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS place FROM l
), c AS (
  SELECT file_path, place, min(landed_at) AS landed_at, string_agg(line || chr(10), '' ORDER BY line_no) AS text
  FROM p GROUP BY file_path, place
), n AS (
  SELECT *, octet_length(encode(text)) AS bytes,
    row_number() OVER (PARTITION BY text ORDER BY landed_at, file_path, place) = 1 AS new FROM c
)
SELECT file_path, CAST(sum(bytes) AS BIGINT) AS size_bytes, count(*) AS chunks,
  count(*) FILTER (WHERE new) AS new_chunks, CAST(coalesce(sum(bytes) FILTER (WHERE new), 0) AS BIGINT) AS new_bytes,
  sha256(string_agg(text, '' ORDER BY place)) AS restored_sha256
FROM n GROUP BY file_path"""
