"""Reference SQL (DuckDB dialect) for reply matching, used as test oracles."""

MATCHED_CTE = r"""
ev AS (SELECT * FROM file_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
req AS (
  SELECT event_id, area, device_id, file_name, ts AS sent_at,
    lead(ts) OVER (PARTITION BY area, device_id, file_name ORDER BY ts, event_id) AS window_end,
    CASE WHEN file_name = 'HST0201.TXT' THEN 'LCU0301.TXT'
         WHEN file_name = 'DEV_SFD002.csv' THEN 'DEV_RFD100.csv'
         WHEN regexp_full_match(file_name, '[^/]+\.TXT') THEN regexp_replace(file_name, '\.TXT$', '.LCU')
         WHEN regexp_full_match(file_name, 'DEV_SF[^/]*\.csv')
           THEN regexp_replace(regexp_replace(file_name, '^DEV_SF', 'DEV_RF'), '\.csv$', '_ANS.csv')
    END AS reply_name
  FROM ev WHERE kind = 'sent'
),
app AS (
  SELECT r.*, (SELECT min(e.ts) FROM ev e WHERE e.kind = 'appeared' AND e.area = r.area
      AND e.device_id = r.device_id AND e.file_name = r.reply_name AND e.ts >= r.sent_at
      AND (r.window_end IS NULL OR e.ts < r.window_end)) AS appeared_at
  FROM req r
),
van AS (
  SELECT a.*, (SELECT min(e.ts) FROM ev e WHERE e.kind = 'vanished' AND e.area = a.area
      AND e.device_id = a.device_id AND e.file_name = a.reply_name AND e.ts > a.appeared_at
      AND (a.window_end IS NULL OR e.ts < a.window_end)) AS vanished_at
  FROM app a
),
matched AS (
  SELECT event_id, area, device_id, file_name, sent_at, appeared_at,
    CASE WHEN suffix(reply_name, '.LCU') THEN
      CASE WHEN appeared_at IS NOT NULL AND appeared_at <= sent_at + INTERVAL 30 SECONDS
           THEN vanished_at ELSE sent_at + INTERVAL 30 SECONDS END
      ELSE appeared_at END AS done_at,
    CASE WHEN suffix(reply_name, '.LCU') AND NOT (appeared_at IS NOT NULL
           AND appeared_at <= sent_at + INTERVAL 30 SECONDS) THEN 'assumed'
         WHEN (CASE WHEN suffix(reply_name, '.LCU') THEN vanished_at ELSE appeared_at END)
              IS NOT NULL THEN 'done'
         ELSE 'pending' END AS state
  FROM van
),
matched2 AS (
  SELECT *, CASE WHEN state <> 'pending' THEN (epoch_us(done_at) - epoch_us(sent_at)) / 1e6 END
    AS wait_seconds
  FROM matched
)"""

MATCH_REPLY_EVENTS_SQL = "WITH " + MATCHED_CTE + "\nSELECT * FROM matched2"

REPLY_WAIT_PERCENTILES_SQL = "WITH " + MATCHED_CTE + r"""
SELECT file_name, count(*) AS requests, quantile_disc(wait_seconds, 0.5) AS p50_wait,
  quantile_disc(wait_seconds, 0.95) AS p95_wait, max(wait_seconds) AS max_wait
FROM matched2 WHERE state = 'done' GROUP BY file_name"""
