"""Reference SQL (DuckDB dialect) for the command-queue jobs, used as test oracles."""

from fleetbridge.plans.ingest_sql import WITH_CONSOLIDATED
from fleetbridge.plans.replies_sql import MATCHED_CTE

REGISTRATION_CTE = r"""
reg AS (
  SELECT area, device_id, address, dialect, profile, coalesce(version, 1) AS version
  FROM devices
  QUALIFY row_number() OVER (PARTITION BY area, device_id ORDER BY seq) = 1
)"""

CLASSED_CTE = r"""
classed AS (
  SELECT *, CASE order_type WHEN '20' THEN 1 WHEN '120' THEN 2
    WHEN '111' THEN 3 WHEN '112' THEN 3 WHEN '113' THEN 3 WHEN '114' THEN 3 WHEN '115' THEN 3
    WHEN '10' THEN 4 WHEN '11' THEN 5 WHEN '12' THEN 5 WHEN '13' THEN 5 WHEN '14' THEN 5
    WHEN '15' THEN 6 WHEN '21' THEN 7 END AS class
  FROM commands WHERE status = 1
),
passed AS (
  SELECT *, CASE WHEN class IS NOT NULL THEN row_number() OVER (
    PARTITION BY area, device_id, class ORDER BY seq) END AS pass_no
  FROM classed
),
ranked AS (
  SELECT command_id, area, device_id, order_type, CAST(class AS INTEGER) AS class,
    CAST(pass_no AS INTEGER) AS pass_no,
    CAST(CASE WHEN class IS NOT NULL THEN row_number() OVER (
      PARTITION BY area, device_id, class IS NULL ORDER BY pass_no, class) END AS INTEGER) AS rank,
    seq, order_no
  FROM passed
)"""

# Files per (dialect, profile, order type): the routing table as rows.
ROUTES_CTE = r"""
route AS (
  SELECT * FROM (VALUES
    ('terminated', NULL, '11', 1, 'HST0021.TXT', 'HST0021.LCU'),
    ('terminated', NULL, '12', 1, 'HST0022.TXT', 'HST0022.LCU'),
    ('terminated', NULL, '13', 1, 'HST0029.TXT', 'HST0029.LCU'),
    ('terminated', NULL, '14', 1, 'HST0031.TXT', 'HST0031.LCU'),
    ('terminated', NULL, '14', 2, 'HST0033.TXT', 'HST0033.LCU'),
    ('terminated', NULL, '14', 3, 'HST0032.TXT', 'HST0032.LCU'),
    ('terminated', NULL, '14', 4, 'HST0030.TXT', 'HST0030.LCU'),
    ('terminated', 'lite', '14', 5, 'HST0027.TXT', 'HST0027.LCU'),
    ('terminated', NULL, '15', 1, 'HST0023.TXT', 'HST0023.LCU'),
    ('terminated', NULL, '111', 1, 'HST0121.TXT', NULL),
    ('terminated', NULL, '112', 1, 'HST0122.TXT', NULL),
    ('terminated', NULL, '113', 1, 'HST0129.TXT', NULL),
    ('terminated', NULL, '114', 1, 'HST0133.TXT', NULL),
    ('terminated', NULL, '115', 1, 'HST0123.TXT', NULL),
    ('terminated', NULL, '120', 1, 'HST0125.TXT', NULL),
    ('terminated', NULL, '20', 1, 'HST0201.TXT', 'LCU0301.TXT'),
    ('bom', NULL, '11', 1, 'DEV_SFM001.csv', 'DEV_RFM001_ANS.csv'),
    ('bom', NULL, '111', 1, 'DEV_SFM001.csv', 'DEV_RFM001_ANS.csv'),
    ('bom', NULL, '12', 1, 'DEV_SFM002.csv', 'DEV_RFM002_ANS.csv'),
    ('bom', NULL, '112', 1, 'DEV_SFM002.csv', 'DEV_RFM002_ANS.csv'),
    ('bom', NULL, '13', 1, 'DEV_SFM005.csv', 'DEV_RFM005_ANS.csv'),
    ('bom', NULL, '113', 1, 'DEV_SFM005.csv', 'DEV_RFM005_ANS.csv'),
    ('bom', NULL, '114', 1, 'DEV_SFM007.csv', 'DEV_RFM007_ANS.csv'),
    ('bom', NULL, '14', 1, 'DEV_SFM006.csv', 'DEV_RFM006_ANS.csv'),
    ('bom', NULL, '14', 2, 'DEV_SFM007.csv', 'DEV_RFM007_ANS.csv'),
    ('bom', NULL, '14', 3, 'DEV_SFM008.csv', 'DEV_RFM008_ANS.csv'),
    ('bom', NULL, '14', 4, 'DEV_SFM009.csv', 'DEV_RFM009_ANS.csv'),
    ('bom', NULL, '15', 1, 'DEV_SFD001.csv', 'DEV_RFD001_ANS.csv'),
    ('bom', NULL, '115', 1, 'DEV_SFD001.csv', 'DEV_RFD001_ANS.csv'),
    ('bom', NULL, '120', 1, 'DEV_SFD003.csv', 'DEV_RFD003_ANS.csv'),
    ('bom', NULL, '20', 1, 'DEV_SFD002.csv', 'DEV_RFD100.csv')
  ) AS r(dialect, profile, order_type, step_no, file_name, reply_name)
),
forced AS (
  SELECT * FROM (VALUES
    ('terminated', 1, 'HST0124.TXT', NULL),
    ('terminated', 2, 'HST0201.TXT', 'LCU0301.TXT'),
    ('bom', 1, 'DEV_SFD002.csv', 'DEV_RFD100.csv')
  ) AS f(dialect, step_no, file_name, reply_name)
)"""

RANK_COMMAND_BACKLOG_SQL = "WITH " + CLASSED_CTE + r"""
SELECT command_id, area, device_id, order_type, class, pass_no, rank FROM ranked"""

ROUTE_COMMAND_FILES_SQL = "WITH " + REGISTRATION_CTE + "," + ROUTES_CTE + r"""
SELECT c.command_id, c.area, c.device_id, CAST(r.step_no AS INTEGER) AS step_no,
  r.file_name, r.reply_name
FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
JOIN route r ON r.dialect = g.dialect AND r.order_type = c.order_type
  AND (r.profile IS NULL OR r.profile = g.profile)
WHERE c.status = 1"""

PLAN_DISPATCH_BACKLOG_SQL = ("WITH " + REGISTRATION_CTE + "," + CLASSED_CTE + ","
                             + ROUTES_CTE + r""",
steps AS (
  SELECT k.area, k.device_id, k.rank, k.command_id, k.order_type, '0' AS force, 2 AS phase,
    r.step_no, r.file_name, r.reply_name
  FROM ranked k JOIN reg g ON g.area = k.area AND g.device_id = k.device_id
  JOIN route r ON r.dialect = g.dialect AND r.order_type = k.order_type
    AND (r.profile IS NULL OR r.profile = g.profile)
  WHERE k.rank IS NOT NULL
  UNION ALL
  SELECT k.area, k.device_id, k.rank, k.command_id, '20', '1', 1, f.step_no, f.file_name,
    f.reply_name
  FROM ranked k JOIN reg g ON g.area = k.area AND g.device_id = k.device_id
  JOIN forced f ON f.dialect = g.dialect
  WHERE k.rank IS NOT NULL AND k.order_type = '120' AND g.profile <> 'lite'
)
SELECT area, device_id, rank,
  CAST(row_number() OVER (PARTITION BY area, device_id, rank ORDER BY phase, step_no) AS INTEGER)
    AS pos,
  command_id, order_type, force, file_name, reply_name
FROM steps""")

COALESCE_PENDING_COMMANDS_SQL = r"""
SELECT area, device_id, order_no, order_type, min(seq) AS first_seq, count(*) AS commands,
  list_sort(list(command_id)) AS command_ids
FROM commands WHERE status = 1 GROUP BY area, device_id, order_no, order_type"""

INJECT_MANUAL_COMMAND_SQL = r"""
WITH mine AS (
  SELECT * FROM commands WHERE status = 1 AND area = 'A07' AND device_id = 'D0007'
), batch AS (
  SELECT order_no FROM workspace WHERE area = 'A07' AND device_id = 'D0007'
  ORDER BY ws_id LIMIT 1
)
SELECT area, device_id, seq, command_id, order_no, order_type, false AS manual,
  [command_id] AS covered
FROM mine
UNION ALL
SELECT 'A07', 'D0007', coalesce((SELECT max(seq) FROM mine) + 1, 1), NULL,
  coalesce((SELECT order_no FROM batch), ''), '20', true, CAST([] AS BIGINT[])"""

RESOLVE_DEVICE_ADDRESSES_SQL = "WITH " + REGISTRATION_CTE + r"""
SELECT c.area, c.device_id, g.area IS NOT NULL AS registered, g.address, g.dialect,
  g.profile, CAST(g.version AS INTEGER) AS version
FROM (SELECT DISTINCT area, device_id FROM commands) c
LEFT JOIN reg g ON g.area = c.area AND g.device_id = c.device_id"""

CURRENT_DEVICE_BATCH_SQL = r"""
WITH batch AS (
  SELECT area, device_id, order_no FROM workspace
  QUALIFY row_number() OVER (PARTITION BY area, device_id ORDER BY ws_id) = 1
)
SELECT c.area, c.device_id, coalesce(b.order_no, '') AS order_no
FROM (SELECT DISTINCT area, device_id FROM commands) c
LEFT JOIN batch b ON b.area = c.area AND b.device_id = c.device_id"""

DEVICE_COMMAND_LOOKUP_SQL = r"""
SELECT command_id, seq, order_no, order_type, created_at FROM commands
WHERE area = 'A07' AND device_id = 'D0007' AND status = 1"""

CONTROL_REQUEST_FILES_SQL = "WITH " + REGISTRATION_CTE + r"""
SELECT c.command_id, c.area, c.device_id,
  CASE c.order_type WHEN '111' THEN 'HST0121.TXT' WHEN '112' THEN 'HST0122.TXT'
    WHEN '113' THEN 'HST0129.TXT' WHEN '114' THEN 'HST0133.TXT' WHEN '115' THEN 'HST0123.TXT'
    WHEN '20' THEN 'HST0201.TXT' END AS file_name,
  CASE WHEN c.order_type = '20' OR g.profile = 'lite' THEN '' ELSE 'CS' END AS body,
  CASE WHEN c.order_type = '20' THEN 'LCU0301.TXT' END AS expected_reply
FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
WHERE c.status = 1 AND g.dialect = 'terminated'
  AND c.order_type IN ('111', '112', '113', '114', '115', '20')"""

PURGE_DEVICE_ACTUALS_SQL = "WITH " + REGISTRATION_CTE + r""",
steps AS (
  SELECT c.command_id, c.area, c.device_id, s.*
  FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
  JOIN (VALUES
    ('terminated', false, 1, '20', '1', 'HST0124.TXT', false),
    ('terminated', false, 2, '20', '1', 'HST0201.TXT', false),
    ('terminated', false, 3, '120', '0', 'HST0125.TXT', true),
    ('terminated', true, 1, '120', '0', 'HST0125.TXT', true),
    ('bom', false, 1, '20', '1', 'DEV_SFD002.csv', false),
    ('bom', false, 2, '120', '0', 'DEV_SFD003.csv', true),
    ('bom', true, 1, '120', '0', 'DEV_SFD003.csv', true)
  ) AS s(dialect, lite, pos, step_type, force, file_name, settles)
    ON s.dialect = g.dialect AND s.lite = (g.profile = 'lite')
  WHERE c.status = 1 AND c.order_type = '120'
)
SELECT command_id, area, device_id, CAST(pos AS INTEGER) AS pos, step_type, force, file_name,
  settles FROM steps"""

COMMAND_TURNAROUND_SQL = r"""
SELECT order_type, status, count(*) AS commands, avg(s) AS avg_seconds, max(s) AS max_seconds,
  quantile_disc(s, 0.5) AS p50_seconds, quantile_disc(s, 0.95) AS p95_seconds
FROM (SELECT *, (epoch_us(settled_at) - epoch_us(created_at)) / 1e6 AS s FROM commands
      WHERE status IN (2, 3) AND settled_at IS NOT NULL)
GROUP BY order_type, status"""

COMMAND_FAILURE_RATES_SQL = r"""
SELECT area, device_id, order_type, count(*) AS settled,
  count(*) FILTER (WHERE status = 3) AS failed,
  count(*) FILTER (WHERE status = 3) / count(*) AS failure_rate
FROM commands WHERE status IN (2, 3) GROUP BY ALL"""

STUCK_PENDING_COMMANDS_SQL = r"""
SELECT area, device_id, count(*) AS stuck, min(created_at) AS oldest_created_at,
  arg_min(command_id, (created_at, seq)) AS oldest_command_id
FROM commands
WHERE status = 1 AND created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOURS
GROUP BY ALL"""

REGISTRY_CONFLICTS_SQL = r"""
SELECT area, device_id, count(*) AS registrations, count(DISTINCT address) AS addresses,
  arg_min(address, seq) AS first_address, arg_max(address, seq) AS last_address
FROM devices GROUP BY ALL HAVING count(*) > 1"""

UNREGISTERED_DEVICE_ACTIVITY_SQL = r"""
WITH c AS (SELECT area, device_id, count(*) AS n FROM commands GROUP BY ALL),
f AS (SELECT area, device_id, count(DISTINCT event_id) AS n FROM file_events GROUP BY ALL),
l AS (SELECT split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
        count(DISTINCT file_path) AS n FROM landed_lines GROUP BY ALL),
b AS (SELECT area, device_id, count(DISTINCT event_id) AS n FROM batch_events GROUP BY ALL),
d AS (SELECT area, device_id FROM c UNION SELECT area, device_id FROM f
      UNION SELECT area, device_id FROM l UNION SELECT area, device_id FROM b)
SELECT d.area, d.device_id, coalesce(c.n, 0) AS commands, coalesce(f.n, 0) AS file_events,
  coalesce(l.n, 0) AS landed_files, coalesce(b.n, 0) AS batch_events
FROM d
LEFT JOIN c ON c.area = d.area AND c.device_id = d.device_id
LEFT JOIN f ON f.area = d.area AND f.device_id = d.device_id
LEFT JOIN l ON l.area = d.area AND l.device_id = d.device_id
LEFT JOIN b ON b.area = d.area AND b.device_id = d.device_id
WHERE NOT EXISTS (SELECT 1 FROM devices v WHERE v.area = d.area AND v.device_id = d.device_id)"""

DEVICE_LAST_CONTACT_SQL = r"""
WITH d AS (SELECT DISTINCT area, device_id FROM devices),
l AS (SELECT split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
        max(landed_at) AS t FROM landed_lines GROUP BY ALL),
f AS (SELECT area, device_id, max(ts) AS t FROM file_events GROUP BY ALL),
c AS (SELECT area, device_id, max(created_at) AS t FROM commands GROUP BY ALL),
j AS (
  SELECT d.area, d.device_id, l.t AS last_landed_at, f.t AS last_event_at,
    c.t AS last_command_at, greatest(l.t, f.t, c.t) AS last_contact
  FROM d
  LEFT JOIN l ON l.area = d.area AND l.device_id = d.device_id
  LEFT JOIN f ON f.area = d.area AND f.device_id = d.device_id
  LEFT JOIN c ON c.area = d.area AND c.device_id = d.device_id
)
SELECT *, (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(last_contact)) / 3.6e9
  AS silent_hours
FROM j"""

DEVICE_HEALTH_SCORECARD_SQL = (WITH_CONSOLIDATED + "," + MATCHED_CTE + "," + REGISTRATION_CTE
                               + r""",
cm AS (
  SELECT area, device_id, count(*) FILTER (WHERE status = 1) AS pending,
    min(created_at) FILTER (WHERE status = 1) AS oldest_pending_at,
    count(*) FILTER (WHERE status IN (2, 3)) AS settled,
    count(*) FILTER (WHERE status = 3) AS failed
  FROM commands GROUP BY ALL
),
rp AS (
  SELECT area, device_id, count(*) AS requests,
    count(*) FILTER (WHERE state = 'pending') AS unanswered
  FROM matched2 GROUP BY ALL
),
op AS (SELECT area, device_id, count(*) AS actuals_lines FROM kept GROUP BY ALL),
lc_l AS (SELECT split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
           max(landed_at) AS t FROM landed_lines GROUP BY ALL),
lc_f AS (SELECT area, device_id, max(ts) AS t FROM file_events GROUP BY ALL),
lc_c AS (SELECT area, device_id, max(created_at) AS t FROM commands GROUP BY ALL)
SELECT g.area, g.device_id, g.dialect, g.profile, coalesce(cm.pending, 0) AS pending,
  cm.oldest_pending_at, coalesce(cm.settled, 0) AS settled,
  CASE WHEN cm.settled > 0 THEN cm.failed / cm.settled END AS failure_rate,
  coalesce(rp.requests, 0) AS requests,
  CASE WHEN rp.requests > 0 THEN rp.unanswered / rp.requests END AS unanswered_share,
  greatest(l.t, f.t, c.t) AS last_contact,
  (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(greatest(l.t, f.t, c.t))) / 3.6e9
    AS silent_hours,
  coalesce(op.actuals_lines, 0) AS actuals_lines
FROM reg g
LEFT JOIN cm ON cm.area = g.area AND cm.device_id = g.device_id
LEFT JOIN rp ON rp.area = g.area AND rp.device_id = g.device_id
LEFT JOIN op ON op.area = g.area AND op.device_id = g.device_id
LEFT JOIN lc_l l ON l.area = g.area AND l.device_id = g.device_id
LEFT JOIN lc_f f ON f.area = g.area AND f.device_id = g.device_id
LEFT JOIN lc_c c ON c.area = g.area AND c.device_id = g.device_id""")
