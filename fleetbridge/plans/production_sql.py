"""Reference SQL (DuckDB dialect) for the production reports, used as test oracles."""

from fleetbridge.plans.acks_sql import ACK_PARSED_CTE
from fleetbridge.plans.ingest_sql import WITH_CONSOLIDATED

# Valid HHmmss as a DuckDB predicate on label_start.
_VALID_HHMMSS = "regexp_full_match(label_start, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')"

_LABEL_TIME = ("(CAST(process_date AS TIMESTAMP) + to_seconds("
               "CAST(substr(label_start,1,2) AS INT)*3600 + CAST(substr(label_start,3,2) AS INT)*60"
               " + CAST(substr(label_start,5,2) AS INT)))")

# Latest revision of each instruction key.
LATEST_INSTRUCTIONS_CTE = r"""
latest_instr AS (
  SELECT * FROM instructions
  QUALIFY row_number() OVER (
    PARTITION BY area, device_id, order_no, product_code, store_code, shift_no
    ORDER BY updated_at DESC, instruction_id DESC) = 1
)"""

DAILY_STORE_PRODUCTION_SQL = WITH_CONSOLIDATED + r"""
SELECT store_id, process_date, count(*) AS records,
  CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(actual_weight), 0) AS BIGINT) AS weight,
  CAST(coalesce(sum(actual_amount), 0) AS BIGINT) AS amount,
  count(DISTINCT (area, device_id)) AS devices
FROM kept WHERE process_date IS NOT NULL GROUP BY store_id, process_date"""

PRODUCT_DAILY_OUTPUT_SQL = WITH_CONSOLIDATED + r"""
SELECT product_id, process_date, count(*) AS records,
  CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(actual_weight), 0) AS BIGINT) AS weight,
  CAST(coalesce(sum(actual_amount), 0) AS BIGINT) AS amount,
  count(DISTINCT store_id) AS stores,
  count(DISTINCT (area, device_id)) AS devices
FROM kept WHERE process_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id, process_date"""

HOURLY_LABEL_THROUGHPUT_SQL = WITH_CONSOLIDATED + f"""
SELECT area, device_id, process_date, CAST(substr(label_start, 1, 2) AS INTEGER) AS hour,
  count(*) AS labels, CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs
FROM kept WHERE process_date IS NOT NULL AND {_VALID_HHMMSS}
GROUP BY ALL"""

SHIFT_PRODUCTION_SUMMARY_SQL = WITH_CONSOLIDATED + r"""
SELECT area, device_id, process_date, shift_no, count(*) AS records,
  CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(actual_weight), 0) AS BIGINT) AS weight,
  CAST(coalesce(sum(actual_amount), 0) AS BIGINT) AS amount
FROM kept WHERE process_date IS NOT NULL GROUP BY ALL"""

INSTRUCTION_FULFILMENT_SQL = WITH_CONSOLIDATED + "," + LATEST_INSTRUCTIONS_CTE + r""",
ins AS (
  SELECT area, device_id, process_date, product_code, store_code,
    CAST(coalesce(sum(coalesce(qty, 0)), 0) AS BIGINT) AS instructed
  FROM latest_instr GROUP BY ALL
),
prod AS (
  SELECT area, device_id, process_date, product_id AS product_code, store_id AS store_code,
    CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS produced
  FROM kept WHERE process_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(i.area, p.area) AS area, coalesce(i.device_id, p.device_id) AS device_id,
  coalesce(i.process_date, p.process_date) AS process_date,
  coalesce(i.product_code, p.product_code) AS product_code,
  coalesce(i.store_code, p.store_code) AS store_code,
  coalesce(i.instructed, 0) AS instructed, coalesce(p.produced, 0) AS produced,
  coalesce(p.produced, 0) - coalesce(i.instructed, 0) AS gap
FROM ins i FULL OUTER JOIN prod p
  ON i.area = p.area AND i.device_id = p.device_id AND i.process_date = p.process_date
 AND i.product_code = p.product_code AND i.store_code = p.store_code"""

MASTER_PRICE_MISMATCH_SQL = WITH_CONSOLIDATED + r"""
SELECT p.product_code, any_value(p.unit_price) AS master_price, count(*) AS lines,
  count(*) FILTER (WHERE k.unit_price <> p.unit_price) AS mismatched,
  min(k.unit_price) AS min_price, max(k.unit_price) AS max_price
FROM kept k JOIN products p ON p.product_code = k.product_id
WHERE k.unit_price IS NOT NULL
GROUP BY p.product_code
HAVING count(*) FILTER (WHERE k.unit_price <> p.unit_price) > 0"""

LABEL_GAP_DETECTION_SQL = WITH_CONSOLIDATED + f"""
, t AS (
  SELECT area, device_id, machine_no, process_date, {_LABEL_TIME} AS ts
  FROM kept WHERE format = 'fixed' AND process_date IS NOT NULL AND {_VALID_HHMMSS}
), p AS (
  SELECT *, lead(ts) OVER (PARTITION BY area, device_id, machine_no, process_date ORDER BY ts) AS nts
  FROM t
)
SELECT area, device_id, machine_no, process_date, ts AS gap_start, nts AS gap_end,
  (epoch_us(nts) - epoch_us(ts)) / 60e6 AS gap_minutes
FROM p WHERE nts IS NOT NULL AND (epoch_us(nts) - epoch_us(ts)) / 60e6 > 30"""

BATCH_INTERVALS_CTE = r"""
bev AS (
  SELECT * FROM batch_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
bnext AS (
  SELECT *, lead(ts) OVER w AS end_ts, lead(action) OVER w AS next_action,
    lead(order_no) OVER w AS next_order_no
  FROM bev WINDOW w AS (PARTITION BY area, device_id ORDER BY ts, event_id)
),
intervals AS (
  SELECT event_id, area, device_id, order_no, ts AS start_ts, end_ts,
    coalesce(next_action = 'close' AND next_order_no = order_no, false) AS closed
  FROM bnext WHERE action = 'open'
)"""

BATCH_INTERVALS_SQL = "WITH " + BATCH_INTERVALS_CTE + "\nSELECT * FROM intervals"

PEAK_BUSY_DEVICES_SQL = "WITH " + BATCH_INTERVALS_CTE + r""",
i AS (
  SELECT area, timezone('UTC', start_ts) AS a,
    timezone('UTC', coalesce(end_ts, (SELECT max(ts) FROM batch_events))) AS b FROM intervals
),
parts AS (
  SELECT area, CAST(d AS DATE) AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS d FROM i WHERE a < b)
  WHERE d < b
),
starts AS (
  SELECT p.area, p.day, p.a, count(*) AS busy
  FROM (SELECT DISTINCT area, day, a FROM parts) p
  JOIN parts q ON q.area = p.area AND q.day = p.day AND q.a <= p.a AND p.a < q.b GROUP BY ALL
),
most AS (
  SELECT * FROM starts QUALIFY row_number() OVER (PARTITION BY area, day ORDER BY busy DESC, a) = 1
)
SELECT m.area, m.day, m.busy AS peak, timezone('UTC', m.a) AS peak_at, s.busy_seconds
FROM most m JOIN (SELECT area, day, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS busy_seconds FROM parts GROUP BY ALL) s
  ON s.area = m.area AND s.day = m.day"""

BATCH_PRODUCTION_SUMMARY_SQL = WITH_CONSOLIDATED + "," + BATCH_INTERVALS_CTE + f"""
, l AS (
  SELECT area, device_id, actual_qty, actual_amount, {_LABEL_TIME} AS ts
  FROM kept WHERE process_date IS NOT NULL AND {_VALID_HHMMSS}
)
SELECT l.area, l.device_id, i.order_no, count(*) AS records,
  CAST(coalesce(sum(l.actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(l.actual_amount), 0) AS BIGINT) AS amount
FROM l LEFT JOIN intervals i
  ON i.area = l.area AND i.device_id = l.device_id AND i.start_ts <= l.ts
 AND (i.end_ts IS NULL OR l.ts < i.end_ts)
GROUP BY l.area, l.device_id, i.order_no"""

FLEET_DAILY_KPIS_SQL = (WITH_CONSOLIDATED + "," + ACK_PARSED_CTE + r""",
c AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS commands_created,
        count(*) FILTER (WHERE status = 3) AS commands_failed FROM commands GROUP BY 1),
f AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(DISTINCT file_path) AS files_landed
      FROM landed_lines WHERE NOT suffix(file_path, '.tmp') GROUP BY 1),
p AS (SELECT process_date AS day, CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs
      FROM kept WHERE process_date IS NOT NULL GROUP BY 1),
x AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS fatal_lines
      FROM ack_lines WHERE kind = 'fatal' GROUP BY 1),
d AS (SELECT day FROM c UNION SELECT day FROM f UNION SELECT day FROM p UNION SELECT day FROM x)
SELECT d.day, coalesce(c.commands_created, 0) AS commands_created,
  coalesce(c.commands_failed, 0) AS commands_failed, coalesce(f.files_landed, 0) AS files_landed,
  coalesce(p.packs, 0) AS packs, coalesce(x.fatal_lines, 0) AS fatal_lines
FROM d LEFT JOIN c ON c.day = d.day LEFT JOIN f ON f.day = d.day LEFT JOIN p ON p.day = d.day
LEFT JOIN x ON x.day = d.day
WHERE coalesce(c.commands_created, 0) + coalesce(c.commands_failed, 0)
  + coalesce(f.files_landed, 0) + coalesce(p.packs, 0) + coalesce(x.fatal_lines, 0) <> 0""")

RESTATE_DAILY_PRODUCTION_SQL = WITH_CONSOLIDATED + r""",
d AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM kept WHERE process_date IS NOT NULL),
v AS (SELECT DISTINCT area, device_id, process_date, day AS landed_on FROM d)
SELECT v.area, v.device_id, v.process_date, v.landed_on,
  CAST(count(DISTINCT d.day) AS INTEGER) AS version, count(*) AS records,
  CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(actual_weight), 0) AS BIGINT) AS weight,
  CAST(coalesce(sum(actual_amount), 0) AS BIGINT) AS amount, v.landed_on > v.process_date AS late
FROM v JOIN d ON d.area = v.area AND d.device_id = v.device_id AND d.process_date = v.process_date
  AND d.day <= v.landed_on
GROUP BY v.area, v.device_id, v.process_date, v.landed_on"""

TRACE_INSTRUCTIONS_SQL = WITH_CONSOLIDATED + "," + LATEST_INSTRUCTIONS_CTE + r""",
produced AS (
  SELECT area, device_id, process_date, product_id, store_id, sum(actual_qty) AS packs FROM kept GROUP BY ALL
),
sent AS (
  SELECT area, device_id, instruction_id, arg_max(state, (ts, delivery_id)) AS state, max(ts) AS ts
  FROM deliveries WHERE file_code = 'SFD001' GROUP BY ALL
),
i AS (SELECT * FROM latest_instr WHERE qty >= 1),
f AS (
  SELECT i.*, greatest(0, least(i.qty, coalesce((
      SELECT sum(packs) FROM produced p WHERE p.area = i.area AND p.device_id = i.device_id
        AND p.process_date = i.process_date AND p.product_id = i.product_code AND p.store_id = i.store_code), 0)
    - coalesce(sum(i.qty) OVER (PARTITION BY area, device_id, process_date, product_code, store_code
      ORDER BY shift_no, order_no, instruction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS packed
  FROM i
)
SELECT f.instruction_id, f.area, f.device_id, f.qty, CAST(f.packed AS BIGINT) AS packed,
  CASE WHEN s.state = 'OK' THEN s.ts END AS delivered_at,
  CASE WHEN f.packed = f.qty THEN 'packed' WHEN f.packed > 0 THEN 'started' WHEN s.state = 'OK' THEN 'delivered'
    WHEN s.state = 'NO' THEN 'rejected' ELSE 'waiting' END AS stage
FROM f LEFT JOIN sent s ON s.area = f.area AND s.device_id = f.device_id AND s.instruction_id = f.instruction_id"""
