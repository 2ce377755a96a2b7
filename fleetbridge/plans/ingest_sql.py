"""Reference SQL (DuckDB dialect) for the ingest jobs, used as test oracles.

Each constant is a complete query over the tables registered as views under
their own names. Shared steps are common-table expressions composed below.
"""

# Landed fixed-width lines: one row per (file_path, line_no), trailing CR
# removed, empty lines dropped, whole files rejected when a line is short.
FIXED_WIDTH_DECODED_CTE = r"""
fw_raw AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS text, landed_at
  FROM landed_lines
  WHERE suffix(file_path, '_LCU0301.TXT')
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
),
fw_lines AS (
  SELECT *, max(CASE WHEN length(text) < 128 THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_path) = 1 AS bad
  FROM fw_raw WHERE text <> ''
),
fw_decoded AS (
  SELECT file_path, line_no,
    split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
    CASE WHEN NOT bad THEN substr(text, 1, 2) END AS shift_no,
    CASE WHEN NOT bad THEN substr(text, 3, 6) END AS product_id,
    CASE WHEN NOT bad THEN substr(text, 9, 2) END AS machine_no,
    CASE WHEN NOT bad THEN substr(text, 11, 6) END AS store_id,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 17, 5), '[0-9]+')
         THEN CAST(substr(text, 17, 5) AS BIGINT) END AS unit_price,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 30, 4), '[0-9]+')
         THEN CAST(substr(text, 30, 4) AS BIGINT) END AS actual_qty,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 34, 8), '[0-9]+')
         THEN CAST(substr(text, 34, 8) AS BIGINT) END AS actual_weight,
    CASE WHEN NOT bad THEN substr(text, 42, 1) END AS pricing_mode,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 44, 8), '[0-9]+')
         THEN CAST(substr(text, 44, 8) AS BIGINT) END AS actual_amount,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 52, 6), '[0-9]{6}')
         THEN CAST(try_strptime('20' || substr(text, 52, 6), '%Y%m%d') AS DATE) END AS process_date,
    CASE WHEN NOT bad THEN substr(text, 62, 8) END AS barcode,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 76, 4), '[0-9]+')
         THEN CAST(substr(text, 76, 4) AS BIGINT) END AS instructed_qty,
    CASE WHEN NOT bad AND regexp_full_match(substr(text, 82, 6), '[0-9]{6}')
         THEN CAST(try_strptime('20' || substr(text, 82, 6), '%Y%m%d') AS DATE) END AS expiry_date,
    CASE WHEN NOT bad THEN substr(text, 90, 6) END AS label_start,
    CASE WHEN NOT bad THEN substr(text, 96, 6) END AS label_end,
    CASE WHEN NOT bad THEN substr(text, 128, 1) END AS system_type,
    CASE WHEN bad THEN 'short_line' END AS reject_reason,
    text, landed_at
  FROM fw_lines
)"""

# Landed CSV actuals rows: header and empty lines skipped, CRs removed.
CSV_DECODED_CTE = r"""
csv_raw AS (
  SELECT file_path, line_no, replace(line, chr(13), '') AS text, landed_at
  FROM landed_lines
  WHERE suffix(file_path, '_RFD100.csv')
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
),
csv_split AS (
  SELECT *, string_split(text, ',') AS fields, len(string_split(text, ',')) AS field_count
  FROM csv_raw WHERE line_no <> 1 AND text <> ''
),
csv_decoded AS (
  SELECT file_path, line_no,
    split_part(file_path, '/', 2) AS area, split_part(file_path, '/', 3) AS device_id,
    CAST(field_count AS INTEGER) AS field_count, fields,
    CASE WHEN field_count > 36 THEN 'too_many_fields' END AS reject_reason,
    CASE WHEN field_count <= 36 THEN fields[3] END AS product_id,
    CASE WHEN field_count <= 36 THEN fields[4] END AS store_id,
    CASE WHEN field_count <= 36 THEN fields[5] END AS shift_no,
    CASE WHEN field_count <= 36 AND regexp_full_match(fields[6], '[0-9]{8}')
         THEN CAST(try_strptime(fields[6], '%Y%m%d') AS DATE) END AS process_date,
    CASE WHEN field_count <= 36 AND regexp_full_match(fields[7], '[0-9]+')
         THEN TRY_CAST(fields[7] AS BIGINT) END AS actual_qty,
    CASE WHEN field_count <= 36 AND regexp_full_match(fields[8], '[0-9]+')
         THEN TRY_CAST(fields[8] AS BIGINT) END AS actual_weight,
    CASE WHEN field_count <= 36 AND regexp_full_match(fields[9], '[0-9]+')
         THEN TRY_CAST(fields[9] AS BIGINT) END AS actual_amount,
    CASE WHEN field_count <= 36 AND regexp_full_match(fields[10], '[0-9]+')
         THEN TRY_CAST(fields[10] AS BIGINT) END AS unit_price,
    CASE WHEN field_count <= 36 THEN fields[11] END AS pricing_mode,
    CASE WHEN field_count <= 36 THEN fields[12] END AS label_start,
    text, landed_at
  FROM csv_split
)"""

# Current batch of each device: the workspace row with the smallest ws_id.
BATCH_CTE = r"""
batch AS (
  SELECT area, device_id, order_no AS current_order_no FROM workspace
  QUALIFY row_number() OVER (PARTITION BY area, device_id ORDER BY ws_id) = 1
)"""

# Accepted lines of both formats with batch and occurrence, then the first
# copy of each identity (format, device, batch, text, occurrence).
CONSOLIDATED_CTE = r"""
accepted AS (
  SELECT 'fixed' AS format, d.file_path, d.line_no, d.area, d.device_id,
    coalesce(b.current_order_no, '') AS order_no, d.landed_at,
    d.product_id, d.store_id, d.shift_no, d.machine_no, d.process_date, d.expiry_date,
    d.unit_price, d.actual_qty, d.actual_weight, d.actual_amount, d.pricing_mode,
    d.label_start, d.text,
    row_number() OVER (PARTITION BY d.file_path, d.text ORDER BY d.line_no) AS occurrence
  FROM fw_decoded d LEFT JOIN batch b ON b.area = d.area AND b.device_id = d.device_id
  WHERE d.reject_reason IS NULL
  UNION ALL
  SELECT 'csv' AS format, d.file_path, d.line_no, d.area, d.device_id,
    coalesce(b.current_order_no, '') AS order_no, d.landed_at,
    d.product_id, d.store_id, d.shift_no, NULL AS machine_no, d.process_date,
    NULL AS expiry_date, d.unit_price, d.actual_qty, d.actual_weight, d.actual_amount,
    d.pricing_mode, d.label_start, d.text, d.occurrence
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path, text ORDER BY line_no) AS occurrence
        FROM csv_decoded) d
  LEFT JOIN batch b ON b.area = d.area AND b.device_id = d.device_id
  WHERE d.reject_reason IS NULL
),
kept AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY format, area, device_id, order_no, text, occurrence
                             ORDER BY landed_at, file_path) = 1
)"""

WITH_CONSOLIDATED = ("WITH " + ",".join(
    [FIXED_WIDTH_DECODED_CTE, CSV_DECODED_CTE, BATCH_CTE, CONSOLIDATED_CTE]) + "\n")

CONTROL_TOTALS_SELECT = r"""
SELECT area, device_id, order_no, product_id, count(*) AS records,
  CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS packs,
  CAST(coalesce(sum(actual_weight), 0) AS BIGINT) AS weight,
  CAST(coalesce(sum(actual_amount), 0) AS BIGINT) AS amount
FROM kept WHERE format = '{fmt}' GROUP BY ALL"""

DECODE_FIXED_WIDTH_LINES_SQL = ("WITH " + FIXED_WIDTH_DECODED_CTE + "\n" + r"""
SELECT * EXCLUDE (text, landed_at) FROM fw_decoded""")

DECODE_CSV_ACTUAL_LINES_SQL = ("WITH " + CSV_DECODED_CTE + "\n" + r"""
SELECT * EXCLUDE (text, landed_at) FROM csv_decoded""")

COLLECT_FIXED_WIDTH_ACTUALS_SQL = WITH_CONSOLIDATED + CONTROL_TOTALS_SELECT.format(fmt="fixed")

COLLECT_CSV_ACTUALS_SQL = WITH_CONSOLIDATED + CONTROL_TOTALS_SELECT.format(fmt="csv")

BUILD_ACTUALS_HISTORY_SQL = WITH_CONSOLIDATED + r"""
SELECT file_path, line_no, landed_at, format, area, device_id, order_no, shift_no, machine_no,
  product_id, store_id, process_date, label_start, pricing_mode, unit_price, actual_qty,
  actual_weight, actual_amount FROM kept"""

RECOLLECTED_LINE_REPORT_SQL = WITH_CONSOLIDATED + r"""
SELECT a.area, a.device_id, count(DISTINCT a.file_path) AS files, count(*) AS lines,
  coalesce(max(k.kept), 0) AS kept, count(*) - coalesce(max(k.kept), 0) AS dropped
FROM accepted a
LEFT JOIN (SELECT area, device_id, count(*) AS kept FROM kept GROUP BY ALL) k
  ON k.area = a.area AND k.device_id = a.device_id
GROUP BY a.area, a.device_id"""

EXPIRY_DATE_VIOLATIONS_SQL = ("WITH " + FIXED_WIDTH_DECODED_CTE + "\n" + r"""
SELECT file_path, line_no, area, device_id, product_id, process_date, expiry_date,
  CAST(date_diff('day', expiry_date, process_date) AS INTEGER) AS days_early
FROM fw_decoded
WHERE reject_reason IS NULL AND expiry_date < process_date""")

AMOUNT_CONSISTENCY_CHECK_SQL = WITH_CONSOLIDATED + r"""
SELECT file_path, line_no, area, device_id, product_id, pricing_mode, expected_amount,
  actual_amount, actual_amount - expected_amount AS deviation
FROM (
  SELECT *, CASE WHEN pricing_mode = '1' THEN CAST(unit_price AS DOUBLE) * actual_qty
                 ELSE CAST(unit_price AS DOUBLE) * actual_weight / 1000.0 END AS expected_amount
  FROM kept
  WHERE unit_price IS NOT NULL AND actual_qty IS NOT NULL AND actual_weight IS NOT NULL
    AND actual_amount IS NOT NULL AND pricing_mode IN ('0', '1')
)
WHERE (pricing_mode = '1' AND actual_amount <> expected_amount)
   OR (pricing_mode = '0' AND abs(actual_amount - expected_amount) > actual_qty)"""
