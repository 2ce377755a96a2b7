"""Reference SQL (DuckDB dialect) for the acknowledgement jobs, used as test oracles."""

from fleetbridge.plans.dispatch_sql import REGISTRATION_CTE

ACK_PARSED_CTE = r"""
ack_raw AS (
  SELECT file_path, line_no, landed_at,
    regexp_extract(file_path, '_DEV_([^_/]+)_ANS\.csv$', 1) AS file_reply,
    string_split(replace(line, chr(13), ''), ',') AS f
  FROM landed_lines
  WHERE regexp_matches(file_path, '_DEV_([^_/]+)_ANS\.csv$')
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no) = 1
),
ack_files AS (SELECT DISTINCT file_path, file_reply, landed_at FROM ack_raw),
ack_f AS (
  SELECT file_path, line_no, landed_at, file_reply, f[1] AS reply_code, f[2] AS status,
    f[3] AS source_text, f[4] AS message, f[5] AS applied_text
  FROM ack_raw WHERE line_no <> 1 AND f[1] = file_reply
),
ack_parsed AS (
  SELECT file_path, line_no, split_part(file_path, '/', 2) AS area,
    split_part(file_path, '/', 3) AS device_id, reply_code, status,
    CASE WHEN regexp_full_match(source_text, '[0-9]+') THEN TRY_CAST(source_text AS INTEGER) END
      AS source_line,
    message,
    CASE WHEN regexp_full_match(applied_text, '[0-9]+') THEN TRY_CAST(applied_text AS BIGINT) END
      AS applied_count,
    CASE WHEN status = '9' THEN
      CASE WHEN regexp_matches(message, '^[^()]*\(([^)]*)\)')
           THEN regexp_extract(message, '^[^()]*\(([^)]*)\)', 1) ELSE '' END END AS error_code,
    source_text, landed_at
  FROM ack_f
),
ack_lines AS (
  SELECT * EXCLUDE (source_text, landed_at), source_text, landed_at,
    CASE WHEN status IS DISTINCT FROM '9' THEN 'summary'
         WHEN error_code IN ('400040', '500030', '500050', '500060') THEN 'benign'
         ELSE 'fatal' END AS kind
  FROM ack_parsed
),
verdicts AS (
  SELECT a.file_path, split_part(a.file_path, '/', 2) AS area,
    split_part(a.file_path, '/', 3) AS device_id, a.file_reply AS reply_code,
    count(l.line_no) FILTER (WHERE l.kind = 'fatal') AS fatal_lines,
    count(l.line_no) FILTER (WHERE l.kind = 'benign') AS benign_lines,
    count(l.line_no) FILTER (WHERE l.kind = 'summary') AS summary_lines,
    arg_max(l.applied_count, l.line_no) FILTER (WHERE l.kind = 'summary') AS applied_count0,
    max(l.line_no) FILTER (WHERE l.kind = 'summary') AS last_summary,
    min(l.line_no) FILTER (WHERE l.kind = 'fatal') AS first_fatal,
    coalesce(string_agg('ERROR: Line:' || coalesce(l.source_text, '') || ' Msg:'
      || coalesce(l.message, '') || chr(10), '' ORDER BY l.line_no)
      FILTER (WHERE l.kind = 'fatal'), '') AS errors,
    any_value(a.landed_at) AS landed_at
  FROM ack_files a LEFT JOIN ack_lines l ON l.file_path = a.file_path
  GROUP BY a.file_path, a.file_reply
),
verdicts2 AS (
  SELECT v.* EXCLUDE (applied_count0),
    (SELECT l.applied_count FROM ack_lines l WHERE l.file_path = v.file_path
       AND l.line_no = v.last_summary) AS applied_count,
    CASE WHEN fatal_lines > 0 THEN 'rejected' ELSE 'accepted' END AS verdict,
    CASE WHEN first_fatal < last_summary THEN 'NO' ELSE 'OK' END AS legacy_writeback
  FROM verdicts v
)"""

PARSE_ACK_LINES_SQL = "WITH " + ACK_PARSED_CTE + r"""
SELECT file_path, line_no, area, device_id, reply_code, status, source_line, message,
  applied_count, error_code, kind FROM ack_lines"""

ACK_FILE_VERDICTS_SQL = "WITH " + ACK_PARSED_CTE + r"""
SELECT file_path, area, device_id, reply_code, fatal_lines, benign_lines, summary_lines,
  applied_count, verdict, errors, legacy_writeback FROM verdicts2"""

TOP_FATAL_ACK_CODES_SQL = "WITH " + ACK_PARSED_CTE + r"""
SELECT * FROM (
  SELECT error_code, count(*) AS lines, count(DISTINCT file_path) AS files,
    count(DISTINCT (area, device_id)) AS devices,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ack_lines WHERE kind = 'fatal' GROUP BY error_code
) WHERE rank <= 10"""

SETTLE_ACKNOWLEDGED_SENDS_SQL = "WITH " + ACK_PARSED_CTE + "," + REGISTRATION_CTE + r""",
cmd AS (
  SELECT c.command_id, c.area, c.device_id, c.created_at,
    CASE c.order_type WHEN '11' THEN 'RFM001' WHEN '12' THEN 'RFM002' WHEN '15' THEN 'RFD001'
      WHEN '111' THEN 'RFM001' WHEN '112' THEN 'RFM002' WHEN '115' THEN 'RFD001'
      WHEN '120' THEN 'RFD003' END AS reply_code
  FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
  WHERE c.status = 1 AND g.dialect = 'bom'
    AND c.order_type IN ('11', '12', '15', '111', '112', '115', '120')
),
m AS (
  SELECT c.command_id, v.file_path AS ack_file, v.verdict, v.errors
  FROM cmd c LEFT JOIN verdicts2 v ON v.area = c.area AND v.device_id = c.device_id
    AND v.reply_code = c.reply_code AND v.landed_at >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.command_id ORDER BY v.landed_at, v.file_path) = 1
)
SELECT command_id, ack_file,
  CAST(CASE WHEN ack_file IS NULL THEN 1 WHEN verdict = 'accepted' THEN 2 ELSE 3 END AS INTEGER)
    AS status,
  CASE WHEN ack_file IS NOT NULL AND verdict = 'rejected' THEN substr(errors, 1, 200) END AS memo
FROM m"""

COMMAND_FILE_OUTCOMES_SQL = "WITH " + ACK_PARSED_CTE + "," + REGISTRATION_CTE + r""",
cmd AS (
  SELECT c.command_id, c.area, c.device_id, c.created_at, p.pos, p.reply_code
  FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
  CROSS JOIN (VALUES (1, 'RFM006'), (2, 'RFM007'), (3, 'RFM008'), (4, 'RFM009'))
    AS p(pos, reply_code)
  WHERE c.status = 1 AND g.dialect = 'bom' AND c.order_type = '14'
),
m AS (
  SELECT c.command_id, c.pos, v.file_path AS ack_file, v.verdict, v.errors
  FROM cmd c LEFT JOIN verdicts2 v ON v.area = c.area AND v.device_id = c.device_id
    AND v.reply_code = c.reply_code AND v.landed_at >= c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.command_id, c.pos
                             ORDER BY v.landed_at, v.file_path) = 1
)
SELECT command_id, CAST(count(ack_file) AS INTEGER) AS answered,
  CASE WHEN bool_or(verdict = 'rejected') THEN 'failed'
       WHEN count(ack_file) < 4 THEN 'pending' ELSE 'succeeded' END AS outcome_any,
  max(CASE WHEN pos = 4 THEN CASE WHEN ack_file IS NULL THEN 'pending'
      WHEN verdict = 'rejected' THEN 'failed' ELSE 'succeeded' END END) AS outcome_last,
  coalesce(string_agg(CASE WHEN verdict = 'rejected' THEN errors END, '' ORDER BY pos), '')
    AS errors
FROM m GROUP BY command_id"""
