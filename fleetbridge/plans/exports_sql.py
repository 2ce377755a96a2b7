"""Reference SQL (DuckDB dialect) for the export and ledger jobs, used as test oracles."""

from fleetbridge.plans.dispatch_sql import REGISTRATION_CTE
from fleetbridge.plans.production_sql import LATEST_INSTRUCTIONS_CTE

_YMD = "strftime({c}, '%Y%m%d')"

TERMINATED_LINE = (
    "'CS,' || coalesce(shift_no,'') || ',' || coalesce(product_code,'') || ','"
    " || coalesce(store_code,'') || ',' || coalesce(CAST(coalesce(weight_price, pack_price) AS VARCHAR),'')"
    " || ',,,' || coalesce(CAST(qty AS VARCHAR),'') || ',,,,' || coalesce(pricing_mode,'')"
    " || ',,,,,,' || '20' || product_code || '0000' || ','"
    " || coalesce(strftime(process_date, '%Y%m%d'),'') || ',' || coalesce(CAST(shelf_days AS VARCHAR),'')"
    " || ',,,,,,,,,,,'")

BOM_CELLS = (
    "['SFD001', '2', NULL, product_code, shift_no, NULL, NULL, strftime(delivery_date, '%Y%m%d'),"
    " strftime(process_date, '%Y%m%d'), store_code, NULL, CAST(store_seq AS VARCHAR), NULL, NULL,"
    " pricing_mode, CAST(qty AS VARCHAR), CAST(weight_price AS VARCHAR), CAST(pack_price AS VARCHAR),"
    " NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL]")

BOM_ROWS_CTE = "," + LATEST_INSTRUCTIONS_CTE + f""",
bom_rows AS (
  SELECT i.area, i.device_id, i.order_no,
    CAST(row_number() OVER (PARTITION BY i.area, i.device_id, i.order_no
      ORDER BY i.store_seq, i.store_code, i.product_code, i.shift_no) AS INTEGER) AS line_no,
    {BOM_CELLS} AS cells
  FROM latest_instr i JOIN reg g ON g.area = i.area AND g.device_id = i.device_id
  WHERE g.dialect = 'bom'
)"""

RENDER_TERMINATED_FILES_SQL = "WITH " + REGISTRATION_CTE + "," + LATEST_INSTRUCTIONS_CTE + f"""
SELECT i.area, i.device_id, i.order_no, 'HST0023.TXT' AS file_name,
  CAST(row_number() OVER (PARTITION BY i.area, i.device_id, i.order_no
    ORDER BY i.store_seq, i.store_code, i.product_code, i.shift_no) AS INTEGER) AS line_no,
  {TERMINATED_LINE} AS line
FROM (SELECT l.*, p.shelf_days FROM latest_instr l
      LEFT JOIN products p ON p.product_code = l.product_code) i
JOIN reg g ON g.area = i.area AND g.device_id = i.device_id
WHERE g.dialect = 'terminated'"""

RENDER_BOM_FILES_SQL = "WITH " + REGISTRATION_CTE + BOM_ROWS_CTE + r"""
SELECT area, device_id, order_no, 'DEV_SFD001.csv' AS file_name, line_no,
  array_to_string(list_transform(cells, lambda x: coalesce(x, '')), ',') AS line
FROM bom_rows"""

# Unicode White_Space characters, for trimming in the oracle.
_WS = ("[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

INSTRUCTION_DELETE_ROWS_SQL = "WITH " + REGISTRATION_CTE + BOM_ROWS_CTE + f"""
SELECT c.command_id, c.area, c.device_id, 'DEV_SFD001.csv' AS file_name, r.line_no,
  array_to_string(list_transform(list_transform(r.cells, lambda x, i: CASE WHEN i = 2 THEN '3'
    ELSE regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') END), lambda x: coalesce(x, '')), ',') AS line
FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
JOIN bom_rows r ON r.area = c.area AND r.device_id = c.device_id AND r.order_no = c.order_no
WHERE c.status = 1 AND g.dialect = 'bom' AND c.order_type = '115'
  AND c.order_no IS NOT NULL AND c.order_no <> ''"""

LATEST_DELIVERY_CTE = r"""
dl AS (
  SELECT *, CASE file_code WHEN 'SFD001' THEN CAST(instruction_id AS VARCHAR)
    WHEN 'SFM001' THEN product_code WHEN 'SFM002' THEN store_code END AS item
  FROM deliveries
),
dlast AS (
  SELECT * FROM dl
  QUALIFY row_number() OVER (PARTITION BY area, device_id, file_code, item
                             ORDER BY ts DESC, delivery_id DESC) = 1
)"""

SEND_SORTING_INSTRUCTIONS_SQL = ("WITH " + REGISTRATION_CTE + "," + LATEST_INSTRUCTIONS_CTE + ","
                                 + LATEST_DELIVERY_CTE + r""",
ok AS (
  SELECT l.area, l.device_id, l.order_no, count(*) AS n FROM latest_instr l
  WHERE l.qty IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dlast d WHERE d.file_code = 'SFD001' AND d.state = 'OK' AND d.area = l.area
      AND d.device_id = l.device_id AND d.instruction_id = l.instruction_id)
  GROUP BY ALL
)
SELECT c.command_id, c.area, c.device_id, c.order_no,
  CASE WHEN g.dialect = 'bom' THEN 'DEV_SFD001.csv' ELSE 'HST0023.TXT' END AS file_name,
  coalesce(o.n, 0) AS exported
FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
LEFT JOIN ok o ON o.area = c.area AND o.device_id = c.device_id AND o.order_no = c.order_no
WHERE c.status = 1 AND c.order_type = '15'""")

_MASTER_TEMPLATE = ("WITH " + REGISTRATION_CTE + "," + LATEST_DELIVERY_CTE + r""",
cand AS (
  SELECT c.command_id, m.{key},
    {bad} AS bad
  FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
  JOIN {table} m ON true
  WHERE c.status = 1 AND c.order_type = '{otype}' AND NOT EXISTS (
    SELECT 1 FROM dlast d WHERE d.file_code = '{code}' AND d.state = 'OK' AND d.area = c.area
      AND d.device_id = c.device_id AND d.{key} = m.{key})
)
SELECT c.command_id, c.area, c.device_id,
  CASE g.dialect WHEN 'terminated' THEN '{tfile}' WHEN 'bom' THEN '{bfile}' END AS file_name,
  coalesce((SELECT count(*) FILTER (WHERE NOT bad) FROM cand x WHERE x.command_id = c.command_id), 0)
    AS exported,
  coalesce((SELECT count(*) FILTER (WHERE bad) FROM cand x WHERE x.command_id = c.command_id), 0)
    AS rejected
FROM commands c LEFT JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
WHERE c.status = 1 AND c.order_type = '{otype}'""")


def _sep(col: str) -> str:
    return f"coalesce(regexp_matches(m.{col}, '[,\\r\\n]'), false)"


SEND_PRODUCT_MASTER_SQL = _MASTER_TEMPLATE.format(
    key="product_code", bad=_sep("name") + " OR " + _sep("label_text"), table="products",
    otype="11", code="SFM001", tfile="HST0021.TXT", bfile="DEV_SFM001.csv")

SEND_STORE_MASTER_SQL = _MASTER_TEMPLATE.format(
    key="store_code", bad=_sep("name"), table="stores", otype="12", code="SFM002",
    tfile="HST0022.TXT", bfile="DEV_SFM002.csv")

MASTER_EXPORT_READINESS_SQL = f"""
SELECT * FROM (
  SELECT product_code,
    coalesce(regexp_matches(name, '[,\\r\\n]'), false) AS name_separator,
    coalesce(regexp_matches(label_text, '[,\\r\\n]'), false) AS label_separator,
    coalesce(regexp_matches(name, '^{_WS}|{_WS}$'), false) AS name_padded,
    label_text IS NULL OR label_text = '' AS label_missing
  FROM products
) WHERE name_separator OR label_separator OR name_padded OR label_missing"""

UNDELIVERED_EXPORT_BACKLOG_SQL = ("WITH " + LATEST_INSTRUCTIONS_CTE + "," + LATEST_DELIVERY_CTE
                                  + r"""
SELECT l.area, l.device_id, count(*) AS instructions,
  count(*) FILTER (WHERE d.state = 'OK') AS delivered,
  count(*) FILTER (WHERE d.state = 'NO') AS rejected,
  count(*) - count(*) FILTER (WHERE d.state = 'OK') AS undelivered
FROM latest_instr l LEFT JOIN dlast d ON d.file_code = 'SFD001' AND d.area = l.area
  AND d.device_id = l.device_id AND d.instruction_id = l.instruction_id
WHERE l.qty IS NOT NULL GROUP BY l.area, l.device_id""")

LATEST_DELIVERY_STATE_SQL = "WITH " + LATEST_DELIVERY_CTE + r""",
ch AS (
  SELECT *, CASE WHEN lag(state) OVER w IS NOT NULL AND lag(state) OVER w <> state THEN 1 ELSE 0
    END AS changed
  FROM dl WINDOW w AS (PARTITION BY area, device_id, file_code, item ORDER BY ts, delivery_id)
)
SELECT area, device_id, file_code, item, arg_max(state, (ts, delivery_id)) AS state,
  max(ts) AS ts, count(*) AS deliveries, CAST(sum(changed) AS BIGINT) AS changes
FROM ch GROUP BY area, device_id, file_code, item"""

ROUTE_DELIVERY_PLAN_SQL = "WITH " + LATEST_INSTRUCTIONS_CTE + r"""
SELECT s.route_code, l.delivery_date, count(DISTINCT l.store_code) AS stores,
  count(DISTINCT l.product_code) AS products, count(DISTINCT (l.area, l.device_id)) AS devices,
  CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS packs
FROM latest_instr l LEFT JOIN stores s ON s.store_code = l.store_code
GROUP BY s.route_code, l.delivery_date"""

CLEAR_DEVICE_DATA_SQL = ("WITH " + REGISTRATION_CTE + BOM_ROWS_CTE + "," + LATEST_DELIVERY_CTE
                         + r""",
c AS (
  SELECT c.command_id, c.area, c.device_id, c.order_type, c.order_no, g.dialect, g.profile
  FROM commands c JOIN reg g ON g.area = c.area AND g.device_id = c.device_id
  WHERE c.status = 1 AND c.order_type IN ('111', '112', '113', '114', '115')
),
n AS (
  SELECT c.*,
    CASE c.order_type
      WHEN '111' THEN (SELECT count(*) FROM dlast d JOIN products p ON p.product_code = d.product_code
        WHERE d.file_code = 'SFM001' AND d.state = 'OK' AND d.area = c.area AND d.device_id = c.device_id)
      WHEN '112' THEN (SELECT count(*) FROM dlast d JOIN stores s ON s.store_code = d.store_code
        WHERE d.file_code = 'SFM002' AND d.state = 'OK' AND d.area = c.area AND d.device_id = c.device_id)
      WHEN '115' THEN (SELECT count(*) FROM bom_rows r WHERE r.area = c.area
        AND r.device_id = c.device_id AND r.order_no = c.order_no AND c.order_no <> '')
      ELSE 0 END AS n
  FROM c
)
SELECT command_id, area, device_id, dialect,
  CASE WHEN dialect = 'terminated' THEN CASE order_type WHEN '111' THEN 'HST0121.TXT'
      WHEN '112' THEN 'HST0122.TXT' WHEN '113' THEN 'HST0129.TXT' WHEN '114' THEN 'HST0133.TXT'
      WHEN '115' THEN 'HST0123.TXT' END
    WHEN n > 0 THEN CASE order_type WHEN '111' THEN 'DEV_SFM001.csv' WHEN '112' THEN 'DEV_SFM002.csv'
      WHEN '113' THEN 'DEV_SFM005.csv' WHEN '114' THEN 'DEV_SFM007.csv'
      WHEN '115' THEN 'DEV_SFD001.csv' END END AS file_name,
  CASE WHEN dialect = 'bom' THEN CASE order_type WHEN '111' THEN 'DEV_RFM001_ANS.csv'
      WHEN '112' THEN 'DEV_RFM002_ANS.csv' WHEN '113' THEN 'DEV_RFM005_ANS.csv'
      WHEN '114' THEN 'DEV_RFM007_ANS.csv' WHEN '115' THEN 'DEV_RFD001_ANS.csv' END END AS reply_name,
  CAST(CASE WHEN dialect = 'terminated' THEN 0 ELSE n END AS BIGINT) AS rows
FROM n""")

REBUILD_DEVICE_MASTERS_SQL = "WITH " + REGISTRATION_CTE + r""",
d AS (
  SELECT *, CASE file_code WHEN 'SFM001' THEN product_code ELSE store_code END AS item
  FROM deliveries WHERE file_code IN ('SFM001', 'SFM002')
),
ok AS (
  SELECT area, device_id, file_code, item, max((ts, delivery_id)) AS at FROM d
  WHERE state = 'OK' AND item IS NOT NULL GROUP BY ALL
),
cl AS (
  SELECT area, device_id, CASE order_type WHEN '111' THEN 'SFM001' ELSE 'SFM002' END AS file_code, settled_at AS ts
  FROM commands WHERE status = 2 AND order_type IN ('111', '112') AND settled_at IS NOT NULL
),
removed AS (
  SELECT ok.area, ok.device_id, ok.file_code, ok.item, min(cl.ts) AS ts
  FROM ok JOIN reg g ON g.area = ok.area AND g.device_id = ok.device_id
  JOIN cl ON cl.area = ok.area AND cl.device_id = ok.device_id AND cl.file_code = ok.file_code AND cl.ts > ok.at[1]
  WHERE g.dialect <> 'bom' OR (
    SELECT arg_max(d.state, (d.ts, d.delivery_id)) FROM d WHERE d.area = ok.area AND d.device_id = ok.device_id
      AND d.file_code = ok.file_code AND d.item = ok.item AND d.ts < cl.ts) = 'OK'
  GROUP BY ALL
),
last AS (SELECT area, device_id, file_code, item, arg_max(state, (ts, delivery_id)) AS state FROM d GROUP BY ALL)
SELECT ok.area, ok.device_id, ok.file_code, ok.item,
  CASE WHEN r.ts IS NULL THEN 'held' ELSE 'cleared' END AS state, coalesce(r.ts, ok.at[1]) AS since,
  r.ts IS NOT NULL AND last.state = 'OK' AS skipped
FROM ok JOIN reg USING (area, device_id) JOIN last USING (area, device_id, file_code, item)
LEFT JOIN removed r USING (area, device_id, file_code, item)"""
