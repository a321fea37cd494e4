"""DuckDB SQL stating what each job returns, used to test the Spark plans.

Each constant is one self-contained query over the raw tables registered as
views under their own names (customer_ref, staff_ref, order_history,
sheet_files, sheet_rows).  The shared chain of common table expressions
spells out the consolidation independently of the DataFrame code.
"""

from __future__ import annotations

from ordercraft.config import NULL_TOKENS

# Unicode white space as Java's (?U)\s defines it, for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    t = f"regexp_replace({_trim(x)}, '\\.0+$', '')"
    return f"(CASE WHEN {t} = '' OR {t} IN ({_TOKENS}) THEN NULL ELSE {t} END)"


def _cell(x: str) -> str:
    return f"(CASE WHEN {x} = '' OR {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _parse(x: str) -> str:
    s = _trim(x)
    iso = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
    us = r"^\d{1,2}/\d{1,2}/\d{4}$"
    us_iso = (
        f"split_part({s}, '/', 3) || '-' || lpad(split_part({s}, '/', 1), 2, '0') || '-' "
        f"|| lpad(split_part({s}, '/', 2), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({s}, '{iso}') THEN try_cast(replace({s}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_matches({s}, '{us}') THEN try_cast({us_iso} AS TIMESTAMP) END)"
    )


# Shared consolidation chain: header map, layouts, named rows, conformed rows,
# candidates, winners with names, clean orders.
CONSOLIDATION_CTES = f"""
hdr_cells AS (
  SELECT file_id, CAST(generate_subscripts(headers, 1) AS INTEGER) AS position, unnest(headers) AS header
  FROM sheet_files
),
hdr AS (
  SELECT file_id, position, header,
    CASE header
      WHEN 'Order ID' THEN 'order_id' WHEN 'OrderID' THEN 'order_id'
      WHEN 'Customer ID' THEN 'customer_id' WHEN 'CustomerID' THEN 'customer_id' WHEN 'Customer' THEN 'customer_id'
      WHEN 'Employee ID' THEN 'employee_id' WHEN 'EmployeeID' THEN 'employee_id' WHEN 'Employee' THEN 'employee_id'
      WHEN 'Order Date' THEN 'order_date' WHEN 'OrderDate' THEN 'order_date'
      WHEN 'Shipped Date' THEN 'shipped_date' WHEN 'ShippedDate' THEN 'shipped_date'
      WHEN 'Ship Name' THEN 'ship_name' END AS target
  FROM hdr_cells
),
hdr_map AS (
  SELECT file_id, position, header, target,
    target IS NOT NULL AND row_number() OVER (
      PARTITION BY file_id, target
      ORDER BY CASE WHEN header IN ('Customer', 'Employee') THEN 1 ELSE 0 END, position) = 1 AS used
  FROM hdr
),
layouts AS (
  SELECT f.file_id, f.file_name, f.headers, f.loaded_at,
    max(h.position) FILTER (WHERE h.used AND h.target = 'order_id') AS p_order,
    max(h.position) FILTER (WHERE h.used AND h.target = 'customer_id') AS p_customer,
    max(h.position) FILTER (WHERE h.used AND h.target = 'employee_id') AS p_employee,
    max(h.position) FILTER (WHERE h.used AND h.target = 'order_date') AS p_odate,
    max(h.position) FILTER (WHERE h.used AND h.target = 'shipped_date') AS p_sdate,
    max(h.position) FILTER (WHERE h.used AND h.target = 'ship_name') AS p_ship
  FROM sheet_files f LEFT JOIN hdr_map h ON f.file_id = h.file_id
  GROUP BY f.file_id, f.file_name, f.headers, f.loaded_at
),
rejected AS (
  SELECT l.file_id, l.file_name,
    CASE WHEN l.p_customer IS NULL THEN 'missing customer column' ELSE 'missing order column' END AS reason,
    l.headers,
    (SELECT count(*) FROM sheet_rows r WHERE r.file_id = l.file_id) AS data_rows
  FROM layouts l WHERE l.p_customer IS NULL OR l.p_order IS NULL
),
distinct_rows AS (
  SELECT file_id, row_no, any_value(cells) AS cells FROM sheet_rows GROUP BY file_id, row_no
),
named AS (
  SELECT r.file_id, r.row_no, l.loaded_at,
    r.cells[l.p_order] AS order_id, r.cells[l.p_customer] AS customer_id, r.cells[l.p_employee] AS employee_id,
    r.cells[l.p_odate] AS order_date, r.cells[l.p_sdate] AS shipped_date, r.cells[l.p_ship] AS ship_name
  FROM distinct_rows r JOIN layouts l ON r.file_id = l.file_id
  WHERE l.p_order IS NOT NULL AND l.p_customer IS NOT NULL
),
conformed AS (
  SELECT file_id, row_no, loaded_at,
    {_norm('order_id')} AS order_id, {_norm('customer_id')} AS customer_id, {_norm('employee_id')} AS employee_id,
    {_parse('order_date')} AS order_date, {_parse('shipped_date')} AS shipped_date, {_cell('ship_name')} AS ship_name
  FROM named
),
cust_keyed AS (
  SELECT {_norm('customer_id')} AS norm_key, customer_id AS raw_key, company_name FROM customer_ref
),
cust_lookup AS (
  SELECT norm_key AS customer_id, company_name FROM (
    SELECT norm_key, company_name, row_number() OVER (PARTITION BY norm_key ORDER BY raw_key) AS rn
    FROM cust_keyed WHERE norm_key IS NOT NULL) WHERE rn = 1
),
emp_lookup AS (
  SELECT CAST(employee_id AS VARCHAR) AS employee_id, first_name || ' ' || last_name AS employee_name FROM staff_ref
),
hist AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, {_norm('customer_id')} AS customer_id,
    CAST(employee_id AS VARCHAR) AS employee_id, order_date, shipped_date, CAST(NULL AS VARCHAR) AS ship_name,
    'db' AS source, 0 AS prio, CAST(NULL AS TIMESTAMP) AS loaded_at, CAST(NULL AS BIGINT) AS file_id,
    CAST(NULL AS INTEGER) AS row_no
  FROM order_history
),
cands AS (
  SELECT * FROM hist
  UNION ALL
  SELECT order_id, customer_id, employee_id, order_date, shipped_date, ship_name, 'sheet', 1, loaded_at, file_id, row_no
  FROM conformed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY prio, loaded_at, file_id, row_no) AS rn FROM cands
),
win AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
merged_ranked AS (
  SELECT w.order_id, w.customer_id, coalesce(c.company_name, w.ship_name) AS company_name, w.employee_id,
    e.employee_name, w.order_date, w.shipped_date, w.source, w.prio, w.loaded_at, w.file_id, w.row_no
  FROM win w LEFT JOIN cust_lookup c ON w.customer_id = c.customer_id
  LEFT JOIN emp_lookup e ON w.employee_id = e.employee_id
),
merged AS (
  SELECT order_id, customer_id, company_name, employee_id, employee_name, order_date, shipped_date, source
  FROM merged_ranked
),
final AS (
  SELECT order_id, customer_id, coalesce(company_name, 'Client Inconnu') AS company_name, employee_id,
    coalesce(employee_name, 'Non Assigné') AS employee_name, order_date, shipped_date, source,
    CASE WHEN shipped_date IS NULL THEN 'Non Livré' ELSE 'Livré' END AS status
  FROM merged WHERE order_date IS NOT NULL
)
"""

_FINAL_COLS = "order_id, customer_id, company_name, employee_id, employee_name, order_date, shipped_date, source, status"


def _q(body: str) -> str:
    return f"WITH {CONSOLIDATION_CTES}\n{body}"


def _in_period(start: str, end: str) -> str:
    return f"CAST(order_date AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"


_KPI_SELECT = """
  SELECT count(*) AS total_orders,
    count(*) FILTER (WHERE status = 'Livré') AS delivered,
    count(*) - count(*) FILTER (WHERE status = 'Livré') AS undelivered,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) END AS delivered_pct,
    CAST(year(max(order_date)) AS INTEGER) AS last_year
"""

SHEET_HEADER_MAP_SQL = _q("SELECT file_id, position, header, target, used FROM hdr_map")
REJECTED_SHEET_FILES_SQL = _q("SELECT file_id, file_name, reason, headers, data_rows FROM rejected")
WORKBOOK_ROWS_SQL = _q(
    "SELECT file_id, row_no, loaded_at, order_id, customer_id, employee_id, order_date, shipped_date, ship_name FROM named"
)
CONFORMED_SHEET_SQL = _q(
    "SELECT file_id, row_no, loaded_at, order_id, customer_id, employee_id, order_date, shipped_date, ship_name FROM conformed"
)
CUSTOMER_LOOKUP_SQL = _q("SELECT customer_id, company_name FROM cust_lookup")
EMPLOYEE_LOOKUP_SQL = _q("SELECT employee_id, employee_name FROM emp_lookup")
ENRICHED_HISTORY_SQL = _q("""
SELECT h.order_id, h.customer_id, c.company_name, h.employee_id, e.employee_name, h.order_date, h.shipped_date, h.source
FROM hist h LEFT JOIN cust_lookup c ON h.customer_id = c.customer_id LEFT JOIN emp_lookup e ON h.employee_id = e.employee_id
""")
ENRICHED_SHEET_SQL = _q("""
SELECT s.file_id, s.row_no, s.loaded_at, s.order_id, s.customer_id, coalesce(c.company_name, s.ship_name) AS company_name,
  s.employee_id, e.employee_name, s.order_date, s.shipped_date, 'sheet' AS source
FROM conformed s LEFT JOIN cust_lookup c ON s.customer_id = c.customer_id LEFT JOIN emp_lookup e ON s.employee_id = e.employee_id
""")
CONSOLIDATE_ORDERS_SQL = _q("SELECT * FROM merged")
CLEAN_ORDERS_SQL = _q(f"SELECT {_FINAL_COLS} FROM final")
OPTIONAL_FEED_MISSING_SQL = ENRICHED_HISTORY_SQL
PUBLISH_BY_YEAR_SQL = _q(f"SELECT {_FINAL_COLS}, CAST(year(order_date) AS INTEGER) AS order_year FROM final")
FILTERED_ORDERS_SQL = _q(f"SELECT {_FINAL_COLS} FROM final WHERE {_in_period('2025-01-01', '2025-12-31')} AND status = 'Livré'")
EXPORT_ORDERS_SQL = FILTERED_ORDERS_SQL
LATEST_ORDERS_SQL = _q(f"""
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_id) AS INTEGER) AS row_rank, {_FINAL_COLS}
FROM final ORDER BY order_date DESC, order_id LIMIT 100
""")
DATE_BOUNDS_SQL = _q("""
SELECT CAST(min(order_date) AS DATE) AS min_date, CAST(max(order_date) AS DATE) AS max_date,
  strftime(CAST(min(order_date) AS DATE), '%d/%m/%Y') AS min_label, strftime(CAST(max(order_date) AS DATE), '%d/%m/%Y') AS max_label
FROM final
""")
STATUS_VALUES_SQL = _q("SELECT DISTINCT status FROM final ORDER BY status")
KPIS_SQL = _q(f"{_KPI_SELECT} FROM final")
KPIS_EMPTY_SQL = _q(f"{_KPI_SELECT} FROM final WHERE {_in_period('2030-01-01', '2030-12-31')}")
STATUS_SHARE_SQL = _q("""
SELECT status, count(*) AS volume, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct FROM final GROUP BY status
""")
MONTHLY_VOLUME_SQL = _q("SELECT last_day(order_date) AS month_end, status, count(*) AS volume FROM final GROUP BY ALL")
ORDERS_PER_CUSTOMER_SQL = _q("SELECT company_name, count(*) AS volume FROM final GROUP BY company_name")
_TOP10 = "(SELECT company_name, count(*) AS volume FROM final GROUP BY company_name ORDER BY volume DESC, company_name LIMIT 10)"
TOP_CUSTOMERS_SQL = _q(f"SELECT company_name, volume FROM {_TOP10}")
TOP_CUSTOMERS_BY_STATUS_SQL = _q(
    f"SELECT company_name, status, count(*) AS volume FROM final WHERE company_name IN (SELECT company_name FROM {_TOP10}) GROUP BY ALL"
)
TOP_CUSTOMERS_MONTHLY_VOLUME_SQL = _q(
    f"SELECT company_name, last_day(order_date) AS month_end, count(*) AS volume FROM final "
    f"WHERE company_name IN (SELECT company_name FROM {_TOP10}) GROUP BY ALL"
)
EMPLOYEE_VOLUME_SQL = _q("SELECT employee_name, status, count(*) AS volume FROM final GROUP BY ALL")
EMPLOYEE_MONTHLY_VOLUME_SQL = _q(
    "SELECT last_day(order_date) AS month_end, employee_name, status, count(*) AS volume FROM final GROUP BY ALL"
)
VOLUME_CELLS_SQL = _q("SELECT order_date, company_name, employee_name, status, count(*) AS volume FROM final GROUP BY ALL")
MONTHLY_KPIS_SQL = _q("""
SELECT last_day(order_date) AS month_end, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) - count(*) FILTER (WHERE status = 'Livré') AS undelivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct
FROM final GROUP BY 1
""")
YEARLY_KPIS_SQL = _q("""
SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct, count(DISTINCT company_name) AS customers
FROM final GROUP BY 1
""")
MONTHLY_STATUS_PIVOT_SQL = _q("""
SELECT last_day(order_date) AS month_end, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Non Livré') AS undelivered, count(*) AS total
FROM final GROUP BY 1
""")
PERIOD_COMPARISON_SQL = _q(f"""
SELECT company_name, count(*) FILTER (WHERE {_in_period('2025-01-01', '2025-06-30')}) AS orders_a,
  count(*) FILTER (WHERE {_in_period('2025-07-01', '2025-12-31')}) AS orders_b,
  count(*) FILTER (WHERE {_in_period('2025-07-01', '2025-12-31')}) - count(*) FILTER (WHERE {_in_period('2025-01-01', '2025-06-30')}) AS change
FROM final WHERE {_in_period('2025-01-01', '2025-12-31')} GROUP BY company_name
""")
TOP_CUSTOMERS_PER_YEAR_SQL = _q("""
SELECT year, CAST(place AS INTEGER) AS place, company_name, volume FROM (
  SELECT year, company_name, volume, row_number() OVER (PARTITION BY year ORDER BY volume DESC, company_name) AS place
  FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, company_name, count(*) AS volume FROM final GROUP BY ALL))
WHERE place <= 10
""")
KPIS_BY_SOURCE_SQL = _q("""
SELECT source, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct,
  CAST(min(order_date) AS DATE) AS first_day, CAST(max(order_date) AS DATE) AS last_day
FROM final GROUP BY source
""")
CUSTOMER_DELIVERY_RATES_SQL = _q("""
SELECT company_name, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct,
  min(order_date) AS first_order, max(order_date) AS last_order
FROM final GROUP BY company_name
""")
EMPLOYEE_KPIS_SQL = _q("""
SELECT employee_name, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct,
  count(DISTINCT company_name) AS customers, max(order_date) AS last_order
FROM final GROUP BY employee_name
""")
CUSTOMER_ACTIVITY_SPAN_SQL = _q("""
SELECT a.customer_id, l.company_name, a.orders, a.first_day, a.last_day, a.active_months FROM (
  SELECT customer_id, count(*) AS orders, CAST(min(order_date) AS DATE) AS first_day, CAST(max(order_date) AS DATE) AS last_day,
    count(DISTINCT last_day(order_date)) AS active_months
  FROM final WHERE customer_id IS NOT NULL GROUP BY customer_id) a
JOIN (
  SELECT customer_id, company_name FROM (
    SELECT customer_id, company_name, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id) AS rn
    FROM final WHERE customer_id IS NOT NULL) WHERE rn = 1) l
ON a.customer_id = l.customer_id
""")
NAMESAKE_CUSTOMERS_SQL = _q("""
SELECT company_name, count(DISTINCT customer_id) AS keys, count(*) AS orders FROM final
GROUP BY company_name HAVING count(DISTINCT customer_id) >= 2
""")
SHIPPED_BEFORE_ORDERED_SQL = _q("""
SELECT order_id, source, company_name, order_date, shipped_date,
  CAST(date_diff('day', CAST(shipped_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_early
FROM final WHERE shipped_date IS NOT NULL AND shipped_date < order_date
""")
KPIS_FILTER_GRID_SQL = _q("""
SELECT y.year, c.status_choice,
  count(f.status) AS total_orders,
  count(f.status) FILTER (WHERE f.status = 'Livré') AS delivered,
  count(f.status) - count(f.status) FILTER (WHERE f.status = 'Livré') AS undelivered,
  CASE WHEN count(f.status) = 0 THEN 0.0 ELSE count(f.status) FILTER (WHERE f.status = 'Livré') * 100.0 / count(f.status) END AS delivered_pct,
  CAST(year(max(f.order_date)) AS INTEGER) AS last_year
FROM (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM final) y
CROSS JOIN (VALUES ('all'), ('Livré'), ('Non Livré')) c(status_choice)
LEFT JOIN final f
  ON CAST(year(f.order_date) AS INTEGER) = y.year AND (c.status_choice = 'all' OR f.status = c.status_choice)
GROUP BY y.year, c.status_choice
""")
SOURCE_COUNTS_SQL = _q("""
SELECT s.source,
  CASE s.source WHEN 'db' THEN (SELECT count(*) FROM order_history) ELSE (SELECT count(*) FROM named) END AS rows_read,
  (SELECT count(*) FROM merged m WHERE m.source = s.source) AS rows_kept
FROM (VALUES ('db'), ('sheet')) s(source)
""")
CLEANING_AUDIT_SQL = _q("""
SELECT count(*) AS rows_in, count(order_date) AS rows_kept, count(*) - count(order_date) AS rows_dropped FROM merged
""")
FILE_INGEST_COUNTS_SQL = _q("""
SELECT f.file_id, f.file_name, f.loaded_at,
  (SELECT count(*) FROM sheet_rows r WHERE r.file_id = f.file_id) AS stored_rows,
  (SELECT count(DISTINCT row_no) FROM sheet_rows r WHERE r.file_id = f.file_id) AS data_rows,
  f.file_id NOT IN (SELECT file_id FROM rejected) AS accepted,
  (SELECT count(*) FROM merged_ranked m WHERE m.source = 'sheet' AND m.file_id = f.file_id) AS rows_kept
FROM sheet_files f
""")
DUPLICATE_ORDER_REPORT_SQL = _q("""
SELECT c.order_id, count(*) FILTER (WHERE c.source = 'db') AS db_rows, count(*) FILTER (WHERE c.source = 'sheet') AS sheet_rows,
  count(DISTINCT c.file_id) AS files, any_value(w.source) AS winner_source, any_value(w.file_id) AS winner_file_id
FROM cands c JOIN win w ON c.order_id IS NOT DISTINCT FROM w.order_id
GROUP BY c.order_id HAVING count(*) >= 2
""")
OVERRIDDEN_SHEET_ROWS_SQL = _q("""
SELECT file_id, row_no, order_id, changed, winner_source, winner_file_id FROM (
  SELECT c.file_id, c.row_no, c.order_id,
    list_filter([
      CASE WHEN c.customer_id IS DISTINCT FROM w.customer_id THEN 'customer_id' END,
      CASE WHEN c.employee_id IS DISTINCT FROM w.employee_id THEN 'employee_id' END,
      CASE WHEN c.order_date IS DISTINCT FROM w.order_date THEN 'order_date' END,
      CASE WHEN c.shipped_date IS DISTINCT FROM w.shipped_date THEN 'shipped_date' END], lambda x: x IS NOT NULL) AS changed,
    w.source AS winner_source, w.file_id AS winner_file_id
  FROM cands c JOIN win w ON c.order_id IS NOT DISTINCT FROM w.order_id
  WHERE c.source = 'sheet' AND NOT (w.source = 'sheet' AND w.file_id = c.file_id AND w.row_no = c.row_no))
WHERE len(changed) > 0
""")
UNMATCHED_CUSTOMER_KEYS_SQL = _q("""
SELECT source, customer_id, count(*) AS orders, count(company_name) AS with_ship_name FROM merged
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_lookup) GROUP BY ALL
""")
UNMATCHED_EMPLOYEE_KEYS_SQL = _q("""
SELECT source, employee_id, count(*) AS orders FROM merged
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM emp_lookup) GROUP BY ALL
""")
CUSTOMER_KEY_COLLISIONS_SQL = _q("""
SELECT k.norm_key, k.raw_key, k.company_name, k.raw_key = m.kept AS kept
FROM cust_keyed k JOIN (SELECT norm_key, min(raw_key) AS kept FROM cust_keyed WHERE norm_key IS NOT NULL
  GROUP BY norm_key HAVING count(*) > 1) m ON k.norm_key = m.norm_key
""")
_DATE_CELLS = """(
  SELECT file_id, 'order_date' AS "column", order_date AS raw_text FROM named WHERE order_date IS NOT NULL
  UNION ALL
  SELECT file_id, 'shipped_date', shipped_date FROM named WHERE shipped_date IS NOT NULL)"""
UNPARSEABLE_DATES_SQL = _q(f"""
SELECT file_id, "column", raw_text, count(*) AS rows FROM {_DATE_CELLS} d WHERE {_parse('raw_text')} IS NULL GROUP BY ALL
""")
PARSED_DATES_SQL = _q(f"SELECT raw_text, {_parse('raw_text')} AS parsed FROM (SELECT DISTINCT raw_text FROM {_DATE_CELLS} d)")
SHIP_NAME_FALLBACK_ROWS_SQL = _q(f"""
SELECT {_FINAL_COLS} FROM final f
WHERE source = 'sheet' AND company_name <> 'Client Inconnu'
  AND (SELECT c.company_name FROM cust_lookup c WHERE c.customer_id = f.customer_id) IS NULL
""")
NORMALIZED_KEYS_SQL = _q(f"""
SELECT kind, raw_key, {_norm('raw_key')} AS norm_key FROM (
  SELECT DISTINCT kind, raw_key FROM (
    SELECT 'order' AS kind, CAST(order_id AS VARCHAR) AS raw_key FROM order_history
    UNION ALL SELECT 'customer', customer_id FROM order_history
    UNION ALL SELECT 'employee', CAST(employee_id AS VARCHAR) FROM order_history
    UNION ALL SELECT 'customer', customer_id FROM customer_ref
    UNION ALL SELECT 'employee', CAST(employee_id AS VARCHAR) FROM staff_ref
    UNION ALL SELECT 'order', order_id FROM named
    UNION ALL SELECT 'customer', customer_id FROM named
    UNION ALL SELECT 'employee', employee_id FROM named)
  WHERE raw_key IS NOT NULL)
""")
HISTORY_EXTRACT_SQL = "SELECT order_id, customer_id, employee_id, order_date, shipped_date FROM order_history"
DATA_QUALITY_SUMMARY_SQL = _q("""
SELECT * FROM (VALUES
  ('rejected_files', (SELECT count(*) FROM rejected)),
  ('repeated_sheet_rows', (SELECT count(*) FROM sheet_rows) - (SELECT count(*) FROM distinct_rows)),
  ('null_order_id', (SELECT count(*) FROM cands WHERE order_id IS NULL)),
  ('duplicate_order_ids', (SELECT count(*) FROM (SELECT order_id FROM cands GROUP BY order_id HAVING count(*) >= 2))),
  ('unknown_customer', (SELECT count(*) FROM final WHERE company_name = 'Client Inconnu')),
  ('unassigned_employee', (SELECT count(*) FROM final WHERE employee_name = 'Non Assigné')),
  ('ship_name_fallback', (SELECT count(*) FROM final f WHERE source = 'sheet' AND company_name <> 'Client Inconnu'
      AND (SELECT c.company_name FROM cust_lookup c WHERE c.customer_id = f.customer_id) IS NULL)),
  ('undated_dropped', (SELECT count(*) FROM merged WHERE order_date IS NULL)),
  ('shipped_before_ordered', (SELECT count(*) FROM final WHERE shipped_date IS NOT NULL AND shipped_date < order_date)),
  ('customer_key_collisions', (SELECT count(*) FROM (SELECT norm_key FROM cust_keyed WHERE norm_key IS NOT NULL
      GROUP BY norm_key HAVING count(*) > 1)))
) t(issue, cases)
""")
INCREMENTAL_SHEET_UPSERT_SQL = CONSOLIDATE_ORDERS_SQL
STREAM_SHEET_CONSOLIDATION_SQL = CONSOLIDATE_ORDERS_SQL
STREAM_MONTHLY_VOLUME_SQL = MONTHLY_VOLUME_SQL
STREAM_KPIS_SQL = KPIS_SQL
STREAM_SHEET_QUARANTINE_SQL = REJECTED_SHEET_FILES_SQL
LATE_SHIPMENTS_SQL = _q("""
SELECT last_day(order_date) AS month_end, count(*) AS delivered,
  count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) > 7) AS late,
  count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) > 7) * 100.0 / count(*) AS late_pct,
  avg(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE))) AS avg_days,
  CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE))) AS INTEGER) AS max_days
FROM final WHERE status = 'Livré' GROUP BY 1
""")
EMPLOYEE_CUSTOMER_PAIRS_SQL = _q("""
SELECT employee_name, company_name, count(*) AS orders, count(*) FILTER (WHERE status = 'Livré') AS delivered,
  count(*) FILTER (WHERE status = 'Livré') * 100.0 / count(*) AS delivered_pct
FROM final GROUP BY ALL
""")

OPEN_ORDERS_MONTHLY_SQL = _q("""
SELECT last_day(m.day) AS month_end,
  (SELECT count(*) FROM final f WHERE CAST(f.order_date AS DATE) <= last_day(m.day)
    AND (f.shipped_date IS NULL OR CAST(f.shipped_date AS DATE) > last_day(m.day))) AS open_orders
FROM (SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS DATE) AS day
  FROM final) m
""")
CUSTOMER_RETENTION_COHORTS_SQL = _q(""", firsts AS (
  SELECT customer_id, min(order_date) AS first_order FROM final WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cohorts AS (SELECT last_day(first_order) AS cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
again AS (
  SELECT last_day(first_order) AS cohort_month, CAST(date_diff('month', first_order, order_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS customers
  FROM final JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, customers, customers * 100.0 / cohort_size AS retained_pct
FROM again JOIN cohorts USING (cohort_month)
""")

# The chain over the history as the change log leaves it.
_CHANGED = f"""WITH latest AS (
  SELECT order_id, arg_max(c, change_id) AS c FROM order_changes c GROUP BY order_id
),
changed_history AS (
  SELECT order_id, customer_id, employee_id, order_date, shipped_date FROM order_history
  WHERE order_id NOT IN (SELECT order_id FROM latest)
  UNION ALL
  SELECT order_id, c.customer_id, c.employee_id, c.order_date, c.shipped_date FROM latest WHERE c.op <> 'delete'
),
{CONSOLIDATION_CTES.replace("FROM order_history", "FROM changed_history")}
SELECT {_FINAL_COLS} FROM final"""
APPLY_HISTORY_CHANGES_SQL = _CHANGED
ORDER_STATUS_CHANGES_SQL = f"""
SELECT order_id, a.status AS old_status, b.status AS new_status, a.source AS old_source, b.source AS new_source
FROM ({CLEAN_ORDERS_SQL}) a JOIN ({_CHANGED}) b USING (order_id)
WHERE a.status <> b.status OR a.source <> b.source
"""

# Everything is worked out anew for each month end.
BACKLOG_AS_KNOWN_SQL = f"""WITH {CONSOLIDATION_CTES},
months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM order_changes
),
known AS (
  SELECT month_end, order_id, arg_max(c, change_id) AS c
  FROM months JOIN order_changes c ON c.changed_at < month_end + INTERVAL 1 DAY GROUP BY ALL
),
held AS (
  SELECT month_end, CAST(order_id AS VARCHAR) AS order_id, order_date, shipped_date FROM months, order_history h
  WHERE NOT EXISTS (FROM known k WHERE k.month_end = months.month_end AND k.order_id = h.order_id)
  UNION ALL
  SELECT month_end, CAST(order_id AS VARCHAR), c.order_date, c.shipped_date FROM known WHERE c.op <> 'delete'
),
landed AS (
  SELECT month_end, order_id, order_date, shipped_date,
    row_number() OVER (PARTITION BY month_end, order_id ORDER BY loaded_at, file_id, row_no) AS place
  FROM months JOIN conformed ON loaded_at < month_end + INTERVAL 1 DAY
),
orders AS (
  FROM held
  UNION ALL
  SELECT month_end, order_id, order_date, shipped_date FROM landed l
  WHERE place = 1 AND NOT EXISTS (FROM held h WHERE h.month_end = l.month_end AND h.order_id = l.order_id)
)
SELECT month_end, (SELECT count(*) FROM orders o WHERE o.month_end = m.month_end AND CAST(order_date AS DATE) <= m.month_end
  AND (shipped_date IS NULL OR CAST(shipped_date AS DATE) > m.month_end)) AS open_orders
FROM months m
"""
_VALUES = "customer_id, employee_id, order_date, required_date, shipped_date, ship_name"
# Events that change nothing are left out first; each of the others ends what was in force.
ORDER_VERSIONS_SQL = f"""
WITH events AS (
  SELECT order_id, -1 AS turn, CAST(NULL AS TIMESTAMP) AS changed_at, false AS gone, {_VALUES} FROM order_history
  UNION ALL
  SELECT DISTINCT order_id, change_id, changed_at, op = 'delete', {_VALUES} FROM order_changes
),
compared AS (
  SELECT *, ({_VALUES}) AS now, lag(({_VALUES})) OVER w AS was, lag(gone) OVER w AS was_gone
  FROM events WINDOW w AS (PARTITION BY order_id ORDER BY turn)
),
telling AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY turn) AS valid_to FROM compared
  WHERE CASE WHEN gone THEN NOT coalesce(was_gone, true) ELSE coalesce(was_gone, true) OR now IS DISTINCT FROM was END
)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY turn) AS INTEGER) AS version, changed_at AS valid_from, valid_to, {_VALUES}
FROM telling WHERE NOT gone
"""
VOLUME_TOTALS_SQL = _q("""
SELECT concat_ws(',', CASE WHEN grouping(month_end) = 0 THEN 'month_end' END, CASE WHEN grouping(company_name) = 0 THEN 'company_name' END,
    CASE WHEN grouping(employee_name) = 0 THEN 'employee_name' END, CASE WHEN grouping(status) = 0 THEN 'status' END) AS level,
  month_end, company_name, employee_name, status, count(*) AS volume
FROM (SELECT last_day(order_date) AS month_end, company_name, employee_name, status FROM final)
GROUP BY CUBE (month_end, company_name, employee_name, status) HAVING count(*) > 0
""")
CUSTOMER_ORDER_BURSTS_SQL = _q(""", marked AS (
  SELECT customer_id, order_date,
    coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) >= INTERVAL 7 DAY, true) AS starts
  FROM final WHERE customer_id IS NOT NULL
),
numbered AS (
  SELECT customer_id, order_date, count(*) FILTER (WHERE starts) OVER (
    PARTITION BY customer_id ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT customer_id, min(order_date) AS burst_start, max(order_date) AS burst_end, count(*) AS orders
FROM numbered GROUP BY customer_id, burst
""")
DELIVERY_TIME_PERCENTILES_SQL = _q(""", times AS (
  SELECT unnest([CAST(year(order_date) AS VARCHAR), 'all']) AS period,
    date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) AS days
  FROM final WHERE shipped_date IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY days) AS place, count(*) OVER (PARTITION BY period) AS orders FROM times
)
SELECT period, CAST(p AS INTEGER) AS percentile, orders, CAST(min(days) AS DOUBLE) AS delivery_days
FROM placed, (SELECT unnest([50, 90, 99]) AS p) WHERE place * 100 >= orders * p GROUP BY ALL
""")
SHIPPING_TIME_CURVE_SQL = _q(""", seen AS (SELECT max(CAST(order_date AS DATE)) AS today FROM final),
waits AS (
  SELECT coalesce(CAST(shipped_date AS DATE) <= today, false) AS done,
    date_diff('day', CAST(order_date AS DATE), least(CAST(shipped_date AS DATE), today)) AS days
  FROM final, seen WHERE shipped_date IS NULL OR CAST(shipped_date AS DATE) >= CAST(order_date AS DATE)
),
steps AS (
  SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, count(*) AS shipped
  FROM waits d WHERE done GROUP BY d.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, shipped,
  100 * product(1 - shipped / at_risk) OVER (ORDER BY days) AS open_pct
FROM steps
""")
LATE_WORKBOOKS_SQL = f"""WITH {CONSOLIDATION_CTES},
named_orders AS (SELECT DISTINCT file_id, loaded_at, order_id FROM conformed WHERE regexp_full_match(order_id, '[0-9]+')),
checked AS (
  SELECT file_id, EXISTS (FROM order_presence p WHERE CAST(p.order_id AS VARCHAR) = n.order_id
    AND entered_at <= loaded_at AND (removed_at IS NULL OR removed_at > loaded_at)) AS held
  FROM named_orders n
),
by_file AS (SELECT file_id, count(*) AS orders, count(*) FILTER (WHERE held) AS held_orders FROM checked GROUP BY file_id)
SELECT nullif(regexp_extract(file_name, 'desk[0-9]+'), '') AS desk, count(*) AS workbooks,
  count(*) FILTER (WHERE orders = held_orders) AS late_workbooks,
  CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(held_orders), 0) AS BIGINT) AS held_orders
FROM layouts LEFT JOIN by_file USING (file_id) WHERE p_order IS NOT NULL AND p_customer IS NOT NULL
GROUP BY 1
"""
REPORTS_AFTER_CHANGES_SQL = f"""
WITH changed AS ({_CHANGED})
SELECT report, label, status, count(*) AS volume FROM (
  SELECT unnest(['month', 'customer', 'employee']) AS report,
    unnest([CAST(last_day(order_date) AS VARCHAR), company_name, employee_name]) AS label, status
  FROM changed)
GROUP BY ALL
"""
