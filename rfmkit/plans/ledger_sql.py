"""Reference SQL (DuckDB) for the ledger hygiene, change-feed, product and history jobs."""

from __future__ import annotations

from rfmkit.plans.sqltext import ratio

LEDGER_COLUMNS_SQL = (
    "customer_id, invoice_no, invoice_ts, quantity, unit_price, stock_code, description, country, ingested_at, source_file"
)

LEDGER_LOAD = f"SELECT {LEDGER_COLUMNS_SQL} FROM retail_lines"

LEDGER_VALIDATION = f"""
SELECT {LEDGER_COLUMNS_SQL},
  CASE WHEN customer_id IS NULL THEN 'no_customer'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'non_positive_quantity'
       WHEN unit_price IS NULL OR unit_price <= 0 THEN 'non_positive_price' END AS reject_reason
FROM retail_lines"""

DUPLICATE_LINES = f"""
SELECT {LEDGER_COLUMNS_SQL}, COUNT(*) AS copies FROM retail_lines
GROUP BY ALL HAVING COUNT(*) > 1"""

LEDGER_DEDUP = f"SELECT DISTINCT {LEDGER_COLUMNS_SQL} FROM retail_lines"

LEDGER_QUALITY_REPORT = f"""
WITH copies AS (
  SELECT source_file, COUNT(*) - 1 AS extra FROM retail_lines GROUP BY {LEDGER_COLUMNS_SQL}
), rep AS (SELECT source_file, SUM(extra) AS repeated_rows FROM copies GROUP BY source_file)
SELECT r.source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  COUNT(*) FILTER (WHERE invoice_no IS NULL) AS null_invoice_no,
  COUNT(*) FILTER (WHERE invoice_ts IS NULL) AS null_invoice_ts,
  COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
  COUNT(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity,
  COUNT(*) FILTER (WHERE unit_price <= 0) AS non_positive_price,
  COUNT(*) FILTER (WHERE invoice_no LIKE 'C%' OR invoice_no LIKE 'c%') AS cancellations,
  CAST(COALESCE(ANY_VALUE(rep.repeated_rows), 0) AS BIGINT) AS repeated_rows,
  COUNT(*) FILTER (WHERE ingested_at >= invoice_ts + INTERVAL 24 HOUR) AS late_rows
FROM retail_lines r LEFT JOIN rep ON r.source_file IS NOT DISTINCT FROM rep.source_file
GROUP BY r.source_file"""

INVOICE_TOTALS = """
SELECT invoice_no, MIN(customer_id) AS customer_id, MIN(invoice_ts) AS invoice_ts,
  CASE WHEN invoice_no LIKE 'C%' THEN 'cancellation' WHEN invoice_no LIKE 'A%' THEN 'adjustment' ELSE 'sale' END AS kind,
  COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT stock_code) AS products,
  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,4)) AS net_amount
FROM retail_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""

LATE_ARRIVALS_REPORT = f"""
WITH d AS (SELECT *, epoch_us(ingested_at) - epoch_us(invoice_ts) AS delay FROM retail_lines)
SELECT CAST(ingested_at AS DATE) AS arrival_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE delay >= 86400000000) AS late_rows,
  {ratio('MAX(delay)', '3600000000', 2, 0, 0, 18)} AS max_delay_hours,
  MIN(CAST(invoice_ts AS DATE)) AS oldest_sale_date
FROM d GROUP BY CAST(ingested_at AS DATE)"""

CANCELLATION_MATCHING = """
WITH r AS (
  SELECT ROW_NUMBER() OVER () AS rid, customer_id, stock_code, invoice_no, invoice_ts, quantity FROM retail_lines
  WHERE customer_id IS NOT NULL AND quantity < 0 AND invoice_ts IS NOT NULL
), s AS (
  SELECT customer_id, stock_code, invoice_no, invoice_ts, quantity FROM retail_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND invoice_ts IS NOT NULL
), m AS (
  SELECT r.*, s.invoice_no AS m_inv, s.invoice_ts AS m_ts, s.quantity AS m_qty,
    ROW_NUMBER() OVER (PARTITION BY r.rid ORDER BY s.invoice_ts DESC NULLS LAST, s.invoice_no DESC NULLS LAST, s.quantity DESC NULLS LAST) AS k
  FROM r LEFT JOIN s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.invoice_ts <= r.invoice_ts
)
SELECT customer_id, stock_code, invoice_no AS return_invoice_no, invoice_ts AS return_ts, quantity AS return_quantity,
  m_inv AS matched_invoice_no, m_ts AS matched_ts, m_qty AS matched_quantity
FROM m WHERE k = 1"""

SHOPPER_LATEST = """
WITH d AS (SELECT DISTINCT * FROM shopper_updates),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS k FROM d)
SELECT customer_id, change_seq, updated_at, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, country,
  lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, marketing_opt_in
FROM r WHERE k = 1 AND NOT is_deleted"""

SHOPPER_HISTORY_MERGE = """
WITH d AS (SELECT DISTINCT * FROM shopper_updates)
SELECT customer_id, change_seq, updated_at AS valid_from,
  LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY change_seq) AS valid_to,
  lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, country,
  lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, marketing_opt_in, is_deleted,
  (LEAD(change_seq) OVER (PARTITION BY customer_id ORDER BY change_seq) IS NULL) AND NOT is_deleted AS is_current
FROM d"""

PRODUCT_RETURNS_RATE = f"""
WITH g AS (
  SELECT stock_code, CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
         CAST(-COALESCE(SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units
  FROM retail_lines GROUP BY stock_code
)
SELECT g.stock_code, p.description, sold_units, returned_units,
  CASE WHEN sold_units <> 0 THEN {ratio('returned_units', 'sold_units', 6, 0, 0, 18)} END AS return_rate,
  p.stock_code IS NOT NULL AS in_catalogue
FROM g LEFT JOIN products p ON g.stock_code = p.stock_code"""

REALISED_MARGIN = f"""
WITH v AS (
  SELECT l.customer_id, l.quantity, l.unit_price, p.unit_cost FROM retail_lines l LEFT JOIN products p ON l.stock_code = p.stock_code
  WHERE l.customer_id IS NOT NULL AND l.quantity > 0 AND l.unit_price > 0
), g AS (
  SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue,
    CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE unit_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS costed_revenue,
    CAST(COALESCE(SUM(quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS cost,
    COUNT(*) FILTER (WHERE unit_cost IS NULL) AS uncosted_lines
  FROM v GROUP BY customer_id
)
SELECT customer_id, revenue, costed_revenue, cost, uncosted_lines,
  CASE WHEN costed_revenue <> 0 THEN {ratio('costed_revenue - cost', 'costed_revenue', 6, 4, 4, 18)} END AS margin_rate
FROM g"""

MONTHLY_REVENUE = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, COUNT(*) AS lines,
  CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE quantity * unit_price > 0), 0) AS DECIMAL(38,4)) AS gross_sales,
  CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE quantity * unit_price < 0), 0) AS DECIMAL(38,4)) AS returns,
  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,4)) AS net_revenue,
  COUNT(DISTINCT customer_id) AS buyers,
  CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(38,4)) AS anonymous_revenue
FROM retail_lines GROUP BY 1"""

_DATED_SALES = (
    "SELECT * FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL"
)

COHORT_RETENTION = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ({_DATED_SALES})),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
last AS (SELECT MAX(month) AS m FROM a),
grid AS (SELECT sz.cohort_month, sz.cohort_size, CAST(g.month AS DATE) AS month
         FROM sz CROSS JOIN last, LATERAL (SELECT unnest(generate_series(sz.cohort_month, last.m, INTERVAL 1 MONTH)) AS month) g),
act AS (SELECT c.cohort_month, a.month, COUNT(*) AS n FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT grid.cohort_month, CAST(date_diff('month', grid.cohort_month, grid.month) AS INTEGER) AS months_since,
  grid.cohort_size, CAST(COALESCE(act.n, 0) AS BIGINT) AS active_customers,
  {ratio('COALESCE(act.n, 0)', 'grid.cohort_size', 6, 0, 0, 18)} AS retention
FROM grid LEFT JOIN act ON grid.cohort_month = act.cohort_month AND grid.month = act.month"""

CUSTOMER_INTERPURCHASE = f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM retail_lines
           WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL),
g AS (SELECT customer_id, day, date_diff('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d),
p AS (SELECT customer_id, COUNT(*) AS n, MIN(day) AS f, MAX(day) AS l, MAX(gap) AS mg FROM g GROUP BY customer_id)
SELECT customer_id, n AS purchase_days, {ratio("date_diff('day', f, l)", 'n - 1', 6, 0, 0, 18)} AS mean_gap_days,
  CAST(mg AS INTEGER) AS max_gap_days
FROM p WHERE n >= 2"""
