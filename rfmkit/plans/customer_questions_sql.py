"""Reference SQL (DuckDB) for returns beyond purchases, customer flow and merchandising.

Each query takes the plain way: whole-history windows, and all customers times all months.
"""

from __future__ import annotations

from rfmkit.plans.history_sql import BASKET_PAIR_AFFINITY
from rfmkit.plans.profile_sql import profile_ctes
from rfmkit.plans.sqltext import ratio

_SALE = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"

REFUND_LOOPHOLE_AUDIT = """
WITH l AS (SELECT DISTINCT * FROM retail_lines WHERE customer_id IS NOT NULL),
walk AS (
  SELECT customer_id, stock_code, SUM(quantity) OVER (
    PARTITION BY customer_id, stock_code
    ORDER BY CASE WHEN invoice_ts IS NOT NULL THEN 1 WHEN quantity < 0 THEN 2 ELSE 0 END, invoice_ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM l
), low AS (SELECT customer_id, stock_code, MIN(balance) AS lowest FROM walk GROUP BY 1, 2),
t AS (
  SELECT customer_id, stock_code, SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS bought,
    SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned,
    COALESCE(SUM(CASE WHEN quantity < 0 THEN -quantity * unit_price END), 0) AS refunded
  FROM l GROUP BY 1, 2
)
SELECT customer_id, stock_code, CAST(bought AS BIGINT) AS bought_units, CAST(returned AS BIGINT) AS returned_units,
  CAST(-lowest AS BIGINT) AS uncovered_units, CAST(refunded AS DECIMAL(38,4)) AS refunded_amount,
  CASE WHEN bought = 0 THEN 'unlinked return' ELSE 'return beyond purchases' END AS finding
FROM t JOIN low USING (customer_id, stock_code) WHERE lowest < 0"""

CUSTOMER_BASE_BRIDGE = f"""
WITH s AS (
  SELECT customer_id, CAST(invoice_ts AS DATE) AS day, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, quantity * unit_price AS amount
  FROM retail_lines WHERE {_SALE} AND invoice_ts IS NOT NULL
), a AS (SELECT CAST(MAX(invoice_ts) AS DATE) AS anchor FROM retail_lines),
m AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(month) FROM s), date_trunc('month', (SELECT anchor FROM a)), INTERVAL 1 MONTH)) AS DATE) AS month
), c AS (SELECT month, LEAST(last_day(month), (SELECT anchor FROM a)) AS close FROM m),
status AS (
  SELECT c.month, s.customer_id, MIN(s.month) AS first_month, date_diff('day', MAX(s.day), c.close) <= 90 AS active,
    SUM(CASE WHEN s.month = c.month THEN amount END) AS revenue
  FROM c JOIN s ON s.day <= c.close GROUP BY c.month, c.close, s.customer_id
), f AS (
  SELECT *, COALESCE(LAG(active) OVER (PARTITION BY customer_id ORDER BY month), false) AS was, first_month = month AS is_new FROM status
)
SELECT m.month, COUNT(*) FILTER (WHERE was) AS opening_active, COUNT(*) FILTER (WHERE is_new) AS new_customers,
  COUNT(*) FILTER (WHERE active AND NOT was AND NOT is_new) AS reactivated, COUNT(*) FILTER (WHERE was AND NOT active) AS lapsed,
  COUNT(*) FILTER (WHERE active) AS closing_active,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE is_new), 0) AS DECIMAL(38,4)) AS new_revenue,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE active AND NOT was AND NOT is_new), 0) AS DECIMAL(38,4)) AS reactivated_revenue,
  CAST(COALESCE(SUM(revenue) FILTER (WHERE was), 0) AS DECIMAL(38,4)) AS retained_revenue
FROM m LEFT JOIN f USING (month) GROUP BY 1"""

SECOND_ORDER_CONVERSION = f"""
WITH s AS (SELECT customer_id, stock_code, CAST(invoice_ts AS DATE) AS day FROM retail_lines WHERE {_SALE} AND invoice_ts IS NOT NULL),
f AS (
  SELECT customer_id, MIN(day) AS first_date FROM s GROUP BY 1
  HAVING MIN(day) <= (SELECT CAST(MAX(invoice_ts) AS DATE) FROM retail_lines) - 90
), c AS (
  SELECT f.*, EXISTS (SELECT 1 FROM s WHERE s.customer_id = f.customer_id AND s.day > first_date AND s.day <= first_date + 90) AS conv FROM f
), n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE conv) AS conv FROM c),
p AS (
  SELECT stock_code, COUNT(DISTINCT c.customer_id) AS new_customers, COUNT(DISTINCT c.customer_id) FILTER (WHERE conv) AS converted
  FROM s JOIN c ON s.customer_id = c.customer_id AND s.day = c.first_date GROUP BY 1
)
SELECT stock_code, new_customers, converted, {ratio('converted', 'new_customers', 6, precision=18)} AS conversion_rate,
  CASE WHEN n.conv > 0 THEN {ratio('converted * n.n', 'new_customers * n.conv', 6, precision=18)} END AS lift
FROM p CROSS JOIN n"""

CROSS_SELL_SUGGESTIONS = profile_ctes() + f"""
, pairs AS ({BASKET_PAIR_AFFINITY.strip()}),
b AS (
  SELECT DISTINCT invoice_no, stock_code FROM retail_lines
  WHERE {_SALE} AND invoice_no IS NOT NULL AND stock_code NOT IN ('POST', 'M', 'D', 'FEE', 'SHIP', 'B')
), item AS (SELECT stock_code, COUNT(*) AS c FROM b GROUP BY 1),
ways AS (
  SELECT code_a AS bought_code, code_b AS stock_code, pair_invoices FROM pairs
  UNION ALL SELECT code_b, code_a, pair_invoices FROM pairs
), own AS (SELECT DISTINCT customer_id, stock_code FROM retail_lines WHERE {_SALE}),
cand AS (
  SELECT own.customer_id, w.stock_code, w.bought_code, w.pair_invoices, item.c AS n, pr.list_price,
    ROW_NUMBER() OVER (PARTITION BY own.customer_id, w.stock_code ORDER BY w.pair_invoices / item.c DESC, w.bought_code) AS k
  FROM segments s JOIN own USING (customer_id) JOIN ways w ON w.bought_code = own.stock_code
  JOIN item ON item.stock_code = w.bought_code JOIN products pr ON pr.stock_code = w.stock_code AND pr.is_stock_item
  WHERE (s.tactical_segment = 'Big Spenders (Infrequent)' OR s.rfm_score IN ('421', '321'))
    AND NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = own.customer_id AND o.stock_code = w.stock_code)
), v AS (SELECT *, {ratio('pair_invoices * list_price', 'n', 6, 4)} AS expected_value FROM cand WHERE k = 1),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY expected_value DESC, stock_code) AS INTEGER) AS rank FROM v)
SELECT customer_id, rank, stock_code, bought_code, pair_invoices / n AS confidence, expected_value FROM r WHERE rank <= 5"""

HEAVY_BUYER_DEMAND = profile_ctes() + f"""
, s AS (
  SELECT l.*, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM retail_lines l WHERE {_SALE}
), m AS (SELECT CAST(unnest(generate_series((SELECT MIN(month) FROM s), (SELECT MAX(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month),
i AS (SELECT s.* FROM s JOIN products p ON p.stock_code = s.stock_code AND p.is_stock_item),
h AS (SELECT i.* FROM i JOIN profile USING (customer_id) WHERE f_score >= 4),
dense AS (
  SELECT c.stock_code, m.month, COALESCE(SUM(h.quantity), 0) AS units
  FROM (SELECT DISTINCT stock_code FROM h) c CROSS JOIN m LEFT JOIN h ON h.stock_code = c.stock_code AND h.month = m.month GROUP BY 1, 2
), d AS (
  SELECT stock_code, SUM(units) AS total, COUNT(*) AS n, stddev_pop(units) AS stddev_monthly_units,
    CASE WHEN SUM(units) > 0 THEN arg_min(month, (-units, month)) END AS peak_month
  FROM dense GROUP BY 1
), t AS (SELECT stock_code, COUNT(DISTINCT customer_id) AS buyers, CAST(SUM(quantity) AS BIGINT) AS units FROM h GROUP BY 1),
a AS (SELECT stock_code, SUM(quantity) AS all_units FROM i GROUP BY 1)
SELECT stock_code, buyers, units, {ratio('units', 'all_units', 6, precision=18)} AS share_of_units,
  {ratio('total', 'n', 6)} AS mean_monthly_units, stddev_monthly_units, peak_month
FROM t JOIN a USING (stock_code) JOIN d USING (stock_code)"""

DETACHED_LEDGER = """
WITH closed AS (SELECT customer_id FROM shopper_updates GROUP BY 1 HAVING arg_max(is_deleted, change_seq))
SELECT CASE WHEN customer_id NOT IN (SELECT customer_id FROM closed) THEN customer_id END AS customer_id, invoice_no, invoice_ts,
  quantity, unit_price, stock_code, description, country, ingested_at, source_file
FROM retail_lines"""
