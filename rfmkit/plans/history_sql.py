"""Reference SQL (DuckDB) for the history, product, audience and stream jobs.

The streams' final tables are stated as batch queries over all lines, which
is what a stream must converge to.
"""

from __future__ import annotations

from rfmkit.functions.rules import TACTICAL_DEFAULT, TACTICAL_RULES, case_sql
from rfmkit.plans.ledger_sql import SHOPPER_LATEST
from rfmkit.plans.lifetime_sql import factors_cte
from rfmkit.plans.profile_sql import profile_ctes
from rfmkit.plans.sqltext import ratio

_PAST = "(SELECT * FROM retail_lines WHERE invoice_ts <= (SELECT MAX(invoice_ts) FROM retail_lines) - INTERVAL 180 DAY)"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _trim(col: str) -> str:
    return _TRIM.format(c=col)


RFM_SCORES_BY_COUNTRY = profile_ctes() + f"""
, lines AS (
  SELECT customer_id, lower({_trim('country')}) AS k, COUNT(*) AS n FROM valid_country
  WHERE country IS NOT NULL GROUP BY 1, 2
), home AS (
  SELECT customer_id, arg_min(k, (-n, k)) AS k FROM lines GROUP BY customer_id
), m AS (SELECT metrics.*, home.k FROM metrics LEFT JOIN home USING (customer_id))
SELECT customer_id, upper(k) AS home_country,
  CAST(NTILE(4) OVER (PARTITION BY k ORDER BY recency DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
  CAST(NTILE(4) OVER (PARTITION BY k ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
  CAST(NTILE(4) OVER (PARTITION BY k ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM m""".replace(
    "FROM valid_country",
    "FROM (SELECT * FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0)",
)

SEGMENT_MIGRATION = profile_ctes() + profile_ctes(source=_PAST, p="then_", with_=False) + """
SELECT COALESCE(t.tactical_segment, 'New') AS from_segment, n.tactical_segment AS to_segment, COUNT(*) AS customers
FROM segments n LEFT JOIN then_segments t USING (customer_id) GROUP BY 1, 2"""

CLV_HOLDOUT_BACKTEST = profile_ctes(source=_PAST, p="then_") + """
, fut AS (
  SELECT customer_id, SUM(quantity * unit_price) AS rev FROM retail_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND invoice_ts > (SELECT MAX(invoice_ts) FROM retail_lines) - INTERVAL 180 DAY
  GROUP BY customer_id
)
SELECT s.tactical_segment, COUNT(*) AS customers, CAST(SUM(s.projected_clv) AS DECIMAL(38,2)) AS predicted_clv,
  CAST(COALESCE(SUM(f.rev), 0) AS DECIMAL(38,4)) AS realised_revenue, COUNT(f.rev) AS repeat_buyers
FROM then_segments s LEFT JOIN fut f USING (customer_id) GROUP BY s.tactical_segment"""

MONTHLY_SEGMENT_SNAPSHOTS = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(invoice_ts)), date_trunc('month', MAX(invoice_ts)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM retail_lines
), rows_in AS (
  SELECT months.m, l.* FROM months JOIN retail_lines l ON l.invoice_ts < months.m + INTERVAL 1 MONTH
), anchor AS (SELECT m, MAX(invoice_ts) AS anchor_ts FROM rows_in GROUP BY m),
met AS (
  SELECT m, customer_id, MAX(invoice_ts) AS last_ts, COUNT(DISTINCT invoice_no) AS frequency,
    CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS monetary
  FROM rows_in WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY m, customer_id
), sc AS (
  SELECT met.*, date_diff('day', CAST(last_ts AS DATE), CAST(a.anchor_ts AS DATE)) AS recency FROM met JOIN anchor a USING (m)
), scored AS (
  SELECT *,
    NTILE(4) OVER (PARTITION BY m ORDER BY recency DESC NULLS FIRST, customer_id) AS r_score,
    NTILE(4) OVER (PARTITION BY m ORDER BY frequency, customer_id) AS f_score,
    NTILE(4) OVER (PARTITION BY m ORDER BY monetary, customer_id) AS m_score
  FROM sc
)
SELECT m AS snapshot_month, {case_sql(TACTICAL_RULES, TACTICAL_DEFAULT)} AS tactical_segment, COUNT(*) AS customers,
  CAST(SUM(monetary) AS DECIMAL(38,4)) AS monetary, CAST(SUM({ratio('monetary * 6', '5', 2, 4, 0, 18)}) AS DECIMAL(38,2)) AS projected_clv
FROM scored GROUP BY 1, 2"""

TOP_PRODUCTS_BY_SEGMENT = profile_ctes() + """
, g AS (
  SELECT s.tactical_segment, l.stock_code, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,4)) AS revenue,
    COUNT(DISTINCT l.customer_id) AS buyers
  FROM retail_lines l JOIN segments s USING (customer_id)
  WHERE l.quantity > 0 AND l.unit_price > 0 GROUP BY 1, 2
), r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY tactical_segment ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank FROM g)
SELECT tactical_segment, rank, stock_code, revenue, buyers FROM r WHERE rank <= 10"""

BASKET_PAIR_AFFINITY = """
WITH b AS (
  SELECT DISTINCT invoice_no, stock_code FROM retail_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND invoice_no IS NOT NULL
    AND stock_code NOT IN ('POST', 'M', 'D', 'FEE', 'SHIP', 'B')
), n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM b),
item AS (SELECT stock_code, COUNT(*) AS c FROM b GROUP BY 1),
pairs AS (
  SELECT x.stock_code AS code_a, y.stock_code AS code_b, COUNT(*) AS pair_invoices
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY 1, 2
)
SELECT code_a, code_b, pair_invoices, pair_invoices / n.n AS support, pair_invoices / ia.c AS confidence_a_to_b,
  pair_invoices / ib.c AS confidence_b_to_a, pair_invoices * n.n / (ia.c * ib.c) AS lift
FROM pairs CROSS JOIN n JOIN item ia ON ia.stock_code = code_a JOIN item ib ON ib.stock_code = code_b
WHERE pair_invoices >= GREATEST(2, CEIL(n.n / 1000))"""

_CLV = "WITH " + factors_cte() + f""", clv AS (
  SELECT customer_id,
    CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(18,2)) WHEN d > 0 THEN {ratio('v * 4383', 'd * 4', 2, 4, 0, 18)} ELSE {ratio('v * 3', '1', 2, 4, 0, 18)} END AS estimated_clv,
    CASE WHEN n = 0 THEN NULL WHEN d > 0 THEN {ratio('v * 11688', 'd * 20', 2, 4, 0, 18)} ELSE {ratio('v * 8', '5', 2, 4, 0, 18)} END AS predictive_net_clv
  FROM factors WHERE customer_id IS NOT NULL
)"""

_LATEST = SHOPPER_LATEST.strip()

CUSTOMER_360 = _CLV + profile_ctes(p="", with_=False) + f"""
, latest AS ({_LATEST.replace('WITH d AS', 'SELECT * FROM (WITH d AS', 1)}))
, ex AS (SELECT customer_id, list_sort(list(DISTINCT reason)) AS reasons FROM account_exclusions GROUP BY 1)
SELECT s.customer_id, s.rfm_score, s.tactical_segment, s.monetary, s.projected_clv, c.estimated_clv, c.predictive_net_clv,
  l.email, l.marketing_opt_in, ex.reasons IS NOT NULL AS is_excluded, COALESCE(ex.reasons, []) AS exclusion_reasons
FROM segments s LEFT JOIN clv c USING (customer_id) LEFT JOIN latest l USING (customer_id) LEFT JOIN ex USING (customer_id)"""

CLV_MODEL_COMPARISON = _CLV + profile_ctes(p="", with_=False) + """
, j AS (SELECT s.tactical_segment, s.projected_clv, c.estimated_clv, c.predictive_net_clv FROM segments s LEFT JOIN clv c USING (customer_id)),
g AS (
  SELECT tactical_segment, COUNT(*) AS customers,
    CAST(COALESCE(SUM(projected_clv), 0) AS DECIMAL(38,2)) AS sum_projected,
    CAST(COALESCE(SUM(estimated_clv), 0) AS DECIMAL(38,2)) AS sum_estimated,
    CAST(COALESCE(SUM(predictive_net_clv), 0) AS DECIMAL(38,2)) AS sum_predictive,
    COUNT(*) FILTER (WHERE predictive_net_clv IS NULL) AS customers_with_null_predictive
  FROM j GROUP BY 1
)
SELECT *, CASE WHEN sum_projected >= sum_estimated AND sum_projected >= sum_predictive THEN 'projected'
               WHEN sum_estimated >= sum_predictive THEN 'estimated' ELSE 'predictive' END AS top_model
FROM g"""

CAMPAIGN_AUDIENCE = profile_ctes() + f"""
, latest AS ({_LATEST.replace('WITH d AS', 'SELECT * FROM (WITH d AS', 1)}))
SELECT p.customer_id,
  CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'VIP - Loyalty Rewards & Exclusives'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk - Winback High-Discount Incentives'
       WHEN f_score = 1 THEN 'New - Welcome Onboarding Offers' ELSE 'Standard Contextual Campaign' END AS promotion_strategy,
  l.email
FROM profile p JOIN latest l USING (customer_id)
WHERE l.marketing_opt_in AND l.email IS NOT NULL AND length(l.email) > 0
  AND p.customer_id NOT IN (SELECT customer_id FROM account_exclusions)
  AND NOT (p.rfm_score = '111' AND p.recency > 300)"""

CAMPAIGN_AUDIENCE_BY_TRACK = profile_ctes() + f"""
, latest AS ({_LATEST.replace('WITH d AS', 'SELECT * FROM (WITH d AS', 1)})),
listed AS (SELECT DISTINCT customer_id FROM account_exclusions WHERE customer_id IS NOT NULL),
flags AS (
  SELECT
    CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'VIP - Loyalty Rewards & Exclusives'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk - Winback High-Discount Incentives'
         WHEN f_score = 1 THEN 'New - Welcome Onboarding Offers' ELSE 'Standard Contextual Campaign' END AS promotion_strategy,
    l.channel,
    l.customer_id IS NOT NULL AS has_open,
    l.customer_id IS NOT NULL AND coalesce(l.marketing_opt_in, false) AND l.email IS NOT NULL AND length(l.email) > 0
      AS contactable,
    x.customer_id IS NOT NULL AS listed,
    coalesce(p.rfm_score = '111' AND p.recency > 300, false) AS suppressed
  FROM profile p LEFT JOIN latest l USING (customer_id) LEFT JOIN listed x USING (customer_id)
)
SELECT promotion_strategy, channel, COUNT(*) AS profiled_customers,
  CAST(SUM(CASE WHEN has_open THEN 1 ELSE 0 END) AS BIGINT) AS open_accounts,
  CAST(SUM(CASE WHEN contactable THEN 1 ELSE 0 END) AS BIGINT) AS contactable,
  CAST(SUM(CASE WHEN contactable AND NOT listed THEN 1 ELSE 0 END) AS BIGINT) AS not_excluded,
  CAST(SUM(CASE WHEN contactable AND NOT listed AND NOT suppressed THEN 1 ELSE 0 END) AS BIGINT) AS audience
FROM flags GROUP BY 1, 2"""

STREAM_CUSTOMER_RUNNING_TOTALS = """
SELECT customer_id, MIN(invoice_ts) AS first_purchase_ts, MAX(invoice_ts) AS last_purchase_ts, COUNT(*) AS lines,
  COUNT(DISTINCT invoice_no) AS invoices, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS monetary,
  CAST(SUM(quantity) AS BIGINT) AS total_units, MAX(ingested_at) AS last_ingested_at
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY customer_id"""

STREAM_DAILY_REVENUE_UPSERT = """
SELECT CAST(invoice_ts AS DATE) AS sale_date, COUNT(*) AS lines,
  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,4)) AS net_revenue,
  COUNT(DISTINCT customer_id) AS buyers, MAX(ingested_at) AS last_ingested_at
FROM retail_lines GROUP BY 1"""

STREAM_HOURLY_SALES = """
SELECT date_trunc('hour', invoice_ts) AS hour_start, COUNT(*) AS lines,
  CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,4)) AS net_revenue,
  CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE quantity * unit_price > 0), 0) AS DECIMAL(38,4)) AS gross_sales,
  COUNT(DISTINCT customer_id) AS buyers
FROM retail_lines
WHERE invoice_ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(invoice_ts) <= 48 * 3600000000
GROUP BY 1"""

STREAM_NEGATIVE_BALANCE_ALERTS = """
WITH steps AS (
  SELECT customer_id, ingested_at, COALESCE(SUM(quantity * unit_price), 0) AS step
  FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
), walk AS (
  SELECT customer_id, ingested_at,
    CAST(SUM(step) OVER (PARTITION BY customer_id ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS net
  FROM steps
)
SELECT customer_id, MIN(ingested_at) AS alerted_at, CAST(arg_min(net, ingested_at) AS DECIMAL(38,4)) AS net_at_alert
FROM walk WHERE net < 0 GROUP BY customer_id"""

INCREMENTAL_METRICS_MERGE = """
SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts, COUNT(DISTINCT invoice_no) AS frequency,
  CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS monetary, CAST(SUM(quantity) AS BIGINT) AS total_units,
  COUNT(*) AS lines
FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY customer_id"""


def _normalised(col: str) -> str:
    inner = f"regexp_replace(nfc_normalize({col}), '\\s+', ' ', 'g')"
    return f"NULLIF(upper(regexp_replace({inner}, '^ +| +$', '', 'g')), '')"


PRODUCT_DESCRIPTION_VARIANTS = f"""
WITH l AS (SELECT stock_code, description, {_normalised('description')} AS norm FROM retail_lines WHERE stock_code IS NOT NULL),
raw AS (SELECT stock_code, COUNT(DISTINCT description) AS raw_variants FROM l GROUP BY 1),
t AS (SELECT stock_code, norm, COUNT(*) AS n FROM l WHERE norm IS NOT NULL GROUP BY 1, 2),
c AS (SELECT stock_code, COUNT(*) AS normalised_variants, arg_min(norm, (-n, norm)) AS top_description FROM t GROUP BY 1),
cat AS (SELECT stock_code, {_normalised('description')} AS cat FROM products)
SELECT c.stock_code, raw.raw_variants, c.normalised_variants, c.top_description,
  COALESCE(c.top_description = cat.cat, false) AS catalogue_match
FROM c JOIN raw USING (stock_code) LEFT JOIN cat USING (stock_code)"""
