"""Reference SQL (DuckDB) for the lifetime-value jobs and the negative-balance audit."""

from __future__ import annotations

from rfmkit.plans.sqltext import day_diff, hugeint, ratio, ratio_units

_FACTORS = f"""
factors AS (
  SELECT customer_id, COUNT(invoice_no) AS n, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS v,
         MIN(invoice_ts) AS first_ts, MAX(invoice_ts) AS last_ts,
         {day_diff('MIN(invoice_ts)', 'MAX(invoice_ts)')} AS d
  FROM {{source}} GROUP BY customer_id
)"""


def factors_cte(source: str = "retail_lines") -> str:
    return _FACTORS.replace("{source}", source)


def _clv(num: int, den: int, zero: str) -> str:
    """Order value * yearly rate * num / den, rounded once; ``zero`` when n = 0."""
    spanned = ratio(f"v * {1461 * num}", f"d * {4 * den}", 2, 4, 0, 18)
    flat = ratio(f"v * {num}", str(den), 2, 4, 0, 18)
    return f"CASE WHEN n = 0 THEN {zero} WHEN d > 0 THEN {spanned} ELSE {flat} END"


def _estimated_select(num: int, den: int) -> str:
    return f"""
SELECT customer_id, CAST(n AS BIGINT) AS total_orders, {ratio('v', '1', 2, 4, 0, 18)} AS historical_clv,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio('v', 'n', 2, 4, 0, 18)} END AS avg_order_value,
       CASE WHEN d > 0 THEN {ratio('n * 1461', 'd * 4', 1, 0, 0, 18)} ELSE CAST(n AS DECIMAL(18,1)) END AS purchase_frequency_per_year,
       {_clv(num, den, 'CAST(0 AS DECIMAL(18,2))')} AS estimated_clv
FROM factors ORDER BY estimated_clv DESC NULLS LAST, customer_id NULLS FIRST"""


CUSTOMER_ACTIVITY = "WITH " + factors_cte() + f"""
SELECT customer_id, CAST(n AS BIGINT) AS total_orders, v AS revenue, first_ts, last_ts,
       {ratio('d * 4', '1461', 6, 0, 0, 18)} AS active_years,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(38,6)) ELSE {ratio('v', 'n', 6, 4, 0, 38)} END AS avg_order_value,
       CASE WHEN d > 0 THEN {ratio('n * 1461', 'd * 4', 6, 0, 0, 38)} ELSE CAST(n AS DECIMAL(38,6)) END AS purchase_frequency_per_year
FROM factors"""

ESTIMATED_CLV = "WITH " + factors_cte() + _estimated_select(3, 1)

ESTIMATED_CLV_MARGIN = "WITH " + factors_cte() + _estimated_select(6, 5)

PREDICTIVE_NET_CLV = "WITH " + factors_cte() + f"""
SELECT customer_id, CAST(n AS BIGINT) AS total_orders, {ratio('v', '1', 2, 4, 0, 18)} AS historical_revenue,
       CASE WHEN n > 0 THEN {ratio('v', 'n', 2, 4, 0, 18)} END AS avg_order_value,
       CASE WHEN d > 0 THEN {ratio('n * 1461', 'd * 4', 1, 0, 0, 18)} ELSE CAST(n AS DECIMAL(18,1)) END AS annual_frequency,
       {_clv(8, 5, 'NULL')} AS predictive_net_clv
FROM factors ORDER BY predictive_net_clv DESC NULLS LAST, customer_id NULLS FIRST"""

CLV_EXCLUDING_ACCOUNTS = (
    "WITH kept AS (SELECT * FROM retail_lines WHERE customer_id IS NULL OR customer_id NOT IN "
    "(SELECT customer_id FROM account_exclusions WHERE customer_id IS NOT NULL)), "
    + factors_cte("kept")
    + _estimated_select(3, 1)
)

_CHURNED = f"""
anchor AS (SELECT MAX(invoice_ts) AS anchor_ts FROM retail_lines),
per AS (SELECT customer_id, MIN(invoice_ts) AS f, MAX(invoice_ts) AS l FROM retail_lines
        WHERE customer_id IS NOT NULL GROUP BY customer_id),
churned AS (SELECT {day_diff('f', 'l')} AS span FROM per CROSS JOIN anchor WHERE {day_diff('l', 'anchor_ts')} > 90),
life AS (SELECT COUNT(*) AS cnt, SUM(span) AS total FROM churned)"""

OBSERVED_LIFESPAN = "WITH " + _CHURNED + f"""
SELECT CAST(cnt AS BIGINT) AS churned_customers,
       CASE WHEN cnt > 0 THEN {ratio('total * 4', 'cnt * 1461', 6, 0, 0, 18)} ELSE CAST(3 AS DECIMAL(18,6)) END AS observed_lifespan_years
FROM life"""

ESTIMATED_CLV_OBSERVED_LIFESPAN = "WITH " + _CHURNED + ", " + factors_cte() + f"""
SELECT customer_id, CAST(n AS BIGINT) AS total_orders, {ratio('v', '1', 2, 4, 0, 18)} AS historical_clv,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio('v', 'n', 2, 4, 0, 18)} END AS avg_order_value,
       CASE WHEN d > 0 THEN {ratio('n * 1461', 'd * 4', 1, 0, 0, 18)} ELSE CAST(n AS DECIMAL(18,1)) END AS purchase_frequency_per_year,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(18,2))
            WHEN cnt = 0 AND d > 0 THEN {ratio('v * 4383', 'd * 4', 2, 4, 0, 18)}
            WHEN cnt = 0 THEN {ratio('v * 3', '1', 2, 4, 0, 18)}
            WHEN d > 0 THEN {ratio('v * total', 'd * cnt', 2, 4, 0, 18)}
            ELSE {ratio('v * total * 4', 'cnt * 1461', 2, 4, 0, 18)} END AS estimated_clv
FROM factors CROSS JOIN life ORDER BY estimated_clv DESC NULLS LAST, customer_id NULLS FIRST"""

_V = hugeint("v", 4)
_L = hugeint("s.lifespan_years", 2)
_G = hugeint("s.gross_margin", 4)
_C = hugeint("s.churn_rate", 4)

CLV_SCENARIO_GRID = "WITH " + factors_cte() + f"""
SELECT customer_id, s.scenario_id,
  CASE WHEN n = 0 OR v IS NULL THEN NULL
       WHEN d > 0 THEN {ratio_units(f'{_V} * 1461 * {_L} * {_G}', f'CAST(d AS HUGEINT) * 4 * 1000000', 2, 4, 0, 18)}
       ELSE {ratio_units(f'{_V} * {_L} * {_G}', 'CAST(1000000 AS HUGEINT)', 2, 4, 0, 18)} END AS estimated_clv,
  CASE WHEN n = 0 OR v IS NULL OR s.churn_rate = 0 THEN NULL
       WHEN d > 0 THEN {ratio_units(f'{_V} * 1461 * {_G}', f'CAST(d AS HUGEINT) * 4 * {_C}', 2, 4, 0, 18)}
       ELSE {ratio_units(f'{_V} * {_G}', _C, 2, 4, 0, 18)} END AS predictive_net_clv
FROM factors CROSS JOIN clv_scenarios s"""

NEGATIVE_BALANCES = """
WITH per AS (
  SELECT customer_id,
         CAST(COALESCE(SUM(CASE WHEN quantity * unit_price > 0 THEN quantity * unit_price END), 0) AS DECIMAL(38,4)) AS sales,
         CAST(COALESCE(SUM(CASE WHEN quantity * unit_price < 0 THEN quantity * unit_price END), 0) AS DECIMAL(38,4)) AS refunds
  FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, sales, refunds, CAST(sales + refunds AS DECIMAL(38,4)) AS net, sales = 0 AS refund_without_sale
FROM per WHERE sales + refunds < 0"""
