"""Reference SQL (DuckDB) for the reports on the profile."""

from __future__ import annotations

from rfmkit.functions.rules import BUDGET_DEFAULT, BUDGET_RULES, PROMOTION_DEFAULT, PROMOTION_RULES, case_sql
from rfmkit.plans.profile_sql import profile_ctes
from rfmkit.plans.sqltext import ratio

_P = profile_ctes()

VIP_CUSTOMERS = _P + """
SELECT customer_id, recency, frequency, monetary, rfm_score, projected_clv FROM profile
WHERE r_score >= 4 AND f_score >= 4 AND m_score >= 4 ORDER BY monetary DESC, customer_id"""

AT_RISK_CUSTOMERS = _P + """
SELECT customer_id, recency, frequency, monetary, rfm_score, projected_clv FROM profile
WHERE r_score <= 2 AND f_score >= 3 AND m_score >= 4 ORDER BY recency DESC NULLS FIRST, customer_id"""

_PERCENTILE_PARTS = """
, pos AS (SELECT customer_id, monetary, ROW_NUMBER() OVER (ORDER BY monetary, customer_id) - 1 AS i FROM profile),
cnt AS (SELECT COUNT(*) AS n FROM profile),
parts AS (SELECT n, (3 * (n - 1)) // 4 AS lo, (3 * (n - 1)) % 4 AS rem FROM cnt),
xs AS (
  SELECT p.n, p.rem,
         MAX(CASE WHEN pos.i = p.lo THEN pos.monetary END) AS x_lo,
         MAX(CASE WHEN pos.i = p.lo + CASE WHEN p.rem > 0 THEN 1 ELSE 0 END THEN pos.monetary END) AS x_hi
  FROM parts p LEFT JOIN pos ON TRUE GROUP BY p.n, p.rem
)"""

SPEND_PERCENTILE = _P + _PERCENTILE_PARTS + f"""
SELECT CAST(n AS BIGINT) AS customers, {ratio('x_lo * 4 + rem * (x_hi - x_lo)', '4', 6, 4, 0, 38)} AS p75_monetary FROM xs"""

DORMANT_HIGH_SPENDERS = _P + _PERCENTILE_PARTS + """
SELECT pr.customer_id, pr.recency, pr.frequency, pr.monetary, pr.projected_clv
FROM profile pr CROSS JOIN xs
WHERE pr.recency > 90 AND pr.monetary * 4 >= xs.x_lo * 4 + xs.rem * (xs.x_hi - xs.x_lo)
ORDER BY pr.monetary DESC, pr.customer_id"""

BUDGET_SEGMENTS = _P + f"""
, b AS (SELECT {case_sql(BUDGET_RULES, BUDGET_DEFAULT)} AS budget_segment, monetary, projected_clv FROM profile)
SELECT budget_segment, CAST(COUNT(*) AS BIGINT) AS customer_count, CAST(SUM(monetary) AS DECIMAL(38,4)) AS total_revenue,
       {ratio('SUM(projected_clv)', 'COUNT(*)', 6, 2, 0, 38)} AS avg_projected_clv
FROM b GROUP BY budget_segment ORDER BY total_revenue DESC"""

PROMOTION_STRATEGY = _P + f"""
SELECT customer_id, rfm_score, {case_sql(PROMOTION_RULES, PROMOTION_DEFAULT)} AS promotion_strategy FROM profile"""

CLV_RANKING = _P + """
SELECT customer_id, frequency, monetary, avg_order_value, projected_clv FROM profile ORDER BY projected_clv DESC, customer_id"""

LOW_VALUE_CUSTOMERS = _P + """
SELECT customer_id, recency, frequency, monetary, rfm_score FROM profile
WHERE f_score <= 2 AND m_score <= 2 ORDER BY monetary ASC, customer_id"""

HEAVY_BUYERS = _P + """
SELECT customer_id, frequency, monetary, total_units FROM profile WHERE f_score >= 4 ORDER BY total_units DESC, customer_id"""

ACTIVE_LOW_SPENDERS = _P + """
SELECT customer_id, recency, frequency, monetary, rfm_score FROM profile
WHERE rfm_score IN ('421', '321') ORDER BY recency ASC, customer_id"""

SUPPRESSION_LIST = _P + """
SELECT customer_id, recency, frequency, monetary, rfm_score FROM profile
WHERE rfm_score = '111' AND recency > 300 ORDER BY recency DESC, customer_id"""

BASKET_BY_SCORE = _P + f"""
SELECT r.rfm_score, CAST(COUNT(DISTINCT r.customer_id) AS BIGINT) AS unique_customers,
       {ratio('SUM(r.monetary)', 'COUNT(*)', 6, 4, 0, 38)} AS avg_total_spend,
       CAST(SUM(r.frequency) // COUNT(*) AS BIGINT) AS avg_purchase_frequency,
       CAST(SUM(b.quantity) AS BIGINT) AS total_units_purchased,
       CASE WHEN SUM(b.quantity) <> 0 THEN {ratio('SUM(b.quantity * b.unit_price)', 'SUM(b.quantity)', 2, 4, 0, 18)} END AS avg_unit_price
FROM profile r JOIN retail_lines b ON r.customer_id = b.customer_id
GROUP BY r.rfm_score ORDER BY avg_total_spend DESC"""


def _shares(key: str, relation: str) -> str:
    return f"""
, g AS (SELECT {key}, COUNT(*) AS customers, CAST(SUM(monetary) AS DECIMAL(38,4)) AS revenue FROM {relation} GROUP BY {key}),
t AS (SELECT SUM(customers) AS tc, SUM(revenue) AS tr FROM g)
SELECT {key}, CAST(customers AS BIGINT) AS customers, revenue,
       {ratio('customers', 'tc', 6, 0, 0, 18)} AS customer_share,
       CASE WHEN tr <> 0 THEN {ratio('revenue', 'tr', 6, 4, 4, 18)} END AS revenue_share
FROM g CROSS JOIN t"""


SEGMENT_DISTRIBUTION = _P + _shares("tactical_segment", "segments")

RFM_CODE_DISTRIBUTION = _P + _shares("rfm_score", "profile")

REVENUE_CONCENTRATION = _P + f"""
, d AS (SELECT NTILE(10) OVER (ORDER BY monetary DESC, customer_id) AS decile, monetary FROM profile),
g AS (SELECT decile, COUNT(*) AS customers, CAST(SUM(monetary) AS DECIMAL(38,4)) AS revenue FROM d GROUP BY decile),
c AS (SELECT *, SUM(revenue) OVER (ORDER BY decile) AS cum, SUM(revenue) OVER () AS tot FROM g)
SELECT CAST(decile AS INTEGER) AS decile, CAST(customers AS BIGINT) AS customers, revenue,
       CASE WHEN tot <> 0 THEN {ratio('revenue', 'tot', 6, 4, 4, 18)} END AS revenue_share,
       CASE WHEN tot <> 0 THEN {ratio('cum', 'tot', 6, 4, 4, 18)} END AS cumulative_share
FROM c ORDER BY decile"""


def _spend_quartile_picks() -> str:
    parts = []
    for name, num, den in (("p25", 1, 4), ("p50", 1, 2), ("p75", 3, 4)):
        lo = f"((n - 1) * {num}) // {den}"
        rem = f"((n - 1) * {num}) % {den}"
        parts.append(
            f"MAX(CASE WHEN pos = {lo} THEN monetary END) AS {name}_lo, "
            f"MAX(CASE WHEN pos = {lo} + CASE WHEN {rem} > 0 THEN 1 ELSE 0 END THEN monetary END) AS {name}_hi, "
            f"MAX({rem}) AS {name}_rem"
        )
    return ",\n  ".join(parts)


SPEND_QUARTILES_BY_SEGMENT = _P + f"""
, r AS (
  SELECT tactical_segment, monetary,
    ROW_NUMBER() OVER (PARTITION BY tactical_segment ORDER BY monetary, customer_id) - 1 AS pos,
    COUNT(*) OVER (PARTITION BY tactical_segment) AS n
  FROM segments WHERE monetary IS NOT NULL
), g AS (
  SELECT tactical_segment, MAX(n) AS customers,
  {_spend_quartile_picks()}
  FROM r GROUP BY tactical_segment
)
SELECT tactical_segment, CAST(customers AS BIGINT) AS customers,
  {ratio('p25_lo * 4 + p25_rem * (p25_hi - p25_lo)', '4', 4, 4, 0, 38)} AS p25_monetary,
  {ratio('p50_lo * 2 + p50_rem * (p50_hi - p50_lo)', '2', 4, 4, 0, 38)} AS p50_monetary,
  {ratio('p75_lo * 4 + p75_rem * (p75_hi - p75_lo)', '4', 4, 4, 0, 38)} AS p75_monetary
FROM g"""
