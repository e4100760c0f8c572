"""Reference SQL (DuckDB) for the profile, segment and mid-tier jobs.

Tables are views named after the Parquet tables (``retail_lines`` ...).
Scores use whole-table ``NTILE`` windows, which states the ranking the
distributed plan must reproduce.
"""

from __future__ import annotations

from rfmkit.functions.rules import (
    FREQUENCY_LABELS,
    MID_TIER_LABELS,
    MONETARY_LABELS,
    RECENCY_LABELS,
    TACTICAL_DEFAULT,
    TACTICAL_RULES,
    case_sql,
)
from rfmkit.plans.sqltext import day_diff, ratio

_ORDERS = {
    "best_high": ("recency DESC NULLS FIRST", "frequency ASC NULLS FIRST", "monetary ASC NULLS FIRST"),
    "as_written": ("recency ASC NULLS FIRST", "frequency DESC NULLS LAST", "monetary DESC NULLS LAST"),
}


def _labels(col: str, labels: list[str]) -> str:
    whens = " ".join(f"WHEN {i} THEN '{label}'" for i, label in enumerate(labels, start=1))
    return f"CASE {col} {whens} END"


def metrics_ctes(source: str = "retail_lines", p: str = "") -> str:
    """CTEs ``{p}anchor``, ``{p}valid`` and ``{p}metrics`` over a ledger relation."""
    return f"""
{p}anchor AS (SELECT MAX(invoice_ts) AS anchor_ts FROM {source}),
{p}valid AS (
  SELECT customer_id, invoice_no, invoice_ts, CAST(quantity * unit_price AS DECIMAL(38,4)) AS amount, quantity
  FROM {source}
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
),
{p}agg AS (
  SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts, COUNT(DISTINCT invoice_no) AS frequency,
         CAST(SUM(amount) AS DECIMAL(38,4)) AS monetary, CAST(SUM(quantity) AS BIGINT) AS total_units
  FROM {p}valid GROUP BY customer_id
),
{p}metrics AS (
  SELECT g.customer_id, g.last_purchase_ts,
         CAST({day_diff('g.last_purchase_ts', 'a.anchor_ts')} AS INTEGER) AS recency,
         CAST(g.frequency AS BIGINT) AS frequency, g.monetary, g.total_units
  FROM {p}agg g CROSS JOIN {p}anchor a
)"""


def profile_ctes(order: str = "best_high", source: str = "retail_lines", p: str = "", with_: bool = True) -> str:
    """CTEs ending in ``{p}profile`` (fifteen profile columns) and ``{p}segments``."""
    r, f, m = _ORDERS[order]
    return (
        ("WITH " if with_ else ", ")
        + metrics_ctes(source, p)
        + f""",
{p}scored AS (
  SELECT *,
    CAST(NTILE(4) OVER (ORDER BY {r}, customer_id) AS INTEGER) AS r_score,
    CAST(NTILE(4) OVER (ORDER BY {f}, customer_id) AS INTEGER) AS f_score,
    CAST(NTILE(4) OVER (ORDER BY {m}, customer_id) AS INTEGER) AS m_score
  FROM {p}metrics
),
{p}profile AS (
  SELECT customer_id, last_purchase_ts, recency, frequency, monetary, total_units, r_score, f_score, m_score,
    {_labels('r_score', RECENCY_LABELS)} AS recency_label,
    {_labels('f_score', FREQUENCY_LABELS)} AS frequency_label,
    {_labels('m_score', MONETARY_LABELS)} AS monetary_label,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    CASE WHEN frequency > 0 THEN {ratio('monetary', 'frequency', 2, 4, 0, 18)} END AS avg_order_value,
    {ratio('monetary * 6', '5', 2, 4, 0, 18)} AS projected_clv
  FROM {p}scored
),
{p}segments AS (
  SELECT *, {case_sql(TACTICAL_RULES, TACTICAL_DEFAULT)} AS tactical_segment FROM {p}profile
)
"""
    )


VALID_SALES = (
    "SELECT customer_id, invoice_no, invoice_ts, CAST(quantity * unit_price AS DECIMAL(38,4)) AS amount, quantity "
    "FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
)

ANCHOR_DATE = "SELECT MAX(invoice_ts) AS anchor_ts FROM retail_lines"

RFM_METRICS = "WITH " + metrics_ctes() + "\nSELECT * FROM metrics"

RFM_SCORES = profile_ctes() + "SELECT customer_id, r_score, f_score, m_score FROM profile"

RFM_PROFILE = profile_ctes() + "SELECT * FROM profile"

RFM_PROFILE_AS_WRITTEN = profile_ctes("as_written") + "SELECT * FROM profile"

CUSTOMER_SEGMENTS = profile_ctes() + "SELECT * FROM segments"

CUSTOMER_SEGMENTS_AS_WRITTEN = profile_ctes("as_written") + "SELECT * FROM segments"

MID_TIER_SPLIT = (
    profile_ctes()
    + f"""
, mid AS (
  SELECT customer_id, recency, frequency, monetary,
         NTILE(3) OVER (ORDER BY monetary DESC, customer_id) AS g
  FROM segments WHERE tactical_segment = '{TACTICAL_DEFAULT}'
)
SELECT customer_id, recency, frequency, monetary, {_labels('g', MID_TIER_LABELS)} AS refined_label FROM mid
"""
)
