"""Rule tables: score labels and the ordered segment rules.

Each rule set is ordered data: a list of (condition, label) pairs where the
first matching condition wins, plus a fallback label. Conditions are SQL
predicates over ``r_score``, ``f_score`` and ``m_score`` so that the same rule
set can become a Column (``F.expr``) or the text of a published SQL view.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score labels for scores 1..4, in score order (1 = weakest, 4 = strongest).
RECENCY_LABELS = ["Longest Dormant", "Dormant", "Recent", "Most Recent"]
FREQUENCY_LABELS = ["Lowest Volume", "Frequent", "More Frequent", "Most Frequent"]
MONETARY_LABELS = ["Lowest Spend", "Moderately Spend", "More Spend", "Most Spend"]

# Tactical segments, first match wins.
TACTICAL_RULES = [
    ("r_score >= 4 AND f_score >= 4 AND m_score >= 4", "Champions / VIP"),
    ("r_score >= 3 AND f_score >= 4", "Loyal Customers"),
    ("r_score >= 4 AND f_score = 1", "Promising New Customers"),
    ("m_score >= 4 AND f_score <= 2", "Big Spenders (Infrequent)"),
    ("r_score <= 2 AND f_score >= 3", "At Risk / High Churn Likelihood"),
    ("r_score <= 1 AND f_score <= 1", "Lost / Dormant"),
]
TACTICAL_DEFAULT = "Mid-Tier Standard"

# Marketing budget priorities, first match wins.
BUDGET_RULES = [
    ("r_score >= 4 AND f_score >= 4", "High Priority (Engaged Value)"),
    ("r_score >= 3 AND f_score >= 3", "Medium Priority (Nurture)"),
]
BUDGET_DEFAULT = "Low Priority (Cold / Low Value)"

# Promotion tracks, first match wins; spend plays no part.
PROMOTION_RULES = [
    ("r_score >= 4 AND f_score >= 4", "VIP - Loyalty Rewards & Exclusives"),
    ("r_score <= 2 AND f_score >= 3", "At Risk - Winback High-Discount Incentives"),
    ("f_score = 1", "New - Welcome Onboarding Offers"),
]
PROMOTION_DEFAULT = "Standard Contextual Campaign"

# Labels of the three spend groups of the mid-tier split, group 1 first.
MID_TIER_LABELS = [
    "Mid-Tier High Value (Upsell Candidate)",
    "Mid-Tier Core Stable",
    "Mid-Tier Marginal Value",
]


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def case_sql(rules, default: str | None) -> str:
    """SQL ``CASE`` text for an ordered rule set."""
    branches = " ".join(f"WHEN {cond} THEN {_quote(label)}" for cond, label in rules)
    tail = f" ELSE {_quote(default)}" if default is not None else ""
    return f"CASE {branches}{tail} END"


def rule_column(rules, default: str | None) -> Column:
    """An ordered rule set as a Column; the first matching rule wins."""
    return F.expr(case_sql(rules, default))


def label_column(score, labels) -> Column:
    """Map a score 1..len(labels) to its label; other values give null."""
    score = F.col(score) if isinstance(score, str) else score
    out = None
    for i, label in enumerate(labels, start=1):
        out = F.when(score == i, label) if out is None else out.when(score == i, label)
    return out
