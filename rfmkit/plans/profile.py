"""The RFM profile: one row per customer with a valid sale.

Pipeline: ledger -> valid sales -> per-customer metrics (with the anchor
date) -> quartile scores -> labels, code, order value and projected CLV.

Scores are relative: every customer is ranked against all others, so the
profile is rebuilt in full from the whole ledger. Ranking uses the exact
distributed positions of :mod:`rfmkit.operators.ranking`, never a window with
no partition key.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rfmkit.functions.dates import day_diff
from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.functions.rules import FREQUENCY_LABELS, MONETARY_LABELS, RECENCY_LABELS, label_column
from rfmkit.operators.ranking import with_ntiles

#: Score direction where 4 marks the best customer on each axis.
BEST_HIGH = "best_high"
#: Inverted score direction, kept for continuity with older reports: 1 marks the best customer.
AS_WRITTEN = "as_written"

PROFILE_COLUMNS = [
    "customer_id",
    "last_purchase_ts",
    "recency",
    "frequency",
    "monetary",
    "total_units",
    "r_score",
    "f_score",
    "m_score",
    "recency_label",
    "frequency_label",
    "monetary_label",
    "rfm_score",
    "avg_order_value",
    "projected_clv",
]

PROFILE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("last_purchase_ts", TimestampNTZType()),
        StructField("recency", IntegerType()),
        StructField("frequency", LongType()),
        StructField("monetary", DecimalType(38, 4)),
        StructField("total_units", LongType()),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("recency_label", StringType()),
        StructField("frequency_label", StringType()),
        StructField("monetary_label", StringType()),
        StructField("rfm_score", StringType()),
        StructField("avg_order_value", DecimalType(18, 2)),
        StructField("projected_clv", DecimalType(18, 2)),
    ]
)

DEFAULT_GROSS_MARGIN = Fraction(2, 5)
DEFAULT_LIFESPAN_YEARS = Fraction(3)


def as_fraction(x) -> Fraction:
    """Exact fraction of a parameter given as int, str, Decimal, float or Fraction."""
    if isinstance(x, Fraction):
        return x
    if isinstance(x, float):
        return Fraction(str(x))
    return Fraction(x)


def is_valid_sale() -> Column:
    """A line counts as a sale: known customer, positive quantity, positive price.

    A null quantity or price makes the predicate null, which a filter or a
    ``when`` treats as false; plain comparisons let the filter reach the
    Parquet scan.
    """
    return F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def valid_sales(ledger: DataFrame) -> DataFrame:
    """Ledger lines that count as sales, with their exact amount. Repeated lines are kept."""
    return ledger.where(is_valid_sale()).select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        line_amount().cast(DecimalType(38, 4)).alias("amount"),
        "quantity",
    )


def anchor_date(ledger: DataFrame) -> DataFrame:
    """One row: ``anchor_ts``, the latest invoice time over every ledger line, unfiltered."""
    return ledger.agg(F.max("invoice_ts").alias("anchor_ts"))


def anchor_day(ledger: DataFrame) -> _dt.date | None:
    """Calendar date of the anchor, or None for a ledger with no dated line."""
    ts = anchor_date(ledger).first()["anchor_ts"]
    return ts.date() if ts is not None else None


def date_literal(day: _dt.date | None) -> Column:
    return F.lit(day).cast(DateType()) if day is not None else F.lit(None).cast(DateType())


def rfm_metrics(ledger: DataFrame, anchor: _dt.date | None = None) -> DataFrame:
    """Per customer over valid sales: last purchase, recency, distinct invoices, spend and units.

    ``anchor`` defaults to the date of the latest invoice time in ``ledger``.
    """
    if anchor is None:
        anchor = anchor_day(ledger)
    sales = valid_sales(ledger)
    per_customer = sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("amount").cast(DecimalType(38, 4)).alias("monetary"),
        F.sum("quantity").cast("bigint").alias("total_units"),
    )
    return per_customer.select(
        "customer_id",
        "last_purchase_ts",
        day_diff("last_purchase_ts", date_literal(anchor)).cast("int").alias("recency"),
        "frequency",
        "monetary",
        "total_units",
    )


def score_specs(order: str = BEST_HIGH) -> dict[str, tuple[str, bool, bool]]:
    """Per score: the metric it sorts on, whether ascending, and whether nulls come first.

    Buckets are numbered from the start of the order; ties are broken by
    customer id ascending.
    """
    if order == BEST_HIGH:
        return {
            "r_score": ("recency", False, True),
            "f_score": ("frequency", True, True),
            "m_score": ("monetary", True, True),
        }
    if order == AS_WRITTEN:
        return {
            "r_score": ("recency", True, True),
            "f_score": ("frequency", False, False),
            "m_score": ("monetary", False, False),
        }
    raise ValueError(f"unknown score order {order!r}")


def rfm_scores(
    metrics: DataFrame, order: str = BEST_HIGH, buckets: int = 4, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``: exact quartiles over all customers.

    Each score is an exact ``NTILE(4)`` over its own total order, ties broken by
    customer id, computed from distributed positions; the three scores share
    one sort. With ``partition_by`` the quartiles are within each group.
    """
    return with_ntiles(metrics, score_specs(order), buckets, "customer_id", partition_by)


def with_score_labels(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {
            "recency_label": label_column("r_score", RECENCY_LABELS),
            "frequency_label": label_column("f_score", FREQUENCY_LABELS),
            "monetary_label": label_column("m_score", MONETARY_LABELS),
        }
    )


def with_rfm_code(scored: DataFrame) -> DataFrame:
    """``rfm_score``: the R, F and M digits as text, such as ``"421"``."""
    return scored.withColumn(
        "rfm_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def avg_order_value(monetary="monetary", frequency="frequency") -> Column:
    """Spend per distinct invoice to two places; null when there is no invoice."""
    m = F.col(monetary) if isinstance(monetary, str) else monetary
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    return F.when(f > 0, round_ratio(m, f, 2, 18))


def projected_clv(
    monetary="monetary", gross_margin=DEFAULT_GROSS_MARGIN, lifespan_years=DEFAULT_LIFESPAN_YEARS
) -> Column:
    """Historical spend times margin times an assumed lifespan, to two places."""
    m = F.col(monetary) if isinstance(monetary, str) else monetary
    factor = as_fraction(gross_margin) * as_fraction(lifespan_years)
    return round_ratio(m * F.lit(factor.numerator), F.lit(factor.denominator), 2, 18)


def rfm_profile(
    ledger: DataFrame,
    order: str = BEST_HIGH,
    gross_margin=DEFAULT_GROSS_MARGIN,
    lifespan_years=DEFAULT_LIFESPAN_YEARS,
    anchor: _dt.date | None = None,
) -> DataFrame:
    """The fifteen-column RFM profile of a ledger."""
    metrics = rfm_metrics(ledger, anchor)
    scored = rfm_scores(metrics, order)
    full = with_rfm_code(with_score_labels(scored)).withColumns(
        {
            "avg_order_value": avg_order_value(),
            "projected_clv": projected_clv("monetary", gross_margin, lifespan_years),
        }
    )
    return full.select(PROFILE_COLUMNS)
