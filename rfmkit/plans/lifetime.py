"""Customer lifetime value from every raw ledger line.

All lines count here: returns, free lines, adjustments and repeats, and the
anonymous lines form one customer of their own. Per customer let N be the
number of lines with an invoice number, V the net amount and d the calendar
days from the first to the last line. Order value is V / N and the yearly
purchase rate is N * 365.25 / d (or N when d is not positive), so a CLV of
``order value * rate * factor`` is the exact ratio

    V * 1461 * factor / (4 * d)   when d > 0,    V * factor   otherwise,

which is rounded once. Parameters are taken as exact fractions so that no
intermediate value is rounded.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StructField, StructType

from rfmkit.functions.dates import DAYS_PER_YEAR_DEN, DAYS_PER_YEAR_NUM, day_diff
from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.plans.profile import DEFAULT_GROSS_MARGIN, DEFAULT_LIFESPAN_YEARS, anchor_day, as_fraction, date_literal
from rfmkit.session import checkpoint_dir

DEFAULT_CHURN_RATE = Fraction(1, 4)
#: Largest scenario table that is expanded onto every customer row.
SCENARIO_LIMIT = 10_000


def _n() -> Column:
    return F.col("total_orders")


def _v() -> Column:
    return F.col("revenue")


def _d() -> Column:
    return F.col("span_days")


def customer_factors(ledger: DataFrame) -> DataFrame:
    """Per customer_id (null included): N, V, first and last time, and the day span d."""
    return ledger.groupBy("customer_id").agg(
        F.count("invoice_no").alias("total_orders"),
        F.sum(line_amount()).cast(DecimalType(38, 4)).alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    ).withColumn("span_days", day_diff("first_ts", "last_ts"))


def order_value(scale: int, zero_orders) -> Column:
    """V / N rounded once; ``zero_orders`` when N is 0."""
    return F.when(_n() == 0, zero_orders).otherwise(round_ratio(_v(), _n(), scale, 38 if scale > 2 else 18))


def yearly_frequency(scale: int, precision: int = 18) -> Column:
    """N * 365.25 / d when d > 0, otherwise N."""
    return F.when(
        _d() > 0, round_ratio(_n() * DAYS_PER_YEAR_NUM, _d() * DAYS_PER_YEAR_DEN, scale, precision)
    ).otherwise(_n().cast(DecimalType(precision, scale)))


def clv_value(factor_num, factor_den, zero_orders, scale: int = 2) -> Column:
    """Order value * yearly rate * (factor_num / factor_den), rounded once.

    ``factor_num`` and ``factor_den`` are integers or integer columns;
    ``zero_orders`` is the value for customers with N = 0.
    """
    fn = F.lit(factor_num) if not isinstance(factor_num, Column) else factor_num
    fd = F.lit(factor_den) if not isinstance(factor_den, Column) else factor_den
    # A measured factor's denominator grows with the number of customers, and 32 bits would not hold the product.
    spanned = round_ratio(_v() * fn * DAYS_PER_YEAR_NUM, _d().cast(LongType()) * fd * DAYS_PER_YEAR_DEN, scale, 18)
    flat = round_ratio(_v() * fn, fd, scale, 18)
    return F.when(_n() == 0, zero_orders).when(fd == 0, F.lit(None)).when(_d() > 0, spanned).otherwise(flat)


def customer_activity(ledger: DataFrame) -> DataFrame:
    """Order count, revenue, first and last time, active years, order value and yearly rate."""
    f = customer_factors(ledger)
    return f.select(
        "customer_id",
        "total_orders",
        "revenue",
        "first_ts",
        "last_ts",
        round_ratio(_d() * DAYS_PER_YEAR_DEN, F.lit(DAYS_PER_YEAR_NUM), 6, 18).alias("active_years"),
        order_value(6, F.lit(0)).cast(DecimalType(38, 6)).alias("avg_order_value"),
        yearly_frequency(6, 38).alias("purchase_frequency_per_year"),
    )


def _estimated(factors: DataFrame, factor: Fraction) -> DataFrame:
    return factors.select(
        "customer_id",
        "total_orders",
        F.round(_v(), 2).cast(DecimalType(18, 2)).alias("historical_clv"),
        order_value(2, F.lit(0)).cast(DecimalType(18, 2)).alias("avg_order_value"),
        yearly_frequency(1).alias("purchase_frequency_per_year"),
        clv_value(factor.numerator, factor.denominator, F.lit(0)).cast(DecimalType(18, 2)).alias("estimated_clv"),
    )


def _by_value(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_last(), F.col("customer_id").asc_nulls_first())


def estimated_clv(ledger: DataFrame, lifespan_years=DEFAULT_LIFESPAN_YEARS, gross_margin=1) -> DataFrame:
    """Order value * yearly rate * lifespan (* margin, 1 by default), highest first."""
    factor = as_fraction(lifespan_years) * as_fraction(gross_margin)
    return _by_value(_estimated(customer_factors(ledger), factor), "estimated_clv")


def predictive_net_clv(ledger: DataFrame, gross_margin=DEFAULT_GROSS_MARGIN, churn_rate=DEFAULT_CHURN_RATE) -> DataFrame:
    """Order value * annual rate * margin / churn rate; null for customers with no order."""
    factor = as_fraction(gross_margin) / as_fraction(churn_rate)
    f = customer_factors(ledger)
    null_dec = F.lit(None).cast(DecimalType(18, 2))
    out = f.select(
        "customer_id",
        "total_orders",
        F.round(_v(), 2).cast(DecimalType(18, 2)).alias("historical_revenue"),
        order_value(2, null_dec).cast(DecimalType(18, 2)).alias("avg_order_value"),
        yearly_frequency(1).alias("annual_frequency"),
        clv_value(factor.numerator, factor.denominator, null_dec).cast(DecimalType(18, 2)).alias("predictive_net_clv"),
    )
    return _by_value(out, "predictive_net_clv")


def exclude_customers(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose customer_id is not in ``ids``; null ids are never excluded."""
    listed = ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return df.join(listed, "customer_id", "left_anti")


def clv_excluding_accounts(ledger: DataFrame, exclusions: DataFrame, lifespan_years=DEFAULT_LIFESPAN_YEARS) -> DataFrame:
    """Estimated CLV without any listed account.

    Lines are reduced per customer first, so the anti-join runs at customer
    grain and the large anonymous and wholesale groups cost one row each.
    """
    factors = exclude_customers(customer_factors(ledger), exclusions)
    return _by_value(_estimated(factors, as_fraction(lifespan_years)), "estimated_clv")


def churned_lifespans(ledger: DataFrame, dormant_days: int = 90, anchor: _dt.date | None = None) -> DataFrame:
    """Known customers whose last line is over ``dormant_days`` before the anchor, with their span in days."""
    if anchor is None:
        anchor = anchor_day(ledger)
    per = (
        ledger.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))
    )
    return per.where(day_diff("last_ts", date_literal(anchor)) > dormant_days).select(
        "customer_id", day_diff("first_ts", "last_ts").alias("span_days")
    )


def observed_lifespan_parts(ledger: DataFrame, dormant_days: int = 90) -> DataFrame:
    """One row: churned customer count and the sum of their spans in days."""
    return churned_lifespans(ledger, dormant_days).agg(
        F.count(F.lit(1)).alias("churned_customers"), F.sum("span_days").cast(LongType()).alias("span_days")
    )


def observed_lifespan(ledger: DataFrame, dormant_days: int = 90, fallback=DEFAULT_LIFESPAN_YEARS) -> DataFrame:
    """One row: churned customers and their mean active span in years (``fallback`` with none)."""
    fb = as_fraction(fallback)
    parts = observed_lifespan_parts(ledger, dormant_days)
    cnt = F.col("churned_customers")
    years = F.when(
        cnt > 0, round_ratio(F.col("span_days") * DAYS_PER_YEAR_DEN, cnt * DAYS_PER_YEAR_NUM, 6, 18)
    ).otherwise(round_ratio(F.lit(fb.numerator), F.lit(fb.denominator), 6, 18))
    return parts.select(cnt.cast(LongType()).alias("churned_customers"), years.alias("observed_lifespan_years"))


def observed_lifespan_years(ledger: DataFrame, dormant_days: int = 90, fallback=DEFAULT_LIFESPAN_YEARS) -> Fraction:
    """The unrounded mean span of churned customers in years, as an exact fraction."""
    row = observed_lifespan_parts(ledger, dormant_days).first()
    if not row["churned_customers"]:
        return as_fraction(fallback)
    return Fraction(row["span_days"] * DAYS_PER_YEAR_DEN, row["churned_customers"] * DAYS_PER_YEAR_NUM)


def lifespan_from_factors(factors: DataFrame, dormant_days: int = 90, fallback=DEFAULT_LIFESPAN_YEARS) -> Fraction:
    """The unrounded mean span of churned customers in years, from per-customer factors.

    The anchor is the latest last line over all factor rows (the anonymous row
    included), which equals the latest invoice time of the whole ledger.
    """
    anchor_ts = factors.agg(F.max("last_ts")).first()[0]
    anchor = anchor_ts.date() if anchor_ts is not None else None
    churned = factors.where(
        F.col("customer_id").isNotNull() & (day_diff("last_ts", date_literal(anchor)) > dormant_days)
    )
    row = churned.agg(F.count(F.lit(1)).alias("n"), F.sum("span_days").cast(LongType()).alias("days")).first()
    if not row["n"]:
        return as_fraction(fallback)
    return Fraction(row["days"] * DAYS_PER_YEAR_DEN, row["n"] * DAYS_PER_YEAR_NUM)


def estimated_clv_observed_lifespan(ledger: DataFrame, dormant_days: int = 90) -> DataFrame:
    """Estimated CLV with the lifespan measured from churned customers instead of three years.

    The ledger is aggregated per customer once and checkpointed; the anchor,
    the churned customers' mean span and the CLV all come from those rows, so
    the ledger is read once rather than three times.
    """
    checkpoint_dir(ledger.sparkSession)
    factors = customer_factors(ledger).checkpoint(eager=True)
    years = lifespan_from_factors(factors, dormant_days)
    return _by_value(_estimated(factors, years), "estimated_clv")


SCENARIO_STRUCT = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("lifespan_num", LongType()),
        StructField("lifespan_den", LongType()),
        StructField("margin_num", LongType()),
        StructField("margin_den", LongType()),
        StructField("churn_num", LongType()),
        StructField("churn_den", LongType()),
    ]
)


def _scenario_literal(scenarios: DataFrame) -> Column:
    """The scenario table as an array literal of exact fractions, after checking its size."""
    if scenarios.limit(SCENARIO_LIMIT + 1).count() > SCENARIO_LIMIT:
        raise ValueError(f"more than {SCENARIO_LIMIT} CLV scenarios")
    items = []
    for row in scenarios.select("scenario_id", "lifespan_years", "gross_margin", "churn_rate").collect():
        life, margin, churn = (as_fraction(row[c]) for c in ("lifespan_years", "gross_margin", "churn_rate"))
        items.append(
            F.struct(
                F.lit(row["scenario_id"]).cast(LongType()).alias("scenario_id"),
                F.lit(life.numerator).cast(LongType()).alias("lifespan_num"),
                F.lit(life.denominator).cast(LongType()).alias("lifespan_den"),
                F.lit(margin.numerator).cast(LongType()).alias("margin_num"),
                F.lit(margin.denominator).cast(LongType()).alias("margin_den"),
                F.lit(churn.numerator).cast(LongType()).alias("churn_num"),
                F.lit(churn.denominator).cast(LongType()).alias("churn_den"),
            )
        )
    if not items:
        return F.array().cast(ArrayType(SCENARIO_STRUCT))
    return F.array(*items)


def clv_scenario_grid(ledger: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Estimated and churn-adjusted CLV of every customer under every stored scenario.

    The scenario table is a small parameter table (its size is checked); each
    customer row is expanded by the scenario list, so the work is one
    aggregation of the ledger and no join.
    """
    f = customer_factors(ledger).withColumn("_s", F.explode(_scenario_literal(scenarios)))

    def s(name: str) -> Column:
        return F.col(f"_s.{name}")

    null_dec = F.lit(None).cast(DecimalType(18, 2))
    est = clv_value(s("lifespan_num") * s("margin_num"), s("lifespan_den") * s("margin_den"), null_dec)
    pred = clv_value(s("margin_num") * s("churn_den"), s("margin_den") * s("churn_num"), null_dec)
    return f.select(
        "customer_id",
        s("scenario_id").alias("scenario_id"),
        est.cast(DecimalType(18, 2)).alias("estimated_clv"),
        pred.cast(DecimalType(18, 2)).alias("predictive_net_clv"),
    )


def negative_balances(ledger: DataFrame) -> DataFrame:
    """Known customers whose raw revenue nets below zero, with sales and refunds apart."""
    amount = line_amount()
    per = (
        ledger.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(DecimalType(38, 4)).alias("sales"),
            F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(DecimalType(38, 4)).alias("refunds"),
        )
    )
    return (
        per.withColumn("net", (F.col("sales") + F.col("refunds")).cast(DecimalType(38, 4)))
        .where(F.col("net") < 0)
        .select("customer_id", "sales", "refunds", "net", (F.col("sales") == 0).alias("refund_without_sale"))
    )
