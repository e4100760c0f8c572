"""Reports on the RFM profile: target lists, budget and promotion groups, distributions.

Each report takes the profile (15 columns, see :mod:`rfmkit.plans.profile`)
and returns a DataFrame. Sorted reports end every ordering with
``customer_id`` ascending so that their order is total.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.money import int_div, line_amount, round_ratio
from rfmkit.functions.rules import BUDGET_DEFAULT, BUDGET_RULES, PROMOTION_DEFAULT, PROMOTION_RULES, rule_column
from rfmkit.operators.ranking import exact_percentile, with_ntile, with_positions

CORE = ["customer_id", "recency", "frequency", "monetary"]


def _tie() -> Column:
    return F.col("customer_id").asc_nulls_first()


def _r() -> Column:
    return F.col("r_score")


def _f() -> Column:
    return F.col("f_score")


def _m() -> Column:
    return F.col("m_score")


def vip_customers(profile: DataFrame) -> DataFrame:
    """Champions: top score on recency, frequency and spend, biggest spenders first."""
    return (
        profile.where((_r() >= 4) & (_f() >= 4) & (_m() >= 4))
        .select(*CORE, "rfm_score", "projected_clv")
        .orderBy(F.col("monetary").desc_nulls_last(), _tie())
    )


def at_risk_customers(profile: DataFrame) -> DataFrame:
    """High spenders who used to buy often but not lately, longest idle first."""
    return (
        profile.where((_r() <= 2) & (_f() >= 3) & (_m() >= 4))
        .select(*CORE, "rfm_score", "projected_clv")
        .orderBy(F.col("recency").desc_nulls_first(), _tie())
    )


def spend_percentile_parts(profile: DataFrame, fraction=Fraction(3, 4)) -> DataFrame:
    """Exact interpolation parts of a spend percentile over all profiled customers."""
    return exact_percentile(profile, "monetary", Fraction(fraction), "customer_id")


def spend_percentile(profile: DataFrame, fraction=Fraction(3, 4)) -> DataFrame:
    """One row: ``customers`` and the exact interpolated spend percentile to six places."""
    parts = spend_percentile_parts(profile, fraction)
    den = F.col("frac_den")
    value = F.col("x_lo") * den + F.col("frac_num") * (F.col("x_hi") - F.col("x_lo"))
    return parts.select(
        F.col("customers").cast("bigint"),
        round_ratio(value, den, 6, 38).alias("p75_monetary"),
    )


def percentile_threshold(profile: DataFrame, fraction=Fraction(3, 4)) -> Decimal | None:
    """The exact spend percentile as a Decimal (None with no customers)."""
    row = spend_percentile_parts(profile, fraction).first()
    if row is None or row["x_lo"] is None:
        return None
    frac = Decimal(row["frac_num"]) / Decimal(row["frac_den"])
    return row["x_lo"] + frac * (row["x_hi"] - row["x_lo"])


def dormant_high_spenders(profile: DataFrame, dormant_days: int = 90, spend_fraction=Fraction(3, 4)) -> DataFrame:
    """Customers idle over ``dormant_days`` whose spend reaches the percentile of all customers."""
    threshold = percentile_threshold(profile, spend_fraction)
    if threshold is None:
        keep = F.lit(False)
    else:
        keep = (F.col("recency") > dormant_days) & (F.col("monetary") >= F.lit(threshold))
    return (
        profile.where(keep)
        .select(*CORE, "projected_clv")
        .orderBy(F.col("monetary").desc_nulls_last(), _tie())
    )


def budget_segments(profile: DataFrame) -> DataFrame:
    """Customers, revenue and mean projected CLV per marketing budget priority."""
    grouped = (
        profile.withColumn("budget_segment", rule_column(BUDGET_RULES, BUDGET_DEFAULT))
        .groupBy("budget_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary").cast(DecimalType(38, 4)).alias("total_revenue"),
            F.sum("projected_clv").alias("_clv_sum"),
        )
    )
    return grouped.select(
        "budget_segment",
        "customer_count",
        "total_revenue",
        round_ratio("_clv_sum", "customer_count", 6, 38).alias("avg_projected_clv"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("budget_segment").asc())


def promotion_strategy(profile: DataFrame) -> DataFrame:
    """Each customer's promotion track; spend plays no part."""
    return profile.select("customer_id", "rfm_score", rule_column(PROMOTION_RULES, PROMOTION_DEFAULT).alias("promotion_strategy"))


def clv_ranking(profile: DataFrame) -> DataFrame:
    """All customers by projected lifetime value, highest first."""
    return profile.select("customer_id", "frequency", "monetary", "avg_order_value", "projected_clv").orderBy(
        F.col("projected_clv").desc_nulls_last(), _tie()
    )


def low_value_customers(profile: DataFrame) -> DataFrame:
    """Infrequent, low-spending customers, lowest spend first."""
    return (
        profile.where((_f() <= 2) & (_m() <= 2))
        .select(*CORE, "rfm_score")
        .orderBy(F.col("monetary").asc_nulls_first(), _tie())
    )


def heavy_buyers(profile: DataFrame) -> DataFrame:
    """The most frequent buyers by units, for demand planning."""
    return (
        profile.where(_f() >= 4)
        .select("customer_id", "frequency", "monetary", "total_units")
        .orderBy(F.col("total_units").desc_nulls_last(), _tie())
    )


def active_low_spenders(profile: DataFrame) -> DataFrame:
    """Recent, active customers in the lowest spend tier (codes 421 and 321)."""
    return (
        profile.where(F.col("rfm_score").isin("421", "321"))
        .select(*CORE, "rfm_score")
        .orderBy(F.col("recency").asc_nulls_last(), _tie())
    )


def is_suppressed(idle_days: int = 300) -> Column:
    """Lowest code ``111`` and idle for more than ``idle_days``: kept out of paid audiences."""
    return (F.col("rfm_score") == "111") & (F.col("recency") > idle_days)


def suppression_list(profile: DataFrame, idle_days: int = 300) -> DataFrame:
    """Code ``111`` customers idle for more than ``idle_days``, to leave out of paid audiences."""
    return (
        profile.where(is_suppressed(idle_days))
        .select(*CORE, "rfm_score")
        .orderBy(F.col("recency").desc_nulls_first(), _tie())
    )


def customer_line_totals(ledger: DataFrame) -> DataFrame:
    """Per known customer over raw lines: line count, units and net amount."""
    return (
        ledger.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
    )


def basket_by_score(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per RFM code, the raw lines of its customers.

    Means are over (customer, raw line) pairs, so they weight each customer by
    their line count; returns and free lines count. Lines are reduced per
    customer before the one-to-one join, so a customer with millions of lines
    costs one row in the join.
    """
    totals = customer_line_totals(ledger)
    pairs = profile.select("customer_id", "rfm_score", "monetary", "frequency").join(totals, "customer_id", "inner")
    grouped = pairs.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum(F.col("monetary") * F.col("lines")).alias("_spend_w"),
        F.sum(F.col("frequency") * F.col("lines")).alias("_freq_w"),
        F.sum("lines").alias("_lines"),
        F.sum("units").cast("bigint").alias("total_units_purchased"),
        F.sum("amount").alias("_amount"),
    )
    units = F.col("total_units_purchased")
    return grouped.select(
        "rfm_score",
        "unique_customers",
        round_ratio("_spend_w", "_lines", 6, 38).alias("avg_total_spend"),
        int_div("_freq_w", "_lines").cast("bigint").alias("avg_purchase_frequency"),
        "total_units_purchased",
        F.when(units != 0, round_ratio("_amount", units, 2, 18)).alias("avg_unit_price"),
    ).orderBy(F.col("avg_total_spend").desc_nulls_last(), F.col("rfm_score").asc())


def share_distribution(profile: DataFrame, key: str) -> DataFrame:
    """Customers and revenue per value of ``key`` with shares of the whole profile.

    The grouped table has one row per rule label or code (at most 64), so the
    totals are taken over it with an unpartitioned window of bounded size.
    """
    grouped = profile.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(DecimalType(38, 4)).alias("revenue"),
    )
    everything = Window.partitionBy()
    total_customers = F.sum("customers").over(everything)
    total_revenue = F.sum("revenue").over(everything)
    return grouped.select(
        key,
        "customers",
        "revenue",
        round_ratio(F.col("customers"), total_customers, 6, 18).alias("customer_share"),
        F.when(total_revenue != 0, round_ratio(F.col("revenue"), total_revenue, 6, 18)).alias("revenue_share"),
    )


def revenue_concentration(profile: DataFrame, groups: int = 10) -> DataFrame:
    """Spend of each tenth of customers ranked by spend, with cumulative share."""
    ranked = with_ntile(
        profile.select("customer_id", "monetary"),
        [F.col("monetary").desc_nulls_last(), _tie()],
        groups,
        "decile",
    )
    grouped = ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(DecimalType(38, 4)).alias("revenue"),
    )
    # At most ``groups`` rows, so a window over the whole grouped table is bounded.
    total = F.sum("revenue").over(Window.partitionBy())
    running = F.sum("revenue").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return grouped.select(
        F.col("decile").cast("int"),
        "customers",
        "revenue",
        F.when(total != 0, round_ratio(F.col("revenue"), total, 6, 18)).alias("revenue_share"),
        F.when(total != 0, round_ratio(running, total, 6, 18)).alias("cumulative_share"),
    ).orderBy("decile")


#: Spend percentiles reported per segment, as exact fractions.
SPEND_QUARTILES = {"p25_monetary": Fraction(1, 4), "p50_monetary": Fraction(1, 2), "p75_monetary": Fraction(3, 4)}


def spend_quartiles_by_segment(segments: DataFrame, key: str = "tactical_segment") -> DataFrame:
    """Exact interpolated spend quartiles (25th, 50th, 75th percentile) per segment.

    Positions come from one distributed sort by (segment, spend, customer id),
    so a large segment spreads over many tasks. Each percentile is
    interpolated between its two neighbouring order statistics, as
    ``PERCENTILE_CONT`` does, and rounded once to four places; one aggregation
    per segment picks the neighbours out of the ranked rows.
    """
    values = segments.select(key, "monetary", "customer_id").where(F.col("monetary").isNotNull())
    ranked = with_positions(
        values, [F.col("monetary").asc(), F.col("customer_id").asc()], [key], position_col="_rank", count_col="_size"
    )
    pos, size, value = F.col("_rank"), F.col("_size"), F.col("monetary")
    picks = [F.max(size).cast(LongType()).alias("customers")]
    for name, p in SPEND_QUARTILES.items():
        scaled = (size - 1) * F.lit(p.numerator)
        lo = int_div(scaled, F.lit(p.denominator))
        rem = scaled % F.lit(p.denominator)
        hi = lo + F.when(rem > 0, 1).otherwise(0)
        picks += [
            F.max(F.when(pos == lo, value)).alias(f"_{name}_lo"),
            F.max(F.when(pos == hi, value)).alias(f"_{name}_hi"),
            F.max(rem).alias(f"_{name}_rem"),
        ]
    grouped = ranked.groupBy(key).agg(*picks)
    out = [key, "customers"]
    for name, p in SPEND_QUARTILES.items():
        lo, hi, rem = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_rem")
        out.append(round_ratio(lo * F.lit(p.denominator) + rem * (hi - lo), F.lit(p.denominator), 4, 38).alias(name))
    return grouped.select(*out)
