"""Views of the ledger over time: months, cohorts, gaps, snapshots and backtests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.dates import day_diff, month_start
from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.functions.rules import TACTICAL_DEFAULT, TACTICAL_RULES, rule_column
from rfmkit.plans import profile as prof
from rfmkit.plans.segments import tactical_segments
from rfmkit.plans.shoppers import clean_text

NEW_CUSTOMER = "New"


def ts_literal(value: _dt.datetime | None) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def anchor_ts(ledger: DataFrame) -> _dt.datetime | None:
    return prof.anchor_date(ledger).first()["anchor_ts"]


def _zero_sum(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(DecimalType(38, 4))


def monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Gross sales, returns, net revenue, buyers and anonymous revenue per calendar month."""
    amount = line_amount()
    return ledger.groupBy(month_start("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _zero_sum(F.when(amount > 0, amount)).alias("gross_sales"),
        _zero_sum(F.when(amount < 0, amount)).alias("returns"),
        _zero_sum(amount).alias("net_revenue"),
        F.count_distinct("customer_id").alias("buyers"),
        _zero_sum(F.when(F.col("customer_id").isNull(), amount)).alias("anonymous_revenue"),
    )


def _dated_sales(ledger: DataFrame) -> DataFrame:
    return ledger.where(prof.is_valid_sale() & F.col("invoice_ts").isNotNull())


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """For each monthly cohort of first-time buyers, how many buy in each later month.

    Activity is reduced to distinct (customer, month) pairs first; the grid of
    cohort months has one row per pair of months, so it stays small.
    """
    active = _dated_sales(ledger).select("customer_id", month_start("invoice_ts").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = active.agg(F.max("month")).first()[0]
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence("cohort_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = grid.join(counts, ["cohort_month", "month"], "left")
    active_n = F.coalesce(F.col("active_customers"), F.lit(0)).cast(LongType())
    return out.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        active_n.alias("active_customers"),
        round_ratio(active_n, F.col("cohort_size"), 6, 18).alias("retention"),
    )


def customer_interpurchase(ledger: DataFrame) -> DataFrame:
    """Per repeat customer: purchase days, and the mean and longest gap between them.

    The window runs per customer over distinct purchase dates, at most one row
    per calendar day.
    """
    days = ledger.where(prof.is_valid_sale()).select("customer_id", F.to_date("invoice_ts").alias("day")).where(
        F.col("day").isNotNull()
    ).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    per = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return per.where(F.col("purchase_days") >= 2).select(
        "customer_id",
        "purchase_days",
        round_ratio(F.datediff("_last", "_first"), F.col("purchase_days") - 1, 6, 18).alias("mean_gap_days"),
        "max_gap_days",
    )


def home_countries(ledger: DataFrame) -> DataFrame:
    """Each customer's home market: the country on most of their valid sale lines.

    Country text is compared trimmed and case-folded; ties go to the
    alphabetically first. Counting is per (customer, country), combined
    map-side.
    """
    key = clean_text("country")
    counts = (
        ledger.where(prof.is_valid_sale())
        .select("customer_id", key.alias("country_key"))
        .where(F.col("country_key").isNotNull())
        .groupBy("customer_id", "country_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    best = counts.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("lines")).alias("neg"), F.col("country_key").alias("key"))).alias("_b")
    )
    return best.select("customer_id", F.col("_b.key").alias("country_key"))


def rfm_scores_by_country(ledger: DataFrame) -> DataFrame:
    """Quartile scores within each customer's home market (no home market is one group)."""
    metrics = prof.rfm_metrics(ledger)
    with_home = metrics.join(home_countries(ledger), "customer_id", "left")
    scored = prof.rfm_scores(with_home, prof.BEST_HIGH, 4, partition_by=("country_key",))
    return scored.select(
        "customer_id", F.upper(F.col("country_key")).alias("home_country"), "r_score", "f_score", "m_score"
    )


def ledger_until(ledger: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Dated lines at or before ``cutoff``."""
    return ledger.where(F.col("invoice_ts") <= ts_literal(cutoff))


def segment_migration(ledger: DataFrame, days_back: int = 180) -> DataFrame:
    """How customers moved between tactical segments since ``days_back`` days before the anchor."""
    anchor = anchor_ts(ledger)
    now = tactical_segments(prof.rfm_profile(ledger)).select("customer_id", F.col("tactical_segment").alias("to_segment"))
    if anchor is None:
        then = now.limit(0).select("customer_id", F.col("to_segment").alias("from_segment"))
    else:
        past = ledger_until(ledger, anchor - _dt.timedelta(days=days_back))
        then = tactical_segments(prof.rfm_profile(past)).select(
            "customer_id", F.col("tactical_segment").alias("from_segment")
        )
    moved = now.join(then, "customer_id", "left").select(
        F.coalesce("from_segment", F.lit(NEW_CUSTOMER)).alias("from_segment"), "to_segment"
    )
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def clv_holdout_backtest(ledger: DataFrame, days_back: int = 180) -> DataFrame:
    """Projected CLV of a past profile against the revenue its customers earned afterwards."""
    anchor = anchor_ts(ledger)
    if anchor is None:
        cutoff = None
        past = ledger.limit(0)
    else:
        cutoff = anchor - _dt.timedelta(days=days_back)
        past = ledger_until(ledger, cutoff)
    segs = tactical_segments(prof.rfm_profile(past)).select("customer_id", "tactical_segment", "projected_clv")
    future = (
        ledger.where(prof.is_valid_sale() & (F.col("invoice_ts") > ts_literal(cutoff)))
        .groupBy("customer_id")
        .agg(F.sum(line_amount()).alias("future_revenue"))
    )
    joined = segs.join(future, "customer_id", "left")
    return joined.groupBy("tactical_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("projected_clv").cast(DecimalType(38, 2)).alias("predicted_clv"),
        F.coalesce(F.sum("future_revenue"), F.lit(0)).cast(DecimalType(38, 4)).alias("realised_revenue"),
        F.sum(F.when(F.col("future_revenue").isNotNull(), 1).otherwise(0)).cast(LongType()).alias("repeat_buyers"),
    )


def monthly_segment_snapshots(ledger: DataFrame) -> DataFrame:
    """Segment sizes and spend as of every month end in the history.

    Each snapshot is the profile of the lines dated before the first day of
    the next month. Rather than re-reading the ledger once per month, valid
    sales are reduced to (customer, month) and accumulated with a running
    window per customer; each snapshot's scores are exact quartiles within
    that snapshot, ranked in one distributed pass over all snapshots.
    """
    dated = ledger.where(F.col("invoice_ts").isNotNull()).withColumn("month", month_start("invoice_ts"))
    monthly_anchor = dated.groupBy("month").agg(F.max("invoice_ts").alias("month_max"))
    bounds = dated.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    snapshots = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"))
    # One row per calendar month of the history, so the running window below is small.
    anchors = (
        snapshots.join(monthly_anchor, snapshots["snapshot_month"] == monthly_anchor["month"], "left")
        .select(
            "snapshot_month",
            F.max("month_max").over(Window.orderBy("snapshot_month").rowsBetween(Window.unboundedPreceding, 0)).alias("anchor_ts"),
        )
    )

    sales = dated.where(prof.is_valid_sale())
    per_month = sales.groupBy("customer_id", "month").agg(
        F.max("invoice_ts").alias("m_last"),
        F.sum(line_amount()).alias("m_amount"),
        F.sum("quantity").alias("m_units"),
    )
    first_seen = (
        sales.where(F.col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("month").alias("month"))
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("m_invoices"))
    )
    last_month = bounds.first()["last"]
    grid = (
        per_month.groupBy("customer_id")
        .agg(F.min("month").alias("first_month"))
        .select(
            "customer_id",
            F.explode(F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
    )
    filled = grid.join(per_month, ["customer_id", "month"], "left").join(first_seen, ["customer_id", "month"], "left")
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    metrics = filled.select(
        F.col("month").alias("snapshot_month"),
        "customer_id",
        F.max("m_last").over(running).alias("last_purchase_ts"),
        F.coalesce(F.sum("m_invoices").over(running), F.lit(0)).cast(LongType()).alias("frequency"),
        F.sum("m_amount").over(running).cast(DecimalType(38, 4)).alias("monetary"),
        F.sum("m_units").over(running).cast(LongType()).alias("total_units"),
    )
    metrics = metrics.join(F.broadcast(anchors), "snapshot_month").withColumn(
        "recency", day_diff("last_purchase_ts", "anchor_ts").cast("int")
    )
    scored = prof.rfm_scores(metrics, prof.BEST_HIGH, 4, partition_by=("snapshot_month",))
    segs = scored.withColumns(
        {
            "tactical_segment": rule_column(TACTICAL_RULES, TACTICAL_DEFAULT),
            "projected_clv": prof.projected_clv(),
        }
    )
    return segs.groupBy("snapshot_month", "tactical_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(DecimalType(38, 4)).alias("monetary"),
        F.sum("projected_clv").cast(DecimalType(38, 2)).alias("projected_clv"),
    )
