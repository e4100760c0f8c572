from decimal import Decimal

from pyspark.sql import functions as F

from rfmkit.plans import lifetime, profile, reports, segments
from tests.helpers import GOLDEN, ledger_rows

D = Decimal

EXPECTED = {
    # customer: recency, frequency, monetary, units, order value, projected CLV, best_high code, as_written code
    1: (1, 4, D("1000.0000"), 27, D("250.00"), D("1200.00"), "444", "111"),
    2: (30, 3, D("400.0000"), 4, D("133.33"), D("480.00"), "333", "212"),
    3: (213, 3, D("900.0000"), 9, D("300.00"), D("1080.00"), "233", "321"),
    4: (10, 2, D("2.0100"), 2, D("1.01"), D("2.41"), "321", "223"),
    5: (350, 1, D("1.5000"), 1, D("1.50"), D("1.80"), "111", "434"),
    6: (90, 0, D("60.0000"), 2, None, D("72.00"), "212", "343"),
    8: (None, 1, D("80.0000"), 1, D("80.00"), D("96.00"), "122", "132"),
}


def test_golden_profile_both_orders(spark):
    ledger = ledger_rows(spark, GOLDEN)
    best = {r["customer_id"]: r for r in profile.rfm_profile(ledger).collect()}
    written = {r["customer_id"]: r for r in profile.rfm_profile(ledger, profile.AS_WRITTEN).collect()}
    assert set(best) == set(EXPECTED) == set(written)
    for cust, (rec, freq, mon, units, aov, clv, code_b, code_w) in EXPECTED.items():
        row = best[cust]
        assert (row["recency"], row["frequency"], row["monetary"], row["total_units"]) == (rec, freq, mon, units)
        assert (row["avg_order_value"], row["projected_clv"]) == (aov, clv)
        assert row["rfm_score"] == code_b, cust
        assert written[cust]["rfm_score"] == code_w, cust


def test_profile_schema_and_labels(spark):
    ledger = ledger_rows(spark, GOLDEN)
    prof = profile.rfm_profile(ledger)
    assert prof.columns == profile.PROFILE_COLUMNS
    types = dict(prof.dtypes)
    assert types["monetary"] == "decimal(38,4)" and types["projected_clv"] == "decimal(18,2)"
    one = prof.where(F.col("customer_id") == 1).first()
    assert (one["recency_label"], one["frequency_label"], one["monetary_label"]) == ("Most Recent", "Most Frequent", "Most Spend")


def test_golden_segments_and_reports(spark):
    ledger = ledger_rows(spark, GOLDEN)
    prof = profile.rfm_profile(ledger).cache()
    seg = {r["customer_id"]: r["tactical_segment"] for r in segments.tactical_segments(prof).collect()}
    assert seg[1] == "Champions / VIP" and seg[3] == "At Risk / High Churn Likelihood" and seg[5] == "Lost / Dormant"
    assert [r["customer_id"] for r in reports.vip_customers(prof).collect()] == [1]
    assert reports.at_risk_customers(prof).count() == 0
    assert [r["customer_id"] for r in reports.dormant_high_spenders(prof).collect()] == [3]
    assert reports.spend_percentile(prof).first()["p75_monetary"] == D("650.000000")
    assert [r["customer_id"] for r in reports.low_value_customers(prof).collect()] == [5, 4, 6, 8]
    budget = [(r[0], r[1], r[2], r[3]) for r in reports.budget_segments(prof).collect()]
    assert budget == [
        ("Low Priority (Cold / Low Value)", 5, D("1043.5100"), D("250.442000")),
        ("High Priority (Engaged Value)", 1, D("1000.0000"), D("1200.000000")),
        ("Medium Priority (Nurture)", 1, D("400.0000"), D("480.000000")),
    ]
    promo = {r["customer_id"]: r["promotion_strategy"] for r in reports.promotion_strategy(prof).collect()}
    assert promo[1].startswith("VIP") and promo[3].startswith("At Risk") and promo[5].startswith("New")
    basket = {r["rfm_score"]: r for r in reports.basket_by_score(prof, ledger).collect()}
    assert basket["111"]["total_units_purchased"] == 3 and basket["111"]["avg_unit_price"] == D("0.50")
    assert basket["333"]["total_units_purchased"] == 3 and basket["333"]["avg_unit_price"] == D("100.00")
    mid = {r["customer_id"]: r["refined_label"] for r in segments.refine_mid_tier(segments.mid_tier(segments.tactical_segments(prof))).collect()}
    assert mid == {
        2: "Mid-Tier High Value (Upsell Candidate)",
        8: "Mid-Tier High Value (Upsell Candidate)",
        6: "Mid-Tier Core Stable",
        4: "Mid-Tier Marginal Value",
    }
    assert [r["customer_id"] for r in reports.active_low_spenders(prof).collect()] == [4]
    assert [r["customer_id"] for r in reports.suppression_list(prof).collect()] == [5]


def test_golden_lifetime_value(spark):
    ledger = ledger_rows(spark, GOLDEN)
    est = {r["customer_id"]: r for r in lifetime.estimated_clv(ledger).collect()}
    pred = {r["customer_id"]: r for r in lifetime.predictive_net_clv(ledger).collect()}
    expected = {
        1: (5, D("1000.00"), D("200.00"), D("5.2"), D("3095.34"), D("1650.85")),
        2: (4, D("300.00"), D("75.00"), D("5.2"), D("1178.23"), D("628.39")),
        3: (3, D("900.00"), D("300.00"), D("7.3"), D("6530.96"), D("3483.18")),
        4: (2, D("2.01"), D("1.01"), D("730.5"), D("2202.46"), D("1174.64")),
        5: (2, D("1.50"), D("0.75"), D("2.0"), D("4.50"), D("2.40")),
        6: (0, D("60.00"), D("0.00"), D("0.0"), D("0.00"), None),
        7: (1, D("-120.00"), D("-120.00"), D("1.0"), D("-360.00"), D("-192.00")),
        8: (1, D("80.00"), D("80.00"), D("1.0"), D("240.00"), D("128.00")),
        None: (1, D("5.00"), D("5.00"), D("1.0"), D("15.00"), D("8.00")),
    }
    assert set(est) == set(expected)
    for cust, (orders, rev, aov, freq, clv3, clv4) in expected.items():
        e = est[cust]
        assert (e["total_orders"], e["historical_clv"], e["avg_order_value"], e["purchase_frequency_per_year"]) == (orders, rev, aov, freq), cust
        assert e["estimated_clv"] == clv3, cust
        assert pred[cust]["predictive_net_clv"] == clv4, cust
    assert pred[6]["avg_order_value"] is None
    neg = [r["customer_id"] for r in lifetime.negative_balances(ledger).collect()]
    assert neg == [7]


def test_measured_lifespan_of_very_many_customers(spark):
    # 2,003 churned customers of 800 days, one of whom has a day more; the last customer is still active.
    ids = spark.range(2004).withColumnRenamed("id", "customer_id")
    days = F.when(F.col("customer_id") == 0, F.array(F.lit(0), F.lit(801))).when(F.col("customer_id") == 2003, F.array(F.lit(1000))).otherwise(F.array(F.lit(0), F.lit(800)))
    ledger = ids.withColumn("day", F.explode(days)).select(
        "customer_id",
        F.lit("a").alias("invoice_no"),
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")).cast("timestamp_ntz").alias("invoice_ts"),
        F.lit(1).alias("quantity"),
        F.lit(D("10.0000")).cast("decimal(18,4)").alias("unit_price"),
    )
    found = {r["customer_id"]: r["estimated_clv"] for r in lifetime.estimated_clv_observed_lifespan(ledger).collect()}
    # 20.00 a customer; their own rate times the mean span is 1 but for one day in 2,003 spans.
    assert (found[0], found[1], found[2003]) == (D("19.98"), D("20.00"), D("21.90"))


def test_empty_ledger(spark):
    ledger = ledger_rows(spark, [])
    assert profile.anchor_date(ledger).first()["anchor_ts"] is None
    prof = profile.rfm_profile(ledger)
    assert prof.count() == 0 and prof.columns == profile.PROFILE_COLUMNS
    row = reports.spend_percentile(prof).first()
    assert row["customers"] == 0 and row["p75_monetary"] is None
    assert reports.dormant_high_spenders(prof).count() == 0


def test_duplicate_line_doubles_spend(spark):
    rows = [(1, "A", "2024-01-01 10:00:00", 2, "5.00")] * 2
    prof = profile.rfm_profile(ledger_rows(spark, rows)).first()
    assert prof["monetary"] == D("20.0000") and prof["frequency"] == 1
