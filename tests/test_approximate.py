"""Approximate jobs against their exact counterparts, within the stated error laws."""

import math
import os

from pyspark.sql import functions as F

from rfmkit import jobs
from rfmkit.plans import approximate, profile, segments
from rfmkit.sources.ledger import load_ledger


def test_approx_scores_within_one_near_boundaries(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ledger = load_ledger(spark, tables)
    metrics = profile.rfm_metrics(ledger)
    approx = {r["customer_id"]: r for r in approximate.approx_rfm_scores(metrics).collect()}
    exact = profile.rfm_scores(metrics).collect()
    n = len(exact)
    bounds = [n / 4, n / 2, 3 * n / 4]
    orders = {"r_score": lambda r: (r["recency"] is not None, -(r["recency"] or 0)), "f_score": lambda r: r["frequency"],
              "m_score": lambda r: r["monetary"]}
    for name, key in orders.items():
        values = sorted(key(r) for r in exact)
        for r in exact:
            diff = abs(approx[r["customer_id"]][name] - r[name])
            if diff == 0:
                continue
            assert diff == 1
            v = key(r)
            lo = next(i for i, x in enumerate(values) if x == v)
            hi = len(values) - 1 - next(i for i, x in enumerate(reversed(values)) if x == v)
            assert any(lo - 0.01 * n <= b <= hi + 0.01 * n for b in bounds), (name, r["customer_id"])


def test_approx_percentile_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    metrics = profile.rfm_metrics(load_ledger(spark, tables))
    row = approximate.approx_spend_percentile(metrics).first()
    values = sorted(r[0] for r in metrics.select("monetary").collect())
    n = len(values)
    assert row["customers"] == n
    target = 0.75 * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == row["p75_monetary"]]
    assert ranks and min(abs(i - target) for i in ranks) <= 0.005 * n


def test_monthly_buyer_estimates(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ledger = load_ledger(spark, tables)
    est = {r["month"]: r for r in approximate.approx_monthly_buyers(ledger).collect()}
    exact = ledger.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("b"), F.count_distinct("invoice_no").alias("i")
    ).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["month"]]
        assert e["lines"] == r["lines"]
        for got, want in ((e["buyers_estimate"], r["b"]), (e["invoices_estimate"], r["i"])):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_top_products_error_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ledger = load_ledger(spark, tables)
    sales = ledger.where(profile.is_valid_sale())
    truth = {r[0]: r[1] for r in sales.groupBy("stock_code").agg(F.sum("quantity")).collect()}
    total = sum(truth.values())
    got = approximate.approx_top_products(ledger, counters=50).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["units_estimate"] - truth[r["stock_code"]]) <= 0.02 * total
    twentieth = sorted(truth.values(), reverse=True)[19]
    listed = {r["stock_code"] for r in got}
    assert all(code in listed for code, u in truth.items() if u > twentieth + 0.04 * total)


def test_sample_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    segs = segments.tactical_segments(profile.rfm_profile(load_ledger(spark, tables))).cache()
    a = approximate.stratified_sample(segs, 0.1, 7)
    b = approximate.stratified_sample(segs.repartition(5).orderBy(F.rand(3)), 0.1, 7)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    ids = [r["customer_id"] for r in rows_a]
    assert len(ids) == len(set(ids))
    sizes = dict(segs.groupBy("tactical_segment").count().collect())
    got = dict(a.groupBy("tactical_segment").count().collect())
    for seg, n in sizes.items():
        assert abs(got.get(seg, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert sorted(approximate.stratified_sample(segs, 0.1, 8).collect()) != rows_a


def test_registered_approx_jobs_run(spark, small_dir):
    for job in (jobs.approx_rfm_scores, jobs.approx_monthly_buyers, jobs.approx_top_products, jobs.segment_stratified_sample):
        assert job(spark, small_dir).count() >= 0
