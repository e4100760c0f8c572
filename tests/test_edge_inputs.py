"""Every job on empty tables and on the copy with nulls, repeats and repeated keys."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rfmkit import jobs

JOBS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == "rfmkit.jobs"
)
TABLES = ["retail_lines", "shopper_updates", "account_exclusions", "products", "clv_scenarios"]


@pytest.fixture(scope="module")
def empty_dir(data_root):
    folder = tempfile.mkdtemp(prefix="run-empty-")
    for name in TABLES:
        table = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    if name in ("anchor_date", "spend_percentile", "approx_spend_percentile", "observed_lifespan"):
        assert len(rows) == 1
    elif name != "clv_scenario_grid":
        assert rows == [], name


# Jobs whose results no SQL statement fixes; the others are compared with SQL on these tables already.
UNSTATED = ["approx_monthly_buyers", "approx_rfm_scores", "approx_spend_percentile", "approx_top_products",
            "churn_propensity", "probabilistic_clv", "revenue_forecast", "rfm_kmeans_clusters",
            "segment_stratified_sample"]


@pytest.mark.parametrize("name", UNSTATED)
def test_job_on_odd_tables(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() >= 0
