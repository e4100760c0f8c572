"""Each job against an independent SQL statement of what it returns."""

import os

import pytest

from rfmkit import jobs
from rfmkit.plans import ledger_sql, lifetime_sql, profile_sql, reports_sql
from tests.reference import assert_same_rows

CASES = {
    "valid_sales": (jobs.valid_sales, profile_sql.VALID_SALES),
    "anchor_date": (jobs.anchor_date, profile_sql.ANCHOR_DATE),
    "rfm_metrics": (jobs.rfm_metrics, profile_sql.RFM_METRICS),
    "rfm_scores": (jobs.rfm_scores, profile_sql.RFM_SCORES),
    "rfm_profile": (jobs.rfm_profile, profile_sql.RFM_PROFILE),
    "rfm_profile_as_written": (jobs.rfm_profile_as_written, profile_sql.RFM_PROFILE_AS_WRITTEN),
    "customer_segments": (jobs.customer_segments, profile_sql.CUSTOMER_SEGMENTS),
    "customer_segments_as_written": (jobs.customer_segments_as_written, profile_sql.CUSTOMER_SEGMENTS_AS_WRITTEN),
    "mid_tier_split": (jobs.mid_tier_split, profile_sql.MID_TIER_SPLIT),
    "nightly_rebuild": (jobs.nightly_rebuild, profile_sql.CUSTOMER_SEGMENTS),
    "spend_percentile": (jobs.spend_percentile, reports_sql.SPEND_PERCENTILE),
    "vip_customers": (jobs.vip_customers, reports_sql.VIP_CUSTOMERS),
    "at_risk_customers": (jobs.at_risk_customers, reports_sql.AT_RISK_CUSTOMERS),
    "dormant_high_spenders": (jobs.dormant_high_spenders, reports_sql.DORMANT_HIGH_SPENDERS),
    "budget_segments": (jobs.budget_segments, reports_sql.BUDGET_SEGMENTS),
    "promotion_strategy": (jobs.promotion_strategy, reports_sql.PROMOTION_STRATEGY),
    "clv_ranking": (jobs.clv_ranking, reports_sql.CLV_RANKING),
    "low_value_customers": (jobs.low_value_customers, reports_sql.LOW_VALUE_CUSTOMERS),
    "basket_by_score": (jobs.basket_by_score, reports_sql.BASKET_BY_SCORE),
    "heavy_buyers": (jobs.heavy_buyers, reports_sql.HEAVY_BUYERS),
    "active_low_spenders": (jobs.active_low_spenders, reports_sql.ACTIVE_LOW_SPENDERS),
    "suppression_list": (jobs.suppression_list, reports_sql.SUPPRESSION_LIST),
    "segment_distribution": (jobs.segment_distribution, reports_sql.SEGMENT_DISTRIBUTION),
    "rfm_code_distribution": (jobs.rfm_code_distribution, reports_sql.RFM_CODE_DISTRIBUTION),
    "revenue_concentration": (jobs.revenue_concentration, reports_sql.REVENUE_CONCENTRATION),
    "spend_quartiles_by_segment": (jobs.spend_quartiles_by_segment, reports_sql.SPEND_QUARTILES_BY_SEGMENT),
    "customer_activity": (jobs.customer_activity, lifetime_sql.CUSTOMER_ACTIVITY),
    "estimated_clv": (jobs.estimated_clv, lifetime_sql.ESTIMATED_CLV),
    "estimated_clv_margin": (jobs.estimated_clv_margin, lifetime_sql.ESTIMATED_CLV_MARGIN),
    "predictive_net_clv": (jobs.predictive_net_clv, lifetime_sql.PREDICTIVE_NET_CLV),
    "clv_excluding_accounts": (jobs.clv_excluding_accounts, lifetime_sql.CLV_EXCLUDING_ACCOUNTS),
    "observed_lifespan": (jobs.observed_lifespan, lifetime_sql.OBSERVED_LIFESPAN),
    "estimated_clv_observed_lifespan": (jobs.estimated_clv_observed_lifespan, lifetime_sql.ESTIMATED_CLV_OBSERVED_LIFESPAN),
    "clv_scenario_grid": (jobs.clv_scenario_grid, lifetime_sql.CLV_SCENARIO_GRID),
    "negative_balances": (jobs.negative_balances, lifetime_sql.NEGATIVE_BALANCES),
}

SORTED = {"vip_customers", "at_risk_customers", "dormant_high_spenders", "clv_ranking", "low_value_customers",
          "heavy_buyers", "suppression_list", "revenue_concentration"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql, ordered=name in SORTED)




MORE_CASES = {
    "ledger_load": (jobs.ledger_load, ledger_sql.LEDGER_LOAD),
    "ledger_snapshot": (jobs.ledger_snapshot, ledger_sql.LEDGER_LOAD),
    "ledger_validation": (jobs.ledger_validation, ledger_sql.LEDGER_VALIDATION),
    "duplicate_lines": (jobs.duplicate_lines, ledger_sql.DUPLICATE_LINES),
    "ledger_dedup": (jobs.ledger_dedup, ledger_sql.LEDGER_DEDUP),
    "ledger_quality_report": (jobs.ledger_quality_report, ledger_sql.LEDGER_QUALITY_REPORT),
    "invoice_totals": (jobs.invoice_totals, ledger_sql.INVOICE_TOTALS),
    "late_arrivals_report": (jobs.late_arrivals_report, ledger_sql.LATE_ARRIVALS_REPORT),
    "cancellation_matching": (jobs.cancellation_matching, ledger_sql.CANCELLATION_MATCHING),
    "shopper_latest": (jobs.shopper_latest, ledger_sql.SHOPPER_LATEST),
    "shopper_history_merge": (jobs.shopper_history_merge, ledger_sql.SHOPPER_HISTORY_MERGE),
    "product_returns_rate": (jobs.product_returns_rate, ledger_sql.PRODUCT_RETURNS_RATE),
    "realised_margin": (jobs.realised_margin, ledger_sql.REALISED_MARGIN),
    "monthly_revenue": (jobs.monthly_revenue, ledger_sql.MONTHLY_REVENUE),
    "cohort_retention": (jobs.cohort_retention, ledger_sql.COHORT_RETENTION),
    "customer_interpurchase": (jobs.customer_interpurchase, ledger_sql.CUSTOMER_INTERPURCHASE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_feed_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = MORE_CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)


from rfmkit.plans import history_sql

HISTORY_CASES = {
    "rfm_scores_by_country": (jobs.rfm_scores_by_country, history_sql.RFM_SCORES_BY_COUNTRY),
    "segment_migration": (jobs.segment_migration, history_sql.SEGMENT_MIGRATION),
    "clv_holdout_backtest": (jobs.clv_holdout_backtest, history_sql.CLV_HOLDOUT_BACKTEST),
    "monthly_segment_snapshots": (jobs.monthly_segment_snapshots, history_sql.MONTHLY_SEGMENT_SNAPSHOTS),
    "top_products_by_segment": (jobs.top_products_by_segment, history_sql.TOP_PRODUCTS_BY_SEGMENT),
    "basket_pair_affinity": (jobs.basket_pair_affinity, history_sql.BASKET_PAIR_AFFINITY),
    "customer_360": (jobs.customer_360, history_sql.CUSTOMER_360),
    "clv_model_comparison": (jobs.clv_model_comparison, history_sql.CLV_MODEL_COMPARISON),
    "campaign_audience": (jobs.campaign_audience, history_sql.CAMPAIGN_AUDIENCE),
    "campaign_audience_by_track": (jobs.campaign_audience_by_track, history_sql.CAMPAIGN_AUDIENCE_BY_TRACK),
    "incremental_metrics_merge": (jobs.incremental_metrics_merge, history_sql.INCREMENTAL_METRICS_MERGE),
    "stream_ledger_ingest": (jobs.stream_ledger_ingest, ledger_sql.LEDGER_VALIDATION),
    "stream_dedup_lines": (jobs.stream_dedup_lines, ledger_sql.LEDGER_DEDUP),
    "stream_customer_running_totals": (jobs.stream_customer_running_totals, history_sql.STREAM_CUSTOMER_RUNNING_TOTALS),
    "stream_daily_revenue_upsert": (jobs.stream_daily_revenue_upsert, history_sql.STREAM_DAILY_REVENUE_UPSERT),
    "stream_hourly_sales": (jobs.stream_hourly_sales, history_sql.STREAM_HOURLY_SALES),
    "stream_negative_balance_alerts": (jobs.stream_negative_balance_alerts, history_sql.STREAM_NEGATIVE_BALANCE_ALERTS),
    "stream_shopper_upsert": (jobs.stream_shopper_upsert, ledger_sql.SHOPPER_LATEST),
    "stream_profile_refresh": (jobs.stream_profile_refresh, profile_sql.CUSTOMER_SEGMENTS),
    "product_description_variants": (jobs.product_description_variants, history_sql.PRODUCT_DESCRIPTION_VARIANTS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(HISTORY_CASES))
def test_history_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = HISTORY_CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)
