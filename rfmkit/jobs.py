"""Runnable jobs: each takes a session and a folder of Parquet tables.

A tables folder holds one ``NAME.parquet`` per table (``retail_lines``,
``shopper_updates``, ``account_exclusions``, ``products``,
``clv_scenarios``). Every job reads the tables it needs from there, runs its
plan on Spark and returns the result as a DataFrame. Jobs that store outputs
write them as tables of the session's catalog (see
:mod:`rfmkit.sources.sinks`).
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.plans import (
    approximate,
    audience,
    customer_flow,
    history,
    incremental,
    lifetime,
    merchandising,
    models,
    probabilistic,
    products,
    profile,
    refunds,
    reports,
    segments,
    shoppers,
)
from rfmkit.plans import ledger as ledger_plans
from rfmkit.streaming import balance_alerts
from rfmkit.streaming import ledger_streams as streams
from rfmkit.session import stream_checkpoint_root
from rfmkit.sources.ledger import LEDGER_SCHEMA, load_ledger
from rfmkit.sources.sinks import (
    drop_table,
    drop_view,
    replace_table_version,
    save_table,
    snapshot,
    table_location,
    table_or_none,
)
from rfmkit.sources.tables import (
    SHOPPER_UPDATES_SCHEMA,
    load_account_exclusions,
    load_clv_scenarios,
    load_products,
    load_shopper_updates,
)

#: Names of the stored outputs.
PROFILE_TABLE = "rfm_profile"
PROFILE_AS_WRITTEN_TABLE = "rfm_profile_as_written"
SEGMENT_VIEW = "customer_segments"
SEGMENT_AS_WRITTEN_VIEW = "customer_segments_as_written"
MID_TIER_TABLE = "mid_tier"
LEDGER_TABLE = "ledger"
ACCEPTED_TABLE = "ledger_accepted"
QUARANTINE_TABLE = "ledger_quarantine"
DEDUP_TABLE = "ledger_dedup"
SHOPPER_DIM_TABLE = "shopper_dim"
CUSTOMER_360_TABLE = "customer_360"


def _profile(spark: SparkSession, tables_dir: str, order: str = profile.BEST_HIGH) -> DataFrame:
    """The profile of the stored ledger (not written).

    Scoring ends in a checkpoint, so the profile is a projection over stored
    customer rows and reports that read it twice do not rebuild it.
    """
    return profile.rfm_profile(load_ledger(spark, tables_dir), order)


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.tactical_segments(_profile(spark, tables_dir))


# --- profile -----------------------------------------------------------------


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that count as sales, with their amount."""
    return profile.valid_sales(load_ledger(spark, tables_dir))


def anchor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest invoice time anywhere in the ledger."""
    return profile.anchor_date(load_ledger(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer last purchase, recency, frequency, spend and units."""
    return profile.rfm_metrics(load_ledger(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartile scores of every profiled customer."""
    metrics = profile.rfm_metrics(load_ledger(spark, tables_dir))
    return profile.rfm_scores(metrics).select("customer_id", "r_score", "f_score", "m_score")


def rfm_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the profile (4 = best) and store it as the profile table."""
    drop_table(spark, PROFILE_TABLE)
    return save_table(_profile(spark, tables_dir), PROFILE_TABLE)


def rfm_profile_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the profile in the inverted direction (1 = best on each axis) and store it."""
    drop_table(spark, PROFILE_AS_WRITTEN_TABLE)
    return save_table(_profile(spark, tables_dir, profile.AS_WRITTEN), PROFILE_AS_WRITTEN_TABLE)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the profile and publish the tactical segment view over it."""
    rfm_profile(spark, tables_dir)
    return segments.publish_segment_view(spark, SEGMENT_VIEW, PROFILE_TABLE)


def customer_segments_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment view over the profile scored in the inverted direction (1 = best)."""
    rfm_profile_as_written(spark, tables_dir)
    return segments.publish_segment_view(spark, SEGMENT_AS_WRITTEN_VIEW, PROFILE_AS_WRITTEN_TABLE)


def mid_tier_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mid-tier customers and split them into spend thirds."""
    view = customer_segments(spark, tables_dir)
    stored = save_table(segments.mid_tier(view), MID_TIER_TABLE)
    return segments.refine_mid_tier(stored)


def nightly_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every stored output from the ledger; safe to rerun after a stop.

    Drops the profile table, mid-tier table and segment view, then writes the
    profile, publishes the view and writes the mid-tier table. Each write
    replaces its table whole, so a run that stopped part-way is repaired by
    the next one.
    """
    _withdraw_outputs(spark)
    return _publish_outputs(load_ledger(spark, tables_dir))


def _withdraw_outputs(spark: SparkSession) -> None:
    drop_view(spark, SEGMENT_VIEW)
    drop_table(spark, MID_TIER_TABLE)
    drop_table(spark, PROFILE_TABLE)


def _publish_outputs(ledger: DataFrame) -> DataFrame:
    """Write the profile table, the segment view over it and the mid-tier table of a ledger; returns the view."""
    save_table(profile.rfm_profile(ledger), PROFILE_TABLE)
    view = segments.publish_segment_view(ledger.sparkSession, SEGMENT_VIEW, PROFILE_TABLE)
    save_table(segments.mid_tier(view), MID_TIER_TABLE)
    return view


def detach_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove closed accounts' ids from the stored ledger and rebuild the customer tables from it.

    The tables that still hold those accounts are withdrawn first and published last, so a
    run that stops part-way leaves none of them behind, and the next run completes it.
    """
    _withdraw_outputs(spark)
    kept = shoppers.detach_closed_accounts(load_ledger(spark, tables_dir), load_shopper_updates(spark, tables_dir))
    stored = save_table(kept, LEDGER_TABLE)
    _publish_outputs(stored)
    return stored


# --- reports -------------------------------------------------------------------


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vip_customers(_profile(spark, tables_dir))


def at_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.at_risk_customers(_profile(spark, tables_dir))


def spend_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_percentile(_profile(spark, tables_dir))


def dormant_high_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dormant_high_spenders(_profile(spark, tables_dir))


def budget_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.budget_segments(_profile(spark, tables_dir))


def promotion_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_strategy(_profile(spark, tables_dir))


def clv_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clv_ranking(_profile(spark, tables_dir))


def low_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_value_customers(_profile(spark, tables_dir))


def basket_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = load_ledger(spark, tables_dir)
    return reports.basket_by_score(profile.rfm_profile(ledger), ledger)


def heavy_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_buyers(_profile(spark, tables_dir))


def active_low_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_low_spenders(_profile(spark, tables_dir))


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suppression_list(_profile(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_distribution(_segments(spark, tables_dir), "tactical_segment")


def rfm_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_distribution(_profile(spark, tables_dir), "rfm_score")


def spend_quartiles_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spend quartiles per tactical segment, for segment-specific offer thresholds."""
    return reports.spend_quartiles_by_segment(_segments(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_concentration(_profile(spark, tables_dir))


# --- lifetime value ------------------------------------------------------------


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.customer_activity(load_ledger(spark, tables_dir))


def estimated_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.estimated_clv(load_ledger(spark, tables_dir))


def estimated_clv_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.estimated_clv(load_ledger(spark, tables_dir), gross_margin=lifetime.DEFAULT_GROSS_MARGIN)


def predictive_net_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.predictive_net_clv(load_ledger(spark, tables_dir))


def clv_excluding_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.clv_excluding_accounts(load_ledger(spark, tables_dir), load_account_exclusions(spark, tables_dir))


def observed_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.observed_lifespan(load_ledger(spark, tables_dir))


def estimated_clv_observed_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.estimated_clv_observed_lifespan(load_ledger(spark, tables_dir))


def clv_scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.clv_scenario_grid(load_ledger(spark, tables_dir), load_clv_scenarios(spark, tables_dir))


def negative_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime.negative_balances(load_ledger(spark, tables_dir))


# --- ledger hygiene ------------------------------------------------------------


def ledger_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the invoice-line export with the declared schema and store it as the ledger table."""
    return save_table(load_ledger(spark, tables_dir), LEDGER_TABLE)


def ledger_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the whole ledger to a new snapshot folder under the warehouse and read it back."""
    target = f"{table_location(spark, 'ledger_snapshots')}/{uuid.uuid4().hex}"
    return snapshot(load_ledger(spark, tables_dir), target)


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every line with the first rule it breaks; store accepted lines and the quarantine."""
    checked = ledger_plans.validate_lines(load_ledger(spark, tables_dir))
    accepted = save_table(checked.where(checked["reject_reason"].isNull()), ACCEPTED_TABLE)
    rejected = save_table(checked.where(checked["reject_reason"].isNotNull()), QUARANTINE_TABLE)
    return accepted.unionByName(rejected)


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plans.quality_report(load_ledger(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plans.duplicate_lines(load_ledger(spark, tables_dir))


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger with exact re-delivered copies removed."""
    return save_table(ledger_plans.dedup_lines(load_ledger(spark, tables_dir)), DEDUP_TABLE)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plans.invoice_totals(load_ledger(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plans.late_arrivals(load_ledger(spark, tables_dir))


def cancellation_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_plans.match_returns(load_ledger(spark, tables_dir))


# --- customer change feed --------------------------------------------------------


def shopper_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shoppers.shopper_latest(load_shopper_updates(spark, tables_dir))


def shopper_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the customer dimension; merging the same feed again changes nothing."""
    feed = load_shopper_updates(spark, tables_dir).select(shoppers.FEED_COLUMNS)
    stored = table_or_none(spark, SHOPPER_DIM_TABLE)
    if stored is not None:
        feed = feed.unionByName(shoppers.dimension_as_changes(stored))
    return replace_table_version(shoppers.shopper_history(feed), SHOPPER_DIM_TABLE)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one wide row per profiled customer."""
    ledger = load_ledger(spark, tables_dir)
    wide = audience.customer_360(
        profile.rfm_profile(ledger), ledger, load_shopper_updates(spark, tables_dir), load_account_exclusions(spark, tables_dir)
    )
    return save_table(wide, CUSTOMER_360_TABLE)


def campaign_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.campaign_audience(
        _profile(spark, tables_dir), load_shopper_updates(spark, tables_dir), load_account_exclusions(spark, tables_dir)
    )


def campaign_audience_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience funnel per promotion track and account channel, to size campaigns before export."""
    return audience.campaign_audience_by_track(
        _profile(spark, tables_dir), load_shopper_updates(spark, tables_dir), load_account_exclusions(spark, tables_dir)
    )


def clv_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = load_ledger(spark, tables_dir)
    return audience.clv_model_comparison(profile.rfm_profile(ledger), ledger)


# --- products --------------------------------------------------------------------


def product_returns_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_returns_rate(load_ledger(spark, tables_dir), load_products(spark, tables_dir))


def product_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.description_variants(load_ledger(spark, tables_dir), load_products(spark, tables_dir))


def top_products_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = load_ledger(spark, tables_dir)
    return products.top_products_by_segment(segments.tactical_segments(profile.rfm_profile(ledger)), ledger)


def realised_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.realised_margin(load_ledger(spark, tables_dir), load_products(spark, tables_dir))


def basket_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.basket_pair_affinity(load_ledger(spark, tables_dir))


def cross_sell_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each infrequent big spender and active low spender that they have not bought."""
    ledger = load_ledger(spark, tables_dir)
    customers = segments.tactical_segments(profile.rfm_profile(ledger))
    return merchandising.cross_sell_suggestions(ledger, load_products(spark, tables_dir), customers)


def heavy_buyer_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the most frequent buyers take of each product, how steadily, and when most."""
    ledger = load_ledger(spark, tables_dir)
    buyers = reports.heavy_buyers(profile.rfm_profile(ledger))
    return merchandising.heavy_buyer_demand(ledger, load_products(spark, tables_dir), buyers)


def refund_loophole_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who returned more of a product than they had bought by then."""
    return refunds.refund_loophole_audit(load_ledger(spark, tables_dir))


# --- history ---------------------------------------------------------------------


def customer_base_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly changes of the active customer base, with each group's revenue."""
    return customer_flow.customer_base_bridge(load_ledger(spark, tables_dir))


def second_order_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products in a first purchase bring customers back within 90 days."""
    return customer_flow.second_order_conversion(load_ledger(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_revenue(load_ledger(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.cohort_retention(load_ledger(spark, tables_dir))


def customer_interpurchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_interpurchase(load_ledger(spark, tables_dir))


def rfm_scores_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rfm_scores_by_country(load_ledger(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.segment_migration(load_ledger(spark, tables_dir))


def clv_holdout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.clv_holdout_backtest(load_ledger(spark, tables_dir))


def monthly_segment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_segment_snapshots(load_ledger(spark, tables_dir))


# --- streams ---------------------------------------------------------------------
#
# Each run below starts a stream with a fresh checkpoint under the session's
# streaming checkpoint root and processes everything present in the tables
# folder (``availableNow``). The library functions in
# :mod:`rfmkit.streaming.ledger_streams` take an explicit checkpoint, so a
# deployment restarts a stream by calling them again with the same one.


def _stream_run(spark: SparkSession, name: str) -> str:
    return f"{stream_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def _sink_folder(spark: SparkSession, name: str) -> str:
    return f"{table_location(spark, name)}__runs/{uuid.uuid4().hex}"


def _point_table(spark: SparkSession, name: str, path: str, schema) -> DataFrame:
    """Register (or re-point) table ``name`` at a sink folder and return its rows."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def _ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, pattern = streams.source_of(spark, tables_dir, "retail_lines")
    return streams.read_stream(spark, folder, LEDGER_SCHEMA, pattern)


def stream_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream exports into the ledger table, with rejected lines in the quarantine table."""
    ledger_path, quarantine_path = _sink_folder(spark, "stream_ledger"), _sink_folder(spark, "stream_quarantine")
    accepted, rejected = streams.ingest_ledger(
        _ledger_stream(spark, tables_dir), ledger_path, quarantine_path, _stream_run(spark, "ingest")
    )
    accepted = _point_table(spark, "stream_ledger", ledger_path, accepted.schema)
    rejected = _point_table(spark, "stream_quarantine", quarantine_path, rejected.schema)
    return accepted.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rejected)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream exports into the deduplicated ledger, dropping re-sent lines."""
    out = _sink_folder(spark, "stream_ledger_dedup")
    rows = streams.dedup_stream(_ledger_stream(spark, tables_dir), out, _stream_run(spark, "dedup"))
    return _point_table(spark, "stream_ledger_dedup", out, rows.schema)


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sales totals from the stream; late lines are kept in their own table."""
    late = _sink_folder(spark, "stream_late_lines")
    totals, late_rows = streams.hourly_sales(
        _ledger_stream(spark, tables_dir), "stream_hourly_sales", late, _stream_run(spark, "hourly")
    )
    _point_table(spark, "stream_late_lines", late, late_rows.schema)
    return totals


def stream_daily_revenue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.daily_revenue_upsert(_ledger_stream(spark, tables_dir), "stream_daily_revenue", _stream_run(spark, "daily"))


def stream_customer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.customer_running_totals(
        _ledger_stream(spark, tables_dir), "stream_customer_totals", _stream_run(spark, "totals")
    )


def stream_shopper_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, pattern = streams.source_of(spark, tables_dir, "shopper_updates")
    feed = streams.read_stream(spark, folder, SHOPPER_UPDATES_SCHEMA, pattern)
    return streams.shopper_upsert(feed, "stream_shoppers", _stream_run(spark, "shoppers"))


def stream_negative_balance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.negative_balance_alerts(
        _ledger_stream(spark, tables_dir), "stream_balance_alerts", _stream_run(spark, "alerts")
    )


def stream_negative_balance_alerts_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-balance alerts that stay right when lines are delivered out of order."""
    return balance_alerts.correct_alerts(
        _ledger_stream(spark, tables_dir), "stream_corrected_alerts", _stream_run(spark, "corrected-alerts")
    )


def stream_profile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.profile_refresh(
        _ledger_stream(spark, tables_dir), "stream_rfm_profile", "stream_customer_segments", _stream_run(spark, "profile")
    )


def incremental_metrics_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge what has arrived since the last run into the per-customer metrics of this ledger.

    The state's folder depends on the tables folder alone, so a second run finds nothing to do.
    """
    root = f"{stream_checkpoint_root(spark)}/metrics-by-date-{zlib.crc32(tables_dir.encode()):08x}"
    return incremental.merge_daily_batches(load_ledger(spark, tables_dir), "customer_sales_metrics", root)


# --- approximate and sampled ---------------------------------------------------------


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_rfm_scores(profile.rfm_metrics(load_ledger(spark, tables_dir)))


def approx_spend_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_spend_percentile(profile.rfm_metrics(load_ledger(spark, tables_dir)))


def approx_monthly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_monthly_buyers(load_ledger(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_products(load_ledger(spark, tables_dir))


def segment_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.stratified_sample(_segments(spark, tables_dir))


# --- models ----------------------------------------------------------------------------

CHURN_QUALITY_TABLE = "churn_model_quality"


def rfm_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.kmeans_clusters(_profile(spark, tables_dir))


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the churn model, store its holdout quality, and return the scored customers."""
    path = models.new_model_path(table_location(spark, "models"), "churn_propensity")
    scored, quality = models.churn_propensity(load_ledger(spark, tables_dir), path)
    report = spark.createDataFrame([{"model_path": path, **{k: float(v) for k, v in quality.items()}}])
    save_table(report, CHURN_QUALITY_TABLE)
    return scored


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.revenue_forecast(load_ledger(spark, tables_dir))


def probabilistic_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probabilistic.probabilistic_clv(load_ledger(spark, tables_dir))
