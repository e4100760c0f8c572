"""Customer-level joins of profile, lifetime value, contact state and exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType

from rfmkit.functions.rules import PROMOTION_DEFAULT, PROMOTION_RULES, rule_column
from rfmkit.plans import lifetime, reports
from rfmkit.plans.segments import tactical_segments
from rfmkit.plans.shoppers import shopper_latest

MODELS = ["projected", "estimated", "predictive"]


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def exclusion_reasons(exclusions: DataFrame) -> DataFrame:
    """Per listed customer, the distinct reasons sorted ascending."""
    return exclusions.groupBy("customer_id").agg(F.array_sort(F.collect_set("reason")).alias("exclusion_reasons"))


def clv_figures(ledger: DataFrame) -> DataFrame:
    """Per known customer: estimated and churn-adjusted CLV, from one aggregation of the ledger."""
    factors = _known(lifetime.customer_factors(ledger))
    null_dec = F.lit(None).cast(DecimalType(18, 2))
    est = lifetime.DEFAULT_LIFESPAN_YEARS
    pred = lifetime.DEFAULT_GROSS_MARGIN / lifetime.DEFAULT_CHURN_RATE
    return factors.select(
        "customer_id",
        lifetime.clv_value(est.numerator, est.denominator, F.lit(0)).cast(DecimalType(18, 2)).alias("estimated_clv"),
        lifetime.clv_value(pred.numerator, pred.denominator, null_dec).cast(DecimalType(18, 2)).alias("predictive_net_clv"),
    )


def customer_360(profile: DataFrame, ledger: DataFrame, feed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """One wide row per profiled customer: segment, value figures, contact state, exclusions.

    Every input is reduced to one row per customer before the joins, so each
    join is one-to-one at customer grain.
    """
    segs = tactical_segments(profile).select("customer_id", "rfm_score", "tactical_segment", "monetary", "projected_clv")
    contact = shopper_latest(feed).select("customer_id", "email", "marketing_opt_in")
    reasons = exclusion_reasons(exclusions)
    out = (
        segs.join(clv_figures(ledger), "customer_id", "left")
        .join(contact, "customer_id", "left")
        .join(reasons, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "rfm_score",
        "tactical_segment",
        "monetary",
        "projected_clv",
        "estimated_clv",
        "predictive_net_clv",
        "email",
        "marketing_opt_in",
        F.col("exclusion_reasons").isNotNull().alias("is_excluded"),
        F.coalesce("exclusion_reasons", F.array().cast(ArrayType(StringType()))).alias("exclusion_reasons"),
    )


def campaign_audience(profile: DataFrame, feed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Contactable customers per promotion track: opted in, open, not excluded, not suppressed."""
    promo = reports.promotion_strategy(profile).select("customer_id", "promotion_strategy")
    suppressed = reports.suppression_list(profile).select("customer_id")
    contact = shopper_latest(feed).where(
        F.coalesce(F.col("marketing_opt_in"), F.lit(False)) & F.col("email").isNotNull() & (F.length("email") > 0)
    )
    listed = exclusions.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        promo.join(contact.select("customer_id", "email"), "customer_id", "inner")
        .join(listed, "customer_id", "left_anti")
        .join(suppressed, "customer_id", "left_anti")
        .select("customer_id", "promotion_strategy", "email")
    )


def campaign_audience_by_track(profile: DataFrame, feed: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Campaign sizing: per promotion track and account channel, how profiled customers narrow to the audience.

    Each count keeps the customers who pass every earlier step: profiled, with
    an open account, contactable (opted in, with an e-mail address), not on
    the exclusion list, and not suppressed. The last count is the size of the
    track's audience in :func:`campaign_audience`. ``channel`` is the open
    account's normalised channel, null for customers with no open account or
    no channel. Every input is reduced to one row per customer before the
    joins, and the counts are one aggregation over those rows.
    """
    tracks = profile.select(
        "customer_id",
        rule_column(PROMOTION_RULES, PROMOTION_DEFAULT).alias("promotion_strategy"),
        F.coalesce(reports.is_suppressed(), F.lit(False)).alias("_suppressed"),
    )
    contact = shopper_latest(feed).select(
        "customer_id",
        "channel",
        F.lit(True).alias("_open"),
        (F.coalesce(F.col("marketing_opt_in"), F.lit(False)) & F.col("email").isNotNull() & (F.length("email") > 0)).alias(
            "_contactable"
        ),
    )
    listed = exclusions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_listed", F.lit(True))
    rows = tracks.join(contact, "customer_id", "left").join(listed, "customer_id", "left")
    has_open = F.coalesce(F.col("_open"), F.lit(False))
    contactable = has_open & F.coalesce(F.col("_contactable"), F.lit(False))
    not_excluded = contactable & ~F.coalesce(F.col("_listed"), F.lit(False))
    audience = not_excluded & ~F.col("_suppressed")

    def count_if(flag: Column) -> Column:
        return F.sum(F.when(flag, 1).otherwise(0)).cast(LongType())

    return rows.groupBy("promotion_strategy", "channel").agg(
        F.count(F.lit(1)).alias("profiled_customers"),
        count_if(has_open).alias("open_accounts"),
        count_if(contactable).alias("contactable"),
        count_if(not_excluded).alias("not_excluded"),
        count_if(audience).alias("audience"),
    )


def clv_model_comparison(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    """The three CLV models summed per tactical segment, with the model that sums highest."""
    segs = tactical_segments(profile).select("customer_id", "tactical_segment", "projected_clv")
    joined = segs.join(clv_figures(ledger), "customer_id", "left")
    per = joined.groupBy("tactical_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("projected_clv"), F.lit(0)).cast(DecimalType(38, 2)).alias("sum_projected"),
        F.coalesce(F.sum("estimated_clv"), F.lit(0)).cast(DecimalType(38, 2)).alias("sum_estimated"),
        F.coalesce(F.sum("predictive_net_clv"), F.lit(0)).cast(DecimalType(38, 2)).alias("sum_predictive"),
        F.sum(F.when(F.col("predictive_net_clv").isNull(), 1).otherwise(0)).cast(LongType()).alias("customers_with_null_predictive"),
    )
    p, e, q = F.col("sum_projected"), F.col("sum_estimated"), F.col("sum_predictive")
    top = F.when((p >= e) & (p >= q), "projected").when(e >= q, "estimated").otherwise("predictive")
    return per.withColumn("top_model", top)
