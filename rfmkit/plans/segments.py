"""Tactical segments over the profile, and the split of the mid-tier into thirds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.functions.rules import (
    MID_TIER_LABELS,
    TACTICAL_DEFAULT,
    TACTICAL_RULES,
    case_sql,
    label_column,
    rule_column,
)
from rfmkit.operators.ranking import with_ntile
from rfmkit.sources.sinks import publish_view

MID_TIER = TACTICAL_DEFAULT


def tactical_segments(profile: DataFrame) -> DataFrame:
    """All profile columns plus ``tactical_segment``, the first matching rule."""
    return profile.withColumn("tactical_segment", rule_column(TACTICAL_RULES, TACTICAL_DEFAULT))


def segment_view_sql(profile_table: str) -> str:
    """SQL of the segment view over a stored profile table."""
    return f"SELECT *, {case_sql(TACTICAL_RULES, TACTICAL_DEFAULT)} AS tactical_segment FROM {profile_table}"


def publish_segment_view(spark: SparkSession, view_name: str, profile_table: str) -> DataFrame:
    """Publish the segment view over ``profile_table``; it reflects the table as stored."""
    return publish_view(spark, view_name, segment_view_sql(profile_table))


def mid_tier(segments: DataFrame) -> DataFrame:
    """Rows of the Mid-Tier Standard segment, all columns."""
    return segments.where(F.col("tactical_segment") == MID_TIER)


def refine_mid_tier(mid: DataFrame) -> DataFrame:
    """Split mid-tier customers into thirds by spend, biggest spenders in group 1."""
    grouped = with_ntile(
        mid, [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc_nulls_first()], 3, "value_tier_group"
    )
    return grouped.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        label_column("value_tier_group", MID_TIER_LABELS).alias("refined_label"),
    )
