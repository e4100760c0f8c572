"""The audience funnel agrees with the audience list and narrows at every step."""

import os

from pyspark.sql import functions as F

from rfmkit import jobs


def test_funnel_matches_audience_list(spark, data_root):
    tables = os.path.join(data_root, "odd")
    funnel = jobs.campaign_audience_by_track(spark, tables)
    per_track = {r[0]: r[1] for r in funnel.groupBy("promotion_strategy").agg(F.sum("audience")).collect()}
    listed = {r[0]: r[1] for r in jobs.campaign_audience(spark, tables).groupBy("promotion_strategy").count().collect()}
    assert {k: v for k, v in per_track.items() if v} == listed
    profiled = jobs.rfm_profile(spark, tables).count()
    assert funnel.agg(F.sum("profiled_customers")).first()[0] == profiled
    for r in funnel.collect():
        assert r.profiled_customers >= r.open_accounts >= r.contactable >= r.not_excluded >= r.audience >= 0
