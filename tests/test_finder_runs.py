"""Finder runs: stored results, one model call per listing, and updates of stored tables."""

import datetime as dt
import json
import os

import pytest
from roofline.plans import finder_jobs


def test_commute_cache_is_added_to(spark, sf001):
    full = finder_jobs.commute_table(spark, sf001).cache()
    kept = full.orderBy("community", "dest_name").limit(1).replace(full.orderBy("community").first().community_id, "old id")
    again = finder_jobs.commute_table(spark, sf001, cache=kept)
    assert again.count() == full.count()
    assert again.where("community_id = 'old id'").count() == 1
    one = finder_jobs.commute_table(spark, sf001, dest_names=("太平桥站",))
    assert {r.dest_name for r in one.select("dest_name").distinct().collect()} == {"太平桥站"}
    missing = finder_jobs.uncached_communities(spark, sf001, cache=full)
    names = {r.community for r in full.where("dest_name = '太平桥站'").collect()}
    assert names.isdisjoint(r.community for r in missing.collect())


def test_rescoring_a_day_drops_its_older_scores(spark, sf0001):
    stored = finder_jobs.score_table(spark, sf0001)
    day = dt.date(2030, 1, 1)
    old = stored.limit(1).selectExpr("house_id", "DATE'2030-01-01' AS score_date", "scores", "summary", "raw_output", "true AS notified")
    assert finder_jobs.score_table(spark, sf0001, prior=old).count() == stored.count() + 1
    assert finder_jobs.score_table(spark, sf0001, day, old).count() == stored.count()
