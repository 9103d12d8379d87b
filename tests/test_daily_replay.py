"""Applying runs one day at a time through the keyed merges equals the one-pass backfill."""

import os

from pyspark.sql import functions as F

from roofline.operators import ingest as ing
from roofline.operators import merge as mg
from roofline.sources.tables import read_table

DAYS = 12


def test_day_by_day_equals_backfill(spark, sf0001, tmp_path):
    obs = read_table(spark, sf0001, "sale_observations")
    markers = read_table(spark, sf0001, "crawl_markers")
    valid, _ = ing.normalize_observations(obs, ing.SALE)
    days = [r[0] for r in valid.select("record_date").distinct().orderBy("record_date").limit(DAYS).collect()]
    valid = valid.where(F.col("record_date") <= days[-1])
    outcomes = ing.run_outcomes(markers, ing.SALE).where(F.col("run_date") <= days[-1])

    listings = history = None
    for i, d in enumerate(days):
        run = valid.where(F.col("record_date") == d)
        emitted = mg.capture_run_changes(listings, run, ing.SALE)
        history = mg.upsert_history(history, emitted)
        listings = mg.upsert_listings(listings, run, F.lit(d), ing.SALE)
        today = outcomes.where(F.col("run_date") == d).select("region", "ok")
        listings = mg.settle_lifecycle(listings, run.select("house_id"), today)
        # each day's tables are written and read back, as a daily job would store them
        for name, df in (("listings", listings), ("history", history)):
            path = os.path.join(str(tmp_path), f"{name}-{i}")
            df.write.parquet(path)
        listings = spark.read.parquet(os.path.join(str(tmp_path), f"listings-{i}"))
        history = spark.read.parquet(os.path.join(str(tmp_path), f"history-{i}"))

    ok = ing.ok_run_dates(outcomes)
    batch_listings = ing.listings(valid, ok, ing.SALE)
    batch_history = ing.history(ing.sightings(valid), ok, ing.SALE)
    cols = batch_listings.columns
    assert listings.select(cols).exceptAll(batch_listings).count() == 0
    assert batch_listings.exceptAll(listings.select(cols)).count() == 0
    assert history.exceptAll(batch_history.select(history.columns)).count() == 0
    assert batch_history.select(history.columns).exceptAll(history).count() == 0


def test_settle_lifecycle_cases(spark):
    listings = spark.createDataFrame([("a", "r", 1), ("b", "r", 0), ("c", "x", 1)], "house_id string, region string, status int")
    seen = spark.createDataFrame([], "house_id string")
    ok = spark.createDataFrame([("r", True)], "region string, ok boolean")
    failed = spark.createDataFrame([("r", False)], "region string, ok boolean")

    def st(df):
        return {r.house_id: r.status for r in df.collect()}

    assert st(mg.settle_lifecycle(listings, seen, ok)) == {"a": 0, "b": 0, "c": 1}
    assert st(mg.settle_lifecycle(listings, seen, failed)) == {"a": 1, "b": 0, "c": 1}
    assert st(mg.settle_lifecycle(listings, seen, failed, revive_on_failure=True)) == {"a": 1, "b": 1, "c": 1}
