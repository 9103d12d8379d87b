"""Updates of stored tables: scans of estates' pages and single flags (all rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roofline.operators import estate_scan as es
from roofline.operators import flags as fl
from roofline.plans import finder_jobs, finder_runs

OLD, DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 20)
RENTAL = (
    "house_id string, community_id string, title string, region string, biz_circle string, community string, layout string, area double,"
    " rent_price double, rent_type string, first_seen_date date, last_seen_date date, orientation string, decoration string, floor_info string,"
    " status int, detail_scraped boolean"
)
CARD = "community_id string, house_id string, title string, community string, layout string, area double, rent_price double, rent_type string, orientation string, decoration string, floor_info string"


def rental(house, status=1, rent=9.0, community="A", circle="old circle"):
    return (house, "1", "old", "old region", circle, community, "1室", 50.0, rent, "整租", OLD, OLD, "南", "old", "old", status, True)


def card(house, estate="1", rent=9.0, community="A", let="整租"):
    return (estate, house, "new", community, "2室", 60.0, rent, let, "北", "new", "new")


def test_scan_updates_the_rental_table(spark):
    rentals = spark.createDataFrame(
        [rental("same"), rental("cheaper"), rental("back", 0), rental("gone"), rental("never scored"), rental("shared"), rental("elsewhere", community="B"), rental("unscanned", community="C")], RENTAL
    )
    pages = spark.createDataFrame(
        [card("same"), card("cheaper", rent=8.0), card("back"), card("new"), card("new", "2", 7.0, "B"), card("shared", let="合租"), card("gone", community="other name"), card("x", "2", community="B")], CARD
    )
    watch = spark.createDataFrame([("A", "1", True), ("B", "2", False), ("C", "3", True)], "community string, community_id string, is_active boolean")
    scope = pages.where("house_id IN ('same', 'cheaper', 'back', 'new') AND community IN ('A', 'B')").select(
        "community_id", "house_id", F.when(F.col("house_id") == "cheaper", "new region").alias("region")
    )
    scores = spark.createDataFrame([(h,) for h in ("gone", "gone", "same", "shared", "elsewhere", "unscanned")], "house_id string")
    found = es.found_rentals(scope, pages)
    missing = es.missing_rentals(rentals, pages, watch, scores)
    assert [r.house_id for r in missing.collect()] == ["gone"]
    after = es.apply_scan(rentals, found, missing, F.lit(DAY))
    by = {r.house_id: r for r in after.collect()}
    assert after.columns == rentals.columns and len(by) == after.count() == 9
    assert {h: r.status for h, r in by.items() if h != "gone"} == dict.fromkeys(by.keys() - {"gone"}, 1) and by["gone"].status == 0
    for house in ("never scored", "shared", "elsewhere", "unscanned"):
        assert tuple(by[house]) == rental(house, community=by[house].community)
    assert (by["cheaper"].title, by["cheaper"].region, by["cheaper"].biz_circle, by["cheaper"].rent_price) == ("new", "new region", "old circle", 8.0)
    assert (by["same"].region, by["same"].first_seen_date, by["same"].last_seen_date, by["same"].floor_info) == ("old region", OLD, DAY, "new")
    new = by["new"]
    assert (new.community_id, new.region, new.biz_circle, new.rent_price, new.first_seen_date, new.detail_scraped) == ("2", "", "未知", 7.0, DAY, False)
    added = es.scan_history(rentals, found, F.lit(DAY))
    assert {tuple(r) for r in added.collect()} == {("cheaper", DAY, 8.0), ("back", DAY, 9.0), ("new", DAY, 7.0)}
    again = es.apply_scan(after, found, es.missing_rentals(after, pages, watch, scores), F.lit(DAY))
    assert sorted(map(str, again.collect())) == sorted(map(str, after.collect()))
    assert es.scan_history(after, found, F.lit(DAY)).count() == 0


def test_latest_change_of_each_flag_wins(spark):
    table = spark.createDataFrame([("a", 1, OLD, None), ("b", 1, OLD, "kept"), ("c", 1, OLD, "x")], "k string, status int, seen date, path string")
    rows = spark.createDataFrame([("a", 0, 3), ("a", 1, 2), ("b", 0, 1), ("nobody", 0, 1)], "k string, v int, minute int")
    at = F.timestamp_add("MINUTE", F.col("minute"), F.lit("2024-01-01").cast("timestamp"))
    first = fl.changes(rows, ["k"], at, status=F.col("v"), seen=F.lit(DAY))
    second = fl.changes(rows.where("k = 'a'").union(rows.where("k = 'a'")), ["k"], at, path=F.when(F.col("v") == 1, "older"))
    third = fl.changes(spark.createDataFrame([("c", 5)], "k string, minute int"), ["k"], at, path=F.lit(None))
    found = fl.patched(table, ["k"], first, second, third)
    expected = [("a", 0, DAY, None), ("b", 0, DAY, "kept"), ("c", 1, OLD, None)]
    assert sorted(map(tuple, found.collect())) == expected
    assert sorted(map(tuple, fl.patched(found, ["k"], third, second, first).collect())) == expected
    with pytest.raises(ValueError, match="no such columns"):
        fl.patched(table, ["k"], fl.changes(rows, ["k"], at, nothing=F.lit(1)))


def test_every_flag_is_patched(spark, sf001, tmp_path):
    out = str(tmp_path)
    found = finder_runs.patch_flags(spark, sf001, out)
    assert {r.target for r in found.select("target").distinct().collect()} >= {"rentals", "photos"}
    photos = spark.read.parquet(f"{out}/photos")
    assert photos.where("downloaded AND local_path = path").count() == photos.where("downloaded OR local_path IS NOT NULL").count() > 0
    rentals = spark.read.parquet(f"{out}/rentals")
    assert rentals.where("detail_scraped AND detail_scraped_at IS NOT NULL").count() == rentals.where("detail_scraped").count() > 0
    scores = spark.read.parquet(f"{out}/scores")
    sent = finder_jobs.pending_alerts(spark, sf001).where("send")
    assert {r.house_id for r in scores.where("notified").collect()} == {r.house_id for r in sent.collect()}


def test_scan_of_stored_pages(spark, sf001, tmp_path):
    table = finder_runs.estate_scan_ingest(spark, sf001, out_dir=str(tmp_path))
    assert table.count() == table.select("house_id").distinct().count() == spark.read.parquet(f"{tmp_path}/rental_details").count()
    history = spark.read.parquet(f"{tmp_path}/rent_history")
    assert history.count() == history.select("house_id", "record_date").distinct().count()
