"""Hand-made cases for rules that are easily broken (all rows made up for the test)."""

import datetime as dt
import json
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from roofline.functions.columns import whole_json
from roofline.operators import market as mk
from roofline.operators.ingest import exact_median
from roofline.plans import reports as rp
from roofline.plans.page_jobs import manifest
from roofline.sources.tables import table_path

DAY = dt.date(2024, 3, 20)
CHANGES = "house_id string, record_date date, region string, diff double"


def changes(spark, rows):
    return spark.createDataFrame([(str(k), DAY - dt.timedelta(days=d), r, x) for k, (d, r, x) in enumerate(rows)], CHANGES)


def test_adjustment_counts(spark):
    moved = changes(spark, [(0, "A", -1.0), (0, "A", 2.0), (0, "A", -3.0), (0, "B", 0.0), (7, "B", 5.0), (8, "B", 5.0), (1, "A", None)])
    today = [tuple(r.asDict().values()) for r in mk.adjustments_today(moved).collect()]
    assert len(today) == 1 and today[0][0] == "A" and sorted(today[0][1:3]) == [1, 2]
    week = mk.adjustments_7day(moved, moved).collect()
    assert sorted(r.record_date for r in week) == [DAY - dt.timedelta(days=7), DAY]


def test_daily_pulse(spark):
    moved = changes(spark, [(0, "A", -1.0), (0, "A", -2.0), (0, "A", 1.0), (3, "A", 4.0), (14, "A", -1.0), (15, "A", -1.0)])
    (row,) = mk.daily_pulse(moved, moved).collect()
    # cuts 2, 0, 1 and rises 1, 1, 0 on three days
    assert tuple(row) == ("A", 3, 2, 1.0, 1.0, 60.0)


@pytest.mark.parametrize(
    "region,community,circle,price,unit_price,year,layout,tier",
    [
        ("西城区", "官苑八号", "x", 1.0, 1.0, None, "2室", "第一梯队"),
        ("西城区", "x", "金融街", 1800.0, 130000.0, None, "2室", "第四梯队"),
        ("西城区", "x", "德胜", 1800.0, 130001.0, None, "2室", "第一梯队"),
        ("西城区", "x", "德胜", 1799.0, 130001.0, None, "2室", "第二梯队"),
        ("朝阳区", "x", "望京", 2000.0, 1.0, 2010, "2室", "第一梯队"),
        ("朝阳区", "x", "望京", 2000.0, 1.0, None, "2室", "第二梯队"),
        ("东城区", "x", "x", 2000.0, 120001.0, None, "2室", "第一梯队"),
        ("石景山区", "x", "x", 1.0, 1.0, None, "2室", "第三梯队"),
        ("石景山区", "x", "x", 1.0, 1.0, None, "车库", None),
    ],
)
def test_tiers(spark, region, community, circle, price, unit_price, year, layout, tier):
    kind = "house_id string, region string, community string, biz_circle string, price double, unit_price double, build_year int, layout string, status int"
    listing = spark.createDataFrame([("h", region, community, circle, price, unit_price, year, layout, 1)], kind)
    assert [r.tier_name for r in mk.assign_tiers(listing).collect()] == ([tier] if tier else [])


def test_photo_numbers_keep_all_digits(spark):
    photos = spark.createDataFrame([("h", 7, "a.png", "x"), ("h", 1000, "b.jpg", "x")], "house_id string, photo_idx int, photo_url string, room_type string")
    files = spark.createDataFrame([("images/h/007.png",), ("images/h/100.jpg",)], "path string")
    found = {r.photo_idx: (r.path, r.downloaded) for r in manifest(photos, files).collect()}
    assert found == {7: ("images/h/007.png", True), 1000: ("images/h/1000.jpg", False)}


def test_only_whole_json_counts(spark):
    texts = ['{"a":1}', '{"a":1} trailing', "1, 2", "", None, " [1] ", '"x"', "oops", "null"]
    texts += ['{"a":1}] oops', '{"a":1}} oops', '1, "b": 2', "[1]]", '{"a":[1]}\n']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    found = {r.k for r in rows.where(whole_json(F.col("t")).isNotNull()).collect()}
    assert found == {0, 5, 6, 8, 13}


def test_report_set_survives_a_missing_table(spark, sf0001, tmp_path):
    for name in ("sale_observations", "crawl_markers"):
        os.symlink(table_path(sf0001, name), table_path(str(tmp_path), name))
    status = rp.run_report_set(spark, str(tmp_path), ("new_listings", "latest_rent_snapshot"))
    assert {r.query_name: r.status for r in status.collect()} == {"new_listings": "ok", "latest_rent_snapshot": "error"}


def test_medians_of_any_group(spark):
    pick = random.Random(3)
    groups = {None: [5.0], "even": [1.0, 2.0], "same": [7.0] * 50, "negative": [-3.0, 0.0, -1.0, 1e9], "far apart": [0.01] * 5 + [1e6] * 5}
    groups |= {f"g{k}": [round(pick.lognormvariate(8, 1), 1) for _ in range(pick.randrange(1, 400))] for k in range(30)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = exact_median(rows, ["g"], "v", "median", F.sum("_c").alias("n")).collect()
    assert {r.g: (r.median, r.n) for r in found} == {g: (statistics.median(v), len(v)) for g, v in groups.items()}
