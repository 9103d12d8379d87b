"""Finder and commute jobs on small hand-built tables (replies and edits are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roofline.operators import commute as cm
from roofline.operators import scoring as sc
from roofline.schemas import ROUTE_RESPONSES, WATCHLIST_CHANGES


def reply(**vals):
    inner = ", ".join(f'"{k}": {v}' for k, v in vals.items())
    return f'分析如下。\n```json\n{{"scores": {{{inner}}}, "summary": "好"}}\n```'


def edits(spark, rows):
    base = dict(community_id=None, region=None, biz_circle=None, is_active=None, criteria_json=None, notes=None)
    full = [{**base, "change_id": i, "changed_at": dt.datetime(2024, 1, 1 + i), **r} for i, r in enumerate(rows)]
    return spark.createDataFrame(full, WATCHLIST_CHANGES)


def test_commute_score_examples(spark):
    rentals = spark.createDataFrame(
        [("a", "c1", "x", "朝阳区", "b", "1室1厅", 40.0, 3000.0, "整租", "南", "精装", "中", 1),
         ("b", "c1", "x", "朝阳区", "b", "1室1厅", 0.0, 1500.0, "整租", "南", "未知", "中", 1),
         ("c", None, "x", "朝阳区", "b", "1室1厅", 40.0, 3000.0, "整租", "南", "精装", "中", 1)],
        "house_id string, community_id string, community string, region string, biz_circle string, layout string, "
        "area double, rent_price double, rent_type string, orientation string, decoration string, floor_info string, "
        "status int").withColumn("title", F.lit("t"))
    commute = spark.createDataFrame([("x", "太平桥站", "c1", 30, 1, 0, 1.0, 1.0)], "community string, dest_name string, "
        "community_id string, transit_minutes int, transit_distance int, walking_distance int, lng double, lat double")
    got = {r.house_id: r for r in cm.commute_scores(rentals, commute).collect()}
    assert set(got) == {"a", "b"}  # a NULL estate id never matches
    assert (got["a"].price_score, got["a"].commute_score, got["a"].area_score, got["a"].deco_score, got["a"].total_score) == (
        24.0, 10.0, 10.0, 15.0, 59.0)
    assert got["b"].price_score == 48.0 and got["b"].area_score == 8.0


def test_route_parsing(spark):
    rows = [
        ("addr", "geocode", None, '{"status":"1","geocodes":[{"location":"116.4,39.9"}]}'),
        ("116.4,39.9", "transit", "太平桥站", '{"status":"1","route":{"transits":[{"duration":"1799","distance":"9000"}]}}'),
        ("116.4,39.9", "transit", "太平桥站", '{"status":"1","route":{"transits":[]}}'),
        ("116.4,39.9", "walk", "太平桥站", '{"status":1,"route":{"paths":[{"duration":60,"distance":80}]}}'),
        ("116.4,39.9", "drive", "太平桥站", '{"status":"1","route":{"paths":[{"duration":"120","distance":'),
        ("addr2", "geocode", None, '{"status":"0","geocodes":[]}'),
    ]
    df = spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in rows], ROUTE_RESPONSES)
    got = [(r.kind, r.ok, r.lng, r.lat, r.minutes, r.distance_m, r.walking_m) for r in cm.parse_routes(df).collect()]
    assert got == [
        ("geocode", True, 116.4, 39.9, None, None, None),
        ("transit", True, None, None, 29, 9000, 0),
        ("transit", False, None, None, None, None, None),
        ("walk", False, None, None, None, None, None),
        ("drive", False, None, None, None, None, None),
        ("geocode", False, None, None, None, None, None),
    ]


def test_photo_payloads_skip_missing_and_oversized(spark):
    paths = [f"images/h/{i:03d}.jpg" for i in range(1, 12)]
    cands = spark.createDataFrame([("h", paths)], "house_id string, paths array<string>")
    files = [(p, dt.datetime(2024, 1, 1), (6 << 20) if i == 1 else 3, b"abc") for i, p in enumerate(paths)]
    files_df = spark.createDataFrame(files, "path string, modification_time timestamp_ntz, length long, content binary")
    got = sc.photo_payloads(cands, files_df).orderBy("position").collect()
    assert len(got) == 9 and [r.position for r in got][:2] == [1, 3]
    assert got[0].data == "YWJj" and got[0].media_type == "image/jpeg"


def test_patch_overwrites_with_nulls(spark):
    t = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, status int, note string")
    p = spark.createDataFrame([("a", 0, None)], "k string, status int, note string")
    got = {r.k: (r.status, r.note) for r in sc.patch(t, p, ["k"], ["status", "note"]).collect()}
    assert got == {"a": (0, None), "b": (1, "y")}
