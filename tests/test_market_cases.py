"""Hand-computed cases for ingest and market edge rules (rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roofline.operators import ingest as ing
from roofline.operators import market as mk
from roofline.schemas import CRAWL_MARKERS, SALE_OBSERVATIONS

D0 = dt.date(2024, 3, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def obs(spark, rows):
    """rows: (day, house_id, price, area, unit_price, region[, seq])"""
    out = []
    for i, r in enumerate(rows):
        d, h, price, area, unit, region = r[:6]
        seq = r[6] if len(r) > 6 else i
        out.append(dict(
            run_id=f"sale-{day(d):%Y%m%d}", seq=seq, observed_at=dt.datetime.combine(day(d), dt.time(9)),
            record_date=day(d), house_id=h, title="t", region=region, biz_circle="b", community="c",
            community_id=None, layout="2室1厅", area=area, price=price, unit_price=unit, orientation="南",
            decoration="精装", floor_info="中", building_type="未知", build_year=2000, address_raw="",
            update_time=None,
        ))
    return spark.createDataFrame(out, SALE_OBSERVATIONS)


def markers(spark, rows):
    """rows: (day, region, ok)"""
    return spark.createDataFrame(
        [dict(run_id=f"sale-{day(d):%Y%m%d}", kind="sale", region=g, ok=ok, reason="completed" if ok else "failed_or_interrupted",
              listings=1, emitted_at=dt.datetime.combine(day(d), dt.time(18))) for d, g, ok in rows],
        CRAWL_MARKERS,
    )


def build(spark, o, m):
    valid, _ = ing.normalize_observations(o, ing.SALE)
    ok = ing.ok_run_dates(ing.run_outcomes(m, ing.SALE))
    return valid, ing.listings(valid, ok, ing.SALE), ing.history(ing.sightings(valid), ok, ing.SALE)


def test_change_only_history_and_diffs(spark):
    o = obs(spark, [(0, "h", 500.0, 50.0, 1.0, "东城区"), (1, "h", 500.0, 50.0, 2.0, "东城区"), (2, "h", 480.0, 50.0, 3.0, "东城区")])
    valid, lst, hist = build(spark, o, markers(spark, [(d, "东城区", True) for d in range(3)]))
    got = sorted((str(r.record_date), r.price) for r in hist.collect())
    assert got == [(str(day(0)), 500.0), (str(day(2)), 480.0)]
    diffs = sorted((str(r.record_date), r.diff) for r in mk.price_changes(hist, lst).collect())
    assert diffs == [(str(day(0)), None), (str(day(2)), -20.0)]


def test_relisting_writes_zero_diff_row(spark):
    o = obs(spark, [(0, "h", 500.0, 50.0, 1.0, "东城区"), (1, "g", 9.0, 1.0, 9.0, "东城区"), (2, "h", 500.0, 50.0, 1.0, "东城区")])
    valid, lst, hist = build(spark, o, markers(spark, [(0, "东城区", True), (1, "东城区", True)]))
    h = sorted((str(r.record_date), r.diff) for r in mk.price_changes(hist, lst).where("house_id = 'h'").collect())
    assert h == [(str(day(0)), None), (str(day(2)), 0.0)]
    # zero diffs are ignored by the daily counts
    assert mk.adjustments_today(mk.price_changes(hist, lst)).count() == 0


def test_failed_crawl_keeps_status(spark):
    o = obs(spark, [(0, "a", 1.0, 1.0, 1.0, "东城区"), (0, "b", 1.0, 1.0, 1.0, "西城区"), (1, "x", 1.0, 1.0, 1.0, "东城区"),
                    (1, "y", 1.0, 1.0, 1.0, "西城区")])
    m = markers(spark, [(1, "东城区", True), (1, "西城区", False), (2, "北京", True)])
    _, lst, _ = build(spark, o, m)
    got = {r.house_id: r.status for r in lst.collect()}
    assert got == {"a": 0, "b": 1, "x": 1, "y": 1}


def test_latest_marker_wins(spark):
    o = obs(spark, [(0, "a", 1.0, 1.0, 1.0, "东城区")])
    m = markers(spark, [(1, "东城区", False)]).unionByName(
        markers(spark, [(1, "东城区", True)]).withColumn("emitted_at", F.col("emitted_at") + F.expr("INTERVAL 1 HOUR")))
    _, lst, _ = build(spark, o, m)
    assert lst.collect()[0].status == 0


def test_snapshot_weighted_price_and_zeros(spark):
    o = obs(spark, [(0, "a", 300.0, 50.0, 60000.0, "东城区"), (0, "b", 800.0, 100.0, 80000.0, "东城区"),
                    (0, "c", 0.0, 100.0, 80000.0, "西城区")])
    valid, _ = ing.normalize_observations(o, ing.SALE)
    s = {r.region: r for r in ing.sale_snapshots(valid).collect()}
    a = s["东城区"]
    assert (a.total_listings, a.avg_unit_price, a.median_unit_price) == (2, 70000.0, 70000.0)
    assert a.weighted_avg_price == pytest.approx(1100 / 150)
    assert (s["西城区"].total_listings, s["西城区"].median_unit_price) == (0, 0.0)


def test_rent_yield_example(spark):
    sale = spark.createDataFrame([("东城区", 1, 60000.0)], "region string, status int, unit_price double")
    rent = spark.createDataFrame([("东城区", 1, "整租", 5000.0, 50.0)], "region string, status int, rent_type string, rent_price double, area double")
    r = mk.rent_yield(sale, rent).collect()[0]
    assert (r.rent_yield_pct, r.price_to_rent_ratio) == (2.0, 600.0)


def test_wow_needs_eight_dates(spark):
    rows = [(day(d), "东城区", 10, 100.0) for d in range(7)]
    snap = spark.createDataFrame(rows, "record_date date, region string, total_listings int, median_unit_price double")
    assert mk.district_wow(snap).count() == 0


def test_asof_panel(spark):
    hist = spark.createDataFrame([("h", day(1), 100.0, 1.0), ("h", day(5), 90.0, 1.0), ("g", day(4), 7.0, 1.0)],
                                 "house_id string, record_date date, price double, unit_price double")
    lst = spark.createDataFrame([("h", "东城区", "b", day(1), day(9), 1), ("g", "东城区", "b", day(4), day(9), 1)],
                                "house_id string, region string, biz_circle string, first_seen_date date, last_seen_date date, status int")
    got = {(r.house_id, r.record_date): r.price for r in mk.asof_price_panel(hist, lst).collect()}
    assert got == {("h", day(1)): 100.0, ("h", day(4)): 100.0, ("h", day(5)): 90.0, ("g", day(4)): 7.0, ("g", day(5)): 7.0}


def test_tier_index_base(spark):
    tiers = spark.createDataFrame([("a", "第一梯队"), ("b", "第一梯队"), ("c", "第一梯队")], "house_id string, tier_name string")
    asof = day(70)
    hist = spark.createDataFrame(
        [("a", asof - dt.timedelta(days=61), 1.0, 50.0), ("b", asof - dt.timedelta(days=60), 1.0, 100.0), ("c", asof, 1.0, 110.0)],
        "house_id string, record_date date, price double, unit_price double")
    got = sorted((r.record_date, r.price_index) for r in mk.tiered_index(tiers, hist, as_of=asof).collect())
    assert [p for _, p in got] == [100.0, 110.0]


def test_supply_demand_delisted(spark):
    snap = spark.createDataFrame([(day(0), "东城区"), (day(1), "东城区"), (day(2), "东城区")], "record_date date, region string")
    rows = [(f"o{i}", "东城区", day(0), day(2), 1) for i in range(10)]
    rows += [(f"x{i}", "东城区", day(0), day(1), 0) for i in range(2)]  # delisted after day 1
    rows += [(f"n{i}", "东城区", day(2), day(2), 1) for i in range(3)]
    lst = spark.createDataFrame(rows, "house_id string, region string, first_seen_date date, last_seen_date date, status int")
    got = {r.record_date: (r.new_cnt, r.delisted_cnt) for r in mk.supply_demand(snap, lst).collect()}
    assert got == {day(1): (0, 0), day(2): (3, 2)}


def test_price_cut_streaks_brute_force(spark, sf001):
    """Compare with a plain-Python scan of each house's history."""
    from roofline.plans import reports

    got = sorted((r.house_id, str(r.first_cut_date), r.cuts, round(r.total_cut, 6))
                 for r in reports.price_cut_streaks(spark, sf001).collect())
    rows = sorted((r.house_id, r.record_date, r.price) for r in reports.price_changes(spark, sf001).collect())
    expected, by_house = [], {}
    for h, d, p in rows:
        by_house.setdefault(h, []).append((d, p))
    for h, hist in by_house.items():
        run = []
        for (d0, p0), (d1, p1) in zip(hist, hist[1:] + [(None, None)]):
            if d1 is not None and p1 < p0:
                run.append((d1, p0 - p1))
            else:
                if len(run) >= 2:
                    expected.append((h, str(run[0][0]), len(run), round(sum(c for _, c in run), 6)))
                run = []
    assert got == sorted(expected)


def test_approximate_queries_within_bounds(spark, sf001):
    """Approximate median and distinct counts, checked against exact values in plain Python."""
    import math

    from roofline.plans import ingest_jobs

    valid = ingest_jobs.normalize_observations(spark, sf001)
    groups = {}
    houses = {}
    for r in valid.select("record_date", "region", "house_id", "price", "unit_price", "area").collect():
        key = (r.record_date, r.region)
        houses.setdefault(key, set()).add(r.house_id)
        if r.price != 0 and r.unit_price != 0 and r.area != 0:
            groups.setdefault(key, []).append(r.unit_price)
    for r in ingest_jobs.approx_snapshot_median(spark, sf001).collect():
        vals = sorted(groups.get((r.record_date, r.region), []))
        n = len(vals)
        assert r.total_listings == n
        if n == 0:
            assert r.approx_median_unit_price == 0
            continue
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median_unit_price]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
    for r in ingest_jobs.approx_active_listings(spark, sf001).collect():
        exact = len(houses[(r.record_date, r.region)])
        assert math.floor(exact * 0.95) <= r.approx_houses <= math.ceil(exact * 1.05) and r.approx_houses >= 1


def test_snapshot_dedup_option(spark):
    o = obs(spark, [(0, "a", 300.0, 50.0, 60000.0, "东城区", 1), (0, "a", 310.0, 50.0, 62000.0, "东城区", 2),
                    (0, "b", 800.0, 100.0, 80000.0, "东城区", 3)])
    valid, _ = ing.normalize_observations(o, ing.SALE)
    plain = ing.sale_snapshots(valid).collect()[0]
    once = ing.sale_snapshots(valid, dedup=True).collect()[0]
    assert (plain.total_listings, once.total_listings) == (3, 2)
    assert once.median_unit_price == 71000.0
