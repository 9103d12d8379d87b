"""Estate views against hand-made rows and plain loops (all rows made up for the test)."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from roofline.operators import estates as es
from roofline.plans import daily, estate_jobs
from roofline.plans.context import Housing

LISTING = (
    "house_id string, region string, biz_circle string, community string, community_id string, layout string, "
    "area double, unit_price double, rent_price double, rent_type string, first_seen_date date, "
    "last_seen_date date, status int"
)


def day(n):
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def listings(spark, rows):
    """rows: (house, estate, first day, last day, status[, price[, region]])"""
    out = []
    for house, estate, first, last, status, *rest in rows:
        price = rest[0] if rest else 100.0
        region = rest[1] if len(rest) > 1 else "东城区"
        out.append((house, region, "b", f"name {estate}", estate, "2室", 50.0, price, price, "整租",
                    day(first), day(last), status))
    return spark.createDataFrame(out, LISTING)


def days(spark, *numbers):
    return spark.createDataFrame([(day(n),) for n in numbers], "record_date date")


def test_supply_keeps_days_without_listings(spark):
    sales = listings(spark, [("a", "1", 1, 2, 0), ("b", "1", 2, 2, 0), ("x", None, 0, 3, 1), ("y", "", 0, 3, 1)])
    rents = listings(spark, [("r", "1", 2, 5, 1)])
    got = es.estate_supply(sales, rents, days(spark, 0, 1, 2), days(spark, 2, 4, 5)).orderBy("record_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        (day(1), 1, 0, None), (day(2), 2, 1, 2.0), (day(4), 0, 1, 0.0), (day(5), 0, 1, 0.0),
    ]


def test_time_on_market_counts_those_still_listed(spark):
    rows = [("old", "1", 0, 9, 0), ("a", "1", 1, 3, 0), ("b", "1", 1, 4, 1), ("c", "1", 2, 7, 0), ("d", "1", 2, 7, 1)]
    got = es.time_on_market(listings(spark, rows)).orderBy("days").collect()
    assert [tuple(r)[1:4] for r in got] == [(2, 4, 1), (5, 2, 1)]
    assert [r.still_listed_share for r in got] == pytest.approx([0.75, 0.375])


def test_latest_good_reply_gives_the_position(spark):
    places = listings(spark, [("a", "1", 0, 1, 1), ("b", "2", 0, 1, 0)])
    key = "北京市东城区bname 1"
    at = dt.datetime(2024, 3, 1)
    replies = spark.createDataFrame(
        [(key, "geocode", True, at, 1.0, 2.0), (key, "geocode", True, at + dt.timedelta(hours=1), 3.0, 4.0),
         (key, "geocode", False, at + dt.timedelta(hours=2), None, None)],
        "request_key string, kind string, ok boolean, fetched_at timestamp_ntz, lng double, lat double",
    )
    new = es.estate_positions([places, places], replies)
    assert [tuple(r) for r in new.collect()] == [("name 1", "东城区", 3.0, 4.0)]
    stored = spark.createDataFrame([("name 1", "x", 0.0, 0.0), ("other", "y", 5.0, 6.0)], new.schema)
    merged = es.merge_positions(stored, new)
    assert sorted(map(tuple, merged.collect())) == [("name 1", "东城区", 3.0, 4.0), ("other", "y", 5.0, 6.0)]
    assert sorted(map(tuple, es.merge_positions(merged, new).collect())) == sorted(map(tuple, merged.collect()))


def test_own_price_does_not_enter_the_estimate(spark):
    rows = [("a", "1", 0, 1, 1, 90.0), ("b", "1", 0, 1, 1, 110.0), ("c", "2", 0, 1, 1, 300.0, "西城区")]

    def expected(rows):
        return {r.house_id: r.expected_unit_price for r in es.fair_price(listings(spark, rows)).collect()}

    before = expected(rows)
    after = expected([("a", "1", 0, 1, 1, 7777.7), *rows[1:]])
    assert after["a"] == before["a"] and after["b"] != before["b"]
    assert all(v > 0 and math.isfinite(v) for v in before.values())
    assert expected(rows[:1]) == {"a": pytest.approx(50_000)}


def test_estimates_beat_the_district_median(spark, sf001):
    rows = estate_jobs.fair_price(spark, sf001).toPandas()
    ours = ((rows.unit_price - rows.expected_unit_price).abs() / rows.unit_price).median()
    plain = [
        abs(price - statistics.median(others)) / price
        for _, group in rows.groupby("region") if len(group) > 1
        for i, price in enumerate(group.unit_price)
        for others in [[*group.unit_price[:i], *group.unit_price[i + 1:]]]
    ]
    assert ours < statistics.median(plain)


def test_dashboard_equals_a_plain_loop(spark, sf0001):
    h = Housing(spark, sf0001)
    crawl_days = sorted({r[0] for r in h.sale_snapshots.select("record_date").distinct().collect()})

    def active(listing, history, price):
        prices = {}
        for r in history.collect():
            prices.setdefault(r.house_id, []).append((r.record_date, r[price]))
        for d in crawl_days:
            for r in listing.collect():
                if r.first_seen_date <= d and (r.status == 1 or r.last_seen_date >= d):
                    yield d, r, max(p for p in prices[r.house_id] if p[0] <= d)[1]

    def levels(r):
        yield "district", r.region, None, None
        yield "neighbourhood", r.region, r.biz_circle, None
        if r.community_id:
            yield "estate", r.region, r.biz_circle, r.community_id

    sales, rents = {}, {}
    for d, r, price in active(h.sale_listings.cache(), h.sale_history, "unit_price"):
        for level in levels(r) if price > 0 else ():
            sales.setdefault((d, *level), []).append(price)
    for d, r, rent in active(h.rent_listings.cache(), h.rent_history, "rent_price"):
        for level in levels(r) if r.rent_type == "整租" and rent >= 100 and r.area > 0 else ():
            rents.setdefault((d, *level), []).append(rent / r.area)

    got = {tuple(r)[:5]: tuple(r)[5:] for r in estate_jobs.market_dashboard(spark, sf0001).collect()}
    assert got.keys() == sales.keys()
    for key, prices in sales.items():
        psm = statistics.mean(rents[key]) if key in rents else None
        mean = statistics.mean(prices)
        want = (len(prices), mean, statistics.median(prices), psm, psm and psm * 12 / mean * 100)
        assert got[key] == pytest.approx(want)


def test_day_applied_to_stored_tables_equals_a_full_replay(spark, sf0001, tmp_path):
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    counts = daily.daily_update(spark, sf0001, out=first)
    h = Housing(spark, sf0001)
    for name in ("sale_listings", "sale_history", "sale_snapshots", "rent_listings", "rent_history"):
        stored, full = spark.read.parquet(f"{first}/{name}"), getattr(h, name)
        stored = stored.select(full.columns)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty(), name
    active = {(r.kind, r.region): r.active for r in counts.collect()}
    for kind, table in (("sale", h.sale_listings), ("rent", h.rent_listings)):
        for r in table.groupBy("region").agg(F.sum("status").alias("n")).collect():
            assert active[kind, r.region] == r.n
    assert spark.read.parquet(f"{first}/brief/_status").where("status = 'error'").isEmpty()

    repeat = daily.daily_update(spark, sf0001, stored=first, out=again)
    assert repeat.where("new_listings + relisted + price_changes + delisted > 0").isEmpty()
    assert spark.read.parquet(f"{again}/sale_history").exceptAll(spark.read.parquet(f"{first}/sale_history")).isEmpty()


def test_changes_of_a_day(spark):
    before = listings(spark, [("gone", "1", 0, 1, 1), ("back", "1", 0, 1, 0), ("cut", "1", 0, 1, 1)])
    after = listings(spark, [("gone", "1", 0, 1, 0), ("back", "1", 0, 2, 1), ("cut", "1", 0, 2, 1, 90.0), ("new", "1", 2, 2, 1)])
    got = daily.changes(before, after, daily.ing.RENT).collect()
    assert [tuple(r) for r in got] == [("rent", "东城区", 1, 1, 1, 1, 3)]


def test_index_follows_the_same_homes(spark, sf0001):
    h = Housing(spark, sf0001)
    calendar = sorted(r[0] for r in h.sale_valid.select("record_date").distinct().collect())
    prices = {}
    for r in h.sale_history.orderBy("record_date").collect():
        if r.price > 0:
            prices.setdefault(r.house_id, []).append((r.record_date, r.price))
    by_region = {}
    for r in h.sale_listings.collect():
        by_region.setdefault(r.region, []).append(r)

    def price(house, day):
        if house.first_seen_date <= day and (house.status == 1 or house.last_seen_date >= day):
            return ([p for d, p in prices.get(house.house_id, []) if d <= day] or [None])[-1]

    expected = {}
    for region, houses in by_region.items():
        index, before = 100.0, None
        for now in [d for d in calendar if d >= min(r.first_seen_date for r in houses)]:
            both = [(price(r, before), price(r, now)) for r in houses] if before else []
            ratios = [b / a for a, b in both if a and b]
            index *= statistics.geometric_mean(ratios) if ratios else 1
            expected[region, now], before = (len(ratios), index), now
    found = {(r.region, r.record_date): (r.homes, r.price_index) for r in estate_jobs.same_home_index(spark, sf0001).collect()}
    assert found.keys() == expected.keys()
    assert {k: n for k, (n, _) in found.items()} == {k: n for k, (n, _) in expected.items()}
    assert all(found[k][1] == pytest.approx(i, rel=1e-9) for k, (_, i) in expected.items())
