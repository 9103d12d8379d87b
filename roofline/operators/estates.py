"""Estate-level market views: supply, dashboard figures, time on market, fair prices, positions.

Listings are kept as intervals of days. Where a day-by-day answer is needed, counts come
from +1/−1 steps summed in date order, and only the dashboard spreads listings over days,
which is as many rows as the daily crawls brought.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.operators.commute import CITY
from roofline.operators.ingest import WHOLE_FLAT, exact_median


def _calendar(*rows: DataFrame) -> Column:
    """The distinct crawl days of all given tables, as one array (bounded by the calendar)."""
    days = reduce(DataFrame.unionByName, [r.select("record_date").distinct() for r in rows])
    return days.agg(F.collect_set("record_date")).scalar()


def estate_supply(sale_listing: DataFrame, rent_listing: DataFrame, *observed: DataFrame) -> DataFrame:
    """Active sale and rental listings per estate and crawl day, and their ratio.

    An estate's rows start at its first listing of either kind and go on to the last
    crawl day, also where nothing is active any more. ``observed`` are the tables whose
    ``record_date`` values are the crawl days.
    """

    def steps(listing: DataFrame, sales: int) -> DataFrame:
        known = listing.where(F.col("community_id") != "")
        up = known.select("community_id", F.col("first_seen_date").alias("record_date"), F.lit(1).alias("step"))
        down = known.where("status != 1").select(
            "community_id", F.date_add("last_seen_date", 1).alias("record_date"), F.lit(-1).alias("step")
        )
        return up.unionByName(down).groupBy("community_id", "record_date").agg(
            (F.sum("step") * sales).alias("sales"), (F.sum("step") * (1 - sales)).alias("rentals")
        )

    changes = steps(sale_listing, 1).unionByName(steps(rent_listing, 0)).withColumn("crawled", F.lit(False))
    grid = (
        changes.groupBy("community_id").agg(F.min("record_date").alias("start"))
        .withColumn("days", _calendar(*observed))
        .select("community_id", F.explode(F.filter("days", lambda d: d >= F.col("start"))).alias("record_date"))
        .select("*", F.lit(0).alias("sales"), F.lit(0).alias("rentals"), F.lit(True).alias("crawled"))
    )
    so_far = Window.partitionBy("community_id").orderBy("record_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.unionByName(grid)
        .groupBy("community_id", "record_date")
        .agg(F.sum("sales").alias("sales"), F.sum("rentals").alias("rentals"), F.max("crawled").alias("crawled"))
        .withColumns({"active_sales": F.sum("sales").over(so_far), "active_rentals": F.sum("rentals").over(so_far)})
        .where("crawled")
        .select(
            "community_id", "record_date", "active_sales", "active_rentals",
            F.try_divide(F.col("active_sales").cast("double"), F.col("active_rentals")).alias("sale_rent_ratio"),
        )
    )


def time_on_market(listing: DataFrame) -> DataFrame:
    """Kaplan–Meier estimate of the share of sale listings still listed after so many days.

    Listings of the first crawl day are left out, since their start is unknown. Those
    still listed count as at risk up to their last sighting.
    """
    started = listing.where(F.col("first_seen_date") > listing.agg(F.min("first_seen_date")).scalar())
    per_day = started.groupBy(
        "region", F.datediff("last_seen_date", "first_seen_date").alias("days")
    ).agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("status") == 0).alias("delisted"))
    by_days = Window.partitionBy("region").orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn(
            "still_listed_share",
            F.product(1 - F.col("delisted") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .where("delisted > 0")
        .select("region", "days", "at_risk", "delisted", "still_listed_share")
    )


def estate_positions(listings: list[DataFrame], routes: DataFrame) -> DataFrame:
    """Each estate's district and coordinates, from the latest good geocoding reply for its address."""
    place = ["region", "biz_circle", "community"]
    estates = reduce(DataFrame.unionByName, [x.select(place).distinct() for x in listings]).distinct()
    estates = estates.where(~F.col("community").isin("", "未知"))
    # a reply without a time counts as the oldest
    newest = F.coalesce(-F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(2**63 - 1))
    replies = (
        routes.where("ok AND kind = 'geocode'")
        .groupBy(F.col("request_key").alias("address"))
        .agg(F.min(F.struct(newest.alias("newest"), "lng", "lat")).alias("reply"))
    )
    return (
        estates.withColumn("address", F.concat(F.lit(CITY), *place))
        .join(replies, "address")
        .groupBy("community")
        .agg(F.min(F.struct("reply.newest", "region", "biz_circle", "reply.lng", "reply.lat")).alias("best"))
        .select("community", "best.region", F.col("best.lng").alias("longitude"), F.col("best.lat").alias("latitude"))
    )


def merge_positions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored estate table with new positions in place of old ones; other estates stay."""
    return stored.join(new, "community", "left_anti").unionByName(new)


def fair_price(listing: DataFrame, weight: float = 2.0, default_price: float = 50_000.0) -> DataFrame:
    """What each active sale listing should ask per m², judged by the others like it.

    The estimate starts from all other listings and narrows to district, neighbourhood,
    estate and layout. Each step is the mean of the other members' log prices, with the
    wider group's estimate counting as ``weight`` further members, so small groups lean on
    it. Log prices are summed as whole numbers: a listing's own price then leaves the sums
    without a trace. ``default_price`` stands in where there is no other listing at all.
    """
    scale = 1_000_000
    rows = listing.where("status = 1 AND area > 0 AND unit_price > 0").select(
        "house_id", "region", "biz_circle", "community", "layout", "unit_price",
        F.round(F.log("unit_price") * scale).cast("long").alias("own"),
    )
    totals = rows.agg(F.struct(F.sum("own").alias("total"), F.count(F.lit(1)).alias("members")).alias("all")).scalar()
    out = rows.withColumn("all", totals).withColumn(
        "expected",
        F.coalesce(
            F.try_divide(F.col("all.total") - F.col("own"), F.col("all.members") - 1),
            F.log(F.lit(default_price)) * scale,
        ),
    )
    levels = ["region", "biz_circle", "community", "layout"]
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        group = rows.groupBy(keys).agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("members"))
        others = F.col("total") - F.col("own") + weight * F.col("expected")
        out = out.join(group, keys).withColumn("expected", others / (F.col("members") - 1 + weight)).drop(
            "total", "members"
        )
    expected = F.exp(F.col("expected") / scale)
    return out.select(
        "house_id", "region", "community", "unit_price", expected.alias("expected_unit_price"),
        ((F.col("unit_price") - expected) / expected * 100).alias("gap_pct"),
    )


def _daily(listing: DataFrame, history: DataFrame, price: str, days: Column) -> DataFrame:
    """Every active listing on every crawl day, at the price it had then."""
    later = F.lead("record_date").over(Window.partitionBy("house_id").orderBy("record_date"))
    prices = history.select("house_id", F.col("record_date").alias("since"), price, later.alias("until"))
    gone = F.when(F.col("status") != 1, F.date_add("last_seen_date", 1))
    spans = listing.drop(price).join(prices, "house_id").withColumns(
        {"until": F.least("until", gone), "days": days}
    )
    inside = F.filter("days", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return spans.withColumn("record_date", F.explode(inside)).drop("days", "since", "until")


def _by_level(rows: DataFrame) -> DataFrame:
    """Each row once for its district, neighbourhood and, if it has one, estate; unused columns are ''."""
    none = F.lit("")
    levels = F.array(
        F.struct(F.lit("district").alias("level"), none.alias("biz"), none.alias("estate")),
        F.struct(F.lit("neighbourhood").alias("level"), F.col("biz_circle").alias("biz"), none.alias("estate")),
        F.struct(
            F.lit("estate").alias("level"), F.col("biz_circle").alias("biz"),
            F.coalesce("community_id", none).alias("estate"),
        ),
    )
    spread = rows.withColumn("at", F.explode(levels)).select("*", "at.*").drop("at")
    return spread.where("level != 'estate' OR estate != ''")


def market_dashboard(sale_listing: DataFrame, sale_history: DataFrame, rent_listing: DataFrame,
                     rent_history: DataFrame, observed: DataFrame) -> DataFrame:
    """Daily asking prices, rents and rental yield per district, neighbourhood and estate."""
    days = _calendar(observed)
    keys = ["record_date", "level", "region", "biz", "estate"]
    place = ["house_id", "region", "biz_circle", "community_id", "last_seen_date", "status"]
    sales = _daily(sale_listing.select(place), sale_history, "unit_price", days).where("unit_price > 0")
    prices = exact_median(
        _by_level(sales), keys, "unit_price", "median_unit_price",
        F.sum("_c").alias("listings"),
        (F.sum(F.col("unit_price") * F.col("_c")) / F.sum("_c")).alias("avg_unit_price"),
    )
    flats = rent_listing.where((F.col("rent_type") == WHOLE_FLAT) & (F.col("area") > 0)).select(*place, "area")
    lets = _daily(flats, rent_history, "rent_price", days).where("rent_price >= 100")
    rents = _by_level(lets).groupBy(keys).agg(F.avg(F.col("rent_price") / F.col("area")).alias("avg_rent_psm"))
    return prices.join(rents, keys, "left").select(
        "record_date", "level", "region",
        F.when(F.col("level") != "district", F.col("biz")).alias("biz_circle"),
        F.when(F.col("level") == "estate", F.col("estate")).alias("community_id"),
        "listings", "avg_unit_price", "median_unit_price", "avg_rent_psm",
        (F.col("avg_rent_psm") * 12 / F.col("avg_unit_price") * 100).alias("rent_yield_pct"),
    )


def same_home_index(listing: DataFrame, history: DataFrame, observed: DataFrame) -> DataFrame:
    """Daily price index per district that compares each home only with itself.

    From one crawl day to the next the index grows by the geometric mean of the price ratios
    of the homes that were on the market with a price on both; ``homes`` is their number. It
    starts at 100 on the district's first day and stays where no home can be compared.
    ``observed`` are the rows whose ``record_date`` values are the crawl days.

    A home's ratio differs from 1 only on days with a history row, and the homes on the
    market follow from +1/−1 steps, so no home is spread over its days.
    """
    dates = observed.select("record_date").distinct()  # bounded by the calendar
    following = dates.select("record_date", F.lead("record_date").over(Window.orderBy("record_date")).alias("next"))
    by_house = Window.partitionBy("house_id").orderBy("record_date")
    priced = history.where("price > 0").withColumn("before", F.lag("price").over(by_house))
    homes = listing.select("house_id", "region", "status", "last_seen_date")
    rows = priced.select("house_id", "record_date", F.log(F.col("price") / F.col("before")).alias("change")).join(homes, "house_id")
    # from the day after a home's first price it can be compared, up to its last day on the market
    nothing = F.lit(None).cast("date")
    ends = F.array(F.struct(F.col("record_date").alias("day"), F.lit(1).alias("step")),
                   F.struct(F.when(F.col("status") != 1, F.col("last_seen_date")).otherwise(nothing).alias("day"), F.lit(-1).alias("step")))
    steps = (
        rows.where("change IS NULL").select("region", F.explode(ends).alias("end")).groupBy("region", F.col("end.day").alias("record_date"))
        .agg(F.sum("end.step").alias("step")).join(following, "record_date")
        .select("region", F.col("next").alias("record_date"), "step", F.lit(0.0).alias("change"))
    )
    moves = rows.where("change IS NOT NULL").select("region", "record_date", F.lit(0).alias("step"), "change")
    started = listing.groupBy("region").agg(F.min("first_seen_date").alias("start")).withColumn("days", _calendar(observed))
    grid = started.select(
        "region", F.explode(F.filter("days", lambda d: d >= F.col("start"))).alias("record_date"), F.lit(0).alias("step"), F.lit(0.0).alias("change")
    )
    daily = steps.unionByName(moves).unionByName(grid).where("record_date IS NOT NULL").groupBy("region", "record_date").agg(
        F.sum("step").alias("step"), F.sum("change").alias("change")
    )
    so_far = Window.partitionBy("region").orderBy("record_date").rowsBetween(Window.unboundedPreceding, 0)
    counted = daily.withColumn("homes", F.sum("step").over(so_far))
    growth = F.when(F.col("homes") > 0, F.col("change") / F.col("homes")).otherwise(0.0)
    return counted.select("region", "record_date", "homes", (100 * F.exp(F.sum(growth).over(so_far))).alias("price_index"))
