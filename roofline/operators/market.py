"""Market analytics over listings, change-only history and daily snapshots.

All reports are declarative aggregations. Where a report needs "the latest date"
or "the last N dates", those come from a one-row or N-row aggregate that is
broadcast (its size is fixed by the report, not by the data). Everything else
shuffles on the natural keys of the aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.functions.columns import round_half_even, round_half_up
from roofline.operators.ingest import WHOLE_FLAT


def latest(df: DataFrame, col: str = "record_date") -> Column:
    """The latest value of ``col`` as a scalar subquery, computed once per query."""
    return df.agg(F.max(col)).scalar()


def as_of_date(source: DataFrame, as_of=None, col: str = "record_date") -> Column:
    """The report date: the given one, else the latest ``col`` of ``source``."""
    return F.lit(as_of).cast("date") if as_of is not None else latest(source, col)


def _on_latest(df: DataFrame, col: str = "record_date") -> DataFrame:
    return df.where(F.col(col) == latest(df, col))


def price_changes(hist: DataFrame, listing: DataFrame, price: str = "price") -> DataFrame:
    """Each history row with the change from the house's previous history price."""
    w = Window.partitionBy("house_id").orderBy("record_date")
    return (
        hist.withColumn("diff", F.col(price) - F.lag(price).over(w))
        .join(listing.select("house_id", "region"), "house_id")
        .select("house_id", "record_date", "region", price, "diff")
    )


def _move_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("diff") > 0).alias("price_increases"),
        F.count_if(F.col("diff") < 0).alias("price_decreases"),
        F.count(F.lit(1)).alias("total_adjustments"),
    )


def _moved(df: DataFrame) -> DataFrame:
    return df.where(F.col("diff").isNotNull() & (F.col("diff") != 0))


def adjustments_today(changes: DataFrame) -> DataFrame:
    """Per region, rises and cuts on the latest history date (chosen before NULL/0 diffs drop)."""
    return _move_counts(_moved(_on_latest(changes)), ["region"])


def _since(df: DataFrame, days: int, as_of: Column) -> DataFrame:
    return df.where(F.col("record_date") >= F.date_sub(as_of, days))


def adjustments_7day(changes: DataFrame, hist: DataFrame, as_of=None) -> DataFrame:
    """Daily rises and cuts for record_date ≥ as_of − 7 (eight dates), all regions together."""
    rows = _moved(_since(changes, 7, as_of_date(hist, as_of)))
    return _move_counts(rows, ["record_date"])


def daily_pulse(changes: DataFrame, hist: DataFrame, as_of=None) -> DataFrame:
    """Per region over as_of − 14 days: active days, net-decrease days and mean daily moves."""
    daily = _moved(_since(changes, 14, as_of_date(hist, as_of))).groupBy("record_date", "region").agg(
        F.count_if(F.col("diff") < 0).alias("dec"), F.count_if(F.col("diff") > 0).alias("inc")
    )
    per = daily.groupBy("region").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("dec") > F.col("inc")).alias("net_decrease_days"),
        F.avg("dec").alias("_d"),
        F.avg("inc").alias("_i"),
    )
    return per.select(
        "region", "active_days", "net_decrease_days",
        round_half_up(F.col("_d"), 0).alias("avg_decreases"),
        round_half_up(F.col("_i"), 0).alias("avg_increases"),
        round_half_up(F.try_divide(F.col("_d"), F.col("_d") + F.col("_i")) * 100, 1).alias(
            "decrease_ratio_pct"
        ),
    )


def _date_ranks(df: DataFrame, col: str = "record_date") -> DataFrame:
    """Distinct dates ranked newest first; one row per calendar day, so it is broadcast."""
    dates = df.select(col).distinct()
    return F.broadcast(
        dates.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc(col))))
    )


def _pct(cur: Column, old: Column) -> Column:
    return round_half_up(F.try_divide(cur - old, F.when(old != 0, old)) * 100, 2)


def _wow(snap: DataFrame, value: str, count: str, names: tuple[str, str, str, str, str, str]) -> DataFrame:
    ranked = snap.join(_date_ranks(snap), "record_date")
    cur = F.col("_rank").between(1, 3)
    old = F.col("_rank").between(8, 10)
    agg = ranked.groupBy("region").agg(
        round_half_up(F.avg(F.when(cur, F.col(value))), 0).alias(names[0]),
        round_half_up(F.avg(F.when(cur, F.col(count))), 0).alias(names[1]),
        round_half_up(F.avg(F.when(old, F.col(value))), 0).alias(names[2]),
        round_half_up(F.avg(F.when(old, F.col(count))), 0).alias(names[3]),
        F.count_if(cur).alias("_nc"),
        F.count_if(old).alias("_no"),
    )
    return agg.where((F.col("_nc") > 0) & (F.col("_no") > 0)).select(
        "region", *names[:4],
        _pct(F.col(names[0]), F.col(names[2])).alias(names[4]),
        _pct(F.col(names[1]), F.col(names[3])).alias(names[5]),
    )


def district_wow(snap: DataFrame) -> DataFrame:
    """Three-day means of median unit price and listing count, now versus a week earlier."""
    return _wow(
        snap, "median_unit_price", "total_listings",
        ("current_price_ma3", "current_listings_ma3", "week_ago_price_ma3",
         "week_ago_listings_ma3", "price_wow_pct", "listings_wow_pct"),
    )


def rental_wow(snap: DataFrame) -> DataFrame:
    """Three-day means of median rent and rental count, now versus a week earlier."""
    return _wow(
        snap, "median_rent_price", "total_rentals",
        ("current_rent_ma3", "current_rentals_ma3", "week_ago_rent_ma3",
         "week_ago_rentals_ma3", "rent_wow_pct", "rental_listings_wow_pct"),
    )


def supply_demand(snap: DataFrame, listing: DataFrame, limit: int = 30) -> DataFrame:
    """Newly listed and delisted counts per snapshot date and region, newest rows first.

    Active counts come from +1 at first sighting and −1 the day after a delisted
    listing's last sighting, summed in date order: no listing × date product.
    """
    deltas = (
        listing.select("region", F.col("first_seen_date").alias("d"), F.lit(1).alias("delta"))
        .unionByName(
            listing.where(F.col("status") != 1).select(
                "region", F.date_add("last_seen_date", 1).alias("d"), F.lit(-1).alias("delta")
            )
        )
        .groupBy("region", "d")
        .agg(F.sum("delta").alias("delta"))
    )
    new = listing.groupBy("region", F.col("first_seen_date").alias("d")).agg(
        F.count(F.lit(1)).alias("new_cnt")
    )
    pairs = snap.select("region", F.col("record_date").alias("d")).distinct()
    pairs = pairs.join(listing.select("region").distinct(), "region", "left_semi")
    timeline = (
        pairs.withColumn("_snap", F.lit(True))
        .join(deltas, ["region", "d"], "full_outer")
        .withColumn(
            "active",
            F.sum(F.coalesce("delta", F.lit(0))).over(
                Window.partitionBy("region").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where(F.col("_snap"))
        .join(new, ["region", "d"], "left")
        .withColumn("new_cnt", F.coalesce("new_cnt", F.lit(0)).cast("long"))
        .withColumn("_prev", F.lag("active").over(Window.partitionBy("region").orderBy("d")))
    )
    first_day = snap.agg(F.min("record_date")).scalar()
    out = (
        timeline.where(F.col("d") > first_day)
        .select(
            F.col("d").alias("record_date"),
            "region",
            "new_cnt",
            F.when(F.col("_prev").isNull(), F.lit(0))
            .otherwise(F.greatest(F.lit(0), F.col("_prev") - F.col("active") + F.col("new_cnt")))
            .cast("long")
            .alias("delisted_cnt"),
        )
    )
    return out.orderBy(F.desc("record_date"), F.asc("region")).limit(limit)


def latest_sale_snapshot(snap: DataFrame) -> DataFrame:
    return _on_latest(snap).select(
        "region", "total_listings",
        round_half_up(F.col("avg_unit_price")).alias("avg_unit_price"),
        round_half_up(F.col("median_unit_price")).alias("median_unit_price"),
        round_half_up(F.col("weighted_avg_price")).alias("weighted_avg_price"),
    )


def latest_rent_snapshot(snap: DataFrame) -> DataFrame:
    return _on_latest(snap).select(
        "region", "total_rentals",
        round_half_up(F.col("avg_rent_price")).alias("avg_rent_price"),
        round_half_up(F.col("median_rent_price")).alias("median_rent_price"),
        round_half_up(F.col("avg_unit_rent"), 2).alias("avg_unit_rent"),
    )


def price_drops(hist: DataFrame, listing: DataFrame, as_of: Column, limit: int = 15) -> DataFrame:
    """Active listings priced lower on the latest history date than in their previous row."""
    h = latest(hist)
    today = hist.where(F.col("record_date") == h).select(
        "house_id", F.col("price").alias("new_price"), "unit_price"
    )
    before = (
        hist.where(F.col("record_date") < h)
        .join(today.select("house_id"), "house_id", "left_semi")
        .groupBy("house_id")
        .agg(F.max_by("price", "record_date").alias("prev_price"))
    )
    rows = (
        today.join(before, "house_id")
        .where(F.col("new_price") < F.col("prev_price"))
        .join(listing.where(F.col("status") == 1).drop("unit_price", "price"), "house_id")
    )
    out = rows.select(
        "house_id", "title", "region", "biz_circle", "community", "layout",
        round_half_up(F.col("area"), 1).alias("area"),
        round_half_up(F.col("prev_price")).alias("prev_price"),
        round_half_up(F.col("new_price")).alias("new_price"),
        round_half_up(F.col("new_price") - F.col("prev_price")).alias("change_amount"),
        round_half_up((F.col("new_price") - F.col("prev_price")) / F.col("prev_price") * 100, 1).alias(
            "change_pct"
        ),
        round_half_up(F.col("unit_price")).alias("unit_price"),
        "build_year",
        F.datediff(as_of, F.col("first_seen_date")).alias("days_on_market"),
    )
    return out.orderBy("change_amount", "house_id").limit(limit)


def new_listings(listing: DataFrame, limit: int = 20) -> DataFrame:
    """The priciest active listings by unit price among those first seen most recently."""
    active = listing.where(F.col("status") == 1)
    rows = active.where(
        (F.col("first_seen_date") == latest(active, "first_seen_date")) & (F.col("unit_price") > 0)
    )
    top = rows.orderBy(F.desc("unit_price"), "house_id").limit(limit)
    return top.select(
        "house_id", "title", "region", "biz_circle", "community", "layout",
        round_half_up(F.col("area"), 1).alias("area"),
        round_half_up(F.col("price")).alias("price"),
        round_half_up(F.col("unit_price")).alias("unit_price"),
        "build_year", "orientation", "decoration", "floor_info",
    )


@dataclass(frozen=True)
class TierRule:
    """One qualifying clause: a listing in ``region`` matching every given condition."""

    tier: int
    region: str | None
    estates: tuple[str, ...] = ()
    circles: tuple[str, ...] = ()
    min_price: float | None = None  # 万, inclusive
    min_unit_price: float | None = None  # yuan/m², exclusive
    min_year: int | None = None  # inclusive


TIER_NAMES = {1: "第一梯队", 2: "第二梯队", 3: "第三梯队", 4: "第四梯队"}

# Default market tiers for the six districts: estate lists, neighbourhood lists and
# price thresholds per tier, as the market reports define them.
DEFAULT_TIER_RULES: tuple[TierRule, ...] = (
    TierRule(1, "西城区", estates=("中海凯旋", "西城晶华", "阳光丽景", "官苑八号", "丰侨公寓", "丰汇园小区")),
    TierRule(1, "西城区", circles=("金融街", "德胜", "月坛"), min_price=1800, min_unit_price=130000),
    TierRule(1, "海淀区", estates=("万柳华府", "万城华府", "西山壹号院", "龙湖唐宁ONE", "葛洲坝紫郡兰园", "如园")),
    TierRule(1, "海淀区", circles=("万柳",), min_price=1500),
    TierRule(1, "海淀区", circles=("四季青",), min_price=2500),
    TierRule(1, "朝阳区", estates=("霄云路8号", "红玺台", "泛海国际", "棕榈泉国际公寓", "星河湾", "广渠金茂府")),
    TierRule(1, "朝阳区", circles=("朝阳公园", "太阳宫", "农展馆"), min_price=2500),
    TierRule(1, "朝阳区", circles=("望京",), min_price=2000, min_year=2010),
    TierRule(1, "东城区", estates=("中海紫御公馆", "国瑞城西区", "霞公府", "缘溪堂")),
    TierRule(1, "东城区", min_price=2000, min_unit_price=120000),
    TierRule(2, "朝阳区", circles=("望京", "双井", "朝青", "太阳宫", "三元桥", "酒仙桥", "亚运村", "奥森")),
    TierRule(2, "海淀区", circles=("上地", "知春路", "万寿路", "西北旺", "清河", "四季青", "五道口", "中关村")),
    TierRule(2, "西城区", circles=("德胜", "月坛", "广安门", "马连道")),
    TierRule(2, "东城区", circles=("崇文门", "东直门", "安定门")),
    TierRule(3, "朝阳区", circles=("常营", "管庄", "垡头", "王四营", "十八里店", "四惠", "芍药居", "百子湾")),
    TierRule(3, "丰台区", circles=("玉泉营", "角门", "马家堡", "丰台科技园", "看丹桥", "青塔")),
    TierRule(3, "石景山区"),
    TierRule(3, "海淀区", circles=("西二旗", "西三旗", "回龙观")),
)

# Layout fragments that mark parking or basement units, which are never tiered.
EXCLUDED_LAYOUT_PARTS = ("车位", "车库", "地下")


def _rule_predicate(rule: TierRule) -> Column:
    cond = F.lit(True)
    if rule.region is not None:
        cond = cond & (F.col("region") == rule.region)
    if rule.estates:
        cond = cond & F.col("community").isin(*rule.estates)
    if rule.circles:
        cond = cond & F.col("biz_circle").isin(*rule.circles)
    if rule.min_price is not None:
        cond = cond & (F.col("price") >= rule.min_price)
    if rule.min_unit_price is not None:
        cond = cond & (F.col("unit_price") > rule.min_unit_price)
    if rule.min_year is not None:
        cond = cond & (F.col("build_year") >= rule.min_year)
    return F.coalesce(cond, F.lit(False))


def assign_tiers(listing: DataFrame, rules: tuple[TierRule, ...] = DEFAULT_TIER_RULES) -> DataFrame:
    """One tier per eligible active listing: one scan and a first-match ``when`` chain."""
    eligible = listing.where(F.col("status") == 1).where(F.col("layout").isNotNull())
    for part in EXCLUDED_LAYOUT_PARTS:
        eligible = eligible.where(~F.col("layout").contains(part))
    tier: Column | None = None
    for rule in sorted(rules, key=lambda r: r.tier):
        name = F.lit(TIER_NAMES[rule.tier])
        tier = F.when(_rule_predicate(rule), name) if tier is None else tier.when(_rule_predicate(rule), name)
    tier = tier.otherwise(F.lit(TIER_NAMES[4])) if tier is not None else F.lit(TIER_NAMES[4])
    return eligible.select("house_id", tier.alias("tier_name"))


def tiered_index(tiers: DataFrame, hist: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Daily price index per tier from that day's new or repriced listings."""
    rows = _since(hist, days, as_of_date(hist, as_of)).join(tiers, "house_id")
    daily = rows.groupBy("tier_name", "record_date").agg(
        round_half_even(F.avg("unit_price")).alias("avg_unit_price"),
        F.count_distinct("house_id").alias("listing_count"),
    )
    base = F.first("avg_unit_price").over(Window.partitionBy("tier_name").orderBy("record_date"))
    return daily.withColumn(
        "price_index", round_half_up(F.try_divide(100 * F.col("avg_unit_price"), base), 1)
    )


def asof_price_panel(hist: DataFrame, listing: DataFrame, n_dates: int = 9) -> DataFrame:
    """Each active listing's as-of price on each of the latest history dates.

    History rows become validity intervals [record_date, next record_date); each
    interval is matched to the few panel dates it covers (a broadcast N-row table).
    """
    dates = F.broadcast(
        hist.select(F.col("record_date").alias("d")).distinct().orderBy(F.desc("d")).limit(n_dates)
    )
    w = Window.partitionBy("house_id").orderBy("record_date")
    intervals = hist.withColumn("_to", F.lead("record_date").over(w))
    first_panel_day = dates.agg(F.min("d")).scalar()
    intervals = intervals.where(F.col("_to").isNull() | (F.col("_to") > first_panel_day))
    matched = intervals.join(
        dates,
        (F.col("d") >= F.col("record_date")) & (F.col("_to").isNull() | (F.col("d") < F.col("_to"))),
    )
    active = listing.where(F.col("status") == 1).select(
        "house_id", "region", "biz_circle", "first_seen_date", "last_seen_date"
    )
    return matched.join(active, "house_id").where(
        (F.col("first_seen_date") <= F.col("d")) & (F.col("d") <= F.col("last_seen_date"))
    ).select(
        F.col("d").alias("record_date"), "house_id", "region", "biz_circle", "price", "unit_price"
    )


def _active_whole_flat_unit_rent(rent_listing: DataFrame) -> DataFrame:
    return rent_listing.where(
        (F.col("status") == 1)
        & (F.col("rent_type") == WHOLE_FLAT)
        & (F.col("rent_price") >= 100)
        & (F.col("area") > 0)
    ).withColumn("_psm", F.col("rent_price") / F.col("area"))


def biz_resilience(panel: DataFrame, rent_listing: DataFrame, limit: int = 30) -> DataFrame:
    """Neighbourhoods ranked by the change between the latest and week-earlier three dates."""
    daily = panel.groupBy("record_date", "region", "biz_circle").agg(
        round_half_even(F.avg("unit_price")).alias("_mean"),
        F.count_distinct("house_id").alias("_houses"),
    )
    ranked = daily.join(_date_ranks(daily), "record_date")
    cur = F.col("_rank").between(1, 3)
    old = F.col("_rank").between(7, 9)
    per = ranked.groupBy("region", "biz_circle").agg(
        round_half_even(F.avg(F.when(cur, F.col("_mean")))).alias("current_ma3"),
        round_half_even(F.avg(F.when(old, F.col("_mean")))).alias("week_ago_ma3"),
        F.max(F.when(F.col("_rank") == 1, F.col("_houses"))).alias("listing_count"),
    ).where(F.col("week_ago_ma3") > 0)
    rent = _active_whole_flat_unit_rent(rent_listing).groupBy("biz_circle").agg(
        round_half_up(F.avg("_psm"), 2).alias("_rent_psm")
    )
    out = per.join(rent, "biz_circle", "left").select(
        "region", "biz_circle", "current_ma3", "week_ago_ma3",
        _pct(F.col("current_ma3"), F.col("week_ago_ma3")).alias("price_change_pct"),
        round_half_up(
            F.try_divide(F.col("_rent_psm") * 12, F.when(F.col("current_ma3") != 0, F.col("current_ma3")))
            * 100,
            2,
        ).alias("rent_yield_pct"),
        "listing_count",
    )
    return out.orderBy(F.desc_nulls_first("price_change_pct"), "region", "biz_circle").limit(limit)


def rent_yield(sale_listing: DataFrame, rent_listing: DataFrame, group: str = "region") -> DataFrame:
    """Gross rental yield and price-to-rent ratio per group; both sides aggregate before joining."""
    s = (
        sale_listing.where((F.col("status") == 1) & (F.col("unit_price") > 0) & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.avg("unit_price").alias("_s"))
    )
    r = (
        _active_whole_flat_unit_rent(rent_listing)
        .where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.avg("_psm").alias("_r"))
    )
    return s.join(r, group).select(
        group,
        round_half_up(F.col("_s")).alias("avg_sale_price_psm"),
        round_half_up(F.col("_r"), 2).alias("avg_rent_psm"),
        round_half_up(F.try_divide(F.col("_r") * 12, F.col("_s")) * 100, 2).alias("rent_yield_pct"),
        round_half_up(F.try_divide(F.col("_s"), F.col("_r"))).alias("price_to_rent_ratio"),
    )


def price_cut_streaks(changes: DataFrame, min_cuts: int = 2) -> DataFrame:
    """Runs of consecutive asking-price cuts per house (at least ``min_cuts`` in a row).

    Consecutive history rows with a negative change share a run id (the running count
    of non-cut rows before them), so each run is one group of one house: no group
    spans houses and no row pairs are formed.
    """
    w = Window.partitionBy("house_id").orderBy("record_date")
    cut = F.coalesce(F.col("diff") < 0, F.lit(False))
    runs = changes.withColumn("_cut", cut).withColumn(
        "_run", F.sum(F.when(~F.col("_cut"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    per = runs.where("_cut").groupBy("house_id", "_run").agg(
        F.first("region").alias("region"),
        F.min("record_date").alias("first_cut_date"),
        F.max("record_date").alias("last_cut_date"),
        F.count(F.lit(1)).alias("cuts"),
        (-F.sum("diff")).alias("total_cut"),
        F.min_by(F.col("price") - F.col("diff"), "record_date").alias("price_before"),
        F.max_by("price", "record_date").alias("price_after"),
    )
    return per.where(F.col("cuts") >= min_cuts).select(
        "house_id", "region", "first_cut_date", "last_cut_date", "cuts", "total_cut", "price_before",
        "price_after", F.datediff("last_cut_date", "first_cut_date").alias("days"),
        round_half_up(F.col("total_cut") / F.col("price_before") * 100, 1).alias("cut_pct"),
    )
