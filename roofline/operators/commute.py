"""Commute enrichment and commute-based rental ranking.

Stored geocoding and routing replies are read with ``try_parse_json`` into
VARIANT values and typed with ``schema_of_variant`` checks, all JVM-side. Estates
join to replies by exact request keys; the cache merge is a keyed full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofline.functions.columns import round_half_even, starts_with, whole_json
from roofline.operators.finder import DEFAULT_DEST
from roofline.operators.ingest import WHOLE_FLAT

# Destinations with stored routes: the default metro station and the office gate.
DEFAULT_DESTS = ("太平桥站", "科创园东门")
DISTRICTS = ("东城区", "西城区", "海淀区", "朝阳区", "丰台区", "石景山区")
CITY = "北京市"


def _num(v: Column, path: str) -> Column:
    """A whole number at ``path``, written as a JSON number or a numeric string; else NULL."""
    x = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(x)
    s = F.try_variant_get(v, path, "string")
    whole = s.rlike(r"^\s*-?[0-9]+(\.0*)?\s*$")
    ok = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "STRING") | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.when(ok & whole, F.trim(s).cast("double").cast("long"))


def parse_routes(replies: DataFrame) -> DataFrame:
    """One row per stored reply: coordinates (geocode) or minutes and metres (routes)."""
    v = whole_json(F.col("body"))
    r = replies.withColumn("_v", v)
    v = F.col("_v")
    status_ok = (F.schema_of_variant(F.try_variant_get(v, "$.status", "variant")) == "STRING") & (
        F.try_variant_get(v, "$.status", "string") == "1"
    )
    loc = F.try_variant_get(v, "$.geocodes[0].location", "string")
    loc_parts = F.split(loc, ",")
    lng = F.try_element_at(loc_parts, F.lit(1))
    lat = F.try_element_at(loc_parts, F.lit(2))
    num_re = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"
    geo_ok = (F.size(loc_parts) == 2) & lng.rlike(num_re) & lat.rlike(num_re)
    transit = "$.route.transits[0]"
    path0 = "$.route.paths[0]"
    dur = F.when(F.col("kind") == "transit", _num(v, f"{transit}.duration")).otherwise(_num(v, f"{path0}.duration"))
    dist = F.when(F.col("kind") == "transit", _num(v, f"{transit}.distance")).otherwise(_num(v, f"{path0}.distance"))
    walk_present = F.try_variant_get(v, f"{transit}.walking_distance", "variant").isNotNull()
    walk = F.when(walk_present, _num(v, f"{transit}.walking_distance")).otherwise(F.lit(0))
    is_geo = F.col("kind") == "geocode"
    route_ok = dur.isNotNull() & dist.isNotNull() & ((F.col("kind") != "transit") | walk.isNotNull())
    ok = F.coalesce(status_ok & F.when(is_geo, geo_ok).otherwise(route_ok), F.lit(False))
    return r.select(
        "request_key", "kind", "dest_name", "fetched_at", ok.alias("ok"),
        F.when(ok & is_geo, loc).alias("location"),
        F.when(ok & is_geo, F.trim(lng).cast("double")).alias("lng"),
        F.when(ok & is_geo, F.trim(lat).cast("double")).alias("lat"),
        F.when(ok & ~is_geo, F.floor(dur / 60).cast("int")).alias("minutes"),
        F.when(ok & ~is_geo, dist.cast("int")).alias("distance_m"),
        F.when(ok & (F.col("kind") == "transit"), walk.cast("int")).alias("walking_m"),
    )


def uncached_communities(rentals: DataFrame, cache: DataFrame | None, dest_name: str = DEFAULT_DEST,
                         max_price=None, layout_prefix=None) -> DataFrame:
    """Estates of active rentals with no cached commute to ``dest_name``."""
    r = rentals.where(
        (F.col("status") == 1) & F.col("community").isNotNull() & (F.col("community") != "")
    )
    if max_price:
        r = r.where(F.col("rent_price") <= max_price)
    if layout_prefix:
        r = r.where(starts_with(F.col("layout"), F.lit(layout_prefix)))
    tuples = r.select("community", "community_id", "region", "biz_circle").distinct()
    if cache is not None:
        tuples = tuples.join(
            cache.where(F.col("dest_name") == dest_name).select("community").distinct(), "community", "left_anti"
        )
    return tuples


def commute_enrich(uncached: DataFrame, routes: DataFrame, dest_name: str = DEFAULT_DEST) -> DataFrame:
    """Geocode each estate's address, then take the transit route from there.

    Both lookups are equi-joins on the stored request keys (the latest ok reply
    wins); estates whose geocode or route failed get no row and are not cached.
    """
    addr = F.concat(
        F.lit(CITY), *[F.coalesce(F.col(c), F.lit("")) for c in ("region", "biz_circle", "community")]
    )
    ok = routes.where("ok")
    geo = ok.where(F.col("kind") == "geocode").groupBy("request_key").agg(
        F.max_by(F.struct("location", "lng", "lat"), "fetched_at").alias("g")
    )
    transit = ok.where((F.col("kind") == "transit") & (F.col("dest_name") == dest_name)).groupBy("request_key").agg(
        F.max_by(F.struct("minutes", "distance_m", "walking_m"), "fetched_at").alias("t")
    )
    j = (
        uncached.withColumn("_addr", addr)
        .join(geo, F.col("_addr") == geo["request_key"])
        .drop("request_key")
        .join(transit, F.col("g.location") == transit["request_key"])
    )
    best = j.groupBy("community").agg(
        F.min_by(
            F.struct(
                "community_id", F.col("t.minutes").alias("transit_minutes"),
                F.col("t.distance_m").alias("transit_distance"), F.col("t.walking_m").alias("walking_distance"),
                F.col("g.lng").alias("lng"), F.col("g.lat").alias("lat"),
            ),
            F.struct("community_id", "region", "biz_circle"),
        ).alias("b")
    )
    return best.select(
        "community", F.lit(dest_name).alias("dest_name"), "b.community_id", "b.transit_minutes",
        "b.transit_distance", "b.walking_distance", "b.lng", "b.lat",
    )


def merge_commute(cache: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge new lookups into the cache by (community, dest_name); old estate ids are kept."""
    cols = ["community", "dest_name", "community_id", "transit_minutes", "transit_distance",
            "walking_distance", "lng", "lat"]
    if cache is None:
        return new.select(cols)
    keys = ["community", "dest_name"]
    j = cache.alias("o").join(new.alias("n"), keys, "full_outer")
    fresh = F.col("n.transit_minutes").isNotNull() | F.col("n.lng").isNotNull()
    out = [F.coalesce(F.col("o.community_id"), F.col("n.community_id")).alias("community_id")]
    for c in cols[3:]:
        out.append(F.when(fresh, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return j.select(*keys, *out)


def commute_communities(commute: DataFrame, rentals: DataFrame, dest_name: str = DEFAULT_DEST,
                        max_minutes: int = 60, min_price=None, max_price=None, layout_prefix=None,
                        min_count=None) -> DataFrame:
    """Estates within ``max_minutes`` with count, minimum and mean rent of matching rentals."""
    c = commute.where((F.col("dest_name") == dest_name) & (F.col("transit_minutes") <= max_minutes))
    r = rentals.where(F.col("status") == 1)
    if min_price:
        r = r.where(F.col("rent_price") >= min_price)
    if max_price:
        r = r.where(F.col("rent_price") <= max_price)
    if layout_prefix:
        r = r.where(starts_with(F.col("layout"), F.lit(layout_prefix)))
    out = c.select("community", "community_id", "transit_minutes").join(
        r.select("community", "house_id", "rent_price"), "community"
    ).groupBy("community", "community_id", "transit_minutes").agg(
        F.count_distinct("house_id").alias("listing_count"),
        F.min("rent_price").alias("min_rent"),
        F.avg("rent_price").alias("avg_rent"),
    )
    if min_count:
        out = out.where(F.col("listing_count") >= min_count)
    return out


def discover_communities(commute: DataFrame, rentals: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Short-commute estates with ≥ 2 affordable one-room rentals not yet on the watchlist."""
    cands = commute_communities(
        commute, rentals, max_minutes=45, min_price=3000, max_price=4500, layout_prefix="1室", min_count=2
    )
    return cands.join(watchlist.select("community"), "community", "left_anti")


# Finish scores: fine, basic and bare finishes; anything else scores the default.
FINISH_SCORES = {"精装": 15.0, "简装": 10.0, "毛坯": 3.0}
OTHER_FINISH_SCORE = 8.0


def commute_scores(rentals: DataFrame, commute: DataFrame, regions=DISTRICTS, area_default: float = 8.0,
                   dest_name: str = DEFAULT_DEST, max_rent: float = 4500, max_minutes: int = 45) -> DataFrame:
    """Score affordable one-room whole-flat rentals by rent, commute, area and finish."""
    r = rentals.where(
        (F.col("status") == 1) & (F.col("rent_type") == WHOLE_FLAT) & F.col("layout").contains("1室")
        & (F.col("rent_price") <= max_rent) & F.col("region").isin(*regions)
    )
    c = commute.where(
        (F.col("dest_name") == dest_name) & (F.col("transit_minutes") <= max_minutes) & F.col("community_id").isNotNull()
    ).groupBy("community_id").agg(
        # estates sharing an id: the one with the smallest name decides, deterministically
        F.min_by("transit_minutes", "community").alias("transit_min")
    )
    j = r.join(c, "community_id")
    price = F.greatest(F.lit(0.0), 40 - (F.col("rent_price") - 2000) / 2500 * 40)
    comm = F.greatest(F.lit(0.0), 30 - F.col("transit_min") / 45 * 30)
    area = F.when(F.coalesce("area", F.lit(0.0)) == 0, F.lit(float(area_default))).otherwise(
        F.least(F.lit(15.0), F.col("area") / 60 * 15)
    )
    deco = F.lit(OTHER_FINISH_SCORE)
    for k, v in FINISH_SCORES.items():
        deco = F.when(F.col("decoration") == k, F.lit(v)).otherwise(deco)
    total = price + comm + area + deco
    return j.select(
        "house_id", "community", "region", "biz_circle", "rent_price", "area", "layout", "decoration",
        "floor_info", "orientation", "title", "transit_min",
        round_half_even(price, 1).alias("price_score"),
        round_half_even(comm, 1).alias("commute_score"),
        round_half_even(area, 1).alias("area_score"),
        round_half_even(deco, 1).alias("deco_score"),
        round_half_even(total, 1).alias("total_score"),
    )


def commute_ranking(scores: DataFrame, top: int = 200) -> DataFrame:
    """Top rentals by rounded total score with rank, score band and commute band."""
    topk = scores.orderBy(F.desc("total_score"), "house_id").limit(top)
    order = Window.orderBy(F.desc("total_score"), "house_id")
    ranked = topk.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select(
        "rank", "house_id", "total_score", "community", "region", "rent_price", "transit_min",
        F.when(F.col("total_score") >= 70, "high").when(F.col("total_score") >= 50, "mid").otherwise("low").alias(
            "score_band"
        ),
        F.when(F.col("transit_min") <= 30, "short").when(F.col("transit_min") <= 40, "medium").otherwise("long").alias(
            "commute_band"
        ),
        "biz_circle", "area", "layout", "decoration", "floor_info", "orientation", "price_score",
        "commute_score", "area_score", "deco_score", "title",
    )


def best_per_community(scores: DataFrame, top: int = 100) -> DataFrame:
    """Each estate's best rental, then the top estates by that score."""
    w = Window.partitionBy("community").orderBy(F.desc("total_score"), "house_id")
    firsts = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return firsts.orderBy(F.desc("total_score"), "community").limit(top).select(
        "community", "house_id", "region", "rent_price", "area", "transit_min", "total_score"
    )


def candidate_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("region").agg(F.count(F.lit(1)).alias("candidates")).orderBy(
        F.desc("candidates"), "region"
    )


EXPORT_COLUMNS = (
    "rank", "total_score", "community", "region", "biz_circle", "rent_price", "area", "layout",
    "decoration", "floor_info", "orientation", "transit_min", "price_score", "commute_score",
    "area_score", "deco_score", "house_id", "title",
)


def ranking_export(ranking: DataFrame) -> DataFrame:
    return ranking.select(*EXPORT_COLUMNS).orderBy("rank")


def write_ranking_csv(ranking: DataFrame, path: str) -> None:
    """Write the ranking as one UTF-8 CSV file with a header in the fixed column order."""
    ranking_export(ranking).coalesce(1).write.mode("overwrite").option("header", True).option(
        "encoding", "UTF-8"
    ).csv(path)
