"""Bring the rental table up to date from a scan of the watched estates' own pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.operators.finder import active_watch

# Attributes that the pages give; a found rental takes them all.
SCANNED = ("community_id", "title", "community", "layout", "area", "rent_price", "rent_type", "orientation", "decoration", "floor_info")


def found_rentals(scope: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per rental in scope, with all attributes of its card.

    ``scope`` are the rentals found in active watched estates, ``pages`` all cards of the
    estates' pages. Of several estates that show a rental the one with the greatest id counts.
    """
    cards = pages.select("community_id", "house_id", *[c for c in SCANNED if c != "community_id"])
    rows = scope.select("community_id", "house_id", "region").join(cards, ["community_id", "house_id"])
    return rows.groupBy("house_id").agg(F.max_by(F.struct("region", *SCANNED), "community_id").alias("card")).select("house_id", "card.*")


def missing_rentals(rentals: DataFrame, pages: DataFrame, watchlist: DataFrame, scores: DataFrame) -> DataFrame:
    """house_id of active, once scored rentals of scanned watched estates that the estates' pages no longer show.

    An estate without any card says nothing about its rentals. A card counts whatever its let type.
    """
    shown = pages.select("community_id", "community", "house_id")
    estates = active_watch(watchlist).select("community_id", "community").join(shown.select("community_id").distinct(), "community_id")
    listed = rentals.where("status = 1").select("house_id", "community").join(estates, "community")
    gone = listed.join(shown, ["community_id", "community", "house_id"], "left_anti")
    return gone.join(scores.select("house_id"), "house_id", "left_semi").select("house_id").distinct()


def apply_scan(rentals: DataFrame, found: DataFrame, missing: DataFrame, as_of: Column) -> DataFrame:
    """The rental table after a scan on ``as_of``.

    Found rentals are active, last seen on that day, and take the scanned attributes; known
    ones keep their neighbourhood, their first day and, where the scan has none, their
    region. Missing ones are delisted. Applying a scan again changes nothing.
    """
    scan = found.select("house_id", *[F.col(c).alias(f"new_{c}") for c in ("region", *SCANNED)], F.lit(True).alias("found"))
    gone = missing.select("house_id", F.lit(True).alias("gone"))
    rows = rentals.join(scan, "house_id", "full_outer").join(gone, "house_id", "left")
    fresh = {c: F.when(F.col("found"), F.col(f"new_{c}")).otherwise(F.col(c)) for c in SCANNED}
    fresh |= {
        "region": F.coalesce("new_region", "region", F.lit("")),
        "biz_circle": F.coalesce("biz_circle", F.lit("未知")),
        "first_seen_date": F.coalesce("first_seen_date", as_of),
        "last_seen_date": F.when(F.col("found"), as_of).otherwise(F.col("last_seen_date")),
        "status": F.when(F.col("found"), 1).when(F.col("gone"), 0).otherwise(F.col("status")),
        "detail_scraped": F.coalesce("detail_scraped", F.lit(False)),
    }
    return rows.select(*[fresh.get(c, F.col(c)).alias(c) for c in rentals.columns])


def scan_history(rentals: DataFrame, found: DataFrame, as_of: Column) -> DataFrame:
    """Rent history rows (house_id, record_date, rent_price) of found rentals that are new, relisted or changed in rent.

    ``rentals`` is the table before the scan; after it, the same scan gives no rows.
    """
    before = rentals.select("house_id", "status", F.col("rent_price").alias("old_rent"))
    rows = found.select("house_id", "rent_price").join(before, "house_id", "left")
    changed = F.col("status").isNull() | (F.col("status") == 0) | ~F.col("old_rent").eqNullSafe(F.col("rent_price"))
    return rows.where(changed).select("house_id", as_of.alias("record_date"), "rent_price")
