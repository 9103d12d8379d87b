"""Derived tables as temporary views, under the names the listing system's SQL uses.

``register_views`` lets existing SQL keep running through ``spark.sql``: the views
are lazy DataFrames, so Catalyst still pushes filters and prunes columns into the
scans behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roofline.plans.context import Housing
from roofline.plans.finder_jobs import Finder


def register_views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Register the current tables of a data folder as temporary views; returns them by name."""
    h = Housing(spark, base_dir)
    f = Finder(spark, base_dir)
    views = {
        "property_details": h.sale_listings,
        "price_history": h.sale_history,
        "district_snapshots": h.sale_snapshots,
        "rental_details": h.rent_listings,
        "rent_history": h.rent_history,
        "district_rent_snapshots": h.rent_snapshots,
        "v_house_price_changes": h.sale_changes,
        "watchlist_communities": f.watchlist,
        "rental_scores": f.scores,
        "community_commute": f.commute,
        "rental_photos": f.manifest,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_sql(spark: SparkSession, base_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the registered views (named parameters via ``args``)."""
    register_views(spark, base_dir)
    return spark.sql(query, args=args)
