"""Estate and market-structure jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roofline.operators import commute as cm
from roofline.operators import estates as es
from roofline.operators import ingest as ing
from roofline.plans.context import Housing


def estate_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which estates run out of listings: active sales and rentals per estate and day."""
    h = Housing(spark, base_dir)
    return es.estate_supply(*[h.listed(k, "region", "community_id", reused=True) for k in (ing.SALE, ing.RENT)], h.sale_valid, h.rent_valid)


def time_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long sale listings last per district, those still listed included."""
    return es.time_on_market(Housing(spark, base_dir).listed(ing.SALE, "region", reused=True))


def fair_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which active sale listings ask less or more than comparable ones."""
    return es.fair_price(Housing(spark, base_dir).sale_listings)


def same_home_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How asking prices move per district when only the same homes are compared."""
    h = Housing(spark, base_dir)
    return es.same_home_index(h.listed(ing.SALE, "region", reused=True), h.sale_history, h.sale_valid)


def market_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices, rents and yields of every district, neighbourhood and estate."""
    h = Housing(spark, base_dir)
    place = ("region", "biz_circle", "community_id")
    sales, lets = h.listed(ing.SALE, *place), h.listed(ing.RENT, *place, "area", "rent_type")
    return es.market_dashboard(sales, h.sale_history, lets, h.rent_history, h.sale_valid)


def estate_geography(spark: SparkSession, base_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """District and coordinates of every estate with listings; ``stored`` is the table to bring up to date."""
    h = Housing(spark, base_dir)
    new = es.estate_positions([h.listed(k, "region", "biz_circle", "community") for k in (ing.SALE, ing.RENT)], cm.parse_routes(h.tables.route_responses))
    return new if stored is None else es.merge_positions(stored, new)
