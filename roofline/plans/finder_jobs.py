"""Rental finder and commute jobs over a data folder."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.operators import commute as cm
from roofline.operators import extract as ex
from roofline.operators import finder as fd
from roofline.plans.context import Housing
from roofline.plans.page_jobs import Pages, manifest
from roofline.session import materialize


class Finder:
    """Shared finder inputs of one data folder, each built once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.housing = Housing(spark, base_dir)
        self.pages = Pages(spark, base_dir, ("community",))
        self.tables = self.housing.tables

    @property
    def rentals(self) -> DataFrame:
        return self.housing.rent_listings

    @property
    def as_of(self) -> Column:
        return self.housing.rent_as_of

    @cached_property
    def watchlist(self) -> DataFrame:
        return fd.merge_watchlist(self.tables.watchlist_changes)

    @cached_property
    def parsed_scores(self) -> DataFrame:
        return materialize(fd.parse_scores(self.tables.score_responses), "parsed_scores")

    @cached_property
    def scores(self) -> DataFrame:
        return fd.score_table(self.parsed_scores)

    @cached_property
    def routes(self) -> DataFrame:
        return cm.parse_routes(self.tables.route_responses)

    def enrich(self, dest_name: str = fd.DEFAULT_DEST, cache: DataFrame | None = None) -> DataFrame:
        return cm.commute_enrich(cm.uncached_communities(self.rentals, cache, dest_name), self.routes, dest_name)

    def commute_table(self, cache: DataFrame | None = None,
                      dest_names: tuple[str, ...] = cm.DEFAULT_DESTS) -> DataFrame:
        """The cache with lookups for its missing estates merged in."""
        new = reduce(DataFrame.unionByName, [self.enrich(dest, cache) for dest in dest_names])
        return cm.merge_commute(cache, new)

    @cached_property
    def commute(self) -> DataFrame:
        return materialize(self.commute_table(), "commute_table")

    @cached_property
    def found(self) -> DataFrame:
        return ex.community_listings(self.pages.attributes, self.pages.pages)

    @cached_property
    def scope(self) -> DataFrame:
        return fd.watchlist_scope(self.found, self.watchlist)

    @cached_property
    def manifest(self) -> DataFrame:
        return manifest(self.pages.photos, self.tables.photo_files)

    @cached_property
    def scored(self) -> DataFrame:
        return fd.scored_listings(self.rentals, self.watchlist, self.scores, self.commute)

    @cached_property
    def comparables(self) -> DataFrame:
        return fd.market_comparables(self.rentals)

    @cached_property
    def comparison(self) -> DataFrame:
        return fd.market_comparison(self.rentals, self.comparables, self.commute)

    def commute_scores(self, area_default: float = 8.0, regions: tuple[str, ...] = cm.DISTRICTS) -> DataFrame:
        return cm.commute_scores(self.rentals, self.commute, regions, area_default)


def merge_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).watchlist


def parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).parsed_scores


def score_table(spark: SparkSession, base_dir: str, rescore_date=None, prior: DataFrame | None = None) -> DataFrame:
    """One score per house and day; ``prior`` is the stored table that the replies update."""
    return fd.score_table(Finder(spark, base_dir).parsed_scores, rescore_date, prior)


def high_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).scores.select(
        "house_id", "score_date", fd.high_score(F.col("scores")).alias("passes")
    )


def scored_listings(spark: SparkSession, base_dir: str, dest_name: str = fd.DEFAULT_DEST) -> DataFrame:
    f = Finder(spark, base_dir)
    return fd.scored_listings(f.rentals, f.watchlist, f.scores, f.commute, dest_name)


def listing_filter(spark: SparkSession, base_dir: str, **conditions) -> DataFrame:
    return fd.listing_filter(Finder(spark, base_dir).scored, **conditions)


def community_page(spark: SparkSession, base_dir: str, sort_by: str = "count", sort_dir: str = "DESC",
                   page: int = 1, **conditions) -> DataFrame:
    f = Finder(spark, base_dir)
    return fd.community_page(fd.listing_filter(f.scored, **conditions), sort_by, sort_dir, page)


def listing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    return fd.listing_details(f.rentals, f.manifest, f.scores)


def search_communities(spark: SparkSession, base_dir: str, keyword: str = "花园", limit: int = 20) -> DataFrame:
    return fd.search_communities(Finder(spark, base_dir).rentals, keyword, limit)


def market_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).comparables


def market_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).comparison


def watchlist_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).scope


def delist_watched(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    scanned = f.pages.pages.where(F.col("kind") == "community").select("community_id").distinct()
    return fd.delist_watched(f.rentals, f.watchlist, f.scope, f.scores, scanned)


def unscored_watchlist(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    f = Finder(spark, base_dir)
    d = F.lit(as_of).cast("date") if as_of is not None else f.as_of
    return fd.unscored_watchlist(f.rentals, f.watchlist, f.scores, d)


def needs_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    return fd.needs_scoring(f.scope, f.scores)


def rescore_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    return fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[0]


def detail_needed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active watched rentals that still have no downloaded photo (need a detail page)."""
    f = Finder(spark, base_dir)
    return fd.rescore_candidates(f.rentals, f.watchlist, f.manifest)[1]


def pending_alerts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    f = Finder(spark, base_dir)
    d = F.lit(as_of).cast("date") if as_of is not None else f.as_of
    return fd.pending_alerts(f.scores, f.rentals, d)


def finder_stats(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    f = Finder(spark, base_dir)
    d = F.lit(as_of).cast("date") if as_of is not None else f.as_of
    return fd.finder_stats(f.watchlist, f.scores, f.rentals, d)


# ---- commute ------------------------------------------------------------------------
def parse_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Finder(spark, base_dir).routes


def uncached_communities(spark: SparkSession, base_dir: str, dest_name: str = fd.DEFAULT_DEST,
                         max_price=None, layout_prefix=None, cache: DataFrame | None = None) -> DataFrame:
    return cm.uncached_communities(Finder(spark, base_dir).rentals, cache, dest_name, max_price, layout_prefix)


def commute_enrich(spark: SparkSession, base_dir: str, dest_name: str = fd.DEFAULT_DEST) -> DataFrame:
    return Finder(spark, base_dir).enrich(dest_name)


def commute_table(spark: SparkSession, base_dir: str, cache: DataFrame | None = None,
                  dest_names: tuple[str, ...] = cm.DEFAULT_DESTS) -> DataFrame:
    """Commutes per estate and destination; ``cache`` is the stored table to add to."""
    return Finder(spark, base_dir).commute_table(cache, dest_names)


def commute_communities(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    f = Finder(spark, base_dir)
    return cm.commute_communities(f.commute, f.rentals, **params)


def discover_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Finder(spark, base_dir)
    return cm.discover_communities(f.commute, f.rentals, f.watchlist)


def commute_scores(spark: SparkSession, base_dir: str, area_default: float = 8.0,
                   regions: tuple[str, ...] = cm.DISTRICTS) -> DataFrame:
    return Finder(spark, base_dir).commute_scores(area_default, regions)


def commute_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.commute_ranking(Finder(spark, base_dir).commute_scores(8.0)).select(
        "rank", "house_id", "total_score", "community", "region", "rent_price", "transit_min",
        "score_band", "commute_band",
    )


def best_per_community(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.best_per_community(Finder(spark, base_dir).commute_scores(7.5))


def candidate_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return cm.candidate_distribution(Finder(spark, base_dir).commute_scores(8.0))


def ranking_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The ranking in export column order; with ``path``, also written as one headed CSV."""
    ranking = cm.commute_ranking(Finder(spark, base_dir).commute_scores(8.0))
    if path is not None:
        cm.write_ranking_csv(ranking, path)
    return cm.ranking_export(ranking)
